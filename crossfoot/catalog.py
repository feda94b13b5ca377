"""Registry of built-in queries, keyed by name.

Each query takes a Spark session and `data_dir`, the ledger export directory, and returns a DataFrame.
Queries that write output also take `work_dir`, which defaults to a new directory under
`spark.checkpoint.dir`, and return the rows read back from it.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from crossfoot.audit import queries as audit
from crossfoot.books import queries as books
from crossfoot.chart import queries as chart
from crossfoot.learning import queries as learning
from crossfoot.migration import queries as migration
from crossfoot.migration import steps
from crossfoot.plans import queries as plans
from crossfoot.sources import queries as sources
from crossfoot.streaming import queries as streaming

Query = Callable[..., DataFrame]


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES: dict[str, Query] = {
    name: query
    for module in (
        sources,
        migration,
        plans,
        chart,
        books,
        audit,
        learning,
        streaming,
        steps,
    )
    for name, query in _discover_queries(module).items()
}
