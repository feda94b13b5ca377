"""Helpers to avoid re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    cannot push the filter below a generator, and this generator emits exactly one row per input row.
    """
    return explode(array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once even if `func` references it for each element of an array."""
    return transform(array(expr), lambda value: func(value))[0]
