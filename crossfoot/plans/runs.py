"""Read and write the outputs of a migration run.

Each run has its own directory, so a failed run's outputs are never mixed with an earlier report:

    run-000001/transformed, invalid        all lines with a validity flag; invalid lines with reasons
               unbalanced, validation      all unbalanced transactions; the first ten of them
               summary                     the final balance per account name
               clean, report               written only if the quality gate passed
               log                         settings, stage statuses and validation results

For large journals, the line-level outputs are compressed with gzip.
"""

import re
from contextlib import suppress
from functools import cached_property, partial, reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, isnotnull, lit
from pyspark.sql.types import StructType

from crossfoot.errors import MissingTableError
from crossfoot.functions.money import total
from crossfoot.migration.quality import Gate
from crossfoot.migration.report import read_report
from crossfoot.operators.lineage import observing
from crossfoot.plans.run_log import RunLog
from crossfoot.sources.csv_files import read_csv_output, write_csv
from crossfoot.sources.folders import Folder, choose_text_compression
from crossfoot.sources.store import Store, Table

# The primary output of each stage.
_STAGE_OUTPUTS = {
    "load": "journal",
    "transform": "transformed",
    "validate": "validation",
    "summary": "summary",
    "report": "report",
}
_PUBLISHED_OUTPUTS = (
    "transformed",
    "validation",
    "summary",
    "invalid",
    "clean",
    "report",
)
_LINE_OUTPUTS = ("transformed", "invalid", "clean")


class Run:
    """A single migration run against a store, which may be incomplete."""

    def __init__(self, store: Store, output_dir: str, run_number: int):
        self.spark = store.spark
        self.store = store
        self.folder = f"{output_dir.rstrip('/')}/run-{run_number:06d}"
        self.report_dir = f"{self.folder}/report"
        self.log = RunLog(self.spark, f"{self.folder}/log")
        self.failing_transactions = Table(
            self.spark, f"{self.folder}/log/failing_transactions"
        )

    @classmethod
    def new(cls, store: Store, output_dir: str) -> Self:
        """Create a run with the next run number in `output_dir`."""
        return cls(store, output_dir, _latest_run_number(store, output_dir) + 1)

    @classmethod
    def latest(cls, store: Store, output_dir: str) -> Self:
        """Return the latest run in `output_dir` to read or resume, or a new run if there is none."""
        return cls(store, output_dir, max(_latest_run_number(store, output_dir), 1))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named CSV output, log its schema and size, and return the rows as written."""
        compression = self._line_compression if name in _LINE_OUTPUTS else "none"
        write_output = partial(
            write_csv, path=f"{self.folder}/{name}", compression=compression
        )
        written_df, metrics = observing(write_output, df, count("*").alias("rows"))
        self.log_output(name, metrics["rows"], columns=df.schema.simpleString())
        return written_df

    def log_output(self, name: str, row_count: int, **metadata: Any) -> None:
        """Log a completed output, so that later stages and attempts can get its row count without scanning it."""
        self.log.add(
            f"wrote {name}",
            {**metadata, "rows": row_count, "bytes": self._bytes_of(name)},
        )

    def _bytes_of(self, name: str) -> int:
        return sum(
            file.size
            for file in Folder(self.spark, f"{self.folder}/{name}").files()
            if not file.is_hidden
        )

    def _logged_count(self, name: str) -> int | None:
        """Return an output's logged row count, or None if none was logged or its files have since changed."""
        if name == "journal":
            entry = self.log.latest("load")
            is_current = (
                self.log.has_finished("load")
                and entry.facts["parts"]["journal"] == self.store.journal.parts()
            )
        else:
            entry = self.log.latest(f"wrote {name}")
            is_finished = Folder(self.spark, self.folder).has_finished(name)
            is_current = (
                entry
                and is_finished
                and entry.facts.get("bytes") == self._bytes_of(name)
            )
        return entry.facts.get("rows") if is_current else None

    @cached_property
    def _line_compression(self) -> str:
        logged_count = self._logged_count("journal")
        return choose_text_compression(
            self.spark,
            self.store.journal.read().count() if logged_count is None else logged_count,
        )

    def output(self, name: str) -> DataFrame:
        """Read a completed output. The name "journal" refers to the stored journal."""
        if name == "journal":
            return self.store.journal.read()
        if Folder(self.spark, self.folder).has_finished(name):
            if name == "report":
                return read_report(self.spark, self.report_dir)
            if entry := self.log.latest(f"wrote {name}"):
                return read_csv_output(
                    self.spark,
                    f"{self.folder}/{name}",
                    StructType.fromDDL(entry.facts["columns"]),
                )
        raise MissingTableError(f"{self.folder} has no finished output {name}")

    @property
    def gate(self) -> Gate:
        """The quality gate metrics, whether or not the gate passed."""
        if entry := self.log.latest("gate"):
            return Gate(**entry.facts)
        raise MissingTableError(f"{self.folder} has not reached the gate")

    def figures(self) -> DataFrame:
        """Return one row with the loaded line count, gate metrics, listed unbalanced count and total balance."""
        summary = self.output("summary")
        loaded_df = self.output("journal").select(lit(True).alias("is_loaded"))
        validation_df = self.output("validation").select(lit(True).alias("is_listed"))
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [summary, loaded_df, validation_df],
        ).agg(
            count("is_loaded").alias("loaded_records"),
            *self.gate.columns(),
            count("is_listed").alias("listed_unbalanced"),
            total("final_balance")
            .cast(summary.schema["final_balance"].dataType)
            .alias("summary_total"),
        )

    def output_overview(self) -> DataFrame:
        """Return a `written` flag and `row_count` for each published output. The count is null if not written."""
        count_dfs = [
            self._counted(name, lit(name).alias("output_name"))
            for name in _PUBLISHED_OUTPUTS
        ]
        is_written = isnotnull("row_count").alias("written")
        return reduce(DataFrame.union, count_dfs).select(
            "output_name", is_written, "row_count"
        )

    def stage_overview(self) -> DataFrame:
        """Return the latest `attempt` and the output `row_count` for each stage that has run."""
        count_dfs = [
            self._counted(
                output_name,
                lit(stage).alias("stage"),
                lit(entry.attempt).alias("attempt"),
            )
            for stage, output_name in _STAGE_OUTPUTS.items()
            if (entry := self.log.latest(stage))
        ]
        return reduce(DataFrame.union, count_dfs).fillna({"row_count": 0})

    def _counted(self, output_name: str, *label_cols: Column) -> DataFrame:
        logged_count = self._logged_count(output_name)
        if logged_count is None:
            with suppress(MissingTableError):
                return self.output(output_name).agg(
                    *label_cols, count("*").alias("row_count")
                )
        return self.spark.range(1, numPartitions=1).select(
            *label_cols, lit(logged_count).cast("bigint").alias("row_count")
        )


def _latest_run_number(store: Store, output_dir: str) -> int:
    matches = (
        re.fullmatch(r"run-(\d+)", name)
        for name in Folder(store.spark, output_dir).names()
    )
    return max((int(match[1]) for match in matches if match), default=0)
