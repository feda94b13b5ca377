"""Ledger storage: Parquet tables with atomic replace, append and drop operations.

Overwriting a Parquet directory deletes the old rows before writing the new ones, and cannot use them
as input. Each write therefore goes to a new versioned subdirectory and is visible only once committed:

    journal_entries/00000001.full/      superseded
    journal_entries/00000002.full/      current base snapshot
    journal_entries/00000003.append/    rows appended to that snapshot

Subdirectories older than the last committed `full` or `drop` are left to the owner's retention policy.
Concurrent writes to a table are not supported.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crossfoot.errors import MissingTableError, SchemaError
from crossfoot.schemas import JOURNAL_COLUMNS, require_columns
from crossfoot.sources.folders import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, Folder

# Provenance columns stored alongside `JOURNAL_COLUMNS`, mapped to (type, default). They identify the
# correction, or the source file and line, that each journal line came from.
ORIGIN_COLUMNS = {
    "revision": ("int", 0),
    "file_name": ("string", None),
    "line_no": ("bigint", None),
}

_WRITE_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})\.(?P<kind>full|append|drop)(?:\.(?P<tag>.+))?"
)


class Table:
    """A versioned Parquet table. Writes can be tagged so that callers can detect duplicate deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def parts(self) -> list[str]:
        """Return the current snapshot's subdirectories, oldest first, or an empty list if the table does not exist."""
        return list(self._newest_parts())[::-1]

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot that has not been dropped."""
        return any(self._newest_parts())

    def has_write(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(
            write["tag"] == tag and self._folder.has_finished(write.string)
            for write in self._writes()
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        parts = self.parts()
        if not parts:
            raise MissingTableError(f"no table is stored in {self.path}")
        return self._read(parts)

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(self._next_path("full", tag))

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append `df`, creating the table if needed. Columns are resolved by name and must match the table's types."""
        if latest_part := next(self._newest_parts(), None):
            existing_df = self._read([latest_part])
            if not self._fits(set(df.dtypes), set(existing_df.dtypes)):
                raise SchemaError(
                    f"{self.path} has the columns {existing_df.dtypes}, not {df.dtypes}"
                )
            df = existing_df.limit(0).unionByName(df, allowMissingColumns=True)
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._next_path("append", tag)
        )

    def drop(self) -> None:
        """Drop the table by writing a tombstone. This is a no-op if the table does not exist."""
        if self.exists():
            Folder(self.spark, self._next_path("drop")).write_note(SUCCESS_MARKER, "")

    def _fits(
        self,
        incoming_dtypes: set[tuple[str, str]],
        existing_dtypes: set[tuple[str, str]],
    ) -> bool:
        return incoming_dtypes == existing_dtypes

    def _newest_parts(self) -> Iterator[str]:
        for write in reversed(self._writes()):
            if self._folder.has_finished(write.string):
                if write["kind"] != "drop":
                    yield write.string
                if write["kind"] != "append":
                    return

    def _read(self, parts: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{part}" for part in parts))

    def _writes(self) -> list[re.Match]:
        return [
            write
            for name in self._folder.names()
            if (write := _WRITE_NAME_PATTERN.fullmatch(name))
        ]

    def _next_path(self, write_type: str, tag: str | None = None) -> str:
        version = 1 + max((int(write["number"]) for write in self._writes()), default=0)
        return f"{self.path}/{version:08d}.{write_type}" + (f".{tag}" if tag else "")


class JournalTable(Table):
    """The journal table, which enforces a consistent schema across all jobs that write to it.

    `JOURNAL_COLUMNS` are required, and missing `ORIGIN_COLUMNS` are filled with their defaults.
    Extra columns are defined by `replace`; appends may omit them (leaving nulls) but cannot add new ones.
    """

    def lines(self) -> DataFrame:
        """Read only the journal columns required for a migration."""
        return self.read().select(*JOURNAL_COLUMNS)

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace the journal's contents with `df`."""
        super().replace(_with_origin_defaults(df), tag)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append journal lines. Raise `SchemaError` on unknown columns or mismatched types."""
        super().append(_with_origin_defaults(df), tag)

    def _fits(
        self,
        incoming_dtypes: set[tuple[str, str]],
        existing_dtypes: set[tuple[str, str]],
    ) -> bool:
        return incoming_dtypes <= existing_dtypes


def _with_origin_defaults(df: DataFrame) -> DataFrame:
    defaults = {
        name: lit(value).cast(dtype) for name, (dtype, value) in ORIGIN_COLUMNS.items()
    }
    missing = {
        name: default for name, default in defaults.items() if name not in df.columns
    }
    return require_columns(df, JOURNAL_COLUMNS, "the journal lines").withColumns(
        missing
    )


@dataclass(frozen=True)
class Store:
    """The root directory of a ledger's stored tables, created on the first write."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.path}/{name}")

    @property
    def journal(self) -> JournalTable:
        """The stored journal."""
        return JournalTable(self.spark, f"{self.path}/journal_entries")

    @property
    def accounts(self) -> Table:
        """The stored chart of accounts."""
        return self.table("accounts")

    @property
    def revisions(self) -> Table:
        """Corrections since the journal was loaded. Superseded revisions are removed when the journal is rewritten."""
        return self.table("revisions")

    def is_complete(self) -> bool:
        """Return whether both the journal and the chart of accounts exist."""
        return self.journal.exists() and self.accounts.exists()

    def sql(self, statement: str, **parameters: Any) -> DataFrame:
        """Run Spark SQL over the views `journal_entries` and `accounts`.

        Named parameter markers (`:name`) are bound as values and never interpolated as SQL.
        """
        self.journal.read().createOrReplaceTempView("journal_entries")
        self.accounts.read().createOrReplaceTempView("accounts")
        return self.spark.sql(statement, args=parameters)
