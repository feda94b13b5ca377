"""Read a ledger export: a directory with one Parquet table, `<name>.parquet`, per entry in `EXPORT_SCHEMAS`.

A store directory can also be read as an export, so batch queries can run on data loaded from CSV.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType, TimestampType

from crossfoot.functions.dates import parse_utc_timestamp
from crossfoot.schemas import EXPORT_SCHEMAS, JOURNAL_COLUMNS
from crossfoot.sources.store import Table


@dataclass(frozen=True)
class Export:
    """Reader that loads export tables with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path, which may be a single file or a directory."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table. Columns missing from a stored table are filled with nulls."""
        stored_table = Table(self.spark, f"{self.folder}/{name}")
        if stored_table.exists():
            return _cast_to_export_schema(stored_table.read(), EXPORT_SCHEMAS[name])
        return self.spark.read.schema(EXPORT_SCHEMAS[name]).parquet(self.path(name))

    @property
    def journal(self) -> DataFrame:
        """The journal table, where each row is a signed amount posted to one account."""
        return self.table("journal_entries")

    @property
    def accounts(self) -> DataFrame:
        """The chart of accounts."""
        return self.table("accounts")


def _cast_to_export_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to `schema`, returning null for invalid values. Keys and amounts keep their loaded types."""
    columns = []
    for field in schema:
        value = col(field.name) if field.name in df.columns else lit(None)
        if field.dataType == TimestampType() and (field.name, "string") in df.dtypes:
            value = parse_utc_timestamp(value)
        columns.append(
            value
            if field.name in JOURNAL_COLUMNS
            else value.try_cast(field.dataType).alias(field.name)
        )
    return df.select(*columns)
