"""A journal partitioned by month, so that a single month can be reloaded."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StringType, StructType

from crossfoot.functions.dates import UNDATED, period
from crossfoot.functions.money import debit_credit_totals
from crossfoot.migration.transform import with_day
from crossfoot.schemas import JOURNAL_COLUMNS, JOURNAL_ENTRIES_SCHEMA
from crossfoot.sources.folders import Folder, get_overwrite_writer

_SCHEMA = StructType([JOURNAL_ENTRIES_SCHEMA[name] for name in JOURNAL_COLUMNS]).add(
    "period", StringType()
)
_PERIOD_PATTERN = re.compile(rf"[0-9]{{4}}-(0[1-9]|1[0-2])|{UNDATED}")
_REPLACED_DIR_PATTERN = re.compile(r"_replaced\.(?P<number>\d+)\.(?P<period>.+)")


def _with_period(journal: DataFrame) -> DataFrame:
    return with_day(journal).select(*JOURNAL_COLUMNS, period("day").alias("period"))


@dataclass(frozen=True)
class MonthlyJournal:
    """A Parquet journal under `path`, with partitions `period=yyyy-MM` and `period=undated`."""

    spark: SparkSession
    path: str

    def write(self, journal: DataFrame) -> None:
        """Overwrite all partitions."""
        get_overwrite_writer(_with_period(journal), self.path).save(
            format="parquet", partitionBy="period"
        )

    def reload(self, journal: DataFrame, month: str) -> None:
        """Overwrite one partition with the matching lines of `journal`, leaving the others untouched.

        The new data is written to a staging directory and swapped in with two renames, so a crash at any point
        leaves either the old or the new data readable. The old directory is kept as `_replaced.<number>.<period>`.
        """
        if not _PERIOD_PATTERN.fullmatch(month):
            raise ValueError(f"{month!r} is neither yyyy-MM nor {UNDATED!r}")
        folder = Folder(self.spark, self.path)
        staging_dir = f"_incoming.{uuid.uuid4().hex}"
        partition_dir = f"period={month}"
        _with_period(journal).filter(col("period") == month).drop(
            "period"
        ).write.parquet(f"{self.path}/{staging_dir}")
        if folder.has(partition_dir):
            backup_numbers = (
                int(match["number"])
                for name in folder.names()
                if (match := _REPLACED_DIR_PATTERN.fullmatch(name))
            )
            folder.rename(
                partition_dir,
                f"_replaced.{1 + max(backup_numbers, default=0):08d}.{month}",
            )
        folder.rename(staging_dir, partition_dir)

    def read(self) -> DataFrame:
        """Read the stored lines with their `period` column. Filters on `period` use partition pruning."""
        dir_names = Folder(self.spark, self.path).names()
        lines = self.spark.read.schema(_SCHEMA).parquet(self.path)
        latest_backups = {
            match["period"]: name
            for name in dir_names
            if (match := _REPLACED_DIR_PATTERN.fullmatch(name))
        }
        for month, name in latest_backups.items():
            # Fall back to the backup if a reload was interrupted between its two renames.
            if f"period={month}" not in dir_names:
                backup_df = self.spark.read.schema(_SCHEMA).parquet(
                    f"{self.path}/{name}"
                )
                lines = lines.union(backup_df.withColumn("period", lit(month)))
        return lines

    def totals(self) -> DataFrame:
        """Return the line count, total debits and total credits for each non-empty period."""
        return (
            self.read()
            .groupBy("period")
            .agg(count("*").alias("line_count"), *debit_credit_totals())
        )
