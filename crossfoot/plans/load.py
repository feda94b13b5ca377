"""Load the chart of accounts and the journal into the store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StringType, StructField, StructType

from crossfoot.errors import LoadError
from crossfoot.functions.csv_fields import parse_key
from crossfoot.operators.concurrency import run_concurrently
from crossfoot.operators.lineage import checkpoint, observing
from crossfoot.schemas import ACCOUNTS_SCHEMA, JOURNAL_COLUMNS, require_columns
from crossfoot.sources import deliveries
from crossfoot.sources.csv_files import MALFORMED_COLUMN, read_csv
from crossfoot.sources.deliveries import DEFAULT_RULES, CsvRules, ParsedDelivery
from crossfoot.sources.export import Export
from crossfoot.sources.store import Store

# Quarantine tables for the records and files rejected by the latest CSV load.
REJECTED_RECORDS = "rejected_records"
REJECTED_FILES = "refused_files"


@dataclass(frozen=True)
class Ledger:
    """A chart of accounts and a journal, ready to be stored."""

    accounts: DataFrame
    journal: DataFrame

    def __post_init__(self) -> None:
        require_columns(self.accounts, ACCOUNTS_SCHEMA.names, "the chart")
        require_columns(self.journal, JOURNAL_COLUMNS, "the journal")

    @classmethod
    def from_export(cls, export: Export) -> "Ledger":
        """Build a ledger from a Parquet export, selecting only the journal columns needed for migration."""
        return cls(export.accounts, export.journal.select(*JOURNAL_COLUMNS))


def read_chart(
    spark: SparkSession, path: str, rules: CsvRules = DEFAULT_RULES
) -> DataFrame:
    """Read and validate a full chart of accounts from CSV. Names are preserved verbatim, including "NA".

    A malformed record fails the load, because a missing account would invalidate otherwise valid journal lines.
    """
    raw_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*ACCOUNTS_SCHEMA.names, MALFORMED_COLUMN)
        ]
    )
    raw_number = rules.value(col("account_number"))
    account_number = parse_key(raw_number, rules.key_type)
    malformed_sample = F.min(
        coalesce(MALFORMED_COLUMN, when(account_number.isNull(), raw_number))
    ).alias("fault")
    chart, metrics = observing(
        checkpoint, read_csv(spark, path, raw_schema, multiline=True), malformed_sample
    )
    if metrics["fault"] is not None:
        raise LoadError(f"{path} has a malformed record: {metrics['fault']!r}")
    return chart.select(account_number.alias("account_number"), "account_name")


def receive_csv(
    store: Store,
    accounts_path: str,
    journal_path: str,
    rules: CsvRules = DEFAULT_RULES,
    *,
    strict: bool = False,
) -> Ledger:
    """Build a ledger from CSV files (see `ingest_journal`) without modifying the stored chart or journal."""
    accounts = read_chart(store.spark, accounts_path, rules)
    return Ledger(accounts, ingest_journal(store, journal_path, rules, strict=strict))


def ingest_journal(
    store: Store, path: str, rules: CsvRules = DEFAULT_RULES, *, strict: bool = False
) -> DataFrame:
    """Read journal files recursively from `path`, return the accepted lines and `quarantine` the rest.

    Every file is either read or rejected, including empty files and hidden files that Spark skips. Raises
    `LoadError` if no file is readable, so that an empty journal cannot accidentally overwrite a valid one.
    """
    files = deliveries.list_delivered_files(store.spark, path)
    if all(file.is_hidden or not file.size for file in files.values()):
        raise LoadError(
            f"{path} holds no readable file"
            + (f", only {', '.join(sorted(files)[:5])}" if files else "")
        )
    lines = deliveries.read_lines(store.spark, path, rules.multiline)
    delivery = deliveries.parse_files(
        lines, rules, numbered_from_one=True, store_records=True
    )
    skipped_files = None
    if delivery.headers.count() != len(files):
        skipped_files = deliveries.build_file_rejections(
            store.spark, files.items()
        ).join(delivery.headers, "file_name", "left_anti")
    quarantine(store, delivery, skipped_files, strict=strict)
    return delivery.accepted


def quarantine(
    store: Store,
    delivery: ParsedDelivery,
    skipped_files: DataFrame | None = None,
    *,
    strict: bool = False,
) -> None:
    """Quarantine rejected records, rejected files and `skipped_files`. In strict mode, raise `LoadError` if any exist."""
    records_table = store.table(REJECTED_RECORDS)
    files_table = store.table(REJECTED_FILES)
    rejected_files = (
        delivery.refused
        if skipped_files is None
        else delivery.refused.union(skipped_files)
    )
    run_concurrently(
        store.spark,
        lambda: records_table.replace(delivery.rejected),
        lambda: files_table.replace(rejected_files),
    )
    if strict:
        record_count = records_table.read().count()
        file_count = files_table.read().count()
        if record_count or file_count:
            raise LoadError(
                f"{record_count} records were rejected and {file_count} files refused; "
                f"see {records_table.path} and {files_table.path}"
            )


def load(store: Store, ledger: Ledger) -> None:
    """Overwrite the stored chart and journal, and drop the old journal's revisions.

    Both are dropped before either is written, so an interrupted load leaves an incomplete
    store, never a new chart with a stale journal.
    """
    for table in (store.accounts, store.journal, store.revisions):
        table.drop()
    accounts, journal = store.accounts, store.journal
    run_concurrently(
        store.spark,
        lambda: journal.replace(ledger.journal),
        lambda: accounts.replace(ledger.accounts),
    )


def ensure_loaded(store: Store, ledger_factory: Callable[[], Ledger]) -> bool:
    """Load the ledger from `ledger_factory` if the store is incomplete, and return whether it was loaded."""
    if store.is_complete():
        return False
    load(store, ledger_factory())
    return True
