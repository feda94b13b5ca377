"""Streaming queries that process all available data in an export and then stop.

When rerun with the same `work_dir`, a query resumes from its checkpoint and processes only new files.
See `crossfoot.catalog` for the arguments common to all queries.
"""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.plans.updates import rewrite_journal
from crossfoot.schemas import EXPORT_SCHEMAS, JOURNAL_COLUMNS
from crossfoot.session import resolve_work_dir
from crossfoot.sources.export import Export
from crossfoot.sources.store import Store
from crossfoot.streaming import ingest, lines, monitors
from crossfoot.streaming.history import History
from crossfoot.streaming.runner import read_parquet_stream


def _read_table_stream(export: Export, name: str = "journal_entries") -> DataFrame:
    return read_parquet_stream(export.spark, export.path(name), EXPORT_SCHEMAS[name])


def stream_transform_journal(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Transform incoming journal lines and write valid and invalid lines to separate tables."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    valid_table = store.table("valid_lines")
    invalid_table = store.table("invalid_lines")
    stream = lines.transform_journal_stream(
        _read_table_stream(export), export.accounts, valid_table, invalid_table
    )
    stream.drain(f"{store.path}/progress/transform")
    return valid_table.read().unionByName(invalid_table.read())


def stream_dedup_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the journal stream so that redelivered lines cannot unbalance transactions."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    distinct_table = store.table("distinct_lines")
    lines.deduplicate_journal_stream(_read_table_stream(export), distinct_table).drain(
        f"{store.path}/progress/distinct"
    )
    return distinct_table.read()


def stream_review_holds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join the review and journal streams, and hold lines rejected within 14 days of posting."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    holds_table = store.table("held_lines")
    journal = _read_table_stream(export)
    reviews = _read_table_stream(export, "transaction_reviews")
    stream = lines.hold_rejected_lines(
        journal, reviews, holds_table, f"{store.path}/review_history"
    )
    stream.drain(f"{store.path}/progress/holds")
    return holds_table.read()


def stream_unbalanced_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track unbalanced transactions as their lines arrive across micro-batches."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    unbalanced_table = store.table("unbalanced_transactions")
    monitors.monitor_unbalanced(_read_table_stream(export), unbalanced_table).drain(
        f"{store.path}/progress/unbalanced"
    )
    return monitors.get_current_unbalanced(unbalanced_table)


def stream_quality_gate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Monitor the invalid record rate per source system and posting day, flagging rates above the threshold."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    metrics_table = store.table("daily_quality")
    monitors.build_quality_monitor_stream(
        _read_table_stream(export), export.accounts, metrics_table
    ).drain(f"{store.path}/progress/quality")
    return monitors.read_quality_metrics(metrics_table)


def stream_account_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update account balances, including each transaction only while it is balanced."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    summary_table = store.table("live_summary")
    subtotal_history = History(spark, f"{store.path}/transaction_shares")
    stream = monitors.build_account_summary_stream(
        _read_table_stream(export), export.accounts, summary_table, subtotal_history
    )
    stream.drain(f"{store.path}/progress/summary")
    return summary_table.read().drop("line_count")


def stream_merge_corrections(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge a stream of corrections into the stored journal, handling out-of-order revisions."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    if not store.journal.exists():
        store.journal.replace(export.journal.select(*JOURNAL_COLUMNS))
    stream = ingest.merge_correction_stream(
        store, _read_table_stream(export, "journal_corrections")
    )
    stream.drain(f"{store.path}/progress/corrections")
    rewrite_journal(store)
    return store.journal.read().select(*JOURNAL_COLUMNS, "revision")
