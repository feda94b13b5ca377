"""Streaming jobs that append to or update the stored journal."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from crossfoot.functions.money import zero_if_null
from crossfoot.plans.load import REJECTED_FILES, REJECTED_RECORDS
from crossfoot.plans.updates import record_revisions
from crossfoot.sources import deliveries
from crossfoot.sources.deliveries import DEFAULT_RULES, CsvRules
from crossfoot.sources.store import Store, Table
from crossfoot.streaming.runner import Stream, append_once, create_stream_reader

# Table that tracks every received file, including rejected ones.
RECEIVED_FILES = "received_files"

_EMPTY_JOURNAL_SCHEMA = "file_name string, amount decimal(18,2)"


def ingest_file_stream(
    store: Store,
    landing_dir: str,
    rules: CsvRules = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> Stream:
    """Ingest each CSV file in `landing_dir` once, appending valid records to the journal and quarantining the rest.

    Stored rows retain their source file and line number. Files must arrive atomically, for example by
    being moved into place. Spark skips empty and hidden files, so these are detected on every start and
    in every batch, and recorded as rejected.
    """
    received_files = store.table(RECEIVED_FILES)
    rejected_files = store.table(REJECTED_FILES)
    seen_locations = set()

    def reject_unreadable_files() -> None:
        files = deliveries.list_delivered_files(
            store.spark, landing_dir, seen_locations
        )
        if unreadable := [
            (name, file)
            for name, file in files.items()
            if file.is_hidden or not file.size
        ]:
            rejections = deliveries.build_file_rejections(store.spark, unreadable)
            _append_new_files(rejected_files, rejections)
            _append_new_files(
                received_files,
                rejections.select("file_name", lit(False).alias("header_ok")),
            )
        seen_locations.update(file.location for file in files.values())

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        lines = deliveries.number_lines(batch_df, landing_dir, rules.multiline)
        delivery = deliveries.parse_files(lines, rules, numbered_from_one=True)
        append_once(store.table(REJECTED_RECORDS), delivery.rejected, tag)
        append_once(rejected_files, delivery.refused, tag)
        append_once(store.journal, delivery.accepted, tag)
        append_once(
            received_files, delivery.headers.select("file_name", "header_ok"), tag
        )
        reject_unreadable_files()

    raw_lines = deliveries.scan_lines(
        create_stream_reader(store.spark, files_per_batch), landing_dir
    )
    return Stream(raw_lines, process_batch, before_start=reject_unreadable_files)


def _append_new_files(table: Table, files: DataFrame) -> None:
    table.append(
        files.join(table.read(), "file_name", "left_anti") if table.exists() else files
    )


def file_totals(store: Store) -> DataFrame:
    """Return the journal record count, quarantined record count and total journal amount for each received file."""
    received_files = store.table(RECEIVED_FILES)
    if not received_files.exists():
        schema = "file_name string, accepted_records bigint, rejected_records bigint, amount_total decimal(28,2)"
        return store.spark.createDataFrame([], schema)

    def group_by_file(table: Table) -> GroupedData:
        df = (
            table.read()
            if table.exists()
            else store.spark.createDataFrame([], _EMPTY_JOURNAL_SCHEMA)
        )
        return df.groupBy("file_name")

    accepted_totals = group_by_file(store.journal).agg(
        count("*").alias("lines"), F.sum("amount").alias("sum")
    )
    rejected_counts = group_by_file(store.table(REJECTED_RECORDS)).count()
    return (
        received_files.read()
        .dropDuplicates(["file_name"])
        .join(accepted_totals, "file_name", "left")
        .join(rejected_counts, "file_name", "left")
        .select(
            "file_name",
            zero_if_null("lines").alias("accepted_records"),
            zero_if_null("count").alias("rejected_records"),
            zero_if_null("sum").alias("amount_total"),
        )
    )


def merge_correction_stream(store: Store, corrections: DataFrame) -> Stream:
    """Merge each batch of corrections into the store, making it immediately visible to `read_corrected_journal`.

    Each batch only appends its own rows. Reads select the highest revision and deduplicate, so late,
    split and replayed batches are all safe.
    """
    return Stream(corrections, lambda batch_df, _: record_revisions(store, batch_df))
