"""Streams that transform journal lines, deduplicate them, or hold them for review."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, unix_micros
from pyspark.sql.types import AtomicType

from crossfoot.defaults import YEAR
from crossfoot.migration.quality import filter_by_validity
from crossfoot.migration.transform import transform
from crossfoot.operators.joins import lookup
from crossfoot.sources.store import Table
from crossfoot.streaming.history import History
from crossfoot.streaming.runner import Stream, append_once, cached


def transform_journal_stream(
    journal: DataFrame,
    accounts: DataFrame,
    valid_table: Table,
    invalid_table: Table,
    year: int = YEAR,
) -> Stream:
    """Transform incoming journal lines and append each to the valid or invalid table."""

    def store_batch(batch: DataFrame, tag: str) -> None:
        append_once(valid_table, filter_by_validity(batch, valid=True), tag)
        append_once(invalid_table, filter_by_validity(batch, valid=False), tag)

    return Stream(transform(journal, accounts, year), store_batch)


def deduplicate_journal_stream(journal: DataFrame, output_table: Table) -> Stream:
    """Append each distinct row once, regardless of how late its duplicates arrive.

    Rows are checked against the state store one at a time, so no task holds its whole partition in memory.
    """
    return Stream(
        _deduplicate_arrow_batches(journal).dropDuplicates(),
        partial(append_once, output_table),
    )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch so that a heavily duplicated row does not skew the shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    # Arrow cannot group by nested types.
    is_flat = all(isinstance(field.dataType, AtomicType) for field in df.schema)
    return df.mapInArrow(deduplicate, df.schema) if is_flat else df


def hold_rejected_lines(
    journal: DataFrame,
    reviews: DataFrame,
    holds_table: Table,
    history_dir: str,
    within_hours: int = 336,
) -> Stream:
    """Append one row for each line and each review that rejects its transaction within `within_hours` of posting.

    Both inputs are streams, and either side may arrive first, with unbounded delay. Both sides are therefore
    persisted under `history_dir`, and each micro-batch is joined to the stored rows with nearby transaction IDs.
    """
    lines = journal.select("transaction_id", "account_number", "amount", "posted_at")
    rejections = reviews.filter("is_rejected").select(
        "transaction_id", "review_id", "reviewed_at"
    )
    line_history, rejection_history = (
        History(holds_table.spark, f"{history_dir}/{side}")
        for side in ("lines", "rejections")
    )
    delay_micros = unix_micros("reviewed_at") - unix_micros("posted_at")
    join_in_window = partial(
        lookup,
        on="transaction_id",
        how="inner",
        where=delay_micros.between(0, within_hours * 3_600_000_000),
    )

    def store_batch(batch: DataFrame, tag: str) -> None:
        with cached(batch):
            new_lines = batch.filter(isnotnull("posted_at")).select(*lines.columns)
            new_rejections = batch.filter(isnotnull("reviewed_at")).select(
                *rejections.columns
            )
            stored_lines = line_history.near(new_rejections, new_lines, tag)
            stored_rejections = rejection_history.near(new_lines, new_rejections, tag)
            held_lines = join_in_window(
                new_lines, new_rejections.union(stored_rejections)
            ).union(join_in_window(stored_lines, new_rejections))
            append_once(
                holds_table,
                held_lines.select("review_id", *lines.columns, "reviewed_at"),
                tag,
            )
            line_history.add(new_lines, tag)
            rejection_history.add(new_rejections, tag)

    combined_df = lines.unionByName(rejections, allowMissingColumns=True)
    return Stream(combined_df.filter(isnotnull("transaction_id")), store_batch)
