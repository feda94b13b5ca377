"""Streams that incrementally update stored results as journal lines arrive.

Each micro-batch writes only its changes. Results that grow with the journal are stored as changelogs,
which `get_current_unbalanced` and `read_quality_metrics` merge on read. Rows hold cumulative totals, not
deltas, and a group's count only increases, so the row with the highest count is the latest for that group.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    max_by,
    struct,
    when,
)

from crossfoot.defaults import THRESHOLD_PCT, YEAR
from crossfoot.functions.dates import utc_day
from crossfoot.functions.money import debit_credit_totals, total
from crossfoot.migration import balances
from crossfoot.migration.quality import with_gate_result
from crossfoot.migration.transform import enrich_journal, is_valid
from crossfoot.operators.lineage import checkpoint
from crossfoot.schemas import JOURNAL_COLUMNS
from crossfoot.sources.store import Table
from crossfoot.streaming.history import History
from crossfoot.streaming.runner import Stream, append_once, cached


def _get_latest_records(
    changelog: Table, keys: list[str], count_column: str
) -> DataFrame:
    df = changelog.read()
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*df.columns), count_column).alias("row"))
        .select("row.*")
    )


def monitor_unbalanced(journal: DataFrame, changelog: Table) -> Stream:
    """Track unbalanced transactions. Late lines can balance a transaction or unbalance it again.

    A transaction that arrives complete and balanced, as nearly all do, is never written to the changelog.
    """
    changes = (
        journal.withColumn("batch_time", current_timestamp())
        .groupBy("transaction_id")
        .agg(
            *debit_credit_totals(),
            count("*").alias("line_count"),
            F.max("posted_at").alias("last_posted_at"),
            (F.min("batch_time") != F.max("batch_time")).alias("was_seen"),
        )
        .filter(col("was_seen") | (col("total_debits") != col("total_credits")))
        .drop("was_seen")
    )
    return Stream(changes, partial(append_once, changelog), "update")


def get_current_unbalanced(changelog: Table) -> DataFrame:
    """Return the currently unbalanced transactions from the `monitor_unbalanced` changelog.

    To compact the changelog, overwrite it with this result while the stream is stopped.
    """
    return _get_latest_records(changelog, ["transaction_id"], "line_count").filter(
        col("total_debits") != col("total_credits")
    )


def build_quality_monitor_stream(
    journal: DataFrame,
    accounts: DataFrame,
    changelog: Table,
    year: int = YEAR,
    threshold_pct: float = THRESHOLD_PCT,
) -> Stream:
    """Track the invalid record rate per source system and UTC posting day, setting `alert` above the threshold."""
    counts = (
        enrich_journal(journal, accounts)
        .groupBy("source_system", utc_day("posted_at").alias("posting_day"))
        .agg(
            count("*").alias("total_records"),
            count_if(~is_valid(year)).alias("invalid_records"),
        )
    )
    daily_metrics = (
        with_gate_result(counts, threshold_pct)
        .withColumn("alert", ~col("passed"))
        .drop("passed")
    )
    return Stream(daily_metrics, partial(append_once, changelog), "update")


def read_quality_metrics(changelog: Table) -> DataFrame:
    """Return the latest metrics written by `build_quality_monitor_stream`."""
    return _get_latest_records(
        changelog, ["source_system", "posting_day"], "total_records"
    )


def build_account_summary_stream(
    journal: DataFrame,
    accounts: DataFrame,
    summary_table: Table,
    subtotal_history: History,
    year: int = YEAR,
) -> Stream:
    """Maintain the account summary, including each transaction only while it is balanced.

    A late line can add or retract all earlier lines of its transaction. `subtotal_history` therefore
    stores each transaction's subtotals per account name. It uses files because one transaction may be too
    large for a single state entry. Each micro-batch applies changes only for the transactions it contains.
    """

    def store_batch(batch: DataFrame, tag: str) -> None:
        valid_account_name = when(is_valid(year), col("account_name")).alias(
            "account_name"
        )
        new_subtotals = (
            enrich_journal(balances.filter_with_transaction_id(batch), accounts)
            .groupBy(
                "transaction_id", is_valid(year).alias("is_valid"), valid_account_name
            )
            .agg(count("*").alias("line_count"), total("amount").alias("amount"))
        )
        with cached(new_subtotals):
            if not summary_table.has_write(tag):
                summary_table.replace(
                    _compute_updated_summary(
                        summary_table,
                        subtotal_history.near(new_subtotals, new_subtotals, tag),
                        new_subtotals,
                    ),
                    tag,
                )
            subtotal_history.add(new_subtotals, tag)

    return Stream(journal.select(*JOURNAL_COLUMNS), store_batch)


def _counted(subtotals: DataFrame) -> DataFrame:
    """Return the valid subtotals of balanced transactions, in the schema `merge_summaries` expects."""
    balanced_df = balances.exclude_transactions(
        subtotals.filter("is_valid"), balances.get_unbalanced_differences(subtotals)
    )
    return balanced_df.select(
        "account_name", "line_count", col("amount").alias("final_balance")
    )


def _compute_updated_summary(
    summary_table: Table, stored_subtotals: DataFrame, new_subtotals: DataFrame
) -> DataFrame:
    if not summary_table.exists():
        return balances.merge_summaries(_counted(new_subtotals))
    prior_subtotals = checkpoint(
        balances.filter_by_transactions(stored_subtotals, new_subtotals)
    )
    return balances.merge_summaries(
        summary_table.read(),
        _counted(prior_subtotals.unionByName(new_subtotals)),
        without=_counted(prior_subtotals),
    )
