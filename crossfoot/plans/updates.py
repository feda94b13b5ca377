"""Updates to a stored ledger after its initial load. Each update is atomic and idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from crossfoot.chart.changes import apply_changes
from crossfoot.defaults import YEAR
from crossfoot.functions.money import zero_if_null
from crossfoot.migration.balances import (
    merge_summaries,
    summarize_with_counts,
    filter_by_transactions,
)
from crossfoot.migration.corrections import (
    REVISION_COLUMNS,
    apply_revisions,
    get_latest_revisions,
    find_new_transactions,
    revalidate_invalid_lines,
)
from crossfoot.operators.lineage import checkpoint
from crossfoot.schemas import BALANCE_TYPE, JOURNAL_COLUMNS
from crossfoot.sources.csv_files import write_csv
from crossfoot.sources.store import Store

# Names of additional tables in the store.
SUMMARY = "account_summary"
UNCORRECTED_SUMMARY = "uncorrected_summary"
RELEASED_LINES = "released_lines"
QUARANTINED_LINES = "quarantined_lines"


def record_revisions(store: Store, corrections: DataFrame) -> None:
    """Append corrections to the store. Revisions are resolved on read, so duplicates and order do not matter."""
    store.revisions.append(corrections.select(*REVISION_COLUMNS))


def read_corrected_journal(store: Store) -> DataFrame:
    """Read the stored journal with all recorded revisions applied, whether or not it has since been rewritten."""
    journal = store.journal.read()
    return (
        apply_revisions(journal, get_latest_revisions(store.revisions.read()))
        if store.revisions.exists()
        else journal
    )


def rewrite_journal(store: Store) -> None:
    """Rewrite the journal's files with the recorded revisions applied. Readers see the old files until it commits."""
    if store.revisions.exists():
        store.revisions.replace(get_latest_revisions(store.revisions.read()))
        store.journal.replace(
            apply_revisions(
                store.journal.read(), store.revisions.read(), store_candidates=True
            )
        )


def merge_into_journal(store: Store, corrections: DataFrame) -> None:
    """Merge corrections into the stored journal, replacing restated transactions and deleting cancelled ones."""
    record_revisions(store, corrections)
    rewrite_journal(store)


def insert_new_transactions(
    store: Store, delivery: DataFrame, quarantine_dir: str
) -> None:
    """Append delivered transactions that are not yet in the stored journal, unless a correction cancelled them.

    Lines without a transaction id are quarantined, because they cannot be deduplicated on redelivery.
    """
    delivery = checkpoint(delivery)
    write_csv(delivery.filter(isnull("transaction_id")), quarantine_dir)
    existing_ids = store.journal.read().select("transaction_id")
    if store.revisions.exists():
        existing_ids = existing_ids.union(
            store.revisions.read().select("transaction_id")
        )
    store.journal.append(find_new_transactions(existing_ids, delivery))


def merge_into_chart(store: Store, changes: DataFrame) -> None:
    """Apply the full change log to the stored chart of accounts, opening, renaming and closing accounts."""
    store.accounts.replace(apply_changes(store.accounts.read(), changes))


def store_summary(
    store: Store, journal: DataFrame, accounts: DataFrame, year: int = YEAR
) -> None:
    """Store the account summary of the uncorrected journal as the baseline for `refresh_summary`."""
    baseline_table = store.table(UNCORRECTED_SUMMARY)
    baseline_table.replace(summarize_with_counts(journal, accounts, year))
    store.table(SUMMARY).replace(baseline_table.read())


def refresh_summary(
    store: Store,
    journal: DataFrame,
    accounts: DataFrame,
    corrections: DataFrame,
    year: int = YEAR,
) -> DataFrame:
    """Incrementally refresh the stored summary with all `corrections` to date, and return the change in each balance.

    Only corrected transactions are re-aggregated: their original totals are subtracted from the
    uncorrected summary and their restated totals are added. `journal`, `accounts` and `year` must
    match those passed to `store_summary`.
    """
    revisions = checkpoint(get_latest_revisions(corrections))
    superseded_lines = checkpoint(
        filter_by_transactions(journal.select(*JOURNAL_COLUMNS), revisions)
    )
    superseded_summary = summarize_with_counts(superseded_lines, accounts, year)
    restated_summary = summarize_with_counts(
        revisions.filter(~col("is_void")), accounts, year
    )
    old_summary = store.table(UNCORRECTED_SUMMARY).read()
    summary_table = store.table(SUMMARY)
    summary_table.replace(
        merge_summaries(old_summary, restated_summary, without=superseded_summary)
    )

    new_summary = summary_table.read().withColumnRenamed("final_balance", "new_balance")
    return (
        old_summary.withColumnRenamed("final_balance", "old_balance")
        .unionByName(new_summary, allowMissingColumns=True)
        .groupBy("account_name")
        .agg(
            F.max("old_balance").alias("old_balance"),
            F.max("new_balance").alias("new_balance"),
        )
        .withColumn(
            "balance_change",
            (zero_if_null("new_balance") - zero_if_null("old_balance")).cast(
                BALANCE_TYPE
            ),
        )
    )


def release_invalid_lines(
    store: Store,
    journal: DataFrame,
    accounts: DataFrame,
    changes: DataFrame,
    year: int = YEAR,
) -> DataFrame:
    """Revalidate invalid lines with lenient date parsing and the updated chart, and return all of them.

    Released and still-quarantined lines each overwrite their own table, so a rerun never releases a line twice.
    """
    revalidated_df = checkpoint(
        revalidate_invalid_lines(
            journal, accounts, checkpoint(apply_changes(accounts, changes)), year
        )
    )
    released_table = store.table(RELEASED_LINES)
    quarantine_table = store.table(QUARANTINED_LINES)
    released_table.replace(revalidated_df.filter(col("released")))
    quarantine_table.replace(revalidated_df.filter(~col("released")))
    return released_table.read().unionByName(quarantine_table.read())
