"""Update a journal with restated transactions and incremental deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, every, lit, when

from crossfoot.defaults import YEAR
from crossfoot.functions.dates import lenient_day
from crossfoot.functions.evaluation import evaluate_once
from crossfoot.functions.money import total
from crossfoot.migration.balances import (
    filter_with_transaction_id,
    filter_by_transactions,
    exclude_transactions,
)
from crossfoot.migration.quality import migrated_lines
from crossfoot.migration.transform import (
    distinct_account_numbers,
    is_valid,
    join_chart,
    with_day,
)
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.schemas import ACCOUNTS_SCHEMA, BALANCE_TYPE, JOURNAL_COLUMNS

REVISION_COLUMNS = (*JOURNAL_COLUMNS, "revision", "line_no", "is_void")


def get_latest_revisions(corrections: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each transaction's highest revision.

    Void markers are kept as tombstones, so a late-arriving lower revision cannot undo a cancellation.
    """
    max_revisions = checkpoint(
        corrections.groupBy("transaction_id").agg(F.max("revision").alias("revision"))
    )
    rows = corrections.select(*REVISION_COLUMNS)
    return lookup(
        rows, max_revisions, ["transaction_id", "revision"], "left_semi"
    ).distinct()


def apply_revisions(
    journal: DataFrame, revisions: DataFrame, *, store_candidates: bool = False
) -> DataFrame:
    """Upsert or delete whole transactions in the journal, using the output of `get_latest_revisions`.

    Lines that were never restated have `revision` 0. See `selective_lookup` for `store_candidates`.
    """
    if "revision" not in journal.columns:
        journal = journal.withColumn("revision", lit(0))
    restated = revisions.filter(~col("is_void")).select(*JOURNAL_COLUMNS, "revision")
    unchanged = exclude_transactions(
        journal, revisions, store_candidates=store_candidates
    )
    return unchanged.unionByName(restated, allowMissingColumns=True)


def compute_migration_delta(
    journal: DataFrame, accounts: DataFrame, corrections: DataFrame, year: int = YEAR
) -> DataFrame:
    """Compute the changes needed to apply corrections to a target that holds the journal's migrated lines.

    Returns one row per distinct migrated line that changes, with its `action` ("add" or "remove") and
    number of `copies`. Only the corrected transactions are reprocessed.
    """
    revisions = checkpoint(get_latest_revisions(corrections))
    before = migrated_lines(
        checkpoint(filter_by_transactions(journal.select(*JOURNAL_COLUMNS), revisions)),
        accounts,
        year,
    )
    after = migrated_lines(revisions.filter(~col("is_void")), accounts, year)
    net_change = F.sum("change")
    return (
        after.withColumn("change", lit(1))
        .unionByName(before.withColumn("change", lit(-1)))
        .groupBy(*after.columns)
        .agg(
            when(net_change > 0, "add").otherwise("remove").alias("action"),
            F.abs(net_change).alias("copies"),
        )
        .filter(col("copies") > 0)
    )


def find_new_transactions(journal: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the delivered lines whose transaction id is non-null and not already in the journal."""
    # Filter to the delivered ids first, so a small delivery only requires a scan of the large journal.
    existing_ids = filter_by_transactions(
        journal.select("transaction_id"), delivery, store_candidates=True
    )
    return exclude_transactions(filter_with_transaction_id(delivery), existing_ids)


def reconcile(journal: DataFrame, delivery: DataFrame) -> DataFrame:
    """Compare each delivered transaction with the journal and classify it as "new", "same" or "changed".

    Lines are matched one-to-one on day, account number and amount. Unmatched delivery lines count as
    added, and unmatched journal lines as removed.
    """
    incoming = checkpoint(filter_with_transaction_id(delivery).select(*JOURNAL_COLUMNS))
    existing = filter_by_transactions(journal.select(*JOURNAL_COLUMNS), incoming)
    combined = incoming.withColumn("side", lit(1)).unionByName(
        existing.withColumn("side", lit(-1))
    )
    count_diff = col("delivered") - col("stored")
    metrics = {
        "file_lines": F.sum("delivered"),
        "stored_lines": F.sum("stored"),
        "added_lines": total(count_diff, count_diff > 0),
        "removed_lines": total(-count_diff, count_diff < 0),
        "amount_change": total(col("amount") * count_diff).cast(BALANCE_TYPE),
    }
    status = (
        when(F.sum("stored") == 0, "new")
        .when(every(count_diff == 0), "same")
        .otherwise("changed")
    )
    return (
        with_day(combined)
        .groupBy("transaction_id", "day", "account_number", "amount")
        .agg(
            count_if(col("side") > 0).alias("delivered"),
            count_if(col("side") < 0).alias("stored"),
        )
        .groupBy("transaction_id")
        .agg(
            status.alias("status"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
    )


def revalidate_invalid_lines(
    journal: DataFrame, accounts: DataFrame, new_chart: DataFrame, year: int = YEAR
) -> DataFrame:
    """Revalidate the lines that are invalid under `accounts`, using lenient date parsing and `new_chart`.

    `released` is true if the line now passes validation. Account numbers in `new_chart` must be unique.
    """
    invalid = (
        join_chart(with_day(journal), distinct_account_numbers(accounts))
        .filter(~is_valid(year))
        .drop("is_known")
    )
    reparsed = invalid.withColumn(
        "day", evaluate_once(coalesce("day", lenient_day(col("transaction_date"))))
    )
    return join_chart(reparsed, new_chart.select(*ACCOUNTS_SCHEMA.names)).select(
        "transaction_id",
        col("transaction_date").alias("raw_date"),
        col("day").alias("transaction_date"),
        "account_number",
        "account_name",
        "amount",
        is_valid(year).alias("released"),
    )
