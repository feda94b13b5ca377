"""Data repairs that allow more of a journal to be migrated. Each repair changes only the faulty lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from crossfoot.audit.orphans import regroup_orphans
from crossfoot.chart.renumbering import remap_accounts
from crossfoot.defaults import THRESHOLD_PCT, YEAR
from crossfoot.functions.dates import iso_day, lenient_day
from crossfoot.functions.evaluation import evaluate_once
from crossfoot.functions.money import total
from crossfoot.migration.balances import (
    get_unbalanced_differences,
    filter_with_transaction_id,
    filter_by_transactions,
    with_listed_flag,
    exclude_transactions,
)
from crossfoot.migration.quality import (
    transaction_count_aggs,
    transaction_stats_aggs,
    with_copies,
    with_gate_result,
)
from crossfoot.operators.lineage import checkpoint, observing

# Listed in the order they are applied. The first two are line-level, the last two transaction-level.
REPAIRS = (
    "rewrite_dates",
    "renumber_accounts",
    "restore_ids",
    "drop_unbalancing_copies",
)


def normalize_dates(journal: DataFrame) -> DataFrame:
    """Convert date strings that only the lenient parser accepts to ISO format."""
    raw_date = col("transaction_date")
    normalized_date = when(
        iso_day(raw_date).isNull(), lenient_day(raw_date).cast("string")
    )
    return journal.withColumn(
        "transaction_date", evaluate_once(coalesce(normalized_date, raw_date))
    )


def renumber_accounts(
    journal: DataFrame, mappings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Map retired account numbers to their successors in the chart of accounts."""
    return remap_accounts(journal, mappings, accounts).select(*journal.columns)


def drop_unbalancing_duplicates(journal: DataFrame) -> DataFrame:
    """Deduplicate each unbalanced transaction that balances once its duplicate rows are removed.

    Other duplicates are kept, because a transaction can legitimately contain the same line twice.
    """
    candidates = checkpoint(
        filter_by_transactions(journal, get_unbalanced_differences(journal)).distinct()
    )
    repaired_df = exclude_transactions(
        candidates, get_unbalanced_differences(candidates)
    )
    return exclude_transactions(journal, repaired_df).unionByName(repaired_df)


def restore_ids(journal: DataFrame, new_ids_after: int | None = None) -> DataFrame:
    """Fill in missing transaction ids with those assigned by `regroup_orphans`."""
    assigned_df = regroup_orphans(journal, new_ids_after).withColumnRenamed(
        "assigned_id", "transaction_id"
    )
    return filter_with_transaction_id(journal).unionByName(
        assigned_df.select(*journal.columns)
    )


def _split_and_restore_ids(
    journal: DataFrame, repaired_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `repaired_df` into balanced transactions and all other lines, and apply `restore_ids` to the latter.

    The last two repairs scan their input many times, but only affect that small second set.
    """
    unresolved_df, metrics = observing(
        lambda totals_df: checkpoint(
            totals_df.filter((col("difference") != 0) | isnull("transaction_id"))
        ),
        journal.groupBy("transaction_id").agg(total("amount").alias("difference")),
        F.max("transaction_id").alias("highest_id"),
    )
    flagged_df = with_listed_flag(repaired_df, unresolved_df)
    restored_df = restore_ids(
        checkpoint(flagged_df.filter("is_listed").drop("is_listed")),
        metrics["highest_id"] or 0,
    )
    return flagged_df.filter(~col("is_listed")).drop("is_listed"), checkpoint(
        restored_df
    )


def apply_repairs(
    journal: DataFrame, accounts: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Apply all `REPAIRS` to the journal, preserving its columns."""
    balanced_df, restored_df = _split_and_restore_ids(
        journal, renumber_accounts(normalize_dates(journal), mappings, accounts)
    )
    return balanced_df.unionByName(drop_unbalancing_duplicates(restored_df))


def compute_gate_metrics_by_repair(
    journal: DataFrame,
    accounts: DataFrame,
    mappings: DataFrame,
    year: int = YEAR,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Compute gate metrics before any repair (`step` 0) and after each successive one, in three journal scans."""
    original_cols = {
        "old_date": col("transaction_date"),
        "old_number": col("account_number"),
    }
    repaired_df = renumber_accounts(
        normalize_dates(journal.withColumns(original_cols)), mappings, accounts
    )
    _, restored_df = _split_and_restore_ids(journal, repaired_df.drop(*original_cols))

    step_columns = [
        ("old_date", "old_number"),
        ("transaction_date", "old_number"),
        ("transaction_date", "account_number"),
    ]
    step_structs = (
        struct(
            lit(step).alias("step"),
            col(date_col).alias("transaction_date"),
            col(account_col).alias("account_number"),
        )
        for step, (date_col, account_col) in enumerate(step_columns)
    )
    lines = repaired_df.select("transaction_id", "amount", inline(array(*step_structs)))
    for step, step_df in enumerate(
        [restored_df, drop_unbalancing_duplicates(restored_df)], len(step_columns)
    ):
        lines = lines.union(
            step_df.withColumn("step", lit(step)).select(*lines.columns)
        )

    # A transaction that has an id and balances after the line-level repairs carries over unchanged to all later steps.
    is_resolved = (
        (col("step") == len(step_columns) - 1)
        & col("is_balanced")
        & isnotnull("transaction_id")
    )
    last_step = when(is_resolved, len(REPAIRS)).otherwise(col("step"))
    all_steps_df = journal.sparkSession.range(len(REPAIRS) + 1).select(
        col("id").cast("int").alias("step")
    )
    counts = (
        with_copies(lines, accounts)
        .groupBy("step", "transaction_id")
        .agg(*transaction_stats_aggs(year))
        .withColumn("step", explode(sequence("step", last_step)))
        .unionByName(all_steps_df, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            get(lit(["none", *REPAIRS]), col("step")).alias("repair"),
            *transaction_count_aggs()
        )
    )
    return with_gate_result(counts, threshold_pct)
