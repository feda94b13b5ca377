"""Assignment of orphan lines (lines with a null transaction id) to transactions.

A transaction's lines are normally posted together, so orphans with the same posting timestamp,
source system and day are first matched as one fragment. The remaining lines are matched individually.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    some,
    struct,
    try_add,
    when,
    xxhash64,
)

from crossfoot.audit.imbalances import compute_imbalances
from crossfoot.migration.balances import exclude_transactions
from crossfoot.migration.transform import with_day
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.operators.ordering import pair_by_position, with_row_number


def regroup_orphans(journal: DataFrame, id_offset: int | None = None) -> DataFrame:
    """Propose an `assigned_id` for each line without a transaction id, using the first `method` that applies.

    - "same_posting": its fragment balances a transaction with the same posting timestamp.
    - "new_transaction": its fragment balances on its own. New ids start after `id_offset`, which
      defaults to the journal's highest id.
    - "same_day": the line alone balances a transaction with the same business date.
    - "unassigned": no match was found; the id stays null.

    Every transaction that is assigned lines ends up balanced. Already balanced transactions are never changed.
    """
    if id_offset is None:
        id_offset = journal.agg(F.max("transaction_id")).first()[0] or 0
    value_cols = [name for name in journal.columns if name != "transaction_id"]
    # Order by content hash first, so the nondeterministic id only breaks ties between identical lines.
    line_key = struct(
        xxhash64(*value_cols).alias("hash"),
        monotonically_increasing_id().alias("number"),
    )
    fragment_key = struct("posted_at", "source_system", "day")
    orphans = checkpoint(
        with_day(journal.filter(isnull("transaction_id"))).withColumns(
            {"line": line_key, "fragment": fragment_key}
        )
    )
    imbalances = checkpoint(compute_imbalances(journal, "day", "posted_at"))

    fragment_assignments = _assign_fragments(orphans, imbalances, id_offset)
    joined_orphans = lookup(
        orphans.drop("transaction_id"), fragment_assignments, "fragment"
    )
    line_assignments = _match_incomplete_transactions(
        exclude_transactions(imbalances, fragment_assignments),
        joined_orphans.filter(isnull("method")),
        "line",
        "day",
    )
    fallback_method = when(isnull("same_day_id"), "unassigned").otherwise("same_day")
    return lookup(
        joined_orphans,
        line_assignments.withColumnRenamed("transaction_id", "same_day_id"),
        "line",
    ).select(
        *value_cols,
        coalesce("transaction_id", "same_day_id").alias("assigned_id"),
        coalesce("method", fallback_method).alias("method"),
    )


def _assign_fragments(
    orphans: DataFrame, imbalances: DataFrame, id_offset: int
) -> DataFrame:
    """Return the `transaction_id` and `method` for each `fragment` that can be assigned as a whole."""
    fragments = (
        orphans.filter(isnotnull("posted_at"))
        .groupBy("fragment", "posted_at")
        .agg(
            F.sum("amount").alias("amount"),
            some(col("amount") != 0).alias("moves_money"),
        )
    )
    matched = _match_incomplete_transactions(
        imbalances, fragments, "fragment", "posted_at"
    )
    balanced = with_row_number(
        fragments.filter("amount = 0 AND moves_money"), [], ["fragment"]
    )
    return checkpoint(
        matched.withColumn("method", lit("same_posting"))
        .union(
            balanced.select(
                "fragment", try_add("position", lit(id_offset)), lit("new_transaction")
            )
        )
        .dropna(subset="transaction_id")
    )


def _match_incomplete_transactions(
    imbalances: DataFrame, candidates: DataFrame, id_col: str, join_key: str
) -> DataFrame:
    """Match each candidate, identified by `id_col`, to a transaction with the same `join_key` that it balances."""
    offsets = candidates.filter(col("amount") != 0).select(
        join_key,
        id_col,
        F.abs("amount").alias("amount"),
        (col("amount") < 0).alias("is_debit_heavy"),
    )
    combined = (
        imbalances.select(join_key, "transaction_id", "amount", "is_debit_heavy")
        .unionByName(offsets, allowMissingColumns=True)
        .filter(isnotnull(join_key))
        .withColumn("is_transaction", isnotnull("transaction_id"))
    )
    pairs = pair_by_position(
        combined,
        [join_key, "amount", "is_debit_heavy"],
        "is_transaction",
        ["transaction_id", id_col],
    )
    return checkpoint(pairs.select(f"right.{id_col}", "left.transaction_id"))
