"""Root cause analysis for unbalanced transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, some, when

from crossfoot.migration.balances import (
    get_unbalanced_differences,
    filter_with_transaction_id,
)
from crossfoot.migration.transform import with_day
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.operators.ordering import pair_by_position


def diagnose_imbalances(journal: DataFrame) -> DataFrame:
    """Return each unbalanced transaction with its `difference` and the first matching type of bookkeeping error."""
    amount = col("amount")
    difference = col("difference")
    cause = (
        when(some("has_null"), "null_amount")
        .when(F.max("matches") >= 2, "repeated_line")
        .when(some("has_half"), "sign_flip")
        .when((F.max("highest") <= 0) | (F.min("lowest") >= 0), "one_sided")
        .when(F.abs(difference) * 100 <= 5, "rounding")
        # Transposing two digits or misplacing the decimal point changes a number by a multiple of nine.
        .when(difference * 100 % 9 == 0, "digit_slip")
        .otherwise("other")
    )
    return (
        lookup(
            journal,
            checkpoint(get_unbalanced_differences(filter_with_transaction_id(journal))),
            "transaction_id",
            "inner",
        )
        .groupBy("transaction_id", "difference", "account_number")
        .agg(
            some(amount.isNull()).alias("has_null"),
            count_if(amount == difference).alias("matches"),
            some(amount * 2 == difference).alias("has_half"),
            F.max(amount).alias("highest"),
            F.min(amount).alias("lowest"),
        )
        .groupBy("transaction_id", "difference")
        .agg(cause.alias("cause"))
    )


def compute_imbalances(journal: DataFrame, *min_cols: str) -> DataFrame:
    """Return each unbalanced transaction's absolute imbalance (`amount`) and its direction (`is_debit_heavy`).

    Also includes the per-transaction minimum of each column in `min_cols`, which may include the derived `day`.
    """
    return (
        with_day(filter_with_transaction_id(journal))
        .groupBy("transaction_id")
        .agg(
            F.abs(F.sum("amount")).alias("amount"),
            (F.sum("amount") > 0).alias("is_debit_heavy"),
            *(F.min(name).alias(name) for name in min_cols),
        )
        .filter(col("amount") != 0)
    )


def find_offsetting_pairs(journal: DataFrame) -> DataFrame:
    """Return pairs of transactions with the same earliest date and equal but opposite imbalances.

    This suggests a line was posted under the wrong id. Candidates are matched in ascending id order.
    """
    dated_imbalances = compute_imbalances(journal, "day").filter(isnotnull("day"))
    return pair_by_position(
        dated_imbalances, ["day", "amount"], "is_debit_heavy", ["transaction_id"]
    ).select(
        col("left.transaction_id").alias("debit_heavy_id"),
        col("right.transaction_id").alias("credit_heavy_id"),
        col("day").alias("transaction_date"),
        "amount",
    )
