"""Reconciliation controls that explain differences between the source journal and the migrated ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from crossfoot.defaults import YEAR
from crossfoot.functions.money import credit, debit, total
from crossfoot.migration.balances import (
    get_unbalanced_differences,
    filter_with_transaction_id,
    with_listed_flag,
)
from crossfoot.migration.transform import (
    enrich_journal,
    distinct_account_numbers,
    in_year,
    is_valid,
    join_chart,
    with_day,
)
from crossfoot.schemas import BALANCE_TYPE, TOTAL_TYPE


def control_totals(
    journal: DataFrame, accounts: DataFrame, year: int = YEAR
) -> DataFrame:
    """Compute line counts and signed amounts per account number, for the source and each migration outcome.

    Every row satisfies source + extra = invalid + unbalanced + migrated, where extra is the join
    fan-out from duplicate account numbers in the chart of accounts.
    """
    grouped_totals = (
        with_day(with_listed_flag(journal, get_unbalanced_differences(journal)))
        .groupBy("account_number", in_year(year).alias("in_year"), "is_listed")
        .agg(count("*").alias("lines"), total("amount").alias("amount"))
        .join(accounts.groupBy("account_number").count(), "account_number", "left")
    )
    copies = coalesce("count", lit(1))
    valid = col("in_year") & isnotnull("count")
    weights = {
        "source": lit(1),
        "extra": copies - 1,
        "invalid": when(~valid, copies),
        "unbalanced": when(valid & col("is_listed"), copies),
        "migrated": when(valid & ~col("is_listed"), copies),
    }
    aggregations = []
    for category, weight in weights.items():
        aggregations.append(total(weight * col("lines")).alias(f"{category}_lines"))
        aggregations.append(
            total(weight * col("amount")).cast(TOTAL_TYPE).alias(f"{category}_amount")
        )
    return grouped_totals.groupBy("account_number").agg(*aggregations)


def find_partially_valid_transactions(
    journal: DataFrame, accounts: DataFrame, year: int = YEAR
) -> DataFrame:
    """Return the balanced transactions that have both valid and invalid lines.

    The sum of their `leaked_amount` equals the net imbalance of the final balances.
    """
    return (
        enrich_journal(filter_with_transaction_id(journal), accounts)
        .groupBy("transaction_id")
        .agg(
            count_if(is_valid(year)).alias("valid_lines"),
            count_if(~is_valid(year)).alias("invalid_lines"),
            total("amount", is_valid(year)).cast(BALANCE_TYPE).alias("leaked_amount"),
            total("amount").alias("difference"),
        )
        .filter("difference = 0 AND valid_lines > 0 AND invalid_lines > 0")
        .drop("difference")
    )


def build_suspense_lines(
    journal: DataFrame, accounts: DataFrame, year: int = YEAR
) -> DataFrame:
    """Build one offsetting suspense line for each transaction whose valid lines do not balance.

    The suspense line uses the latest date among the transaction's valid lines.
    """
    return (
        join_chart(
            with_day(filter_with_transaction_id(journal)),
            distinct_account_numbers(accounts),
        )
        .filter(is_valid(year))
        .groupBy("transaction_id")
        .agg(F.max("day").alias("transaction_date"), (-F.sum("amount")).alias("amount"))
        .filter(col("amount") != 0)
        .select(
            "transaction_id",
            "transaction_date",
            debit().alias("debit_amount"),
            credit().alias("credit_amount"),
        )
    )
