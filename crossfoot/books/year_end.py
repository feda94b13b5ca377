"""Financial statements and the year-end close."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    month,
    negate,
    sequence,
    try_add,
    try_subtract,
    when,
)

from crossfoot.books.statements import get_booked_lines, compute_trial_balance
from crossfoot.chart.types import RESULT_TYPES, UNCLASSIFIED, with_account_type
from crossfoot.defaults import RETAINED_EARNINGS_ACCOUNT, YEAR
from crossfoot.functions.money import total
from crossfoot.operators.lineage import checkpoint
from crossfoot.schemas import KEY_TYPE, TOTAL_TYPE
from crossfoot.sources.store import Table


def build_monthly_statements(
    journal: DataFrame, accounts: DataFrame, account_types: DataFrame, year: int = YEAR
) -> DataFrame:
    """Build the income statement and month-end balance sheet from `get_booked_lines`, with one row per month.

    Each figure is positive on its normal balance side. `difference` is the balance sheet imbalance caused
    by lines without a valid date or a known account.
    """
    # Assign prior-year lines to month 0.
    booking_month = (
        when(F.year("day") == year, month("day")).otherwise(0).alias("booked_in")
    )
    movements = (
        get_booked_lines(journal)
        .filter(F.year("day") <= year)
        .groupBy("account_number", booking_month)
        .agg(F.sum("amount").alias("amount"))
        .join(accounts, "account_number", "left_semi")
    )
    months = journal.sparkSession.range(1, 13, numPartitions=1).select(
        col("id").cast("int").alias("month")
    )

    def sum_to_date(*type_names: str) -> Column:
        return total("amount", col("account_type").isin(*type_names))

    def sum_for_month(*type_names: str) -> Column:
        return total(
            "amount",
            col("account_type").isin(*type_names) & (col("booked_in") == col("month")),
        )

    agg_exprs = {
        "income": -sum_for_month("income"),
        "expenses": sum_for_month("expense"),
        "net_result": -sum_for_month(*RESULT_TYPES),
        "assets": sum_to_date("asset"),
        "unclassified": sum_to_date(UNCLASSIFIED),
        "liabilities": -sum_to_date("liability"),
        "equity": -sum_to_date("equity"),
        "accumulated_result": -sum_to_date(*RESULT_TYPES),
        "difference": total("amount"),
    }
    return (
        with_account_type(movements, account_types)
        .withColumn("month", explode(sequence(greatest("booked_in", lit(1)), lit(12))))
        .unionByName(months, allowMissingColumns=True)
        .groupBy("month")
        .agg(*(expr.cast(TOTAL_TYPE).alias(name) for name, expr in agg_exprs.items()))
    )


def close_books(
    journal: DataFrame,
    accounts: DataFrame,
    account_types: DataFrame,
    closing_table: Table,
    year: int = YEAR,
    retained_earnings: int = RETAINED_EARNINGS_ACCOUNT,
) -> DataFrame:
    """Post the transaction that closes the income and expense accounts to retained earnings.

    It is written to `closing_table` as journal lines dated December 31, with an ID unused in both that table
    and `journal`, and replaces any previous close of the same year. Prior-year closes are included in the
    balances. Returns the post-closing trial balance: account_type, balance_before, closing_amount and
    balance_after per account. The retained earnings account is always present and classified as equity.
    """
    spark = journal.sparkSession
    closing_date = f"{year:04d}-12-31"
    account_col = col("account_number")
    amounts = compute_trial_balance(journal, accounts, year).select(
        account_col, col("closing_balance").alias("amount")
    )
    used_ids = journal.select("transaction_id")
    other_year_entries = None
    if closing_table.exists():
        other_year_entries = closing_table.read().filter(
            col("transaction_date") != closing_date
        )
        amounts = amounts.union(
            other_year_entries.filter(col("transaction_date") < closing_date).select(
                account_col, "amount"
            )
        )
        used_ids = used_ids.union(other_year_entries.select("transaction_id"))

    retained_earnings_key = lit(retained_earnings).cast(KEY_TYPE)
    amounts = amounts.union(
        spark.range(0, 1, numPartitions=1).select(retained_earnings_key, lit(0))
    )
    type_expr = when(account_col == retained_earnings_key, "equity").otherwise(
        col("account_type")
    )
    classified_amounts = checkpoint(
        with_account_type(amounts, account_types).withColumn("account_type", type_expr)
    )
    pnl_amounts = classified_amounts.filter(col("account_type").isin(*RESULT_TYPES))
    balance_before = total("amount")
    closing_amount = total("closing")
    post_closing_balances = checkpoint(
        pnl_amounts.select(
            account_col, "account_type", negate("amount").alias("closing")
        )
        .union(pnl_amounts.select(retained_earnings_key, lit("equity"), "amount"))
        .unionByName(classified_amounts, allowMissingColumns=True)
        .groupBy(account_col, "account_type")
        .agg(
            balance_before.cast(TOTAL_TYPE).alias("balance_before"),
            closing_amount.cast(TOTAL_TYPE).alias("closing_amount"),
            (balance_before + closing_amount).cast(TOTAL_TYPE).alias("balance_after"),
        )
    )
    closing_entries = post_closing_balances.filter(col("closing_amount") != 0).select(
        lit(_find_unused_id(used_ids)).cast(KEY_TYPE).alias("transaction_id"),
        lit(closing_date).alias("transaction_date"),
        account_col,
        col("closing_amount").alias("amount"),
    )
    closing_table.replace(
        closing_entries
        if other_year_entries is None
        else other_year_entries.union(closing_entries)
    )
    return post_closing_balances


def _find_unused_id(used_ids: DataFrame) -> int:
    """Return the maximum transaction ID plus one (at least 1), or an unused lower ID on overflow."""
    next_id = used_ids.agg(
        try_add(greatest(F.max("transaction_id"), lit(0)), lit(1))
    ).first()[0]
    if next_id is None:
        return (
            used_ids.select(try_subtract("transaction_id", lit(1)))
            .subtract(used_ids)
            .dropna()
            .first()[0]
        )
    return next_id
