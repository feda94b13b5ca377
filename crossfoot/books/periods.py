"""Monthly balances, daily balance statistics and aging for the migrated year.

Lines are pre-aggregated by account and month or day, so no window partition exceeds 366 rows.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_diff,
    element_at,
    explode,
    last_day,
    lead,
    least,
    lit,
    make_date,
    map_from_entries,
    month,
    sequence,
    struct,
    try_element_at,
    when,
)

from crossfoot.defaults import YEAR
from crossfoot.functions.money import zero_if_null, signed_amount, total
from crossfoot.operators.lineage import checkpoint
from crossfoot.schemas import TOTAL_TYPE

# Aging buckets in ascending order, each mapped to its inclusive upper bound in days.
_AGING_BUCKETS = {"age_0_30": 30, "age_31_60": 60, "age_61_90": 90, "age_over_90": None}


def _explode_months() -> Column:
    return explode(sequence(lit(1), lit(12)))


def compute_monthly_balances(clean_lines: DataFrame) -> DataFrame:
    """Compute monthly movements and opening and closing balances, with 12 rows per account that has lines."""
    movements = struct(
        count("*").alias("line_count"),
        F.sum("debit_amount").alias("total_debits"),
        F.sum("credit_amount").alias("total_credits"),
    )
    month_totals = try_element_at("by_month", "month")
    net_change = col("total_debits") - col("total_credits")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("account_number").orderBy("month")
    )
    return (
        clean_lines.groupBy("account_number", month("transaction_date").alias("month"))
        .agg(movements.alias("movements"))
        .groupBy("account_number")
        .agg(
            map_from_entries(collect_list(struct("month", "movements"))).alias(
                "by_month"
            )
        )
        .withColumn("month", _explode_months())
        .withColumns(
            {
                name: zero_if_null(month_totals[name])
                for name in ("line_count", "total_debits", "total_credits")
            }
        )
        .select(
            "account_number",
            "month",
            "line_count",
            (closing_balance - net_change).cast(TOTAL_TYPE).alias("opening_balance"),
            "total_debits",
            "total_credits",
            closing_balance.cast(TOTAL_TYPE).alias("closing_balance"),
        )
    )


def compute_daily_balance_stats(clean_lines: DataFrame, year: int = YEAR) -> DataFrame:
    """Compute the monthly mean, min and max end-of-day balance, with 12 rows per account that has lines."""
    daily_changes = checkpoint(
        clean_lines.groupBy("account_number", col("transaction_date").alias("day")).agg(
            F.sum(signed_amount()).alias("change")
        )
    )
    # Add a row for the first of each month so that no balance interval crosses a month boundary.
    month_starts = (
        daily_changes.select("account_number")
        .distinct()
        .withColumn("month", _explode_months())
        .select("account_number", make_date(lit(year), "month", lit(1)).alias("day"))
    )
    account_window = Window.partitionBy("account_number").orderBy("day")
    interval_end = coalesce(
        lead("day").over(account_window), date_add(last_day("day"), 1)
    )
    balance, days = col("balance"), col("days")
    return (
        daily_changes.join(month_starts, ["account_number", "day"], "full")
        .withColumn(
            "balance",
            zero_if_null(F.sum("change").over(account_window)).cast(TOTAL_TYPE),
        )
        .withColumn("days", date_diff(interval_end, "day"))
        .groupBy("account_number", month("day").alias("month"))
        .agg(
            (F.sum(balance * days) / F.sum(days))
            .cast(TOTAL_TYPE)
            .alias("average_balance"),
            F.min(balance).alias("lowest_balance"),
            F.max(balance).alias("highest_balance"),
            total(days, balance < 0).cast("int").alias("negative_days"),
        )
    )


def age_open_items(clean_lines: DataFrame, year: int = YEAR) -> DataFrame:
    """Split each account's year-end balance into aging buckets by the age of its open items.

    The smaller side (debit or credit) settles the larger in FIFO order. The open items are therefore the
    larger side's most recent ones, up to the balance, so a few cumulative sums per account replace a sort.
    """
    age = date_diff(lit(datetime.date(year, 12, 31)), "transaction_date")

    def cumulative_bucket_totals(side: str) -> Column:
        return array(
            *(
                total(side, None if limit is None else age <= limit)
                for limit in _AGING_BUCKETS.values()
            )
        )

    debits = element_at("debits", -1)
    credits = element_at("credits", -1)
    larger_side = when(debits > credits, col("debits")).otherwise(col("credits"))
    open_amount = F.abs(debits - credits)
    cumulative_open = [
        lit(0),
        *(least(larger_side[i], open_amount) for i in range(len(_AGING_BUCKETS))),
    ]
    return (
        clean_lines.groupBy("account_number", "transaction_date")
        .agg(
            F.sum("debit_amount").alias("debits"),
            F.sum("credit_amount").alias("credits"),
        )
        .groupBy("account_number")
        .agg(
            cumulative_bucket_totals("debits").alias("debits"),
            cumulative_bucket_totals("credits").alias("credits"),
        )
        .filter(debits != credits)
        .select(
            "account_number",
            when(debits > credits, "debit").otherwise("credit").alias("side"),
            open_amount.cast(TOTAL_TYPE).alias("open_amount"),
            *(
                (cumulative_open[i + 1] - cumulative_open[i])
                .cast(TOTAL_TYPE)
                .alias(name)
                for i, name in enumerate(_AGING_BUCKETS)
            ),
        )
    )
