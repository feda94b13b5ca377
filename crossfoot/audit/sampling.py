"""Reproducible audit sampling."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from crossfoot.defaults import SEED
from crossfoot.functions.dates import period
from crossfoot.migration.balances import filter_with_transaction_id
from crossfoot.migration.transform import with_day
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.operators.ordering import quantile_position, with_running_totals
from crossfoot.schemas import TOTAL_TYPE

# Hashes are uniformly distributed, so their top bits split even the largest period evenly into 2^14 buckets.
_BUCKET_BITS = 14


def sample_transactions_by_period(
    journal: DataFrame, fraction: Fraction = Fraction(1, 100), seed: int = SEED
) -> DataFrame:
    """Uniformly sample exactly `fraction` of each period's transactions, rounded up.

    Transactions are stratified by the period of their earliest date, and those with the lowest seeded
    hash of their id are selected. Counts per hash bucket limit sorting to the few buckets that are needed.
    """
    transactions = checkpoint(
        with_day(filter_with_transaction_id(journal))
        .groupBy("transaction_id")
        .agg(period(F.min("day")).alias("period"), count("*").alias("line_count"))
    )
    hashed_transactions = transactions.withColumn(
        "lot", xxhash64(lit(seed), "transaction_id")
    ).withColumn("bucket", shiftright("lot", 64 - _BUCKET_BITS))
    period_window = Window.partitionBy("period")
    selected_buckets = (
        hashed_transactions.groupBy("period", "bucket")
        .count()
        .withColumn("period_size", F.sum("count").over(period_window))
        .withColumn(
            "ahead", F.sum("count").over(period_window.orderBy("bucket")) - col("count")
        )
        .withColumn("quota", quantile_position(col("period_size"), fraction))
        .filter(col("ahead") < col("quota"))
    )
    bucket_window = Window.partitionBy("period", "bucket").orderBy(
        "lot", "transaction_id"
    )
    return (
        lookup(
            hashed_transactions,
            checkpoint(selected_buckets),
            ["period", "bucket"],
            "inner",
        )
        .withColumn("draw_no", col("ahead") + row_number().over(bucket_window))
        .filter(col("draw_no") <= col("quota"))
        .select("period", "draw_no", "period_size", "transaction_id", "line_count")
    )


def sample_monetary_units(
    clean_lines: DataFrame,
    interval: Decimal = Decimal("50000.00"),
    start: Decimal = Decimal("25000.00"),
) -> DataFrame:
    """Apply monetary unit sampling to the running debit total, selecting at `start` and every `interval` after it.

    Returns the selected lines with their inclusive running total and number of selection points (`hits`).
    """
    if not 0 < start <= interval:
        raise ValueError("start must be positive and at most the interval")
    order_cols = [
        "transaction_date",
        "transaction_id",
        "account_number",
        "debit_amount",
    ]
    debits = clean_lines.filter(col("debit_amount") > 0).select(*order_cols)
    # Shift the running total so that selection points fall on multiples of the interval.
    end = col("cumulative_amount") + lit(interval - start)
    step = lit(interval)
    hits = call_function("div", end, step) - call_function(
        "div", end - col("debit_amount"), step
    )
    return (
        with_running_totals(
            debits, [], order_cols, {"cumulative_amount": col("debit_amount")}
        )
        .filter(end % step < col("debit_amount"))
        .select(
            col("cumulative_amount").cast(TOTAL_TYPE), *order_cols, hits.alias("hits")
        )
    )
