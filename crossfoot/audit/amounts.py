"""Anomaly detection for journal amounts."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    log10,
    ltrim,
    posexplode,
    substring,
)

from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.operators.ordering import exact_quantiles


def find_amount_outliers(
    journal: DataFrame, factor: int = 10, min_lines: int = 20
) -> DataFrame:
    """Return lines whose absolute amount exceeds `factor` times their account's exact 95th percentile.

    Null and zero amounts are ignored, and accounts with fewer than `min_lines` remaining lines are skipped.
    """
    lines = journal.filter(isnotnull("account_number") & (col("amount") != 0)).select(
        "transaction_id", "account_number", "amount", F.abs("amount").alias("magnitude")
    )
    quantiles = {"median_amount": Fraction(1, 2), "p95_amount": Fraction(95, 100)}
    account_stats = exact_quantiles(lines, "account_number", "magnitude", quantiles)
    return (
        lookup(
            lines,
            checkpoint(account_stats.filter(col("value_count") >= min_lines)),
            "account_number",
            "inner",
        )
        .filter(col("magnitude") > col("p95_amount") * factor)
        .drop("magnitude", "value_count")
    )


def compute_leading_digit_distribution(journal: DataFrame) -> DataFrame:
    """Compare the amounts' leading-digit frequencies with Benford's law, returning nine rows per source system."""
    significant_digits = ltrim(F.abs("amount").cast("string"), lit("0."))
    digit_counts = array(
        *(count_if(col("leading") == str(digit)) for digit in range(1, 10))
    )
    source_window = Window.partitionBy("source_system")
    return (
        journal.filter(col("amount") != 0)
        .select("source_system", substring(significant_digits, 1, 1).alias("leading"))
        .groupBy("source_system")
        .agg(digit_counts.alias("counts"))
        .select("source_system", posexplode("counts").alias("digit", "line_count"))
        .withColumn("digit", col("digit") + 1)
        .withColumn(
            "observed_share",
            col("line_count") / F.sum("line_count").over(source_window),
        )
        .withColumn("expected_share", log10(1 + 1 / col("digit")))
        .withColumn(
            "mean_deviation",
            avg(expr("abs(observed_share - expected_share)")).over(source_window),
        )
    )
