"""Approximate statistics from mergeable sketches and samples, which keep shuffles small at any journal size."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    month,
    percentile_approx,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from crossfoot.defaults import SEED, THRESHOLD_PCT, YEAR
from crossfoot.functions.money import percentage
from crossfoot.migration.balances import filter_with_transaction_id
from crossfoot.migration.transform import in_year, is_valid, join_chart, with_day
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.operators.ordering import exact_quantiles
from crossfoot.schemas import AMOUNT_TYPE

# 2^14 registers give a relative standard error of 0.8 percent.
_HLL_BITS = 14

_QUANTILES = {"p50": Fraction(1, 2), "p90": Fraction(9, 10), "p99": Fraction(99, 100)}
# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Amounts below this magnitude have at most 15 digits, so they round-trip through a double without loss.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13

# With this many counters, a count is overestimated by at most 0.022 percent of all lines.
_MAX_ITEMS_TRACKED = 10_000
# Per-partition sketches are first merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256

# The z-score for a two-sided 95 percent confidence interval.
_Z_SCORE_95 = 1.96


def estimate_distinct_transactions(journal: DataFrame, year: int = YEAR) -> DataFrame:
    """Return the exact line count and approximate distinct transaction count per account and month.

    Month 0 is the yearly rollup. It merges the monthly HyperLogLog sketches, so it needs no extra scan.
    """
    return (
        with_day(
            filter_with_transaction_id(journal).filter(isnotnull("account_number"))
        )
        .filter(in_year(year))
        .groupBy("account_number", month("day").alias("month"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("transaction_id", _HLL_BITS).alias("sketch"),
        )
        .withColumn("month", explode(array("month", lit(0))))
        .groupBy("account_number", "month")
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_transactions"),
        )
    )


def estimate_amount_quantiles(journal: DataFrame) -> DataFrame:
    """Return each account's non-null amount count and the approximate median, p90 and p99 of its absolute amounts.

    Each quantile is an observed value. The sketch stores doubles, so the few accounts whose
    quantiles exceed double precision fall back to an exact computation.
    """
    lines = journal.filter(isnotnull("amount")).select(
        "account_number", F.abs("amount").alias("magnitude")
    )
    probabilities = [float(quantile) for quantile in _QUANTILES.values()]
    approx_quantiles = checkpoint(
        lines.groupBy("account_number").agg(
            count("*").alias("line_count"),
            percentile_approx(
                col("magnitude").cast("double"), probabilities, _RANK_ACCURACY
            ).alias("found"),
        )
    )
    fits_in_double = array_max("found") < _MAX_EXACT_DOUBLE_AMOUNT
    estimates = approx_quantiles.filter(fits_in_double).select(
        "account_number",
        "line_count",
        *(
            col("found")[index].cast(AMOUNT_TYPE).alias(name)
            for index, name in enumerate(_QUANTILES)
        ),
    )
    fallback_accounts = approx_quantiles.filter(~fits_in_double).select(
        "account_number"
    )
    if fallback_accounts.isEmpty():
        return estimates
    fallback_lines = lookup(
        lines, fallback_accounts, "account_number", "left_semi", null_safe=True
    )
    return estimates.union(
        exact_quantiles(fallback_lines, "account_number", "magnitude", _QUANTILES)
    )


def estimate_frequent_amounts(journal: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return absolute amounts with an estimated frequency of at least 1 / `one_in` among non-zero amounts.

    The frequent-items sketch never undercounts, so there are no false negatives.
    """
    if not 0 < one_in <= _MAX_ITEMS_TRACKED // 5:
        raise ValueError(f"one_in must be between 1 and {_MAX_ITEMS_TRACKED // 5}")
    return (
        journal.filter(col("amount") != 0)
        .select(
            F.abs("amount").alias("magnitude"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            count("*").alias("lines"),
            _approx_top_k("accumulate", "magnitude").alias("sketch"),
        )
        # Merging zero sketches fails. Unlike a global aggregate, grouping by a constant yields no row on empty input.
        .groupBy(lit(True))
        .agg(
            F.sum("lines").alias("total_lines"),
            _approx_top_k("combine", "sketch").alias("sketch"),
        )
        .select(
            inline(_approx_top_k("estimate", "sketch")).alias(
                "magnitude", "approx_count"
            ),
            "total_lines",
        )
        .filter(col("approx_count") * one_in >= col("total_lines"))
    )


def _approx_top_k(step: str, column: str) -> Column:
    return call_function(f"approx_top_k_{step}", col(column), lit(_MAX_ITEMS_TRACKED))


def estimate_quality_gate(
    journal: DataFrame,
    accounts: DataFrame,
    fraction: float = 0.01,
    seed: int = SEED,
    year: int = YEAR,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Estimate the percentage of invalid lines from a sample, with a 95 percent Wilson confidence interval.

    The `verdict` is "pass" or "fail" if the whole interval is on one side of the threshold, otherwise "unsure".
    """
    # Sample after the account join so duplicated rows are sampled independently. Only sampled dates are parsed.
    lines = join_chart(
        journal.select("transaction_date", "account_number"),
        accounts.select("account_number"),
    )
    counts = with_day(lines.sample(fraction, seed)).agg(
        count("*").alias("sample_size"),
        count_if(~is_valid(year)).alias("sample_invalid"),
    )
    sample_size = col("sample_size")
    invalid_count = col("sample_invalid")
    center = (invalid_count + _Z_SCORE_95**2 / 2) / (sample_size + _Z_SCORE_95**2)
    margin = (
        _Z_SCORE_95
        * sqrt(
            invalid_count * (1 - try_divide(invalid_count, sample_size))
            + _Z_SCORE_95**2 / 4
        )
        / (sample_size + _Z_SCORE_95**2)
    )
    lower_bound = col("low_pct")
    upper_bound = col("high_pct")
    return counts.withColumns(
        {
            "estimated_pct": percentage(invalid_count, sample_size),
            "low_pct": when(
                sample_size > 0, greatest(100 * (center - margin), lit(0.0))
            ),
            "high_pct": when(
                sample_size > 0, least(100 * (center + margin), lit(100.0))
            ),
        }
    ).withColumn(
        "verdict",
        when(upper_bound <= threshold_pct, "pass")
        .when(lower_bound > threshold_pct, "fail")
        .otherwise("unsure"),
    )
