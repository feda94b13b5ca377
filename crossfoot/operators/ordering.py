"""Exact ordered computations over groups that are too large for one task.

A window function processes each group in a single task. These operators first range-partition the rows
into roughly equal partitions, identified by `_slice`. Windows run within each partition, and each group's
carry-over from earlier partitions is added afterwards. Only a partition's first group can start earlier, so
there is at most one carry-over row per partition and they are safe to broadcast. Sorts are ascending, nulls first.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    floor,
    inline,
    lead,
    lit,
    log1p,
    spark_partition_id,
    struct,
    when,
)

from crossfoot.functions.money import zero_if_null
from crossfoot.operators.joins import join_on, lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.session import get_shuffle_partitions

# Histogram buckets per factor of e; each bucket is about 3 percent wide.
_BANDS_PER_UNIT = 32


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # The input partition ID breaks ties so that large runs of equal rows can be split. Range boundaries
    # are sampled, so checkpoint to ensure that all consumers see the same partitioning.
    return checkpoint(
        df.withColumn("_slice", spark_partition_id())
        .repartitionByRange(*order_by, "_slice")
        .withColumn("_slice", spark_partition_id())
    )


def _repartition_by_slice(partitioned: DataFrame) -> DataFrame:
    # By default, a window would hash-partition on `_slice`, giving some tasks several slices and others none.
    return partitioned.repartitionById(
        get_shuffle_partitions(partitioned.sparkSession), "_slice"
    )


def _cross_slice_window(by: Sequence[str]) -> WindowSpec:
    # Each group has one row per slice here, so the input is small even when ungrouped. A constant
    # partition expression suppresses Spark's warning about moving all data to a single partition.
    return Window.partitionBy(*(by or [col("_slice") >= 0])).orderBy("_slice")


def _join_carries(
    partitioned: DataFrame, carries: DataFrame, by: Sequence[str]
) -> DataFrame:
    return join_on(
        partitioned, broadcast(carries), ["_slice", *by], "left", null_safe=True
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in `sums`.

    Ties in `order_by` are broken arbitrarily. Nulls count as zero.
    """
    partitioned = _range_partition(df, [*by, *order_by])
    preceding_window = _cross_slice_window(by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carries = (
        partitioned.groupBy("_slice", *by)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            "_slice",
            *by,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in sums
            ),
        )
        .dropna(how="all", subset=[f"_before_{name}" for name in sums])
    )
    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = _repartition_by_slice(partitioned).withColumns(
        {name: F.sum(sums[name]).over(running_window) for name in sums}
    )
    return _join_carries(local_totals, carries, by).select(
        *df.columns,
        *(
            (zero_if_null(name) + zero_if_null(f"_before_{name}")).alias(name)
            for name in sums
        ),
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group."""
    return with_running_totals(df, by, order_by, {"position": lit(1)})


def with_next_key(
    df: DataFrame, by: Sequence[str], key: str, output_col: str
) -> DataFrame:
    """Add the group's next higher `key` as `output_col` (null in the last row). Keys must be unique per group."""
    partitioned = _range_partition(df, [*by, key])
    carries = (
        partitioned.groupBy("_slice", *by)
        .agg(F.min(key).alias("_after"))
        .withColumn("_after", lead("_after").over(_cross_slice_window(by)))
        .dropna(subset="_after")
    )
    slice_window = Window.partitionBy("_slice", *by).orderBy(key)
    local_leads = _repartition_by_slice(partitioned).withColumn(
        output_col, lead(key).over(slice_window)
    )
    return _join_carries(local_leads, carries, by).select(
        *df.columns, coalesce(output_col, "_after").alias(output_col)
    )


def pair_by_position(
    df: DataFrame, by: Sequence[str], is_left: str, order_by: Sequence[str]
) -> DataFrame:
    """Within each group, pair the k-th row of the left side with the k-th row of the right side.

    The boolean column `is_left` identifies each row's side. The result has one row per pair: the `by`
    columns, and the remaining columns of both rows as the structs `left` and `right`. Extra rows on the
    larger side are dropped, so the cost is linear in the group size. Null keys are treated as equal.
    """
    df = checkpoint(df)
    matched_keys = (
        df.groupBy(*by)
        .agg((F.min(is_left) != F.max(is_left)).alias("_both"))
        .filter("_both")
        .drop("_both")
    )
    candidates = lookup(df, checkpoint(matched_keys), by, "left_semi", null_safe=True)
    payload = struct(*(name for name in df.columns if name not in (*by, is_left)))
    return (
        with_row_number(candidates, [*by, is_left], order_by)
        .groupBy(*by, "position")
        .agg(
            F.max(when(col(is_left), payload)).alias("left"),
            F.max(when(~col(is_left), payload)).alias("right"),
        )
        .dropna(subset=["left", "right"])
        .drop("position")
    )


def quantile_position(count: Column, quantile: Fraction) -> Column:
    """Return the 1-based rank of a quantile among `count` ascending values: ceil(count * quantile)."""
    return call_function(
        "div",
        count * quantile.numerator + (quantile.denominator - 1),
        lit(quantile.denominator),
    )


def exact_quantiles(
    df: DataFrame, by: str, value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return `value_count` and one column per quantile for each group. Values must be non-negative and non-null.

    A first pass builds a log-scale histogram, with a few hundred buckets per group. This identifies
    the bucket containing each quantile, so only the values in those buckets need to be sorted.
    """
    bucketed = df.select(
        by, value_col, floor(log1p(value_col) * _BANDS_PER_UNIT).alias("_band")
    )
    group_window = Window.partitionBy(by)
    ranks = (
        struct(
            lit(name).alias("_quantile"),
            (quantile_position(col("value_count"), quantile) - col("_below")).alias(
                "_rank"
            ),
        )
        for name, quantile in quantiles.items()
    )
    target_buckets = (
        bucketed.groupBy(by, "_band")
        .count()
        .withColumn("value_count", F.sum("count").over(group_window))
        .withColumn(
            "_below", F.sum("count").over(group_window.orderBy("_band")) - col("count")
        )
        .select("*", inline(array(*ranks)))
        .filter(col("_rank").between(1, col("count")))
        .select(by, "_band", "value_count", "_quantile", "_rank")
    )
    candidate_counts = (
        lookup(
            bucketed, checkpoint(target_buckets), [by, "_band"], "inner", null_safe=True
        )
        .groupBy(by, "value_count", "_quantile", "_rank", value_col)
        .count()
    )
    return (
        with_running_totals(
            candidate_counts, [by, "_quantile"], [value_col], {"_reached": col("count")}
        )
        .filter(col("_reached") >= col("_rank"))
        .groupBy(by, "value_count")
        .agg(
            *(
                F.min(when(col("_quantile") == name, col(value_col))).alias(name)
                for name in quantiles
            )
        )
    )
