"""Skew-tolerant joins of journal lines to account, transaction or file lookup tables."""

import operator
from collections.abc import Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from crossfoot.operators.key_filter import KeyBloomFilter
from crossfoot.operators.lineage import checkpoint, discard, observing
from crossfoot.schemas import unique_column_name
from crossfoot.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    estimate_num_partitions,
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Extra join key that spreads the rows of a single key across several tasks.
_SALT = "_salt"

# A key gets one salt per `_HITS_PER_SALT` sampled rows, i.e. per 200,000 input rows.
_SAMPLE_FRACTION = 0.001
_HITS_PER_SALT = 200
# Maximum number of keys to salt. Any other key accounts for less than 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000
# A stream cannot be sampled in advance, so every key gets a fixed number of salts.
_STREAM_SALTS = 32

_VARIABLE_LENGTH_TYPES = StringType | BinaryType | ArrayType | MapType | StructType


def measure_bytes(table: DataFrame) -> int:
    """Estimate the table's in-memory size in bytes, which compressed file sizes would understate."""
    return observing(discard, table, _bytes_of(table))[1]["bytes"]


def checkpoint_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a table and estimate its size (see `measure_bytes`) in a single pass."""
    checkpointed, metrics = observing(checkpoint, table, _bytes_of(table))
    return checkpointed, metrics["bytes"]


def _bytes_of(table: DataFrame) -> Column:
    row_bytes = lit(8 + 8 * len(table.columns))
    for field in table.schema:
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return coalesce(F.sum(row_bytes), lit(0)).alias("bytes")


def lookup(
    lines: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "left",
    *,
    null_safe: bool = False,
    where: Column | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join `table` to `lines` using the join keys `on`, adding the table's non-key columns.

    A table within the session's broadcast threshold is broadcast to avoid shuffling `lines`.
    A larger table uses a shuffle join, with hot keys salted to mitigate skew.
    The table is read twice, to measure and to join it, so `checkpoint` it if it is expensive to compute.

    Args:
        null_safe: treat null keys as equal.
        where: an additional join condition.
        table_bytes: a precomputed `measure_bytes` result, for repeated joins of same-sized tables.
    """
    spark = lines.sparkSession
    keys = [on] if isinstance(on, str) else list(on)
    size = measure_bytes(table) if table_bytes is None else table_bytes
    threshold = get_broadcast_threshold(spark)
    if size <= threshold:
        return join_on(
            lines, broadcast(table), keys, how, null_safe=null_safe, where=where
        )

    salt = unique_column_name(lines, _SALT)
    lines, table = (
        _salt_all_keys(lines, table, salt)
        if lines.isStreaming
        else _salt_hot_keys(lines, table, keys, salt)
    )
    # Semi and anti joins keep only distinct keys, which hash evenly. If each partition's keys fit in
    # memory, a shuffle hash join avoids sorting `lines`.
    is_membership = how in ("left_semi", "left_anti") and where is None
    table = table.hint(
        "shuffle_hash"
        if is_membership and size <= threshold * get_shuffle_partitions(spark)
        else "merge"
    )
    return join_on(
        lines, table, [*keys, salt], how, null_safe=null_safe, where=where
    ).drop(salt)


def selective_lookup(
    lines: DataFrame,
    table: DataFrame,
    on: str,
    how: JoinType = "left",
    *,
    null_safe: bool = False,
    store_candidates: bool = False,
) -> DataFrame:
    """Run a `lookup` in which only a small fraction of `lines` match. The table is computed once, eagerly.

    If the table is too large to broadcast, `lines` is pre-filtered with a Bloom filter of the table's keys
    so that only candidate matches are shuffled.

    Args:
        store_candidates: `checkpoint` the candidate rows. Otherwise `lines` is scanned twice: to detect hot
            keys among the candidates, and to join them. Best for callers that need every column of
            `lines`, since a checkpoint prevents column pruning.
    """
    table, size = checkpoint_with_size(table)
    join = partial(
        lookup, table=table, on=on, how=how, null_safe=null_safe, table_bytes=size
    )
    can_filter = (
        not lines.isStreaming and lines.schema[on].dataType == table.schema[on].dataType
    )
    if size <= get_broadcast_threshold(lines.sparkSession) or not can_filter:
        return join(lines)
    bloom_filter = KeyBloomFilter(table, [on])
    if not bloom_filter.is_selective:
        return join(lines)
    candidates = bloom_filter.candidates(lines)
    joined = join(checkpoint(candidates) if store_candidates else candidates)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(bloom_filter.others(lines), allowMissingColumns=True)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    *,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on shared column names, optionally null-safe, preserving the left column order."""
    right_keys = {key: unique_column_name(left, f"_right_{key}") for key in keys}
    equal = equal_null if null_safe else operator.eq
    conditions = [
        equal(col(key), col(right_key)) for key, right_key in right_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_keys.values())


def split_for_grouping(lines: DataFrame, key: str) -> list[DataFrame]:
    """Split `lines` into DataFrames with disjoint keys that can each be aggregated by `key` in bounded memory.

    Rows with non-skewed keys are repartitioned, with the partition count based on the row count. Rows with
    hot keys are not, so they are partially aggregated before the shuffle instead of landing in one task.
    """
    num_partitions = estimate_num_partitions(lines.sparkSession, lines.count())
    hot_keys = _find_hot_keys(lines, [key]).select(key)
    if hot_keys.isEmpty():
        return [lines.repartition(num_partitions, key)]
    join_hot_keys = partial(join_on, lines, broadcast(hot_keys), [key], null_safe=True)
    return [
        join_hot_keys("left_anti").repartition(num_partitions, key),
        join_hot_keys("left_semi"),
    ]


def _salt_all_keys(
    lines: DataFrame, table: DataFrame, salt: str
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` column to streaming `lines`, and replicate the much smaller table or stream once per salt."""
    salt_expr = pmod(F.hash(spark_partition_id(), *lines.columns), lit(_STREAM_SALTS))
    return lines.withColumn(salt, salt_expr), table.withColumn(
        salt, _explode_range(lit(_STREAM_SALTS))
    )


def _salt_hot_keys(
    lines: DataFrame, table: DataFrame, keys: list[str], salt: str
) -> tuple[DataFrame, DataFrame]:
    hot_keys = broadcast(_find_hot_keys(lines, keys).toDF(*keys, salt))
    lines, table = (
        join_on(df, hot_keys, keys, "left", null_safe=True) for df in (lines, table)
    )
    num_salts = coalesce(salt, lit(1))
    # Salting by input partition ID also spreads identical rows and, unlike a random salt, is stable across retries.
    return lines.withColumn(salt, spark_partition_id() % num_salts), table.withColumn(
        salt, _explode_range(num_salts)
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _find_hot_keys(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent keys and their salt counts. Sampling affects performance, not correctness."""
    max_salts = 4 * get_shuffle_partitions(lines.sparkSession)
    num_salts = least(ceil(col("_hits") / _HITS_PER_SALT), lit(max_salts)).cast("int")
    return checkpoint(
        lines.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_hits"))
        .filter(col("_hits") > _HITS_PER_SALT)
        .orderBy(desc("_hits"))
        .limit(_MAX_HOT_KEYS)
        .select(*keys, num_salts.alias("_salts"))
    )
