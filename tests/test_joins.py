"""Test that `lookup` matches a plain join under every join strategy and mitigates key skew."""

import pytest
from pyspark.sql.functions import expr, lit

from crossfoot.operators.intervals import lookup_as_of
from crossfoot.operators.joins import lookup, selective_lookup
from tests.support import (
    LARGE_DATA_CONF,
    BROADCAST_THRESHOLD_KEY,
    assert_same_rows,
    get_physical_plan,
    rows_per_task,
    settings,
)


@pytest.mark.parametrize(
    "limit, strategy",
    [("1KB", "BroadcastHashJoin"), (50, "ShuffledHashJoin"), (-1, "SortMergeJoin")],
)
@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, how, null_safe, limit, strategy):
    lines_df = spark.sql(
        "VALUES (1, 'a'), (1, 'a'), (2, 'b'), (NULL, 'c'), (3, 'd') AS lines(key, line)"
    )
    lookup_df = spark.sql(
        "VALUES (1, 'x'), (1, 'y'), (NULL, 'z'), (3, NULL), (4, 'w') AS facts(key, fact)"
    )
    join_condition = (
        lines_df.key.eqNullSafe(lookup_df.key)
        if null_safe
        else lines_df.key == lookup_df.key
    )
    expected_df = lines_df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        joined_df = lookup(lines_df, lookup_df, "key", how, null_safe=null_safe)
        requires_sort_merge = strategy == "ShuffledHashJoin" and how in (
            "inner",
            "left",
        )
        assert (
            "SortMergeJoin" if requires_sort_merge else strategy
        ) in get_physical_plan(joined_df)
        assert_same_rows(joined_df, expected_df)


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_selective_lookup_matches_unfiltered_lookup(spark, how, null_safe):
    lines_df = spark.range(3000).selectExpr(
        "nullif(id % 1000, 5) AS key", "id AS _salt", "id AS _word"
    )
    lookup_df = spark.range(0, 2000, 7).selectExpr("nullif(id, 7) AS key", "id AS fact")
    expected = lookup(lines_df, lookup_df, "key", how, null_safe=null_safe).toArrow()
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            selective_lookup(lines_df, lookup_df, "key", how, null_safe=null_safe),
            expected,
        )


@pytest.mark.parametrize(
    "how, null_safe", [("left", False), ("left_semi", False), ("left_anti", True)]
)
def test_store_candidates_preserves_null_keys_and_duplicates(spark, how, null_safe):
    lines_df = spark.range(3000).selectExpr(
        "nullif(id % 1000, 5) AS key", "nullif(id % 4, 0) AS value"
    )
    lookup_df = spark.range(0, 4000, 7).selectExpr(
        "nullif(id % 1400, 7) AS key", "id AS fact"
    )
    expected = lookup(lines_df, lookup_df, "key", how, null_safe=null_safe).toArrow()
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            selective_lookup(
                lines_df,
                lookup_df,
                "key",
                how,
                null_safe=null_safe,
                store_candidates=True,
            ),
            expected,
        )
        assert selective_lookup(
            lines_df.limit(0),
            lookup_df,
            "key",
            how,
            null_safe=null_safe,
            store_candidates=True,
        ).isEmpty()


def test_store_candidates_distributes_hot_key_across_tasks(spark):
    lines_df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(
        "if(id % 10 > 0, 7, id) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS fact")
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": 16}):
        partition_sizes = rows_per_task(
            selective_lookup(lines_df, lookup_df, "key", store_candidates=True)
        )
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 500_000


@pytest.mark.parametrize(
    "rows, name, fits",
    [(100, "short", True), (100, "long" * 100, False), (1000, "", False)],
)
def test_broadcast_threshold_accounts_for_row_count_and_string_length(
    spark, rows, name, fits
):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "10k"}):
        plan = get_physical_plan(
            lookup(
                spark.range(5), spark.range(rows).withColumn("name", lit(name)), "id"
            )
        )
    assert ("SortMergeJoin" not in plan) is fits


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_hot_key_when_table_is_too_large_to_broadcast(
    spark, hot_key
):
    lines_df = spark.range(0, 3_000_000, numPartitions=16).selectExpr(
        f"if(id % 10 > 0, {hot_key}, id % 1000) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS fact")
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": 16}):
        joined_df = lookup(lines_df, lookup_df, "key")
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        partition_sizes = rows_per_task(joined_df)
    assert sum(partition_sizes) == 3_000_000
    assert max(partition_sizes) < 1_000_000


def test_as_of_lookup_matches_range_join_on_long_irregular_history(spark):
    versions_df = (
        spark.range(60)
        .filter("id % 7 <> 3")
        .selectExpr(
            "1 AS key",
            "timestamp_millis(nullif(id, 0) * id * id) AS valid_from",
            "timestamp_millis((nullif(id, 59) + 1) * (id + 1) * (id + 1)) AS valid_to",
            "id AS version",
        )
    )
    lines_df = spark.range(-500, 220_000, 125).selectExpr(
        "1 AS key", "timestamp_millis(nullif(id, 0)) AS at"
    )
    is_effective = expr(
        "at >= coalesce(valid_from, at) AND (at < valid_to OR valid_to IS NULL)"
    )
    expected_df = lines_df.join(versions_df.drop("key"), is_effective, "left")
    assert_same_rows(lookup_as_of(lines_df, versions_df, "key", "at"), expected_df)
