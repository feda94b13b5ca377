"""Test the partitioned ordering operators against window functions and pure Python equivalents."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lead, lit, nvl

from crossfoot.operators.ordering import (
    exact_quantiles,
    pair_by_position,
    with_running_totals,
    with_next_key,
    with_row_number,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, rows_per_task, settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": 9}):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with mostly null `team` keys and many ties on `value`."""
    return spark.range(0, 600, numPartitions=5).selectExpr(
        "id",
        "if(id % 3 = 0, id % 4, NULL) AS team",
        "nullif(id * 7 % 23, 0) - 11 AS value",
    )


@pytest.mark.parametrize("by", [["team"], []])
def test_running_totals_match_window_aggregates(rows, by):
    rows = rows.select(*by, "value")
    running_window = (
        Window.partitionBy(*by)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected_df = rows.select(
        "*",
        count("*").over(running_window),
        F.sum(nvl("value", lit(0))).over(running_window),
    )
    assert_same_rows(
        with_running_totals(rows, by, ["value"], {"n": lit(1), "sum": col("value")}),
        expected_df,
    )


@pytest.mark.parametrize("by", [["team"], []])
def test_next_key_matches_window_lead(rows, by):
    expected_df = rows.withColumn(
        "next", lead("id").over(Window.partitionBy(*by).orderBy("id"))
    )
    assert_same_rows(with_next_key(rows, by, "id", "next"), expected_df)


def test_row_number_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 90_000, numPartitions=18).selectExpr(
        "id div 90000 AS team", "id div 90000 AS value"
    )
    numbered_df = with_row_number(duplicates_df, ["team"], ["value"])
    assert numbered_df.agg(count_distinct("position"), F.max("position")).first() == (
        90_000,
        90_000,
    )
    assert max(rows_per_task(numbered_df)) <= 20_000


def test_pair_by_position_pairs_in_order_and_drops_unmatched_rows(rows):
    input_df = rows.selectExpr("team", "id % 5 = 0 AND id % 4 > 0 AS is_left", "id")
    ids_by_team = {}
    for team, is_left, row_id in input_df.orderBy("id").collect():
        ids_by_team.setdefault(team, {True: [], False: []})[is_left].append(row_id)
    expected = [
        (team, *pair)
        for team, ids in ids_by_team.items()
        for pair in zip(ids[True], ids[False], strict=False)
    ]
    assert_same_rows(
        pair_by_position(input_df, ["team"], "is_left", ["id"]).select(
            "team", "left.id", "right.id"
        ),
        expected,
    )


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.randrange(1000, 1030) for _ in range(400)],
        1: [rng.randrange(10 ** rng.randrange(18)) for _ in range(100)],
        2: [10**17 + offset for offset in range(20)],
        3: [0],
    }
    quantiles = {"median": Fraction(1, 2), "p95": Fraction(95, 100), "top": Fraction(1)}
    input_df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values], "key int, v long"
    )
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(input_df, "key", "v", quantiles), expected)
