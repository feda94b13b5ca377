"""Tests for exact nearest-neighbour search by Hamming distance, checked against brute force."""

import random
import time

import numpy as np
import pytest

from crossfoot.llm.hamming_search import (
    MultiIndex,
    find_nearest_codes,
    find_nearest_rows,
    binarize_vector,
)
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_sorted_rows

CODES_SCHEMA = "id long, code binary"


@pytest.mark.parametrize(
    ("segments", "rows", "k"), [(1, 50, 60), (2, 500, 1), (4, 2000, 10), (8, 300, 5)]
)
def test_multi_index_finds_nearest_rows(segments, rows, k):
    rng = np.random.default_rng(rows)
    codes = rng.integers(2**16, size=(rows, segments), dtype=np.uint16)[
        rng.integers(rows, size=rows)
    ]
    index = MultiIndex(codes)
    for query in [*codes[:10], ~codes[0]]:
        distances = np.bitwise_count(codes ^ query).sum(axis=1)
        expected = np.argsort(distances, kind="stable")[:k]
        assert [array.tolist() for array in index.nearest(query, k)] == [
            expected.tolist(),
            distances[expected].tolist(),
        ]


def test_search_terminates_early_once_top_k_is_confirmed():
    codes = np.random.default_rng(0).integers(2**16, size=(100_000, 4), dtype=np.uint16)
    codes[:8] = codes[0] ^ np.arange(8, dtype=np.uint16)[:, None]
    index = MultiIndex(codes)
    assert index.nearest(codes[0], 4)[0].tolist() == [0, 1, 2, 4]
    assert index.verified < 100


def test_duplicate_codes_do_not_cause_quadratic_runtime():
    codes = np.zeros((200_000, 4), np.uint16)
    codes[1] = 1
    start_time = time.process_time()
    rows, distances = find_nearest_rows(codes, codes, 3)
    assert time.process_time() - start_time < 20
    assert (rows[1].tolist(), distances[1].tolist()) == ([1, 0, 2], [0, 4, 4])
    assert (rows[2:] == [0, 2, 3]).all() and not distances[2:].any()


@pytest.mark.parametrize(("shard_rows", "block_queries"), [(10**6, 10**6), (50, 4)])
def test_search_matches_brute_force_with_many_duplicate_codes(
    spark, shard_rows, block_queries
):
    rng = random.Random(0)
    items = [
        (key, b"equal" if key % 3 == 0 else rng.randbytes(5)) for key in range(300)
    ]
    queries, expected = items[::25], []
    for query_id, query in queries:
        ranked = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), key)
            for key, code in items
        )
        expected += [
            (query_id, rank, key, distance)
            for rank, (distance, key) in enumerate(ranked[:7], 1)
        ]
    tables = (
        with_conflicting_columns(documents(spark, rows, CODES_SCHEMA))
        for rows in (items, queries)
    )
    assert (
        collect_sorted_rows(find_nearest_codes(*tables, 7, shard_rows, block_queries))
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, b"\1"),
        (1, b"\1"),
        (2, b"\1\0\3"),
        (2, b"\7"),
        (3, None),
        (None, b"\1"),
    ]
    edge_case_df = documents(spark, rows, CODES_SCHEMA)
    empty_df = documents(spark, [], CODES_SCHEMA)
    assert collect_sorted_rows(find_nearest_codes(edge_case_df, edge_case_df, 5)) == [
        (1, 1, 1, 0),
        (1, 2, 2, 2),
        (2, 1, 2, 0),
        (2, 2, 1, 2),
    ]
    assert (
        find_nearest_codes(empty_df, edge_case_df, 5).collect()
        == find_nearest_codes(edge_case_df, empty_df, 5).collect()
        == []
    )


def test_binarize_vector_sets_bits_for_positive_values(spark):
    vectors = [
        (1, [0.5, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 1.0]),
        (2, []),
        (3, None),
    ]
    codes_df = documents(spark, vectors, "id long, vector array<float>").select(
        "id", binarize_vector("vector")
    )
    assert collect_sorted_rows(codes_df) == [
        (1, bytes([0b10000100, 0b10000000])),
        (2, None),
        (3, None),
    ]
