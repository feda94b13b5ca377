"""Tests for SimHash fingerprints, the pigeonring filter and near-duplicate clustering, checked against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from crossfoot.llm.pigeonring import PigeonringLayout, find_near_duplicate_pairs
from crossfoot.llm.simhash import drop_near_duplicates, cluster_near_duplicates, simhash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings

UINT64_MASK = 2**64 - 1


def compute_hamming_distance(left, right):
    return ((left ^ right) & UINT64_MASK).bit_count()


def compute_expected_simhash(*shingles):
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        (" \t\n\v\f\r", []),
        ("One", ["one"]),
        ("É\u00a0B  c", ["É\u00a0b c"]),
        ("a b\nc D", ["a b c", "b c d"]),
        ("a a a a b", ["a a a", "a a a", "a a b"]),
    ],
)
def test_fingerprint_bits_require_strict_majority_of_shingles(text, shingles):
    assert simhash(text.encode()) & UINT64_MASK == compute_expected_simhash(*shingles)


@pytest.mark.parametrize(("segments", "max_distance"), [(8, 2), (5, 2), (7, 3), (4, 0)])
def test_every_difference_at_max_distance_has_viable_chain_and_split(
    segments, max_distance
):
    layout = PigeonringLayout(segments, max_distance)
    rules = [
        (
            [
                (layout.mask(start, range(n)), layout.budget(n))
                for n in layout.chain_lengths()
            ],
            layout.split_masks(start),
        )
        for start in range(segments)
    ]
    for bits in combinations(range(64), max_distance):
        difference = sum(1 << bit for bit in bits)
        assert any(
            all(
                (difference & mask).bit_count() <= threshold
                for mask, threshold in chains
            )
            and any(not difference & mask for mask in splits)
            for chains, splits in rules
        )


@pytest.mark.parametrize(("max_distance", "crowded"), [(2, 10**6), (2, 3), (3, 20)])
def test_pairs_match_brute_force(spark, max_distance, crowded):
    rng, values = random.Random(0), set()
    for centre in (0, UINT64_MASK, rng.getrandbits(64)):
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
            for _ in range(200)
        }
    signed_values = sorted(value - (value >> 63 << 64) for value in values)
    expected = [
        (*pair, compute_hamming_distance(*pair))
        for pair in combinations(signed_values, 2)
        if compute_hamming_distance(*pair) <= max_distance
    ]
    fingerprints = documents(spark, zip(signed_values, strict=True), "fingerprint long")
    assert (
        collect_sorted_rows(
            find_near_duplicate_pairs(fingerprints, max_distance, crowded=crowded)
        )
        == expected
    )


@pytest.fixture(scope="module")
def corpus():
    # Consecutive versions differ only slightly, so the first and last are connected only transitively.
    words = generate_text(0, 1500).split()
    versions = [
        (200 - step, " ".join(["edit"] * 2 + words[step * 3 :])) for step in range(60)
    ]
    duplicates = [
        (300 + i, generate_text(1, 50).upper() if i % 2 else generate_text(1, 50))
        for i in range(100)
    ]
    return [
        *EDGE_CASE_DOCUMENTS,
        *versions,
        *duplicates,
        *((500 + seed, generate_text(seed + 20, 60)) for seed in range(40)),
    ]


def compute_expected_groups(rows):
    groups = []
    for doc_id, text in rows:
        fingerprint = simhash((text or "").encode())
        matching_groups = [
            group
            for group in groups
            if any(
                compute_hamming_distance(fingerprint, other) <= 2 for _, other in group
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            [(doc_id, fingerprint), *sum(matching_groups, [])]
        ]
    return [
        (min((key for key, _ in group if key is not None), default=None), group)
        for group in groups
    ]


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
def test_clusters_match_brute_force_and_deduplicate_to_one_row_each(
    spark, corpus, session
):
    groups = compute_expected_groups(corpus)
    docs = with_conflicting_columns(documents(spark, corpus))
    assert any(
        compute_hamming_distance(left, right) > 2
        for _, group in groups
        for _, left in group
        for _, right in group
    )
    with settings(spark, session):
        assert collect_sorted_rows(
            cluster_near_duplicates(docs)
        ) == collect_sorted_rows(
            (*row, min_doc_id) for min_doc_id, group in groups for row in group
        )
        deduplicated_df = drop_near_duplicates(docs)
        assert collect_sorted_rows(
            deduplicated_df.select("doc_id")
        ) == collect_sorted_rows((min_doc_id,) for min_doc_id, _ in groups)
        assert set(
            collect_sorted_rows(deduplicated_df.select("doc_id", "text"))
        ) <= set(corpus)
        assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
