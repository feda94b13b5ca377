"""Tests for detecting benchmark passages in documents, using a full edit-distance table as the reference."""

import random

import numpy as np
import pytest

from crossfoot.llm import decontamination, qgram_filter
from crossfoot.llm.decontamination import LeakFinder, drop_contaminated, with_leaks
from crossfoot.llm.qgram_filter import MatchRules
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text(1000, 25)
ESSAY = generate_text(1001, 400)


def compute_min_edit_distance(patterns, text):
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    distances = np.zeros((len(patterns), len(text) + 1), int)
    for prefix_length, pattern_chars in enumerate(
        np.array([list(map(ord, pattern)) for pattern in patterns]).T, 1
    ):
        distances[:, 1:] = np.minimum(
            distances[:, :-1] + (code_points != pattern_chars[:, None]),
            distances[:, 1:] + 1,
        )
        distances[:, 0] = prefix_length
        distances = np.minimum.accumulate(distances - offsets, axis=1) + offsets
    return distances.min()


def apply_random_edits(text, num_edits, rng):
    """Apply random deletions, substitutions and insertions to simulate a noisy copy."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", text[pos] + "z"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "limits",
    [{}, {"_CHARS_AT_ONCE": 400, "_HITS_AT_ONCE": 50, "_ALIGNMENTS_AT_ONCE": 16}],
)
@pytest.mark.parametrize("settings", [(80, 10, 20), (30, 5, 12)])
def test_filter_has_no_false_negatives_or_false_positives(
    monkeypatch, settings, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(qgram_filter, name, limit)
    rng = random.Random(3)
    rules = MatchRules(*settings)

    def generate_letters(count):
        return "".join(rng.choices("abc", k=count))

    items = list(enumerate(map(generate_letters, [5, 20, 29, 45, 80, 95, 260])))
    texts = []
    for _, item in items * 10:
        start = rng.randrange(max(1, len(item) - rules.passage_chars))
        passage = item[start : start + rules.passage_chars]
        num_edits = rng.randrange(2 * len(passage) // rules.chars_per_edit + 1)
        texts.append(
            generate_letters(rng.choice([0, 30]))
            + apply_random_edits(passage, num_edits, rng)
            + generate_letters(rng.choice([0, 30]))
        )

    expected = set()
    for text_index, text in enumerate(texts):
        for item_id, item in items:
            starts = (
                range(max(1, len(item) - rules.passage_chars + 1))
                if len(item) >= rules.min_chars
                else ()
            )
            passages = [item[start : start + rules.passage_chars] for start in starts]
            if passages and (
                num_edits := compute_min_edit_distance(passages, text)
            ) <= rules.edits(len(passages[0])):
                expected.add((text_index, item_id, num_edits))
    results = LeakFinder(items, settings).find(texts)
    assert {
        (text_index, leak[0], leak[3])
        for text_index, leaks in enumerate(results)
        for leak in leaks
    } == expected
    assert 20 < len({text_index for text_index, _, _ in expected}) < len(texts)


def test_full_edit_budget_applies_at_every_start_offset():
    item = ESSAY.replace(" ", "")[:300]

    def make_excerpt(start, num_edits):
        """Build a synthetic excerpt with evenly spaced typos."""
        return "".join(
            "z" if pos in range(8, 8 * num_edits + 1, 8) else item[start + pos]
            for pos in range(80)
        )

    finder = LeakFinder([(1, item)], (80, 10, 20))
    starts = range(len(item) - 79)
    results = finder.find([make_excerpt(start, 8) for start in starts])
    assert [[leak[3] for leak in leaks] for leaks in results] == [[8]] * len(starts)
    assert not any(finder.find([make_excerpt(start, 9) for start in starts]))


@pytest.mark.parametrize("block_chars", [10**6, 200])
def test_detects_leaks_at_any_position(spark, block_chars):
    prefix = f"😀 --- {generate_text(0, 40_000)}\n"
    rows = [
        (101, prefix + QUESTION),
        (102, QUESTION.upper().replace(" ", ",\n")),
        (
            103,
            f"{generate_text(1, 30)} {apply_random_edits(QUESTION, 8, random.Random(0))}",
        ),
        (
            104,
            f"{generate_text(2, 30)} {ESSAY[1003:1083]} {generate_text(3, 30)} {QUESTION}",
        ),
        (105, f"{generate_text(4, 30)} {ESSAY[1000:1040]}"),
        (106, ESSAY[1040:1080]),
    ]
    items = [(1, QUESTION), (1, QUESTION), (None, ESSAY), (3, None), (4, ""), (5, "ba")]
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_DOCUMENTS))
    benchmark = documents(spark, items, BENCHMARK_SCHEMA)
    leaks = dict(
        with_leaks(docs, benchmark, block_chars=block_chars)
        .select("doc_id", "leaks")
        .collect()
    )
    leaked_item_ids = {
        doc_id: [leak.item_id for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
        if doc_leaks
    }
    assert leaked_item_ids == {101: [1], 102: [1], 103: [1], 104: [None, 1]}
    assert leaks[101] == [(1, len(prefix), len(prefix) + len(QUESTION), 0)]

    clean_docs = drop_contaminated(docs, benchmark, block_chars=block_chars)
    assert "hashpartitioning" not in get_physical_plan(clean_docs)
    assert get_physical_plan(clean_docs).count("find(") <= 1
    assert collect_sorted_rows(
        clean_docs.select("doc_id", "text")
    ) == collect_sorted_rows(rows[4:] + EDGE_CASE_DOCUMENTS)
    assert_conflicting_columns_preserved(clean_docs)


def test_multi_block_benchmark_is_not_collected_or_broadcast(spark, monkeypatch):
    benchmark = documents(
        spark, [(n, generate_text(500 + n, 25)) for n in range(6)], BENCHMARK_SCHEMA
    )
    docs = documents(
        spark,
        [
            (
                n,
                f"{generate_text(500 + n, 25)} {generate_text(n, 30)} {generate_text(501 + n, 25)}",
            )
            for n in range(9)
        ],
    )
    expected = dict(with_leaks(docs, benchmark).select("doc_id", "leaks").collect())
    assert sum(map(len, expected.values())) == 11
    for target, name in [
        (type(docs), "toLocalIterator"),
        (decontamination, "per_worker"),
    ]:
        monkeypatch.setattr(
            target, name, lambda *_: pytest.fail("the items left the executors")
        )
    assert (
        dict(
            with_leaks(docs, benchmark, block_chars=400)
            .select("doc_id", "leaks")
            .collect()
        )
        == expected
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), documents(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert (
        with_leaks(
            documents(spark, []), documents(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
