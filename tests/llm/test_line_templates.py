"""Tests for dropping lines whose template recurs across documents."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from crossfoot.llm import line_templates
from crossfoot.llm.line_templates import (
    WILDCARD,
    TreeSettings,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

MIN_THREE_DOCS_SETTINGS = TreeSettings(min_documents=3)


def remove_template_lines_reference(rows, tree_settings):
    def to_pattern(line):
        return tuple(
            WILDCARD if re.search("[0-9]", token) else token for token in line.split()
        )

    def get_field_keys(tokens):
        return [
            (len(tokens), tokens[: tree_settings.leading_tokens], *field)
            for field in enumerate(tokens)
        ]

    texts_by_pattern = defaultdict(set)
    support = Counter()
    for _, text in rows:
        for line in text.split("\n"):
            texts_by_pattern[to_pattern(line)].add(text)
    texts_by_pattern.pop((), None)
    for tokens, texts in texts_by_pattern.items():
        support.update(dict.fromkeys(get_field_keys(tokens), len(texts)))

    template_by_pattern = {}
    texts_by_template = defaultdict(set)
    for tokens, texts in texts_by_pattern.items():
        supports = [support[field] for field in get_field_keys(tokens)]
        quantile_support = sorted(supports, reverse=True)[
            math.ceil(round(len(tokens) * tree_settings.similarity, 6)) - 1
        ]
        min_support = (
            tree_settings.min_documents
            if quantile_support >= tree_settings.min_documents
            else 2
        )
        is_constant = [
            count >= min_support and 2 * count > quantile_support for count in supports
        ]
        template = tuple(
            token if constant else WILDCARD
            for token, constant in zip(tokens, is_constant, strict=True)
        )
        if quantile_support >= min_support and set(template) != {WILDCARD}:
            template_by_pattern[tokens] = template
            texts_by_template[template] |= texts

    def get_sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            int.from_bytes(xxhash.xxh64_digest(row[1].encode(), 42), signed=True),
        )

    def should_keep_line(line, text):
        template = template_by_pattern.get(to_pattern(line), ())
        texts = texts_by_template[template]
        num_constants = len(template) - template.count(WILDCARD)
        if len(texts) >= tree_settings.min_documents:
            return False
        return len(
            texts
        ) * num_constants < tree_settings.repeated_tokens or text == min(
            texts, key=min_sort_key_by_text.get
        )

    min_sort_key_by_text = {
        row[1]: get_sort_key(row)
        for row in sorted(rows, key=get_sort_key, reverse=True)
    }
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [line for line in lines if should_keep_line(line, text)]
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


def test_variable_fields_become_wildcards(spark):
    def make_text(seed):
        day = ["Monday", "Tuesday", "Friday"][seed % 3]
        return f"Page {seed} of 99\n{generate_text(seed, 30)}\nPosted by user{'x' * seed} on {day} in the news"

    docs = documents(spark, [(seed, make_text(seed)) for seed in range(40)])
    templates = [("Page <*> of <*>", 40), ("Posted by <*> on <*> in the news", 40)]
    assert collect_sorted_rows(find_recurring_templates(docs)) == templates
    assert collect_sorted_rows(drop_recurring_lines(docs)) == [
        (seed, generate_text(seed, 30), 2) for seed in range(40)
    ]


def test_preserves_lines_that_only_resemble_boilerplate(spark):
    shared_prefix = [(seed, f"It was {generate_text(seed, 10)}") for seed in range(20)]
    exact_duplicates = [
        (100 + i, "A much copied story\nwith two lines") for i in range(20)
    ]
    numbers_and_blanks = [
        (200 + seed, f"{seed} 7 8\n\n  \n{generate_text(seed, 9)}")
        for seed in range(20)
    ]
    repeated_within_doc = [(300, "row your boat\n" * 20), (301, "row your boat")]
    rows = [
        *shared_prefix,
        *exact_duplicates,
        *numbers_and_blanks,
        *repeated_within_doc,
    ]
    assert collect_sorted_rows(
        drop_recurring_lines(documents(spark, rows), MIN_THREE_DOCS_SETTINGS)
    ) == [(*row, 0) for row in rows]


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
def test_matches_reference_on_random_lines(spark, session):
    rng = random.Random(1)

    def generate_line():
        return " ".join(
            rng.choices(
                [*"abcdefgh", "7", "x9"],
                [30, 9, 5, 3, 2, 1, 1, 1, 2, 1],
                k=rng.randrange(9),
            )
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(4))) for doc_id in range(150)
    ]
    expected = list(remove_template_lines_reference(rows, MIN_THREE_DOCS_SETTINGS))
    assert 100 < sum(num_dropped for _, _, num_dropped in expected) < 500
    with settings(spark, session):
        assert (
            collect_sorted_rows(
                drop_recurring_lines(documents(spark, rows), MIN_THREE_DOCS_SETTINGS)
            )
            == expected
        )


@pytest.mark.parametrize("crowded_leaf", [2, 200])
def test_longer_lines_need_fewer_repeats_and_first_occurrence_is_kept(
    spark, monkeypatch, crowded_leaf
):
    monkeypatch.setattr(line_templates, "_CROWDED_LEAF", crowded_leaf)
    line_groups = [
        [generate_text(900, 60)] * 2,
        [generate_text(901, 60)] * 3,
        [f"{generate_text(902, 20)} {name}" for name in ("x", "y")],
        ["All rights reserved."] * 7,
    ]
    rows, expected = [], []
    for group in [*line_groups, ["Thanks for reading."] * 6]:
        for index, line in enumerate(group):
            doc_id = len(rows)
            unique_text = generate_text(len(rows), 30)
            rows.append((doc_id, f"{unique_text}\n{line}"))
            expected.append(
                (doc_id, unique_text, 1)
                if index and group in line_groups
                else (*rows[-1], 0)
            )
    exact_duplicate = (99, rows[0][1])
    assert collect_sorted_rows(
        drop_recurring_lines(documents(spark, [*rows, exact_duplicate]))
    ) == [*expected, (*exact_duplicate, 0)]


def test_preserves_edge_case_rows_and_input_columns(spark):
    long_notice = generate_text(0, 20_000)
    rows_with_notice = [
        (doc_id, f"{generate_text(seed, 9)}\r\n{long_notice}")
        for seed, doc_id in enumerate([None, 6, 6], 20)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *rows_with_notice, (50, f" {long_notice} ")]
    result = drop_recurring_lines(
        with_conflicting_columns(documents(spark, rows)), MIN_THREE_DOCS_SETTINGS
    )
    cleaned_rows = [
        (doc_id, text.split("\n")[0], 1) for doc_id, text in rows_with_notice
    ]
    expected = [*((*row, 0) for row in EDGE_CASE_DOCUMENTS), *cleaned_rows, (50, "", 1)]
    assert collect_sorted_rows(
        result.select("doc_id", "text", "dropped_lines")
    ) == collect_sorted_rows(expected)
    assert_conflicting_columns_preserved(result)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_handles_empty_input(spark):
    assert drop_recurring_lines(documents(spark, [])).count() == 0
