"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossfoot.llm.personal_data import BASE_KINDS, find_spans, mask_pii, with_pii_spans
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"a_@.-+ (019é😀٣",
    "255",
    "256",
    "1.2",
    ".3.4",
    "a@b.c",
    "4111 1111",
    "4111111111111111",
    "+49 30",
]


def find_base_spans_reference(text):
    def extract_digits(candidate):
        return [int(char) for char in re.findall("[0-9]", candidate)]

    def is_valid_card(candidate):
        doubled = [
            digit * 2 if index % 2 else digit
            for index, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return (
            16 <= len(doubled) <= 19
            and sum(value - 9 * (value > 9) for value in doubled) % 10 == 0
        )

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_spans_match_regex_reference(text):
    actual = [
        (span.kind, span.start, span.end)
        for span in find_spans(text)
        if span.kind in BASE_KINDS
    ]
    assert actual == find_base_spans_reference(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("DE89370400440532013000.", [("iban", "DE89370400440532013000")]),
        ("GB82 WEST 1234 5698 7654 33", []),
        (
            "4111-1111-1111-1111 or 4111-1111-1111-1112",
            [("card", "4111-1111-1111-1111")],
        ),
        ("my Amex: 3782 822463 10005", [("short_card", "3782 822463 10005")]),
        ("counted 378282246310005 grains", []),
        ("SSN 078-05-1120, not 000-05-1120", [("ssn", "078-05-1120")]),
        ("part 078-05-1120", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("call about order 202-555-0143", []),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        (
            "from 2001:db8::8a2e:370:7334 at 1230:45:59",
            [("ipv6", "2001:db8::8a2e:370:7334")],
        ),
    ],
)
def test_validates_spans_by_checksum_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_spans(text)
    ] == expected


def test_context_adjusts_score_without_dropping_base_span():
    scores = [
        find_spans(f"{word} 192.0.2.1")[0].score
        for word in ("version", "see", "server")
    ]
    assert scores == [0.35, 0.6, 0.95]


@pytest.mark.parametrize("piece", ["a", "7", "4 ", "1.", "a@", "+1 ", "abcd:"])
def test_long_repetitive_input_takes_linear_time(piece):
    start_time = time.process_time()
    find_spans(piece * 200_000 + ".1.1.1 @")
    assert time.process_time() - start_time < 10


def test_scans_and_masks_full_text_of_every_row(spark):
    prefix = "😀 " * 50_000
    docs = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_DOCUMENTS, (20, f"{prefix}x@192.0.2.1, +44 20 7946 0958")],
        )
    )
    spans = (
        with_pii_spans(docs).selectExpr("doc_id", "inline(personal_data)").drop("score")
    )
    expected = [("email", 0, 11), ("ip", 2, 11), ("phone", 13, 29)]
    assert collect_sorted_rows(spans) == [
        (20, kind, len(prefix) + start, len(prefix) + end)
        for kind, start, end in expected
    ]
    masked_df = mask_pii(docs)
    assert collect_sorted_rows(
        masked_df.select("doc_id", "text")
    ) == collect_sorted_rows([*EDGE_CASE_DOCUMENTS, (20, f"{prefix}<EMAIL>, <PHONE>")])
    assert_conflicting_columns_preserved(masked_df)
    assert with_pii_spans(documents(spark, [])).collect() == []


def test_detects_pii_in_text_without_digits(spark):
    masked_df = mask_pii(documents(spark, [(1, "from fdab:beef::cafe today")]))
    assert masked_df.first().text == "from <IPV6> today"
