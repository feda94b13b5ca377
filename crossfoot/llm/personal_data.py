"""Detect and mask personally identifiable information (PII) in text.

A regex finds candidate spans, a validator (Luhn, mod-97, range checks) filters them, and context
words raise or lower their scores. Spans of the base kinds are always reported. The other kinds are
more easily confused with ordinary numbers, so they are reported only if they reach a minimum score.
"""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from crossfoot.llm.batches import text_or_empty

BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_CUE_BONUS, _COUNTER_CUE_PENALTY = 0.35, 0.25
# Context words that suggest a number is a non-personal identifier.
_IDENTIFIER_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku ticket tracking version".split()
)
_CARD_CONTEXT_WORDS = frozenset(
    "amex card carte credit debit diners karte kreditkarte mastercard tarjeta visa".split()
)
_PHONE_CONTEXT_WORDS = frozenset(
    "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone".split()
)
_IP_CONTEXT_WORDS = frozenset("address client host ip login server".split())
_WORD = regex.compile(r"\p{L}+")
# Every PII span contains a match for this pattern. Most texts have none and can skip the full scan.
_PREFILTER_PATTERN = "[0-9@]|:[A-Fa-f]*:"


@dataclass(frozen=True)
class Span:
    """A detected PII span, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """The pattern, validator, base score and context words for one kind of PII."""

    kind: str
    pattern: "regex.Pattern"
    is_valid: Callable[[str], bool]
    score: float
    cues: frozenset[str]


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match: str, min_digits: int, max_digits: int) -> bool:
    """Return whether the digit count is within range and the Luhn checksum is valid."""
    digits = _extract_digits(match)
    checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return min_digits <= len(digits) <= max_digits and checksum % 10 == 0


def passes_mod_97(match: str) -> bool:
    """Return whether the match has a valid IBAN length and check digits (ISO 13616)."""
    iban = match.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_ipv4(match: str) -> bool:
    # Four significant digits are already out of range; truncate there because int() rejects very long inputs.
    return all(int(octet.lstrip("0")[:4] or "0") <= 255 for octet in match.split("."))


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(bool(group) for group in match.split(":")) >= 3


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# (*SKIP) resumes a failed search after the consumed run, since any later start within it would also fail.
# This finds the same spans in linear rather than quadratic time.
RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        lambda match: True,
        0.85,
        frozenset("contact correo courriel email kontakt mail mailto".split()),
    ),
    Recognizer(
        "ip",
        regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]++"),
        _is_ipv4,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda match: passes_luhn(match, 16, 19),
        0.7,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: (?![A-Z]+\b)[A-Z0-9]{1,4}){2,7})\b"
        ),
        passes_mod_97,
        0.8,
        frozenset("account bank compte cuenta iban konto transfer".split()),
    ),
    Recognizer(
        "short_card",
        regex.compile(r"[34](?<![\w+].|[0-9][ .-].)(?:[ -]?[0-9])++(?!\w)"),
        lambda match: passes_luhn(match, 13, 15),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        regex.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.4,
        frozenset("security social ssn taxpayer".split()),
    ),
    Recognizer(
        "local_phone",
        regex.compile(
            r"(?:\([0-9]{2,5}\) ?|[0-9](?<![\w+.-].)[0-9]{1,4}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])"
        ),
        lambda match: 9 <= len(_extract_digits(match)) <= 12,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        regex.compile(r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a text, ordered by kind as in `RECOGNIZERS` and then by start offset.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped without
    retrying a shorter one. A span of a non-base kind is omitted if earlier spans already fully cover it.
    """
    spans, covered = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for span in _find_valid_spans(recognizer, text):
            if span.kind in BASE_KINDS or (
                span.score >= min_score and not all(covered[span.start : span.end])
            ):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def _find_valid_spans(recognizer: Recognizer, text: str) -> Iterator[Span]:
    for match in recognizer.pattern.finditer(text):
        if recognizer.is_valid(match[0]):
            start, end = match.span()
            context = f"{text[max(0, start - _CONTEXT_BEFORE) : start]} {text[end : end + _CONTEXT_AFTER]}"
            words = set(_WORD.findall(context.lower()))
            delta = _CUE_BONUS * bool(
                words & recognizer.cues
            ) - _COUNTER_CUE_PENALTY * bool(words & _IDENTIFIER_CONTEXT_WORDS)
            yield Span(
                recognizer.kind,
                start,
                end,
                round(min(1.0, recognizer.score + delta), 2),
            )


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder for its kind, such as `<EMAIL>`. Overlapping spans are merged."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_spans_in_batch(texts: pa.Array, min_score: float) -> Iterator[list[Span]]:
    for text, is_candidate in zip(
        texts,
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist(),
        strict=True,
    ):
        yield find_spans(text.as_py(), min_score) if is_candidate else []


def with_pii_spans(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add or replace `personal_data` with the `find_spans` results (kind, start, end, score) for the full `text`.

    Null text yields no spans. Preserves all rows and requires no shuffle.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )

    @arrow_udf("array<struct<kind: string, start: long, end: long, score: double>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(map(vars, spans))
                for spans in _find_spans_in_batch(texts, min_score)
            ],
            pa.list_(span_type),
        )

    return docs.withColumn("personal_data", detect_spans(text_or_empty()))


def mask_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace PII in the `text` column using `mask`. Null text stays null."""

    @arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(
            texts, _find_spans_in_batch(texts, min_score), strict=True
        )
        return pa.array(
            [mask(text.as_py(), spans) for text, spans in texts_with_spans], pa.string()
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), mask_texts(text_or_empty()))
    )
