"""Extract a page's article text, given the phrases repeated across its host.

Text covered by those phrases is removed. Repetition cannot detect content that varies between pages,
such as comments, rotating ads and related-link lists, so the remaining text is then filtered by its
markup and restricted to the element that contains the article.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from crossfoot.llm.html_blocks import Block, Element, Page

Phrase = tuple[str, ...]
Span = tuple[int, int]

# Runs of at least this many words are evaluated independently of the rest of their block.
_MIN_RUN_WORDS = 12
_LONG_COVERED_RUN = re.compile(b"\1{%d,}" % _MIN_RUN_WORDS)
# An ancestor of the headline with at least this many words of prose is treated as the article.
_MIN_ARTICLE_WORDS = 60
_LINK_LIST_SHARE = 0.8
# A text is a near-duplicate of other pages if at most this fraction of its words is unique to it.
_MIN_UNIQUE_SHARE = 0.1
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(reader )?(comments?|responses|replies)( \(\d+\))?:?", re.IGNORECASE
)


@dataclass
class RepeatedSpan:
    """A token span found on multiple `pages`. Only widespread spans are removed from `<article>` or `<main>`."""

    start: int
    stop: int
    pages: int
    is_boilerplate: bool
    is_widespread: bool


def tokenize_page(page: Page) -> list[str]:
    """Return the page's words, wrapping each block in two markup tokens so even one-word blocks can match as repeats."""
    return [
        token
        for block in page.blocks
        for token in (f"<{block.element.signature}>", *block.words, "</>")
    ]


def iter_ngrams(tokens: list[str], length: int) -> Iterator[Phrase]:
    """Iterate over all n-grams of `length` tokens, in order."""
    return zip(*(tokens[start:] for start in range(length)), strict=False)


def extract_article_text(
    page: Page,
    boilerplate: Mapping[Phrase, bool],
    ngram_size: int,
    repeats: Sequence[RepeatedSpan] = (),
) -> tuple[str, int]:
    """Return the article text and the number of words on the page covered by `boilerplate` or `repeats`.

    `boilerplate` maps each phrase to whether it is widespread, and so removed even inside `<article>` or `<main>`.
    """
    ngrams = iter_ngrams(tokenize_page(page), ngram_size) if boilerplate else ()
    matches = [
        (pos, boilerplate[phrase])
        for pos, phrase in enumerate(ngrams)
        if phrase in boilerplate
    ]
    phrase_spans, removable_repeats = [(pos, pos + ngram_size) for pos, _ in matches], [
        repeat for repeat in repeats if repeat.is_boilerplate
    ]
    unrepeated_words = _remove_spans(
        page,
        phrase_spans + [(repeat.start, repeat.stop) for repeat in removable_repeats],
    )
    repeated_word_count = sum(len(block.words) for block in page.blocks) - sum(
        map(len, unrepeated_words)
    )

    is_chrome = _flag_page_chrome(page)
    word_counts = [
        0 if in_chrome else len(block.words)
        for block, in_chrome in zip(page.blocks, is_chrome, strict=True)
    ]
    article = _find_semantic_element(page, "article", word_counts)
    content_root = article or _find_semantic_element(page, "main", word_counts)
    if content_root:
        phrase_spans = [
            (pos, pos + ngram_size) for pos, is_widespread in matches if is_widespread
        ]
        removable_repeats = [repeat for repeat in repeats if repeat.is_widespread]
    remaining_words = _remove_spans(page, phrase_spans)
    # If a host consists of near-duplicates of one article, do not treat that article as boilerplate.
    if content_root and not any(
        remaining_words[index] and word_counts[index]
        for index in range(content_root.start, content_root.stop)
    ):
        phrase_spans, remaining_words = [], [block.words for block in page.blocks]

    scope = content_root or page.elements[0]
    content_blocks = {
        index: remaining_words[index]
        for index in range(scope.start, _find_comments_start(page, scope, is_chrome))
        if remaining_words[index]
        and not is_chrome[index]
        and not _is_link_list(page.blocks[index], article is not None)
    }
    if content_blocks and removable_repeats:
        # Keep a duplicated article, removing only spans that appear on far more pages than the article does.
        duplicate_count = _count_near_duplicates(
            page, content_blocks, phrase_spans, repeats
        )
        repeat_spans = [
            (repeat.start, repeat.stop)
            for repeat in removable_repeats
            if repeat.pages > 2 * duplicate_count
        ]
        remaining_words = _remove_spans(page, phrase_spans + repeat_spans)
        content_blocks = {
            index: remaining_words[index]
            for index in content_blocks
            if remaining_words[index]
        }
    region = (
        range(article.start, article.stop)
        if article
        else _find_densest_region(page, content_blocks)
    )
    return (
        "\n\n".join(
            " ".join(words)
            for index, words in content_blocks.items()
            if index in region
        ),
        repeated_word_count,
    )


def _count_near_duplicates(
    page: Page,
    block_indices: Iterable[int],
    removed_spans: Iterable[Span],
    repeats: Iterable[RepeatedSpan],
) -> int:
    """Count the pages that share nearly all remaining words in these blocks, or return 0 if enough are unique."""
    block_starts = list(
        accumulate((len(block.words) + 2 for block in page.blocks), initial=1)
    )
    page_counts = np.zeros(block_starts[-1], np.int64)
    is_remaining = np.zeros(block_starts[-1], bool)
    for repeat in sorted(repeats, key=lambda repeat: repeat.pages):
        page_counts[repeat.start : repeat.stop] = repeat.pages
    for index in block_indices:
        is_remaining[block_starts[index] : block_starts[index + 1] - 2] = True
    for start, stop in removed_spans:
        is_remaining[start:stop] = False
    sorted_counts = np.sort(page_counts[is_remaining])
    return (
        int(sorted_counts[int(_MIN_UNIQUE_SHARE * len(sorted_counts))])
        if len(sorted_counts)
        else 0
    )


def _remove_spans(page: Page, spans: Iterable[Span]) -> list[list[str]]:
    """Return each block's remaining words after removing the given token spans."""
    covered_mask = bytearray(sum(len(block.words) + 2 for block in page.blocks))
    for start, stop in spans:
        covered_mask[start:stop] = b"\1" * (stop - start)
    block_starts = accumulate(
        (len(block.words) + 2 for block in page.blocks), initial=1
    )
    return [
        _remove_covered_words(
            block.words, covered_mask[block_start : block_start + len(block.words)]
        )
        for block, block_start in zip(page.blocks, block_starts, strict=False)
    ]


def _remove_covered_words(words: list[str], covered_mask: bytearray) -> list[str]:
    """Drop a mostly covered block if all its uncovered runs are short; otherwise remove only long covered runs."""
    if 1 not in covered_mask:
        return words
    if (
        2 * covered_mask.count(1) >= len(words)
        and b"\0" * _MIN_RUN_WORDS not in covered_mask
    ):
        return []
    remaining_words, pos = [], 0
    for run in _LONG_COVERED_RUN.finditer(covered_mask):
        remaining_words += words[pos : run.start()]
        pos = run.end()
    return remaining_words + words[pos:]


def _make_size_function(sizes: Iterable[int]) -> Callable[[Element], int]:
    """Return a function that sums the sizes of an element's blocks."""
    prefix_sums = list(accumulate(sizes, initial=0))
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.start]


def _flag_page_chrome(page: Page) -> list[bool]:
    """Flag blocks inside elements marked as page chrome, ignoring elements that wrap the article."""
    count_words = _make_size_function(len(block.words) for block in page.blocks)
    count_headlines = _make_size_function(
        block.element.tag == "h1" for block in page.blocks
    )
    total_words = count_words(page.elements[0])
    total_headlines = count_headlines(page.elements[0])
    main = next(
        (
            element
            for element in page.elements
            if element.tag == "main" and count_words(element)
        ),
        None,
    )
    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in page.elements:
        if element.is_furniture:
            wraps_main = (
                main is not None
                and element.start <= main.start
                and main.stop <= element.stop
            )
            wraps_most_content = (
                0 < total_headlines == count_headlines(element)
                and 2 * count_words(element) > total_words
            )
            if not wraps_main and not wraps_most_content:
                depth_deltas[element.start] += 1
                depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _find_semantic_element(
    page: Page, tag: str, word_counts: list[int]
) -> Element | None:
    """Find the best `tag` element outside page chrome, preferring one with a headline, then the most words."""
    count_words = _make_size_function(word_counts)
    count_linked = _make_size_function(block.linked for block in page.blocks)
    count_headlines = _make_size_function(
        count and block.element.tag == "h1"
        for block, count in zip(page.blocks, word_counts, strict=True)
    )
    tag_matches = (element for element in page.elements if element.tag == tag)
    candidates = (
        element
        for element in tag_matches
        if count_words(element) or element.start == element.stop
    )
    best = max(
        candidates,
        key=lambda element: (count_headlines(element) > 0, count_words(element)),
        default=None,
    )
    if best is None or count_headlines(best):
        return best
    # Reject teasers for other pages: they use the same tag, but are small, contain a link and lack the headline.
    root = page.elements[0]
    return (
        None
        if count_headlines(root)
        and count_linked(best)
        and 4 * count_words(best) < count_words(root)
        else best
    )


def _find_comments_start(page: Page, scope: Element, is_chrome: list[bool]) -> int:
    for index in range(scope.start + 1, scope.stop):
        block = page.blocks[index]
        is_heading = block.element.tag in _HEADINGS and not is_chrome[index]
        if is_heading and _COMMENTS_HEADING.fullmatch(" ".join(block.words)):
            return index
    return scope.stop


def _is_link_list(block: Block, in_article: bool) -> bool:
    tag = block.element.tag
    is_prose = tag == "h1" or (in_article and (tag == "p" or tag in _HEADINGS))
    return block.linked >= _LINK_LIST_SHARE * len(block.words) and not is_prose


def _find_densest_region(page: Page, content_blocks: Mapping[int, list[str]]) -> range:
    """Return the block range of the smallest element with enough prose around the headline (or longest block, if none)."""
    if not content_blocks:
        return range(0)
    tags = [block.element.tag for block in page.blocks]
    count_prose = _make_size_function(
        0 if tag in _HEADINGS else len(content_blocks.get(index, ()))
        for index, tag in enumerate(tags)
    )
    count_blocks = _make_size_function(
        index in content_blocks for index in range(len(tags))
    )
    total_words = count_prose(page.elements[0])
    headline_index = next(
        (index for index in content_blocks if tags[index] == "h1"), None
    )
    if headline_index is None:
        element, min_words = (
            page.blocks[
                max(content_blocks, key=lambda index: len(content_blocks[index]))
            ].element,
            total_words / 2,
        )
    else:
        element, min_words = page.blocks[headline_index].element, min(
            total_words / 4, _MIN_ARTICLE_WORDS
        )
    while element.parent and (
        count_prose(element) < min_words or count_blocks(element) < 2
    ):
        element = element.parent

    # An article may continue in siblings with the same signature, but generic containers all share a signature.
    if headline_index is not None and element.signature in ("div", "td", "tr"):
        return range(element.start, element.stop)
    siblings = (other for other in page.elements if other.parent is element.parent)
    matching_siblings = [
        other for other in siblings if other.signature == element.signature
    ]
    return range(matching_siblings[0].start, matching_siblings[-1].stop)
