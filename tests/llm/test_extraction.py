"""Tests for main text extraction from synthetic web pages."""

import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossfoot.llm.article import extract_article_text, iter_ngrams, tokenize_page
from crossfoot.llm.batches import decompress_texts
from crossfoot.llm.extraction import (
    BoilerplateRules,
    _shard_distinct_streams,
    extract_main_text,
    find_host_boilerplate,
)
from crossfoot.llm.html_blocks import Page
from crossfoot.llm.suffix_array import find_repeated_phrases, build_suffix_array
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, collect_sorted_rows
from tests.support import settings as session_settings

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST = generate_text(1, 70)
SECOND = generate_text(2, 40)
OTHER = generate_text(3, 25)


def extract_page_texts(spark, rows, rules=BoilerplateRules()):
    return collect_sorted_rows(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA), rules).select(
            "page_id", "text"
        )
    )


def make_non_semantic_page(seed):
    """Build a page without semantic markup, so its boilerplate can only be detected by repetition."""
    blocks = [
        generate_text(901, 8),
        generate_text(100 + seed, 30),
        "Advertisement",
        generate_text(200 + seed, 20),
        f"{generate_text(902, 15)} {seed}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def make_article_text(seed):
    return f"{generate_text(100 + seed, 30)}\n\n{generate_text(200 + seed, 20)}"


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 45))
def test_suffix_array_is_sorted_to_given_depth(symbols, depth):
    order, _ = build_suffix_array(np.array(symbols), depth)
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start : start + depth]
    )


def test_suffix_array_supports_large_alphabet():
    symbols = [2**30, 7, 2**30, 7, 2**30 - 1, 0, 2**30, 7, 7]
    order, _ = build_suffix_array(np.array(symbols), 3)
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start : start + 3]
    )


def test_token_streams_are_losslessly_compressed_for_shuffle(spark):
    markups = [f"<p>{generate_text(seed, 2000)} é☺" for seed in range(3)]
    pages = documents(
        spark,
        [(seed, "http://a.example/", markup) for seed, markup in enumerate(markups)],
        PAGES_SCHEMA,
    )
    shuffled = _shard_distinct_streams(pages, 2**22).toArrow()["stream"]
    streams = sorted(" ".join(tokenize_page(Page(markup))) for markup in markups)
    assert sum(map(len, shuffled.drop_null().to_pylist())) < 0.6 * sum(
        map(len, streams)
    )
    assert sorted(decompress_texts(shuffled).to_pylist()) == streams


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=15), min_size=1, max_size=6),
    st.integers(1, 5),
    st.integers(1, 3),
)
def test_repeated_phrases_are_counted_once_per_page(pages, length, min_pages):
    page_counts = Counter(
        phrase for page in pages for phrase in set(iter_ngrams(list(page), length))
    )
    expected = sorted(
        " ".join(phrase) for phrase, count in page_counts.items() if count >= min_pages
    )
    assert (
        sorted(find_repeated_phrases(pa.array(map(" ".join, pages)), length, min_pages))
        == expected
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        (
            "<p> a &amp;amp;\n b&nbsp;&#x263A; <b>c</b>d<br>e<br><br>f<P>g",
            "a &amp; b ☺ cd e\n\nf\n\ng",
        ),
        (
            "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- <p>c --><p title='a>b'>one",
            "one",
        ),
        ("<nav>menu</nav><article></article><footer>foot</footer>", ""),
        (
            "<article><header><h1>Head</h1></header><p>a<button>no</button> b<p hidden>no</article>",
            "Head\n\na b",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><form>no</form></article>",
            "a\n\nb\n\nc\n\nd",
        ),
        (
            f"<article><p>short</article><div id=comments><article><p>{FIRST}</article></div>",
            "short",
        ),
        (
            f"<header>site</header><div class='cookie-bar'>no</div><main><p>{FIRST}</main><p>{OTHER}",
            FIRST,
        ),
        (
            f"<form><div class='has-sidebar'><h1>Head</h1><p>{FIRST}<aside>no</aside></div></form>",
            f"Head\n\n{FIRST}",
        ),
        (
            f"<div><h1>Head</h1><p>{FIRST}</div><div><div><p>{OTHER}</div></div>",
            f"Head\n\n{FIRST}",
        ),
        (
            f"<div><section><p>{FIRST}<p>a</section><section><p>b</section></div><p>{OTHER}",
            f"{FIRST}\n\na\n\nb",
        ),
        (
            f"<div><a href=/>home</a> <a href=/x>x</a></div><p>{FIRST}<h3>2 Comments</h3><p>{OTHER}",
            FIRST,
        ),
        (
            f"<h1>Head</h1><p>{FIRST}</p><div><article><a href=/x>teaser</a></article></div>",
            f"Head\n\n{FIRST}",
        ),
    ],
    ids=range(14),
)
def test_extracts_single_page_using_markup_only(markup, expected):
    assert extract_article_text(Page(markup), {}, 5) == (expected, 0)


@pytest.mark.parametrize(
    "piece",
    [
        "<div>word ",
        "<a href='",
        "<",
        "<!--",
        "<svg>",
        "<h1>x<p class=ad>",
        "&a",
        "</b>",
    ],
)
def test_malformed_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract_article_text(Page(piece * 50_000), {}, 5)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
def test_removes_host_boilerplate_using_repetition_only(spark, session):
    rows = [
        (
            seed,
            f"https://{'WWW.' * (seed % 2)}news.example:80/{seed}",
            make_non_semantic_page(seed),
        )
        for seed in range(6)
    ]
    inline_rows = [
        (
            10 + seed,
            "http://plain.example",
            f"{FIRST} {generate_text(seed + 50, 30)} {SECOND}",
        )
        for seed in range(3)
    ]
    with session_settings(spark, session):
        texts = extract_page_texts(
            spark,
            [
                *rows,
                *inline_rows,
                (20, "http://lone.example/", make_non_semantic_page(0)),
            ],
        )
    assert texts[:6] == [(seed, make_article_text(seed)) for seed in range(6)]
    assert texts[6:9] == [
        (10 + seed, generate_text(seed + 50, 30)) for seed in range(3)
    ]
    assert "Advertisement" in texts[9][1]


def test_phrase_counts_are_independent_of_sharding(spark):
    def make_page(seed):
        return (
            make_non_semantic_page(seed)
            + f"<p>{FIRST}" * (seed < 30)
            + f"<p>{SECOND}" * (seed > 30)
        )

    pages = documents(
        spark,
        [(seed, "http://big.example/", make_page(seed % 60)) for seed in range(90)],
        PAGES_SCHEMA,
    )
    unsharded = collect_sorted_rows(find_host_boilerplate(pages))
    assert (
        collect_sorted_rows(
            find_host_boilerplate(pages, BoilerplateRules(shard_bytes=3000))
        )
        == unsharded
    )
    counts = {phrase: count for _, phrase, count, _ in unsharded}
    assert counts[" ".join(FIRST.split()[:5])] == 30
    # A passage on 29 of 60 pages is below the host-wide threshold, but is still removed because of its length.
    assert " ".join(SECOND.split()[:5]) not in counts
    texts = collect_sorted_rows(extract_main_text(pages).select("page_id", "text"))
    assert texts == [(seed, make_article_text(seed % 60)) for seed in range(90)]


@pytest.mark.parametrize(
    ("session", "shard_bytes"), [({}, 2**22), (LARGE_DATA_CONF, 500)]
)
def test_removes_boilerplate_for_each_host_template(spark, session, shard_bytes):
    def make_page(seed):
        template = 3 if seed < 3 else seed % 3
        mixed_block = (
            f"{generate_text(200 + seed, 20)} {generate_text(920 + template, 12)}"
        )
        blocks = [
            f"Section{template}",
            generate_text(100 + seed, 30),
            mixed_block,
            generate_text(910 + template, 40),
        ]
        return "".join(f"<div>{block}</div>" for block in blocks)

    rows = [
        (seed, "http://big.example/", f"<!-- {seed} -->{make_page(seed % 30)}")
        for seed in range(35)
    ]
    with session_settings(spark, session):
        texts = extract_page_texts(
            spark,
            [*rows, (99, "http://other.example/", make_page(0))],
            BoilerplateRules(shard_bytes=shard_bytes),
        )
    assert texts[:-1] == [(seed, make_article_text(seed % 30)) for seed in range(35)]
    assert generate_text(913, 40) in texts[-1][1]


def test_removes_rare_notice_but_preserves_copied_and_quoted_articles(spark):
    article = generate_text(5, 200)
    notice = generate_text(6, 20)
    cases = [
        *(
            (
                f"<main><p>{generate_text(300 + n, 30)}<p>{notice}</main>",
                generate_text(300 + n, 30),
            )
            for n in range(8)
        ),
        *(
            (f"<p>{article} edition{n}<p>{notice}", f"{article} edition{n}")
            for n in range(4)
        ),
        *(
            (f"<article><p>{FIRST}<p>update{n}</article>", f"{FIRST}\n\nupdate{n}")
            for n in range(5)
        ),
        *(
            (
                f"<p>{generate_text(400 + n, 30)} {OTHER}",
                f"{generate_text(400 + n, 30)} {OTHER}",
            )
            for n in range(2)
        ),
        *(
            (f"<p>{generate_text(500 + n, 30)}", generate_text(500 + n, 30))
            for n in range(20)
        ),
    ]
    rows = [
        (page_id, "http://big.example/", markup)
        for page_id, (markup, _) in enumerate(cases)
    ]
    assert [text for _, text in extract_page_texts(spark, rows)] == [
        text for _, text in cases
    ]


def test_duplicate_articles_are_not_boilerplate(spark):
    exact_duplicates = [(n, "http://mirror.example/", f"<p>{FIRST}") for n in range(5)]
    near_duplicates = [
        (10 + n, "http://near.example/", f"<p>visit {n}<article><p>{FIRST}</article>")
        for n in range(5)
    ]
    rows_with_footer = [
        (
            20 + n,
            "http://a.example/",
            f"<article><p>{generate_text(n, 30)}<p>{generate_text(9, 6)}</article>",
        )
        for n in range(5)
    ]
    texts = [
        text
        for _, text in extract_page_texts(
            spark, [*exact_duplicates, *near_duplicates, *rows_with_footer]
        )
    ]
    assert texts == [FIRST] * 10 + [generate_text(n, 30) for n in range(5)]


def test_edge_case_rows_each_produce_one_output_row(spark):
    long_text = generate_text(4, 100_000)
    rows = [
        (1, None, "<p>no address"),
        (2, "not a url", "<p>no host"),
        (3, "http://a.example", None),
        (None, "http://a.example", "<p>no id"),
        (5, "http://a.example", f"<p>{long_text}"),
        *[(6, "http://a.example", "<p>twice")] * 2,
    ]
    result = extract_main_text(
        with_conflicting_columns(documents(spark, rows, PAGES_SCHEMA))
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        (page_id, url, (markup or "")[3:], 0) for page_id, url, markup in rows
    )
    assert extract_page_texts(spark, []) == []
