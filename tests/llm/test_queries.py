"""Tests for the built-in corpus queries on sample tables, checked against single-node reference implementations."""

import hashlib
import html
import re
import zlib
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from crossfoot.llm import queries
from crossfoot.llm.chat_template import format_conversations
from crossfoot.llm.line_templates import TreeSettings
from crossfoot.llm.reply_trees import build_reply_chains
from crossfoot.llm.tokens import get_tokenizer_path
from tests.llm.test_line_templates import remove_template_lines_reference
from tests.llm.test_personal_data import find_base_spans_reference
from tests.llm.test_simhash import UINT64_MASK, compute_expected_groups
from tests.support import collect_sorted_rows, get_sample_export_dir


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_export_dir("sf0.01")


def read_table_rows(data_dir, table, *columns):
    return collect_sorted_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def tokenize_documents_reference(data_dir, tokenizer_file, eos_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        yield doc_id, np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assert_schema(df, expected):
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes).replace(
            "bigint", "long"
        )
        == expected
    )


def test_packed_pieces(spark, data_dir):
    packed_df = queries.packed_pieces(spark, data_dir)
    expected_schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    assert_schema(packed_df, expected_schema)
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
        )
        for doc_id, ids in tokenize_documents_reference(
            data_dir, "word_bpe_49k.json", 1
        )
        for start in range(0, len(ids), 4096)
    ]
    actual = collect_sorted_rows(packed_df)
    assert [row[:5] for row in actual] == expected
    assert len({row[5] for row in actual}) <= sum(row[3] for row in actual) // 4096 + 2


def test_texts_without_boilerplate(spark, data_dir):
    docs = [
        (doc_id, text or "")
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    cleaned_df = queries.texts_without_boilerplate(spark, data_dir).fillna("")
    assert collect_sorted_rows(cleaned_df) == list(
        remove_template_lines_reference(docs, TreeSettings())
    )


def test_page_texts(spark, data_dir):
    def extract_article(markup):
        article_html = markup.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("</?b>|<br>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    texts = queries.page_texts(spark, data_dir)
    assert_schema(
        texts,
        "page_id long, url string, text string, n_chars long, repeated_words long",
    )
    pages = read_table_rows(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article(markup or ""), len(text))
        for page_id, url, markup in pages
    ]
    assert collect_sorted_rows(texts.drop("repeated_words")) == expected


def test_conversation_digests(spark, data_dir):
    formatted_df = format_conversations(
        build_reply_chains(queries.table(spark, data_dir, "conversations"))
    )
    expected = []
    for conv_id, rows in groupby(
        read_table_rows(data_dir, "conversations", "conv_id", "turn", "role", "text"),
        lambda r: r[0],
    ):
        turns = [(role or "", text or "") for _, _, role, text in rows]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        plain_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(plain_text),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert (
        collect_sorted_rows(
            queries.conversation_digests(formatted_df).drop("formatted_chars")
        )
        == expected
    )


def test_document_languages(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir)
    assert_schema(
        predictions, "doc_id long, held_out boolean, lang_pred string, score double"
    )
    actual = collect_sorted_rows(predictions)
    docs = read_table_rows(data_dir, "documents", "doc_id", "lang", "text")
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id, _, _ in docs
    ]
    is_correct = [
        row[2] == lang
        for row, (_, lang, text) in zip(actual, docs, strict=True)
        if row[1] and lang and text
    ]
    assert np.mean(is_correct) > 0.98


def test_stored_documents(spark, data_dir):
    stored_df = queries.stored_documents(spark, data_dir)
    expected = []
    start = 0
    assert_schema(stored_df, "doc_id long, start long, n_tokens long, ids_crc32 long")
    for doc_id, ids in tokenize_documents_reference(data_dir, "byte_bpe_50k.json", 2):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(stored_df) == expected


def test_near_copy_components(spark, data_dir):
    groups = compute_expected_groups(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint & UINT64_MASK:016x}", min_doc_id)
        for min_doc_id, group in groups
        for doc_id, fingerprint in group
    ]
    assert collect_sorted_rows(
        queries.near_copy_components(spark, data_dir)
    ) == collect_sorted_rows(expected)


def test_nearest_embeddings(spark, data_dir):
    vectors = read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    sign_bits = {key: np.array(vector) > 0 for key, vector in vectors if vector}
    expected = []
    for query_id in (key for key in sign_bits if key % 100 == 0):
        ranked = sorted(
            (int((sign_bits[query_id] != bits).sum()), key)
            for key, bits in sign_bits.items()
        )
        expected += [
            (query_id, rank, key, distance)
            for rank, (distance, key) in enumerate(ranked[:10], 1)
        ]
    assert collect_sorted_rows(queries.nearest_embeddings(spark, data_dir)) == expected


def test_benchmark_leaks(spark, data_dir):
    def get_char_ngrams(text, length):
        normalized = " ".join(re.findall(r"[^\W_]+", (text or "").lower()))
        return {
            normalized[start : start + length]
            for start in range(len(normalized) - length + 1)
        }

    benchmark_items = read_table_rows(data_dir, "benchmark", "text")
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")

    def find_overlapping_doc_ids(length):
        benchmark_ngrams = set().union(
            *(get_char_ngrams(text, length) for text, in benchmark_items)
        )
        return {
            doc_id
            for doc_id, text in docs
            if not benchmark_ngrams.isdisjoint(get_char_ngrams(text, length))
        }

    is_contaminated = dict(
        queries.benchmark_leaks(spark, data_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert len(is_contaminated) == len(docs)
    assert (
        set()
        < find_overlapping_doc_ids(80)
        <= {doc_id for doc_id in is_contaminated if is_contaminated[doc_id]}
        <= find_overlapping_doc_ids(30)
    )


def test_personal_data_spans(spark, data_dir):
    actual = collect_sorted_rows(queries.personal_data_spans(spark, data_dir))
    for row, (doc_id, text) in zip(
        actual, read_table_rows(data_dir, "documents", "doc_id", "text"), strict=True
    ):
        spans = find_base_spans_reference(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[:6] == (doc_id, *counts, sha256(serialized_spans))
        assert row[6].startswith(serialized_spans)
