"""Tests for word-level encoding, best-fit packing and the token store against tokenizer and brute-force results."""

import random
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers

from crossfoot.llm import tokens
from crossfoot.llm.packing import OpenBins, pack_documents, assemble_sequences
from crossfoot.llm.queries import PACKING_VOCABULARY, STORE_VOCABULARY
from crossfoot.llm.token_store import TokenStore, write_token_store
from crossfoot.llm.tokens import Encoder, get_tokenizer_path
from crossfoot.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows
from tests.support import settings as session_settings

EOS_TOKEN_ID = 1
CORPUS = [
    *EDGE_CASE_DOCUMENTS,
    *((100 + seed, generate_text(seed, seed % 90)) for seed in range(300)),
]
FRAGMENTS = [
    *"ab Z9'.,\n\t\r\u00a0\u0085\u2003\u3000\u0301é漢😀Σİ\x1c\x00",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(tokenizer(name).to_str(), EOS_TOKEN_ID)


def compute_expected_token_ids(name, text):
    return [
        *tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def encode_to_id_lists(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, STORE_VOCABULARY])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_word_level_encoding_matches_full_text_encoding(name, texts):
    assert encode_to_id_lists(encoder(name), texts) == [
        compute_expected_token_ids(name, text) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 500)
    for text in (generate_text(seed, 80) for seed in range(5)):
        assert encode_to_id_lists(encoder(STORE_VOCABULARY), [text]) == [
            compute_expected_token_ids(STORE_VOCABULARY, text)
        ]


def test_prepend_normalizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_file(get_tokenizer_path(STORE_VOCABULARY))
    prefix_tokenizer.normalizer = normalizers.Prepend("#")
    expected = [
        *prefix_tokenizer.encode("one two three", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
    assert encode_to_id_lists(
        Encoder(prefix_tokenizer.to_str(), EOS_TOKEN_ID), ["one two three"]
    ) == [expected]


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_open_bins_selects_best_fit_bin(case):
    capacity, lengths = case
    bins, free_space = OpenBins(capacity), []
    for length in lengths:
        bin_index, offset = bins.place(length)
        best_fit_space = min(
            (space for space in free_space if space >= length), default=None
        )
        if best_fit_space is None:
            assert bin_index == len(free_space)
            free_space.append(capacity)
        assert (
            free_space[bin_index] == (best_fit_space or capacity) == capacity - offset
        )
        free_space[bin_index] -= length


@pytest.mark.parametrize("shard_bytes", [10**9, 60_000])
def test_packing_preserves_all_tokens_in_dense_contiguous_sequences(spark, shard_bytes):
    docs_df = with_conflicting_columns(documents(spark, CORPUS))
    capacity = 128
    packed_df = pack_documents(
        docs_df,
        get_tokenizer_path(PACKING_VOCABULARY),
        EOS_TOKEN_ID,
        capacity,
        shard_bytes,
    )
    pieces = packed_df.collect()

    expected = []
    for doc_id, text in CORPUS:
        ids = compute_expected_token_ids(PACKING_VOCABULARY, text)
        expected += [
            (doc_id, start // capacity, start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
    assert collect_sorted_rows(
        (row.doc_id, row.piece, row.start, unpack_token_ids(row.ids)) for row in pieces
    ) == collect_sorted_rows(expected)

    sequences = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert (row.offset, row.length) == (
            len(sequences[row.sequence_id]),
            len(row.ids) // 4,
        )
        sequences[row.sequence_id] += unpack_token_ids(row.ids)
    assert max(map(len, sequences.values())) <= capacity
    assert len(sequences) <= 1.03 * sum(row.length for row in pieces) / capacity
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_packing_layout_is_unchanged_without_token_ids(spark):
    args = (
        documents(spark, CORPUS),
        get_tokenizer_path(PACKING_VOCABULARY),
        EOS_TOKEN_ID,
        128,
        60_000,
    )
    assert collect_sorted_rows(
        pack_documents(*args, keep_ids=False)
    ) == collect_sorted_rows(pack_documents(*args).drop("ids"))


def test_document_at_exact_capacity_is_not_split(spark):
    docs_df = documents(spark, [(1, "a " * 7), (2, "a " * 8)])
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(PACKING_VOCABULARY), EOS_TOKEN_ID, capacity=8
    )
    assert collect_sorted_rows(packed_df.select("doc_id", "piece", "length")) == [
        (1, 0, 8),
        (2, 0, 8),
        (2, 1, 1),
    ]


def test_packing_does_not_depend_on_partitions(spark):
    docs_df = documents(spark, CORPUS[5:])
    tokenizer_path = get_tokenizer_path(PACKING_VOCABULARY)
    single_partition_df, multi_partition_df = (
        pack_documents(df, tokenizer_path, EOS_TOKEN_ID, 128, 30_000)
        for df in (docs_df.coalesce(1), docs_df)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_packing_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path(PACKING_VOCABULARY), EOS_TOKEN_ID
        ).count()
        == 0
    )


@pytest.mark.parametrize("size", [1, 63, 64, 65, 3000])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 256, 257, 70_000])
def test_wavelet_matrix_queries_match_source_sequence(size, alphabet):
    rng = np.random.default_rng(size)
    sequence = rng.integers(alphabet, size=size).astype(np.uint32)
    matrix = WaveletMatrix.of(sequence)
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(size)).tolist()
        == sequence.tolist()
    )
    for token in [*rng.choice(sequence, 5), alphabet]:
        start, stop = sorted(rng.integers(size + 1, size=2))
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(sequence == token).tolist()
        )
        assert matrix.count(token, start, stop) == np.count_nonzero(
            sequence[start:stop] == token
        )


def test_token_store_round_trip_and_lookups(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, CORPUS))
    store_dir = str(tmp_path / "tokens")
    with session_settings(spark, LARGE_DATA_CONF):
        write_token_store(
            docs_df,
            store_dir,
            get_tokenizer_path(STORE_VOCABULARY),
            EOS_TOKEN_ID,
            shard_bytes=10_000,
        )
    store = TokenStore(spark, store_dir)
    stored_docs = store.documents().orderBy("start").collect()
    expected = [
        (doc_id, compute_expected_token_ids(STORE_VOCABULARY, text))
        for doc_id, text in CORPUS
    ]
    assert collect_sorted_rows(
        (row.doc_id, unpack_token_ids(row.ids)) for row in stored_docs
    ) == collect_sorted_rows(expected)
    assert [row.doc_id for row in stored_docs] == [
        doc_id for doc_id, _ in collect_sorted_rows(expected)
    ]
    assert [row.start for row in stored_docs] == np.cumsum(
        [0, *(row.n_tokens for row in stored_docs)]
    )[:-1].tolist()
    assert (
        len(list(Path(store_dir).glob("shards/*.zstd.parquet")))
        == store.shards().count()
        > 8
    )

    token_locations = [
        (row.doc_id, index, token)
        for row in stored_docs
        for index, token in enumerate(unpack_token_ids(row.ids))
    ]
    corpus = [token for _, _, token in token_locations]
    query_token = corpus[1000]
    expected_counts = {
        EOS_TOKEN_ID: len(CORPUS),
        query_token: corpus.count(query_token),
        60_000: 0,
    }
    assert dict(store.counts(list(expected_counts)).collect()) == expected_counts
    expected_occurrences = [
        (pos, doc_id, index)
        for pos, (doc_id, index, token) in enumerate(token_locations)
        if token == query_token
    ]
    assert collect_sorted_rows(store.occurrences(query_token)) == expected_occurrences
    positions = sorted(
        {0, len(corpus) - 1, *random.Random(0).sample(range(len(corpus)), 50)}
    )
    positions_df = documents(
        spark,
        [(pos,) for pos in [*positions, 0, -1, len(corpus), None]],
        "position long",
    )
    assert collect_sorted_rows(store.tokens_at(positions_df)) == [
        (pos, corpus[pos]) for pos in positions
    ]


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        get_tokenizer_path(STORE_VOCABULARY),
        EOS_TOKEN_ID,
    )
    assert write_token_store(*args).documents().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*args)
