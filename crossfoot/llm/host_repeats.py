"""Locate long substrings and whole blocks that are repeated across pages of the same host.

Substrings are counted by 64-bit hash across all shards of a host, so a repeat is found even if no single
shard contains it twice. To avoid most of that shuffle, anchors are counted first: a substring's anchor
is the minimum hash of its half-length n-grams. Equal substrings have equal anchors, so a substring
whose anchor occurs on only one page can be pruned without false negatives.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData

from crossfoot.llm.batches import decompress_texts

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_SCHEMA = "host string, shard long, bucket long, hashes binary, pages binary"
_COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "bucket": pa.int64(),
        "hashes": pa.binary(),
        "pages": pa.binary(),
    }
)


def find_repeated_spans(shards: GroupedData, length: int) -> DataFrame:
    """Return page, digest and `places` for each input row (host, shard, shards, page, digest, compressed stream).

    Decode `places` with `decode_spans`; it is null if the stream is null. `length` is the minimum
    substring length in tokens.
    """

    def count_anchors(shard: pa.Table) -> pa.Table:
        tokens = _ShardTokens(shard, length)
        return _bucket_hash_counts(shard, tokens.anchors(), tokens.page[tokens.windows])

    def count_substrings(shard: pa.Table, recurring: pa.Table) -> pa.Table:
        tokens = _ShardTokens(shard, length)
        starts = tokens.windows[_lookup_page_counts(tokens.anchors(), recurring) > 0]
        hashes = np.concatenate([tokens.hashes(length)[starts], tokens.block_hashes()])
        return _bucket_hash_counts(
            shard, hashes, tokens.page[np.concatenate([starts, tokens.block_starts])]
        )

    def locate_spans(shard: pa.Table, recurring: pa.Table) -> pa.Table:
        span_iter = iter(_ShardTokens(shard, length).places(recurring))
        spans = [
            next(span_iter) if has_stream else None
            for has_stream in shard["stream"].is_valid().to_pylist()
        ]
        return shard.select(["page", "digest"]).append_column(
            "places", pa.array(spans, pa.binary())
        )

    recurring_anchors = _find_recurring_hashes(
        shards.applyInArrow(count_anchors, _COUNTS_SCHEMA), np.uint32
    )
    recurring_hashes = _find_recurring_hashes(
        shards.cogroup(recurring_anchors).applyInArrow(
            count_substrings, _COUNTS_SCHEMA
        ),
        np.uint64,
    )
    return shards.cogroup(recurring_hashes).applyInArrow(
        locate_spans, "page long, digest long, places binary"
    )


def decode_spans(encoded_spans: bytes | None) -> list[list[int]]:
    """Decode each repeated token span as [start, stop, page count, 1 if within a long substring else 0]."""
    return np.frombuffer(encoded_spans or b"", np.uint32).reshape(-1, 4).tolist()


class _ShardTokens:
    """The concatenated token streams of a shard.

    `windows` holds the start offsets of `length`-token substrings. Only blocks shorter than `length` are tracked.
    """

    def __init__(self, shard: pa.Table, length: int):
        streams = pc.split_pattern(decompress_texts(shard["stream"]), " ")
        tokens = streams.flatten().dictionary_encode()
        self._bounds = streams.offsets.to_numpy()
        vocabulary = tokens.dictionary.cast(pa.binary()).to_numpy(False)
        token_ids = tokens.indices.to_numpy()
        self._codes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
            token_ids
        ]
        self._length = length
        self.page = np.repeat(np.arange(len(streams)), np.diff(self._bounds))
        self.windows = np.flatnonzero(
            np.arange(len(token_ids)) + length <= self._bounds[1:][self.page]
        )
        stops = np.flatnonzero(token_ids == tokens.dictionary.index("</>").as_py()) + 1
        sizes = np.diff(stops, prepend=0)
        self.block_starts = (stops - sizes)[sizes < length]
        self._block_sizes = sizes[sizes < length]

    def hashes(self, length: int) -> np.ndarray:
        """Hash the `length` tokens starting at each position."""
        hashes = np.zeros_like(self._codes)
        for shifted_codes in _shifted_views(self._codes, length):
            hashes ^= shifted_codes
            hashes *= _HASH_FACTOR
        return hashes

    def anchors(self) -> np.ndarray:
        """Return the 32-bit anchor of each window. Hash collisions add work but do not affect the result."""
        ngram_size = (self._length + 1) // 2
        ngram_hashes = (self.hashes(ngram_size) >> 32).astype(np.uint32)
        return reduce(
            np.minimum, _shifted_views(ngram_hashes, self._length - ngram_size + 1)
        )[self.windows]

    def block_hashes(self) -> np.ndarray:
        """Return the hash of each tracked block."""
        hashes = np.zeros(len(self.block_starts), np.uint64)
        for offset in range(self._length):
            in_block = self._block_sizes > offset
            hashes[in_block] = (
                hashes[in_block] ^ self._codes[self.block_starts[in_block] + offset]
            ) * _HASH_FACTOR
        return hashes

    def places(self, recurring: pa.Table) -> list[bytes]:
        """Return the encoded spans covered by recurring hashes for each stream."""
        window_counts = np.zeros(len(self._codes), np.int64)
        window_counts[self.windows] = _lookup_page_counts(
            self.hashes(self._length)[self.windows], recurring
        )
        page_counts = reduce(
            np.maximum, _shifted_views(window_counts[::-1], self._length)
        )[::-1]
        starts = np.flatnonzero(
            np.diff(page_counts, prepend=-1) | np.diff(self.page, prepend=-1)
        )
        stops = starts + np.diff(starts, append=len(page_counts))
        runs = np.column_stack(
            [starts, stops, page_counts[starts], np.ones_like(starts)]
        )[page_counts[starts] > 0]

        starts, block_counts = self.block_starts, _lookup_page_counts(
            self.block_hashes(), recurring
        )
        stops = starts + self._block_sizes
        min_run_counts = reduce(
            np.minimum,
            (
                page_counts[np.minimum(starts + i, stops - 1)]
                for i in range(self._length)
            ),
        )
        blocks = np.column_stack([starts, stops, block_counts, np.zeros_like(starts)])[
            block_counts > min_run_counts
        ]

        spans = np.concatenate([runs, blocks])
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        split_indices = np.searchsorted(spans[:, 0], self._bounds[1:-1])
        spans[:, :2] -= self._bounds[self.page[spans[:, 0]], None]
        return [
            page_spans.tobytes()
            for page_spans in np.split(spans.astype(np.uint32), split_indices)
        ]


def _shifted_views(values: np.ndarray, count: int) -> list[np.ndarray]:
    padded = np.concatenate([values, np.zeros(count, values.dtype)])
    return [padded[shift : shift + len(values)] for shift in range(count)]


def _flag_value_changes(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def _bucket_hash_counts(
    shard: pa.Table, hashes: np.ndarray, page_ids: np.ndarray
) -> pa.Table:
    """Count the shard's distinct pages per hash, partitioned into as many buckets as the host has shards."""
    is_new = _flag_value_changes(hashes) | _flag_value_changes(page_ids)
    unique_hashes, hash_ids = np.unique(hashes[is_new], return_inverse=True)
    pairs = np.sort(hash_ids << 32 | page_ids[is_new])
    counts = np.bincount(pairs[_flag_value_changes(pairs)] >> 32)
    return _pack_counts(
        shard,
        "shard",
        "bucket",
        unique_hashes % shard["shards"][0].as_py(),
        unique_hashes,
        counts,
    )


def _find_recurring_hashes(counts: DataFrame, dtype: type) -> GroupedData:
    """Return hashes that occur on multiple pages of a host, with their total page counts, grouped by source shard."""

    def sum_page_counts(bucket: pa.Table) -> pa.Table:
        hashes = _unpack_array(bucket["hashes"], dtype)
        shard = np.repeat(
            bucket["shard"].to_numpy(),
            pc.binary_length(bucket["hashes"]).to_numpy() // hashes.itemsize,
        )
        hash_ids = np.unique(hashes, return_inverse=True)[1]
        totals = np.bincount(hash_ids, _unpack_array(bucket["pages"], np.uint32))[
            hash_ids
        ]
        return _pack_counts(
            bucket,
            "bucket",
            "shard",
            shard[totals > 1],
            hashes[totals > 1],
            totals[totals > 1],
        )

    return (
        counts.groupBy("host", "bucket")
        .applyInArrow(sum_page_counts, _COUNTS_SCHEMA)
        .groupBy("host", "shard")
    )


def _lookup_page_counts(hashes: np.ndarray, recurring: pa.Table) -> np.ndarray:
    """Return the total page count of each hash, or 0 if it does not recur."""
    recurring_hashes = pa.array(_unpack_array(recurring["hashes"], hashes.dtype))
    indices = (
        pc.index_in(pa.array(hashes), value_set=recurring_hashes)
        .fill_null(len(recurring_hashes))
        .to_numpy()
    )
    return np.append(_unpack_array(recurring["pages"], np.uint32), 0)[indices]


def _pack_counts(
    group: pa.Table,
    group_key: str,
    partition_key: str,
    partition_ids: np.ndarray,
    hashes: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Pack counts into one row per partition id, stored in `partition_key` with the group's host and `group_key`."""
    order, counts = np.argsort(partition_ids, kind="stable"), counts.astype(np.uint32)
    key_values = {name: group[name][0].as_py() for name in ("host", group_key)}
    rows = [
        key_values
        | {
            partition_key: int(partition_ids[indices[0]]),
            "hashes": hashes[indices].tobytes(),
            "pages": counts[indices].tobytes(),
        }
        for indices in np.split(
            order, np.flatnonzero(_flag_value_changes(partition_ids[order]))
        )[1:]
    ]
    return pa.Table.from_pylist(rows, _COUNTS_ARROW_SCHEMA)


def _unpack_array(column: pa.ChunkedArray, dtype: type | np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
