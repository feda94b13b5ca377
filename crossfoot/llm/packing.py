"""Pack documents into fixed-capacity training sequences using best-fit decreasing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of bounded
size, Spark sorts each shard by descending length, and a task streams through it, assigning each piece
to the fullest sequence that can hold it. Each shard is a representative sample of piece lengths, so
sharding costs about one partially filled sequence per shard.

The method is from Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from crossfoot.llm.batches import iter_chunk_slices, concat_ranges, text_or_empty
from crossfoot.llm.tokens import CHUNK_BYTES, serialize_token_ids, broadcast_encoder

CAPACITY = 4096
# Target text size per shard, enough to fill roughly ten thousand sequences.
SHARD_BYTES = 128 * 2**20

# A sequence id stores its index within the shard in this many low bits, and the shard in the high bits.
_NUMBER_BITS = 36


class OpenBins:
    """Equal-capacity bins, indexed by a segment tree with one leaf per possible amount of free space.

    A leaf stores its amount if some bin has exactly that much free space, and 0 otherwise. An internal
    node stores the maximum of its subtree, so the best fit is found in a single root-to-leaf traversal.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item of length 1 to `capacity` to the best-fit bin, or a new one; return (bin id, offset)."""
        if self._most_room[1] >= length:
            free_space = self._tightest_room(length)
            bin_id = self._bins_by_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            self._bins_by_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        max_free = free_space if self._bins_by_room[free_space] else 0
        while node and self._most_room[node] != max_free:
            self._most_room[node] = max_free
            node, max_free = node // 2, max(max_free, self._most_room[node ^ 1])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    shard_bytes: int = SHARD_BYTES,
    *,
    keep_ids: bool = True,
) -> DataFrame:
    """Split documents with `cut_into_pieces` and assign each piece a `sequence_id` and an `offset` within it.

    The pieces of a sequence are contiguous from offset 0 and total at most `capacity` token ids. The result
    is independent of row order and partitioning. With `keep_ids=False` the layout is the same, but token
    ids are neither shuffled nor returned, which suits trainers that read from a token store.
    """
    total_bytes = docs.agg(F.sum(octet_length(text_or_empty()) + 16)).first()[0] or 1
    num_shards = -(-total_bytes // shard_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity)
        for batch in batches:
            placements = np.array(
                [bins.place(size) for size in batch["length"].to_pylist()], np.int64
            ).reshape(-1, 2)
            sequence_ids = (
                batch["shard"].to_numpy().astype(np.int64) << _NUMBER_BITS
                | placements[:, 0]
            )
            packed = batch.drop_columns("shard").append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield packed.append_column("offset", pa.array(placements[:, 1]))

    pieces = cut_into_pieces(docs, tokenizer_file, end_id, capacity)
    if not keep_ids:
        pieces = pieces.drop("ids")
    return (
        pieces.withColumn(
            "shard",
            pmod(xxhash64("doc_id", "piece", "ids_crc32"), lit(num_shards)).cast("int"),
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(desc("length"), "doc_id", "piece", "ids_crc32")
        .mapInArrow(
            pack_partition, f"{pieces.schema.toDDL()}, sequence_id long, offset long"
        )
    )


def cut_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents (doc_id, text) into one row per piece: doc_id, piece, start, length, ids_crc32, ids.

    `end_id` is appended to each document's token ids, so null or empty text yields one piece of length 1.
    Every piece but the last holds `capacity` ids. Ids are stored as little-endian uint32. Each input row
    is treated as a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                ids, bounds = encoder().encode(batch["text"][chunk])
                counts = -(-np.diff(bounds) // capacity)
                doc_idx = np.repeat(np.arange(len(counts)), counts)
                piece = concat_ranges(np.zeros_like(counts), counts)
                piece_bounds = np.append(bounds[doc_idx] + piece * capacity, len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_idx),
                        "piece": piece.astype(np.int32),
                        "start": piece * capacity,
                        "length": np.diff(piece_bounds),
                        "ids": serialize_token_ids(ids, piece_bounds),
                    }
                )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    pieces = texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence: sequence_id, doc_ids, offsets, concatenated ids.

    The offsets mark the boundaries where a trainer must reset the attention mask.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
