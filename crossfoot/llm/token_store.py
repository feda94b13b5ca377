"""On-disk storage for a tokenized corpus that can be searched without decoding.

    <folder>/shards/   one zstd-compressed Parquet file per shard, holding a single row: the alphabet
                       and bit planes of its wavelet matrix, and its document ids and end offsets
    <folder>/parts/    the starting corpus position of each write task's shards

Documents are sorted by ascending doc_id and never span shards. Spark's own writer commits the files,
so task retries leave no partial output and the store works on any file system that Spark supports.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from crossfoot.llm.batches import iter_chunk_slices, text_or_empty
from crossfoot.llm.tokens import CHUNK_BYTES, serialize_token_ids, broadcast_encoder
from crossfoot.llm.wavelet import BitPlane, WaveletMatrix
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint

_SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "alphabet array<long>, planes array<binary>"
)
_PART_SCHEMA = "part int, part_start long"

# Positions are range-joined to shards using blocks of 2**_BLOCK_BITS positions as the join key.
_BLOCK_BITS = 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = CHUNK_BYTES,
) -> "TokenStore":
    """Tokenize documents (doc_id, text) into a new store. Fails if `folder` already contains one.

    A shard holds up to `shard_bytes` of text, or a single larger document. Every document ends with
    `end_id`, so null or empty text produces one token. All rows are stored: null ids sort first, and
    duplicate ids are ordered by text hash. Other columns are ignored.
    """
    store = TokenStore(docs.sparkSession, folder)
    get_encoder = broadcast_encoder(store.spark, tokenizer_file, end_id)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], shard_bytes):
                ids, bounds = get_encoder().encode(batch["text"][chunk_slice])
                matrix = WaveletMatrix.of(ids)
                doc_ids = batch["doc_id"][chunk_slice].to_pylist()
                planes = [plane.packed for plane in matrix.planes]
                row = (
                    partition_id,
                    offset,
                    len(ids),
                    doc_ids,
                    bounds[1:],
                    matrix.alphabet.astype(np.int64),
                    planes,
                )
                yield pa.record_batch([[value] for value in row], schema=arrow_schema)
                offset += len(ids)

    (
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
        .withColumn("tie", xxhash64("text"))
        .orderBy("doc_id", "tie")
        .mapInArrow(build_shards, _SHARD_SCHEMA)
        .write.options(**{"maxRecordsPerFile": 1, "parquet.enable.dictionary": False})
        .parquet(f"{folder}/shards", compression="zstd")
    )
    # There is only one row per task, so a single-partition window is safe at any corpus size.
    cumulative_window = Window.partitionBy(col("part") >= 0).orderBy("part")
    (
        store.spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "part",
            (F.sum("n_tokens").over(cumulative_window) - col("n_tokens")).alias(
                "part_start"
            ),
        )
        .write.parquet(f"{folder}/parts")
    )
    return store


class Shard:
    """A deserialized shard row, where `start` is the corpus position of its first token."""

    def __init__(self, row: Mapping[str, object]):
        self.row, self.start = row, row["start"]
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self.doc_bounds = np.array([0, *row["doc_ends"]])
        self.matrix = WaveletMatrix(
            row["alphabet"],
            [BitPlane(packed, row["n_tokens"]) for packed in row["planes"]],
        )


@dataclass(frozen=True)
class TokenStore:
    """Reader for the output of `write_token_store`. Positions are zero-based token offsets in the whole corpus."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Return one row per shard, including its `start` position in the corpus."""
        shards = self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")
        parts = self.spark.read.schema(_PART_SCHEMA).parquet(f"{self.folder}/parts")
        with_start = lookup(shards, parts, "part", "inner").withColumn(
            "start", col("part_start") + col("offset")
        )
        return with_start.drop("part", "part_start", "offset")

    def documents(self) -> DataFrame:
        """Return one row per document: doc_id, start, n_tokens and ids (packed as little-endian uint32)."""

        def decode_documents(shard: Shard) -> dict[str, object]:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_bounds[:-1],
                "n_tokens": np.diff(shard.doc_bounds),
                "ids": serialize_token_ids(shard.matrix.tokens(), shard.doc_bounds),
            }

        return _map_shards(
            self.shards(),
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return (token, count) for the given token ids using only rank queries. An empty store returns no rows."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard) -> dict[str, object]:
            return {
                "token": unique_tokens,
                "count": np.array(
                    [shard.matrix.count(token) for token in unique_tokens], np.int64
                ),
            }

        shard_counts = _map_shards(
            self.shards(), count_tokens, "token long, count long"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return position, doc_id and in-document `index` for each occurrence of a token id, using select queries."""

        def find_occurrences(shard: Shard) -> dict[str, object]:
            local_positions = shard.matrix.occurrences(token)
            doc_indices = (
                np.searchsorted(shard.doc_bounds, local_positions, side="right") - 1
            )
            offsets_in_doc = local_positions - shard.doc_bounds[doc_indices]
            return {
                "position": shard.start + local_positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "index": offsets_in_doc,
            }

        return _map_shards(
            self.shards(), find_occurrences, "position long, doc_id long, index long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token` at each distinct `position`. Null and out-of-range positions are dropped."""

        def read_tokens(shard: Shard) -> dict[str, object]:
            requested_positions = np.array(shard.row["positions"], np.int64)
            return {
                "position": requested_positions,
                "token": shard.matrix.access(requested_positions - shard.start).astype(
                    np.int64
                ),
            }

        shards = self.shards()
        position = col("position").cast("long")
        shard_ranges = shards.select(
            "start", (col("start") + col("n_tokens") - 1).alias("last")
        )
        blocks = sequence(
            shiftright("start", _BLOCK_BITS), shiftright("last", _BLOCK_BITS)
        )
        requests = positions.select(
            position.alias("position"), shiftright(position, _BLOCK_BITS).alias("block")
        )
        matched = lookup(
            requests.distinct(),
            shard_ranges.withColumn("block", explode(blocks)),
            "block",
            "inner",
            where=position.between(col("start"), col("last")),
        )
        # Positions are distinct, so each collected list is bounded by its shard's token count.
        positions_by_shard = checkpoint(
            matched.groupBy("start").agg(collect_list("position").alias("positions"))
        )
        return _map_shards(
            lookup(shards, positions_by_shard, "start", "inner"),
            read_tokens,
            "position long, token long",
        )


def _map_shards(
    shards: DataFrame, shard_fn: Callable[[Shard], Mapping[str, object]], schema: str
) -> DataFrame:
    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield pa.record_batch(
                    shard_fn(Shard(batch.slice(index, 1).to_pylist()[0]))
                )

    return shards.mapInArrow(process_batches, schema)
