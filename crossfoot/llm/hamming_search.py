"""Exact nearest neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into m 16-bit segments, with one hash table per segment. A search increases the
radius of one segment at a time. After s such steps, any unvisited code differs in at least s bits,
so the search stops as soon as the k-th verified distance is below s.

Codes are hash-partitioned by id into shards of bounded size, so duplicate codes do not cause skew.
Each query block is searched against each shard once, and the per-shard top-k results are merged.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from crossfoot.llm.batches import concat_ranges
from crossfoot.operators.lineage import checkpoint

SHARD_ROWS = 1_000_000
BLOCK_QUERIES = 100_000

_SEGMENT_BITS = 16


def binarize_vector(vector_column: str) -> Column:
    """Encode a vector as a binary code, setting a bit for each positive component. Null and NaN components map to 0.

    Returns null for a null or empty vector.
    """

    @arrow_udf("binary")
    def binarize(vectors: pa.Array) -> pa.Array:
        rows = vectors.to_numpy(zero_copy_only=False)
        return pa.array(
            [
                None if row is None else np.packbits(row > 0).tobytes() or None
                for row in rows
            ],
            pa.binary(),
        )

    return binarize(col(vector_column).cast("array<double>"))


class MultiIndex:
    """An index with one hash table per code segment. Each code is a row in a matrix of 16-bit integers."""

    def __init__(self, codes: np.ndarray):
        values = np.arange(2**_SEGMENT_BITS)
        self._codes = codes
        self._flips = [
            values[np.bitwise_count(values) == radius]
            for radius in range(_SEGMENT_BITS + 1)
        ]
        self._rows = [np.argsort(segment, kind="stable") for segment in codes.T]
        self._sizes = [
            np.bincount(segment, minlength=len(values)) for segment in codes.T
        ]
        self._starts = [np.cumsum(sizes) - sizes for sizes in self._sizes]
        self._met_in = np.zeros(len(codes), np.int64)
        self._searches = 0
        self.verified = 0

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the k rows nearest to `query`, breaking ties by lowest index."""
        num_codes, num_segments = self._codes.shape
        self._searches += 1
        top_k, unseen = np.empty(0, np.int64), num_codes
        for step in count():
            radius, segment = divmod(step, num_segments)
            buckets = self._flips[radius] ^ query[segment]
            rows = self._rows[segment][
                concat_ranges(
                    self._starts[segment][buckets], self._sizes[segment][buckets]
                )
            ]
            rows = rows[self._met_in[rows] != self._searches]
            self._met_in[rows], unseen, self.verified = (
                self._searches,
                unseen - len(rows),
                self.verified + len(rows),
            )
            distances = np.bitwise_count(self._codes[rows] ^ query).sum(
                axis=1, dtype=np.int64
            )
            top_k = np.sort(np.concatenate([top_k, distances * num_codes + rows]))[:k]
            if not unseen or (len(top_k) == k and top_k[-1] // num_codes <= step):
                return top_k % num_codes, top_k // num_codes


def find_nearest_rows(
    codes: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the k nearest rows of `codes` for each query.

    Ties are broken by lowest index, so only the first k occurrences of a code need to be indexed and
    further duplicates add no search cost. Identical queries share one search.
    """
    code_ids = np.unique(codes, axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(code_ids, kind="stable")
    duplicate_rank = np.arange(len(codes)) - np.searchsorted(
        code_ids[order], code_ids[order]
    )
    indexed_rows = np.sort(order[duplicate_rank < k])

    unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    index = MultiIndex(codes[indexed_rows])
    results = np.array([index.nearest(query, k) for query in unique_queries], np.int64)
    results = results.reshape(len(unique_queries), 2, min(k, len(codes)))[
        query_indices.ravel()
    ]
    return indexed_rows[results[:, 0]], results[:, 1]


def find_nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's k nearest items by Hamming distance: query_id, rank (1-based), neighbor_id and distance.

    Both inputs need an integer `id` and a binary `code`; other columns are ignored. Ties are broken
    by smallest id, and self-matches are included. Rows with a null id or code are dropped. Rows are
    deduplicated by id, keeping the smallest code, and shorter codes are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    items = _deduplicate_codes(items)
    queries = _deduplicate_codes(queries)
    (item_count, item_bytes), (query_count, query_bytes) = _get_code_dimensions(
        items
    ), _get_code_dimensions(queries)
    num_segments = -(-max(item_bytes, query_bytes, 1) // 2)
    num_blocks = max(1, -(-query_count // block_queries))
    num_shards = max(
        -(-item_count // shard_rows),
        -(-items.sparkSession.sparkContext.defaultParallelism // num_blocks),
    )

    def to_code_matrix(table: pa.Table) -> np.ndarray:
        codes = b"".join(
            code.ljust(2 * num_segments, b"\0") for code in table["code"].to_pylist()
        )
        return np.frombuffer(codes, np.uint16).reshape(-1, num_segments)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        rows, distances = find_nearest_rows(
            to_code_matrix(shard), to_code_matrix(block), k
        )
        query_ids = np.repeat(block["id"].to_numpy(), rows.shape[1])
        neighbor_ids = shard["id"].to_numpy()[rows.ravel()]
        return pa.table(
            {
                "query_id": query_ids,
                "neighbor_id": neighbor_ids,
                "distance": distances.ravel(),
            }
        )

    def partition_by_cell(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        cells = df.select("id", "code", shard.alias("shard"), block.alias("block"))
        cells = cells.select(
            "id",
            "code",
            (col("shard") * num_blocks + col("block")).cast("int").alias("cell"),
        )
        return cells.repartitionById(num_shards * num_blocks, "cell")

    item_groups = partition_by_cell(
        items, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
    ).groupBy("cell")
    query_groups = partition_by_cell(
        queries, _explode_partition_ids(num_shards), _hash_partition_id(num_blocks)
    ).groupBy("cell")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    return (
        item_groups.cogroup(query_groups)
        .applyInArrow(search_shard, "query_id long, neighbor_id long, distance long")
        .select("query_id", rank.alias("rank"), "neighbor_id", "distance")
        .filter(col("rank") <= k)
    )


def _deduplicate_codes(df: DataFrame) -> DataFrame:
    # Filtering before the aggregation would make Spark evaluate a derived code column twice.
    return checkpoint(
        df.groupBy(col("id").cast("long").alias("id"))
        .agg(F.min("code").alias("code"))
        .dropna()
    )


def _get_code_dimensions(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum code length in bytes."""
    return tuple(
        df.agg(F.count("*"), coalesce(F.max(octet_length("code")), lit(0))).first()
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
