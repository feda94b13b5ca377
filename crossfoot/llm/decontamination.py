"""Detect documents that contain exact or approximate matches of benchmark passages.

Texts are normalized before comparison: lowercased, with each run of characters other than letters, marks
and digits collapsed to one space. A benchmark that fits in one size-bounded block is broadcast, and each
text is searched in full in a single pass with no shuffle. A larger benchmark stays on the executors:
each task holds one shard of the texts and streams through the items, indexing one block at a time.
The leaks are then joined back to the documents.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import astuple
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
)

from crossfoot.llm.batches import per_worker, iter_chunk_slices, text_or_empty
from crossfoot.llm.qgram_filter import MatchRules, PassageIndex
from crossfoot.operators.joins import selective_lookup
from crossfoot.operators.lineage import checkpoint, observing
from crossfoot.schemas import unique_column_name

# The index of a block takes about 100 bytes per character.
BLOCK_CHARS = 2_000_000

_SHARD_BYTES = 2**25
_CHUNK_BYTES = 2**19
_SPACE = ord(" ")
_LEAK_FIELDS = ("item_id", "start", "end", "edits")
_LEAKS = f"array<struct<{', '.join(f'{name}: long' for name in _LEAK_FIELDS)}>>"

BenchmarkItem = tuple[int | None, str]


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add or replace a `leaks` column listing the benchmark items (item_id, text) with a passage in `text`.

    Each leak is (item_id, start, end, edits). The code point range spans the item's first to last matching
    passage, accurate to within the edit budget, and `edits` is the closest match's edit count. Leaks are sorted.
    Null texts and null items match nothing, and duplicate items count once. All rows are preserved.
    """
    return _search_leaks(docs, "leaks", benchmark, rules, block_chars)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop rows in which `with_leaks` finds a leak, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        _search_leaks(docs, leaks_col, benchmark, rules, block_chars)
        .filter(array_size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _search_leaks(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    rules: MatchRules,
    block_chars: int,
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    items, metrics = observing(
        checkpoint, items, F.sum(length("text") + 1).alias("chars")
    )
    empty_leaks = array().cast(_LEAKS)
    if not metrics["chars"]:
        return docs.withColumn(output_col, empty_leaks)
    if metrics["chars"] <= block_chars:
        leaks = _build_leaks_column(
            docs.sparkSession, list(map(tuple, items.collect())), rules
        )
        return docs.withColumn(output_col, sort_array(array_distinct(leaks)))

    digest_col = unique_column_name(docs, "_digest")
    leaks_col = unique_column_name(docs, "_found")
    keyed_docs = docs.withColumn(digest_col, md5(text_or_empty()))
    texts = keyed_docs.select(
        col(digest_col).alias("digest"), text_or_empty().alias("text")
    )
    leaks_by_digest = (
        _find_leaks_by_shard(texts, items, astuple(rules), block_chars)
        .groupBy(col("digest").alias(digest_col))
        .agg(sort_array(collect_set(struct(*_LEAK_FIELDS))).alias(leaks_col))
    )
    return (
        selective_lookup(keyed_docs, leaks_by_digest, digest_col)
        .withColumn(output_col, coalesce(leaks_col, empty_leaks))
        .drop(digest_col, leaks_col)
    )


def _build_leaks_column(
    spark: SparkSession, items: list[BenchmarkItem], rules: MatchRules
) -> Column:
    get_finder = per_worker(spark, LeakFinder, items, astuple(rules))

    @arrow_udf(_LEAKS)
    def find_leaks(texts: pa.Array) -> pa.Array:
        results = (
            get_finder().find(texts[chunk_slice].to_pylist())
            for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES)
        )
        leak_type = pa.struct(dict.fromkeys(_LEAK_FIELDS, pa.int64()))
        return pa.array(
            [leaks for result in results for leaks in result], pa.list_(leak_type)
        )

    return find_leaks(text_or_empty())


def _find_leaks_by_shard(
    texts: DataFrame, items: DataFrame, rules: tuple[int, ...], block_chars: int
) -> DataFrame:
    """Return one row per leak in `texts` (digest, text). Items are replicated per shard to avoid copying texts per block."""

    def search_shard(
        shard: list[pa.RecordBatch], item_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"digest": shard[0]["digest"].type}
            | dict.fromkeys(_LEAK_FIELDS, pa.int64())
        )
        item_pairs = (
            (row["item_id"], row["text"])
            for batch in item_batches
            for row in batch.to_pylist()
        )
        for block in _iter_item_blocks(item_pairs, block_chars):
            finder = LeakFinder(block, rules)
            for chunk in (
                batch[chunk_slice]
                for batch in shard
                for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
            ):
                results = zip(
                    chunk["digest"].to_pylist(),
                    finder.find(chunk["text"].to_pylist()),
                    strict=True,
                )
                if rows := [
                    (digest, *leak) for digest, leaks in results for leak in leaks
                ]:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(schema))
                    )
            del finder

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagged_batches = (
            (tag, batch.filter(pc.equal(batch["is_item"], tag)))
            for batch in batches
            for tag in (False, True)
        )
        shard = []
        for is_item, group in groupby(
            (pair for pair in tagged_batches if pair[1].num_rows), itemgetter(0)
        ):
            if not is_item:
                shard = [batch for _, batch in group]
            elif shard:
                yield from search_shard(shard, (batch for _, batch in group))

    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        -(-text_bytes // _SHARD_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    sharded_texts = texts.distinct().withColumn(
        "shard", pmod(F.hash("digest"), lit(num_shards))
    )
    replicated_items = items.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    return (
        sharded_texts.unionByName(replicated_items, allowMissingColumns=True)
        .withColumn("is_item", col("digest").isNull())
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("is_item")
        .mapInArrow(
            search_partition,
            ", ".join(["digest string", *(f"{name} long" for name in _LEAK_FIELDS)]),
        )
    )


def _iter_item_blocks(
    items: Iterable[BenchmarkItem], block_chars: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield blocks of at most `block_chars` characters or one oversized item, buffering one block at a time."""
    block, char_count = [], 0
    for item_id, text in items:
        if block and char_count + len(text) > block_chars:
            yield block
            block, char_count = [], 0
        block.append((item_id, text))
        char_count += len(text) + 1
    if block:
        yield block


class LeakFinder:
    """Searches texts for one block of benchmark items."""

    def __init__(self, items: list[BenchmarkItem], rules: tuple[int, ...]):
        self._folding = _build_normalization_table()
        self._item_ids = [item_id for item_id, _ in items]
        # Pad with spaces so that leading and trailing separators collapse into the padding, which is sliced off.
        self._index = PassageIndex(
            [self._fold(f" {text} ")[0][1:-1] for _, text in items], MatchRules(*rules)
        )

    def find(self, texts: list[str]) -> list[list[tuple]]:
        """Return the leaks found in each text."""
        padding = np.zeros(self._index.margin, np.uint32)
        normalized_texts, keep_masks = zip(*map(self._fold, texts), strict=True)
        doc_ends = np.cumsum(
            [len(chars) + 2 * len(padding) for chars in normalized_texts]
        )
        concatenated = np.concatenate(
            [part for chars in normalized_texts for part in (padding, chars, padding)]
        )
        matches_by_doc_item = defaultdict(list)
        for item_index, start, end, edits in self._index.matches(concatenated):
            matches_by_doc_item[
                np.searchsorted(doc_ends, (start + end) // 2), item_index
            ].append((start, end, edits))

        leaks = [[] for _ in texts]
        for (doc_index, item_index), matches in matches_by_doc_item.items():
            starts, stops, edits = zip(*matches, strict=True)
            source_offsets = np.flatnonzero(keep_masks[doc_index])
            span = np.array([min(starts), max(stops) - 1]) - (
                doc_ends[doc_index] - len(padding) - len(source_offsets)
            )
            first, last = source_offsets.take(span, mode="clip").tolist()
            leaks[doc_index].append(
                (self._item_ids[item_index], first, last + 1, min(edits))
            )
        return leaks

    def _fold(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points and a mask of their positions in the original text."""
        chars = self._folding.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        keep_mask = chars != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[:1] = True
        return chars[keep_mask], keep_mask


def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters, marks and digits and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    all_chars = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for run in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
        table[run.start() : run.end()] = [ord(char.lower()[0]) for char in run[0]]
    return table
