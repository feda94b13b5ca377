"""Utilities for passing text to Python tasks in size-bounded chunks."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

Tool = TypeVar("Tool")

_ZSTD_LEVEL = 3
_SIZE_BYTES = 4


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to text that any task can decode, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args: object
) -> Callable[[], Tool]:
    """Return a getter for `factory(*args)` that builds it once per Python worker instead of once per task.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_resource() -> Tool:
        # A worker keeps its copy of a broadcast value for as long as its tasks use it.
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["arguments"])
        return cache["tool"]

    return get_resource


def iter_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of non-null `texts`, each covering at most `max_bytes` or a single oversized text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def compress_text(text: str) -> bytes:
    """Compress text before a shuffle, since the shuffle codec saves little on prose. The output is deterministic."""
    encoded = text.encode()
    return len(encoded).to_bytes(_SIZE_BYTES) + pa.Codec("zstd", _ZSTD_LEVEL).compress(
        encoded, asbytes=True
    )


def decompress_texts(compressed: pa.ChunkedArray) -> pa.Array:
    """Decompress values produced by `compress_text`, dropping nulls."""
    codec = pa.Codec("zstd")
    texts = [
        codec.decompress(
            value[_SIZE_BYTES:], int.from_bytes(value[:_SIZE_BYTES]), asbytes=True
        )
        for value in compressed.drop_null().to_pylist()
    ]
    return pa.array(texts, pa.string())


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null `texts` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )
