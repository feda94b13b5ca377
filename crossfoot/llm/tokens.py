"""Encode text as token ids using a vocabulary file from the `tokenizers` library.

Most words in a corpus are repeats, so token ids are cached per word on each worker. Texts are split
into words at boundaries the tokenizer would also use, and only cache misses are tokenized.
"""

import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crossfoot.llm.batches import per_worker, utf8_bytes
from crossfoot.session import apply_default_settings

# Maximum amount of text to encode at once. Encoding uses about ten times as much memory.
CHUNK_BYTES = 6 * 2**20
# Arrow batches between the JVM and Python default to 64 MB, and each task holds several copies off-heap.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Size limit of the word cache, enough for about 1.5 million words.
_MAX_REMEMBERED_BYTES = 40 * 2**20
_WORDS_PER_CALL = 4096


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _byte_flags(first: Iterable[int], second: Iterable[int]) -> bytes:
    return (_byte_mask(first) + 2 * _byte_mask(second)).astype(np.uint8).tobytes()


# Text can be split between two bytes that share a flag: before a space or newline that follows a
# visible ASCII character, and before punctuation that follows a letter.
_BEFORE_SPLIT_FLAGS = _byte_flags(range(0x21, 0x7F), string.ascii_letters.encode())
_AFTER_SPLIT_FLAGS = _byte_flags(b" \n", b".,;:!?")
# Bytes that never start a UTF-8 whitespace character. Text can be split before a space followed by one of them.
_VISIBLE_LEAD_BYTES = ~_byte_mask([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Detects tokenizers that mark the start of a text or merge across whitespace: their per-word encoding of this differs.
_PROBE_TEXT = "One of the two,  it's 1234.\n\nThree:\n  four été \n(five)\tsix\nseven "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Return a function that tasks call to get their worker's `Encoder`. Executors need no access to the file.

    Also limits the Arrow batch size to fit in one chunk, unless the session already configures it.
    """
    apply_default_settings(spark, _BATCH_SETTINGS)
    return per_worker(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )


def serialize_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize the ids between each pair of consecutive bounds as one binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * 4),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


class Encoder:
    """Caching encoder that produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, then `end_id`."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._id_type = np.min_scalar_type(
            max(end_id, *self._tokenizer.get_vocab().values())
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self._id_type)))
        self._by_word = True
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._by_word = (
            probe_ids[:-1].tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Texts must not be null."""
        # Arrow would otherwise retain memory from earlier chunks that is too small to reuse for the growing cache.
        pa.default_memory_pool().release_unused()
        data, text_bounds = utf8_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        bounds = ids.offsets.to_numpy()[
            np.searchsorted(word_bounds, text_bounds.astype(np.int32))
        ]
        return np.insert(
            ids.values.to_numpy(), bounds[1:], self._end_id
        ), bounds + np.arange(len(bounds))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing and caching new words. `words` must be distinct."""
        if self._words.nbytes + self._word_ids.nbytes > _MAX_REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = [
            self._tokenize(new_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), np.array(encoding.ids, self._id_type)
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets, from 0 to len(data) inclusive, where the text can be split."""
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = (
        np.frombuffer(data.tobytes().translate(flags), np.uint8)
        for flags in (_BEFORE_SPLIT_FLAGS, _AFTER_SPLIT_FLAGS)
    )
    is_boundary[1:-1] = before[:-1] & after[1:]
    spaces = np.flatnonzero((data[:-1] == 0x20) & ~is_boundary[:-2])
    is_boundary[spaces] = _VISIBLE_LEAD_BYTES.take(data[spaces + 1])
    return is_boundary
