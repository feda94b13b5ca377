"""Shuffle-free Bloom filtering of rows against a key set that is too large to broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from crossfoot.operators.lineage import checkpoint
from crossfoot.schemas import unique_column_name

# The filter is a table of 64-bit words. Each key sets a few bits of one word, and at this load factor
# the false positive rate is about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
# Caps the broadcast at 24 MB of data, regardless of the number of keys.
_MAX_WORDS = 2**21


class KeyBloomFilter:
    """A Bloom filter over the columns `on` of `keys`. Null keys are equal, and types must match exactly.

    There are no false negatives. Beyond eight million keys the filter stops growing and its false positive
    rate rises, so use it only as a pre-filter for an exact join.
    """

    def __init__(self, keys: DataFrame, on: Sequence[str]):
        self._hash = xxhash64(*on)
        self._key_count = keys.count()
        self._word_count = min(_MAX_WORDS, self._key_count // _KEYS_PER_WORD + 1)
        self._words = checkpoint(
            keys.groupBy(self._word().alias("word")).agg(bit_or(self._bits()))
        )

    @property
    def is_selective(self) -> bool:
        """Whether the filter still rejects most absent keys."""
        return self._key_count <= 6 * _KEYS_PER_WORD * self._word_count

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the key set."""
        return self._where(df, may_be_listed=True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of `candidates`: rows whose key is definitely not in the key set."""
        return self._where(df, may_be_listed=False)

    def _where(self, df: DataFrame, may_be_listed: bool) -> DataFrame:
        word_col = unique_column_name(df, "_word")
        bits_col = unique_column_name(df, "_bits")
        probed = df.join(
            broadcast(self._words.toDF(word_col, bits_col)),
            self._word() == col(word_col),
            "left",
        )
        all_bits_set = col(bits_col).bitwiseAND(self._bits()).eqNullSafe(self._bits())
        return probed.filter(all_bits_set == may_be_listed).drop(word_col, bits_col)

    def _word(self) -> Column:
        return (
            shiftrightunsigned(self._hash, 6 * _BITS_PER_KEY) % self._word_count
        ).cast("int")

    def _bits(self) -> Column:
        positions = (
            shiftright(self._hash, 6 * bit).bitwiseAND(63).cast("int")
            for bit in range(_BITS_PER_KEY)
        )
        return reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
        )
