"""Wavelet matrix for token sequences (see "The wavelet matrix", Information Systems 47, 2015).

There is one bit plane per symbol bit. Positions are stably partitioned between planes, zeros first,
so traversal costs one rank query per plane going down and one select query per plane going up.
Symbols are assigned only to tokens present in the sequence, in descending order of frequency. This
minimizes the number of planes and makes the upper ones sparse and easy to compress.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

_ONE = np.uint64(1)


class BitPlane:
    """A bit vector packed into 64-bit words, with a cumulative popcount index. Queries are vectorized."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size
        self._words = np.frombuffer(packed, "<u8")

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a bit plane from a boolean array."""
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust(8 * (len(bits) // 64 + 1), b"\0"), len(bits))

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        return np.unpackbits(
            self._words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self._words[:-1]), dtype=np.int64)]
        )

    @cached_property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.size - int(np.bitwise_count(self._words).sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
        ).astype(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        return self._ones_before[positions >> 6] + _popcount_below(
            self._words[positions >> 6], positions & 63
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._words)) - self._ones_before
        )
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self._words[word_indices] if bit else ~self._words[word_indices]
        ranks = ranks - prefix_counts[word_indices]
        bit_offsets = np.zeros_like(word_indices)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offsets += step * (_popcount_below(words, bit_offsets + step) <= ranks)
        return 64 * word_indices + bit_offsets

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, assuming they hold the given bits."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


def _popcount_below(words: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words & (_ONE << bit_offsets.astype(np.uint64)) - _ONE)


def _stable_partition_indices(bits: np.ndarray) -> np.ndarray:
    return np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)])


class WaveletMatrix:
    """A token sequence stored as bit planes, supporting random access, counting and occurrence lookup."""

    def __init__(self, alphabet: Sequence[int], planes: Sequence[BitPlane]):
        self.alphabet = np.asarray(alphabet, np.uint32)
        self.planes = planes
        self.size = planes[0].size

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty array of token ids."""
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = token_to_symbol.take(tokens), []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = (symbols & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            symbols = symbols.take(_stable_partition_indices(bits))
        return cls(alphabet, planes)

    def tokens(self) -> np.ndarray:
        """Decode the full token sequence by inverting each plane's stable partition."""
        symbols = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            restored = np.empty_like(symbols)
            restored[_stable_partition_indices(bits)] = symbols
            symbols = restored | bits.astype(symbols.dtype) << shift
        return self.alphabet.take(symbols)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        symbols = np.zeros_like(positions)
        for plane in self.planes:
            bits = plane.at(positions)
            symbols = symbols << 1 | bits
            positions = plane.descend(bits, positions)
        return self.alphabet[symbols]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of `token` in the position range [start, stop)."""
        _, range_start, range_stop = self._follow(
            token, start, self.size if stop is None else stop
        )
        return range_stop - range_start

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        path, range_start, range_stop = self._follow(token, 0, self.size)
        positions = np.arange(range_start, range_stop)
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _follow(
        self, token: int, start: int, stop: int
    ) -> tuple[list[tuple[BitPlane, int]], int, int]:
        """Return the token's (plane, bit) path and the range its occurrences map to after the last plane."""
        if not (matches := np.flatnonzero(self.alphabet == token)).size:
            return [], 0, 0
        path = list(
            zip(
                self.planes,
                map(int, np.binary_repr(matches[0], len(self.planes))),
                strict=True,
            )
        )
        bounds = np.array([start, stop])
        for plane, bit in path:
            bounds = plane.descend(bit, bounds)
        return path, int(bounds[0]), int(bounds[1])
