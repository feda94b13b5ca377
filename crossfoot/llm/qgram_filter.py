"""Find passages within an edit distance using the q-gram lemma (based on Rasmussen, Stoye and Myers, 2006).

An edit invalidates at most q of a passage's q-grams and shifts the others by at most one diagonal. A
passage of n characters that occurs with k edits therefore shares at least n + 1 - q * (k + 1) q-grams
with the text, on k + 1 adjacent diagonals. Shared q-grams are counted in bands of twice that width, which
overlap by half. Only bands that reach the threshold are aligned, and the filter has no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from crossfoot.llm.batches import concat_ranges

# Hits are counted per tile of this many consecutive passages, so those passages share index entries.
_PASSAGES_PER_TILE = 128
# Batch size limits that bound memory use; longer texts or more hits are processed in more batches.
_CHARS_AT_ONCE = 2**17
_HITS_AT_ONCE = 2**21
_ALIGNMENTS_AT_ONCE = 4096

_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchRules:
    """Passage length and edit tolerance settings for approximate matching.

    Attributes:
        passage_chars: passage length in characters, about 13 words by default. A shorter item is one passage.
        chars_per_edit: number of passage characters per allowed insertion, deletion or substitution.
        min_chars: minimum item length. Shorter items, such as "yes", match by chance and are skipped.
    """

    passage_chars: int = 80
    chars_per_edit: int = 10
    min_chars: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                f"min_chars must lie between the q-gram length {self.q} and passage_chars"
            )

    @property
    def max_edits(self) -> int:
        """The edit budget for a full-length passage."""
        return self.passage_chars // self.chars_per_edit

    @property
    def q(self) -> int:
        """The largest q for which a full-length match still shares q q-grams; larger q gives fewer spurious hits."""
        return min((self.passage_chars + 1) // (self.max_edits + 2), self.min_chars)

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return a passage's edit budget, capped for very short passages so at least one q-gram stays intact."""
        return np.minimum(length // self.chars_per_edit, length // self.q - 1)

    def passage_count(self, length: int) -> int:
        """Return the number of passages in an item, using a sliding window with a stride of one character."""
        return (
            max(0, length - self.passage_chars) + 1 if length >= self.min_chars else 0
        )


class PassageIndex:
    """An inverted q-gram index over items given as arrays of nonzero character codes."""

    def __init__(self, items: Sequence[np.ndarray], rules: MatchRules):
        self._rules = rules
        self._half_band = rules.max_edits + 1
        self._chars = np.concatenate([*items, np.zeros(rules.passage_chars, np.uint32)])
        tiles, offset = [], 0
        for item_idx, item in enumerate(items):
            count = rules.passage_count(len(item))
            length = min(len(item), rules.passage_chars)
            for start in range(0, count, _PASSAGES_PER_TILE):
                tiles.append(
                    (
                        item_idx,
                        length,
                        min(count - start, _PASSAGES_PER_TILE),
                        offset + start,
                    )
                )
            offset += len(item)
        self._item, self._length, self._passage_count, self._tile_start = (
            np.array(tiles, np.int64).reshape(-1, 4).T
        )
        tile_chars = self._passage_count + self._length - 1
        self._bound = self._length + 1 - rules.q * (rules.edits(self._length) + 1)
        self._widest_tile = int(tile_chars.max(initial=0))
        self._index_grams(tile_chars - rules.q + 1)

    def _index_grams(self, grams_per_tile: np.ndarray) -> None:
        tile = np.repeat(np.arange(len(grams_per_tile)), grams_per_tile)
        positions = concat_ranges(self._tile_start, grams_per_tile)
        # Hash collisions only add hits, so they cannot cause false negatives.
        self._slot_bits = min(24, len(positions).bit_length() + 5)
        slots = self._slots(self._chars)[positions]
        order = np.argsort(slots, kind="stable")
        self._entry_tile, self._entry_offset = (
            tile[order],
            (positions - self._tile_start[tile])[order],
        )
        self._slot_starts = np.zeros(2**self._slot_bits + 1, np.int32)
        np.add.at(self._slot_starts, slots + 1, 1)
        self._is_used = self._slot_starts[1:] > 0
        np.cumsum(self._slot_starts, out=self._slot_starts)

    @property
    def margin(self) -> int:
        """The zero padding needed around each text to keep matches from spanning concatenated texts."""
        return 3 * self._half_band

    def matches(
        self, text: np.ndarray, offset: int = 0
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (item, start, end, edits) for every passage found in the text, possibly more than once.

        `end` is exact. `start` is `end` minus the passage length, so it is off by at most `edits`.
        """
        max_match_len = self._rules.passage_chars + self._rules.max_edits
        can_split = len(text) > 4 * max_match_len
        if len(text) <= _CHARS_AT_ONCE or not can_split:
            slots = self._slots(text)
            positions = np.flatnonzero(self._is_used.take(slots))
            starts = self._slot_starts.take(slots[positions])
            counts = self._slot_starts.take(slots[positions] + 1) - starts
            if counts.sum() <= _HITS_AT_ONCE or not can_split:
                tiles, origins = self._full_bands(
                    np.repeat(positions, counts), concat_ranges(starts, counts)
                )
                for item, end, length, edits in self._verify(text, tiles, origins):
                    yield item, offset + end - length, offset + end, edits
                return
        middle = len(text) // 2
        yield from self.matches(text[: middle + max_match_len], offset)
        yield from self.matches(text[middle:], offset + middle)

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        count = max(0, len(chars) - self._rules.q + 1)
        hashes = np.zeros(count, np.uint32)
        for offset in range(self._rules.q):
            hashes ^= chars[offset : offset + count]
            hashes *= _HASH_FACTOR
        return (hashes >> (32 - self._slot_bits)).astype(np.intp)

    def _full_bands(
        self, positions: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each band with enough hits, return its tile and the tile's text offset on the band's lowest diagonal."""
        diagonals = positions + self._widest_tile - self._entry_offset.take(entries)
        half_band_keys = (
            self._entry_tile.take(entries) << 32 | diagonals // self._half_band
        )
        half_bands, hits = np.unique(half_band_keys, return_counts=True)
        # Each half-band forms a band with either neighbour. Both are needed, even if a neighbour has no hits,
        # because edits before the first shared q-gram or after the last can shift the alignment into it.
        band_hits = (
            hits + np.append(hits[1:] * (np.diff(half_bands) == 1), 0)[: len(hits)]
        )
        thresholds = self._bound.take(half_bands >> 32)
        lower_halves = half_bands[band_hits >= thresholds]
        upper_halves = half_bands[hits >= thresholds]
        bands = np.union1d(lower_halves + 1, upper_halves)
        return (
            bands >> 32,
            ((bands & 0xFFFFFFFF) - 1) * self._half_band - self._widest_tile,
        )

    def _verify(
        self, text: np.ndarray, tiles: np.ndarray, origins: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Align each tile's passages within its band and yield (item, end, length, edits) for those within budget."""
        group_size = max(1, self._rules.max_edits)
        batch_size = max(1, _ALIGNMENTS_AT_ONCE * group_size // _PASSAGES_PER_TILE)
        for i in range(0, len(tiles), batch_size):
            batch_tiles = tiles[i : i + batch_size]
            batch_origins = origins[i : i + batch_size]
            num_groups = -(-self._passage_count[batch_tiles] // group_size)
            tile = np.repeat(batch_tiles, num_groups)
            origin = np.repeat(batch_origins, num_groups)
            group_starts = group_size * concat_ranges(
                np.zeros_like(num_groups), num_groups
            )
            counts = np.minimum(group_size, self._passage_count[tile] - group_starts)
            # Prune a group if the substring common to all its passages already exceeds the edit budget.
            edits, _ = self._align(
                text,
                tile,
                origin,
                group_starts + counts - 1,
                self._length[tile] - counts + 1,
            )
            counts[edits > self._rules.edits(self._length[tile])] = 0

            tile = np.repeat(tile, counts)
            origin = np.repeat(origin, counts)
            lengths = self._length[tile]
            edits, ends = self._align(
                text, tile, origin, concat_ranges(group_starts, counts), lengths
            )
            candidates = np.column_stack([self._item[tile], ends, lengths, edits])
            yield from candidates[edits <= self._rules.edits(lengths)].tolist()

    def _align(
        self,
        text: np.ndarray,
        tiles: np.ndarray,
        origins: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the banded edit distance of each tile substring and its end position in the text."""
        starts = self._tile_start[tiles] + offsets
        text_starts = origins + offsets
        char_offsets = np.arange(self._rules.passage_chars + 2 * self._half_band - 1)[
            :, None
        ]
        edits, diagonals = np.zeros((2, len(tiles)), np.int64)
        for i in range(0, len(tiles), _ALIGNMENTS_AT_ONCE):
            batch = slice(i, i + _ALIGNMENTS_AT_ONCE)
            patterns = self._chars[
                starts[batch] + char_offsets[: self._rules.passage_chars]
            ]
            text_windows = np.pad(text, 1).take(
                text_starts[batch] + char_offsets + 1, mode="clip"
            )
            edits[batch], diagonals[batch] = banded_edit_distances(
                patterns, lengths[batch], text_windows
            )
        return edits, text_starts + lengths + diagonals


def banded_edit_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per column, the minimum edit distance from the pattern to a text substring and its ending diagonal.

    On diagonal d, pattern row i is compared with text row i + d. The row counts determine the band width.
    """
    band_width = len(texts) - len(patterns) + 1
    costs = np.zeros(
        (band_width, patterns.shape[1]), np.min_scalar_type(len(texts) + 1)
    )
    final_costs = costs.copy()
    for row in range(lengths.max()):
        deletion_costs = costs[1:] + 1
        costs += texts[row : row + band_width] != patterns[row]
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for step in range(band_width.bit_length()):
            insertions = 1 << step
            np.minimum(
                costs[insertions:],
                costs[:-insertions] + insertions,
                out=costs[insertions:],
            )
        if (is_last_row := lengths == row + 1).any():
            final_costs[:, is_last_row] = costs[:, is_last_row]
    return final_costs.min(axis=0).astype(np.int64), final_costs.argmin(axis=0)
