"""Hamming-distance self-join of 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

Arrange the m segments of a fingerprint in a ring. If two fingerprints differ in at most t bits, there is
a start segment from which every chain of l consecutive segments has at most l * t / m differing bits.

The shortest chains have a budget of zero, so they must match exactly and serve as the join key. Longer
chains filter the candidate pairs before the full distance check. Oversized buckets are split on the
remaining segments: the budgets allow only a few combinations of differing segments, and for each one
all other segments are added to the join key. No pairs are lost, and for t = 2 a split bucket holds at
most 2^16 fingerprints, regardless of the number of near duplicates.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_count, col, explode, lit, posexplode, when

from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint

NUM_SEGMENTS = 8
# Buckets with more fingerprints than this are split. Affects performance only, not the result.
BUCKET_SPLIT_THRESHOLD = 128


@dataclass(frozen=True)
class PigeonringLayout:
    """The segment layout of a fingerprint and the distance budget for each chain of segments."""

    segments: int
    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.segments <= 64:
            raise ValueError(
                "the ring needs more segments than differing bits, and at most 64"
            )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    def chain_lengths(self) -> list[int]:
        """Return the longest chain length per budget, from zero up. Checks on shorter chains would be redundant."""
        return sorted(
            {
                self.budget(length): length for length in range(1, self.segments + 1)
            }.values()
        )

    def mask(self, start: int, offsets: range | set[int]) -> int:
        """Return a signed 64-bit mask of the segments at the given offsets from `start`."""
        selected = {(start + offset) % self.segments for offset in offsets}
        bits = sum(
            1 << bit for bit in range(64) if bit * self.segments // 64 in selected
        )
        return bits - (bits >> 63 << 64)

    def split_masks(self, start: int) -> list[int]:
        """Return a mask of the remaining segments for each set of differing segments within budget from `start`."""
        return [
            self.mask(start, set(range(self.segments)) - set(differing))
            for differing in combinations(range(self.segments), self.max_distance)
            if all(
                num_diffs <= self.budget(offset + 1)
                for num_diffs, offset in enumerate(differing, 1)
            )
        ]

    def chain_mask(self, length: int) -> Column:
        """Return the bitmask for the chain of `length` segments beginning at each row's `start` segment."""
        return _long_array(
            [self.mask(start, range(length)) for start in range(self.segments)]
        )[col("start")]


def _long_array(values: list[int]) -> Column:
    return array(*(lit(value).cast("long") for value in values))


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = NUM_SEGMENTS,
    crowded: int = BUCKET_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return one row (source, target, distance) per pair of distinct `fingerprint` values within `max_distance`."""
    layout = PigeonringLayout(segments, max_distance)
    entries = _assign_buckets(fingerprints, layout, crowded)
    diff_bits = col("source").bitwiseXOR(col("target"))
    chain_filters = [
        bit_count(diff_bits.bitwiseAND(layout.chain_mask(length)))
        <= layout.budget(length)
        for length in layout.chain_lengths()[1:-1]
    ]
    predicates = [
        col("source") < col("target"),
        *chain_filters,
        bit_count(diff_bits) <= max_distance,
    ]
    return (
        entries.withColumnRenamed("fingerprint", "source")
        .join(
            entries.withColumnRenamed("fingerprint", "target").hint("merge"),
            ["key", "start", "split"],
        )
        .filter(reduce(operator.and_, predicates))
        .select("source", "target", bit_count(diff_bits).alias("distance"))
        .distinct()
    )


def _assign_buckets(
    fingerprints: DataFrame, layout: PigeonringLayout, crowded: int
) -> DataFrame:
    """Replicate each fingerprint into every bucket (key, start, split) needed to join it with its near duplicates."""
    starts = range(layout.segments)
    key_mask = layout.chain_mask(layout.chain_lengths()[0])
    entries = fingerprints.select(
        "fingerprint", explode(lit(list(starts))).alias("start")
    )
    entries = entries.withColumn("key", col("fingerprint").bitwiseAND(key_mask))
    oversized_buckets = checkpoint(
        entries.groupBy("start", "key").count().filter(col("count") > crowded)
    )
    split_masks = array(*(_long_array(layout.split_masks(start)) for start in starts))[
        col("start")
    ]
    masks = when(col("count").isNull(), array(key_mask)).otherwise(split_masks)
    return (
        lookup(entries, oversized_buckets, ["start", "key"])
        .select("fingerprint", "start", posexplode(masks).alias("split", "mask"))
        .select(
            "fingerprint",
            "start",
            "split",
            col("fingerprint").bitwiseAND(col("mask")).alias("key"),
        )
    )
