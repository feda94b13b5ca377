"""Hash fingerprints for comparing groups of rows without collecting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, shiftright, struct, xxhash64

_SEEDS = {"a": 1, "b": 2}

# Row hashes are summed in 21-bit lanes, which cannot overflow below 4 * 10^12 rows per group.
_LANE_BITS = 21
_LANE_MASK = 2**_LANE_BITS - 1


def fingerprint(*columns: Column | str) -> Column:
    """Return an order-independent aggregate hash that is equal for groups with the same multiset of rows.

    Nulls compare equal. It sums 126 hash bits per row, so it supports partial aggregation and a
    group of any size is shuffled as one small row. Among 10^12 distinct groups, the probability of
    any accidental collision is below one in 10^13.
    """
    # xxhash64 skips nulls, so without the null flags (null, 1) would collide with (1, null).
    hash_inputs = [expr for column in columns for expr in (isnull(column), column)]
    hashes = [xxhash64(lit(seed), *hash_inputs) for seed in _SEEDS.values()]
    lane_sums = [
        F.sum(shiftright(row_hash, lane * _LANE_BITS).bitwiseAND(_LANE_MASK))
        for row_hash in hashes
        for lane in range(3)
    ]
    return struct(
        *(xxhash64(lit(seed), *lane_sums).alias(name) for name, seed in _SEEDS.items())
    )
