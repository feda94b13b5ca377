"""Find substrings repeated across pages using a suffix array over their concatenated tokens."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` symbols, then by position, using prefix doubling.

    Returns the sorted start positions and the dense rank of each suffix's prefix. Equal ranks mark a
    run of suffixes that share their first `depth` symbols.
    """
    ranks, sorted_depth = symbols.astype(np.int64), 1
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-step] = ranks[step:] + 1
        ranks = _dense_ranks(ranks * (ranks.max(initial=0) + 2) + next_ranks)
        sorted_depth += step
    sorted_keys = np.sort(ranks << 32 | np.arange(len(ranks)))
    return sorted_keys & 0xFFFFFFFF, sorted_keys >> 32


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return each key's dense rank, using a much faster sort when key and index can be packed into 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)[1]
    sorted_keys = np.sort(keys << index_bits | np.arange(len(keys)))
    ranks = np.empty_like(keys)
    ranks[sorted_keys & (2**index_bits - 1)] = (
        np.cumsum(np.diff(sorted_keys >> index_bits, prepend=-1) != 0) - 1
    )
    return ranks


def find_repeated_phrases(
    streams: pa.Array, length: int, min_pages: float
) -> list[str]:
    """Return the phrases of `length` tokens that occur in at least `min_pages` space-separated token streams.

    Any longer repeat consists of overlapping phrases of this length, so the result covers the same
    tokens as the maximal repeats.
    """
    tokens = pc.split_pattern(streams, " ")
    words = tokens.flatten().dictionary_encode()
    ends = tokens.offsets.to_numpy()[1:]
    # Terminate each stream with a unique sentinel so that repeats cannot span streams.
    symbols = np.insert(
        words.indices.to_numpy(), ends, len(words.dictionary) + np.arange(len(ends))
    )
    ends = ends + np.arange(len(ends))
    suffix_array, run_ids = build_suffix_array(symbols, length)

    # Positions are sorted within each run, so suffixes from the same page are adjacent.
    page_ids = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))[suffix_array]
    is_run_start = np.diff(run_ids, prepend=-1) != 0
    pages_per_run = np.bincount(
        run_ids[is_run_start | (np.diff(page_ids, prepend=-1) != 0)]
    )
    starts = suffix_array[is_run_start]
    starts = starts[
        (pages_per_run >= min_pages) & (starts + length <= ends[page_ids[is_run_start]])
    ]
    columns = (
        words.dictionary.take(symbols[starts + offset]) for offset in range(length)
    )
    return pc.binary_join_element_wise(
        *columns, pa.scalar(" ", streams.type)
    ).to_pylist()
