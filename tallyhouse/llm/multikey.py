"""Vectorized multikey quicksort (Bentley and Sedgewick) that splits all partitions of a recursion level at once."""

import numpy as np


def as_symbols(strings: np.ndarray) -> np.ndarray:
    """Pack rows of bytes into rows of 64-bit symbols, preserving sort order."""
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    return padded.view(">u8").astype(np.uint64)


def multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of symbols and return their ranks and the longest common prefix (LCP) array.

    A row's rank is the number of smaller rows, so equal rows share a rank. The LCP array holds, for each position
    in sorted order, the number of leading symbols shared with the previous row.

    Each partition is split three ways on a pivot symbol from a random row. Only rows equal to the pivot advance to
    their next symbol, so no symbol of a common prefix is compared twice.
    """
    num_rows, width = keys.shape
    ranks = np.zeros(num_rows, np.int64)
    lcp = np.full(num_rows, width)
    lcp[:1] = 0
    rows = np.random.default_rng(0).permutation(num_rows)
    symbols = keys[rows, 0]
    partition = np.zeros(num_rows, np.int64)
    starts = np.zeros(1, np.int64)
    depths = np.zeros(1, np.int64)
    while len(rows):
        pivots = np.empty(len(starts), keys.dtype)
        pivots[partition] = symbols
        pivots = pivots[partition]
        is_equal = symbols == pivots
        partition = 3 * partition + (is_equal + 2 * (symbols > pivots).view(np.uint8))

        sizes = np.bincount(partition, minlength=3 * len(starts))
        offsets = np.zeros_like(sizes)
        offsets[1::3], offsets[2::3] = sizes[::3], sizes[::3] + sizes[1::3]
        starts = np.repeat(starts, 3) + offsets
        depths = np.repeat(depths, 3)
        splits = np.flatnonzero((offsets > 0) & (sizes > 0))
        lcp[starts[splits]] = depths[splits]
        depths[1::3] += 1

        unsorted = (sizes > 1) & (depths < width)
        if not (is_active := unsorted[partition]).all():
            done = np.flatnonzero(~is_active)
            active = np.flatnonzero(is_active)
            ranks[rows[done]] = starts[partition[done]]
            rows = rows[active]
            symbols = symbols[active]
            is_equal = is_equal[active]
            partition = partition[active]
        partition = (np.cumsum(unsorted) - 1)[partition]
        starts = starts[unsorted]
        depths = depths[unsorted]
        to_advance = np.flatnonzero(is_equal)
        symbols[to_advance] = keys[rows[to_advance], depths[partition[to_advance]]]
    return ranks, lcp
