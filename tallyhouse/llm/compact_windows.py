"""Compute MinHash compact windows and exact Jaccard similarities for all passages along an alignment."""

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import coverage_counts, mix64, concat_ranges

# Multiplicative inverses modulo 2**32: multiplying by both restores the original 32-bit value.
_SCRAMBLE = np.uint32(0x9E3779B9)
_UNSCRAMBLE = np.uint32(pow(0x9E3779B9, -1, 2**32))
_HIGH_32_MASK = np.uint64(0xFFFFFFFF << 32)


def compact_windows(
    shingles: np.ndarray, offsets: np.ndarray, width: int, hashes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each hash function, yield ``(left, centre, right)`` of all Cartesian tree nodes at least ``width`` wide.

    A document's tree has its minimum-hash shingle at the root and the segments on either side as subtrees.
    Every passage within ``left:right`` that contains ``centre`` therefore has that shingle as its MinHash. A
    document of ``n`` shingles has about ``2 * n / width`` such nodes, which cover each passage of at least ``width``
    shingles exactly once. Ties are broken by scrambled position, which keeps trees shallow for periodic text.
    """
    tie_breakers = concat_ranges(0, np.diff(offsets)).astype(np.uint32) * _SCRAMBLE
    for multiplier in mix64(np.arange(hashes)) | 1:
        keys = np.append(
            shingles * multiplier & _HIGH_32_MASK | tie_breakers, np.uint64(0)
        )
        doc_starts = offsets[:-1]
        segments = np.column_stack([offsets[:-1], offsets[1:]])
        nodes = [np.empty((0, 4), np.int64)]
        while len(
            wide_indices := np.flatnonzero(segments[:, 1] - segments[:, 0] >= width)
        ):
            doc_starts = doc_starts[wide_indices]
            segments = segments.take(wide_indices, axis=0)
            min_keys = np.minimum.reduceat(
                keys[: segments[-1, 1] + 1], segments.ravel()
            )[::2]
            centres = doc_starts + min_keys.astype(np.uint32) * _UNSCRAMBLE
            nodes.append(
                np.column_stack([segments[:, 0], centres, centres + 1, segments[:, 1]])
            )
            doc_starts = np.repeat(doc_starts, 2)
            segments = nodes[-1].reshape(-1, 2)
        left, centre, _, right = np.concatenate(nodes).T
        yield left, centre, right


def passage_overlaps(
    left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of ``set(left[s:s + width])`` and ``set(right[s:s + width])``.

    Both inputs contain 32-bit shingles. Each occurrence contributes to an interval of start positions ``s``,
    so one sort per input covers all of them.
    """
    size = len(left)
    left_keys, right_keys = (
        np.sort(side.astype(np.int64) << 31 | np.arange(size)) for side in (left, right)
    )
    left_positions, left_starts = _first_occurrences(left_keys, width)
    right_positions, right_starts = _first_occurrences(right_keys, width)

    # A left shingle is unmatched in passages that fall between its two nearest occurrences in the right input.
    next_indices = np.searchsorted(right_keys, left_keys)
    next_gaps = np.where(
        next_indices < size,
        right_keys[next_indices.clip(max=size - 1)] - left_keys,
        width,
    ).clip(max=width)
    prev_gaps = np.where(
        next_indices > 0, left_keys - right_keys[next_indices - 1], width
    ).clip(max=width)
    starts = np.maximum(left_starts, left_positions - prev_gaps + 1)
    ends = left_positions + next_gaps - width + 1
    unmatched_counts = coverage_counts(starts[starts < ends], ends[starts < ends], size)
    left_sizes = coverage_counts(left_starts, left_positions + 1, size)
    right_sizes = coverage_counts(right_starts, right_positions + 1, size)
    return left_sizes - unmatched_counts, right_sizes + unmatched_counts


def _first_occurrences(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted key's position and the earliest passage start where it is its shingle's first occurrence."""
    positions = keys % 2**31
    prev_gaps = np.append(width, np.diff(keys)).clip(max=width)
    return positions, np.maximum(positions - prev_gaps + 1, 0)
