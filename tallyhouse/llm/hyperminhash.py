"""HyperMinHash sketches (Yu and Weber): MinHash with each minimum stored as a 16-bit floating-point number.

The high bits of a hash select its bucket. Each register encodes the remaining bits of the bucket's minimum hash
as a leading-zero count and a mantissa (the bits after the first set bit). Zero marks an empty bucket.
"""

import numpy as np

from tallyhouse.llm.arrays import mix64, parent_indices, run_starts

_BUCKET_BITS, _MANTISSA_BITS = 8, 10
NUM_BUCKETS = 2**_BUCKET_BITS
# Number of hash bits that a double can represent exactly.
_PRECISION = 53


def sketch(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build one row of registers for each sorted list of 64-bit hashes."""
    rows = parent_indices(bounds)
    buckets = hashes >> (64 - _BUCKET_BITS)
    min_indices = np.flatnonzero(run_starts(buckets, rows))
    fractions, exponents = np.frexp(
        (hashes[min_indices] << _BUCKET_BITS >> (64 - _PRECISION) | 1).astype(
            np.float64
        )
    )
    mantissas = ((2 * fractions - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(bounds) - 1, NUM_BUCKETS), np.uint16)
    registers[rows[min_indices], buckets[min_indices]] = (
        _PRECISION - exponents + 1
    ) << _MANTISSA_BITS | mantissas
    return registers


def rows_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    band_sizes = range(1, NUM_BUCKETS + 1)
    return max(
        (
            size
            for size in band_sizes
            if (1 - similarity**size) ** (NUM_BUCKETS // size) <= miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` registers.

    Sketches are densified: each empty bucket copies the first non-empty one in its own random probe order. Small
    sets therefore match as often as large sets of equal similarity, and never just because both buckets are empty.
    """
    probe_order = np.argsort(
        mix64(np.arange(NUM_BUCKETS**2)).reshape(NUM_BUCKETS, NUM_BUCKETS), axis=0
    )
    densified = registers + (np.arange(NUM_BUCKETS) << 16)
    rows, buckets = np.nonzero(registers == 0)
    for probes in probe_order:
        source_buckets = probes[buckets]
        source_values = registers[rows, source_buckets]
        densified[rows, buckets] = source_values + (source_buckets << 16)
        still_empty = np.flatnonzero(source_values == 0)
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    num_used = NUM_BUCKETS // band_size * band_size
    return (
        mix64(densified[:, :num_used] * NUM_BUCKETS + np.arange(num_used))
        .reshape(-1, num_used // band_size, band_size)
        .sum(axis=2)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of each pair of sketches and the number of buckets used.

    Different minima can round to the same register, so the estimate subtracts the number of collisions expected
    between disjoint sets of these sizes.
    """
    matches = ((left == right) & (left > 0)).sum(axis=1)
    num_used = ((left | right) > 0).sum(axis=1)
    expected_collisions = (
        NUM_BUCKETS
        * (
            _leading_zero_probabilities(left_sizes)
            * _leading_zero_probabilities(right_sizes)
        ).sum(axis=1)
        / 2**_MANTISSA_BITS
    )
    return (matches - expected_collisions) / (num_used - expected_collisions), num_used


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the distribution of the leading-zero count of a bucket's minimum hash, for each set size."""
    survival_probs = np.exp(
        sizes[:, None] * np.log1p(-(0.5 ** np.arange(_PRECISION + 1)) / NUM_BUCKETS)
    )
    return np.diff(survival_probs, axis=1)
