"""Fixed-size sketches for approximate aggregation, built per task and merged after the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the non-null values, hashing them first so empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def frequent_values(value: Column, k: int, tracked: int = 10_000) -> Column:
    """Return the approximate top ``k`` values by frequency, as structs of ``item`` and ``count``.

    Counts are off by at most ``3.5 / tracked`` of all rows, and exact with fewer than ``tracked`` distinct values.
    """
    return F.call_function("approx_top_k", value, F.lit(k), F.lit(tracked))
