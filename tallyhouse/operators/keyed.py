"""Skew-tolerant aggregations and joins for data in which one key may hold a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import materialize

# Log2 of the maximum number of 64-bit words in a Bloom filter. The cap keeps it broadcastable for any key count.
_BITMAP_SIZE_LOG2 = 20


def latest_by(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, followed by any ``extra_aggs`` over that key's rows.

    Using an aggregate means each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest"),
        *extra_aggs,
    )
    output_cols = (
        name if name in key_cols else f"_latest.{name}" for name in df.columns
    )
    return latest_df.select(*output_cols, *latest_df.columns[len(key_cols) + 1 :])


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a computed lookup table that has one row per key.

    The lookup is materialized first. If it is small, Spark broadcasts it and ``df`` is not shuffled.
    Otherwise both sides reach the join as plain shuffles, the only plan shape in which adaptive query
    execution (AQE) splits a skewed key across tasks; it cannot when one side ends in an aggregate.
    """
    return join_materialised_lookup(df, materialize(lookup_df), on, how)


def join_materialised_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform a :func:`lookup_join` against a lookup table that is already materialized."""
    join_keys = [on] if isinstance(on, str) else on
    # Spark does not split a skewed key if a later step could reuse the join's partitioning. Adding the hash
    # to the join keys gives the same result, with a partitioning that no later step requires.
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def split_by_key_filter(
    df: DataFrame, lookup_df: DataFrame, key_col: str, doubted: Column | bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows definitely absent from ``lookup_df`` and candidate matches.

    Only the candidates then need a join. Rows matching ``doubted`` are always candidates. The split uses a
    Bloom filter of bounded size: it has no false negatives, and few false positives up to about ten million
    keys. Beyond that, the false positive rate slowly rises.
    """
    word_index = F.shiftrightunsigned("_hash", 64 - _BITMAP_SIZE_LOG2)
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    key_hashes_df = lookup_df.select(F.xxhash64(key_col).alias("_hash"))
    bloom_filter_df = key_hashes_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    hashed_df = df.withColumn(
        "_hash", F.xxhash64(F.col(key_col).try_cast(lookup_df.schema[key_col].dataType))
    )
    joined_df = hashed_df.join(
        F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
    )
    is_candidate = F.bitwise_not("_bits").bitwiseAND(bit_mask).eqNullSafe(0) | F.lit(
        doubted
    ).eqNullSafe(True)
    unmatched_df, candidates_df = (
        joined_df.filter(condition).drop("_hash", "_word", "_bits")
        for condition in (~is_candidate, is_candidate)
    )
    return unmatched_df, candidates_df


def count_duplicate_ids(df: DataFrame, id_col: str) -> int:
    """Count the values that occur more than once in an integer column that is expected to be unique.

    Each block of 64 consecutive ids is first packed into a bitmap, so sequential ids need very little
    shuffling. A full count per id runs only if a bitmap has fewer set bits than rows.
    """
    id_value = F.col(id_col).cast("bigint")
    word_index, bit_mask = _word_and_bit(id_value)
    collisions_df = df.groupBy(word_index).agg(
        (F.count(id_value) - F.bit_count(F.bit_or(bit_mask))).alias("lost")
    )
    if not collisions_df.filter(F.col("lost") > 0).count():
        return 0
    return (
        df.groupBy(id_col)
        .agg(F.count(id_col).alias("copies"))
        .filter(F.col("copies") > 1)
        .count()
    )


def find_candidate_duplicate_ids(
    df: DataFrame, id_col: str, groups: Sequence[str]
) -> DataFrame:
    """Return every integer id that is duplicated within its group, possibly with a few false positives.

    Ids are packed into bitmaps as in :func:`count_duplicate_ids`, and an id that occurs twice cancels out under XOR.
    If that does not account for all rows in a block of 64 ids, every id present in the block is returned.
    """
    word_index, bit_mask = _word_and_bit(F.col(id_col).cast("bigint"))
    present_bits = F.bit_or(bit_mask)
    even_count_bits = F.bit_or(bit_mask).bitwiseXOR(F.bit_xor(bit_mask))
    candidate_bits = F.when(
        F.count(id_col) == F.bit_count(present_bits) + F.bit_count(even_count_bits),
        even_count_bits,
    ).otherwise(present_bits)
    return (
        df.groupBy(*groups, word_index.alias("_word"))
        .agg(candidate_bits.alias("_suspects"))
        .filter("_suspects != 0")
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("getbit(_suspects, _bit) = 1")
        .select(*groups, F.expr("shiftleft(_word, 6) + _bit").alias(id_col))
    )


def _word_and_bit(value: Column) -> tuple[Column, Column]:
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    return F.shiftright(value, 6), bit_mask
