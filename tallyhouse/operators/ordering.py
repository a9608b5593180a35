"""Distributed ranks and running totals for data too large for a single task.

A window processes each group in one task, and a global window does so for the whole dataset. Here rows
are range-partitioned instead, with a tiebreaker in the sort key so that even a skewed value is spread
out. Each partition is computed independently and then offset by the totals of the preceding partitions.
Only groups that cross a partition boundary need an offset, so that step handles one row per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import materialize_with_metrics

_PARTITION_ID = "_slice"


def with_dense_rank(
    df: DataFrame, measure: str, tiebreaker: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, the dense rank by descending ``measure`` within each group.

    ``tiebreaker`` only distributes equal values across tasks and does not affect the ranks.
    """
    rank = F.dense_rank().over(
        Window.partitionBy(_PARTITION_ID, *groups).orderBy(F.desc(measure))
    )
    return _accumulate_by_partition(
        df, groups, [F.desc(measure), tiebreaker], {"rank": rank}, shared_by=measure
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
    **amounts: Column
) -> DataFrame:
    """Add a running total per group for each of ``amounts``, up to and including the current row.

    Amounts must not be null or negative. A constant amount of 1 produces row numbers.
    """
    running_window = (
        Window.partitionBy(_PARTITION_ID, *groups)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    return _accumulate_by_partition(df, groups, order_by, totals)


def _accumulate_by_partition(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    counters: Mapping[str, Column],
    shared_by: str | None = None,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partitions before anything depends on them.
    partitioned_df = df.repartitionByRange(*groups, *order_by).withColumn(
        _PARTITION_ID, F.spark_partition_id()
    )
    local_totals_df, partition_range = materialize_with_metrics(
        partitioned_df.withColumns(counters),
        first=F.min(_PARTITION_ID),
        last=F.max(_PARTITION_ID),
    )
    if partition_range["first"] == partition_range["last"]:
        return local_totals_df.drop(_PARTITION_ID)

    group_key = F.struct(*groups) if groups else F.lit(0)
    offsets_df = F.broadcast(
        _partition_offsets(local_totals_df, group_key, list(counters), shared_by)
    )
    join_condition = (F.col(_PARTITION_ID) == F.col("_next_slice")) & (
        group_key == F.col("_group")
    )
    dtypes = dict(local_totals_df.dtypes)
    global_totals = (
        (F.col(name) + F.coalesce(F.col("_shift")[name], F.lit(0)))
        .cast(dtypes[name])
        .alias(name)
        for name in counters
    )
    return local_totals_df.join(offsets_df, join_condition, "left").select(
        *df.columns, *global_totals
    )


def _partition_offsets(
    local_totals_df: DataFrame,
    group_key: Column,
    counters: Sequence[str],
    shared_by: str | None,
) -> DataFrame:
    """Return one row per partition with its last group and that group's counter offsets for the next partition."""
    rank_value = F.col(shared_by) if shared_by else F.lit(0)
    # Counters never decrease within a group, so the min and max sort keys are a partition's first and last rows.
    sort_key = F.struct(group_key.alias("group"), *counters, rank_value.alias("level"))
    bounds_df = local_totals_df.groupBy(_PARTITION_ID).agg(
        F.min(sort_key).alias("head"), F.max(sort_key).alias("tail")
    )

    partition_window = Window.orderBy(_PARTITION_ID)
    adjacent_bounds_df = bounds_df.select(
        _PARTITION_ID,
        "tail",
        F.lead(_PARTITION_ID).over(partition_window).alias("_next_slice"),
        F.lead("head").over(partition_window).alias("next"),
    )
    # A tie that spans a partition boundary has been counted in both partitions.
    tie_spans_boundary = (F.col("tail.group") == F.col("next.group")) & F.col(
        "tail.level"
    ).eqNullSafe(F.col("next.level"))
    overlap = F.when(tie_spans_boundary, 1).otherwise(0) if shared_by else F.lit(0)
    group_window = Window.partitionBy("tail.group").orderBy(_PARTITION_ID)
    offsets = (
        F.sum(F.col("tail")[name] - overlap).over(group_window).alias(name)
        for name in counters
    )
    return adjacent_bounds_df.select(
        "_next_slice",
        F.col("tail.group").alias("_group"),
        F.struct(*offsets).alias("_shift"),
    )
