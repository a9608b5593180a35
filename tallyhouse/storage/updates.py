"""Changing part of a stored table. Only the periods that an update reaches are read or rewritten."""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import split_by_key_filter
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import (
    DEFAULT_PARTITION,
    Snapshot,
    Table,
    repartition_by_period,
)


def find_affected_partitions(base: Snapshot, rows: DataFrame) -> set[str]:
    """The stored periods into which any of ``rows`` falls. The calendar bounds their number."""
    stored = {period for held in base.folders.values() for period in held}
    if not stored:
        return stored
    reached = (
        rows.selectExpr(f"{base.partitioning or 'NULL'} AS period")
        .distinct()
        .selectExpr("string(period)")
    )
    return {period or DEFAULT_PARTITION for (period,) in reached.collect()} & stored


def replace_rows(
    table: Table,
    base: Snapshot,
    old: DataFrame,
    new: DataFrame,
    key: str,
    notes: Mapping[str, Any] | None = None,
) -> Snapshot:
    """Take the ``old`` rows out of ``base`` and put the ``new`` ones in, in one step.

    ``old`` needs only the key and the date by which the table is partitioned. It is read several times, so give
    it from storage. A row may move to another period, and a period that only gains rows is not rewritten.
    Rows that stay are copied without a shuffle, unless their files are so small that they are better gathered.
    """
    periods = find_affected_partitions(base, old)
    stored = table.read(base, periods)
    untouched, suspects = split_by_key_filter(stored, old, key)
    others = suspects.join(old, key, "left_anti").unionByName(
        new, allowMissingColumns=True
    )
    if arranged := table.lies_by_period(stored, base):
        others = repartition_by_period(others, base.partitioning).drop("period")
    staged = table.stage(
        untouched.unionByName(others, allowMissingColumns=True), base, arranged=arranged
    )
    return table.extend(base, staged, notes, periods)


def compact_partitions(table: Table) -> None:
    """Rewrite the periods that appends have spread over several folders, so that they are read from few files."""
    base = table.snapshot()
    folders = Counter(period for held in base.folders.values() for period in held)
    if spread := {period for period, count in folders.items() if count > 1}:
        table.extend(
            base, table.stage(table.read(base, spread), base), replacing=spread
        )


def stage_new_rows(table: Table, base: Snapshot, rows: DataFrame, key: str) -> Snapshot:
    """Stage one copy of each row whose key ``base`` does not hold yet.

    Rows with the same key must be exact copies. They then share a period, so older periods are not
    searched, and they collapse before the shuffle however many there are.
    """
    unseen = rows.distinct()
    if base.folders:
        unseen = materialize(unseen)
        # Narrowing the stored keys first lets a small batch be broadcast in place of shuffling them.
        seen = (
            table.read(base, find_affected_partitions(base, unseen))
            .select(key)
            .join(unseen, key, "left_semi")
        )
        unseen = unseen.join(seen, key, "left_anti")
    return table.stage(unseen, base)


def insert_new_rows(table: Table, rows: DataFrame, key: str) -> None:
    """Add the rows that :func:`stage_unseen` finds. Repeating the call changes nothing."""
    base = table.snapshot()
    staged = stage_new_rows(table, base, rows, key)
    if staged.written["row_count"] or base.version == 0:
        table.extend(base, staged)
    else:
        table.discard_staged()


def upsert_increments(
    table: Table,
    increments: DataFrame,
    key: Sequence[str],
    notes: Mapping[str, Any] | None = None,
) -> Snapshot:
    """Add the other columns of ``increments`` to the stored row with the same key, or start that row."""
    base = table.snapshot()
    periods = find_affected_partitions(base, increments)
    parts = increments.unionByName(table.read(base, periods)) if periods else increments
    sums = (
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in increments.dtypes
        if name not in key
    )
    return table.extend(
        base, table.stage(parts.groupBy(*key).agg(*sums), base), notes, periods
    )
