"""Apply corrections to the bronze and silver tables without a full refresh."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import BRONZE, LAYERS, SALE_COLUMNS, SILVER
from tallyhouse.operators.changes import (
    ignored_changes,
    get_latest_changes,
    get_upsert_rows,
)
from tallyhouse.operators.gold import negate_sales
from tallyhouse.operators.silver import to_silver
from tallyhouse.operators.versions import sale_history
from tallyhouse.plans.journal import (
    PendingChanges,
    get_applied_batches,
    pending_changes,
    write_batch,
)
from tallyhouse.plans.layers import movements_note
from tallyhouse.storage.history import Run
from tallyhouse.storage.layer import (
    JOURNAL,
    LOOSE_CHANGES,
    Layer,
    has_revisions,
    without_revisions,
)
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.table import Snapshot, read_parquet_dirs
from tallyhouse.storage.updates import (
    insert_new_rows,
    find_affected_partitions,
    replace_rows,
)
from tallyhouse.storage.warehouse import Warehouse

IGNORED_CHANGES = "ignored_changes"
SALE_HISTORY = "sale_history"


@scratch_scope()
def merge_changes(warehouse: Warehouse, changes: DataFrame, *layers: str) -> None:
    """Merge changes into bronze, silver or both. Changes with missing values go to ``ignored_changes``.

    A correction can add a previously rejected sale to silver or remove a previously valid one. Pending changes
    are computed once for layers that have applied the same batches.
    """
    _quarantine(warehouse, changes)
    pending_cache: dict[tuple[str, ...], PendingChanges | None] = {}
    for layer in layers:
        applied_batches = tuple(get_applied_batches(warehouse.layer(layer)))
        if applied_batches not in pending_cache:
            pending_cache[applied_batches] = pending_changes(
                warehouse.layer(layer), changes
            )
        if pending := pending_cache[applied_batches]:
            with warehouse.history.recording(Run(), layer):
                {BRONZE: _merge_bronze, SILVER: _merge_silver}[layer](
                    warehouse, pending
                )


def merge_into_bronze(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge changes into bronze and return the table with each sale's ``origin``.

    The origin is ``updated`` if a change replaced an existing sale, ``inserted`` if a change added the sale,
    and ``unchanged`` otherwise.
    """
    merge_changes(warehouse, changes, BRONZE)
    merged = warehouse.layer(BRONZE, origin="string").read()
    return merged.select(*SALE_COLUMNS, "origin").fillna({"origin": "unchanged"})


def _quarantine(warehouse: Warehouse, changes: DataFrame) -> None:
    insert_new_rows(
        warehouse.table(IGNORED_CHANGES), ignored_changes(changes), "change_id"
    )


def _merge_bronze(warehouse: Warehouse, pending: PendingChanges) -> None:
    bronze = warehouse.layer(BRONZE, origin="string")
    base = fold_revisions(bronze)
    old = materialize(
        pending.affected(bronze.read(base).select("sale_id", "sale_date", "origin"))
    )
    origins = old.select("sale_id", "origin").fillna({"origin": "updated"})
    new = (
        get_upsert_rows(pending.latest)
        .join(origins, "sale_id", "left")
        .fillna({"origin": "inserted"})
    )
    replace_rows(bronze, base, old, new, "sale_id", pending.notes)


def _merge_silver(warehouse: Warehouse, pending: PendingChanges) -> None:
    silver = warehouse.silver
    new = to_silver(get_upsert_rows(pending.latest))
    base = fold_revisions(silver)
    folder = silver.new_folder()
    reversals = negate_sales(pending.affected(silver.read(base)).select(new.columns))
    reversals.unionByName(new).write.parquet(silver.path_of(folder), "append")
    old = read_parquet_dirs(
        warehouse.spark, [silver.path_of(folder)], LAYERS[SILVER].types
    ).filter(F.col("quantity") < 0)
    replace_rows(
        silver,
        base,
        old,
        new,
        "sale_id",
        {**pending.notes, **movements_note(base, folder)},
    )


@scratch_scope()
def revise_silver(warehouse: Warehouse, changes: DataFrame) -> None:
    """Write one merge-on-read revision per changed sale, without scanning or rewriting silver."""
    _quarantine(warehouse, changes)
    silver = warehouse.silver
    base = warehouse.silver.snapshot()
    with warehouse.history.recording(Run(), SILVER):
        if batch_info := write_batch(silver, get_latest_changes(changes)):
            metadata = {
                key: [*base.notes.get(key, ()), batch_info[0]]
                for key in (JOURNAL, LOOSE_CHANGES)
            }
            silver.extend(base, Snapshot(base.types), metadata)


@scratch_scope()
def fold_revisions(layer: Layer) -> Snapshot:
    """Compact streamed revisions into the affected partitions, so that reads return the same rows without merging.

    Returns the resulting snapshot. The uncompacted change batches are combined into a single journal batch.
    """
    snapshot = layer.snapshot()
    if not has_revisions(snapshot):
        return snapshot
    base = without_revisions(snapshot)
    metadata = movements_note(snapshot)
    if batches := snapshot.notes.get(LOOSE_CHANGES):
        compacted_batch, _ = write_batch(
            layer, get_latest_changes(layer.changes(batches))
        )
        metadata[JOURNAL] = [
            *(batch for batch in snapshot.notes[JOURNAL] if batch not in batches),
            compacted_batch,
        ]
    base_rows = layer.read(base)
    revised_ids, new = layer.revisions(snapshot, base_rows)
    old = materialize(
        base_rows.select("sale_id", "sale_date").join(
            revised_ids, "sale_id", "left_semi"
        )
    )
    return replace_rows(layer, base, old, new, "sale_id", metadata)


@scratch_scope()
def backfill_silver(
    warehouse: Warehouse, corrected: DataFrame, first: date, last: date
) -> DataFrame:
    """Backfill silver from ``first`` to ``last`` inclusive with corrected sales, and return the full table.

    A sale whose date moved into the range is removed from its old date. Only partitions that overlap the
    range or held such a sale are rewritten, so store silver with ``DAILY_PARTITIONING`` to minimize rewrites.
    """
    if first > last:
        raise ValueError(f"the range starts on {first}, after its end on {last}")
    silver = warehouse.silver
    in_range = F.col("sale_date").between(first, last)
    with warehouse.history.recording(Run(), SILVER):
        rebuilt = materialize(to_silver(corrected).filter(in_range))
        base = fold_revisions(silver)
        moved = (
            silver.read(base)
            .filter(~in_range)
            .join(rebuilt, "sale_id", "left_semi")
            .select("sale_date")
        )
        days = warehouse.spark.range(1, numPartitions=1).select(
            F.explode(F.sequence(F.lit(first), F.lit(last)))
        )
        stale = find_affected_partitions(base, moved)
        targets = find_affected_partitions(base, days.toDF("sale_date"))
        # Of the partitions that overlap the range, only the first and last can contain dates outside it.
        partial_partitions = stale | {*sorted(targets)[:1], *sorted(targets)[-1:]}
        retained = (
            silver.read(base, partial_partitions)
            .filter(~in_range)
            .join(rebuilt, "sale_id", "left_anti")
        )
        silver.extend(
            base,
            silver.stage(retained.unionByName(rebuilt), base),
            replacing=stale | targets,
        )
    return silver.read().withColumn("backfilled", in_range)


@scratch_scope()
def store_sale_history(
    warehouse: Warehouse, sales: DataFrame, changes: DataFrame
) -> DataFrame:
    """Overwrite ``sale_history`` with every version of every sale, and return the stored table."""
    table = warehouse.table(SALE_HISTORY)
    return table.read(table.replace(sale_history(sales, changes)))
