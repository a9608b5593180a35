"""Adding live sales to bronze or silver, each exactly once however often and however late it is delivered."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import SILVER
from tallyhouse.functions.logic import any_of
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.silver import passes_quality, to_silver
from tallyhouse.plans.layers import movements_note
from tallyhouse.storage.history import Run
from tallyhouse.storage.layer import JOURNAL
from tallyhouse.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tallyhouse.storage.table import Snapshot
from tallyhouse.storage.warehouse import Warehouse

_MAX_ID_RANGES = 16


@dataclass(frozen=True)
class BatchIds:
    """Stored ``rows`` with every id of a batch, and the filter ``near`` by which a search for them skips files."""

    rows: DataFrame
    near: Column


def batch_ids(sales: DataFrame) -> BatchIds:
    """The ids of the sales. They serve for any part of the sales too, until the enclosing scratch scope ends."""
    ids = materialize(sales.select("sale_id", "sale_date").distinct())
    return BatchIds(ids.select("sale_id"), _build_id_range_filter(ids))


@scratch_scope()
def add_new_sales(
    warehouse: Warehouse,
    layer: str,
    sales: DataFrame,
    ids: BatchIds | None = None,
    in_bronze: Snapshot | None = None,
) -> Snapshot | None:
    """Append the sales whose id is not stored, archived or changed yet. Copies of a sale must be exact.

    A change decides its sale whenever the sale itself arrives, so one that was deleted does not come back.

    If every sale was new, this returns the write that holds them. Given bronze's as ``in_bronze``, silver reads
    the same sales from there, where their copies are gone and they lie by period already.
    """
    table = warehouse.layer(layer)
    with warehouse.history.recording(Run(), layer):
        base = table.snapshot()
        if in_bronze:
            sales = to_silver(warehouse.bronze.read(in_bronze))
            # The rejected sales have just become known, which must not send all others through a join.
            ids = ids and BatchIds(sales.select("sale_id"), ids.near)
        new = sales
        if base.version:
            new = _exclude_known_ids(
                sales, ids or batch_ids(sales), _known_ids(warehouse, layer, base)
            )
        all_new = new is sales
        if in_bronze:
            staged = table.stage(
                new, base, arranged=all_new and table.can_mirror(in_bronze, base)
            )
        else:
            staged = table.stage(new.distinct(), base)
        if staged.written["row_count"] or not base.version:
            table.extend(base, staged, movements_note(base, *staged.folders))
        else:
            table.discard_staged()
    return staged if all_new and staged.written["row_count"] else None


def _exclude_known_ids(sales: DataFrame, ids: BatchIds, known: DataFrame) -> DataFrame:
    """The sales whose id is not known. Ids are compared on their own, so that a redelivery moves no whole rows."""
    # Narrowing the known ids first lets a small batch be broadcast in place of shuffling them.
    seen = known.filter(ids.near).join(ids.rows, "sale_id", "left_semi")
    seen, counted = materialize_with_metrics(seen, ids=F.count("*"))
    if not counted["ids"]:
        return sales
    return lookup_join(
        sales, ids.rows.join(seen, "sale_id", "left_anti"), "sale_id", "left_semi"
    )


def _known_ids(warehouse: Warehouse, layer: str, base: Snapshot) -> DataFrame:
    table = warehouse.layer(layer)
    owners = [
        table.read(base),
        table.changes(base.notes.get(JOURNAL, [])),
        warehouse.archive.read(),
    ]
    if layer == SILVER:
        # A sale that silver has rejected still owns its id.
        owners.append(warehouse.bronze.read().filter(~passes_quality()))
    return reduce(DataFrame.union, (rows.select("sale_id") for rows in owners))


def _build_id_range_filter(sales: DataFrame) -> Column:
    """A few ranges that hold all the sales' ids, by which a scan skips most files. One old sale adds one range."""
    by_date = sorted(
        sales.groupBy("sale_date")
        .agg(F.min("sale_id"), F.max("sale_id"))
        .drop("sale_date")
        .collect()
    )
    if not by_date:
        return F.lit(False)
    gaps, reached = [], by_date[0][1]
    for first, last in by_date[1:]:
        if first > reached:
            gaps.append((reached, first))
        reached = max(reached, last)
    widest = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_ID_RANGES - 1]
    edges = [by_date[0][0], *(edge for gap in sorted(widest) for edge in gap), reached]
    return any_of(
        F.col("sale_id").between(first, last)
        for first, last in zip(edges[::2], edges[1::2])
    )
