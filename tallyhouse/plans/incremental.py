"""Update gold incrementally from sales and reversals instead of re-aggregating all of silver."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import (
    BRONZE,
    DAILY_SUMMARY,
    LAYERS,
    SILVER,
    TOP_PRODUCTS,
)
from tallyhouse.operators.changes import (
    get_latest_changes,
    get_upsert_rows,
    apply_latest_changes,
)
from tallyhouse.operators.gold import (
    add_to_daily_summary,
    add_to_top_products,
    negate_sales,
)
from tallyhouse.operators.silver import to_silver
from tallyhouse.plans.corrections import merge_changes
from tallyhouse.plans.journal import pending_changes
from tallyhouse.plans.layers import (
    BUILT_FROM,
    MOVEMENTS,
    derived_notes,
    sort_for_storage,
    rebuild_layer,
)
from tallyhouse.storage.history import Run
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.table import DEFAULT_PARTITION, read_parquet_dirs
from tallyhouse.storage.warehouse import Warehouse

_ADD_TO_GOLD = {DAILY_SUMMARY: add_to_daily_summary, TOP_PRODUCTS: add_to_top_products}


def incremental_refresh(warehouse: Warehouse, changes: DataFrame) -> None:
    """Propagate changes through all four layers. Rerunning after a failure completes the remaining work."""
    merge_changes(warehouse, changes, BRONZE, SILVER)
    for layer in _ADD_TO_GOLD:
        sync_gold(warehouse, layer)


def sync_gold(warehouse: Warehouse, layer: str) -> None:
    """Sync a gold table with silver after any merges, backfills or streaming writes.

    If the table is only one merge or micro-batch behind, just the changed sales are read. Otherwise it is
    rebuilt. In both cases the result matches a full rebuild.
    """
    silver = warehouse.silver.require()
    gold = warehouse.layer(layer).snapshot()
    current = silver.snapshot()
    synced_version = gold.notes.get(BUILT_FROM) if gold.version else 0
    delta = current.notes.get(MOVEMENTS, {})
    if delta.get("versions") == [synced_version, current.version]:
        sales = read_parquet_dirs(
            warehouse.spark,
            list(map(silver.path_of, delta["folders"])),
            LAYERS[SILVER].types,
        )
        add_to_gold(warehouse, layer, sales, derived_notes(current))
    elif synced_version != current.version:
        rebuild_layer(warehouse, layer)


@scratch_scope()
def add_to_gold(
    warehouse: Warehouse, layer: str, sales: DataFrame, notes: Mapping[str, Any]
) -> None:
    """Aggregate silver sales and reversals into a gold table, publishing ``notes`` in the same commit.

    The table's recorded upstream silver version is cleared unless ``notes`` sets ``BUILT_FROM``.
    """
    table = warehouse.layer(layer)
    with warehouse.history.recording(Run(), layer):
        base = table.snapshot()
        updated = sort_for_storage(layer, _ADD_TO_GOLD[layer](table.read(base), sales))
        table.extend(
            base,
            table.stage(updated, base),
            {BUILT_FROM: None, **notes},
            replacing=[DEFAULT_PARTITION],
        )


def update_gold(
    warehouse: Warehouse, layer: str, sales: DataFrame, changes: DataFrame
) -> None:
    """Apply changes directly to a gold table, given the ``sales`` from the last full load.

    Each changed sale's previous version is subtracted and its new version added. ``sales`` is only used to look
    up previous versions and is not re-aggregated, so it must contain every sale included in the table's
    totals. If silver is also stored, use :func:`incremental_refresh`.
    """
    if pending := pending_changes(warehouse.layer(layer).require(), changes):
        previous = apply_latest_changes(
            pending.affected(sales),
            get_latest_changes(pending.affected(pending.absorbed)),
        )
        delta_rows = negate_sales(to_silver(previous)).unionByName(
            to_silver(get_upsert_rows(pending.latest))
        )
        add_to_gold(warehouse, layer, delta_rows, pending.notes)


def update_daily_summary(
    warehouse: Warehouse, sales: DataFrame, changes: DataFrame
) -> DataFrame:
    """Run :func:`update_gold` on the daily summary and return it with a ``restated`` flag for each date."""
    table = warehouse.layer(DAILY_SUMMARY)
    metrics = F.struct("daily_revenue", "rolling_7d_rev")
    before = table.read().select("sale_date", metrics.alias("before"))
    update_gold(warehouse, DAILY_SUMMARY, sales, changes)
    joined = table.read().join(before, "sale_date", "left")
    return joined.withColumn("restated", ~metrics.eqNullSafe(F.col("before"))).drop(
        "before"
    )


def update_top_products(
    warehouse: Warehouse, sales: DataFrame, changes: DataFrame
) -> DataFrame:
    """Run :func:`update_gold` on the product ranking and return it with each product's ``previous_rank``."""
    table = warehouse.layer(TOP_PRODUCTS)
    before = table.read().select("product", F.col("rank").alias("previous_rank"))
    update_gold(warehouse, TOP_PRODUCTS, sales, changes)
    return table.read().join(before, "product", "left")
