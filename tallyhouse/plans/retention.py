"""Move sales older than the retention window from the warehouse layers to the archive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import (
    BRONZE,
    DAILY_SUMMARY,
    SALE_COLUMNS,
    SILVER,
    TOP_PRODUCTS,
)
from tallyhouse.plans.corrections import fold_revisions
from tallyhouse.plans.incremental import sync_gold
from tallyhouse.storage.history import Run
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.updates import find_affected_partitions
from tallyhouse.storage.warehouse import Warehouse


@scratch_scope()
def archive_expired_sales(warehouse: Warehouse, as_of: date, days: int = 90) -> None:
    """Archive sales older than the ``days``-day window ending on ``as_of``, and remove them from all layers.

    A sale is deleted from bronze only after it is archived, and every step is idempotent. Rerunning an
    interrupted job therefore completes it without archiving duplicates.
    """
    if days < 1:
        raise ValueError("the window must last a day at least")
    run = Run()
    is_expired = F.col("sale_date") <= as_of - timedelta(days=days)
    expired = warehouse.bronze.read(fold_revisions(warehouse.bronze.require())).filter(
        is_expired
    )

    archive = warehouse.archive
    base = warehouse.archive.snapshot()
    archived = archive.read(base, find_affected_partitions(base, expired))
    staged = archive.stage(
        expired.join(archived, list(SALE_COLUMNS), "left_anti"), base
    )
    if staged.written["row_count"]:
        archive.extend(base, staged)
    else:
        archive.discard_staged()

    for layer in (BRONZE, SILVER):
        table = warehouse.layer(layer)
        base = fold_revisions(table)
        if affected := find_affected_partitions(
            base, table.read(base).filter(is_expired)
        ):
            with warehouse.history.recording(run, layer):
                table.extend(
                    base,
                    table.stage(table.read(base, affected).filter(~is_expired), base),
                    replacing=affected,
                )
    for layer in (DAILY_SUMMARY, TOP_PRODUCTS):
        sync_gold(warehouse, layer)


def sales_by_storage_tier(warehouse: Warehouse) -> DataFrame:
    """Return each product's archive and bronze row counts, joined to its ranking row if it still has one."""
    tiers = {"archived_rows": warehouse.archive, "bronze_rows": warehouse.bronze}
    archived, current = (
        table.read().select("product", F.lit(name).alias("place"))
        for name, table in tiers.items()
    )
    counts = (F.count_if(F.col("place") == name).alias(name) for name in tiers)
    ranking = warehouse.layer(TOP_PRODUCTS).read()
    return (
        archived.union(current)
        .groupBy("product")
        .agg(*counts)
        .join(ranking, "product", "left")
    )
