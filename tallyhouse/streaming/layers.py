"""Streaming jobs that maintain the bronze, silver and gold tables.

Live sales are written to silver exactly once, and gold is derived only from silver. These streams and the
batch jobs can therefore run against the same warehouse one at a time, in any order.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.contracts.sales import (
    BRONZE,
    DAILY_SUMMARY,
    LAYERS,
    SALE_COLUMNS,
    SILVER,
    TOP_PRODUCTS,
)
from tallyhouse.functions.logic import any_null
from tallyhouse.operators import intake
from tallyhouse.operators.keyed import latest_by
from tallyhouse.plans.arrivals import add_new_sales, batch_ids
from tallyhouse.plans.corrections import revise_silver
from tallyhouse.plans.incremental import sync_gold
from tallyhouse.storage.history import Run
from tallyhouse.storage.layer import LOOSE_DELIVERIES, Layer
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.table import partition_by_month
from tallyhouse.storage.updates import insert_new_rows
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.feed import (
    FEED_COLUMNS,
    filter_complete_sales,
    filter_invalid_sales,
    filter_valid_sales,
)
from tallyhouse.streaming.runner import MicroBatch, start_job

UNUSABLE_ROWS = "unusable_rows"
INVALID_SALES = "invalid_live_sales"


def get_bronze_with_lineage(warehouse: Warehouse) -> Layer:
    """Return bronze with source row and delivery lineage columns. Both are null for sales from a typed extract."""
    return warehouse.layer(BRONZE, **dict.fromkeys(intake.LINEAGE_COLUMNS, "bigint"))


def load_bronze(
    warehouse: Warehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Parse raw text rows and upsert them into bronze, keeping the valid row with the highest ``row_id`` per sale.

    Rows with null or unparseable values are quarantined in ``unusable_rows`` and never replace a sale. A batch
    neither reads nor rewrites existing sales; it is merged on read until it is compacted.
    """
    quarantine = warehouse.table(UNUSABLE_ROWS)
    bronze = get_bronze_with_lineage(warehouse)

    def write_batch(batch: MicroBatch) -> None:
        parsed_df = intake.parse_sales(batch.rows)
        is_valid = F.col("fault").isNull()
        if not batch.is_in(quarantine):
            invalid_df = parsed_df.filter(~is_valid).select(
                *intake.LINEAGE_COLUMNS, "delivered.*", "fault", "bad_column"
            )
            quarantine.append(invalid_df, batch.receipt)
        with warehouse.history.recording(Run(), BRONZE):
            valid_df = parsed_df.filter(is_valid).select(
                *SALE_COLUMNS, *intake.LINEAGE_COLUMNS
            )
            latest_df = latest_by(valid_df, ["sale_id"], ["row_id"])
            base = bronze.snapshot()
            if base.folders:
                staged = bronze.stage(latest_df, replace(base, partitioning=None))
                pending_dirs = [*base.notes.get(LOOSE_DELIVERIES, ()), *staged.folders]
                bronze.extend(
                    base, replace(staged, folders={}), {LOOSE_DELIVERIES: pending_dirs}
                )
            else:
                bronze.append(latest_df)

    return start_job(
        warehouse, "load_bronze", raw, write_batch, interval, receipts_in=quarantine
    )


def merge_changes(
    warehouse: Warehouse, changes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Apply corrections and cancellations to silver, even if out of order. The cost depends only on batch size."""
    return start_job(
        warehouse,
        "merge_changes",
        changes,
        lambda batch: revise_silver(warehouse, batch.rows),
        interval,
    )


def load_silver(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate live sales, insert valid ones into silver and quarantine the rest in ``invalid_live_sales``."""
    return _start_feed_ingestion(warehouse, "load_silver", [SILVER], feed, interval)


def update_daily_summary(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Like :func:`load_silver`, but also update the daily summary. Late sales restate the averages they affect."""
    return _start_feed_ingestion(
        warehouse, f"update_{DAILY_SUMMARY}", [SILVER, DAILY_SUMMARY], feed, interval
    )


def update_top_products(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Like :func:`load_silver`, but also update the product totals. All products are re-ranked after each batch."""
    return _start_feed_ingestion(
        warehouse, f"update_{TOP_PRODUCTS}", [SILVER, TOP_PRODUCTS], feed, interval
    )


def update_warehouse(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stream live sales into all four layers. Only rows with nulls are quarantined, as bronze accepts all others."""
    return _start_feed_ingestion(
        warehouse, "update_warehouse", list(LAYERS), feed, interval
    )


@scratch_scope()
def take_live_sales(
    warehouse: Warehouse, feed: DataFrame, layers: Sequence[str] = tuple(LAYERS)
) -> None:
    """Ingest a batch of feed rows into silver and the other given layers. Every step is idempotent."""
    invalid_df = filter_invalid_sales(
        feed.filter(any_null(FEED_COLUMNS)) if BRONZE in layers else feed
    )
    insert_new_rows(
        warehouse.table(INVALID_SALES, partitioning=partition_by_month("sent_at")),
        invalid_df,
        "sale_id",
    )
    sale_ids = bronze_result = None
    for layer in layers:
        if layer == BRONZE:
            sales_df = filter_complete_sales(feed).select(*SALE_COLUMNS)
            sale_ids = batch_ids(sales_df) if warehouse.bronze.exists() else None
            bronze_result = add_new_sales(warehouse, BRONZE, sales_df, sale_ids)
        elif layer == SILVER:
            add_new_sales(
                warehouse,
                SILVER,
                filter_valid_sales(feed).select(*LAYERS[SILVER].columns),
                sale_ids,
                bronze_result,
            )
        else:
            sync_gold(warehouse, layer)


def _start_feed_ingestion(
    warehouse: Warehouse,
    job_name: str,
    layers: Sequence[str],
    feed: DataFrame,
    interval: str | None,
) -> StreamingQuery:
    return start_job(
        warehouse,
        job_name,
        feed,
        lambda batch: take_live_sales(warehouse, batch.rows, layers),
        interval,
    )
