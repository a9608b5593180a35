"""Streaming monitors for the live sales feed. Each maintains one monitoring table in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.contracts.sales import BRONZE, LAYERS, REGIONS
from tallyhouse.functions.logic import any_null, first_label
from tallyhouse.functions.money import PRICE_TYPE, TOTAL_TYPE, total
from tallyhouse.functions.temporal import (
    TIMESTAMP_TYPE,
    floor_time,
    minutes,
    seconds_between,
)
from tallyhouse.operators.profiles import silver_measures
from tallyhouse.operators.silver import passes_quality
from tallyhouse.operators.timeline import activity_slots, find_activity_gaps
from tallyhouse.storage.table import Table, partition_by_day, partition_by_month
from tallyhouse.storage.updates import upsert_increments, insert_new_rows
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.feed import (
    FEED_COLUMNS,
    process_sales_exactly_once,
    filter_valid_sales,
)
from tallyhouse.streaming.runner import MicroBatch, start_job

REGION_REVENUE = "region_revenue"
FEED_QUALITY = "feed_quality"
FEED_GAPS = "feed_gaps"
PRICE_ALERTS = "price_alerts"
BASELINE_PRICES = "usual_prices"

_FRESHNESS_MINUTES = LAYERS[BRONZE].freshness_minutes
_WINDOW_MINUTES = 60
_SLIDE_MINUTES = 15

_SCHEMAS = {
    REGION_REVENUE: {
        "region": "string",
        "period_start": TIMESTAMP_TYPE,
        "period_end": TIMESTAMP_TYPE,
        "sale_count": "bigint",
        "units": "bigint",
        "revenue": TOTAL_TYPE,
    },
    FEED_QUALITY: {
        "sent_hour": TIMESTAMP_TYPE,
        "messages": "bigint",
        "sale_count": "bigint",
        "with_null": "bigint",
        "non_positive": "bigint",
        "bad_region": "bigint",
        "empty_product": "bigint",
        "late": "bigint",
    },
    FEED_GAPS: {
        "region": "string",
        "silent_from": TIMESTAMP_TYPE,
        "silent_until": TIMESTAMP_TYPE,
        "silent_seconds": "bigint",
    },
    PRICE_ALERTS: {
        "sale_id": "bigint",
        "sold_at": TIMESTAMP_TYPE,
        "product": "string",
        "unit_price": PRICE_TYPE,
        "avg_unit_price": PRICE_TYPE,
        "alert": "string",
    },
}
_PARTITIONINGS = {
    REGION_REVENUE: partition_by_month("period_start"),
    FEED_QUALITY: partition_by_month("sent_hour"),
    PRICE_ALERTS: partition_by_month("sold_at"),
}


def get_monitor_table(warehouse: Warehouse, name: str) -> Table:
    """Return a monitor's output table, which is empty until the first micro-batch is written."""
    return warehouse.table(name, _SCHEMAS[name], _PARTITIONINGS.get(name))


def track_region_revenue(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain sale count, units and revenue per region in one-hour windows that slide every 15 minutes."""
    table = get_monitor_table(warehouse, REGION_REVENUE)
    key_columns = ("region", "period_start", "period_end")

    def write_batch(batch: MicroBatch) -> None:
        process_sales_exactly_once(
            batch,
            table,
            lambda new_sales: upsert_increments(
                table, _aggregate_sliding_windows(new_sales), key_columns, batch.receipt
            ),
        )

    valid_sales = filter_valid_sales(feed).select(
        "sale_id", "sale_date", "sold_at", "region", "quantity", "revenue"
    )
    return start_job(
        warehouse, REGION_REVENUE, valid_sales, write_batch, interval, receipts_in=table
    )


def _aggregate_sliding_windows(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales into 15-minute buckets, then expand each bucket into its overlapping windows."""
    bucket_totals = sales.groupBy(
        "region", floor_time(F.col("sold_at"), _SLIDE_MINUTES).alias("quarter")
    ).agg(
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("units"),
        total("revenue").alias("revenue"),
    )
    sliding_window = F.window(
        "quarter", f"{_WINDOW_MINUTES} minutes", f"{_SLIDE_MINUTES} minutes"
    )
    return bucket_totals.withColumn("period", sliding_window).select(
        "region",
        F.col("period.start").alias("period_start"),
        F.col("period.end").alias("period_end"),
        "sale_count",
        "units",
        "revenue",
    )


def monitor_quality(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of messages, distinct sales, and sales that fail each data quality check."""
    table = get_monitor_table(warehouse, FEED_QUALITY)
    failure_conditions = {
        "with_null": any_null(FEED_COLUMNS),
        "non_positive": ~passes_quality(),
        "bad_region": ~F.col("region").isin(*REGIONS),
        "empty_product": F.col("product") == "",
        "late": F.col("sent_at") - F.col("sold_at") > minutes(_FRESHNESS_MINUTES),
    }

    def write_batch(batch: MicroBatch) -> None:
        def upsert_counts(new_sales: DataFrame) -> None:
            message_counts = batch.rows.groupBy("sent_hour").agg(
                F.count("*").alias("messages")
            )
            quality_counts = new_sales.groupBy("sent_hour").agg(
                F.count("*").alias("sale_count"),
                *(F.count_if(name).alias(name) for name in failure_conditions),
            )
            counts = message_counts.unionByName(
                quality_counts, allowMissingColumns=True
            ).fillna(0)
            upsert_increments(table, counts, ["sent_hour"], batch.receipt)

        process_sales_exactly_once(
            batch, table, upsert_counts, partition_by_day("sent_hour")
        )

    flags = (condition.alias(name) for name, condition in failure_conditions.items())
    flagged_sales = feed.select(
        "sale_id", floor_time(F.col("sent_at"), 60).alias("sent_hour"), *flags
    )
    return start_job(
        warehouse, FEED_QUALITY, flagged_sales, write_batch, interval, receipts_in=table
    )


def detect_gaps(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track gaps in which a region sent no messages for longer than the bronze freshness target.

    The streaming state holds two timestamps per region and hour. It is never evicted, so a row that
    arrives weeks late still shortens, splits or closes the gap it falls into.
    """

    def write_batch(batch: MicroBatch) -> None:
        gaps = find_activity_gaps(batch.rows, "region", _FRESHNESS_MINUTES)
        gap_seconds = seconds_between(F.col("silent_from"), F.col("silent_until"))
        get_monitor_table(warehouse, FEED_GAPS).replace(
            gaps.withColumn("silent_seconds", gap_seconds)
        )

    slots = activity_slots(
        feed.filter(F.col("region").isin(*REGIONS)),
        "region",
        "sent_at",
        _FRESHNESS_MINUTES,
    )
    return start_job(
        warehouse, FEED_GAPS, slots, write_batch, interval, output_mode="complete"
    )


def refresh_baseline_prices(warehouse: Warehouse, silver: DataFrame) -> None:
    """Overwrite the average price per product that :func:`alert_on_prices` uses as its baseline."""
    avg_price = silver_measures()["avg_unit_price"].alias("avg_unit_price")
    warehouse.table(BASELINE_PRICES).replace(silver.groupBy("product").agg(avg_price))


def alert_on_prices(
    warehouse: Warehouse, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Write one alert per live sale with an unknown product or a price over twice or under half its baseline.

    Baseline prices are computed from the silver table on the first start. They stay fixed, even
    across restarts, until :func:`refresh_baseline_prices` overwrites them.
    """
    baseline_table = warehouse.table(BASELINE_PRICES)
    alerts_table = get_monitor_table(warehouse, PRICE_ALERTS)
    if not baseline_table.exists():
        refresh_baseline_prices(warehouse, warehouse.silver.require().read())
    price = F.col("unit_price")
    baseline = F.col("avg_unit_price")
    alert_type = first_label(
        {
            "unknown_product": baseline.isNull(),
            "high": price > baseline * 2,
            "low": price * 2 < baseline,
        }
    )

    def write_batch(batch: MicroBatch) -> None:
        sales_with_baseline = batch.rows.join(baseline_table.read(), "product", "left")
        alerts = sales_with_baseline.select(
            *batch.rows.columns, baseline, alert_type.alias("alert")
        ).filter(F.col("alert").isNotNull())
        insert_new_rows(alerts_table, alerts, "sale_id")

    valid_sales = filter_valid_sales(feed).select(
        "sale_id", "sold_at", "product", "unit_price"
    )
    return start_job(warehouse, PRICE_ALERTS, valid_sales, write_batch, interval)
