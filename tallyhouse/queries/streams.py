"""Streaming queries. Each runs a job until all available input is processed and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.contracts.sales import DAILY_SUMMARY, SALE_COLUMNS, TOP_PRODUCTS
from tallyhouse.plans.audits import require_consistency
from tallyhouse.plans.incremental import incremental_refresh
from tallyhouse.plans.refresh import refresh
from tallyhouse.plans.status import layers_by_date
from tallyhouse.queries.common import (
    CHANGE_VIEWS,
    LIVE_VIEW,
    SALE,
    SILVER_VIEW,
    TYPED_VIEW,
    daily_summary_sql,
    mean_sql,
    silver_sql,
    source_sales,
    source_silver,
    top_products_sql,
    warehouse_with_silver,
)
from tallyhouse.sources.inputs import read_input, stream_input
from tallyhouse.storage.table import DAILY_PARTITIONING, MONTHLY_PARTITIONING
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import layers, monitors


def stream_load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw text rows into bronze as they arrive."""
    warehouse = Warehouse.temporary(spark, MONTHLY_PARTITIONING)
    layers.load_bronze(
        warehouse, stream_input(spark, data_dir, "raw_sales")
    ).awaitTermination()
    return (
        layers.get_bronze_with_lineage(warehouse).read().select(*SALE_COLUMNS, "row_id")
    )


STREAM_LOAD_BRONZE_SQL = f"""
WITH {TYPED_VIEW}
SELECT {SALE}, row_id FROM typed WHERE usable
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY row_id DESC) = 1"""


def stream_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid sale from the live feed into silver exactly once."""
    warehouse = Warehouse.temporary(spark, DAILY_PARTITIONING)
    layers.load_silver(
        warehouse, stream_input(spark, data_dir, "sale_feed")
    ).awaitTermination()
    return warehouse.silver.read()


STREAM_SILVER_SALES_SQL = f"WITH {LIVE_VIEW} SELECT {SALE}, revenue FROM live"


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the source extract, then merge the change stream into it."""
    warehouse = warehouse_with_silver(spark, data_dir, MONTHLY_PARTITIONING)
    layers.merge_changes(
        warehouse, stream_input(spark, data_dir, "sale_changes")
    ).awaitTermination()
    return warehouse.silver.read()


STREAM_MERGE_CHANGES_SQL = f"WITH {CHANGE_VIEWS} SELECT * FROM corrected_silver"


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily summary from the live feed."""
    warehouse = Warehouse.temporary(spark)
    layers.update_daily_summary(
        warehouse, stream_input(spark, data_dir, "sale_feed")
    ).awaitTermination()
    return warehouse.layer(DAILY_SUMMARY).read()


STREAM_DAILY_SUMMARY_SQL = f"WITH {LIVE_VIEW} {daily_summary_sql('live')}"


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the product ranking from the live feed."""
    warehouse = Warehouse.temporary(spark)
    layers.update_top_products(
        warehouse, stream_input(spark, data_dir, "sale_feed")
    ).awaitTermination()
    return warehouse.layer(TOP_PRODUCTS).read()


STREAM_TOP_PRODUCTS_SQL = f"WITH {LIVE_VIEW} {top_products_sql('live')}"


def stream_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all four layers by date after a refresh, live feed ingestion, a change merge and a full feed replay."""
    warehouse = Warehouse.temporary(spark, MONTHLY_PARTITIONING)
    refresh(warehouse, source_sales(spark, data_dir)).require_success()
    layers.update_warehouse(
        warehouse, stream_input(spark, data_dir, "sale_feed")
    ).awaitTermination()
    incremental_refresh(warehouse, read_input(spark, data_dir, "sale_changes"))
    layers.take_live_sales(warehouse, read_input(spark, data_dir, "sale_feed"))
    require_consistency(warehouse)
    return layers_by_date(warehouse)


STREAM_WAREHOUSE_SQL = f"""
WITH {CHANGE_VIEWS},
arrived AS (
    SELECT DISTINCT *, CAST(sold_at AS DATE) AS sale_date FROM sale_feed WHERE COLUMNS(*) IS NOT NULL),
bronze AS (
    SELECT * FROM corrected
    UNION ALL SELECT {SALE} FROM arrived ANTI JOIN source_sales USING (sale_id) ANTI JOIN latest USING (sale_id)),
silver AS ({silver_sql("bronze")})
SELECT * FROM (
    SELECT sale_date, count(*) AS bronze_rows, count(*) FILTER (quantity > 0 AND unit_price > 0) AS silver_rows
    FROM bronze GROUP BY sale_date)
LEFT JOIN ({daily_summary_sql("silver")}) USING (sale_date)"""


def stream_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live sales per region over one-hour windows that slide every 15 minutes."""
    warehouse = Warehouse.temporary(spark)
    monitors.track_region_revenue(
        warehouse, stream_input(spark, data_dir, "sale_feed")
    ).awaitTermination()
    return monitors.get_monitor_table(warehouse, monitors.REGION_REVENUE).read()


STREAM_REGION_REVENUE_SQL = f"""
WITH {LIVE_VIEW}
SELECT region, period_start, period_start + INTERVAL 1 HOUR AS period_end, count(*) AS sale_count,
       CAST(sum(quantity) AS BIGINT) AS units, sum(revenue) AS revenue
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, sold_at) - to_minutes(unnest([0, 15, 30, 45])) AS period_start
      FROM live)
GROUP BY region, period_start"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly metrics on invalid, duplicate and late sales in the live feed."""
    warehouse = Warehouse.temporary(spark)
    monitors.monitor_quality(
        warehouse, stream_input(spark, data_dir, "sale_feed")
    ).awaitTermination()
    return monitors.get_monitor_table(warehouse, monitors.FEED_QUALITY).read()


STREAM_QUALITY_MONITOR_SQL = """
SELECT date_trunc('hour', sent_at) AS sent_hour, count(*) AS messages, count(DISTINCT sale_id) AS sale_count,
       count(DISTINCT sale_id) FILTER (sold_at IS NULL OR product IS NULL OR region IS NULL OR quantity IS NULL
                                       OR unit_price IS NULL) AS with_null,
       count(DISTINCT sale_id) FILTER (quantity <= 0 OR unit_price <= 0) AS non_positive,
       count(DISTINCT sale_id) FILTER (region NOT IN ('EMEA', 'APAC', 'AMER')) AS bad_region,
       count(DISTINCT sale_id) FILTER (product = '') AS empty_product,
       count(DISTINCT sale_id) FILTER (sent_at > sold_at + INTERVAL 60 MINUTES) AS late
FROM sale_feed GROUP BY sent_hour"""


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages in which a region's feed sent no messages for over an hour."""
    warehouse = Warehouse.temporary(spark)
    monitors.detect_gaps(
        warehouse, stream_input(spark, data_dir, "sale_feed")
    ).awaitTermination()
    return monitors.get_monitor_table(warehouse, monitors.FEED_GAPS).read()


STREAM_FEED_GAPS_SQL = """
SELECT *, date_sub('second', silent_from, silent_until) AS silent_seconds
FROM (SELECT region, lag(sent_at) OVER (PARTITION BY region ORDER BY sent_at) AS silent_from, sent_at AS silent_until
      FROM sale_feed WHERE region IN ('EMEA', 'APAC', 'AMER'))
WHERE silent_until > silent_from + INTERVAL 60 MINUTES"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag live sales with an unknown product or a price far from the silver baseline."""
    warehouse = Warehouse.temporary(spark)
    monitors.refresh_baseline_prices(warehouse, source_silver(spark, data_dir))
    monitors.alert_on_prices(
        warehouse, stream_input(spark, data_dir, "sale_feed")
    ).awaitTermination()
    return monitors.get_monitor_table(warehouse, monitors.PRICE_ALERTS).read()


STREAM_PRICE_ALERTS_SQL = f"""
WITH {SILVER_VIEW}, {LIVE_VIEW},
usual AS (
    SELECT product, CAST({mean_sql("sum(unit_price)", "count(*)")} AS DECIMAL(10,2)) AS avg_unit_price
    FROM silver GROUP BY product)
SELECT sale_id, sold_at, product, unit_price, avg_unit_price,
       CASE WHEN avg_unit_price IS NULL THEN 'unknown_product' WHEN unit_price > 2 * avg_unit_price THEN 'high'
            WHEN 2 * unit_price < avg_unit_price THEN 'low' END AS alert
FROM live LEFT JOIN usual USING (product) WHERE alert IS NOT NULL"""
