"""Full refresh, resume and rollback scenarios, and post-refresh queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import SILVER
from tallyhouse.operators.changes import apply_changes
from tallyhouse.operators.intake import parse_sales
from tallyhouse.plans import audits, catalog, retention, status
from tallyhouse.plans.refresh import refresh, refresh_from, resume_refresh
from tallyhouse.queries.common import (
    CHANGE_VIEWS,
    GOLD_VIEWS,
    SALE,
    SILVER_VIEW,
    TYPED_VIEW,
    silver_sql,
    stacked_gold_sql,
    top_products_sql,
)
from tallyhouse.queries.layers import (
    BRONZE_PROFILE_SQL,
    GOLD_PROFILE_SQL,
    SILVER_PROFILE_SQL,
)
from tallyhouse.sources.inputs import input_path, read_input
from tallyhouse.storage.table import MONTHLY_PARTITIONING
from tallyhouse.storage.warehouse import Warehouse


def _build_refreshed_warehouse(
    spark: SparkSession, data_dir: str, partitioning: str | None = None
) -> Warehouse:
    warehouse = Warehouse.temporary(spark, partitioning)
    refresh_from(warehouse, input_path(data_dir, "source_sales")).require_success()
    return warehouse


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four layers from the extract and return the union of both gold tables."""
    return status.stacked_gold(_build_refreshed_warehouse(spark, data_dir))


FULL_REFRESH_SQL = f"WITH {SILVER_VIEW} {stacked_gold_sql('silver')}"


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh and return its metrics from the run history."""
    warehouse = Warehouse.temporary(spark)
    report = refresh_from(
        warehouse, input_path(data_dir, "source_sales")
    ).require_success()
    return status.run_metrics(warehouse, report.run.run_id)


RUN_METRICS_SQL = f"""
SELECT * FROM ({BRONZE_PROFILE_SQL}) POSITIONAL JOIN ({SILVER_PROFILE_SQL}) POSITIONAL JOIN ({GOLD_PROFILE_SQL})"""


def refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after silver, resume it, and report which attempt built each layer."""
    warehouse = Warehouse.temporary(spark)
    source_path = input_path(data_dir, "source_sales")
    refresh_from(warehouse, source_path, stop_after=SILVER).require_success()
    resume_refresh(warehouse, source_path).require_success()
    return status.layer_status(warehouse)


REFRESH_RESUME_SQL = f"""
WITH {GOLD_VIEWS}
SELECT 'bronze_sales' AS layer, 1 AS attempt, count(*) AS row_count, NULL AS revenue FROM source_sales
UNION ALL SELECT 'silver_sales', 1, count(*), sum(revenue) FROM silver
UNION ALL SELECT 'gold_daily_summary', 2, count(*), sum(daily_revenue) FROM summary
UNION ALL SELECT 'gold_top_products', 2, count(*), sum(total_revenue) FROM ranking"""


def refresh_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the extract, try to replace it with all raw sales, and return the outcome and stored totals."""
    warehouse = _build_refreshed_warehouse(spark, data_dir)
    report = refresh(warehouse, parse_sales(read_input(spark, data_dir, "raw_sales")))
    return status.stored_totals(warehouse).select(
        F.lit(report.bad_rows).cast("bigint").alias("bad_rows"),
        F.lit(report.repeated_keys).cast("bigint").alias("repeated_keys"),
        F.lit(report.success).alias("replaced"),
        "*",
    )


REFRESH_ROLLBACK_SQL = f"""
WITH {TYPED_VIEW},
faults AS (
    SELECT (SELECT count(*) FROM typed WHERE NOT usable) AS bad_rows,
           (SELECT count(*) FROM (SELECT 1 FROM typed GROUP BY sale_id HAVING count(sale_id) > 1)) AS repeated_keys),
verdict AS (SELECT *, bad_rows + repeated_keys = 0 AS replaced FROM faults),
bronze AS (
    SELECT {SALE} FROM typed WHERE (SELECT replaced FROM verdict)
    UNION ALL SELECT {SALE} FROM source_sales WHERE NOT (SELECT replaced FROM verdict)),
totals AS (
    SELECT (SELECT count(*) FROM bronze) AS bronze_rows, count(*) AS silver_rows,
           count(DISTINCT sale_date) AS days_covered, count(DISTINCT product) AS product_count,
           sum(revenue) AS total_revenue
    FROM ({silver_sql("bronze")}))
SELECT * FROM verdict POSITIONAL JOIN totals"""


def check_layer_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh and check layer row counts against the demo dataset: 500 sales, at least 80 days, 5 products."""
    return audits.audit_layer_sizes(
        _build_refreshed_warehouse(spark, data_dir), sales=500, min_days=80, products=5
    )


CHECK_LAYER_SIZES_SQL = f"""
WITH {GOLD_VIEWS},
sizes(layer, comparison, expected_rows, actual_rows) AS (
    SELECT 'bronze_sales', 'equal', 500, count(*) FROM source_sales
    UNION ALL SELECT 'silver_sales', 'equal', (SELECT count(*) FROM source_sales), count(*) FROM silver
    UNION ALL SELECT 'gold_daily_summary', 'at_least', 80, count(*) FROM summary
    UNION ALL SELECT 'gold_top_products', 'equal', 5, count(*) FROM ranking)
SELECT *, actual_rows - expected_rows AS difference,
       difference = 0 OR (difference > 0 AND comparison = 'at_least') AS passed
FROM sizes"""


def run_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the original and then the corrected extract, and return both product rankings via run history."""
    warehouse = Warehouse.temporary(spark)
    sales = read_input(spark, data_dir, "source_sales")
    corrected_sales = apply_changes(sales, read_input(spark, data_dir, "sale_changes"))
    runs = [
        refresh(warehouse, df).require_success().run for df in (sales, corrected_sales)
    ]
    original_ranking, corrected_ranking = (
        status.run_ranking(warehouse, run.run_id).select(
            F.lit(run_number).alias("run_number"), "*"
        )
        for run_number, run in enumerate(runs, start=1)
    )
    return original_ranking.union(corrected_ranking)


RUN_LEADERBOARDS_SQL = f"""
WITH {SILVER_VIEW}, {CHANGE_VIEWS}
SELECT 1 AS run_number, *, count(*) OVER () AS product_count FROM ({top_products_sql("silver")})
UNION ALL SELECT 2, *, count(*) OVER () FROM ({top_products_sql("corrected_silver")})"""


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh and publish the data contract metadata with a profile of every stored column."""
    return catalog.publish_catalog(_build_refreshed_warehouse(spark, data_dir))


def archive_expired_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh, archive sales past 90-day retention as of 2026-03-31, and count by product and storage tier."""
    warehouse = _build_refreshed_warehouse(spark, data_dir, MONTHLY_PARTITIONING)
    retention.archive_expired_sales(warehouse, date(2026, 3, 31), days=90)
    return retention.sales_by_storage_tier(warehouse)


ARCHIVE_EXPIRED_SALES_SQL = f"""
WITH recent AS (FROM source_sales WHERE sale_date >= '2026-01-01'), silver AS ({silver_sql("recent")})
SELECT * FROM (
    SELECT product, count(*) FILTER (sale_date < '2026-01-01') AS archived_rows, count(*) - archived_rows AS bronze_rows
    FROM source_sales GROUP BY product)
LEFT JOIN ({top_products_sql("silver")}) USING (product)"""
