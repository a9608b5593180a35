"""Queries that apply change data capture (CDC) records to the source extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.contracts.sales import BRONZE, DAILY_SUMMARY, TOP_PRODUCTS
from tallyhouse.operators import versions
from tallyhouse.operators.changes import apply_changes, silver_diff_from_changes
from tallyhouse.operators.gold import daily_summary, top_products
from tallyhouse.operators.silver import to_silver
from tallyhouse.plans import corrections, incremental
from tallyhouse.plans.layers import overwrite_layer
from tallyhouse.plans.refresh import refresh
from tallyhouse.plans.status import stacked_gold
from tallyhouse.queries.common import (
    CHANGE_VIEWS,
    GOLD_VIEWS,
    REVENUE,
    SALE,
    SILVER_VIEW,
    daily_summary_sql,
    month_sql,
    source_sales,
    stacked_gold_sql,
    top_products_sql,
    warehouse_with_silver,
)
from tallyhouse.sources.inputs import read_input
from tallyhouse.storage.table import DAILY_PARTITIONING, MONTHLY_PARTITIONING
from tallyhouse.storage.warehouse import Warehouse


def _read_sales_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return source_sales(spark, data_dir), read_input(spark, data_dir, "sale_changes")


def merge_sale_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by month and merge the changes into it."""
    warehouse = Warehouse.temporary(spark, MONTHLY_PARTITIONING)
    sales, changes = _read_sales_and_changes(spark, data_dir)
    overwrite_layer(warehouse, BRONZE, sales)
    return corrections.merge_into_bronze(warehouse, changes)


MERGE_SALE_CHANGES_SQL = f"""
WITH {CHANGE_VIEWS}
SELECT *, CASE WHEN sale_id NOT IN (SELECT sale_id FROM latest) THEN 'unchanged'
               WHEN sale_id IN (SELECT sale_id FROM source_sales) THEN 'updated' ELSE 'inserted' END AS origin
FROM corrected"""


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary and apply the changes incrementally, flagging restated dates."""
    warehouse = Warehouse.temporary(spark)
    sales, changes = _read_sales_and_changes(spark, data_dir)
    overwrite_layer(warehouse, DAILY_SUMMARY, daily_summary(to_silver(sales)))
    return incremental.update_daily_summary(warehouse, sales, changes)


INCREMENTAL_DAILY_SUMMARY_SQL = f"""
WITH {GOLD_VIEWS}, {CHANGE_VIEWS}, updated AS ({daily_summary_sql("corrected_silver")})
SELECT updated.*, updated.daily_revenue IS DISTINCT FROM summary.daily_revenue
                  OR updated.rolling_7d_rev <> summary.rolling_7d_rev AS restated
FROM updated LEFT JOIN summary USING (sale_date)"""


def incremental_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product ranking and apply the changes incrementally, including previous ranks in the result."""
    warehouse = Warehouse.temporary(spark)
    sales, changes = _read_sales_and_changes(spark, data_dir)
    overwrite_layer(warehouse, TOP_PRODUCTS, top_products(to_silver(sales)))
    return incremental.update_top_products(warehouse, sales, changes)


INCREMENTAL_TOP_PRODUCTS_SQL = f"""
WITH {GOLD_VIEWS}, {CHANGE_VIEWS}, updated AS ({top_products_sql("corrected_silver")})
SELECT updated.*, ranking.rank AS previous_rank FROM updated LEFT JOIN ranking USING (product)"""


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the extract, propagate the changes through all layers, and return both gold tables."""
    warehouse = Warehouse.temporary(spark, MONTHLY_PARTITIONING)
    sales, changes = _read_sales_and_changes(spark, data_dir)
    refresh(warehouse, sales).require_success()
    incremental.incremental_refresh(warehouse, changes)
    return stacked_gold(warehouse)


INCREMENTAL_REFRESH_SQL = f"WITH {CHANGE_VIEWS} {stacked_gold_sql('corrected_silver')}"


def backfill_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by day and backfill March 2026 from the corrected sales."""
    warehouse = warehouse_with_silver(spark, data_dir, DAILY_PARTITIONING)
    corrected_sales = apply_changes(*_read_sales_and_changes(spark, data_dir))
    return corrections.backfill_silver(
        warehouse, corrected_sales, date(2026, 3, 1), date(2026, 3, 31)
    )


BACKFILL_SILVER_SQL = f"""
WITH {SILVER_VIEW}, {CHANGE_VIEWS},
rebuilt AS (SELECT * FROM corrected_silver WHERE sale_date BETWEEN '2026-03-01' AND '2026-03-31')
SELECT *, true AS backfilled FROM rebuilt
UNION ALL
SELECT *, false FROM silver ANTI JOIN rebuilt USING (sale_id)
WHERE sale_date NOT BETWEEN '2026-03-01' AND '2026-03-31'"""


def silver_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows that the changes add, remove or update."""
    return silver_diff_from_changes(*_read_sales_and_changes(spark, data_dir))


SILVER_DIFF_SQL = f"""
WITH {SILVER_VIEW}, {CHANGE_VIEWS}
SELECT sale_id,
    CASE WHEN was.revenue IS NULL THEN 'added' WHEN now.revenue IS NULL THEN 'removed'
         ELSE 'changed' END AS change_type,
    nullif(concat_ws(',', CASE WHEN was.sale_date <> now.sale_date THEN 'sale_date' END,
                          CASE WHEN was.product <> now.product THEN 'product' END,
                          CASE WHEN was.region <> now.region THEN 'region' END,
                          CASE WHEN was.quantity <> now.quantity THEN 'quantity' END,
                          CASE WHEN was.unit_price <> now.unit_price THEN 'unit_price' END), '') AS changed_columns,
    CAST(coalesce(now.revenue, 0) - coalesce(was.revenue, 0) AS DECIMAL(38,2)) AS revenue_delta
FROM silver was FULL JOIN corrected_silver now USING (sale_id)
WHERE change_type <> 'changed' OR changed_columns IS NOT NULL"""


def sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each sale with its validity period (SCD Type 2)."""
    return corrections.store_sale_history(
        Warehouse.temporary(spark), *_read_sales_and_changes(spark, data_dir)
    )


SALE_HISTORY_SQL = f"""
WITH {CHANGE_VIEWS},
events AS (
    SELECT *, lead(changed_at) OVER in_order AS valid_to, count(*) FILTER (NOT is_delete) OVER in_order AS number
    FROM (SELECT * FROM changes UNION ALL BY NAME SELECT *, false AS is_delete FROM source_sales)
    WINDOW in_order AS (PARTITION BY sale_id ORDER BY changed_at NULLS FIRST, change_id))
SELECT {SALE}, CAST(number AS INT) AS version, changed_at AS valid_from, valid_to FROM events WHERE NOT is_delete"""


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's restated revenue as of every date on which corrections were made."""
    return versions.revenue_restatements(*_read_sales_and_changes(spark, data_dir))


REVENUE_RESTATEMENTS_SQL = f"""
WITH {SILVER_VIEW}, {CHANGE_VIEWS},
original AS (SELECT {month_sql()} AS sale_month, sum(revenue) AS first_revenue FROM silver GROUP BY sale_month),
reported AS (
    SELECT report_date, {month_sql()} AS sale_month, count(*) AS sale_count, sum({REVENUE}) AS revenue
    FROM (SELECT DISTINCT CAST(changed_at AS DATE) AS report_date FROM changes)
    JOIN ({SALE_HISTORY_SQL}) ON coalesce(CAST(valid_from AS DATE), '-infinity') <= report_date
                             AND coalesce(CAST(valid_to AS DATE), 'infinity') > report_date
    WHERE quantity > 0 AND unit_price > 0 GROUP BY report_date, sale_month)
SELECT reported.*, revenue - coalesce(first_revenue, 0) AS restated_by
FROM reported LEFT JOIN original USING (sale_month)"""
