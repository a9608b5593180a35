"""Approximate aggregations and sampling, with exact reference SQL for checking their accuracy."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import estimates
from tallyhouse.queries.common import SILVER_VIEW, month_sql, source_silver


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products sold per region, daily and over rolling 7-day and 90-day windows."""
    return estimates.active_products(source_silver(spark, data_dir))


EXACT_ACTIVE_PRODUCTS_SQL = f"""
WITH {SILVER_VIEW}
SELECT day.region, day.sale_date, count(*) FILTER (sale.sale_date = day.sale_date) AS sale_count,
       count(DISTINCT product) FILTER (sale.sale_date = day.sale_date) AS products_1d,
       count(DISTINCT product) FILTER (sale.sale_date > day.sale_date - 7) AS products_7d,
       count(DISTINCT product) AS products_90d
FROM (SELECT DISTINCT region, sale_date FROM silver) day
JOIN silver sale ON sale.region = day.region AND sale.sale_date BETWEEN day.sale_date - 89 AND day.sale_date
GROUP BY day.region, day.sale_date"""


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of revenue per sale, by region and month."""
    return estimates.revenue_quantiles(source_silver(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 20 sales per region and month, with sampling weights."""
    return estimates.audit_sample(source_silver(spark, data_dir))


SALES_BY_STRATUM_SQL = f"""
WITH {SILVER_VIEW}
SELECT region, {month_sql()} AS sale_month, list(sale_id ORDER BY sale_id) AS sale_ids,
       list(revenue ORDER BY sale_id) AS revenues
FROM silver GROUP BY region, sale_month"""


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 1% of a region's sales."""
    return estimates.best_sellers(source_silver(spark, data_dir))


EXACT_PRODUCT_COUNTS_SQL = f"""
WITH {SILVER_VIEW}
SELECT region, product, sum(count(*)) OVER (PARTITION BY region) AS region_rows, count(*) AS sales
FROM silver GROUP BY region, product"""
