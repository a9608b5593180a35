"""Individual steps for building and profiling the four warehouse layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.contracts.sales import DAILY_SUMMARY, SILVER, TOP_PRODUCTS
from tallyhouse.operators import gold, profiles, silver
from tallyhouse.plans import layers
from tallyhouse.queries.common import (
    GOLD_VIEWS,
    REVENUE,
    SILVER_VIEW,
    mean_sql,
    silver_sql,
    source_sales,
    source_silver,
    warehouse_with_bronze,
    warehouse_with_silver,
)
from tallyhouse.sources import synthetic


def generate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seeded synthetic sales for the 90 days ending 2026-03-31, matching the extract's row count."""
    return synthetic.generate_sales(
        spark, source_sales(spark, data_dir).count(), seed=42, as_of=date(2026, 3, 31)
    )


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with a positive quantity and unit price."""
    return silver.quality_filter(source_sales(spark, data_dir))


QUALITY_FILTER_SQL = "SELECT * FROM source_sales WHERE quantity > 0 AND unit_price > 0"


def derive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a revenue column to all sales. Revenue is negative for returns."""
    return silver.derive_revenue(source_sales(spark, data_dir))


DERIVE_REVENUE_SQL = f"SELECT *, {REVENUE} AS revenue FROM source_sales"


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the silver layer from bronze."""
    return layers.rebuild_layer(warehouse_with_bronze(spark, data_dir), SILVER).read()


SILVER_SALES_SQL = silver_sql("source_sales")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze sales that fail the silver quality rules, with their rejection reasons."""
    return layers.write_rejected_rows(warehouse_with_bronze(spark, data_dir))


REJECTED_ROWS_SQL = """
SELECT *, concat_ws('; ', CASE WHEN quantity <= 0 THEN 'quantity > 0' END,
                          CASE WHEN unit_price <= 0 THEN 'unit_price > 0' END) AS reasons
FROM source_sales WHERE quantity <= 0 OR unit_price <= 0"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver revenue by date."""
    return gold.daily_revenue(source_silver(spark, data_dir))


DAILY_REVENUE_SQL = f"WITH {GOLD_VIEWS} SELECT sale_date, daily_revenue FROM summary"


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver revenue and units by product."""
    return gold.product_totals(source_silver(spark, data_dir))


PRODUCT_TOTALS_SQL = (
    f"WITH {GOLD_VIEWS} SELECT product, total_revenue, total_units FROM ranking"
)


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the daily summary from the stored silver table."""
    return layers.rebuild_layer(
        warehouse_with_silver(spark, data_dir), DAILY_SUMMARY
    ).read()


GOLD_DAILY_SUMMARY_SQL = f"WITH {GOLD_VIEWS} SELECT * FROM summary"


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the product ranking from the stored silver table."""
    return layers.rebuild_layer(
        warehouse_with_silver(spark, data_dir), TOP_PRODUCTS
    ).read()


GOLD_TOP_PRODUCTS_SQL = f"WITH {GOLD_VIEWS} SELECT * FROM ranking"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact bronze row count."""
    return profiles.row_count(source_sales(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM source_sales"


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze row count and date range."""
    return profiles.bronze_profile(source_sales(spark, data_dir))


BRONZE_PROFILE_SQL = """
SELECT count(*) AS rows_loaded, min(sale_date) || ' → ' || max(sale_date) AS date_range FROM source_sales"""


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver row count, total revenue and average unit price."""
    return profiles.silver_profile(source_silver(spark, data_dir))


SILVER_PROFILE_SQL = f"""
WITH {SILVER_VIEW}
SELECT count(*) AS rows_enriched, sum(revenue) AS total_revenue,
       CAST({mean_sql("sum(unit_price)", "count(*)")} AS DECIMAL(10,2)) AS avg_unit_price
FROM silver"""


def gold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct dates and products in the gold tables."""
    return profiles.gold_profile(
        daily_revenue(spark, data_dir), product_totals(spark, data_dir)
    )


GOLD_PROFILE_SQL = f"""
WITH {SILVER_VIEW}
SELECT count(DISTINCT sale_date) AS days_covered, count(DISTINCT product) AS product_count FROM silver"""


def ensure_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing layers of a bronze-only warehouse as empty tables with the expected schemas."""
    return layers.ensure_layers(warehouse_with_bronze(spark, data_dir))


ENSURE_LAYERS_SQL = """
SELECT layer, existed, size AS rows_before, size AS rows_after, column_names
FROM (VALUES
    ('bronze_sales', true, (SELECT count(*) FROM source_sales), 'sale_id,sale_date,product,region,quantity,unit_price'),
    ('silver_sales', false, 0, 'sale_id,sale_date,product,region,quantity,unit_price,revenue'),
    ('gold_daily_summary', false, 0, 'sale_date,daily_revenue,rolling_7d_rev'),
    ('gold_top_products', false, 0, 'product,total_revenue,total_units,rank')
) AS layers(layer, existed, size, column_names)"""
