"""Serving queries for downstream consumers. Each query exports JSON records and reads them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import DAILY_SUMMARY, SILVER, TOP_PRODUCTS
from tallyhouse.operators import gold, listings
from tallyhouse.plans import exports
from tallyhouse.plans.layers import overwrite_layer
from tallyhouse.queries.common import GOLD_VIEWS, source_silver, warehouse_with_bronze
from tallyhouse.storage.warehouse import Warehouse


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 rows of the stored daily summary, newest first."""
    warehouse = Warehouse.temporary(spark)
    overwrite_layer(
        warehouse, DAILY_SUMMARY, gold.daily_summary(source_silver(spark, data_dir))
    )
    return exports.serve_latest_days(warehouse).read(spark)


LATEST_DAYS_SQL = f"""
WITH {GOLD_VIEWS}
SELECT CAST(row_number() OVER (ORDER BY sale_date DESC) AS INT) AS position, *
FROM summary ORDER BY sale_date DESC LIMIT 30"""


def recent_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three daily summary rows, which each run attaches to its history record."""
    return listings.recent_sample(gold.daily_summary(source_silver(spark, data_dir)))


RECENT_SAMPLE_SQL = (
    f"WITH {GOLD_VIEWS} SELECT * FROM summary ORDER BY sale_date DESC LIMIT 3"
)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full stored product ranking, with rows numbered in serving order."""
    warehouse = Warehouse.temporary(spark)
    overwrite_layer(
        warehouse, TOP_PRODUCTS, gold.top_products(source_silver(spark, data_dir))
    )
    return exports.serve_leaderboard(warehouse).read(spark)


LEADERBOARD_SQL = f"""
WITH {GOLD_VIEWS}
SELECT row_number() OVER (ORDER BY rank, product) AS position, rank, product, total_revenue, total_units,
       count(*) OVER () AS product_count
FROM ranking"""


def bronze_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five bronze sales with the lowest IDs, along with the layer's total row count."""
    export = exports.serve_bronze_sample(warehouse_with_bronze(spark, data_dir))
    return export.read(spark).withColumn(
        "total_rows", F.lit(export.total_rows).cast("bigint")
    )


BRONZE_SAMPLE_SQL = "SELECT *, count(*) OVER () AS total_rows FROM source_sales ORDER BY sale_id LIMIT 5"


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all silver rows as JSON Lines and return each raw line with its parsed values."""
    export = exports.export_records(
        Warehouse.temporary(spark), SILVER, source_silver(spark, data_dir)
    )
    return export.read_with_text(spark)
