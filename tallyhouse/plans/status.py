"""Warehouse status reports built from the stored tables and run history."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import (
    BRONZE,
    DAILY_SUMMARY,
    LAYERS,
    SILVER,
    TOP_PRODUCTS,
)
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.storage.table import read_parquet_dirs
from tallyhouse.storage.warehouse import Warehouse

_REVENUE_COLUMNS = {
    SILVER: "revenue",
    DAILY_SUMMARY: "daily_revenue",
    TOP_PRODUCTS: "total_revenue",
}


def layer_status(warehouse: Warehouse) -> DataFrame:
    """Return one row per layer with its build attempt, row count and revenue (null for bronze)."""

    def summarize_layer(layer: str) -> DataFrame:
        table = warehouse.layer(layer)
        snapshot = table.snapshot()
        return table.read(snapshot).agg(
            F.lit(layer).alias("layer"),
            F.lit(snapshot.notes.get("attempt")).cast("int").alias("attempt"),
            F.count("*").alias("row_count"),
            total(_REVENUE_COLUMNS.get(layer, F.lit(None).cast(TOTAL_TYPE))).alias(
                "revenue"
            ),
        )

    return reduce(DataFrame.unionByName, map(summarize_layer, LAYERS))


def stored_totals(warehouse: Warehouse) -> DataFrame:
    """Return a single row with the row counts of all four layers and silver's total revenue."""
    return layer_status(warehouse).agg(
        _layer_metric(BRONZE, "row_count").alias("bronze_rows"),
        _layer_metric(SILVER, "row_count").alias("silver_rows"),
        _layer_metric(DAILY_SUMMARY, "row_count").alias("days_covered"),
        _layer_metric(TOP_PRODUCTS, "row_count").alias("product_count"),
        _layer_metric(SILVER, "revenue").alias("total_revenue"),
    )


def run_metrics(warehouse: Warehouse, run_id: int) -> DataFrame:
    """Return a single row with a run's layer metrics from the run history."""
    builds = warehouse.history.read().filter(
        (F.col("run_id") == run_id) & (F.col("status") == "success")
    )
    return builds.agg(
        _layer_metric(BRONZE, "row_count").alias("rows_loaded"),
        _layer_metric(BRONZE, "date_range").alias("date_range"),
        _layer_metric(SILVER, "row_count").alias("rows_enriched"),
        _layer_metric(SILVER, "total_revenue").alias("total_revenue"),
        _layer_metric(SILVER, "avg_unit_price").alias("avg_unit_price"),
        _layer_metric(DAILY_SUMMARY, "row_count").alias("days_covered"),
        _layer_metric(TOP_PRODUCTS, "row_count").alias("product_count"),
    )


def run_ranking(warehouse: Warehouse, run_id: int) -> DataFrame:
    """Return the full ranking published by a run of any age, in rank order and with its ``product_count``."""
    builds = warehouse.history.read().filter(
        (F.col("run_id") == run_id) & (F.col("status") == "success")
    )
    record = (
        builds.filter(F.col("ranking_folder").isNotNull())
        .orderBy(F.desc("finished_at"))
        .first()
    )
    if record is None:
        raise FileNotFoundError(f"run {run_id} has published no ranking")
    path = warehouse.layer(TOP_PRODUCTS).path_of(record.ranking_folder)
    ranking = read_parquet_dirs(warehouse.spark, [path], LAYERS[TOP_PRODUCTS].types)
    return ranking.withColumn(
        "product_count", F.lit(record.row_count).cast("bigint")
    ).orderBy("rank", "product")


def layers_by_date(warehouse: Warehouse) -> DataFrame:
    """Return the bronze and silver row counts and the daily summary metrics for each date in bronze."""
    bronze, silver = (
        warehouse.layer(layer).read().groupBy("sale_date").agg(F.count("*").alias(name))
        for layer, name in ((BRONZE, "bronze_rows"), (SILVER, "silver_rows"))
    )
    counts = bronze.join(silver, "sale_date", "left").fillna({"silver_rows": 0})
    return counts.join(warehouse.layer(DAILY_SUMMARY).read(), "sale_date", "left")


def stacked_gold(warehouse: Warehouse) -> DataFrame:
    """Return the union of both gold tables, keyed by ``layer`` and ``entry`` (a date or a product)."""
    days = warehouse.layer(DAILY_SUMMARY).read()
    products = warehouse.layer(TOP_PRODUCTS).read()
    return days.select(
        F.lit(DAILY_SUMMARY).alias("layer"),
        F.col("sale_date").cast("string").alias("entry"),
        F.col("daily_revenue").alias("revenue"),
        "rolling_7d_rev",
    ).unionByName(
        products.select(
            F.lit(TOP_PRODUCTS).alias("layer"),
            F.col("product").alias("entry"),
            F.col("total_revenue").alias("revenue"),
            "total_units",
            "rank",
        ),
        allowMissingColumns=True,
    )


def _layer_metric(layer: str, metric: str) -> Column:
    return F.max(F.when(F.col("layer") == layer, F.col(metric)))
