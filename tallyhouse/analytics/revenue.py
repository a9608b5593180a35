"""Revenue over time, by region and by product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import REGIONS
from tallyhouse.functions.logic import first_label
from tallyhouse.functions.money import PRICE_TYPE, mean_amount, total
from tallyhouse.functions.temporal import sale_month
from tallyhouse.operators.gold import with_rolling_mean
from tallyhouse.operators.timeline import regional_calendar


def calendar_daily_summary(silver: DataFrame) -> DataFrame:
    """Return revenue per region and calendar date, with a seven-day rolling mean. Days without sales count as zero."""
    return with_rolling_mean(
        regional_calendar(silver).select("region", "sale_date", "daily_revenue"),
        by=["region"],
    )


def product_daily_summary(silver: DataFrame) -> DataFrame:
    """Return daily totals per product, with a rolling mean over its last seven days with sales."""
    daily_totals = silver.groupBy("product", "sale_date").agg(
        total("revenue").alias("daily_revenue"), F.sum("quantity").alias("daily_units")
    )
    return with_rolling_mean(daily_totals, by=["product"])


def daily_anomalies(silver: DataFrame, regions: Sequence[str] = REGIONS) -> DataFrame:
    """Return days when a region's revenue is over twice or under half its baseline, as after a lost or duplicate load.

    The baseline is the median revenue for the same weekday over the previous four weeks.
    """
    window = Window.partitionBy("region").orderBy("sale_date")
    history = F.sort_array(
        F.array(
            *(F.lag("daily_revenue", 7 * weeks).over(window) for weeks in (1, 2, 3, 4))
        )
    )
    actual = F.col("daily_revenue")
    expected = F.col("expected_revenue")
    direction = first_label(
        {"high": actual > expected * 2, "low": actual * 2 < expected}
    )
    return (
        regional_calendar(silver)
        .filter(F.col("region").isin(*regions))
        .withColumn("earlier", history)
        .filter(F.datediff("sale_date", "first_date") >= 28)
        .withColumn(
            "expected_revenue",
            mean_amount(F.col("earlier")[1] + F.col("earlier")[2], F.lit(2)),
        )
        .select("region", "sale_date", actual, expected, direction.alias("direction"))
        .filter((expected > 0) & F.col("direction").isNotNull())
    )


def revenue_cube(silver: DataFrame) -> DataFrame:
    """Aggregate sales by month, region and product with all subtotals. A null dimension means all of its values.

    The cube expands each input row into eight, so sales are pre-aggregated at the finest grain first.
    """
    base_totals = silver.groupBy(sale_month(), "region", "product").agg(
        F.count("*").alias("sales"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("unit_price").alias("prices"),
    )
    return base_totals.cube("sale_month", "region", "product").agg(
        F.sum("sales").alias("sale_count"),
        F.sum("units").alias("total_units"),
        total("revenue").alias("total_revenue"),
        mean_amount(F.sum("prices"), F.sum("sales"))
        .cast(PRICE_TYPE)
        .alias("avg_unit_price"),
    )
