"""Gold layer aggregates: daily revenue with a rolling mean, and product rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import mean_amount, total
from tallyhouse.operators.ordering import with_dense_rank


def daily_revenue(
    silver: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute revenue and any ``extra`` aggregates per ``by`` group and date. Dates without sales are omitted."""
    return silver.groupBy(*by, "sale_date").agg(
        total("revenue").alias("daily_revenue"), *extra
    )


def product_totals(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum revenue and units per ``by`` group and exact product name."""
    return silver.groupBy(*by, "product").agg(
        total("revenue").alias("total_revenue"), F.sum("quantity").alias("total_units")
    )


def with_rolling_mean(
    daily: DataFrame, by: Sequence[str] = (), rows: int = 7
) -> DataFrame:
    """Add ``rolling_7d_rev``, the mean ``daily_revenue`` over the last ``rows`` rows, including the current one.

    The window frame is row-based, so it spans gaps in the dates. Each group is processed by a single task,
    but has only one row per date, so partition size depends on the date range rather than the number of sales.
    """
    window = Window.partitionBy(*by).orderBy("sale_date").rowsBetween(1 - rows, 0)
    windowed = daily.withColumns(
        {
            "_sum": F.sum("daily_revenue").over(window),
            "_rows": F.count("*").over(window),
        }
    )
    return windowed.select(
        *daily.columns,
        mean_amount(F.col("_sum"), F.col("_rows")).alias("rolling_7d_rev")
    )


def with_product_rank(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a dense ``rank`` by ``total_revenue``. Scales to any number of products."""
    return with_dense_rank(totals, "total_revenue", "product", by)


def daily_summary(
    silver: DataFrame, rows: int = 7, subtotals: bool = False
) -> DataFrame:
    """Build ``gold_daily_summary``. Set ``subtotals`` if the input is pre-aggregated to one row per date."""
    daily = (
        silver.select("sale_date", F.col("revenue").alias("daily_revenue"))
        if subtotals
        else daily_revenue(silver)
    )
    return with_rolling_mean(daily, rows=rows)


def top_products(silver: DataFrame) -> DataFrame:
    """Build ``gold_top_products``. Despite the name, it includes every product."""
    return with_product_rank(product_totals(silver))


def negate_sales(silver: DataFrame) -> DataFrame:
    """Negate quantity and revenue to produce reversals that retract the sales from a gold table."""
    return silver.withColumns(
        {"quantity": -F.col("quantity"), "revenue": -F.col("revenue")}
    )


def add_to_daily_summary(summary: DataFrame, sales: DataFrame) -> DataFrame:
    """Incrementally update the summary with silver sales and reversals, recomputing all rolling means.

    Every silver sale is worth at least a cent, so a date with zero revenue has no sales left and is dropped.
    """
    combined = summary.select("sale_date", "daily_revenue").unionByName(
        daily_revenue(sales)
    )
    daily = combined.groupBy("sale_date").agg(
        total("daily_revenue").alias("daily_revenue")
    )
    return with_rolling_mean(daily.filter(F.col("daily_revenue") != 0))


def add_to_top_products(ranking: DataFrame, sales: DataFrame) -> DataFrame:
    """Incrementally update the ranking with silver sales and reversals, dropping products with no sales left."""
    current = ranking.select(
        "product",
        F.col("total_units").alias("quantity"),
        F.col("total_revenue").alias("revenue"),
    )
    totals = product_totals(current.unionByName(sales.select(*current.columns)))
    return with_product_rank(totals.filter(F.col("total_units") != 0))
