"""Profiling metrics for each layer. A refresh records the same metrics in the run history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import PRICE_TYPE, mean_amount, total
from tallyhouse.operators.gold import daily_revenue


def bronze_measures() -> dict[str, Column]:
    """Return an aggregate that formats the sale date range as a string, or null for an empty layer."""
    min_date, max_date = (
        agg_func("sale_date").cast("string") for agg_func in (F.min, F.max)
    )
    return {"date_range": F.concat(min_date, F.lit(" → "), max_date)}


def silver_measures(sale_count: Column | None = None) -> dict[str, Column]:
    """Return aggregates for total revenue and unweighted average unit price, both null for an empty layer.

    For pre-aggregated rows, ``sale_count`` is the aggregate that counts the underlying sales.
    """
    price_count = F.count("unit_price") if sale_count is None else sale_count
    return {
        "total_revenue": total("revenue"),
        "avg_unit_price": mean_amount(F.sum("unit_price"), price_count).cast(
            PRICE_TYPE
        ),
    }


def subtotals_by_date(silver_df: DataFrame) -> DataFrame:
    """Pre-aggregate ``sale_count`` and the sums of ``revenue`` and ``unit_price`` by date for profiles and summaries."""
    extra_aggs = F.count("*").alias("sale_count"), F.sum("unit_price").alias(
        "unit_price"
    )
    return daily_revenue(silver_df, extra=extra_aggs).withColumnRenamed(
        "daily_revenue", "revenue"
    )


def row_count(df: DataFrame, count_col: str = "row_count") -> DataFrame:
    """Return the exact row count as a single-row DataFrame."""
    return _build_profile(df, count_col, {})


def bronze_profile(bronze_df: DataFrame) -> DataFrame:
    """Return a single row with ``rows_loaded`` and ``date_range``."""
    return _build_profile(bronze_df, "rows_loaded", bronze_measures())


def silver_profile(silver_df: DataFrame, subtotals: bool = False) -> DataFrame:
    """Return a single row with ``rows_enriched``, ``total_revenue`` and ``avg_unit_price``.

    Set ``subtotals`` if the input is pre-aggregated.
    """
    if not subtotals:
        return _build_profile(silver_df, "rows_enriched", silver_measures())
    sale_count = F.zeroifnull(F.sum("sale_count"))
    return _build_profile(
        silver_df,
        "_dates",
        {"rows_enriched": sale_count, **silver_measures(sale_count)},
    ).drop("_dates")


def gold_profile(summary_df: DataFrame, ranking_df: DataFrame) -> DataFrame:
    """Return a single row with ``days_covered`` and ``product_count``."""
    return row_count(summary_df, "days_covered").select(
        "days_covered", row_count(ranking_df).scalar().alias("product_count")
    )


def _build_profile(
    df: DataFrame, count_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    return df.agg(
        F.count("*").alias(count_col),
        *(measure.alias(name) for name, measure in measures.items())
    )
