"""Approximate analytics using sketches and samples, with a fixed shuffle size per group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.conversion import type_range
from tallyhouse.functions.money import PRICE_TYPE
from tallyhouse.functions.sketches import distinct_sketch, frequent_values
from tallyhouse.functions.temporal import sale_month
from tallyhouse.operators.keyed import lookup_join

_LARGE_REVENUE_THRESHOLD = 10**13
_LARGE_QUANTITY_THRESHOLD = int(_LARGE_REVENUE_THRESHOLD / type_range(PRICE_TYPE)[1])


def active_products(
    silver: DataFrame, periods: Sequence[int] = (1, 7, 90)
) -> DataFrame:
    """Estimate the distinct products sold per region over trailing windows ending on each of its sale dates.

    One HLL sketch is built per region and date. Longer windows merge the sketches, so each product counts once.
    """
    daily_sketches = silver.groupBy("region", "sale_date").agg(
        F.count("*").alias("sale_count"),
        distinct_sketch(F.col("product")).alias("products"),
    )
    region_window = Window.partitionBy("region").orderBy(F.unix_date("sale_date"))

    def estimate_distinct(days: int) -> Column:
        merged_sketch = F.hll_union_agg("products").over(
            region_window.rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(merged_sketch if days > 1 else "products").alias(
            f"products_{days}d"
        )

    return daily_sketches.select(
        "region", "sale_date", "sale_count", *map(estimate_distinct, periods)
    )


def revenue_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 5_000
) -> DataFrame:
    """Estimate percentiles of revenue per sale by region and month, with a rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "revenue", [percentile / 100 for percentile in percentiles], accuracy
    )
    groups = silver.groupBy("region", sale_month()).agg(
        F.count("*").alias("sale_count"), estimates.alias("estimates")
    )

    # The sketch stores doubles, so estimates with over 15 digits are replaced with the nearest actual revenue.
    # Such revenues require a very large quantity, so filtering on it lets file statistics skip most of this scan.
    large_sales = silver.filter(
        (F.col("quantity") > _LARGE_QUANTITY_THRESHOLD)
        & (F.col("revenue") >= _LARGE_REVENUE_THRESHOLD)
    )

    def correct_estimate(index: int) -> Column:
        estimate = F.col("estimates")[index]
        nearest = F.min_by("revenue", F.abs(F.col("revenue") - estimate))
        return (
            F.when(estimate >= _LARGE_REVENUE_THRESHOLD, nearest)
            .otherwise(estimate)
            .alias(f"p{percentiles[index]}")
        )

    return (
        groups.join(
            large_sales.select("region", sale_month(), "revenue"),
            ["region", "sale_month"],
            "left",
        )
        .groupBy(*groups.columns)
        .agg(*map(correct_estimate, range(len(percentiles))))
        .drop("estimates")
    )


def best_sellers(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return products with at least ``min_share`` of a region's sales. Some above ``0.8 * min_share`` may also appear.

    The count error is less than ``0.1 * min_share`` of the region's sales, regardless of catalogue size.
    """
    heavy_hitters = frequent_values(
        F.col("product"), math.ceil(1.25 / min_share), tracked=math.ceil(50 / min_share)
    )
    return (
        silver.groupBy("region")
        .agg(
            F.count("*").alias("region_rows"),
            F.inline(heavy_hitters).alias("product", "count_estimate"),
        )
        .filter(F.col("count_estimate") >= 0.9 * min_share * F.col("region_rows"))
        .select("region", "product", "region_rows", "count_estimate")
    )


def audit_sample(silver: DataFrame, per_stratum: int = 20, seed: int = 42) -> DataFrame:
    """Return a uniform sample stratified by region and month, with a ``weight`` that scales it to the population.

    Each sale id is hashed to a score between 0 and 1 and the lowest scores are selected, so the sample
    does not depend on row order. Rows are pre-filtered by score to keep the sort small. The filter
    oversamples enough that the probability of keeping too few rows is below 10^-40.
    """
    strata = ["region", "sale_month"]
    size = F.col("stratum_rows")
    hash_score = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "sale_id"), 11) / 2**53
    sales = silver.select(
        "sale_id", "region", sale_month(), "revenue", hash_score.alias("lot")
    )
    stratum_counts = sales.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    return (
        lookup_join(sales, stratum_counts, strata)
        .filter(F.col("lot") * size < 3 * per_stratum + 150)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*strata).orderBy("lot", "sale_id")),
        )
        .filter(F.col("place") <= per_stratum)
        .select(
            "sale_id",
            *strata,
            "revenue",
            size,
            (size / F.least(size, F.lit(per_stratum))).alias("weight"),
        )
    )
