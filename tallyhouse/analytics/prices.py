"""Price outlier and drift detection, both computed from counts per distinct price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import first_label
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.ordering import with_running_totals


def median_prices(silver: DataFrame, sale_counts: DataFrame) -> DataFrame:
    """Return the exact lower median price of each product in ``sale_counts``, which provides its ``sale_count``."""
    price_counts = (
        lookup_join(silver, sale_counts, "product")
        .groupBy("product", "sale_count", "unit_price")
        .count()
    )
    cumulative_counts = with_running_totals(
        price_counts, ["unit_price"], ["product"], through=F.col("count")
    )
    running_count = F.col("through")
    sale_count = F.col("sale_count")
    is_median = (running_count * 2 >= sale_count) & (
        (running_count - F.col("count")) * 2 < sale_count
    )
    return cumulative_counts.filter(is_median).select(
        "product", F.col("unit_price").alias("median_price")
    )


def price_outliers(
    silver: DataFrame, factor: int = 3, min_sales: int = 10
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median.

    Medians are only computed for products whose max/min price ratio exceeds ``factor``, as no others can have outliers.
    """
    price = F.col("unit_price")
    median = F.col("median_price")
    candidates = (
        silver.groupBy("product")
        .agg(
            F.count("*").alias("sale_count"),
            (F.max(price) > F.min(price) * factor).alias("is_spread"),
        )
        .filter(F.col("is_spread") & (F.col("sale_count") >= min_sales))
    )
    price_bounds = median_prices(silver, candidates).withColumns(
        {"lowest": F.ceil(median / factor, 2), "highest": median * factor}
    )
    direction = first_label(
        {"high": price > F.col("highest"), "low": price < F.col("lowest")}
    )
    return (
        lookup_join(silver, price_bounds, "product")
        .select("sale_id", "product", price, median, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


def price_drift(silver: DataFrame, live: DataFrame) -> DataFrame:
    """Return the Kolmogorov-Smirnov ``distance`` between silver and live prices for each region in both inputs."""
    silver_count = F.col("stored")
    live_count = F.col("arriving")
    price_counts = (
        silver.select("region", "unit_price", F.lit(False).alias("is_live"))
        .unionByName(live.select("region", "unit_price", F.lit(True).alias("is_live")))
        .groupBy("region", "unit_price")
        .agg(
            F.count_if(~F.col("is_live")).alias("stored"),
            F.count_if("is_live").alias("arriving"),
        )
    )
    cumulative_counts = with_running_totals(
        price_counts,
        ["unit_price"],
        ["region"],
        stored_so_far=silver_count,
        arriving_so_far=live_count,
    )
    totals = (
        cumulative_counts.groupBy("region")
        .agg(
            F.sum(silver_count).alias("silver_rows"),
            F.sum(live_count).alias("live_rows"),
        )
        .filter((F.col("silver_rows") > 0) & (F.col("live_rows") > 0))
    )
    cdf_diff = F.abs(
        F.col("stored_so_far") / F.col("silver_rows")
        - F.col("arriving_so_far") / F.col("live_rows")
    )
    return (
        lookup_join(cumulative_counts, totals, "region")
        .groupBy(*totals.columns)
        .agg(F.max(cdf_diff).alias("distance"))
    )
