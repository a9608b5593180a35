"""Monthly price index and price elasticity of demand."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import PRICE_TYPE
from tallyhouse.functions.temporal import sale_month
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.storage.scratch import materialize, materialize_with_metrics


def monthly_price_index(silver: DataFrame) -> DataFrame:
    """Compute a monthly price index (first month = 100), controlling for changes in product mix.

    Log price is modelled with product and month fixed effects. Demeaning by product eliminates the product
    effects, leaving one normal equation per month. Spark aggregates these, so the linear system scales with
    the number of months rather than products. The index is null for any month that is not connected to the
    first through a chain of shared products.
    """
    log_price = F.log(F.sum("revenue").cast("double") / F.sum("quantity"))
    observations, metrics = materialize_with_metrics(
        silver.groupBy("product", F.unix_date(sale_month()).alias("month")).agg(
            log_price.alias("log_price")
        ),
        months=F.collect_set("month"),
    )
    months = F.lit(sorted(metrics["months"])).cast("array<int>")

    product_window = Window.partitionBy("product")
    demeaned = observations.select(
        "month",
        (F.col("log_price") - F.avg("log_price").over(product_window)).alias(
            "deviation"
        ),
        F.sort_array(F.collect_list("month").over(product_window)).alias("sold_in"),
    )
    # Products sold in the same set of months contribute identical coefficients, so pre-aggregate them.
    month_patterns = demeaned.groupBy("month", "sold_in").agg(
        F.count("*").alias("products"), F.sum("deviation").alias("deviation")
    )
    weight = F.col("products") / F.size("sold_in")
    weights = F.transform(
        months,
        lambda month: F.when(F.array_contains("sold_in", month), weight).otherwise(0.0),
    )
    equations = materialize(
        month_patterns.groupBy("month").agg(
            F.sum("products").alias("product_count"),
            F.sum("deviation").alias("deviation"),
            Summarizer.sum(array_to_vector(weights)).alias("overlap"),
        )
    )
    levels = F.lit(_solve_price_levels(sorted(equations.collect()))).cast(
        "array<double>"
    )
    return equations.select(
        F.date_from_unix_date("month").alias("sale_month"),
        "product_count",
        F.element_at(
            levels, F.array_position(months, F.col("month")).cast("int")
        ).alias("price_index"),
    )


def _solve_price_levels(equations: list) -> list[float | None]:
    """Solve the normal equations, given in month order, with the first month's effect fixed at zero."""
    if not equations:
        return []
    overlap = np.array([row.overlap.toArray() for row in equations])
    connected = np.arange(len(equations)) == 0
    while (reachable := (overlap[connected] > 0).any(axis=0)).sum() > connected.sum():
        connected = reachable

    free = np.flatnonzero(connected)[1:]
    matrix = np.diag([row.product_count for row in equations]) - overlap
    effects = np.zeros(len(equations))
    effects[free] = np.linalg.solve(
        matrix[np.ix_(free, free)], np.array([row.deviation for row in equations])[free]
    )
    return [
        float(100 * np.exp(effect)) if is_connected else None
        for effect, is_connected in zip(effects, connected)
    ]


def price_elasticity(silver: DataFrame, min_sales: int = 30) -> DataFrame:
    """Estimate each product's elasticity as the least squares slope of log quantity on log price.

    Sales priced below half or above twice the product's mean price are excluded as data entry errors.
    """
    price = F.col("unit_price")
    sale_count = F.count("*")
    price_bounds = silver.groupBy("product").agg(
        sale_count.alias("all_sales"),
        F.ceil(F.sum(price) / (sale_count * 2), 2).cast(PRICE_TYPE).alias("lowest"),
        F.least(F.floor(F.sum(price) * 2 / sale_count, 2), F.max(price))
        .cast(PRICE_TYPE)
        .alias("highest"),
    )
    log_quantity = F.log("quantity")
    log_price = F.log(price)
    return (
        lookup_join(
            silver, price_bounds.filter(F.col("all_sales") >= min_sales), "product"
        )
        .filter(price.between(F.col("lowest"), F.col("highest")))
        .groupBy("product")
        .agg(
            (F.min(price) < F.max(price)).alias("prices_vary"),
            F.count("*").alias("sale_count"),
            F.regr_slope(log_quantity, log_price).alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
        )
        .filter(F.col("prices_vary") & (F.col("sale_count") >= min_sales))
        .drop("prices_vary")
    )
