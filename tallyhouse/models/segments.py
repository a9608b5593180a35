"""Product segmentation by k-means clustering on sales behaviour."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import materialize_with_metrics

FEATURES = ("log_price", "log_quantity", "weekend_share")


def product_features(silver: DataFrame, min_sales: int = 10) -> DataFrame:
    """Compute log mean price, log mean quantity and weekend share for products with at least ``min_sales`` sales."""
    sale_count = F.count("*")
    return (
        silver.groupBy("product")
        .agg(
            sale_count.alias("sales"),
            F.log(F.sum("unit_price").cast("double") / sale_count).alias("log_price"),
            F.log(F.sum("quantity") / sale_count).alias("log_quantity"),
            (F.count_if(F.weekday("sale_date") >= 5) / sale_count).alias(
                "weekend_share"
            ),
        )
        .filter(F.col("sales") >= min_sales)
        .drop("sales")
    )


def product_segments(
    silver: DataFrame, min_sales: int = 10, tolerance: float = 0.01
) -> DataFrame:
    """Return :func:`product_features` with a ``segment`` from 0 to 3, assigned by k-means on standardised features.

    Clusters are initialised from the four price/quantity quadrants. Unlike random initialisation, this is
    deterministic and guarantees a result at least as good as the quadrants. Iteration stops once the fraction
    of products closer to another segment's centroid than to their own is at most ``tolerance``.
    """
    moments = {name: F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES}
    products, feature_stats = materialize_with_metrics(
        product_features(silver, min_sales), **moments
    )
    point = [_standardise(name, *feature_stats[name]) for name in FEATURES]

    prev_segment = F.lit(-1)
    segment = (point[0] > 0).cast("int") * 2 + (point[1] > 0).cast("int")
    while True:
        segment_stats = (
            products.select(
                segment.alias("segment"),
                prev_segment.alias("previous"),
                F.array(*point).alias("point"),
            )
            .groupBy("segment")
            .agg(
                F.count("*").alias("members"),
                F.count_if(F.col("segment") != F.col("previous")).alias("newcomers"),
                F.array(
                    *(F.avg(F.col("point")[axis]) for axis in range(len(point)))
                ).alias("centre"),
            )
            .collect()
        )
        if sum(row.newcomers for row in segment_stats) <= tolerance * sum(
            row.members for row in segment_stats
        ):
            return products.withColumn("segment", prev_segment)
        prev_segment = segment
        segment = _nearest_centroid(
            point, {row.segment: row.centre for row in segment_stats}
        )


def _standardise(name: str, mean: float | None, std: float | None) -> Column:
    if not std or math.isclose(mean + std, mean, rel_tol=1e-14):
        return F.lit(0.0)
    return (F.col(name) - mean) / std


def _nearest_centroid(
    point: Sequence[Column], centroids: Mapping[int, Sequence[float]]
) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            F.pow(value - centroid_value, 2)
            for value, centroid_value in zip(point, centroid)
        )

    candidates = (
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(segment_id).alias("number"),
        )
        for segment_id, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))["number"]
