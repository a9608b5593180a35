"""Row count and revenue reconciliation between layers."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import DAILY_SUMMARY, TOP_PRODUCTS
from tallyhouse.functions.money import TOTAL_TYPE, sum_or_zero
from tallyhouse.operators.gold import daily_revenue, product_totals


def reconcile_row_counts(
    bronze: DataFrame, silver: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Check that each date's bronze row count equals its silver plus rejected row counts.

    ``lossless`` means the bronze and silver counts match. A date found only in silver is reported as a failure.
    """
    inputs = {"bronze_rows": bronze, "silver_rows": silver, "rejected_rows": rejected}
    tagged_dfs = (
        df.select("sale_date", F.lit(index).alias("side"))
        for index, df in enumerate(inputs.values())
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("sale_date")
        .agg(
            *(
                F.count_if(F.col("side") == index).alias(name)
                for index, name in enumerate(inputs)
            )
        )
        .withColumn("lossless", F.col("bronze_rows") == F.col("silver_rows"))
        .withColumn(
            "passed",
            F.col("bronze_rows") == F.col("silver_rows") + F.col("rejected_rows"),
        )
    )


def reconcile_revenue(
    silver: DataFrame,
    summary: DataFrame,
    ranking: DataFrame,
    tolerance: Decimal = Decimal("1.00"),
) -> DataFrame:
    """Check that both gold revenue totals differ from silver's by less than ``tolerance``. Returns one row."""
    amounts = (
        silver.select(F.col("revenue").alias("silver_total"))
        .unionByName(
            summary.select(F.col("daily_revenue").alias("daily_total")),
            allowMissingColumns=True,
        )
        .unionByName(
            ranking.select(F.col("total_revenue").alias("product_total")),
            allowMissingColumns=True,
        )
    )

    def diff_from_silver(name: str) -> Column:
        return (F.col(name) - F.col("silver_total")).cast(TOTAL_TYPE)

    return (
        amounts.agg(*(sum_or_zero(name).alias(name) for name in amounts.columns))
        .withColumn("difference", diff_from_silver("product_total"))
        .withColumn(
            "passed",
            F.greatest(F.abs(diff_from_silver("daily_total")), F.abs("difference"))
            < F.lit(tolerance),
        )
    )


def stale_gold_entries(
    silver: DataFrame, summary: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Return dates and products whose revenue differs between gold and silver, treating missing entries as zero.

    This locates the cause of a failed :func:`reconcile_revenue` check, and also catches errors that cancel
    out in the totals, such as a sale moved to another date.
    """

    def compare_revenue(
        layer: str,
        stored: DataFrame,
        recomputed: DataFrame,
        join_key: str,
        revenue_col: str,
    ) -> DataFrame:
        return (
            stored.select(join_key, F.col(revenue_col).alias("gold_revenue"))
            .join(
                recomputed.select(join_key, F.col(revenue_col).alias("silver_revenue")),
                join_key,
                "full",
            )
            .select(
                F.lit(layer).alias("layer"),
                F.col(join_key).cast("string").alias("entry"),
                *(
                    F.zeroifnull(name).alias(name)
                    for name in ("gold_revenue", "silver_revenue")
                ),
            )
        )

    by_date = compare_revenue(
        DAILY_SUMMARY, summary, daily_revenue(silver), "sale_date", "daily_revenue"
    )
    by_product = compare_revenue(
        TOP_PRODUCTS, ranking, product_totals(silver), "product", "total_revenue"
    )
    return by_date.unionByName(by_product).filter(
        F.col("gold_revenue") != F.col("silver_revenue")
    )
