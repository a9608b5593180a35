"""Product rankings by region, trailing window and revenue share."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.logic import explode_records, first_label
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.functions.temporal import sale_month
from tallyhouse.operators.gold import product_totals, with_product_rank
from tallyhouse.operators.keyed import join_materialised_lookup
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

_UPPER_BOUNDS_PER_TASK = 2**18


def regional_top_products(silver: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` ranks per region and month, with each product's rank in the previous month."""
    group_cols = ["region", "sale_month"]
    ranked = with_product_rank(
        product_totals(silver.select("*", sale_month()), group_cols), group_cols
    )
    top_products = materialize(ranked.filter(F.col("rank") <= top))
    join_keys = [*group_cols, "product"]
    previous_ranks = ranked.select(
        "region",
        F.add_months("sale_month", 1).alias("sale_month"),
        "product",
        F.col("rank").alias("previous_rank"),
    )
    # Semi-join to the top products first to avoid shuffling the long tail again.
    return top_products.join(
        previous_ranks.join(top_products, join_keys, "left_semi"), join_keys, "left"
    )


def revenue_concentration(
    silver: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Return cumulative revenue in rank order and each product's ABC class.

    A product is in class A if strictly higher-ranked products account for less than ``a_percent`` of total revenue,
    and in class B up to ``b_percent``. Tied products share the same cumulative revenue and class.
    """
    totals, metrics = materialize_with_metrics(
        product_totals(silver).drop("total_units"), revenue=total("total_revenue")
    )
    grand_total = F.lit(metrics["revenue"]).cast(TOTAL_TYPE)
    tie_groups = totals.groupBy("total_revenue").agg(
        total("total_revenue").alias("tied_revenue")
    )
    running_totals = with_running_totals(
        tie_groups, [F.desc("total_revenue")], cumulative_revenue=F.col("tied_revenue")
    )
    preceding_x100 = (F.col("cumulative_revenue") - F.col("tied_revenue")) * 100
    return totals.join(running_totals, "total_revenue").select(
        "product",
        "total_revenue",
        "cumulative_revenue",
        (F.col("cumulative_revenue").cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        first_label(
            {
                "A": preceding_x100 < grand_total * a_percent,
                "B": preceding_x100 < grand_total * b_percent,
            },
            "C",
        ).alias("abc_class"),
    )


def trailing_leaderboard(
    silver: DataFrame, days: int = 90, top: int = 10, block_days: int = 15
) -> DataFrame:
    """Return the ``top`` ranks over a trailing window of ``days`` ending on each date with sales."""
    return _filter_top_ranks(
        top_candidate_totals(silver, days, top, block_days), top
    ).select(
        F.date_from_unix_date("day").alias("as_of"),
        "product",
        "total_revenue",
        "total_units",
        "rank",
    )


def top_candidate_totals(
    silver: DataFrame, days: int, top: int, block_days: int
) -> DataFrame:
    """Return trailing totals for each ``day`` with sales, limited to products that could reach the ``top`` ranks.

    Aggregating every product for every date would multiply the data by ``days``, so dates are bucketed into
    blocks. A product's revenue across the blocks overlapped by a block's windows is an upper bound on its
    trailing totals in that block. Exact totals for the products with the highest upper bounds give a minimum
    revenue threshold for the top ranks, and products whose upper bound is below it are pruned.
    """
    lookback_blocks = math.ceil((days - 1) / block_days)
    bucketed = silver.withColumn("day", F.unix_date("sale_date"))
    bucketed = bucketed.withColumn(
        "block", F.floor(F.col("day") / block_days).cast("int")
    )
    dates = materialize(bucketed.select("block", "day").distinct())
    affected_blocks = F.sequence("block", F.col("block") + lookback_blocks)
    block_revenue = bucketed.groupBy("product", "block").agg(
        total("revenue").alias("earned")
    )
    block_revenue, metrics = materialize_with_metrics(block_revenue, size=F.count("*"))
    # Spark sizes tasks by input bytes, which does not account for the fan-out of the explode below.
    num_partitions = (
        metrics["size"] * (lookback_blocks + 1) // _UPPER_BOUNDS_PER_TASK + 1
    )
    upper_bounds = (
        block_revenue.repartition(num_partitions, "product")
        .withColumn("block", F.explode(affected_blocks))
        .groupBy("product", "block")
        .agg(F.sum("earned").alias("ceiling"))
    )

    def compute_totals(selected: DataFrame) -> DataFrame:
        # Aggregate only the selected products by day, and explode each only into the blocks it was selected for.
        selected = materialize(
            selected.groupBy("product").agg(F.collect_list("block").alias("blocks"))
        )
        daily = product_totals(
            join_materialised_lookup(bucketed, selected, "product", "left_semi"),
            ["block", "day"],
        )
        sales = join_materialised_lookup(
            daily.toDF("block", "day", "product", "revenue", "units"),
            selected,
            "product",
        )
        sales_by_block = sales.withColumn(
            "block", F.explode(F.array_intersect(affected_blocks, "blocks"))
        )
        return _trailing_totals(sales_by_block, days, block_days)

    bound_rank = F.row_number().over(
        Window.partitionBy("block").orderBy(F.desc("ceiling"), "product")
    )
    seed_products = upper_bounds.withColumn("place", bound_rank).filter(
        F.col("place") <= 3 * top
    )
    # If the seed products fill fewer than ``top`` ranks on any date, the threshold for that whole block is zero.
    thresholds = (
        dates.join(
            _filter_top_ranks(compute_totals(seed_products), top).filter(
                F.col("rank") == top
            ),
            "day",
            "left",
        )
        .groupBy("block")
        .agg(F.min(F.zeroifnull("total_revenue")).alias("bar"))
    )
    # The thresholds have one row per date block, so they are small enough to broadcast.
    candidates = upper_bounds.join(F.broadcast(thresholds), "block").filter(
        F.col("ceiling") >= F.col("bar")
    )
    return compute_totals(candidates).join(dates, "day", "left_semi")


def _filter_top_ranks(totals: DataFrame, top: int) -> DataFrame:
    rank = F.dense_rank().over(
        Window.partitionBy("day").orderBy(F.desc("total_revenue"))
    )
    return totals.withColumn("rank", rank).filter(F.col("rank") <= top)


def _trailing_totals(sales: DataFrame, days: int, block_days: int) -> DataFrame:
    """Compute product totals for every day of a block as running sums of sales entering and leaving the window."""
    block_start = F.col("block") * block_days
    block_end = block_start + block_days
    entry_event = {"since": F.greatest("day", block_start), "sign": 1}
    exit_event = {"since": F.col("day") + days, "sign": -1}
    event_window = Window.partitionBy("block", "product").orderBy("since")

    def running_sum(col_name: str) -> Column:
        return F.sum(F.col("sign") * F.col(col_name)).over(event_window)

    return (
        sales.filter(F.col("day") + days > block_start)
        .select("*", explode_records([entry_event, exit_event]))
        .filter(F.col("since") < block_end)
        .select(
            "product",
            "since",
            F.coalesce(F.lead("since").over(event_window), block_end).alias("until"),
            running_sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"),
            running_sum("units").alias("total_units"),
        )
        .filter((F.col("since") < F.col("until")) & (F.col("total_units") > 0))
        .withColumn("day", F.explode(F.sequence("since", F.col("until") - 1)))
    )
