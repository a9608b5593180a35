"""Tests for the query plan properties that jobs need in order to scale to 1000x the data."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.rankings import top_candidate_totals, trailing_leaderboard
from tallyhouse.operators.keyed import count_duplicate_ids, lookup_join
from tallyhouse.queries import layers, validation
from tallyhouse.queries.common import source_silver
from tallyhouse.queries.reports import TRAILING_LEADERBOARD_SQL
from tests.comparison import assert_results_equal, run_sql


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dirs, plan_of):
    plan = plan_of(layers.daily_revenue(spark, data_dirs["sf0.001"]))
    assert "GreaterThan(quantity,0), GreaterThan(unit_price,0.00)" in plan
    assert (
        "ReadSchema: struct<sale_date:date,quantity:int,unit_price:decimal(10,2)>"
        in plan
    )
    assert "partial_sum" in plan


def test_contract_validation_uses_one_data_scan_and_one_key_scan(
    spark, data_dirs, plan_of
):
    schemas = re.findall(
        r"ReadSchema: (.*)",
        plan_of(validation.validate_bronze(spark, data_dirs["sf0.001"])),
    )
    assert len(schemas) == 2 and "struct<sale_id:string>" in schemas
    assert "delivery_id" not in "".join(schemas)


@pytest.mark.parametrize(
    ("broadcast_limit", "join"), [("10MB", "BroadcastHashJoin"), ("-1", "skew=true")]
)
def test_lookup_uses_broadcast_join_when_small_and_skew_join_otherwise(
    spark, plan_of, broadcast_limit, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10KB")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "hash(id) AS price", "if(id % 3 = 0, -1, id) AS product"
    )

    joined_df = lookup_join(
        skewed_df,
        skewed_df.groupBy("product").agg(F.max("price").alias("highest")),
        "product",
    )

    aggregated_df = joined_df.groupBy("product").agg(
        F.count_if(F.col("price") < F.col("highest"))
    )
    assert (len(joined_df.collect()), len(aggregated_df.collect())) == (60_000, 40_001)
    assert join in plan_of(joined_df) and join in plan_of(aggregated_df)


@pytest.mark.parametrize(
    ("ids", "repeated"),
    [
        ([0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), None, None], 0),
        ([-1, -1, -1, 63, 63, 5, None, None], 2),
    ],
)
def test_duplicate_ids_are_counted_exactly(spark, ids, repeated):
    ids_df = spark.range(1).select(F.explode(F.lit(ids)).alias("sale_id"))
    assert count_duplicate_ids(ids_df, "sale_id") == repeated


@pytest.mark.parametrize("block_days", [7, 89, 200])
def test_pruning_does_not_change_trailing_leaderboard(spark, data_dirs, block_days):
    leaderboard_df = trailing_leaderboard(
        source_silver(spark, data_dirs["sf0.001"]), block_days=block_days
    )
    assert_results_equal(
        leaderboard_df, run_sql(TRAILING_LEADERBOARD_SQL, data_dirs["sf0.001"])
    )


def test_leaderboard_candidates_are_pruned_for_uniformly_distributed_sales(
    spark, tmp_path
):
    num_products, num_dates = 2000, 300
    spark.range(200_000).selectExpr(
        "id AS sale_id",
        f"date_add(DATE '2025-01-01', int(id % {num_dates})) AS sale_date",
        f"string(pmod(hash(id), {num_products})) AS product",
        "'EMEA' AS region",
        "1 + pmod(hash(id, 1), 20) AS quantity",
        "CAST(10 + pmod(hash(id, 2), 290) AS decimal(10,2)) AS unit_price",
    ).write.parquet(str(tmp_path / "source_sales.parquet"))
    silver_df = source_silver(spark, str(tmp_path))
    assert (
        top_candidate_totals(silver_df, days=90, top=10, block_days=15).count()
        < num_products * num_dates / 10
    )
    assert_results_equal(
        trailing_leaderboard(silver_df),
        run_sql(TRAILING_LEADERBOARD_SQL, str(tmp_path)),
    )
