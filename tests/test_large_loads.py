"""Tests that loads into a partitioned warehouse avoid unnecessary shuffles."""

from pyspark.sql import functions as F

from tallyhouse.contracts.sales import BRONZE
from tallyhouse.plans.arrivals import add_new_sales
from tallyhouse.plans.layers import load_bronze
from tallyhouse.plans.refresh import refresh
from tallyhouse.storage.table import DAILY_PARTITIONING, MONTHLY_PARTITIONING
from tallyhouse.storage.warehouse import Warehouse
from tests.shuffles import LARGE_ROW_COUNT, make_large_sales_df, count_shuffled_rows


def test_large_partitions_are_written_without_shuffle_even_if_unsorted(
    spread_spark, tmp_path
):
    warehouse = Warehouse(spread_spark, str(tmp_path), MONTHLY_PARTITIONING)
    sales_df = make_large_sales_df(spread_spark).withColumn(
        "sale_date", F.expr("add_months(DATE '2025-07-01', int(sale_id % 2))")
    )
    assert (
        count_shuffled_rows(
            "unit_price", lambda: refresh(warehouse, sales_df).require_success()
        )
        == 0
    )
    august_df = warehouse.silver.read(periods=["2025-08-01"])
    assert (
        warehouse.silver.read().count(),
        august_df.filter("sale_id % 2 = 1").count(),
    ) == (LARGE_ROW_COUNT, LARGE_ROW_COUNT / 2)
    assert spread_spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_load_repartitions_to_avoid_small_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), DAILY_PARTITIONING)
    load_bronze(warehouse, make_large_sales_df(spark).repartition(4))
    assert len(warehouse.bronze.read().inputFiles()) == 62


def test_redelivered_sales_are_deduplicated_by_id_only(spread_spark, tmp_path):
    warehouse = Warehouse(spread_spark, str(tmp_path))
    sales_df = make_large_sales_df(spread_spark).filter("sale_id < 1000")
    load_bronze(warehouse, sales_df.filter("sale_id < 900"))
    add_new_sales(warehouse, BRONZE, sales_df.union(sales_df))
    assert (
        count_shuffled_rows(
            "unit_price", lambda: add_new_sales(warehouse, BRONZE, sales_df)
        )
        <= 1000
    )
    assert sorted(row.sale_id for row in warehouse.bronze.read().collect()) == list(
        range(1000)
    )
