"""Silver reuses work already done for bronze on the same sales. All test data is synthetic."""

import pytest

from tallyhouse.contracts.sales import BRONZE, SILVER
from tallyhouse.plans.layers import load_bronze, rebuild_layer
from tallyhouse.plans.refresh import refresh
from tallyhouse.storage.table import DAILY_PARTITIONING, MONTHLY_PARTITIONING
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.layers import take_live_sales
from tests.failures import SimulatedCrash, crash_on_publish
from tests.rows import make_df, live, sale, make_sales_df, values, write_file
from tests.scans import count_scanned_rows
from tests.shuffles import count_shuffled_rows

BRONZE_AND_SILVER = [BRONZE, SILVER]


@pytest.fixture
def monthly(spread_spark, tmp_path):
    warehouse = Warehouse(
        spread_spark, str(tmp_path / "warehouse"), MONTHLY_PARTITIONING
    )
    refresh(
        warehouse,
        make_sales_df(spread_spark, [sale(1), sale(2, quantity=0)]),
        stop_after=SILVER,
    )
    return warehouse


def take(warehouse, rows, layers=BRONZE_AND_SILVER):
    take_live_sales(warehouse, make_df(warehouse.spark, "sale_feed", rows), layers)


def test_new_sales_are_scanned_once_for_ids_and_once_for_rows(monthly, tmp_path):
    path = write_file(
        tmp_path / "landed.parquet", "sale_feed", [*map(live, range(10, 20))]
    )
    feed_df = monthly.spark.read.parquet(path)
    assert count_scanned_rows(
        lambda: take_live_sales(monthly, feed_df, BRONZE_AND_SILVER), path
    ) == [20]
    assert values(monthly.silver.read(), "sale_id") == [1, *range(10, 20)]


def test_silver_load_avoids_shuffle_with_duplicate_and_invalid_rows(monthly):
    rows = [
        live(3),
        live(3),
        live(4, quantity=0),
        live(5, product=None),
        live(None),
        live(6),
        live(6, quantity=2),
    ]
    assert count_shuffled_rows("revenue", lambda: take(monthly, rows)) == 0
    for batch in (rows, [], [live(7, price="0.00")]):
        take(monthly, batch)
    assert values(monthly.bronze.read(), "sale_id") == [1, 2, 3, 4, 6, 6, 7]
    assert values(monthly.silver.read(), "sale_id", "quantity") == [
        (1, 1),
        (3, 1),
        (6, 1),
        (6, 2),
    ]


def test_sales_are_loaded_exactly_once_when_layers_are_out_of_sync(monthly):
    take(monthly, [live(3)], [SILVER])
    take(monthly, [live(3), live(4)])
    with crash_on_publish(SILVER), pytest.raises(SimulatedCrash):
        take(monthly, [live(5)])
    take(monthly, [live(2), live(5)])
    assert values(monthly.bronze.read(), "sale_id") == [1, 2, 3, 4, 5]
    assert values(monthly.silver.read(), "sale_id") == [1, 3, 4, 5]


def test_silver_rebuild_scans_bronze_once_after_full_load(monthly):
    load_bronze(
        monthly, make_sales_df(monthly.spark, [sale(1), sale(2), sale(3, on=40)])
    )
    assert count_scanned_rows(lambda: rebuild_layer(monthly, SILVER), BRONZE) == [3]
    assert values(monthly.silver.read(periods=["2026-02-01"]), "sale_id") == [3]


def test_silver_is_compacted_when_bronze_is_fragmented_or_partitioned_differently(
    monthly,
):
    monthly.bronze.append(make_sales_df(monthly.spark, [sale(3, on=2)]))
    assert len(rebuild_layer(monthly, SILVER).read().inputFiles()) == 1
    load_bronze(
        Warehouse(monthly.spark, monthly.root, DAILY_PARTITIONING),
        monthly.bronze.read(),
    )
    assert len(rebuild_layer(monthly, SILVER).read().inputFiles()) == 1
