"""Tests that a refresh computes silver metrics and the daily summary in a single scan. All sales are synthetic."""

import pytest

from tallyhouse.contracts.sales import DAILY_SUMMARY, LAYERS, SILVER
from tallyhouse.operators.gold import daily_summary
from tallyhouse.operators.profiles import silver_profile, subtotals_by_date
from tallyhouse.plans.layers import rebuild_layers
from tallyhouse.plans.refresh import refresh
from tallyhouse.plans.status import run_metrics
from tallyhouse.storage.history import Run
from tests.failures import SimulatedCrash, crash_on_publish
from tests.rows import sale, make_sales_df, values
from tests.scans import count_scanned_rows

LARGEST_SALE = sale(5, on=3, quantity=2**31 - 1, price="99999999.99")
EDGE_CASE_SALES = {
    "empty": [],
    "all_rejected": [sale(1, quantity=0), sale(2, price=None)],
    "half_a_cent": [
        sale(1, price="0.01"),
        sale(2, price="0.01"),
        sale(3, price="0.01"),
        sale(4, on=2, price="0.03"),
    ],
    "nulls_and_copies": [
        sale(None),
        sale(1, on=None),
        sale(2, product=None),
        LARGEST_SALE,
        LARGEST_SALE,
    ],
}


def test_silver_is_scanned_once_per_gold_table(spark, warehouse):
    sales_df = make_sales_df(spark, [sale(n, on=n % 3) for n in range(10)])
    assert count_scanned_rows(
        lambda: refresh(warehouse, sales_df).require_success(), SILVER
    ) == [20]


@pytest.mark.parametrize("case", EDGE_CASE_SALES)
def test_metrics_from_subtotals_match_direct_aggregation(spark, warehouse, case):
    run = Run()
    warehouse.bronze.replace(make_sales_df(spark, EDGE_CASE_SALES[case]))
    rebuild_layers(warehouse, list(LAYERS)[1:], run)
    silver_df = warehouse.silver.read()
    profile_df = silver_profile(silver_df)
    assert values(run_metrics(warehouse, run.run_id), *profile_df.columns) == values(
        profile_df
    )
    assert values(
        silver_profile(subtotals_by_date(silver_df), subtotals=True)
    ) == values(profile_df)
    assert values(warehouse.layer(DAILY_SUMMARY).read()) == values(
        daily_summary(silver_df)
    )


def test_failed_refresh_unpersists_cached_subtotals(spark, warehouse):
    with crash_on_publish(DAILY_SUMMARY), pytest.raises(SimulatedCrash):
        refresh(warehouse, make_sales_df(spark, [sale(1)]))
    assert not subtotals_by_date(warehouse.silver.read()).storageLevel.useMemory
