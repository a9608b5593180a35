"""Tests for consolidating sources, detecting resent deliveries and archiving expired sales."""

import random

import pytest

from tallyhouse.contracts.sales import BRONZE, LAYERS, TOP_PRODUCTS
from tallyhouse.plans import consolidation
from tallyhouse.plans.refresh import refresh
from tallyhouse.plans.retention import archive_expired_sales
from tallyhouse.queries.delivery_checks import RESENT_DELIVERIES_SQL, resent_deliveries
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.layers import take_live_sales
from tests.comparison import assert_results_equal, run_sql
from tests.failures import SimulatedCrash, crash_on_publish
from tests.rows import (
    day,
    delivered,
    make_df,
    live,
    sale,
    make_sales_df,
    values,
    write_file,
)


def test_colliding_ids_get_deterministic_keys_and_dropped_rows_have_reasons(
    spark, warehouse
):
    sources = [
        [sale(1)],
        [
            delivered(1, 1, "1"),
            delivered(2, 2, "01", quantity="2"),
            delivered(3, 2, "1", quantity="many"),
        ],
        [
            sale(1, quantity=units) | {"reseller": name}
            for name, units in [("a", 3), ("a", 3), ("b", 3), ("b", 4)]
        ],
        [live(1, quantity=5), live(1, quantity=5), live(2, region=None)],
    ]
    results = []
    for step in (1, -1):
        source_dfs = (
            make_df(spark, name, rows[::step])
            for name, rows in zip(consolidation.SOURCES, sources)
        )
        consolidation.consolidate_sources(warehouse, *source_dfs)
        results.append(
            values(
                warehouse.bronze.read(),
                "quantity",
                "source",
                "reseller",
                "source_id",
                "sale_id",
            )
        )

    assert results[0] == results[1] and len({row[-1] for row in results[0]}) == 4
    assert [row[:4] for row in results[0]] == [
        (1, "source_sales", None, 1),
        (2, "raw_sales", None, 1),
        (3, "reseller_sales", "a", 1),
        (5, "sale_feed", None, 1),
    ]
    assert values(
        warehouse.table(consolidation.DROPPED_ROWS).read(),
        "source",
        "quantity",
        "reason",
    ) == [
        ("raw_sales", "1", "repeated_key"),
        ("raw_sales", "many", "bad_value"),
        ("reseller_sales", "3", "conflicting_copies"),
        ("reseller_sales", "4", "conflicting_copies"),
        ("sale_feed", "1", "null_field"),
    ]


def test_resent_deliveries_finds_largest_overlap_for_random_ids(spark, tmp_path):
    rng = random.Random(0)
    delivery_ids = [
        delivery_id for delivery_id in range(200) for _ in range(1 + delivery_id % 9)
    ]
    sale_ids = (
        rng.randrange(12) * 100 ** (delivery_id // 40) for delivery_id in delivery_ids
    )
    rows = [
        delivered(row_id, -delivery_ids[row_id], str(sale_id))
        for row_id, sale_id in enumerate(sale_ids)
    ]
    write_file(tmp_path / "raw_sales.parquet", "raw_sales", rows)
    assert_results_equal(
        resent_deliveries(spark, str(tmp_path)),
        run_sql(RESENT_DELIVERIES_SQL, str(tmp_path)),
    )


def test_archiving_recovers_from_crashes_and_archived_sales_are_not_reingested(
    spark, warehouse
):
    sales = [
        sale(1),
        sale(2, on=91, quantity=0),
        sale(3, on=91, product="Ladder"),
        sale(4, on=92),
        sale(5, on=200),
    ]
    refresh(warehouse, make_sales_df(spark, sales))
    archive_expired_sales(warehouse, day(91))
    for layer in (BRONZE, TOP_PRODUCTS):
        with crash_on_publish(layer), pytest.raises(SimulatedCrash):
            archive_expired_sales(warehouse, day(181))
    archive_expired_sales(warehouse, day(181))
    take_live_sales(warehouse, make_df(spark, "sale_feed", [live(3, product="Ladder")]))

    expected_warehouse = Warehouse.temporary(spark)
    refresh(expected_warehouse, make_sales_df(spark, sales[3:]))
    assert values(warehouse.archive.read()) == values(make_sales_df(spark, sales[:3]))
    assert all(
        values(warehouse.layer(name).read())
        == values(expected_warehouse.layer(name).read())
        for name in LAYERS
    )
