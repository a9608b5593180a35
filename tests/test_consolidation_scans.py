"""Consolidation and its report avoid unnecessary scans. All test data, including corrupt rows, is synthetic."""

import pytest

from tallyhouse.contracts.sales import BRONZE, SILVER
from tallyhouse.plans.consolidation import (
    DROPPED_ROWS,
    SOURCES,
    consolidate_sources,
    revenue_by_source,
)
from tallyhouse.plans.corrections import merge_changes
from tallyhouse.storage.warehouse import Warehouse
from tests.rows import change, delivered, make_df, live, sale, values, write_file
from tests.scans import count_scanned_rows

EDGE_IDS = [0, -1, 2**63 // 5 - 1, 2**63 // 5, -(2**63)]
EDGE_CASE_SOURCES = {
    "empty": [[], [], [], []],
    "nulls_and_copies": [
        [*map(sale, EDGE_IDS), sale(None), sale(7, product=None)],
        [
            delivered(1, 1, "1"),
            delivered(2, 1, "1", quantity="2"),
            delivered(3, 1, "-4"),
            delivered(4, 1, None),
        ],
        [sale(1) | {"reseller": name} for name in ("a", "a", "b", None, None)],
        [*map(live, EDGE_IDS * 2), live(8), live(8, quantity=2), live(9, quantity=0)],
    ],
    "tied_row_ids": [
        [],
        [delivered(1, 1, "1"), delivered(1, 1, "1", quantity="2")],
        [],
        [],
    ],
    "null_row_id": [
        [],
        [delivered(1, 1, "1"), delivered(None, 1, "1", quantity="2")],
        [],
        [],
    ],
}


def consolidate(warehouse, sources):
    consolidate_sources(
        warehouse,
        *(make_df(warehouse.spark, name, rows) for name, rows in zip(SOURCES, sources)),
    )


def assert_source_report_matches_bronze(warehouse):
    joined_df = warehouse.silver.read().join(
        warehouse.bronze.read().select("sale_id", "source"), "sale_id"
    )
    expected_df = (
        joined_df.selectExpr("*", "1 AS sales")
        .groupBy("source", "sale_date")
        .sum("sales", "quantity", "revenue")
    )
    report_df = revenue_by_source(warehouse)
    assert values(report_df) == values(expected_df)
    assert [data_type for _, data_type in report_df.dtypes] == [
        "string",
        "date",
        "bigint",
        "bigint",
        "decimal(38,2)",
    ]


def test_scans_raw_source_once_clean_source_twice_and_bronze_only_for_assigned_keys(
    spark, warehouse, tmp_path
):
    sources = [
        [*map(sale, range(100))],
        [delivered(row_id, 1, str(row_id % 9)) for row_id in range(10)],
        [sale(1) | {"reseller": "a"}],
        [live(1), live(1)],
    ]
    paths = [
        write_file(tmp_path / f"{name}.parquet", name, rows)
        for name, rows in zip(SOURCES, sources)
    ]
    source_dfs = map(spark.read.parquet, paths)
    assert count_scanned_rows(
        lambda: consolidate_sources(warehouse, *source_dfs), *paths[:2]
    ) == [200, 10]
    assert count_scanned_rows(
        lambda: revenue_by_source(warehouse).collect(), BRONZE, SILVER
    ) == [1, 111]


def test_invalid_rows_are_quarantined_when_source_has_no_duplicates(warehouse):
    raw_rows = [delivered(1, 1, "1"), delivered(2, 1, "2", quantity="many")]
    price_overflow_row = sale(1, price="99999999.9950") | {"reseller": "a"}
    consolidate(
        warehouse,
        [[sale(1), sale(None)], raw_rows, [price_overflow_row], [live(1), live(1)]],
    )
    assert values(warehouse.bronze.read(), "source") == [
        "raw_sales",
        "sale_feed",
        "source_sales",
    ]
    assert values(warehouse.table(DROPPED_ROWS).read(), "source", "reason") == [
        ("raw_sales", "bad_value"),
        ("reseller_sales", "bad_value"),
        ("source_sales", "null_field"),
    ]


@pytest.mark.parametrize("case", EDGE_CASE_SOURCES)
def test_sources_derived_from_keys_match_bronze(spread_spark, tmp_path, case):
    warehouse = Warehouse(spread_spark, str(tmp_path))
    consolidate(warehouse, EDGE_CASE_SOURCES[case])
    assert_source_report_matches_bronze(warehouse)


def test_sources_are_not_derived_from_keys_after_another_job_modifies_a_layer(
    spark, warehouse
):
    consolidate(warehouse, [[sale(1), sale(2)], [], [], [live(1)]])
    for layer in (SILVER, BRONZE):
        merge_changes(
            warehouse,
            make_df(spark, "sale_changes", [change(1, 6, quantity=3), change(2, 101)]),
            layer,
        )
        assert_source_report_matches_bronze(warehouse)
