"""Test merges, incremental updates and backfills with multiple batches, out-of-order changes, replays and crashes."""

import pytest

from tallyhouse.contracts.sales import BRONZE, DAILY_SUMMARY, SILVER, TOP_PRODUCTS
from tallyhouse.operators.changes import apply_changes
from tallyhouse.operators.gold import daily_summary, top_products
from tallyhouse.operators.silver import to_silver
from tallyhouse.plans import audits, corrections, incremental
from tallyhouse.plans.layers import overwrite_layer, rebuild_layer
from tallyhouse.plans.refresh import refresh
from tallyhouse.storage.table import DAILY_PARTITIONING
from tallyhouse.storage.warehouse import Warehouse
from tests.failures import SimulatedCrash, crash_on_publish
from tests.rows import (
    change,
    day,
    delete,
    get_files_by_date,
    make_df,
    sale,
    make_sales_df,
    make_silver_df,
    values,
)

SALES = [
    sale(1, on=1),
    sale(2, on=2, product="Ladder"),
    sale(3, on=3),
    sale(4, on=4, quantity=0),
    sale(5, on=5),
]
NEWER_CHANGES = [
    change(10, 1, minute=9, on=6, quantity=7),
    delete(11, 2, minute=9),
    change(12, 9, minute=9, product="Trowel"),
    change(13, 3, minute=9, region=None),
]
MIXED_CHANGES = [
    change(20, 1, minute=1, quantity=2),
    change(21, 2, minute=1),
    change(22, 4, minute=1, on=4, quantity=3),
    change(23, 9, minute=9, product="Trowel", quantity=4),
    delete(24, 77),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), DAILY_PARTITIONING)


def merge(warehouse, changes):
    return corrections.merge_into_bronze(
        warehouse, make_df(warehouse.spark, "sale_changes", changes)
    )


def test_stale_changes_do_not_overwrite_updates_or_restore_deleted_rows(
    spark, warehouse
):
    overwrite_layer(warehouse, BRONZE, make_sales_df(spark, SALES))
    merge(warehouse, NEWER_CHANGES)
    merged_rows = values(
        merge(warehouse, MIXED_CHANGES), "sale_id", "quantity", "origin"
    )
    snapshot = warehouse.bronze.snapshot()
    merge(warehouse, NEWER_CHANGES + MIXED_CHANGES)

    assert merged_rows == [
        (1, 7, "updated"),
        (3, 1, "unchanged"),
        (4, 3, "updated"),
        (5, 1, "unchanged"),
        (9, 4, "inserted"),
    ]
    assert warehouse.bronze.snapshot() == snapshot
    ignored_df = warehouse.table(corrections.IGNORED_CHANGES).read()
    assert values(ignored_df, "change_id", "missing_columns") == [(13, "region")]


def test_failed_merge_leaves_bronze_unchanged_and_can_be_retried(spark, warehouse):
    overwrite_layer(warehouse, BRONZE, make_sales_df(spark, SALES))
    with crash_on_publish(BRONZE), pytest.raises(SimulatedCrash):
        merge(warehouse, NEWER_CHANGES)
    assert values(warehouse.bronze.read()) == values(make_sales_df(spark, SALES))
    assert values(merge(warehouse, NEWER_CHANGES), "sale_id") == [1, 3, 4, 5, 9]


def test_changes_can_be_reapplied_after_full_reload(spark, warehouse):
    for _ in range(2):
        overwrite_layer(warehouse, BRONZE, make_sales_df(spark, SALES))
        assert values(merge(warehouse, [delete(1, 2)]), "sale_id") == [1, 3, 4, 5]


@pytest.mark.parametrize(
    ("layer", "build"), [(DAILY_SUMMARY, daily_summary), (TOP_PRODUCTS, top_products)]
)
def test_incremental_gold_updates_match_full_rebuild(spark, warehouse, layer, build):
    sales_df = make_sales_df(spark, SALES)
    table = overwrite_layer(warehouse, layer, build(to_silver(sales_df)))
    with crash_on_publish(layer), pytest.raises(SimulatedCrash):
        incremental.update_gold(
            warehouse, layer, sales_df, make_df(spark, "sale_changes", MIXED_CHANGES)
        )
    for changes in (NEWER_CHANGES, MIXED_CHANGES, NEWER_CHANGES + MIXED_CHANGES):
        incremental.update_gold(
            warehouse, layer, sales_df, make_df(spark, "sale_changes", changes)
        )

    rebuilt_df = build(
        to_silver(
            apply_changes(
                sales_df, make_df(spark, "sale_changes", NEWER_CHANGES + MIXED_CHANGES)
            )
        )
    )
    assert (values(table.read()), table.snapshot().version) == (values(rebuilt_df), 3)


def test_incremental_refresh_recovers_from_crash_without_rebuilding_gold(
    spark, warehouse, monkeypatch
):
    sales_df = make_sales_df(
        spark, [*SALES, *(sale(sale_id, on=sale_id) for sale_id in range(10, 25))]
    )
    changes_df = make_df(spark, "sale_changes", NEWER_CHANGES + MIXED_CHANGES)
    refresh(warehouse, sales_df)
    monkeypatch.delattr(incremental, "rebuild_layer")
    with crash_on_publish(TOP_PRODUCTS), pytest.raises(SimulatedCrash):
        incremental.incremental_refresh(warehouse, changes_df)

    incremental.incremental_refresh(warehouse, changes_df)

    silver_df = to_silver(apply_changes(sales_df, changes_df))
    assert values(warehouse.layer(DAILY_SUMMARY).read()) == values(
        daily_summary(silver_df)
    )
    assert values(warehouse.layer(TOP_PRODUCTS).read()) == values(
        top_products(silver_df)
    )
    assert set(values(audits.row_count_audit(warehouse), "passed")) == {True}


def test_sync_gold_does_not_double_count_directly_applied_changes(spark, warehouse):
    sales_df = make_sales_df(spark, SALES)
    changes_df = make_df(spark, "sale_changes", [change(1, 9, on=9)])
    refresh(warehouse, sales_df, stop_after=DAILY_SUMMARY)
    incremental.update_gold(warehouse, DAILY_SUMMARY, sales_df, changes_df)
    corrections.merge_changes(warehouse, changes_df, SILVER)

    incremental.sync_gold(warehouse, DAILY_SUMMARY)

    assert values(warehouse.layer(DAILY_SUMMARY).read()) == values(
        daily_summary(warehouse.silver.read())
    )


def test_layers_rebuilt_from_merged_bronze_track_applied_changes(spark, warehouse):
    sales_df = make_sales_df(spark, SALES)
    changes_df = make_df(spark, "sale_changes", MIXED_CHANGES)
    overwrite_layer(warehouse, BRONZE, sales_df)
    merge(warehouse, NEWER_CHANGES)
    for layer in (SILVER, DAILY_SUMMARY):
        rebuild_layer(warehouse, layer)

    corrections.merge_changes(warehouse, changes_df, SILVER)
    incremental.update_gold(warehouse, DAILY_SUMMARY, sales_df, changes_df)

    silver_df = to_silver(
        apply_changes(
            sales_df, make_df(spark, "sale_changes", NEWER_CHANGES + MIXED_CHANGES)
        )
    )
    assert values(warehouse.silver.read()) == values(silver_df)
    assert values(warehouse.layer(DAILY_SUMMARY).read()) == values(
        daily_summary(silver_df)
    )


def test_backfill_rewrites_only_date_range_and_old_partitions_of_moved_sales(
    spark, warehouse
):
    original = [sale(sale_id, on=sale_id) for sale_id in range(1, 7)]
    before = get_files_by_date(
        overwrite_layer(
            warehouse, SILVER, make_silver_df(spark, [*original, sale(7, on=1)])
        ).read()
    )
    corrected = [
        sale(1, on=3),
        sale(2, on=2, quantity=9),
        sale(3, on=6),
        sale(5, on=5, quantity=9),
        sale(7, on=1),
    ]

    for _ in range(2):
        silver_df = corrections.backfill_silver(
            warehouse, make_sales_df(spark, corrected), day(3), day(5)
        )
        assert values(silver_df, "sale_id", "sale_date", "quantity", "backfilled") == [
            (1, day(3), 1, True),
            (2, day(2), 1, False),
            (5, day(5), 9, True),
            (6, day(6), 1, False),
            (7, day(1), 1, False),
        ]

    after = get_files_by_date(warehouse.silver.read())
    assert sorted(
        sale_date for sale_date in before if before[sale_date] == after.get(sale_date)
    ) == [day(2), day(6)]


def test_backfill_rejects_start_date_after_end_date(spark, warehouse):
    with pytest.raises(ValueError, match="after its end"):
        corrections.backfill_silver(
            warehouse, make_sales_df(spark, SALES), day(2), day(1)
        )
