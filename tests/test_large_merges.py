"""Tests that a merge shuffles only the changed sales, even when the changes are not broadcast."""

from tallyhouse.plans.incremental import incremental_refresh
from tallyhouse.plans.refresh import refresh
from tallyhouse.storage.table import MONTHLY_PARTITIONING, Table
from tallyhouse.storage.updates import replace_rows
from tallyhouse.storage.warehouse import Warehouse
from tests.rows import change, delete, make_df
from tests.shuffles import LARGE_ROW_COUNT, make_large_sales_df, count_shuffled_rows


def test_merge_does_not_shuffle_unchanged_sales(spread_spark, tmp_path):
    warehouse = Warehouse(spread_spark, str(tmp_path), MONTHLY_PARTITIONING)
    refresh(warehouse, make_large_sales_df(spread_spark)).require_success()
    changes_df = make_df(
        spread_spark,
        "sale_changes",
        [change(1, 0, quantity=5), delete(2, LARGE_ROW_COUNT - 1), change(3, -1)],
    )
    assert (
        count_shuffled_rows(
            "unit_price", lambda: incremental_refresh(warehouse, changes_df)
        )
        < 100
    )
    for layer in (warehouse.bronze, warehouse.silver):
        stats = (
            layer.read()
            .selectExpr("count(*)", "sum(quantity)", "min(sale_id)", "max(sale_id)")
            .first()
        )
        assert tuple(stats) == (
            LARGE_ROW_COUNT,
            LARGE_ROW_COUNT + 4,
            -1,
            LARGE_ROW_COUNT - 2,
        )


def test_replace_rows_matches_keys_of_different_integer_types(spread_spark, tmp_path):
    table = Table(spread_spark, str(tmp_path))
    base_snapshot = table.replace(
        spread_spark.range(-LARGE_ROW_COUNT, LARGE_ROW_COUNT).selectExpr(
            "nullif(id, 0) AS id"
        )
    )
    old_df = spread_spark.range(-LARGE_ROW_COUNT, LARGE_ROW_COUNT, 2).selectExpr(
        "int(nullif(id, 0)) AS id"
    )
    replace_rows(table, base_snapshot, old_df, spread_spark.range(0), "id")
    assert tuple(
        table.read().selectExpr("count(*)", "count_if(id % 2 != 0)").first()
    ) == (LARGE_ROW_COUNT + 1, LARGE_ROW_COUNT)
