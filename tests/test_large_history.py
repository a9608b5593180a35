"""Tests for building sale history from a large dataset with few changes."""

from tallyhouse.plans.corrections import SALE_HISTORY, store_sale_history
from tallyhouse.sources.inputs import read_with_schema
from tallyhouse.storage.warehouse import Warehouse
from tests.rows import at, change, delete, write_file
from tests.shuffles import LARGE_ROW_COUNT, make_large_sales_df, count_shuffled_rows


def test_sale_history_does_not_shuffle_unchanged_sales(spread_spark, tmp_path):
    warehouse = Warehouse(spread_spark, str(tmp_path))
    sales_df = make_large_sales_df(spread_spark)
    path = write_file(
        tmp_path / "changes.parquet",
        "sale_changes",
        [change(1, 7, minute=1), delete(2, 7, minute=2)],
    )
    changes_df = read_with_schema(spread_spark, path, "sale_changes")
    assert (
        count_shuffled_rows(
            "sale_id", lambda: store_sale_history(warehouse, sales_df, changes_df)
        )
        < 100
    )
    history_df = warehouse.table(SALE_HISTORY).read()
    closed_versions_df = history_df.filter("valid_to IS NOT NULL").select(
        "sale_id", "version", "valid_from", "valid_to"
    )
    assert sorted(map(tuple, closed_versions_df.collect())) == [
        (7, 1, None, at(1)),
        (7, 2, at(1), at(2)),
    ]
    assert history_df.count() == LARGE_ROW_COUNT + 1
