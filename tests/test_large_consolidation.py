"""Test consolidation of a large sales dataset with few duplicates."""

from tallyhouse.plans.consolidation import DROPPED_ROWS, consolidate_sources
from tallyhouse.storage.warehouse import Warehouse
from tests.rows import delivered, make_df, live, sale
from tests.shuffles import LARGE_ROW_COUNT, make_large_sales_df, count_shuffled_rows


def test_non_duplicate_sales_get_unique_keys_without_shuffle(spread_spark, tmp_path):
    warehouse = Warehouse(spread_spark, str(tmp_path))
    boundary_ids = [0, -1, 2**63 // 5 - 1, 2**63 // 5, 2**63 - 1, -(2**63)]
    feed_rows = [
        *map(live, [*boundary_ids, -1, 64, 64, 64, 65, 128, 128, 200]),
        live(128, quantity=2),
        live(200, quantity=2),
    ]
    source_dfs = (
        make_large_sales_df(spread_spark),
        make_df(spread_spark, "raw_sales", [delivered(1, 1, "0")]),
        make_df(
            spread_spark,
            "reseller_sales",
            [sale(0) | {"reseller": name, "revenue": None} for name in "ab"],
        ),
        make_df(spread_spark, "sale_feed", feed_rows),
    )
    assert (
        count_shuffled_rows(
            "unit_price", lambda: consolidate_sources(warehouse, *source_dfs)
        )
        < 100
    )
    bronze_df = warehouse.bronze.read()
    dropped_df = warehouse.table(DROPPED_ROWS).read()
    counts = bronze_df.selectExpr(
        "count(*)", "count(DISTINCT sale_id)", "count_if(sale_id > 0)"
    ).first()
    assert tuple(counts) == (LARGE_ROW_COUNT + 11,) * 3
    assert {
        row.source_id for row in bronze_df.filter("source = 'sale_feed'").collect()
    } == {*boundary_ids, 64, 65}
    assert (
        sorted(row.sale_id for row in dropped_df.collect()) == ["128"] * 3 + ["200"] * 2
    )
