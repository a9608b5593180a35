"""Tests for the trailing leaderboard on a long-tailed product catalogue."""

from pyspark.sql import functions as F

from tallyhouse.analytics.rankings import trailing_leaderboard
from tallyhouse.queries.common import source_silver
from tallyhouse.queries.reports import TRAILING_LEADERBOARD_SQL
from tests.comparison import assert_results_equal, run_sql
from tests.shuffles import LARGE_ROW_COUNT, make_large_sales_df, count_shuffled_rows


def test_non_candidate_products_are_pruned_before_daily_aggregation(spark, tmp_path):
    product = F.expr(
        "string(if(sale_id % 2 = 0, -1 - pmod(hash(sale_id), 20), pmod(hash(sale_id), 5000)))"
    )
    sales_df = make_large_sales_df(spark).withColumns(
        {"product": product, "quantity": F.expr("1 + pmod(hash(sale_id, 1), 99)")}
    )
    sales_df.write.parquet(str(tmp_path / "source_sales.parquet"))
    silver_df = source_silver(spark, str(tmp_path))
    output_path = str(tmp_path / "board")
    assert (
        count_shuffled_rows(
            "day", lambda: trailing_leaderboard(silver_df).write.parquet(output_path)
        )
        < LARGE_ROW_COUNT / 10
    )
    assert_results_equal(
        spark.read.parquet(output_path),
        run_sql(TRAILING_LEADERBOARD_SQL, str(tmp_path)),
    )
