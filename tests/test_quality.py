"""Tests that data quality checks, which always pass after a correct refresh, fail on invalid tables."""

from datetime import timedelta

from pyspark.sql import functions as F

from tallyhouse.contracts.sales import BRONZE, DAILY_SUMMARY, SILVER, TOP_PRODUCTS
from tallyhouse.operators.gold import daily_summary, top_products
from tallyhouse.quality.gold import audit_gold
from tallyhouse.quality.reconciliation import reconcile_revenue, reconcile_row_counts
from tallyhouse.quality.runs import freshness
from tallyhouse.quality.values import product_date_coverage
from tests.rows import at, day, make_df, sale, make_sales_df, make_silver_df, values


def test_all_gold_checks_fail_on_invalid_tables(spark):
    summary_df = spark.sql(
        """SELECT * FROM VALUES (DATE '2026-01-01', 5.00, 5.02), (DATE '2026-01-01', -1.00, NULL)
           AS summary(sale_date, daily_revenue, rolling_7d_rev)"""
    )
    ranking_df = spark.sql("""SELECT * FROM VALUES ('', 9.00, 1, 2), (NULL, 3.00, -1, 4)
           AS ranking(product, total_revenue, total_units, rank)""")
    assert values(audit_gold(summary_df, ranking_df)) == [
        ("date_coverage", "2.00", "80.00", False),
        ("empty_names", "1.00", "0.00", False),
        ("negative_measures", "2.00", "0.00", False),
        ("null_values", "2.00", "0.00", False),
        ("rank_gaps", "4.00", "2.00", False),
        ("rank_start", "2.00", "1.00", False),
        ("repeated_keys", "2.00", "0.00", False),
        ("rolling_bound", "5.02", "5.01", False),
    ]


def test_row_count_reconciliation_fails_dates_with_missing_or_extra_sales(spark):
    bronze_df = make_sales_df(spark, [sale(1, on=1), sale(2, on=2)])
    silver_df = make_silver_df(spark, [sale(1, on=1), sale(3, on=3)])
    report_df = reconcile_row_counts(bronze_df, silver_df, make_sales_df(spark, []))
    assert values(report_df, "sale_date", "passed") == [
        (day(1), True),
        (day(2), False),
        (day(3), False),
    ]


def test_revenue_reconciliation_fails_when_either_gold_table_is_off_by_one_dollar(
    spark,
):
    silver_df = make_silver_df(spark, [sale(1)])
    summary_df = daily_summary(silver_df)
    ranking_df = top_products(silver_df)

    def passes_reconciliation(daily_error: str, product_error: str) -> bool:
        return reconcile_revenue(
            silver_df,
            summary_df.withColumn(
                "daily_revenue", F.expr(f"daily_revenue + {daily_error}")
            ),
            ranking_df.withColumn(
                "total_revenue", F.expr(f"total_revenue + {product_error}")
            ),
        ).first()["passed"]

    assert [
        passes_reconciliation("0.99", "-0.99"),
        passes_reconciliation("-1", "0"),
        passes_reconciliation("0", "1"),
    ] == [True, False, False]


def test_freshness_threshold_is_inclusive_and_never_loaded_layer_fails(spark):
    finish_times = {
        BRONZE: at(0),
        SILVER: at(0),
        DAILY_SUMMARY: at(-30) - timedelta(microseconds=1),
        TOP_PRODUCTS: at(91),
    }
    run_log = [
        {"layer": layer, "status": "success", "finished_at": timestamp}
        for layer, timestamp in finish_times.items()
    ]
    report_df = freshness(make_df(spark, "run_log", run_log), as_of=at(90))
    assert {
        row.layer: (row.age_seconds, row.passed) for row in report_df.collect()
    } == {
        BRONZE: (5400, False),
        SILVER: (5400, True),
        DAILY_SUMMARY: (7200, False),
        TOP_PRODUCTS: (None, False),
    }


def test_date_coverage_counts_leading_and_trailing_gaps(spark):
    days_by_product = {
        "daily": range(1, 101),
        "retired": [10],
        "new": [100],
        "paused": [11, 12, 99],
        "early": [11],
    }
    silver_df = make_silver_df(
        spark,
        [
            sale(0, sale_day, product)
            for product, days in days_by_product.items()
            for sale_day in days
        ],
    )
    assert values(
        product_date_coverage(silver_df),
        "product",
        "days_with_sales",
        "longest_gap",
        "passed",
    ) == [
        ("daily", 90, 0, True),
        ("early", 1, 89, False),
        ("new", 1, 89, False),
        ("paused", 3, 86, False),
        ("retired", 0, 90, False),
    ]
