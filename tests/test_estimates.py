"""Test sketches, samples and other queries with no single correct output against their error tolerances."""

import json
import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.analytics.estimates import audit_sample, best_sellers
from tallyhouse.queries import delivery_checks, estimates, ingestion, layers, serving
from tallyhouse.queries.common import source_silver
from tallyhouse.sources.synthetic import generate_sales
from tests.comparison import assert_results_equal, run_sql, fetch_sql_rows
from tests.rows import values


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def assert_close_counts(
    actual: list[tuple], exact: list[tuple], first_estimate_index: int
) -> None:
    assert [row[:first_estimate_index] for row in actual] == [
        row[:first_estimate_index] for row in exact
    ]
    for actual_row, exact_row in zip(actual, exact):
        assert actual_row[first_estimate_index:] == pytest.approx(
            exact_row[first_estimate_index:], rel=0.05, abs=2
        )


def test_raw_profile(spark, data_dir):
    exact = sorted(fetch_sql_rows(delivery_checks.EXACT_RAW_PROFILE_SQL, data_dir))
    profile_df = delivery_checks.approx_raw_profile(spark, data_dir)
    assert profile_df.count() == 6
    assert_close_counts(
        values(profile_df.where("rows_checked > 0 OR distinct_estimate <> 0")), exact, 5
    )


def test_active_products(spark, data_dir):
    exact = sorted(fetch_sql_rows(estimates.EXACT_ACTIVE_PRODUCTS_SQL, data_dir))
    assert_close_counts(
        values(estimates.approx_active_products(spark, data_dir)), exact, 3
    )


def test_revenue_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = fetch_sql_rows(estimates.SALES_BY_STRATUM_SQL, data_dir)
    strata = {(region, month): revenues for region, month, _, revenues in exact}
    actual = estimates.approx_revenue_quantiles(spark, data_dir).collect()
    assert len(actual) == len(strata)
    for region, month, stratum_size, *quantiles in actual:
        revenues = strata[region, month]
        assert stratum_size == len(revenues) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in revenues
            assert (
                sum(revenue < quantile for revenue in revenues)
                <= (probability + 0.002) * stratum_size + 1
            )
            assert (
                sum(revenue <= quantile for revenue in revenues)
                >= (probability - 0.002) * stratum_size - 1
            )


def test_best_sellers(spark, data_dir):
    rows = estimates.approx_best_sellers(spark, data_dir).collect()
    actual = {(region, product): counts for region, product, *counts in rows}
    for region, product, region_total, sale_count in fetch_sql_rows(
        estimates.EXACT_PRODUCT_COUNTS_SQL, data_dir
    ):
        reported = actual.pop((region, product), None)
        region_total = int(region_total)
        if reported:
            assert sale_count >= 0.008 * region_total and reported == [
                region_total,
                pytest.approx(sale_count, abs=0.002 * region_total),
            ]
        else:
            assert sale_count < 0.01 * region_total
    assert not actual


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    silver_df = spark.range(1_000_000).selectExpr(
        "'EMEA' AS region",
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 1000 BETWEEN 1 AND 7 THEN 'nearly' ELSE string(id) END AS product",
    )
    assert values(best_sellers(silver_df), "product", "count_estimate") == [
        ("", pytest.approx(10_000, abs=2000))
    ]


def test_audit_sample(spark, data_dir):
    sample = estimates.audit_sample(spark, data_dir).collect()
    positions = []
    for region, month, sale_ids, revenues in fetch_sql_rows(
        estimates.SALES_BY_STRATUM_SQL, data_dir
    ):
        stratum_sample = [
            row for row in sample if (row.region, row.sale_month) == (region, month)
        ]
        assert (
            len(stratum_sample)
            == len({row.sale_id for row in stratum_sample})
            == min(20, len(sale_ids))
        )
        for row in stratum_sample:
            index = sale_ids.index(row.sale_id)
            assert row[3:] == (
                revenues[index],
                len(sale_ids),
                len(sale_ids) / len(stratum_sample),
            )
            positions.append((index + 0.5) / len(sale_ids))
    assert len(positions) == len(sample)
    assert abs(sum(positions) - len(positions) / 2) <= 1.5 * math.sqrt(len(positions))


def test_audit_sample_is_independent_of_row_order(spark, data_dirs):
    silver_df = source_silver(spark, data_dirs["sf0.001"])
    sample = values(audit_sample(silver_df))
    assert (
        values(audit_sample(silver_df.repartition(7)))
        == sample
        != values(audit_sample(silver_df, seed=1))
    )


def test_generated_sales_are_uniformly_distributed(spark, data_dirs):
    sales_pdf = layers.generate_sales(spark, data_dirs["sf0.01"]).toPandas()
    assert sorted(sales_pdf.sale_id) == list(
        range(1, fetch_sql_rows(layers.ROW_COUNT_SQL, data_dirs["sf0.01"])[0][0] + 1)
    )
    assert set(sales_pdf.sale_date) == {
        date(2026, 3, 31) - timedelta(days=offset) for offset in range(90)
    }
    assert set(sales_pdf.quantity) == set(range(1, 21))
    price_bins = [
        int(price * 100 - 999) * 10 // 29_001 for price in sales_pdf.unit_price
    ]
    cases = [
        (sales_pdf.sale_date, 90),
        (sales_pdf.quantity, 20),
        (zip(sales_pdf["product"], sales_pdf.region), 15),
        (price_bins, 10),
    ]
    for observations, cardinality in [
        *cases,
        (zip(sales_pdf.quantity, price_bins), 200),
    ]:
        counts, expected = Counter(observations), len(sales_pdf) / cardinality
        assert len(counts) == cardinality
        assert (
            max(abs(count - expected) for count in counts.values())
            <= 6 * math.sqrt(expected) + 3
        )


def test_generated_sales_depend_on_seed_not_partitioning(spark):
    baseline = values(generate_sales(spark, 50))
    assert (
        baseline
        == values(generate_sales(spark, 999).where("sale_id <= 50"))
        != values(generate_sales(spark, 50, seed=1))
    )


def test_json_export_round_trips_losslessly(spark, data_dir):
    exported_df = serving.export_json_records(spark, data_dir)
    assert_results_equal(
        exported_df.drop("record"), run_sql(layers.SILVER_SALES_SQL, data_dir)
    )
    for row in exported_df.toArrow().to_pylist():
        record = json.loads(row.pop("record"), parse_float=Decimal)
        assert record == row | {"sale_date": row["sale_date"].isoformat()}


def test_star_schema_extract(spark, data_dir):
    bronze_df = ingestion.star_schema_extract(spark, data_dir)
    assert_results_equal(
        bronze_df.drop("sale_id"), run_sql(ingestion.FLATTENED_ORDERS_SQL, data_dir)
    )
    assert (
        bronze_df.where("sale_id >= 1").select("sale_id").distinct().count()
        == bronze_df.count()
    )
