"""Tests for model accuracy on held-out data and agreement with NumPy reference fits."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import cancellations, forecasts
from tallyhouse.models.pricing import monthly_price_index
from tallyhouse.models.segments import FEATURES, product_segments
from tallyhouse.queries import models
from tallyhouse.queries.common import source_silver
from tallyhouse.sources.inputs import read_input
from tests.comparison import assert_results_equal, run_sql
from tests.rows import sale, make_silver_df, values

SCALE_FACTORS = ("sf0.001", "sf0.01", "sf0.1")
parametrize_datasets = pytest.mark.parametrize(
    "data", [*SCALE_FACTORS, "awkward", "empty"]
)


def total_absolute_error(pdf: pd.DataFrame, prefix: str, measure: str) -> float:
    return (
        (
            pdf[f"{prefix}_{measure}"].astype(float)
            - pdf[f"actual_{measure}"].astype(float)
        )
        .abs()
        .sum()
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("data", ["sf0.001", "awkward"])
def test_price_index_matches_least_squares_fit(spark, data_dirs, data):
    index_pdf = (
        models.monthly_price_index(spark, data_dirs[data])
        .toPandas()
        .set_index("sale_month")
        .sort_index()
    )
    observed_pdf = run_sql(models.MONTHLY_LOG_PRICES_SQL, data_dirs[data]).to_pandas()
    assert (
        index_pdf.product_count.to_dict()
        == observed_pdf.sale_month.value_counts().to_dict()
    )

    month_dummies = pd.get_dummies(observed_pdf.sale_month, drop_first=True)
    design_matrix = np.hstack(
        [month_dummies, pd.get_dummies(observed_pdf["product"])]
    ).astype(float)
    month_effects = np.linalg.lstsq(design_matrix, observed_pdf.log_price)[0][
        : month_dummies.shape[1]
    ]
    has_index = index_pdf.price_index.notna().to_numpy()
    assert has_index[0] and index_pdf.price_index[has_index].tolist() == pytest.approx(
        (100 * np.exp([0, *month_effects]))[has_index]
    )


def test_price_index_ignores_product_mix_and_is_null_for_unlinked_months(spark):
    prices = [
        ("a", 1, "10"),
        ("a", 4, "11"),
        ("b", 4, "500"),
        ("b", 2, "1000"),
        ("c", 3, "7"),
        ("c", 5, "8"),
    ]
    rows = [
        sale(n, date(2026, month, 9), product, price=price)
        for n, (product, month, price) in enumerate(prices)
    ]
    price_index = [
        row[2] for row in values(monthly_price_index(make_silver_df(spark, rows)))
    ]
    assert price_index == pytest.approx([100, 220, None, 110, None])
    assert monthly_price_index(make_silver_df(spark, [])).count() == 0


@parametrize_datasets
def test_segments_converge_and_are_no_worse_than_quadrant_baseline(
    spark, data_dirs, data
):
    segments_df = models.product_segments(spark, data_dirs[data])
    assert_results_equal(
        segments_df.drop("segment"),
        run_sql(models.PRODUCT_FEATURES_SQL, data_dirs[data]),
    )
    segments_pdf = segments_df.toPandas()
    if data == "empty":
        return
    features = segments_pdf[list(FEATURES)]
    standardized = ((features - features.mean()) / features.std(ddof=0)).fillna(0)

    def compute_inertia(labels) -> float:
        return (
            ((standardized - standardized.groupby(labels).transform("mean")) ** 2)
            .sum()
            .sum()
        )

    centroids = standardized.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert set(segments_pdf.segment) <= {0, 1, 2, 3}
    assert (
        centroids.index[squared_distances.argmin(axis=1)] == segments_pdf.segment
    ).mean() >= 0.98
    assert (
        compute_inertia(segments_pdf.segment)
        <= compute_inertia([standardized.log_price > 0, standardized.log_quantity > 0])
        + 1e-9
    )


def test_identical_products_form_one_segment(spark):
    rows = [sale(n, product=f"Kettle {n % 3}", price="0.10") for n in range(30)]
    assert values(product_segments(make_silver_df(spark, rows)), "segment") == [0, 0, 0]


@parametrize_datasets
def test_revenue_forecast_is_valid_and_beats_baseline(spark, data_dirs, data):
    forecast_df = models.daily_revenue_forecast(spark, data_dirs[data])
    assert_results_equal(
        forecast_df.drop("forecast_revenue"),
        run_sql(models.REVENUE_BASELINE_SQL, data_dirs[data]),
    )
    forecast_pdf = forecast_df.toPandas()
    assert (
        np.isfinite(forecast_pdf.forecast_revenue).all()
        and (forecast_pdf.forecast_revenue >= 0).all()
    )
    if data in SCALE_FACTORS:
        assert total_absolute_error(
            forecast_pdf, "forecast", "revenue"
        ) < total_absolute_error(forecast_pdf, "baseline", "revenue")


@parametrize_datasets
def test_demand_forecast_is_valid_and_beats_baseline(spark, data_dirs, data):
    forecast_df = models.product_demand_forecast(spark, data_dirs[data])
    assert_results_equal(
        forecast_df.drop("forecast_units"),
        run_sql(models.DEMAND_BASELINE_SQL, data_dirs[data]),
    )
    forecast_pdf = forecast_df.toPandas()
    assert (
        np.isfinite(forecast_pdf.forecast_units).all()
        and (forecast_pdf.forecast_units >= 0).all()
    )
    if data in SCALE_FACTORS:
        assert total_absolute_error(
            forecast_pdf, "forecast", "units"
        ) < total_absolute_error(forecast_pdf, "baseline", "units")


@pytest.mark.parametrize("cutoff", ["2025-06-30", "2025-09-30", "2026-02-14"])
def test_demand_forecast_beats_baseline_at_other_cutoffs(spark, data_dirs, cutoff):
    silver_df = source_silver(spark, data_dirs["sf0.01"]).where(
        F.col("sale_date") <= cutoff
    )
    forecast_pdf = forecasts.product_demand_forecast(silver_df).toPandas()
    assert total_absolute_error(
        forecast_pdf, "forecast", "units"
    ) < total_absolute_error(forecast_pdf, "baseline", "units")


def test_demand_forecast_uses_oldest_of_three_years(spark):
    def forecast_demand(first_year_multiplier: int) -> float:
        units = np.random.default_rng(0).integers(1, 20, (39, 4))
        units[:13, 0] *= first_year_multiplier
        sales = [
            sale(0, 28 * period, f"P{product_id}", quantity=int(quantity))
            for (period, product_id), quantity in np.ndenumerate(units)
        ]
        forecast_df = forecasts.product_demand_forecast(make_silver_df(spark, sales))
        return forecast_df.where("product = 'P0'").first().forecast_units

    assert forecast_demand(2) > forecast_demand(1) + 0.1


@pytest.mark.parametrize(
    ("forecast", "actual"),
    [
        (forecasts.daily_revenue_forecast, "actual_revenue"),
        (forecasts.product_demand_forecast, "actual_units"),
    ],
)
def test_forecasts_have_no_leakage_from_test_period(spark, data_dirs, forecast, actual):
    silver_df = source_silver(spark, data_dirs["sf0.001"])
    last_date = silver_df.agg(F.max("sale_date")).first()[0]
    multiplier = F.when(F.datediff(F.lit(last_date), "sale_date") < 28, 50).otherwise(1)
    perturbed_df = silver_df.withColumns(
        {name: F.col(name) * multiplier for name in ("quantity", "revenue")}
    )
    assert_results_equal(
        forecast(perturbed_df).drop(actual), forecast(silver_df).drop(actual).toArrow()
    )


@parametrize_datasets
def test_cancellation_risk_is_valid_and_comparable_to_baseline(spark, data_dirs, data):
    scored_df = models.cancellation_risk(spark, data_dirs[data])
    labels = run_sql(models.CANCELLATION_LABELS_SQL, data_dirs[data])
    assert_results_equal(scored_df.drop("risk"), labels.drop_columns("revenue"))
    sales_pdf = scored_df.toPandas().merge(labels.to_pandas())
    assert sales_pdf.risk.between(0, 1).all()
    if data in ("sf0.01", "sf0.1"):
        baseline_auc = roc_auc(sales_pdf.revenue.astype(float), sales_pdf.cancelled)
        assert roc_auc(sales_pdf.risk, sales_pdf.cancelled) >= baseline_auc - 0.03


def test_cancellation_risk_is_comparable_to_baseline_at_earlier_cutoff(
    spark, data_dirs
):
    silver_df = source_silver(spark, data_dirs["sf0.1"]).where(
        F.col("sale_date") < "2026-03-01"
    )
    scored_df = cancellations.cancellation_risk(
        silver_df, read_input(spark, data_dirs["sf0.1"], "sale_changes")
    )
    sales_pdf = scored_df.join(
        silver_df.select("sale_id", F.col("revenue").cast("double")), "sale_id"
    ).toPandas()
    assert (
        roc_auc(sales_pdf.risk, sales_pdf.cancelled)
        >= roc_auc(sales_pdf.revenue, sales_pdf.cancelled) - 0.03
    )


@pytest.mark.parametrize(("in_apac", "log_odds_ratio"), [(48, 0.0), (160, np.log(16))])
def test_region_effect_is_learned_only_when_significant(spark, in_apac, log_odds_ratio):
    sales = [
        (region, 1 + n % 2, (10.0, 100.0)[n // 2 % 2], n < cancelled_count)
        for region, cancelled_count in {"EMEA": 40, "AMER": 40, "APAC": in_apac}.items()
        for n in range(200)
    ]
    weights = cancellations.train(
        spark.createDataFrame(sales, ["region", "quantity", "revenue", "cancelled"])
    ).weights
    assert weights["APAC"] - weights["EMEA"] == pytest.approx(
        log_odds_ratio, rel=0.05, abs=0.02
    )


def test_cancellation_risk_has_no_leakage_from_changes_to_scored_sales(
    spark, data_dirs
):
    silver_df = source_silver(spark, data_dirs["sf0.001"])
    changes_df = read_input(spark, data_dirs["sf0.001"], "sale_changes")
    scored_df = cancellations.cancellation_risk(silver_df, changes_df).drop("cancelled")
    rescored_df = cancellations.cancellation_risk(
        silver_df, changes_df.join(scored_df, "sale_id", "left_anti")
    )
    assert_results_equal(rescored_df.drop("cancelled"), scored_df.toArrow())
