"""Four-week forecasts, backtested against actuals with the last 28 days of silver held out."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import REGIONS
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.timeline import days_before_last_sale, regional_calendar
from tallyhouse.storage.scratch import materialize

HORIZON_WEEKS = 4
HORIZON_DAYS = 7 * HORIZON_WEEKS

# Hyperparameter grids searched during training.
_LEVEL_SPANS_IN_WEEKS = (1, 3, 5, 9, 13, 26)
_DECAYS_PER_PERIOD = (0.6, 0.75, 0.9, 1.0)
_LAST_PERIOD_WEIGHTS = (0.0, 0.2, 0.4, 0.6, 0.8)
_DEDUCTIONS_IN_UNITS = (0.0, 0.5, 1.0, 2.0, 4.0, 8.0)


def daily_revenue_forecast(
    silver: DataFrame, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Forecast each region's daily revenue over the test period as its level times a weekday factor.

    The seasonal naive baseline repeats the last week before the test period.
    """
    days_before_test = F.datediff("last_date", "sale_date") - HORIZON_DAYS
    daily = (
        regional_calendar(silver)
        .filter(F.col("region").isin(*regions))
        .withColumns(
            {
                "weeks_back": F.floor(days_before_test / 7),
                "weekday": F.weekday("sale_date"),
            }
        )
    )
    has_traded = (
        F.sum("daily_revenue").over(Window.partitionBy("region").orderBy("sale_date"))
        > 0
    )
    history = (
        daily.filter(F.col("weeks_back") >= 0)
        .withColumn("has_traded", has_traded)
        .filter("has_traded")
    )
    return (
        daily.filter(F.col("weeks_back") < 0)
        .join(fit_levels(history), "region")
        .join(fit_weekday_factors(history), ["region", "weekday"], "left")
        .select(
            "region",
            "sale_date",
            F.col("daily_revenue").alias("actual_revenue"),
            F.zeroifnull("last_revenue").cast(TOTAL_TYPE).alias("baseline_revenue"),
            (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias(
                "forecast_revenue"
            ),
        )
    )


def fit_weekday_factors(history: DataFrame) -> DataFrame:
    """Estimate each weekday's ``factor`` as its median ratio to the weekly mean, which is robust to spikes."""
    revenue = F.col("daily_revenue").cast("double")
    ratio = F.try_divide(
        revenue, F.avg(revenue).over(Window.partitionBy("region", "weeks_back"))
    )
    return (
        history.withColumn("ratio", ratio)
        .groupBy("region", "weekday")
        .agg(
            F.median("ratio").alias("factor"),
            F.max_by("daily_revenue", "sale_date").alias("last_revenue"),
        )
    )


def fit_levels(history: DataFrame) -> DataFrame:
    """Estimate each region's ``level`` as the median, over its latest weeks, of mean daily revenue.

    The window size is chosen by a rolling-origin backtest that predicts the next four weeks from every past week.
    """
    weekly = history.groupBy("region", "weeks_back").agg(
        F.avg(F.col("daily_revenue").cast("double")).alias("mean")
    )
    window = Window.partitionBy("region").orderBy(F.desc("weeks_back"))
    median = F.percentile("mean", 0.5)
    levels = {
        f"last_{span}": median.over(window.rowsBetween(1 - span, 0))
        for span in _LEVEL_SPANS_IN_WEEKS
    }
    backtests = weekly.withColumns(
        {"outcome": F.avg("mean").over(window.rowsBetween(1, HORIZON_WEEKS)), **levels}
    )

    def score_candidate(name: str) -> Column:
        error = F.sum(F.abs(F.col(name) - F.col("outcome")))
        return F.struct(
            error.alias("error"), F.min_by(name, "weeks_back").alias("level")
        )

    return backtests.groupBy("region").agg(
        F.least(*map(score_candidate, levels))["level"].alias("level")
    )


@dataclass(frozen=True)
class DemandModel:
    """A weighted average of a product's last-period units and its expected units, minus a ``deduction``.

    Expected units are the product's historical share of all units times the last period's volume. The share is
    exponentially weighted over the full history by ``decay`` per period, and excludes seasonality common to all
    products. The deduction shifts the mean towards the median, which is zero for the many slow-moving products.
    """

    decay: float = 1.0
    last_period_weight: float = 1.0
    deduction: float = 0.0

    def units(self, expected_units_sql: str) -> str:
        """Build the forecast SQL from ``last_units`` and the SQL for expected units at this model's decay."""
        weight = self.last_period_weight
        return f"greatest({1 - weight}D * {expected_units_sql} + {weight}D * last_units - {self.deduction}D, 0D)"


def product_demand_forecast(silver: DataFrame) -> DataFrame:
    """Forecast units sold per product in the test period. The naive baseline repeats the previous period."""
    features = materialize(_build_demand_features(silver))
    model = train_demand_model(features.filter(F.col("period") > 0))
    return features.filter(F.col("period") == 0).select(
        "product",
        F.col("units").alias("actual_units"),
        F.col("last_units").alias("baseline_units"),
        F.expr(model.units(f"usual[{_DECAYS_PER_PERIOD.index(model.decay)}]")).alias(
            "forecast_units"
        ),
    )


def _build_demand_features(silver: DataFrame) -> DataFrame:
    """Build the ``units`` target and point-in-time features for every period after a product's first.

    The features are ``last_units`` and ``usual``, the expected units for each candidate decay. Each period is one
    forecast horizon long, and periods are numbered backwards in time from 0, the test period.
    """
    period = (
        F.floor(days_before_last_sale(silver) / HORIZON_DAYS)
        .cast("int")
        .alias("period")
    )
    demand = materialize(
        silver.groupBy("product", period).agg(F.sum("quantity").alias("units"))
    )
    # Safe to collect: the volumes and each product's history have at most one row per period.
    volumes = dict(demand.groupBy("period").sum("units").collect())
    periods = sorted(
        {*volumes, *(period_idx - 1 for period_idx in volumes if period_idx)}
    )
    scales = [
        [_share_scale(volumes, period_idx, decay) for decay in _DECAYS_PER_PERIOD]
        for period_idx in periods
    ]
    columns = {
        "period": pa.array(periods, pa.int32()),
        "scales": pa.array(scales, pa.list_(pa.float64())),
    }
    period_scales = silver.sparkSession.createDataFrame(pa.table(columns))

    history = F.map_from_entries(
        F.array_sort(F.collect_list(F.struct("period", "units")))
    ).alias("history")
    expected_units_exprs = (
        f"scales[{index}] * aggregate(map_entries(history), 0D, "
        f"(total, sold) -> total + if(sold.key > period, sold.value * pow({decay}D, sold.key - period - 1), 0))"
        for index, decay in enumerate(_DECAYS_PER_PERIOD)
    )
    return (
        demand.groupBy("product")
        .agg(history, F.max("period").alias("first_period"))
        .withColumn("period", F.explode(F.lit(periods).cast("array<int>")))
        .filter("period < first_period")
        .join(F.broadcast(period_scales), "period")
        .selectExpr(
            "product",
            "period",
            "zeroifnull(try_element_at(history, period)) AS units",
            "zeroifnull(try_element_at(history, period + 1)) AS last_units",
            f"array({', '.join(expected_units_exprs)}) AS usual",
        )
    )


def _share_scale(volumes: Mapping[int, int], period: int, decay: float) -> float:
    """Return the factor that scales a product's decayed units before ``period`` to its share of prior-period volume."""
    if period + 1 not in volumes:
        return 0.0
    decayed_volumes = (
        units * decay ** (index - period - 1)
        for index, units in volumes.items()
        if index > period
    )
    return volumes[period + 1] / math.fsum(decayed_volumes)


def train_demand_model(features: DataFrame) -> DemandModel:
    """Grid-search for the model with the lowest total absolute error across all given products and periods."""
    grid = [
        DemandModel(1.0, weight, units)
        for weight in _LAST_PERIOD_WEIGHTS
        for units in _DEDUCTIONS_IN_UNITS
    ]
    error_exprs = (
        F.expr(f"sum(abs({model.units('usual')} - units))") for model in grid
    )
    backtests = features.select(
        "units", "last_units", F.posexplode("usual").alias("decay", "usual")
    )
    error_by_model = {
        replace(model, decay=_DECAYS_PER_PERIOD[decay_idx]): round(error, 3)
        for decay_idx, *errors in sorted(
            backtests.groupBy("decay").agg(*error_exprs).collect()
        )
        for model, error in zip(grid, errors)
    }
    return min(error_by_model, key=error_by_model.get, default=DemandModel())
