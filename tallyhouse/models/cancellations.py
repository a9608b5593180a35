"""Predict the probability that a sale is later cancelled."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import REGIONS
from tallyhouse.operators.timeline import last_sale_date
from tallyhouse.storage.scratch import materialize_with_metrics

# Bin width for log revenue and log quantity in training, so that similar sales aggregate into one weighted row.
_FEATURE_STEP = 0.05
# Standard deviation of a nearly uninformative zero-mean prior on a weight.
_WEAK_PRIOR_STD = 10.0
_CANDIDATE_PRIOR_STDS = np.geomspace(0.01, _WEAK_PRIOR_STD, 31).tolist()


def _features() -> dict[str, Column]:
    region_indicators = {
        region: (F.col("region") == region).cast("double") for region in REGIONS
    }
    return {
        "log_revenue": F.log("revenue"),
        "log_quantity": F.log("quantity"),
    } | region_indicators


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression on a sale's log revenue, log quantity and region."""

    intercept: float
    weights: Mapping[str, float]

    def risk(self, features: Mapping[str, Column] | None = None) -> Column:
        """Return the cancellation probability as an expression over silver columns or precomputed ``features``."""
        features = features or _features()
        log_odds = sum(
            (weight * features[name] for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))


def with_cancelled(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a ``cancelled`` flag that is true if any change deletes the sale, regardless of later changes."""
    deleted = (
        changes.filter("is_delete")
        .select("sale_id", F.lit(True).alias("cancelled"))
        .distinct()
    )
    return silver.join(deleted, "sale_id", "left").fillna({"cancelled": False})


def train(labelled: DataFrame) -> CancellationModel:
    """Fit the model with a single scan of ``labelled``. The solver iterates over binned sale counts.

    All weights except revenue's are regularised towards zero, with a strength estimated from the same data
    (empirical Bayes). With few cancellations, the model therefore falls back on revenue alone.
    """
    bins = (
        (F.floor(value / _FEATURE_STEP + 0.5) * _FEATURE_STEP).alias(name)
        for name, value in _features().items()
    )
    bin_counts, class_counts = materialize_with_metrics(
        labelled.groupBy(*bins, "cancelled").count(),
        kept=F.zeroifnull(F.sum(F.when(~F.col("cancelled"), F.col("count")))),
        cancelled=F.zeroifnull(F.sum(F.when(F.col("cancelled"), F.col("count")))),
    )
    if not (class_counts["kept"] and class_counts["cancelled"]):
        return CancellationModel(
            math.log((class_counts["cancelled"] + 0.5) / (class_counts["kept"] + 0.5)),
            {},
        )

    sale_count = class_counts["kept"] + class_counts["cancelled"]
    return _fit(
        bin_counts,
        sale_count,
        _estimate_prior_std(bin_counts, _fit(bin_counts, sale_count, _WEAK_PRIOR_STD)),
    )


def _fit(bin_counts: DataFrame, sale_count: int, prior_std: float) -> CancellationModel:
    """Fit the maximum a posteriori (MAP) model, using ``prior_std`` for all weights except revenue's."""
    prior_stds = dict.fromkeys(_features(), prior_std) | {
        "log_revenue": _WEAK_PRIOR_STD
    }
    # The solver applies one penalty to all weights, so scale each feature by its prior standard deviation instead.
    scaled = F.array(*(F.col(name) * scale for name, scale in prior_stds.items()))
    examples = bin_counts.withColumns(
        {
            "features": array_to_vector(scaled),
            "label": F.col("cancelled").cast("double"),
        }
    )
    lr_model = LogisticRegression(
        weightCol="count", regParam=1 / sale_count, standardization=False
    ).fit(examples)
    weights = zip(prior_stds.items(), lr_model.coefficients.toArray().tolist())
    return CancellationModel(
        lr_model.intercept, {name: weight * scale for (name, scale), weight in weights}
    )


def _estimate_prior_std(bin_counts: DataFrame, model: CancellationModel) -> float:
    """Return the most likely prior standard deviation given a weakly regularised model's weights and sampling error."""
    features = {name: F.col(name) for name in model.weights}
    terms = [F.lit(1.0), *features.values()]
    risk = model.risk(features)
    hessian = bin_counts.agg(
        F.array(
            *(
                F.sum(F.col("count") * risk * (1 - risk) * a * b)
                for a in terms
                for b in terms
            )
        )
    )
    precision = (
        np.reshape(hessian.first()[0], (len(terms), -1))
        + np.eye(len(terms)) / _WEAK_PRIOR_STD**2
    )
    # Skip the first two terms, the intercept and revenue.
    sampling_cov = np.linalg.inv(precision)[2:, 2:]
    weights = np.array([model.intercept, *model.weights.values()])[2:]

    def deviance(prior_std: float) -> float:
        covariance = sampling_cov + prior_std**2 * np.eye(len(weights))
        return np.linalg.slogdet(covariance).logabsdet + weights @ np.linalg.solve(
            covariance, weights
        )

    return min(_CANDIDATE_PRIOR_STDS, key=deviance)


def cancellation_risk(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Score the latest month of silver sales with a model trained on all earlier months."""
    is_latest_month = F.col("sale_date") >= F.trunc(last_sale_date(silver), "month")
    labelled = with_cancelled(silver, changes)
    model = train(labelled.filter(~is_latest_month))
    return labelled.filter(is_latest_month).select(
        "sale_id", "cancelled", model.risk().alias("risk")
    )
