"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

A group's estimate is the mean and covariance of its most concentrated subset of rows. It is computed with
concentration steps (C-steps): measure each row's distance from the current estimate, keep the nearest rows, and
refit on those. Each step is a single aggregation that sums moments in narrow distance bins, so a task only
receives a few hundred bins per group rather than the group's rows.

Features must be scaled so that one unit is the smallest meaningful difference. The identity matrix is added to
every covariance to keep it invertible when a feature is constant across most rows.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import join_materialised_lookup
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

_BINS_PER_LOG_UNIT = 32
# The final estimate is refitted on rows within this quantile of the raw estimate, which reduces its variance.
_REWEIGHTING_QUANTILE = 0.975
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half, shape = value / 2, dof / 2
    terms = np.cumprod(np.append(1, half / (shape + np.arange(1, 1000))))
    return math.exp(shape * math.log(half) - half - math.lgamma(shape + 1)) * float(
        terms.sum()
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance within which normal data falls with the given probability."""
    low, high = 0.0, 500.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_distance(feature_cols: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance of a row that has been joined to its group's estimate."""
    centred = [f"({name} - centre[{index}])" for index, name in enumerate(feature_cols)]
    whitened = (
        " + ".join(
            f"whitening[{row * len(centred) + column}] * {centred[column]}"
            for column in range(row + 1)
        )
        for row in range(len(centred))
    )
    return F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def robust_estimates(
    points: DataFrame,
    feature_cols: Sequence[str],
    support: float = 0.75,
    max_steps: int = 20,
    tolerance: float = 0.02,
) -> DataFrame:
    """Estimate the ``centre`` and lower triangular ``whitening`` matrix (row-major) of each ``group``.

    ``support`` is the fraction of rows used in the fit; the rest may be arbitrary outliers. Iteration starts
    from the medians and converges when no log determinant changes by more than ``tolerance``.
    """
    estimates = materialize(_estimate_from_quartiles(points, feature_cols))

    def get_support_weights(bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.clip(
            (support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
        )

    for _ in range(max_steps):
        refitted = _refit(points, feature_cols, estimates, get_support_weights, support)
        estimates, metrics = materialize_with_metrics(
            refitted, moving=F.count_if(F.col("change") > tolerance)
        )
        if not metrics["moving"]:
            break

    max_inlier_bin = _BINS_PER_LOG_UNIT * math.log1p(
        chi_square_quantile(_REWEIGHTING_QUANTILE, len(feature_cols))
    )

    def get_inlier_weights(bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.maximum(bins <= max_inlier_bin, get_support_weights(bins, counts))

    return _refit(
        points, feature_cols, estimates, get_inlier_weights, _REWEIGHTING_QUANTILE
    ).select("group", "centre", "whitening")


def _estimate_from_quartiles(
    points: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    # Round to limit the number of distinct values the exact percentile has to count.
    quartiles = points.groupBy("group").agg(
        *(
            F.expr(f"percentile(rint({name} * 16) / 16, array(0.25, 0.5, 0.75))").alias(
                name
            )
            for name in feature_cols
        )
    )
    diagonal = (
        (
            f"1 / hypot(({row}[2] - {row}[0]) / {_NORMAL_IQR}, 1)"
            if row == column
            else "0D"
        )
        for row in feature_cols
        for column in feature_cols
    )
    return quartiles.selectExpr(
        "group",
        f"array({', '.join(f'{name}[1]' for name in feature_cols)}) AS centre",
        f"array({', '.join(diagonal)}) AS whitening",
        "double('inf') AS log_determinant",
    )


def _refit(
    points: DataFrame,
    feature_cols: Sequence[str],
    estimates: DataFrame,
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    retained_fraction: float,
) -> DataFrame:
    """Refit from distance bins weighted by ``weight_fn(bins, counts)``, which keeps ``retained_fraction`` of normal data."""
    num_features = len(feature_cols)
    # Trimming shrinks the covariance of normal data by a known factor.
    consistency_factor = retained_fraction / chi_square_cdf(
        chi_square_quantile(retained_fraction, num_features), num_features + 2
    )
    factors = ["1D", *feature_cols]
    upper_indices = np.triu_indices(num_features + 1)
    sums_sql = ", ".join(
        f"sum({factors[row]} * {factors[column]})"
        for row, column in zip(*upper_indices)
    )

    def fit_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("shell")
        bin_sums = np.stack(table["sums"].to_numpy())
        weighted_sums = weight_fn(table["shell"].to_numpy(), bin_sums[:, 0]) @ bin_sums
        moments = np.zeros((num_features + 1, num_features + 1))
        moments[upper_indices] = moments.T[upper_indices] = (
            weighted_sums / weighted_sums[0]
        )
        centre = moments[0, 1:]
        cholesky_factor = np.linalg.cholesky(
            consistency_factor * (moments[1:, 1:] - np.outer(centre, centre))
            + np.eye(num_features)
        )
        log_determinant = 2 * np.log(cholesky_factor.diagonal()).sum()
        return pa.table(
            {
                "group": table["group"][:1],
                "centre": [centre],
                "whitening": [np.linalg.inv(cholesky_factor).ravel()],
                "log_determinant": [log_determinant],
                "change": [abs(table["before"][0].as_py() - log_determinant)],
            }
        )

    distance_bin = F.floor(
        _BINS_PER_LOG_UNIT * F.log1p(squared_distance(feature_cols))
    ).alias("shell")
    return (
        join_materialised_lookup(points, estimates, "group")
        .groupBy("group", distance_bin)
        .agg(
            F.expr(f"array({sums_sql})").alias("sums"),
            F.max("log_determinant").alias("before"),
        )
        .groupBy("group")
        .applyInArrow(
            fit_group,
            "group long, centre array<double>, whitening array<double>, log_determinant double, change double",
        )
    )
