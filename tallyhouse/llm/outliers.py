"""Unsupervised quality filtering: reject documents whose statistics are outliers within their peer group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.covariance import (
    chi_square_quantile,
    robust_estimates,
    squared_distance,
)
from tallyhouse.llm.statistics import COUNTS_SCHEMA, text_counts
from tallyhouse.llm.steps import keeps_only_result
from tallyhouse.llm.texts import text_struct_column
from tallyhouse.operators.keyed import lookup_join, join_materialised_lookup
from tallyhouse.storage.scratch import materialize

# Logs of sizes and square roots of ratios are closer to normally distributed than raw counts. Each feature is scaled
# by its smallest meaningful difference, so a single symbol does not make a text an outlier when its peers have none.
_FEATURE_EXPRESSIONS = {
    "length": "ln(greatest(n_words, 1)) / 0.75",
    "word_length": "ln(greatest(word_chars, 1) / greatest(n_words, 1)) / 0.1",
    "symbols": "sqrt(n_symbols / greatest(word_chars, 1)) / 0.03",
    "capitals": "sqrt(n_capitals / greatest(word_chars, 1)) / 0.06",
    "duplicate_lines": "sqrt(n_dup_lines / greatest(n_lines, 1)) / 0.15",
    "repeated_words": "sqrt(n_repeat_words / greatest(n_words, 1)) / 0.15",
    "stutters": "sqrt(n_stutters / greatest(n_words, 1)) / 0.05",
}


@keeps_only_result
def judge_by_peers(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    support: float = 0.75,
    false_alarm_rate: float = 1e-6,
    min_peers: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the :func:`text_counts` columns, ``base_failed``, ``kept`` and ``distance`` for every row.

    A text fails the base rules if it is null or empty, has fewer than ``min_words`` words, or has more than
    ``max_repeat_percent`` repeated words. All other rows, including duplicates, are used to fit a minimum covariance
    determinant (MCD) estimate per ``lang`` and ``source``, with null treated as a regular group value. They are kept
    unless their Mahalanobis ``distance`` is above the threshold that ``false_alarm_rate`` of Gaussian data exceeds.

    A source with fewer than ``min_peers`` such rows falls back to its language, and a language to the whole corpus.
    If the corpus is also too small, ``distance`` is null and only the base rules apply.
    Texts are never truncated, empty input returns an empty result, and other columns are ignored.
    """
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    doc_stats = materialize(
        docs.select(
            "doc_id",
            text_struct_column(F.col("text"), text_counts, COUNTS_SCHEMA).alias(
                "counts"
            ),
            _group("lang", "source").alias("source_group"),
            _group("lang").alias("language_group"),
        )
        .select("doc_id", "counts.*", "source_group", "language_group")
        .withColumn("base_failed", base_failed)
    )
    features = doc_stats.withColumns(
        {name: F.expr(expression) for name, expression in _FEATURE_EXPRESSIONS.items()}
    )
    feature_cols = list(_FEATURE_EXPRESSIONS)

    peer_groups = materialize(_peer_groups(doc_stats, min_peers))
    memberships = features.filter("NOT base_failed").select(
        F.explode(_group_hierarchy()).alias("group"), *feature_cols
    )
    points = materialize(
        lookup_join(memberships, peer_groups.select("group").distinct(), "group")
    )
    estimates = robust_estimates(points, feature_cols, support)

    max_distance = chi_square_quantile(1 - false_alarm_rate, len(feature_cols)) ** 0.5
    with_estimates = lookup_join(
        join_materialised_lookup(features, peer_groups, "source_group", "left"),
        estimates,
        "group",
        "left",
    )
    return with_estimates.withColumn(
        "distance", F.sqrt(squared_distance(feature_cols))
    ).select(
        *doc_stats.drop("source_group", "language_group").columns,
        (
            ~F.col("base_failed")
            & F.coalesce(F.col("distance") <= max_distance, F.lit(True))
        ).alias("kept"),
        "distance",
    )


def _group(*columns: str) -> Column:
    """Hash the values of ``columns`` into a group id."""
    return F.xxhash64(
        F.to_json(F.array(F.lit(""), *(F.col(name).cast("string") for name in columns)))
    )


def _group_hierarchy() -> Column:
    return F.array("source_group", "language_group", _group())


def _peer_groups(doc_stats: DataFrame, min_peers: int) -> DataFrame:
    """Map each ``source_group`` to its most specific ``group`` with at least ``min_peers`` valid rows, if any."""
    source_counts = materialize(
        doc_stats.groupBy("source_group", "language_group").agg(
            F.count_if(~F.col("base_failed")).alias("rows")
        )
    )
    candidate_groups = source_counts.select(
        "source_group", "rows", F.posexplode(_group_hierarchy()).alias("width", "group")
    )
    eligible_groups = (
        candidate_groups.groupBy("group")
        .agg(F.sum("rows").alias("peers"))
        .filter(F.col("peers") >= min_peers)
    )
    return (
        lookup_join(candidate_groups, eligible_groups, "group")
        .groupBy("source_group")
        .agg(F.min_by("group", "width").alias("group"))
    )
