"""A Bradley-Terry quality classifier trained on pairwise preferences.

Each text has a strength that is linear in its features, and one text is preferred to another with
probability ``sigmoid(difference of strengths)``. Preferences only determine relative strengths, so the decision
threshold is chosen after training, at a quantile of the strengths of the whole corpus.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import find_sorted, from_binary, to_binary
from tallyhouse.llm.corpus import bounded_sample, label_sample
from tallyhouse.llm.linear import logistic_loss, minimise_margin_loss
from tallyhouse.llm.statistics import byte_counts, text_counts
from tallyhouse.llm.texts import Columns, Texts, text_struct_column
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.storage.scratch import materialize, scratch_scope

# Byte classes whose relative frequency is a feature. Letters share one class to avoid favouring any language.
_BYTE_CLASSES = [
    string.digits.encode(),
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    *(character.encode() for character in string.punctuation + " \t\n"),
]
# Maps the numerator of each ratio feature to its denominator.
_RATIO_DENOMINATORS = {
    "n_symbols": "word_chars",
    "n_capitals": "word_chars",
    "n_dup_lines": "n_lines",
    "n_repeat_words": "n_words",
    "n_stutters": "n_words",
}
_NUM_FEATURES = 2 + 2 * len(_RATIO_DENOMINATORS) + len(_BYTE_CLASSES)
# Strengths are binned, which limits their histogram to 65,537 rows for any corpus.
_STEPS_PER_UNIT, _MAX_STRENGTH = 256, 128


def text_features(texts: Texts) -> np.ndarray:
    """Return one feature row per text: word count, mean word length, and repetition and character-class ratios."""
    counts = text_counts(texts)
    byte_histogram = byte_counts(texts)
    ratios = np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in _RATIO_DENOMINATORS.items()
        ]
    )
    class_counts = np.column_stack(
        [
            byte_histogram[:, list(byte_class)].sum(axis=1)
            for byte_class in _BYTE_CLASSES
        ]
    )
    return np.column_stack(
        [
            np.log1p(counts["n_words"]) / 10,
            np.log1p(counts["word_chars"] / np.maximum(counts["n_words"], 1)) / 4,
            ratios,
            np.sqrt(ratios),
            np.sqrt(class_counts / np.diff(texts.bounds)[:, None]),
        ]
    )


@dataclass(frozen=True)
class Ranker:
    """A linear model that computes a text's strength from :func:`text_features`."""

    weights: np.ndarray

    def strength(self, text: Column) -> Column:
        """Return the strength of each text, without truncation. Null texts are treated as empty."""

        def compute_strength(texts: Texts) -> Columns:
            return {
                "strength": (text_features(texts) * self.weights)
                .sum(axis=1)
                .clip(-_MAX_STRENGTH, _MAX_STRENGTH)
            }

        return text_struct_column(text, compute_strength, "strength double")["strength"]


@scratch_scope()
def preferences_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, rivals: int = 3
) -> DataFrame:
    """Build ``(winner_id, loser_id)`` pairs in which the winner has ``label`` 1 and the loser has ``label`` 0.

    At most ``max_examples`` labelled documents are sampled, and each appears in at least ``rivals`` random pairs.
    The result is empty unless both classes are present.
    """
    sample = label_sample(docs, labels, max_examples).toArrow().sort_by("doc_id")
    ids = sample["doc_id"].to_numpy().astype(np.int64)
    label = sample["label"].to_numpy()
    ids_by_column = {"winner_id": ids[label == 1], "loser_id": ids[label == 0]}
    class_sizes = [len(class_ids) for class_ids in ids_by_column.values()]
    rng = np.random.default_rng(0)
    n_pairs = rivals * max(class_sizes) if min(class_sizes) else 0
    pairs = {
        name: rng.permutation(np.resize(class_ids, n_pairs))
        for name, class_ids in ids_by_column.items()
    }
    return docs.sparkSession.createDataFrame(pa.table(pairs))


@scratch_scope()
def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 60_000,
    penalty: float = 1e-7,
) -> Ranker:
    """Minimise the mean logistic loss on the feature differences of ``(winner_id, loser_id)`` pairs.

    At most ``max_pairs`` pairs are sampled by hash, and only their features are collected to the driver. Pairs that
    reference an unknown document are dropped, and only one text is used for an id that has several. With no pairs,
    all texts get the same strength.
    """
    id_columns = ["winner_id", "loser_id"]
    pairs = bounded_sample(
        preferences.select(id_columns).dropna(), max_pairs, *id_columns
    ).toArrow()
    winner_ids, loser_ids = (pairs[name].to_numpy() for name in id_columns)
    sampled_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.union1d(winner_ids, loser_ids)})
    )

    def encode_features(texts: Texts) -> Columns:
        return {
            "features": to_binary(
                text_features(texts).ravel(), _NUM_FEATURES * np.arange(len(texts) + 1)
            )
        }

    feature_table = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .select(
            "doc_id",
            text_struct_column(F.col("text"), encode_features, "features binary")[
                "features"
            ].alias("features"),
        )
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    winner_idx, loser_idx = (
        find_sorted(feature_table["doc_id"].to_numpy(), ids)
        for ids in (winner_ids, loser_ids)
    )
    is_valid_pair = (winner_idx >= 0) & (loser_idx >= 0)
    if not is_valid_pair.any():
        return Ranker(np.zeros(_NUM_FEATURES))
    features = from_binary(feature_table["features"].combine_chunks(), np.float64)[
        0
    ].reshape(-1, _NUM_FEATURES)
    differences = (
        features[winner_idx[is_valid_pair]] - features[loser_idx[is_valid_pair]]
    )
    return Ranker(
        minimise_margin_loss(differences, logistic_loss, penalty * len(differences))
    )


def quantile_threshold(strengths: DataFrame, reject: float | DataFrame) -> float:
    """Compute the minimum passing ``strength`` from a histogram of all rows. Ties pass or fail together.

    ``reject`` is the maximum fraction of rows to reject. If it is a DataFrame of ``(doc_id, label)`` rows instead,
    the threshold minimises the number of misclassified documents; if none are labelled, all rows pass.
    """
    binned = strengths.select(
        "doc_id", F.floor(F.col("strength") * _STEPS_PER_UNIT).alias("step")
    )
    if isinstance(reject, DataFrame):
        label_scores = reject.groupBy("doc_id").agg(
            (2 * F.avg("label") - 1).alias("merit")
        )
        binned = lookup_join(binned, label_scores, "doc_id", "left")
    else:
        binned = binned.withColumn("merit", F.lit(0.0))
    histogram = binned.groupBy("step").agg(
        F.count("*"), F.sum(F.coalesce("merit", F.lit(0.0)))
    )
    bins, counts, label_scores = (
        column.to_numpy() for column in histogram.toArrow().sort_by("step").columns
    )
    if not len(bins):
        return 0.0

    # Threshold ``i`` is the lower edge of bin ``i``, and the last threshold is above all bins.
    thresholds = np.append(bins, bins[-1] + 1)
    reject_rates = np.append(0, np.cumsum(counts)) / counts.sum()
    if not isinstance(reject, DataFrame):
        return float(
            thresholds[np.searchsorted(reject_rates, reject, "right") - 1]
            / _STEPS_PER_UNIT
        )
    losses = np.append(0, np.cumsum(label_scores))
    first_best, last_best = np.flatnonzero(losses == losses.min())[[0, -1]]
    if first_best == 0:
        return float(thresholds[0] / _STEPS_PER_UNIT)
    # If several thresholds tie, use the midpoint of their range to maximise the margin.
    return float(
        (thresholds[first_best - 1] + 1 + thresholds[last_best]) / 2 / _STEPS_PER_UNIT
    )


def score_quality(
    docs: DataFrame, ranker: Ranker, reject: float | DataFrame, pass_mark: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``strength`` and a ``score`` from 0 to 1 for every row, including null and empty texts.

    The score is the probability of being preferred to a fixed reference, chosen so that a document at the threshold
    from :func:`quantile_threshold` scores ``pass_mark``. Duplicate rows each count towards the quantile.
    Texts are never truncated, empty input gives an empty result, and other columns are ignored.
    """
    strengths = materialize(
        docs.select("doc_id", ranker.strength(F.col("text")).alias("strength"))
    )
    margin = F.col("strength") - quantile_threshold(strengths, reject)
    return strengths.withColumn(
        "score", pass_mark / (pass_mark + (1 - pass_mark) * F.exp(-margin))
    )


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, reject: float | DataFrame
) -> DataFrame:
    """Return the rows that pass :func:`score_quality`, unchanged. Texts are scored twice to avoid shuffling them."""
    strength = ranker.strength(F.col("text"))
    return docs.filter(
        strength
        >= quantile_threshold(docs.select("doc_id", strength.alias("strength")), reject)
    )
