"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel of two sentences is the sum of the string kernel over all their word pairs, which makes it robust to
inserted or deleted characters. The Nystroem approximation maps kernel values against a few landmark words to
features for a linear SVM.

A labelled text may contain one or many sentences, so this is multiple-instance learning: a clean text has no toxic
sentences and a toxic text has at least one. Training alternates between selecting sentences and fitting the SVM.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    blocks,
    lengths_to_offsets,
    from_binary,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
    span_hashes,
    to_binary,
)
from tallyhouse.llm.corpus import label_sample
from tallyhouse.llm.linear import (
    fit_classifier,
    logistic_loss,
    sigmoid,
    squared_hinge_loss,
)
from tallyhouse.llm.string_kernel import Sentences, SubsequenceKernel, split_sentences
from tallyhouse.llm.texts import Columns, Texts, map_texts, text_struct_column
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.storage.scratch import materialize_with_metrics, scratch_scope

# The kernel is evaluated once per distinct word in a block.
_BLOCK_BYTES = 2**25
# Number of highest-margin sentences per text used for scoring and training.
_TOP_K_SENTENCES = 3
# Character n-gram length, and the cap on an n-gram's contribution as a multiple of the word's own score.
_PART_LETTERS, _VOUCHING = 5, 4
# Margin thresholds for selecting positive examples from a toxic text: its top sentence, and the others.
_SUSPECT_WORST, _SUSPECT_OTHER = -0.75, -0.25
# The margin cap limits a sentence to the weight of two toxic ones; the word count is the floor for normalisation.
_MAX_MARGIN, _SHORT_TEXT_WORDS = 3, 100


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM with logistic pooling per text.

    A sentence's margin is ``bias`` plus the dot product of ``weights`` and its words' summed landmark kernel values.
    A text's log odds are ``prior`` plus the dot product of ``pooling`` and its :meth:`evidence`.
    """

    kernel: SubsequenceKernel
    landmarks: pa.Array
    weights: np.ndarray
    bias: float
    pooling: np.ndarray
    prior: float

    def margins(self, sentences: Sentences) -> np.ndarray:
        """Return the SVM margin of each sentence. Positive values indicate toxicity."""
        words = pc.dictionary_encode(sentences.words).combine_chunks()
        word_scores = np.empty(len(words.dictionary), np.float32)
        for rows, similarities in self.kernel.similarities(
            words.dictionary, self.landmarks
        ):
            word_scores[rows] = similarities @ self.weights.astype(np.float32)
        return self.bias + list_sums(
            word_scores[words.indices.to_numpy()], sentences.word_bounds
        ).astype(np.float64)

    def evidence(self, sentences: Sentences) -> np.ndarray:
        """Return pooling features per text: top-k margins, toxicity density and a length term for chance matches."""
        margins = self.margins(sentences).clip(-1, _MAX_MARGIN)
        text_idx, rank, sent_idx = _most_toxic_sentences(margins, sentences.bounds)
        top_margins = np.full((len(sentences.bounds) - 1, _TOP_K_SENTENCES), -1.0)
        top_margins[text_idx, rank] = margins[sent_idx].clip(max=1)
        total_toxicity = list_sums((margins + 1) / 2, sentences.bounds)
        word_counts = np.diff(sentences.word_bounds[sentences.bounds])
        relative_length = word_counts / _SHORT_TEXT_WORDS
        length_term = np.log1p(relative_length) * (top_margins[:, 0] + 1) / 2
        return np.column_stack(
            [
                top_margins,
                np.sqrt(total_toxicity / np.maximum(relative_length, 1)),
                length_term,
            ]
        )


def _most_toxic_sentences(
    margins: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, rank and sentence index of each text's top-k sentences by margin."""
    text_idx = parent_indices(offsets)
    rank = concat_ranges(0, np.diff(offsets))
    return tuple(
        values[rank < _TOP_K_SENTENCES]
        for values in (text_idx, rank, np.lexsort((-margins, text_idx)))
    )


@scratch_scope()
def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    landmarks: int = 192,
    passes: int = 3,
    penalty: float = 1.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` documents that have a ``(doc_id, label)`` row.

    Only the features of a few sentences per text are collected to the driver. If an id has several texts, the
    first in sort order is used. Unless the sample has words in both classes, the model predicts the sample's
    positive rate, smoothed towards 0.1, for every text.
    """
    sampled = docs.select("doc_id", "text").join(
        F.broadcast(label_sample(docs, labels, max_examples)), "doc_id"
    )
    examples, class_counts = materialize_with_metrics(
        sampled.groupBy("doc_id", "label").agg(
            F.min(F.col("text").cast("string")).alias("text")
        ),
        toxic=F.count_if(F.col("label") == 1),
        clean=F.count_if(F.col("label") == 0),
    )
    words = _select_discriminative_words(examples, landmarks)
    prior_log_odds = float(
        np.log((class_counts["toxic"] + 1) / (class_counts["clean"] + 9))
    )
    model = ToxicityModel(
        kernel,
        words,
        np.zeros(len(words)),
        -1.0,
        np.zeros(_TOP_K_SENTENCES + 2),
        prior_log_odds,
    )
    if not len(words):
        return model

    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(words, words).astype(np.float64)
    )
    nystroem = eigenvectors / np.sqrt(eigenvalues.clip(min=1e-6))
    # Initialise the weights so that every landmark lies on the decision boundary.
    model = replace(model, weights=nystroem @ nystroem.sum(axis=0))
    hard_negatives = np.empty((0, len(words)), np.float32)
    for _ in range(passes):
        features, sentence_labels = _select_training_sentences(examples, model)
        hard_negatives = np.unique(
            np.vstack([hard_negatives, features[sentence_labels == 0]]), axis=0
        )
        features = (
            np.vstack([hard_negatives, features[sentence_labels == 1]]) @ nystroem
        )
        is_toxic = np.arange(len(features)) >= len(hard_negatives)
        weights, bias = fit_classifier(features, is_toxic, squared_hinge_loss, penalty)
        model = replace(model, weights=nystroem @ weights, bias=bias)

    def pool(texts: Texts, batch: pa.RecordBatch) -> Columns:
        return _labelled_rows(model.evidence(split_sentences(texts)), batch["label"])

    pooling, prior = fit_classifier(
        *_collect_features(examples, pool, len(model.pooling)),
        logistic_loss,
        penalty / 10
    )
    return replace(model, pooling=pooling, prior=prior)


def _select_discriminative_words(examples: DataFrame, max_words: int) -> pa.Array:
    """Select the words most predictive of label 1, by the log-likelihood ratio (LLR) of each word and its best n-gram.

    Character n-grams let rare variants of a stem share evidence. A word is counted once per text and once per
    context (its adjacent words), so duplicates of one toxic text do not inflate the scores of all its words.
    """

    def extract_occurrences(texts: Texts, batch: pa.RecordBatch) -> Columns:
        sentences = split_sentences(texts)
        words = sentences.words.combine_chunks()
        text_idx = parent_indices(sentences.word_bounds[sentences.bounds])
        word_bytes, offsets = from_binary(words)
        hashes = span_hashes(word_bytes, offsets[:-1], offsets[1:])
        _, first_idx = np.unique(hashes ^ mix64(text_idx), return_index=True)
        prev_hashes, next_hashes = (
            np.roll(hashes, step) * (np.roll(text_idx, step) == text_idx)
            for step in (1, -1)
        )
        contexts = (mix64(prev_hashes) + next_hashes).view(np.int64)
        return {
            "word": words.take(first_idx),
            "neighbours": contexts[first_idx],
            "label": batch["label"].take(text_idx[first_idx]),
        }

    occurrences = map_texts(
        examples, extract_occurrences, "word binary, neighbours long, label int"
    ).distinct()
    words, metrics = materialize_with_metrics(
        occurrences.groupBy("word").agg(
            F.count("*").alias("uses"), F.sum("label").alias("toxic")
        ),
        share=F.try_divide(F.sum("toxic"), F.sum("uses")),
        words=F.count("*"),
    )
    if not 0 < (metrics["share"] or 0) < 1:
        return pa.array([], pa.binary())
    llr = _log_likelihood_ratio(F.col("toxic"), F.col("uses"), metrics["share"])
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("word") - _PART_LETTERS + 1, F.lit(1))
    )
    ngrams = words.withColumn("start", F.explode(starts)).withColumn(
        "part", F.substring("word", "start", _PART_LETTERS)
    )
    ngram_counts = ngrams.groupBy("part").agg(
        F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    )
    top_words = (
        lookup_join(
            ngrams.filter(llr > 0),
            ngram_counts.select("part", llr.alias("of_part")),
            "part",
        )
        .groupBy("word")
        .agg(F.max(llr + F.least("of_part", _VOUCHING * llr)).alias("evidence"))
        .orderBy(F.desc("evidence"), F.xxhash64("word"))
        .limit(max_words)
        .collect()
    )
    # Correct for multiple comparisons: some word will score about log(vocabulary size) by chance alone.
    threshold = min(
        np.log(metrics["words"]),
        max((row.evidence for row in top_words), default=0) / 2,
    )
    return pa.array(
        [bytes(row.word) for row in top_words if row.evidence >= threshold], pa.binary()
    )


def _log_likelihood_ratio(
    toxic_count: Column, count: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of the observed toxic rate against ``base_rate``, or 0 unless it is higher."""
    expected = count * base_rate
    toxic_term = toxic_count * F.log(toxic_count / expected)
    clean_term = F.zeroifnull(
        (count - toxic_count) * F.log((count - toxic_count) / (count - expected))
    )
    return F.when(toxic_count > expected, toxic_term + clean_term).otherwise(0.0)


def _select_training_sentences(
    examples: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return kernel values and labels for each clean text's top sentence and each toxic text's likely positives.

    A toxic text with no sentence above the margin thresholds is treated as mislabelled and skipped.
    """

    def select_sentences(texts: Texts, batch: pa.RecordBatch) -> Columns:
        sentences = split_sentences(texts)
        labels = batch["label"].to_numpy()
        margins = model.margins(sentences)
        text_idx, rank, sent_idx = _most_toxic_sentences(margins, sentences.bounds)
        above_threshold = margins[sent_idx] > np.where(
            rank == 0, _SUSPECT_WORST, _SUSPECT_OTHER
        )
        selected = np.where(labels[text_idx] == 1, above_threshold, rank == 0)
        starts = sentences.word_bounds[sent_idx[selected]]
        sizes = np.diff(sentences.word_bounds)[sent_idx[selected]]
        words = sentences.words.take(concat_ranges(starts, sizes)).combine_chunks()
        offsets = lengths_to_offsets(sizes)
        features = np.empty((len(sizes), len(model.landmarks)), np.float32)
        for block in blocks(sizes, 2**15):
            kernel_values = model.kernel.matrix(
                words[offsets[block.start] : offsets[block.stop]], model.landmarks
            )
            features[block] = np.add.reduceat(
                kernel_values, offsets[block] - offsets[block.start]
            )
        return _labelled_rows(features, labels[text_idx[selected]])

    return _collect_features(examples, select_sentences, len(model.landmarks))


def _labelled_rows(features: np.ndarray, labels: np.ndarray | pa.Array) -> Columns:
    offsets = features.shape[1] * np.arange(len(features) + 1)
    return {
        "features": to_binary(features.astype(np.float32).ravel(), offsets),
        "label": labels,
    }


def _collect_features(
    examples: DataFrame,
    extract_features: Callable[[Texts, pa.RecordBatch], Columns],
    num_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    table = map_texts(
        examples, extract_features, "features binary, label int", _BLOCK_BYTES
    ).toArrow()
    features, _ = from_binary(table["features"].combine_chunks(), np.float32)
    return features.reshape(-1, num_features), table["label"].to_numpy()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for every row, including duplicates.

    A text that is null or has no words gets the same score as one whose sentences are all clean.
    All sentences are scored without truncation, empty input gives an empty result, and other columns are ignored.
    """

    def score(texts: Texts) -> Columns:
        return {
            "score": sigmoid(
                model.prior + model.evidence(split_sentences(texts)) @ model.pooling
            )
        }

    return docs.select(
        "doc_id",
        text_struct_column(F.col("text"), score, "score double", _BLOCK_BYTES)[
            "score"
        ].alias("score"),
    )
