"""Score texts with a hidden Markov language model trained on the corpus using Baum-Welch.

Texts are tokenized into ASCII-lowercased words plus an end token. The most frequent tokens have dedicated HMM
symbols. All others are emitted through a suffix class, in proportion to their add-one smoothed counts.

The vocabulary counts every token by 64-bit key. It grows with the corpus, so it stays distributed and only tokens
above a frequency threshold are sent to the tasks. The rest cannot be hot keys and are looked up with a join.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    blocks,
    lengths_to_offsets,
    sliding_uint64,
    from_binary,
    list_sums,
    mix64,
    concat_ranges,
    span_hashes,
    to_binary,
    to_lists,
)
from tallyhouse.llm.hmm import Hmm
from tallyhouse.llm.steps import CELL_SCHEMA, as_cells, keeps_only_result, sum_cells
from tallyhouse.llm.texts import (
    Columns,
    Texts,
    map_batches,
    map_texts,
    text_struct_column,
)
from tallyhouse.operators.keyed import join_materialised_lookup
from tallyhouse.storage.scratch import materialize, scratch_scope

# The end token's key and the number of suffix classes. A token's class is its key modulo the number of classes.
_END, _CLASSES = 0, 1024
_SUFFIX_BYTES = 3
_BLOCK_BYTES, _TOKENS_AT_ONCE = 2**23, 2**19


@dataclass(frozen=True)
class Lexicon:
    """Frequent tokens by descending count, and per-class add-one totals for tokens without a dedicated symbol."""

    tokens: np.ndarray
    counts: np.ndarray
    own_symbols: int
    class_totals: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if not in the lexicon) and its HMM symbol."""
        ranks = pc.index_in(tokens, pa.array(self.tokens)).fill_null(-1).to_numpy()
        has_own_symbol = (ranks >= 0) & (ranks < self.own_symbols)
        return ranks, np.where(
            has_own_symbol, _CLASSES + ranks, tokens & (_CLASSES - 1)
        ).astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has a ``count`` for each of ``distinct`` tokens, summing to ``total``."""

    vocabulary: DataFrame
    total: int
    distinct: int
    lexicon: Lexicon
    hmm: Hmm


def token_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of each token and the offsets that delimit each text's tokens."""
    keys, lengths = [], []
    for block in texts.split():
        data, words = block.lower().data, block.words()
        suffix_lengths = np.minimum(words.ends - words.starts, _SUFFIX_BYTES)
        suffixes = sliding_uint64(data)[words.ends - suffix_lengths] << (
            64 - 8 * suffix_lengths
        ).astype(np.uint64)
        hashes = span_hashes(data, words.starts, words.ends) * _CLASSES + (
            mix64(suffixes) & (_CLASSES - 1)
        )
        keys.append(np.insert(hashes.view(np.int64), words.bounds[1:], _END))
        lengths.append(np.diff(words.bounds) + 1)
    return np.concatenate(keys), lengths_to_offsets(np.concatenate(lengths))


@keeps_only_result
def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token`` across all texts."""

    def count_block(texts: Texts, _: pa.RecordBatch) -> Columns:
        return dict(
            zip(("token", "count"), pc.value_counts(token_keys(texts)[0]).flatten())
        )

    partial_counts = map_texts(
        docs.select("text"), count_block, "token long, count long", _BLOCK_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def train_language_model(
    docs: DataFrame,
    num_states: int = 8,
    iterations: int = 8,
    own_symbols: int = 3072,
    max_frequent: int = 2**21,
    segment_length: int = 256,
) -> LanguageModel:
    """Train on every token of every row, including duplicates. A null or empty text has only the end token.

    Each iteration sums expected counts across partitions. Long texts are split into sequences of ``segment_length``
    tokens to bound memory use. A token is frequent if its relative frequency exceeds ``1 / max_frequent``, so fewer
    than ``max_frequent`` tokens qualify. With empty input, all symbols are equally likely.
    """
    if own_symbols > 2**16 - _CLASSES:
        raise ValueError(f"own_symbols must be {2**16 - _CLASSES} at most")
    vocabulary = count_tokens(docs)
    total_tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    frequent_tokens = vocabulary.filter(
        F.col("count") > total_tokens // max_frequent
    ).toArrow()
    ranked_tokens = frequent_tokens.sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens, counts = (column.to_numpy() for column in ranked_tokens.columns)
    num_dedicated = min(own_symbols, len(tokens))
    class_counts = vocabulary.select(
        F.pmod("token", F.lit(_CLASSES)).alias("cell"),
        (F.col("count") + 1.0).alias("amount"),
    )
    dedicated_totals = np.bincount(
        tokens[:num_dedicated] % _CLASSES, counts[:num_dedicated] + 1, _CLASSES
    )
    lexicon = Lexicon(
        tokens,
        counts,
        num_dedicated,
        sum_cells(class_counts, (_CLASSES,)) - dedicated_totals + 1,
    )

    def encode(texts: Texts) -> Columns:
        keys, bounds = token_keys(texts)
        return {"symbols": to_binary(lexicon.look_up(keys)[1], bounds)}

    hmm = _initial_model(
        np.append(lexicon.class_totals, counts[:num_dedicated]), num_states
    )
    with scratch_scope():
        encoded = text_struct_column(
            F.col("text"), encode, "symbols binary", _BLOCK_BYTES
        )
        sequences = materialize(docs.select(encoded["symbols"].alias("symbols")))
        for _ in range(iterations):
            hmm = _baum_welch_step(hmm, sequences, segment_length)
    return LanguageModel(vocabulary, total_tokens, vocab_size, lexicon, hmm)


def _initial_model(symbol_counts: np.ndarray, num_states: int) -> Hmm:
    """Initialise sticky states with randomly perturbed corpus frequencies. They quickly specialise by language."""
    emissions = symbol_counts * np.random.default_rng(0).lognormal(
        size=(num_states, len(symbol_counts))
    )
    return Hmm.from_counts(
        np.hstack(
            [
                np.ones((num_states, 1)),
                1 + 100 * num_states * np.eye(num_states),
                emissions,
            ]
        )
    )


def _baum_welch_step(hmm: Hmm, sequences: DataFrame, segment_length: int) -> Hmm:
    """Run one Baum-Welch iteration. Each task emits a single table of expected counts."""
    float32_hmm = Hmm(hmm.table.astype(np.float32))

    def accumulate_expected_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[Columns]:
        counts = np.zeros(hmm.table.shape)
        for batch in batches:
            symbols, bounds = from_binary(batch["symbols"], np.uint16)
            segment_counts = -(-np.diff(bounds) // segment_length)
            starts = np.repeat(
                bounds[:-1], segment_counts
            ) + segment_length * concat_ranges(0, segment_counts)
            lengths = np.diff(starts, append=len(symbols))
            for block in blocks(lengths, _TOKENS_AT_ONCE):
                counts += float32_hmm.expected_counts(
                    symbols, starts[block], lengths[block]
                )
        yield as_cells(counts)

    return Hmm.from_counts(
        sum_cells(
            map_batches(sequences, accumulate_expected_counts, CELL_SCHEMA),
            hmm.table.shape,
        )
    )


@keeps_only_result
def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per row, including duplicates.

    ``score`` is the log10 probability of the whole text, computed in one forward pass regardless of length.
    ``base_score`` is the same under an add-one smoothed unigram baseline. ``n_known`` counts tokens seen in
    training; out-of-vocabulary tokens map to one unknown token per class. A null or empty text has only the end
    token. Empty input gives an empty result, and extra columns are ignored.
    """
    lexicon, hmm = model.lexicon, model.hmm

    def score_block(texts: Texts) -> Columns:
        keys, bounds = token_keys(texts)
        ranks, symbols = lexicon.look_up(keys)
        log_counts = np.log10(np.append(lexicon.counts, 0) + 1)[ranks]
        log_totals = np.log10(lexicon.class_totals).take(symbols, mode="clip")
        within_class_log_probs = list_sums(
            (log_counts - log_totals) * (symbols < _CLASSES), bounds
        )
        return {
            "n_tokens": np.diff(bounds),
            "log_counts": list_sums(log_counts, bounds),
            "log_chance": hmm.log_likelihoods(symbols, bounds[:-1], np.diff(bounds))
            + within_class_log_probs,
            "others": to_lists(
                keys[ranks < 0], lengths_to_offsets(list_sums(ranks < 0, bounds))
            ),
        }

    schema = "n_tokens long, log_counts double, log_chance double, others array<long>"
    partial_scores = materialize(
        docs.select(
            "doc_id",
            text_struct_column(F.col("text"), score_block, schema, _BLOCK_BYTES).alias(
                "scored"
            ),
        )
        .select("doc_id", "scored.*", F.monotonically_increasing_id().alias("row"))
        .withColumn("n_frequent", F.col("n_tokens") - F.size("others"))
    )
    # Rare tokens were scored as unknown above. Each one found in the vocabulary adds log10(count + 1) to both scores.
    rare_tokens = partial_scores.select("row", F.explode("others").alias("token"))
    corrections = (
        join_materialised_lookup(
            rare_tokens, model.vocabulary.hint("shuffle_hash"), "token"
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("gain"),
        )
    )
    gain = F.zeroifnull("gain")
    log_normalizer = math.log10(model.total + model.distinct + 1)
    return partial_scores.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + gain - F.col("n_tokens") * log_normalizer).alias(
            "base_score"
        ),
        (F.col("log_chance") + gain).alias("score"),
    )
