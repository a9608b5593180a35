"""Queries that run each corpus operator on a full data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import in_fold, read_table
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.language import identify_languages, train_language_profiles
from tallyhouse.llm.language_model import score_texts, train_language_model
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.outliers import judge_by_peers
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.passages import remove_near_duplicate_passages
from tallyhouse.llm.ranking import fit_ranker, preferences_from_labels, score_quality
from tallyhouse.llm.suffixes import remove_duplicate_substrings
from tallyhouse.llm.tokens import token_pieces
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2

# The fold held out from training for each model type, as (number of folds, fold index).
_LANGUAGE_FOLD = (3, 1)
_LANGUAGE_MODEL_FOLD = (7, 2)
_LABEL_FOLD = (4, 2)
_TOXIC_FROM, _GOOD_FROM = 0.3, 0.7


def training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``(doc_id, label)`` from column ``name`` of the ``labels`` table, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*_LABEL_FOLD))
    return labels.select("doc_id", F.col(name).alias("label"))


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = in_fold(*_LABEL_FOLD)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _summarise_removals(
    deduplicated: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    n_bytes = F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long")
    return deduplicated.select(
        "document.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        *extra_columns,
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*_LANGUAGE_FOLD)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the near-duplicate 50-word passages removed from each document, with their earlier source ids."""
    return _summarise_removals(
        remove_near_duplicate_passages(read_table(spark, data_dir, "documents")),
        "source_ids",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the peer-group outlier check."""
    return judge_by_peers(read_table(spark, data_dir, "documents")).drop(
        "n_lines", "n_capitals", "n_stutters"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under hidden Markov and unigram models trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*_LANGUAGE_MODEL_FOLD)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.total).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the 50-byte substrings removed from each document because they occur in an earlier one."""
    return _summarise_removals(
        remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in a training sequence, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks = token_pieces(
        docs,
        tokenizer_file or default_tokenizer_file(),
        END_OF_DOCUMENT,
        SEQUENCE_LENGTH,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _predictions(score_toxicity(docs, model), _TOXIC_FROM)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a ranker trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir, "quality")
    ranker = fit_ranker(docs, preferences_from_labels(docs, labels))
    return _predictions(
        score_quality(docs, ranker, reject=labels, pass_mark=_GOOD_FROM), _GOOD_FROM
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and list the benchmark items in each document, verbatim or with changed numbers, names or units."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.tokens"), F.lit(0))
        .cast("long")
        .alias("matched_tokens"),
        F.array_contains("matches.changed", True).alias("reparameterised"),
        F.col("matches.item_id").alias("item_ids"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (4-word shingles, 80% similarity) and whether it is retained."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, percent=80
    )
