"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory that contains
``labels`` and ``benchmark``. Every stage except the last preserves the input schema. Empty input produces
empty output. See the operators' docstrings for how nulls and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    default_tokenizer_file,
    training_labels,
)
from tallyhouse.llm.ranking import drop_low_quality, fit_ranker, preferences_from_labels
from tallyhouse.llm.spans import rebuild_documents
from tallyhouse.llm.steps import run_stages
from tallyhouse.llm.suffixes import remove_duplicate_substrings
from tallyhouse.llm.tokens import token_pieces
from tallyhouse.session import start_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker. Nothing is dropped unless some ``docs`` are labelled as bad."""
    labels = training_labels(spark, sf_dir, "quality")
    return drop_low_quality(
        docs, fit_ranker(docs, preferences_from_labels(docs, labels)), reject=labels
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity on 5-word shingles, keeping the smallest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document. Drop documents that lose all their words."""
    return rebuild_documents(remove_duplicate_substrings(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or re-parameterised. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and sequence position. Empty text yields one token."""
    return pack_pieces(
        token_pieces(docs, default_tokenizer_file(), END_OF_DOCUMENT, SEQUENCE_LENGTH),
        SEQUENCE_LENGTH,
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written as Parquet and read by the next."""
    return run_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


def main() -> None:
    """Run the pipeline on a data directory and write one row per training sequence to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(start_session(), args.source)).write.parquet(args.output)


if __name__ == "__main__":
    main()
