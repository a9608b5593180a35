"""Corpus helpers for reading tables, keying documents, assigning folds and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.inputs import input_path
from tallyhouse.storage.scratch import materialize_with_metrics

# Composite key that identifies a document even if its id is null or reused. Rows with the same key are duplicates.
KEY_COLUMNS = ["id", "variant"]
# Sentinel ``id`` for rows with a null ``doc_id``, so they sort last.
MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS``, a non-null ``text``, and the input row nested in ``document`` to avoid name clashes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID)).alias("id"),
        F.xxhash64(text).alias("variant"),
        text.alias("text"),
        F.struct("*").alias("document"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, size: int, *hash_cols: str) -> DataFrame:
    """Return up to ``size`` rows with the lowest hash of ``hash_cols``.

    A prefilter on the hash limits the sort to a small multiple of ``size`` rows.
    """
    materialized_df, metrics = materialize_with_metrics(df, total=F.count("*"))
    row_hash = F.xxhash64(*hash_cols)
    is_candidate = row_hash / 2.0**64 + 0.5 <= (2 * size + 1000) / max(
        metrics["total"], 1
    )
    return (
        materialized_df.filter(is_candidate).orderBy(row_hash, *hash_cols).limit(size)
    )


def label_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return ``(doc_id, label)`` for up to ``max_examples`` documents, sampled by a hash of the id.

    Labels other than 0 and 1 are dropped, as are documents labelled both 0 and 1.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    return bounded_sample(
        valid_labels.select("doc_id", "label"), max_examples, "doc_id"
    )
