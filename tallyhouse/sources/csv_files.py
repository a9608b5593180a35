"""Read and parse sales CSV files with headers, as rows of ``file_id``, ``line_no`` and ``line_text``.

Spark's CSV reader applies one column order to all files. This module maps columns using each file's own
header, and keeps lines distributed across tasks regardless of file size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import SALE_COLUMNS
from tallyhouse.functions.csv_text import header_names, split_fields, unquote
from tallyhouse.functions.logic import first_label, joined_labels
from tallyhouse.operators.intake import parse_sales
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.storage.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as numbered lines, using each file's path as its ``file_id``."""
    lines_df = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    # A task reads a block in order and assigns consecutive IDs, so line numbers only need a per-block offset.
    blocks_df = lines_df.groupBy("file_id", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_id").orderBy("block"))
    offsets_df = blocks_df.select(
        "file_id", "block", (last_line_no - F.col("last_serial")).alias("shift")
    )
    return lookup_join(lines_df, offsets_df, ["file_id", "block"]).select(
        "file_id", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def validate_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header``, any differences from the sale columns, and a ``passed`` flag.

    A file passes if its header contains each sale column exactly once, in any order. Extra columns are allowed.
    """
    line_counts_df = lines_df.groupBy("file_id").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines")
    )
    header_lines_df = lines_df.filter(F.col("line_no") == 1).select(
        "file_id", "line_text"
    )

    def count_matches(name: str) -> Column:
        return F.size("header") - F.size(F.array_remove("header", name))

    return (
        line_counts_df.join(header_lines_df, "file_id", "left")
        .withColumn("header", header_names(F.col("line_text")))
        .select(
            "file_id",
            "header",
            joined_labels(
                {name: count_matches(name) == 0 for name in SALE_COLUMNS}, ","
            ).alias("missing_columns"),
            joined_labels(
                {name: count_matches(name) > 1 for name in SALE_COLUMNS}, ","
            ).alias("repeated_columns"),
            F.size(F.filter("header", lambda name: ~name.isin(*SALE_COLUMNS))).alias(
                "extra_fields"
            ),
            (F.col("header") == F.lit(list(SALE_COLUMNS))).alias("standard_layout"),
            "data_lines",
        )
        .withColumn(
            "passed",
            (F.col("missing_columns") == "") & (F.col("repeated_columns") == ""),
        )
    )


def parse_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse the data lines of files with valid headers into typed sales, recording any error in ``fault``.

    Pass a ``headers_df`` read from storage, so Spark has accurate size statistics to broadcast or split the join.
    """
    positions = F.struct(
        *(
            F.array_position("header", name).cast("int").alias(name)
            for name in SALE_COLUMNS
        )
    )
    valid_files_df = headers_df.filter("passed").select(
        "file_id", F.size("header").alias("width"), positions.alias("positions")
    )
    raw_columns = (
        F.nullif(
            unquote(F.try_element_at("fields", F.col("positions")[name])), F.lit("")
        ).alias(name)
        for name in SALE_COLUMNS
    )
    malformed_reason = first_label(
        {
            "unreadable_line": F.col("line_text").isNull(),
            "blank_line": F.trim("line_text") == "",
            "bad_quoting": F.col("fields").isNull(),
            "wrong_field_count": F.size("fields") != F.col("width"),
        }
    )
    fields_df = (
        lines_df.filter(F.col("line_no") > 1)
        .join(valid_files_df, "file_id")
        .withColumn("fields", split_fields(F.col("line_text")))
        .select(*lines_df.columns, *raw_columns, malformed_reason.alias("malformed"))
    )
    return parse_sales(fields_df).select(
        *lines_df.columns,
        *SALE_COLUMNS,
        F.coalesce("malformed", "fault").alias("fault"),
        F.when(F.col("malformed").isNull(), F.col("bad_column")).alias("bad_column"),
    )
