"""Batch and streaming readers for the warehouse's Parquet inputs, using their declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.contracts.model import ContractError
from tallyhouse.contracts.sales import SALE_TYPES
from tallyhouse.functions.temporal import TIMESTAMP_TYPE
from tallyhouse.storage import files
from tallyhouse.storage.table import to_ddl_schema

INPUTS = {
    # The source system's typed extract.
    "source_sales": SALE_TYPES,
    # Raw sales delivered by outlets, as strings. Later rows have higher IDs.
    "raw_sales": {"row_id": "bigint", "delivery_id": "bigint"}
    | dict.fromkeys(SALE_TYPES, "string"),
    # Delivery manifest for the raw sales.
    "deliveries": {
        "delivery_id": "bigint",
        "producer": "string",
        "received_at": TIMESTAMP_TYPE,
        "expected_rows": "bigint",
    },
    # CSV files with headers, one row per line.
    "csv_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    # Unvalidated silver rows submitted by resellers.
    "reseller_sales": SALE_TYPES
    | {"unit_price": "decimal(12,4)", "revenue": "decimal(18,4)", "reseller": "string"},
    # Corrections, late sales and cancellations.
    "sale_changes": {
        "change_id": "bigint",
        "changed_at": TIMESTAMP_TYPE,
        "is_delete": "boolean",
    }
    | SALE_TYPES,
    # Live sales feed with at-least-once delivery.
    "sale_feed": {
        "sale_id": "bigint",
        "sold_at": TIMESTAMP_TYPE,
        "sent_at": TIMESTAMP_TYPE,
    }
    | {
        name: data_type for name, data_type in SALE_TYPES.items() if name != "sale_date"
    },
    "product_renames": {
        "old_name": "string",
        "new_name": "string",
        "renamed_at": TIMESTAMP_TYPE,
    },
    # Scheduler log of layer builds.
    "run_log": {
        "run_id": "bigint",
        "layer": "string",
        "status": "string",
        "started_at": TIMESTAMP_TYPE,
        "finished_at": TIMESTAMP_TYPE,
    },
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input in ``data_dir``, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def _require_columns(spark: SparkSession, path: str, name: str) -> None:
    """Raise if a column is missing, since reading with the declared schema would silently fill it with nulls."""
    try:
        actual_columns = {column.lower() for column in spark.read.parquet(path).columns}
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return  # The directory has no files yet.
    if missing_columns := [
        column for column in INPUTS[name] if column not in actual_columns
    ]:
        raise ContractError(
            f"{path} lacks the {name} column(s) {', '.join(missing_columns)}"
        )


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the named input's schema. All declared columns must be present."""
    _require_columns(spark, path, name)
    return spark.read.schema(to_ddl_schema(INPUTS[name])).parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input from ``data_dir``."""
    return read_with_schema(spark, input_path(data_dir, name), name)


def stream_with_schema(
    spark: SparkSession, path: str, name: str, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, limiting each micro-batch to about ``batch_bytes``."""
    _require_columns(spark, path, name)
    if files.is_file(spark, path):
        # The streaming file source requires a directory unless the path is a glob pattern.
        parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(to_ddl_schema(INPUTS[name]))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input from ``data_dir`` as a stream."""
    return stream_with_schema(spark, input_path(data_dir, name), name)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under ``path`` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_count, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{file_count}:{digest}"
