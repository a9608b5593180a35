"""Parse, validate and deduplicate raw sales rows for ingestion into bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import SALE_COLUMNS, SALE_TYPES
from tallyhouse.functions.conversion import try_cast_text
from tallyhouse.functions.logic import any_null, first_label, joined_labels
from tallyhouse.functions.money import sale_revenue
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.silver import passes_quality

NULL_FIELD = "null_field"
BAD_VALUE = "bad_value"
REPEATED_KEY = "repeated_key"
WRONG_SIZE = "wrong_size"
REJECTED = "rejected"
LOADED = "loaded"

# Stored with each delivered sale in bronze to trace its source and distinguish a resend from the original.
LINEAGE_COLUMNS = ("row_id", "delivery_id")


def parse_sales(raw: DataFrame) -> DataFrame:
    """Cast the six sale columns to their schema types, preserving the raw strings in the ``delivered`` struct.

    Values that fail to cast become null. For invalid rows, ``fault`` is ``null_field`` if any raw value is
    null and ``bad_value`` otherwise, and ``bad_column`` is the first column with that error.
    """
    first_null_column = first_label(
        {name: F.col(name).isNull() for name in SALE_COLUMNS}
    )
    error_code = first_label(
        {
            NULL_FIELD: F.col("_missing").isNotNull(),
            BAD_VALUE: first_null_column.isNotNull(),
        }
    )
    return (
        raw.withColumns(
            {"delivered": F.struct(*SALE_COLUMNS), "_missing": first_null_column}
        )
        .withColumns(
            {
                name: try_cast_text(F.col(name), data_type)
                for name, data_type in SALE_TYPES.items()
            }
        )
        .withColumns(
            {
                "fault": error_code,
                "bad_column": F.coalesce("_missing", first_null_column),
            }
        )
        .drop("_missing")
    )


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep the latest delivered row for each sale, counting the dropped duplicates in ``replaced_rows``.

    Duplicates are rare, so they are identified first to avoid sorting all rows. ``row_id`` must be unique.
    """
    joined = lookup_join(
        sales.select(*SALE_COLUMNS, *LINEAGE_COLUMNS),
        _find_duplicate_sales(sales),
        "sale_id",
        "left",
    )
    latest = joined.filter(F.col("row_id") == F.coalesce("last_row_id", "row_id"))
    return latest.select(
        *SALE_COLUMNS,
        *LINEAGE_COLUMNS,
        F.zeroifnull("replaced_rows").alias("replaced_rows")
    )


def _find_duplicate_sales(sales: DataFrame) -> DataFrame:
    agg_exprs = F.max("row_id").alias("last_row_id"), (F.count("*") - 1).alias(
        "replaced_rows"
    )
    return sales.groupBy("sale_id").agg(*agg_exprs).filter(F.col("replaced_rows") > 0)


def refused_deliveries(raw: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Return the deliveries that fail validation, with error counts and ``reasons``.

    A delivery fails if it contains a null, a value that cannot be cast or a duplicate sale id. If a
    manifest is given, it also fails when its row count differs from ``expected_rows``.
    """
    sale_counts = (
        parse_sales(raw)
        .groupBy("delivery_id", "sale_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("fault") == NULL_FIELD).alias("null_rows"),
            F.count_if(F.col("fault") == BAD_VALUE).alias("bad_rows"),
        )
    )
    deliveries = sale_counts.groupBy("delivery_id").agg(
        F.sum("copies").alias("row_count"),
        F.sum("null_rows").alias("null_rows"),
        F.sum("bad_rows").alias("bad_rows"),
        F.count_if(F.col("sale_id").isNotNull() & (F.col("copies") > 1)).alias(
            "repeated_keys"
        ),
    )
    error_conditions = {
        NULL_FIELD: F.col("null_rows") > 0,
        BAD_VALUE: F.col("bad_rows") > 0,
        REPEATED_KEY: F.col("repeated_keys") > 0,
    }
    if manifest is not None:
        deliveries = deliveries.join(
            manifest.select("delivery_id", "expected_rows"), "delivery_id", "left"
        )
        error_conditions[WRONG_SIZE] = F.col("row_count") != F.col("expected_rows")
    return deliveries.withColumn(
        "reasons", joined_labels(error_conditions, "; ")
    ).filter(F.col("reasons") != "")


def classify_rows(raw: DataFrame) -> DataFrame:
    """Parse every row with :func:`parse_sales`, adding its ``outcome`` and, if loaded, its ``revenue``.

    In order of precedence, the outcome is the row's parse error, ``repeated_key`` if a later successfully parsed
    row has the same sale id, ``rejected`` if it fails silver's data quality rules, or ``loaded``.
    """
    parsed = parse_sales(raw)
    duplicates = _find_duplicate_sales(parsed.filter(~any_null(SALE_COLUMNS))).drop(
        "replaced_rows"
    )
    is_superseded = F.col("row_id") < F.col("last_row_id")
    outcome = first_label(
        {REPEATED_KEY: is_superseded, LOADED: passes_quality()}, otherwise=REJECTED
    )
    return (
        lookup_join(parsed, duplicates, "sale_id", "left")
        .withColumn("outcome", F.coalesce("fault", outcome))
        .withColumn("revenue", F.when(F.col("outcome") == LOADED, sale_revenue()))
        .drop("fault", "last_row_id")
    )
