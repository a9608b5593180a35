"""Ingest raw inputs that need parsing, validation or flattening into the warehouse.

Each job overwrites its tables, so reruns on the same input are idempotent.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import (
    BRONZE,
    DAILY_SUMMARY,
    SALE_COLUMNS,
    SILVER,
    TOP_PRODUCTS,
)
from tallyhouse.operators import intake
from tallyhouse.plans.layers import write_rejected_rows, overwrite_layer, rebuild_layer
from tallyhouse.sources.csv_files import validate_headers, parse_lines
from tallyhouse.sources.star_schema import flatten_orders, with_surrogate_key
from tallyhouse.storage.history import Run
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.warehouse import Warehouse

REFUSED_DELIVERIES = "refused_deliveries"
REPLACED_SALES = "replaced_sales"
QUARANTINED_ROWS = "quarantined_rows"
CSV_SALES = "csv_sales"
QUARANTINED_LINES = "quarantined_lines"
REFUSED_FILES = "refused_files"
EXTRACT_REPORT = "extract_report"


def load_deliveries(
    warehouse: Warehouse,
    raw: DataFrame,
    manifest: DataFrame | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Overwrite bronze with the deliveries that pass validation in full, and return the stored table.

    Sales that appear in several of them are deduplicated to the latest row and listed in ``replaced_sales``.
    Rejected deliveries are written to ``refused_deliveries`` with their rejection reasons.
    """
    rejected_table = warehouse.table(REFUSED_DELIVERIES)
    rejected = rejected_table.read(
        rejected_table.replace(intake.refused_deliveries(raw, manifest))
    )
    accepted = intake.parse_sales(raw.join(rejected, "delivery_id", "left_anti"))
    bronze = overwrite_layer(
        warehouse, BRONZE, intake.deduplicate_sales(accepted), run
    ).read()
    replaced = bronze.filter(F.col("replaced_rows") > 0).select(
        "sale_id", *intake.LINEAGE_COLUMNS, "replaced_rows"
    )
    warehouse.table(REPLACED_SALES).replace(replaced)
    return bronze


def refresh_from_deliveries(
    warehouse: Warehouse, raw: DataFrame, manifest: DataFrame | None
) -> Run:
    """Rebuild all layers from the valid deliveries whose row counts match the manifest."""
    run = Run()
    load_deliveries(warehouse, raw, manifest, run)
    for layer in (SILVER, DAILY_SUMMARY, TOP_PRODUCTS):
        rebuild_layer(warehouse, layer, run)
    write_rejected_rows(warehouse)
    return run


def load_usable_rows(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite bronze and silver using row-level validation, and return each row's outcome.

    Rows that do not reach silver are written to ``quarantined_rows`` with their raw values.
    """
    run, outcome = Run(), F.col("outcome")
    labeled = materialize(intake.classify_rows(raw))
    warehouse.table(QUARANTINED_ROWS).replace(
        labeled.filter(outcome != intake.LOADED).select(
            *intake.LINEAGE_COLUMNS, "delivered.*", "outcome", "bad_column"
        )
    )
    usable = labeled.filter(outcome.isin(intake.LOADED, intake.REJECTED)).select(
        *SALE_COLUMNS, *intake.LINEAGE_COLUMNS
    )
    overwrite_layer(warehouse, BRONZE, usable, run)
    rebuild_layer(warehouse, SILVER, run)
    return labeled.select(*intake.LINEAGE_COLUMNS, "outcome", "bad_column", "revenue")


@scratch_scope()
def load_csv(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite ``csv_sales`` with the lines that parse into the bronze schema, and return the stored table.

    Files with an invalid header go to ``refused_files``, and malformed lines from the other files go to
    ``quarantined_lines``. Duplicate ids are not removed, so load the result into bronze through a refresh.
    """
    header_checks = materialize(validate_headers(lines))
    warehouse.table(REFUSED_FILES).replace(
        header_checks.filter(~F.col("passed")).drop("passed", "standard_layout")
    )
    parsed = parse_lines(lines, header_checks)
    is_valid = F.col("fault").isNull()
    parsed = materialize(
        parsed.withColumn("line_text", F.when(~is_valid, F.col("line_text")))
    )
    warehouse.table(QUARANTINED_LINES).replace(
        parsed.filter(~is_valid).drop(*SALE_COLUMNS)
    )
    table = warehouse.table(CSV_SALES)
    return table.read(
        table.replace(
            parsed.filter(is_valid).select("file_id", "line_no", *SALE_COLUMNS)
        )
    )


def extract_orders(
    warehouse: Warehouse, source_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite bronze with the order lines of a star schema, given its five tables keyed by name.

    Returns the single-row ``extract_report``, which includes the number of dropped lines.
    """
    overwrite_layer(
        warehouse, BRONZE, with_surrogate_key(flatten_orders(**source_tables))
    )
    loaded = F.lit(warehouse.bronze.snapshot().written["row_count"]).cast("bigint")
    counts = source_tables["lineitem"].agg(
        F.count("*").alias("order_lines"),
        loaded.alias("rows_loaded"),
        (F.count("*") - loaded).alias("rows_left_out"),
    )
    report = warehouse.table(EXTRACT_REPORT)
    return report.read(report.replace(counts))
