"""CLI command handlers.

Each handler takes a Warehouse or SparkSession, followed by its options as plain values. It prints its result as JSON
and returns ``False`` if it failed or found a violation. The first line of its docstring is used as the help text.
"""

import json
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.contracts.drafting import draft_contract
from tallyhouse.contracts.model import (
    FAIL_LOAD,
    ContractError,
    format_contract,
    parse_contract,
)
from tallyhouse.contracts.sales import LAYERS, SALE_COLUMNS, TERMS
from tallyhouse.contracts.validation import enforce_layer, validate_layer
from tallyhouse.operators.changes import apply_changes
from tallyhouse.plans import (
    audits,
    catalog,
    consolidation,
    corrections,
    exports,
    incremental,
    ingest,
    layers,
    refresh,
    retention,
)
from tallyhouse.plans.status import layer_status, run_ranking
from tallyhouse.queries.index import all_queries
from tallyhouse.sources.csv_files import read_lines
from tallyhouse.sources.inputs import (
    input_path,
    read_with_schema,
    read_input,
    stream_with_schema,
)
from tallyhouse.sources.star_schema import STAR_TABLES
from tallyhouse.sources.synthetic import generate_sales
from tallyhouse.storage import files
from tallyhouse.storage.updates import compact_partitions
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import layers as layer_streams
from tallyhouse.streaming import monitors

LISTINGS = {
    "latest-days": exports.serve_latest_days,
    "leaderboard": exports.serve_leaderboard,
    "bronze-sample": exports.serve_bronze_sample,
}
AUDITS = {
    "gold": audits.gold_audit,
    "revenue": audits.revenue_audit,
    "row-counts": audits.row_count_audit,
    "freshness": audits.freshness_audit,
}
# Maps each streaming job to its start function and input schema name.
STREAMS = {
    "warehouse": (layer_streams.update_warehouse, "sale_feed"),
    "bronze": (layer_streams.load_bronze, "raw_sales"),
    "silver": (layer_streams.load_silver, "sale_feed"),
    "changes": (layer_streams.merge_changes, "sale_changes"),
    "daily-summary": (layer_streams.update_daily_summary, "sale_feed"),
    "top-products": (layer_streams.update_top_products, "sale_feed"),
    "region-revenue": (monitors.track_region_revenue, "sale_feed"),
    "quality": (monitors.monitor_quality, "sale_feed"),
    "gaps": (monitors.detect_gaps, "sale_feed"),
    "price-alerts": (monitors.alert_on_prices, "sale_feed"),
}


def init(warehouse: Warehouse) -> None:
    """Create the missing layers as empty tables."""
    _print_report(layers.ensure_layers(warehouse))


def full_refresh(warehouse: Warehouse, source: str, resume: bool) -> bool:
    """Rebuild all layers from a typed Parquet extract."""
    return _print_refresh(
        (refresh.resume_refresh if resume else refresh.refresh_from)(warehouse, source)
    )


def demo(warehouse: Warehouse, rows: int, seed: int) -> bool:
    """Rebuild all layers from seeded synthetic sales covering the last 90 days."""
    return _print_refresh(
        refresh.refresh(warehouse, generate_sales(warehouse.spark, rows, seed))
    )


def rebuild(warehouse: Warehouse, layer: str) -> None:
    """Rebuild one layer from its stored upstream layer."""
    _print(
        {"layer": layer, **layers.rebuild_layer(warehouse, layer).snapshot().written}
    )


def load_deliveries(warehouse: Warehouse, source: str, manifest: str | None) -> None:
    """Rebuild all layers from the raw text deliveries that pass delivery-level validation."""
    spark = warehouse.spark
    manifest_df = read_with_schema(spark, manifest, "deliveries") if manifest else None
    ingest.refresh_from_deliveries(
        warehouse, read_with_schema(spark, source, "raw_sales"), manifest_df
    )
    _print_row_counts(
        warehouse,
        *LAYERS,
        ingest.REFUSED_DELIVERIES,
        ingest.REPLACED_SALES,
        layers.REJECTED_SALES,
    )


def load_rows(warehouse: Warehouse, source: str) -> None:
    """Rebuild bronze and silver from the valid rows of raw text deliveries, quarantining the rest."""
    outcomes = ingest.load_usable_rows(
        warehouse, read_with_schema(warehouse.spark, source, "raw_sales")
    )
    _print_report(outcomes.groupBy("outcome").count().orderBy("outcome"))


def load_csv(warehouse: Warehouse, source: str) -> bool:
    """Rebuild all layers from the parseable lines of CSV files with headers."""
    sales = ingest.load_csv(warehouse, read_lines(warehouse.spark, source))
    _print_row_counts(
        warehouse, ingest.CSV_SALES, ingest.QUARANTINED_LINES, ingest.REFUSED_FILES
    )
    return _print_refresh(refresh.refresh(warehouse, sales))


def load_orders(warehouse: Warehouse, source: str) -> None:
    """Rebuild bronze from a directory containing the five tables of an order star schema."""
    star_tables = {
        name: warehouse.spark.read.parquet(input_path(source, name))
        for name in STAR_TABLES
    }
    _print_report(ingest.extract_orders(warehouse, star_tables))


def consolidate(warehouse: Warehouse, source: str) -> None:
    """Rebuild all layers from a directory containing the extract, deliveries, reseller sales and sales feed."""
    inputs = (
        read_input(warehouse.spark, source, name) for name in consolidation.SOURCES
    )
    consolidation.consolidate_sources(warehouse, *inputs)
    _print_row_counts(warehouse, *LAYERS, consolidation.DROPPED_ROWS)


def archive(warehouse: Warehouse, as_of: date, days: int) -> None:
    """Archive sales older than the retention window and update all layers to match."""
    retention.archive_expired_sales(warehouse, as_of, days)
    _print_report(layer_status(warehouse))


def correct(warehouse: Warehouse, changes: str) -> None:
    """Apply corrections and cancellations incrementally to all four layers."""
    incremental.incremental_refresh(
        warehouse, read_with_schema(warehouse.spark, changes, "sale_changes")
    )
    for layer in LAYERS:
        _print_version(warehouse, layer)


def catch_up(warehouse: Warehouse, layer: str) -> None:
    """Sync a gold table with silver, incrementally if it is only missing silver's latest changes."""
    incremental.sync_gold(warehouse, layer)
    _print_version(warehouse, layer)


def merge(warehouse: Warehouse, layer: str, changes: str) -> None:
    """Merge corrections and cancellations into bronze or silver."""
    corrections.merge_changes(
        warehouse, read_with_schema(warehouse.spark, changes, "sale_changes"), layer
    )
    _print_version(warehouse, layer)


def fold(warehouse: Warehouse, layer: str) -> None:
    """Compact streamed revisions and appends in bronze or silver into a few files per partition."""
    corrections.fold_revisions(warehouse.layer(layer))
    compact_partitions(warehouse.layer(layer))
    _print_version(warehouse, layer)


def update_gold(warehouse: Warehouse, layer: str, source: str, changes: str) -> None:
    """Update a gold table from changes; the source is the extract of the last full load."""
    spark = warehouse.spark
    sales = read_with_schema(spark, source, "source_sales")
    changes_df = read_with_schema(spark, changes, "sale_changes")
    incremental.update_gold(warehouse, layer, sales, changes_df)
    _print_version(warehouse, layer)


def backfill(
    warehouse: Warehouse, first: date, last: date, changes: str | None
) -> None:
    """Backfill a date range in silver from stored bronze, with any changes applied on top."""
    sales = warehouse.bronze.require().read()
    if changes:
        sales = apply_changes(
            sales, read_with_schema(warehouse.spark, changes, "sale_changes")
        )
    silver = corrections.backfill_silver(warehouse, sales, first, last)
    _print({"rows_backfilled": silver.filter("backfilled").count()})


def serve(warehouse: Warehouse, listing: str) -> None:
    """Export one of the standard listings as JSON Lines."""
    _print(asdict(LISTINGS[listing](warehouse)))


def export(warehouse: Warehouse, layer: str) -> None:
    """Export an entire layer as JSON Lines."""
    _print(asdict(exports.export_layer(warehouse, layer)))


def ranking(warehouse: Warehouse, run_id: int) -> None:
    """Export the product ranking published by an earlier run as JSON Lines."""
    _print(
        asdict(
            exports.export_records(
                warehouse, f"ranking_{run_id}", run_ranking(warehouse, run_id)
            )
        )
    )


def publish_catalog(warehouse: Warehouse) -> None:
    """Publish and print the data catalog of contract terms and column profiles."""
    _print_report(catalog.publish_catalog(warehouse))


def status(warehouse: Warehouse) -> None:
    """Show the size and revenue of each layer."""
    _print_report(layer_status(warehouse))


def unused(warehouse: Warehouse) -> None:
    """List directories left by superseded or abandoned writes, which are safe to delete between runs."""
    for path in warehouse.unused_paths():
        _print({"path": path})


def audit(warehouse: Warehouse, check: str) -> bool:
    """Audit the stored layers and fail if any check fails."""
    return all(result["passed"] for result in _print_report(AUDITS[check](warehouse)))


def check_sizes(warehouse: Warehouse, sales: int, min_days: int, products: int) -> bool:
    """Check that every layer has the expected row count."""
    return all(
        result["passed"]
        for result in _print_report(
            audits.audit_layer_sizes(warehouse, sales, min_days, products)
        )
    )


def stream(warehouse: Warehouse, job: str, source: str, interval: str | None) -> None:
    """Stream Parquet files from a landing directory, either until caught up or on a trigger interval."""
    start_stream, schema_name = STREAMS[job]
    start_stream(
        warehouse, stream_with_schema(warehouse.spark, source, schema_name), interval
    ).awaitTermination()


def validate(
    spark: SparkSession,
    source: str,
    layer: str,
    contract: str | None,
    output: str | None,
) -> bool:
    """Validate a Parquet table against a contract and fail if a load-blocking check is violated."""
    layer_contracts = (
        parse_contract(files.read_text(spark, contract)) if contract else LAYERS
    )
    if layer not in layer_contracts:
        raise ContractError(
            f"the contract has no layer {layer!r}, only {', '.join(layer_contracts)}"
        )
    df = spark.read.parquet(source)
    results = _print_report(validate_layer(df, layer_contracts[layer]))
    can_load = all(
        result["passed"] for result in results if result["action"] == FAIL_LOAD
    )
    if output:
        accepted, quarantined = enforce_layer(df, layer_contracts[layer])
        quarantined.write.parquet(f"{output}/held_back")
        if can_load:
            accepted.write.parquet(f"{output}/accepted")
    return can_load


def show_contract(
    spark: SparkSession, draft_from: str | None, columns: list[str] | None
) -> None:
    """Print the sales contract, or a draft contract inferred from a Parquet table."""
    if draft_from:
        print(
            format_contract(
                draft_contract(spark.read.parquet(draft_from), columns or SALE_COLUMNS)
            )
        )
    else:
        print(format_contract(*LAYERS.values(), terms=TERMS))


def query(spark: SparkSession, name: str, source: str, output: str | None) -> None:
    """Run a named query on a data directory, and write its result as Parquet or show the first rows."""
    result = all_queries()[name](spark, source)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _print(record: dict) -> None:
    print(json.dumps(record, default=str, ensure_ascii=False))


def _print_report(report: DataFrame) -> list[dict]:
    """Collect, print and return the rows of a small report (at most one row per check, layer or date)."""
    records = [row.asDict() for row in report.collect()]
    for record in records:
        _print(record)
    return records


def _print_refresh(report: refresh.RefreshReport) -> bool:
    _print({"success": report.success, **asdict(report)})
    return report.success


def _print_row_counts(warehouse: Warehouse, *overwritten_tables: str) -> None:
    _print(
        {
            name: warehouse.table(name).snapshot().written["row_count"]
            for name in overwritten_tables
        }
    )


def _print_version(warehouse: Warehouse, layer: str) -> None:
    _print({"layer": layer, "version": warehouse.layer(layer).snapshot().version})
