"""Build individual warehouse layers."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import asdict
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import (
    BRONZE,
    DAILY_SUMMARY,
    LAYERS,
    SALE_COLUMNS,
    SILVER,
    TOP_PRODUCTS,
)
from tallyhouse.functions.logic import any_null
from tallyhouse.operators.gold import daily_summary, top_products
from tallyhouse.operators.keyed import count_duplicate_ids
from tallyhouse.operators.listings import recent_sample
from tallyhouse.operators.profiles import (
    bronze_measures,
    silver_profile,
    subtotals_by_date,
)
from tallyhouse.operators.silver import rejected_rows, to_silver
from tallyhouse.storage.history import Run
from tallyhouse.storage.layer import JOURNAL, has_revisions
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.table import Snapshot, Table
from tallyhouse.storage.warehouse import Warehouse

REJECTED_SALES = "rejected_sales"
# Metadata key for the source fingerprint or upstream version that a table was built from.
BUILT_FROM = "built_from"
# Metadata key for the delta (sales and reversals) between the previous version and this one.
MOVEMENTS = "movements"

_DERIVATIONS = {
    SILVER: to_silver,
    DAILY_SUMMARY: daily_summary,
    TOP_PRODUCTS: top_products,
}
_ORDERS = {DAILY_SUMMARY: ("sale_date",), TOP_PRODUCTS: ("rank", "product")}


class LoadRefused(ValueError):
    """Raised when a load violates bronze's constraints. No data is published."""

    def __init__(self, bad_rows: int, repeated_keys: int):
        super().__init__(
            f"{bad_rows} row(s) have a missing or unreadable value and {repeated_keys} sale id(s) are repeated"
        )
        self.bad_rows = bad_rows
        self.repeated_keys = repeated_keys


class SharedSubtotals:
    """Cached daily subtotals of one silver version, so its metrics and the daily summary share a single scan."""

    def __init__(self):
        self._days: DataFrame | None = None

    def of(self, silver: DataFrame) -> DataFrame:
        """Return the subtotals, cached on first use. The date count bounds their size, so one partition is enough."""
        if self._days is None:
            self._days = subtotals_by_date(silver).persist()
        return self._days.coalesce(1)

    def close(self) -> None:
        """Release the cache."""
        if self._days is not None:
            self._days.unpersist()


def sort_for_storage(layer: str, df: DataFrame) -> DataFrame:
    """Sort gold rows by date or rank, so that latest-date and top-N queries skip most files."""
    return df.orderBy(*_ORDERS[layer]) if layer in _ORDERS else df


def overwrite_layer(
    warehouse: Warehouse,
    layer: str,
    df: DataFrame,
    run: Run | None = None,
    metadata: Mapping[str, Any] | None = None,
    prepartitioned: bool = False,
    subtotals: SharedSubtotals | None = None,
) -> Table:
    """Overwrite the layer with ``df``, optionally ``prepartitioned`` by period, and log metrics to the run history."""
    run, table = run or Run(), warehouse.layer(layer)
    with warehouse.history.recording(run, layer) as record:
        metrics = bronze_measures() if layer == BRONZE else None
        # A run's ranking is retained as long as its history record, so it is stored apart from the table's other data.
        parent = "runs" if layer == TOP_PRODUCTS else "data"
        staged = table.stage(
            sort_for_storage(layer, df),
            measures=metrics,
            parent=parent,
            arranged=prepartitioned,
        )
        record.update(staged.written)
        if layer == SILVER:
            # Reading the amounts back costs far less than summing decimals during the write.
            written = table.read(staged)
            profile = (
                silver_profile(subtotals.of(written), subtotals=True)
                if subtotals
                else silver_profile(written)
            )
            record.update(profile.drop("rows_enriched").collect()[0].asDict())
        elif layer == DAILY_SUMMARY:
            record["recent_sample"] = [
                row.asDict() for row in recent_sample(table.read(staged)).collect()
            ]
        elif layer == TOP_PRODUCTS:
            (record["ranking_folder"],) = staged.folders
        table.publish(staged, {**asdict(run), **(metadata or {})})
    return table


def load_bronze(
    warehouse: Warehouse,
    sales: DataFrame,
    run: Run | None = None,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Overwrite bronze with ``sales``, or raise :class:`LoadRefused` on null values or duplicate sale ids.

    Parquet enforces no constraints, so this uses write-audit-publish: rows are staged, validated, then published.
    """
    run, bronze = run or Run(), warehouse.bronze
    with warehouse.history.recording(run, BRONZE) as record:
        metrics = bronze_measures() | {"bad_rows": F.count_if(any_null(SALE_COLUMNS))}
        staged = bronze.stage(
            sales.select(*SALE_COLUMNS),
            measures=metrics,
            arranged=bronze.lies_by_period(sales),
        )
        duplicate_count = count_duplicate_ids(bronze.read(staged), "sale_id")
        if staged.written["bad_rows"] or duplicate_count:
            bronze.discard_staged()
            raise LoadRefused(staged.written["bad_rows"], duplicate_count)
        record.update(staged.written)
        bronze.publish(staged, {**asdict(run), **(metadata or {})})


def derived_notes(upstream: Snapshot) -> dict[str, Any]:
    """Return the metadata for a layer built from ``upstream``: the upstream version and its applied batches."""
    return {BUILT_FROM: upstream.version, JOURNAL: upstream.notes.get(JOURNAL, [])}


def movements_note(base: Snapshot, *folders: str) -> dict[str, Any]:
    """Return the metadata for a version whose delta from ``base`` is exactly the sales and reversals in ``folders``."""
    return {
        MOVEMENTS: {"versions": [base.version, base.version + 1], "folders": folders}
    }


@scratch_scope()
def rebuild_layer(
    warehouse: Warehouse,
    layer: str,
    run: Run | None = None,
    subtotals: SharedSubtotals | None = None,
) -> Table:
    """Rebuild a single silver or gold table from its stored upstream layer."""
    if LAYERS[layer].upstream is None:
        raise ValueError(f"{layer} has no upstream layer; load it from a source")
    upstream = warehouse.layer(LAYERS[layer].upstream).require()
    table = warehouse.layer(layer)
    snapshot = upstream.snapshot()
    upstream_df = upstream.read(snapshot)
    if subtotals and layer == DAILY_SUMMARY:
        df = daily_summary(subtotals.of(upstream_df), subtotals=True)
    else:
        df = _DERIVATIONS[layer](upstream_df)
    prepartitioned = (
        table.can_mirror(snapshot) and not has_revisions(snapshot)
    ) or table.lies_by_period(df)
    return overwrite_layer(
        warehouse, layer, df, run, derived_notes(snapshot), prepartitioned, subtotals
    )


def rebuild_layers(warehouse: Warehouse, layers: Sequence[str], run: Run) -> None:
    """Rebuild the layers in dependency order. Silver and the daily summary share a scan if both are included."""
    with closing(SharedSubtotals()) as subtotals:
        shared_subtotals = (
            subtotals if SILVER in layers and DAILY_SUMMARY in layers else None
        )
        for layer in LAYERS:
            if layer in layers:
                rebuild_layer(warehouse, layer, run, shared_subtotals)


def write_rejected_rows(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``rejected_sales`` with the bronze rows that fail silver validation, and return the stored table."""
    table = warehouse.table(REJECTED_SALES)
    bronze = warehouse.bronze.snapshot()
    rejected = rejected_rows(warehouse.bronze.read(bronze))
    return table.read(table.replace(rejected, {BUILT_FROM: bronze.version}))


def ensure_layers(warehouse: Warehouse) -> DataFrame:
    """Create missing layers as empty typed tables, and report each layer's state before and after."""

    def ensure_layer(layer: str) -> DataFrame:
        table = warehouse.layer(layer)
        existed, before = table.exists(), table.read()
        if not existed:
            table.replace(before)
        after = table.read()
        combined = before.select(F.lit(False).alias("is_after")).union(
            after.select(F.lit(True))
        )
        return combined.agg(
            F.lit(layer).alias("layer"),
            F.lit(existed).alias("existed"),
            F.count_if(~F.col("is_after")).alias("rows_before"),
            F.count_if("is_after").alias("rows_after"),
            F.lit(",".join(after.columns)).alias("column_names"),
        )

    return reduce(DataFrame.unionByName, map(ensure_layer, LAYERS))
