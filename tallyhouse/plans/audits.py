"""Data quality checks on stored warehouse tables. Each result includes a ``passed`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import (
    BRONZE,
    DAILY_SUMMARY,
    LAYERS,
    SILVER,
    TOP_PRODUCTS,
)
from tallyhouse.functions.logic import explode_records
from tallyhouse.functions.temporal import utc_now
from tallyhouse.operators.keyed import count_duplicate_ids
from tallyhouse.operators.silver import rejected_rows
from tallyhouse.plans.layers import BUILT_FROM, REJECTED_SALES
from tallyhouse.plans.status import layer_status
from tallyhouse.quality.gold import audit_gold
from tallyhouse.quality.reconciliation import reconcile_revenue, reconcile_row_counts
from tallyhouse.quality.runs import freshness
from tallyhouse.storage.warehouse import Warehouse


def gold_audit(warehouse: Warehouse) -> DataFrame:
    """Run contract and sanity checks on both gold tables."""
    return audit_gold(
        warehouse.layer(DAILY_SUMMARY).read(), warehouse.layer(TOP_PRODUCTS).read()
    )


def revenue_audit(warehouse: Warehouse) -> DataFrame:
    """Reconcile revenue in both gold tables with silver. The check fails if only silver has been updated."""
    summary_df = warehouse.layer(DAILY_SUMMARY).read()
    ranking_df = warehouse.layer(TOP_PRODUCTS).read()
    return reconcile_revenue(warehouse.silver.read(), summary_df, ranking_df)


def row_count_audit(warehouse: Warehouse) -> DataFrame:
    """Check that each date's bronze sales are all either in silver or rejected.

    The stored rejected rows are used if they were built from the current bronze version; otherwise they are recomputed.
    """
    snapshot = warehouse.bronze.snapshot()
    rejected_table = warehouse.table(REJECTED_SALES)
    bronze_df = warehouse.bronze.read(snapshot)
    is_current = rejected_table.snapshot().notes.get(BUILT_FROM) == snapshot.version
    return reconcile_row_counts(
        bronze_df,
        warehouse.silver.read(),
        rejected_table.read() if is_current else rejected_rows(bronze_df),
    )


def freshness_audit(warehouse: Warehouse) -> DataFrame:
    """Check each layer against its freshness SLA using the run history."""
    return freshness(warehouse.history.read(), utc_now())


def audit_layer_sizes(
    warehouse: Warehouse, sales: int, min_days: int, products: int
) -> DataFrame:
    """Check that each layer has its expected row count. A layer not yet built counts as empty.

    Bronze must have exactly ``sales`` rows and silver must match bronze. The daily summary needs at least
    ``min_days`` rows, and the ranking exactly ``products``.
    """
    actual_counts = {
        layer: F.sum(F.when(F.col("layer") == layer, F.col("row_count")))
        for layer in LAYERS
    }
    expected_counts = {
        BRONZE: sales,
        SILVER: actual_counts[BRONZE],
        DAILY_SUMMARY: min_days,
        TOP_PRODUCTS: products,
    }
    checks = (
        {
            "layer": layer,
            "comparison": "at_least" if layer == DAILY_SUMMARY else "equal",
            "expected_rows": F.lit(expected).cast("bigint"),
            "actual_rows": actual_counts[layer],
            "difference": actual_counts[layer] - expected,
            "passed": (
                actual_counts[layer] >= expected
                if layer == DAILY_SUMMARY
                else actual_counts[layer] == expected
            ),
        }
        for layer, expected in expected_counts.items()
    )
    return layer_status(warehouse).agg(explode_records(checks))


def require_consistency(warehouse: Warehouse) -> None:
    """Raise if bronze or silver has duplicate sale ids, or if either gold table's revenue differs from silver's."""
    for layer in (BRONZE, SILVER):
        if duplicate_count := count_duplicate_ids(
            warehouse.layer(layer).read(), "sale_id"
        ):
            raise ValueError(f"{duplicate_count} sale id(s) are repeated in {layer}")
    revenue_by_layer = dict(
        layer_status(warehouse)
        .filter(F.col("layer") != BRONZE)
        .select("layer", "revenue")
        .collect()
    )
    if len(set(revenue_by_layer.values())) > 1:
        raise ValueError(f"the layers disagree on the revenue: {revenue_by_layer}")
