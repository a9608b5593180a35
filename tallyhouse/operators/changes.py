"""Change data capture (CDC) for corrections, late-arriving sales and cancellations.

Each change is either a full-row upsert or a delete. Changes are applied in order of ``changed_at`` and
then ``change_id``, so out-of-order arrival and duplicate changes do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import SALE_COLUMNS, SALE_VALUES
from tallyhouse.functions.logic import any_null, first_label, joined_labels
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.keyed import latest_by
from tallyhouse.operators.silver import to_silver
from tallyhouse.storage.scratch import materialize

CHANGE_ORDER = ("changed_at", "change_id")


def _is_incomplete() -> Column:
    return ~F.col("is_delete") & any_null(SALE_VALUES)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return all deletes, plus the upserts with no null sale values."""
    return changes.filter(~_is_incomplete())


def ignored_changes(changes: DataFrame) -> DataFrame:
    """Return the incomplete upserts that cannot be applied, listing their null columns in ``missing_columns``."""
    missing_columns = joined_labels(
        {name: F.col(name).isNull() for name in SALE_VALUES}, ","
    )
    return changes.filter(_is_incomplete()).withColumn(
        "missing_columns", missing_columns
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each sale."""
    return latest_by(filter_valid_changes(changes), ["sale_id"], CHANGE_ORDER)


def get_upsert_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the sale rows that ``latest_changes`` insert or update."""
    return latest_changes.filter(~F.col("is_delete")).select(*SALE_COLUMNS)


def apply_latest_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply deduplicated ``changes`` to ``sales``. Expects at most one change per sale."""
    return (
        sales.select(*SALE_COLUMNS)
        .join(changes, "sale_id", "left_anti")
        .unionByName(get_upsert_rows(changes))
    )


def apply_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into ``sales``. Deleting an unknown sale is a no-op."""
    return apply_latest_changes(sales, materialize(get_latest_changes(changes)))


def silver_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the sales ``added``, ``removed`` or ``changed`` between two versions of silver."""
    before, after = F.col("was"), F.col("now")
    values = F.struct(*SALE_VALUES, "revenue")
    joined = old.select("sale_id", values.alias("was")).join(
        new.select("sale_id", values.alias("now")), "sale_id", "full"
    )
    changed_columns = joined_labels(
        {name: before[name] != after[name] for name in SALE_VALUES}, ","
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        "sale_id",
        first_label(
            {"added": before.isNull(), "removed": after.isNull()}, otherwise="changed"
        ).alias("change_type"),
        F.nullif(changed_columns, F.lit("")).alias("changed_columns"),
        (F.zeroifnull(after["revenue"]) - F.zeroifnull(before["revenue"]))
        .cast(TOTAL_TYPE)
        .alias("revenue_delta"),
    )


def silver_diff_from_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the :func:`silver_diff` caused by ``changes``, comparing only the affected sales."""
    latest = materialize(get_latest_changes(changes))
    return silver_diff(
        to_silver(sales.join(latest, "sale_id", "left_semi")),
        to_silver(get_upsert_rows(latest)),
    )
