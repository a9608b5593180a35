"""Diagnostic checks on typed sales that report where, when and by how much rules are violated."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.model import LayerContract
from tallyhouse.contracts.sales import (
    BRONZE,
    DAILY_SUMMARY,
    LAYERS,
    REGIONS,
    SALE_VALUES,
    SILVER,
    TOP_PRODUCTS,
)
from tallyhouse.functions.conversion import type_range
from tallyhouse.functions.logic import explode_records
from tallyhouse.functions.money import CENT, TOTAL_TYPE, sale_revenue, sum_or_zero
from tallyhouse.functions.temporal import sale_month
from tallyhouse.operators.silver import passes_quality
from tallyhouse.operators.timeline import days_before_last_sale

# The 32-bit and ten-digit types that legacy consumers use for columns this warehouse stores in wider types.
NARROW_TYPES = {
    BRONZE: {"sale_id": "int"},
    SILVER: {"revenue": "decimal(10,2)"},
    DAILY_SUMMARY: {"daily_revenue": "decimal(10,2)"},
    TOP_PRODUCTS: {"total_revenue": "decimal(10,2)", "total_units": "int"},
}

_DAYS_PER_WORD = 62


def unknown_regions(
    bronze: DataFrame, known_regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Report each region not in ``known_regions``, with its sales and revenue that still reach silver."""
    return (
        bronze.filter(~F.col("region").isin(*known_regions))
        .groupBy("region")
        .agg(
            F.count("*").alias("violations"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.count_if(passes_quality()).alias("silver_rows"),
            sum_or_zero(F.when(passes_quality(), sale_revenue())).alias(
                "silver_revenue"
            ),
        )
    )


def monthly_minimums(
    sales: DataFrame, contract: LayerContract = LAYERS[BRONZE]
) -> DataFrame:
    """Count values below the contract's minimum value or length, per month and column."""

    def build_minimum_check(
        name: str, measure: Column, minimum: object
    ) -> dict[str, Column | str]:
        return {
            "column_name": name,
            "rows_checked": F.count("*"),
            "violations": F.count_if(measure < F.lit(minimum)),
            "lowest": F.min(measure).cast(TOTAL_TYPE),
        }

    checks = []
    for name, column in contract.columns.items():
        if column.minimum is not None:
            checks.append(build_minimum_check(name, F.col(name), column.minimum))
        if column.min_length is not None:
            checks.append(build_minimum_check(name, F.length(name), column.min_length))
    return (
        sales.groupBy(sale_month())
        .agg(explode_records(checks))
        .withColumn("passed", F.col("violations") == 0)
    )


def numeric_capacity(
    layers: Mapping[str, DataFrame],
    types: Mapping[str, Mapping[str, str]] = NARROW_TYPES,
) -> DataFrame:
    """Count values that would overflow the type given in ``types`` and report the maximum, per layer and column."""

    def check_layer(layer: str) -> DataFrame:
        checks = (
            {
                "layer": layer,
                "column_name": name,
                "rows_checked": F.count(name),
                "violations": F.count_if(~F.col(name).between(*type_range(data_type))),
                "largest": F.max(name).cast(TOTAL_TYPE),
            }
            for name, data_type in types[layer].items()
        )
        return layers[layer].agg(explode_records(checks))

    return reduce(DataFrame.unionByName, map(check_layer, types)).withColumn(
        "passed", F.col("violations") == 0
    )


def find_revenue_mismatches(
    silver: DataFrame, keep: Sequence[str] = ("sale_id",), tolerance: Decimal = CENT
) -> DataFrame:
    """Return rows whose ``revenue`` differs from quantity times price, flagging those within tolerance."""
    difference = (F.col("revenue") - F.col("expected_revenue")).cast("decimal(24,4)")
    return (
        silver.select(*keep, "revenue", sale_revenue().alias("expected_revenue"))
        .withColumn("difference", difference)
        .filter(F.col("difference") != 0)
        .withColumn("within_tolerance", F.abs("difference") <= F.lit(tolerance))
    )


def double_bookings(silver: DataFrame) -> DataFrame:
    """Count sales that duplicate another in everything but their id, and sum their revenue, per date.

    The key uniqueness check cannot detect a batch reloaded under new ids. Some sales match by chance,
    so look for a spike in ``repeated_share`` to identify a reload.
    """
    value_counts = silver.groupBy(*SALE_VALUES).agg(F.count("*").alias("copies"))
    sale_count = F.sum("copies")
    duplicate_count = F.col("copies") - 1
    return value_counts.groupBy("sale_date").agg(
        sale_count.alias("sale_count"),
        F.sum(duplicate_count).alias("repeated_sales"),
        sum_or_zero(
            F.when(duplicate_count > 0, duplicate_count * sale_revenue())
        ).alias("repeated_revenue"),
        (F.sum(duplicate_count) / sale_count).alias("repeated_share"),
    )


def product_date_coverage(
    silver: DataFrame, period_days: int = 90, min_days: int = 80
) -> DataFrame:
    """Report each product's number of days with sales and longest gap over silver's last ``period_days``.

    Sale dates are aggregated into a bitmap with one bit per day, so each task shuffles a single small row
    per product instead of one per product and date.
    """
    day_offset = days_before_last_sale(silver)

    def build_bitmap_word(start: int) -> Column:
        width = min(_DAYS_PER_WORD, period_days - start)
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), day_offset - start)
        word = F.bit_or(
            F.when(day_offset.between(start, start + width - 1), bit).otherwise(0)
        )
        return F.lpad(F.bin(word), width, "0")

    bitmap = F.concat(
        *map(build_bitmap_word, reversed(range(0, period_days, _DAYS_PER_WORD)))
    )
    return (
        silver.groupBy("product")
        .agg(bitmap.alias("calendar"), F.max("sale_date").alias("last_sale_date"))
        .select(
            "product",
            F.length(F.replace("calendar", F.lit("0"))).alias("days_with_sales"),
            F.length(F.array_max(F.split("calendar", "1"))).alias("longest_gap"),
            "last_sale_date",
        )
        .withColumn("passed", F.col("days_with_sales") >= min_days)
    )
