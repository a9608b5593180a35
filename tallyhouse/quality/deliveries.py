"""Data quality checks on raw string rows, run before type casting masks the original errors.

Rows are always aggregated per delivery before joining the manifest, so a very large delivery cannot skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import SALE_COLUMNS, SALE_TYPES, SALE_VALUES
from tallyhouse.functions.conversion import (
    precision_and_scale,
    try_cast_text,
    exceeds_scale,
    matches_type_pattern,
)
from tallyhouse.functions.logic import explode_records, first_label
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.intake import parse_sales
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.silver import passes_quality


def missing_values(raw: DataFrame, columns: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """Count nulls per delivery and column, and report the first affected row."""
    null_checks = (
        {
            "column_name": name,
            "rows_checked": F.count("*"),
            "violations": F.count_if(F.col(name).isNull()),
            "first_row_id": F.min(F.when(F.col(name).isNull(), F.col("row_id"))),
        }
        for name in columns
    )
    return (
        raw.groupBy("delivery_id")
        .agg(explode_records(null_checks))
        .withColumn("passed", F.col("violations") == 0)
    )


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return sale ids delivered more than once. A ``versions`` count of 1 indicates a harmless resend."""
    sales = raw.withColumn(
        "sale_id", try_cast_text(F.col("sale_id"), SALE_TYPES["sale_id"])
    )
    # Most ids are unique, so filter them out by id alone before comparing full rows.
    duplicate_ids = (
        sales.groupBy("sale_id")
        .agg(F.count("sale_id").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        lookup_join(sales, duplicate_ids, "sale_id", "left_semi")
        .groupBy("sale_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("delivery_id").alias("delivery_count"),
            F.count_distinct(F.struct(*SALE_VALUES)).alias("versions"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )


def fractional_prices(raw: DataFrame) -> DataFrame:
    """Return rows whose price is numeric but has fractional cents, with the price that bronze would store."""
    raw_price = F.col("unit_price")
    price_type = SALE_TYPES["unit_price"]
    has_fractional_cents = exceeds_scale(
        raw_price, precision_and_scale(price_type)[1]
    ) & matches_type_pattern(raw_price, price_type)
    return raw.filter(has_fractional_cents).select(
        "row_id",
        "delivery_id",
        raw_price,
        try_cast_text(raw_price, price_type).alias("loaded_price"),
    )


def malformed_dates(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count invalid ISO dates by producer and ``shape`` (the raw string with every digit replaced by 9)."""
    raw_date = F.col("sale_date")
    per_delivery = (
        raw.filter(raw_date.isNotNull() & try_cast_text(raw_date, "date").isNull())
        .groupBy(
            "delivery_id",
            F.translate(raw_date, "012345678", "999999999").alias("shape"),
        )
        .agg(F.count("*").alias("violations"), F.min(raw_date).alias("example"))
    )
    return (
        per_delivery.join(manifest, "delivery_id", "left")
        .groupBy("producer", "shape")
        .agg(
            F.sum("violations").alias("violations"),
            F.count("*").alias("delivery_count"),
            F.min("example").alias("example"),
        )
    )


def delivery_sizes(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each delivery's actual row count with the expected count in the manifest."""
    actual = F.col("actual_rows")
    expected = F.col("expected_rows")
    status = first_label(
        {
            "unlisted": F.col("listed").isNull(),
            "undeclared": expected.isNull(),
            "short": actual < expected,
            "over": actual > expected,
        },
        otherwise="ok",
    )
    return (
        manifest.withColumn("listed", F.lit(True))
        .join(
            raw.groupBy("delivery_id").agg(F.count("*").alias("actual_rows")),
            "delivery_id",
            "full",
        )
        .fillna({"actual_rows": 0})
        .select("delivery_id", expected, actual, status.alias("status"))
        .withColumn("passed", F.col("status") == "ok")
    )


def scorecard(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Report unparseable rows, rejected rows and the maximum delivery delay per producer and month."""
    is_parseable = F.col("fault").isNull()
    per_delivery = (
        parse_sales(raw)
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_parseable).alias("bad_rows"),
            F.count_if(is_parseable & ~passes_quality()).alias("rejected_rows"),
            F.min(F.when(is_parseable, F.col("sale_date"))).alias("oldest_sale"),
        )
    )
    received_date = F.col("received_at").cast("date")
    return (
        manifest.join(per_delivery, "delivery_id", "left")
        .groupBy("producer", F.trunc(received_date, "month").alias("received_month"))
        .agg(
            F.count("*").alias("delivery_count"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("row_count", "bad_rows", "rejected_rows")
            ),
            F.max(F.datediff(received_date, "oldest_sale")).alias("max_delay_days"),
        )
    )


def text_profile(raw: DataFrame, columns: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """Profile the string columns in one scan: exact counts, maximum length and approximate distinct count."""

    def profile_column(name: str) -> dict[str, Column | str]:
        column = F.col(name)
        return {
            "column_name": name,
            "rows_checked": F.count("*"),
            "null_count": F.count_if(column.isNull()),
            "empty_count": F.count_if(column == ""),
            "max_length": F.max(F.length(column)),
            "distinct_estimate": F.hll_sketch_estimate(distinct_sketch(column)),
        }

    return raw.agg(explode_records(map(profile_column, columns)))
