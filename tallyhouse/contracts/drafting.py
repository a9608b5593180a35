"""Infer a draft data contract from historical data for manual review.

Historical data has its own quality issues, so a constraint is proposed when nearly all values satisfy it.
Validating the same data against the draft then shows how many rows each constraint would flag.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.contracts.model import ColumnContract, LayerContract
from tallyhouse.functions.conversion import (
    try_cast_text,
    matches_type_pattern,
    type_range,
)
from tallyhouse.functions.logic import first_label

# Minimum share of rows and minimum number of occurrences for a value to be included in an enum.
_MIN_ENUM_VALUE_SHARE = 0.01
_MIN_ENUM_VALUE_COUNT = 5
# Minimum distinct ratio for a primary key candidate. Below 1 because resent rows duplicate even a true key.
_KEY_SHARE = 0.75
# Inferred types leave headroom for values this many times as large as the typical ones.
_HEADROOM_FACTOR = 1000


def draft_contract(
    df: DataFrame,
    columns: Sequence[str],
    name: str = "draft",
    support: float = 0.95,
    max_scale: int = 10,
    max_exponent: int = 18,
) -> LayerContract:
    """Infer a contract for the given columns: types, nullability, enums, value ranges and a primary key.

    ``support`` is the fraction of values that must satisfy a type, enum or not-null constraint.
    Inferred types have at most ``max_scale`` decimal places, and inferred bounds are capped at
    ``10 ** max_exponent``, which must fit in 64 bits. Values beyond these limits are clamped to them.
    """
    row_count = df.count()
    profile_rows = _profile_values(
        df,
        columns,
        max(_MIN_ENUM_VALUE_SHARE * row_count, _MIN_ENUM_VALUE_COUNT),
        max_scale,
        max_exponent,
    ).collect()
    buckets = {
        column: [row for row in profile_rows if row.column_name == column]
        for column in columns
    }
    contracts = {
        column: _draft_column(buckets[column], row_count, support) for column in columns
    }

    distinct_counts = {
        column: sum(row.distinct for row in buckets[column])
        for column, contract in contracts.items()
        if not contract.nullable and contract.type in ("int", "bigint", "string")
    }
    key = max(distinct_counts, key=distinct_counts.get, default=None)
    if key is None or distinct_counts[key] < _KEY_SHARE * row_count:
        return LayerContract(name, contracts)
    # Key values keep growing, so their range cannot be inferred from historical data.
    key_contract = ColumnContract(
        "string" if contracts[key].type == "string" else "bigint"
    )
    return LayerContract(name, contracts | {key: key_contract}, key=(key,))


def _profile_values(
    df: DataFrame,
    columns: Sequence[str],
    min_enum_count: float,
    max_scale: int,
    max_exponent: int,
) -> DataFrame:
    """Count each column's non-null values, bucketed by kind, order of magnitude, scale and length.

    Only frequent values get their own bucket, in ``word``, so the bucket count stays bounded as the data grows.
    """
    text = F.col("text")
    kind = F.col("kind")
    number = F.col("number")
    kind_conditions = {
        "date": try_cast_text(text, "date").isNotNull(),
        "integer": matches_type_pattern(text, "bigint"),
    }
    kind_conditions |= {
        "decimal": matches_type_pattern(text, "decimal"),
        "string": F.lit(True),
    }
    scale = F.length(F.rtrim(F.substring_index(text, ".", -1), F.lit("0")))
    return (
        df.select(*(F.col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "text")
        .filter(text.isNotNull())
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("rows"))
        .withColumn("kind", first_label(kind_conditions))
        .withColumn(
            "number", F.when(kind.isin("integer", "decimal"), text.cast("double"))
        )
        .groupBy(
            "column_name",
            "kind",
            F.when(F.col("rows") >= min_enum_count, text).alias("word"),
            F.when(kind == "date", F.left(text, F.lit(4)).cast("int")).alias("year"),
            _power_of_ten_bound(number, max_exponent).alias("bound"),
            F.when(kind == "decimal", F.least(scale, F.lit(max_scale)))
            .otherwise(0)
            .alias("places"),
            _power_of_ten_bound(F.length(text), max_exponent).alias("length"),
        )
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("distinct"))
    )


def _power_of_ten_bound(number: Column, max_exponent: int) -> Column:
    """Return the smallest power of ten that is at least twice the number's magnitude, with the same sign."""
    exponent = F.least(
        F.greatest(F.ceil(F.log10(2 * F.abs(number))), F.lit(0)), F.lit(max_exponent)
    )
    return (F.signum(number) * F.pow(10, exponent)).cast("bigint")


def _rows(buckets: Sequence[Row]) -> int:
    return sum(row.rows for row in buckets)


def _quantile(buckets: Sequence[Row], field: str, probability: float) -> int:
    sorted_buckets = sorted(buckets, key=lambda row: row[field])
    threshold = probability * _rows(buckets)
    cumulative_counts = accumulate(row.rows for row in sorted_buckets)
    return next(
        row[field]
        for row, count in zip(sorted_buckets, cumulative_counts)
        if count >= threshold
    )


def _draft_column(
    buckets: Sequence[Row], row_count: int, support: float
) -> ColumnContract:
    if not buckets:
        return ColumnContract("string", nullable=True)
    min_rows = support * _rows(buckets)
    date_buckets = [row for row in buckets if row.kind == "date"]
    numeric_buckets = [row for row in buckets if row.kind in ("integer", "decimal")]
    enum_buckets = [row for row in buckets if row.word is not None]
    if _rows(date_buckets) >= min_rows:
        constraints = {
            "type": "date",
            "minimum": f"{max(_quantile(date_buckets, 'year', 1 - support) - 1, 1):04d}-01-01",
        }
    elif _rows(numeric_buckets) >= min_rows:
        constraints = _infer_numeric_constraints(numeric_buckets, support)
    elif _rows(enum_buckets) >= min_rows:
        constraints = {
            "type": "string",
            "enum": sorted(row.word for row in enum_buckets),
        }
    else:
        min_length, max_length = (
            _quantile(buckets, "length", probability)
            for probability in (1 - support, support)
        )
        constraints = {
            "type": "string",
            "min_length": min(min_length, 1),
            "max_length": max_length,
        }
    return ColumnContract(nullable=_rows(buckets) < support * row_count, **constraints)


def _infer_numeric_constraints(
    buckets: Sequence[Row], support: float
) -> dict[str, Any]:
    low, high = (
        _quantile(buckets, "bound", probability)
        for probability in (1 - support, support)
    )
    max_magnitude = max(high, -low, 1) * _HEADROOM_FACTOR
    if _rows([row for row in buckets if row.kind == "integer"]) >= support * _rows(
        buckets
    ):
        step = 1
        constraints = {
            "type": "int" if max_magnitude <= type_range("int")[1] else "bigint"
        }
    else:
        scale = _quantile(buckets, "places", support)
        step = Decimal(1).scaleb(-scale)
        constraints = {
            "type": f"decimal({len(str(max_magnitude)) + scale},{scale})",
            "multiple_of": step,
        }
    return constraints | {"minimum": step if low > 0 else low, "maximum": max(high, 0)}
