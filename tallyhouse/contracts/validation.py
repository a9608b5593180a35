"""Validate a DataFrame against a layer contract.

String columns are cast to their declared type first, and constraints and rules are evaluated on the cast
values. A null value fails only the not-null check, and a value that cannot be cast fails only the type check.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.model import (
    ALERT,
    ColumnContract,
    ContractError,
    LayerContract,
)
from tallyhouse.functions.conversion import (
    INTEGER_BITS,
    precision_and_scale,
    try_cast_text,
    exceeds_scale,
    type_family,
    type_range,
)
from tallyhouse.functions.logic import all_of, explode_records
from tallyhouse.functions.money import is_multiple_of
from tallyhouse.operators.keyed import lookup_join

# Prefix for the raw copy of each column, taken before casting.
_RAW_PREFIX = "_delivered_"
_REPORT_COLUMNS = (
    "check_name",
    "column_name",
    "requirement",
    "action",
    "rows_checked",
    "violations",
)
# For each declared type family, the stored type families that can be validated without a cast.
_COMPATIBLE_TYPES = {
    "decimal": ("integer", "decimal"),
    "double": ("integer", "decimal", "double"),
}
_DOUBLE_SCALE = 12


@dataclass(frozen=True)
class _RowCheck:
    name: str
    column: str | None
    requirement: str
    action: str
    offends: Column


def validate_layer(
    df: DataFrame, layer: LayerContract, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per contract check, with its action, row count and violation count.

    With ``by``, each group is validated independently. All row-level checks share one scan; the primary key
    check shuffles only the key columns and counts duplicate keys, not rows. Raises :class:`ContractError`
    if a required column is missing.
    """
    typed_df, checks = _prepare(df, layer)
    report_df = (
        _row_report(typed_df, checks, by)
        if checks
        else _key_report(typed_df, layer, by).limit(0)
    )
    if layer.key:
        report_df = report_df.unionByName(_key_report(typed_df, layer, by))
    return report_df.select(
        *by, *_REPORT_COLUMNS, (F.col("violations") == 0).alias("passed")
    )


def enforce_layer(df: DataFrame, layer: LayerContract) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into valid rows with cast values and rejected rows with their raw values.

    A row is rejected if it fails any check whose action is stricter than an alert; ``reasons`` lists those
    checks. All rows that share a duplicate key are rejected, since there is no way to tell which is correct.
    """
    typed_df, checks = _prepare(df, layer)
    if layer.key and (action := layer.action_of("primary_key")) != ALERT:
        key_columns = [_column(name) for name in layer.key]
        keyed_df = typed_df.withColumn("_key", F.struct(*key_columns))
        has_key = all_of(col.isNotNull() for col in key_columns)
        key_counts_df = (
            keyed_df.filter(has_key).groupBy("_key").agg(F.count("*").alias("_copies"))
        )
        typed_df = lookup_join(
            keyed_df, key_counts_df.filter(F.col("_copies") > 1), "_key", "left"
        )
        checks.append(
            _RowCheck(
                "primary_key",
                ",".join(layer.key),
                "unique",
                action,
                F.col("_copies") > 1,
            )
        )
    rejection_reasons = (
        F.when(
            check.offends,
            f"{check.column}: {check.name}" if check.column else check.name,
        )
        for check in checks
        if check.action != ALERT
    )
    checked_df = typed_df.withColumn("reasons", F.concat_ws("; ", *rejection_reasons))
    raw_columns = (_column(_RAW_PREFIX + name).alias(name) for name in df.columns)
    return (
        checked_df.filter(F.col("reasons") == "").select(*map(_column, df.columns)),
        checked_df.filter(F.col("reasons") != "").select(*raw_columns, "reasons"),
    )


def _column(name: str) -> Column:
    return F.col("`{}`".format(name.replace("`", "``")))


def _prepare(df: DataFrame, layer: LayerContract) -> tuple[DataFrame, list[_RowCheck]]:
    stored_types = dict(df.dtypes)
    missing_columns = [
        name
        for name, column in layer.columns.items()
        if column.required and name not in stored_types
    ]
    if missing_columns:
        raise ContractError(
            f"{layer.name} requires the absent column(s) {', '.join(missing_columns)}"
        )

    conversions, checks = {}, []
    for name, column in layer.columns.items():
        if name not in stored_types:
            continue
        conversion = _conversion_expr(_column(name), stored_types[name], column.type)
        if conversion is not None:
            conversions[name] = conversion
        checks += (
            _RowCheck(
                check_name, name, requirement, layer.action_of(check_name), is_violation
            )
            for check_name, requirement, is_violation in _constraint_checks(
                name, column, stored_types[name], name in conversions
            )
        )
    checks += (
        _RowCheck(rule.name, rule.column, rule.holds, rule.action, ~F.expr(rule.holds))
        for rule in layer.rules
    )
    raw_columns = {_RAW_PREFIX + name: _column(name) for name in df.columns}
    return df.withColumns(raw_columns | conversions), checks


def _conversion_expr(
    value: Column, stored_type: str, declared_type: str
) -> Column | None:
    """Return an expression that casts a column to its declared type, or ``None`` if no cast is needed."""
    stored_family = type_family(stored_type)
    declared_family = type_family(declared_type)
    if (
        stored_family == declared_family == "integer"
        and INTEGER_BITS[stored_type] > INTEGER_BITS[declared_type]
    ):
        return value.try_cast(declared_type)
    if stored_family in _COMPATIBLE_TYPES.get(declared_family, (declared_family,)):
        return None
    if stored_family == "double" and declared_family == "decimal":
        # Keep the extra decimal places of in-range values so that ``multiple_of`` can check them.
        precision, scale = precision_and_scale(declared_type)
        target_scale = min(max(scale, _DOUBLE_SCALE), 38 - precision + scale)
        return F.when(
            value.try_cast(declared_type).isNotNull(),
            value.try_cast(f"decimal(38,{target_scale})"),
        )
    if stored_family in ("decimal", "double") and declared_family == "integer":
        return F.when(value % 1 == 0, value.try_cast(declared_type))
    return try_cast_text(value.cast("string"), declared_type)


def _may_overflow(stored_type: str, declared_type: str) -> bool:
    """Return whether a number that needs no cast can still overflow the declared decimal type."""
    return (
        type_family(declared_type) == "decimal"
        and type_range(stored_type)[1] > type_range(declared_type)[1]
    )


def _constraint_checks(
    name: str, column: ColumnContract, stored_type: str, converted: bool
) -> Iterator[tuple[str, str, Column]]:
    """Yield the check name, requirement and violation condition for each constraint on a column."""
    value = _column(name)
    raw_value = _column(_RAW_PREFIX + name)
    if not column.nullable:
        yield "not_null", "not null", raw_value.isNull()
    if converted:
        yield "type", column.type, raw_value.isNotNull() & value.isNull()
    elif _may_overflow(stored_type, column.type):
        yield "type", column.type, value.isNotNull() & value.try_cast(
            column.type
        ).isNull()
    if column.minimum is not None:
        yield "minimum", f"at least {column.minimum}", value < F.lit(column.minimum)
    if column.maximum is not None:
        yield "maximum", f"at most {column.maximum}", value > F.lit(column.maximum)
    if column.multiple_of is not None:
        not_multiple = ~is_multiple_of(value, column.multiple_of)
        if stored_type == "string" and type_family(column.type) == "decimal":
            # The cast has already rounded the value, so check the raw string for extra decimal places.
            not_multiple |= value.isNotNull() & exceeds_scale(
                raw_value, precision_and_scale(column.type)[1]
            )
        yield "multiple_of", f"a multiple of {column.multiple_of}", not_multiple
    if column.min_length is not None:
        yield "min_length", f"length at least {column.min_length}", F.length(
            value
        ) < column.min_length
    if column.max_length is not None:
        yield "max_length", f"length at most {column.max_length}", F.length(
            value
        ) > column.max_length
    if column.enum is not None:
        yield "enum", f"one of {', '.join(map(str, column.enum))}", ~value.isin(
            *column.enum
        )
    if column.pattern is not None:
        yield "pattern", f"matches {column.pattern}", ~value.rlike(column.pattern)


def _row_report(
    typed_df: DataFrame, checks: Sequence[_RowCheck], by: Sequence[str]
) -> DataFrame:
    check_results = (
        {
            "check_name": check.name,
            "column_name": F.lit(check.column).cast("string"),
            "requirement": check.requirement,
            "action": check.action,
            "rows_checked": F.count("*"),
            "violations": F.count_if(check.offends),
        }
        for check in checks
    )
    return typed_df.groupBy(*by).agg(explode_records(check_results))


def _key_report(
    typed_df: DataFrame, layer: LayerContract, by: Sequence[str]
) -> DataFrame:
    key_columns = [_column(name) for name in layer.key]
    key_counts_df = typed_df.groupBy(
        *by, *(_column(name) for name in layer.key if name not in by)
    ).agg(F.count("*").alias("_copies"))
    is_duplicate = (F.col("_copies") > 1) & all_of(
        col.isNotNull() for col in key_columns
    )
    return key_counts_df.groupBy(*by).agg(
        F.lit("primary_key").alias("check_name"),
        F.lit(",".join(layer.key)).alias("column_name"),
        F.lit("unique").alias("requirement"),
        F.lit(layer.action_of("primary_key")).alias("action"),
        F.zeroifnull(F.sum("_copies")).alias("rows_checked"),
        F.count_if(is_duplicate).alias("violations"),
    )
