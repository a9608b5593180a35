"""Strict type conversion for raw strings.

A plain cast trims whitespace and accepts ``2026-4`` as a date and ``1.5e2`` as a price, hiding data quality
issues that a load must catch. Here a string is cast only if it matches the target type's format.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UTC_OFFSET = "[-+](?:0[0-9]|1[0-7]):[0-5][0-9]"
# The required string format for each type family.
TYPE_PATTERNS = {
    "integer": "-?[0-9]+",
    "decimal": "-?[0-9]+(?:[.][0-9]+)?",
    "double": "-?[0-9]+(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?",
    "boolean": "true|false",
    "date": _DATE,
    "timestamp_ntz": _DATE
    + "[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?"
    + f"(?:Z|{_UTC_OFFSET})?",
}


def type_family(data_type: str) -> str:
    """Return a Spark SQL type's family, ignoring width: ``integer``, ``decimal``, ``double``, ``date``, etc."""
    if data_type in INTEGER_BITS:
        return "integer"
    return "double" if data_type == "float" else data_type.partition("(")[0]


def precision_and_scale(data_type: str) -> tuple[int, int]:
    """Parse the precision and scale from a ``decimal(p,s)`` type string."""
    precision, scale = data_type.removeprefix("decimal(").removesuffix(")").split(",")
    return int(precision), int(scale)


def type_range(data_type: str) -> tuple[int | Decimal, int | Decimal]:
    """Return the minimum and maximum values of an integer or decimal type."""
    if data_type in INTEGER_BITS:
        half_range = 2 ** (INTEGER_BITS[data_type] - 1)
        return -half_range, half_range - 1
    precision, scale = precision_and_scale(data_type)
    max_value = Decimal((0, (9,) * precision, -scale))
    return max_value.copy_negate(), max_value


def matches_type_pattern(text: Column, data_type: str) -> Column:
    """Return whether the entire untrimmed string matches the type's format, regardless of magnitude."""
    return text.rlike(rf"\A(?:{TYPE_PATTERNS[type_family(data_type)]})\z")


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null if it is malformed, invalid or out of range.

    Decimals are rounded half away from zero to the type's scale. Timestamps with an offset are converted to UTC.
    """
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    if data_type == "timestamp_ntz":
        source_tz = F.concat(
            F.lit("UTC"), F.regexp_extract(text, rf"({_UTC_OFFSET})\z", 1)
        )
        value = F.convert_timezone(source_tz, F.lit("UTC"), value)
    return F.when(matches_type_pattern(text, data_type), value)


def exceeds_scale(text: Column, scale: int) -> Column:
    """Return whether a decimal string of any length has non-zero digits beyond ``scale`` decimal places."""
    return text.rlike(f"[.][0-9]{{{scale}}}0*[1-9]")
