"""Parse individual CSV lines with strict RFC 4180 quoting.

Spark's built-in CSV parser silently repairs malformed quoting, so it cannot identify lines to quarantine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is null or has malformed quoting."""
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    matched_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(is_plain, F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), matched_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def header_names(line: Column) -> Column:
    """Parse column names from a header line. Return an empty array if it is null, empty or malformed."""
    text = F.nullif(F.regexp_replace(line, "\\A\ufeff", ""), F.lit(""))
    return F.coalesce(
        F.transform(split_fields(text), unquote), F.array().cast("array<string>")
    )
