"""Helpers for combining boolean conditions and mapping them to labels."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the given columns is null."""
    return any_of(F.col(name).isNull() for name in columns)


def first_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if there is none."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(otherwise)
    )


def joined_labels(conditions: Mapping[str, Column], separator: str) -> Column:
    """Concatenate the labels of all true conditions in order. Return an empty string if there are none."""
    return F.concat_ws(
        separator,
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode a wide row into one row per record. Each record maps the same names to columns or literals.

    Reports use this to compute many metrics in a single aggregation and output one metric per row.
    """
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))
