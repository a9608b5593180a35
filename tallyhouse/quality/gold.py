"""Data quality checks on the gold tables. Each returns ``check_name``, ``observed``, ``bound`` and ``passed``."""

from collections.abc import Callable
from decimal import Decimal
from operator import eq, ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.model import LayerContract
from tallyhouse.contracts.sales import DAILY_SUMMARY, LAYERS, TOP_PRODUCTS
from tallyhouse.functions.logic import any_null, any_of, explode_records
from tallyhouse.functions.money import CENT, TOTAL_TYPE

_VIOLATION_TYPES = ("empty_names", "null_values", "repeated_keys", "negative_measures")


def rolling_bound(summary: DataFrame, tolerance: Decimal = CENT) -> DataFrame:
    """Check that the maximum rolling mean does not exceed the maximum daily revenue plus ``tolerance``."""
    bound = F.max("daily_revenue") + F.lit(tolerance)
    return summary.agg(
        explode_records(
            [_build_check_result("rolling_bound", F.max("rolling_7d_rev"), le, bound)]
        )
    )


def date_coverage(summary: DataFrame, min_days: int = 80) -> DataFrame:
    """Check that at least ``min_days`` dates have sales."""
    return summary.agg(
        explode_records(
            [_build_check_result("date_coverage", F.count("*"), ge, min_days)]
        )
    )


def rank_integrity(ranking: DataFrame) -> DataFrame:
    """Check that ranks start at 1 and have no gaps. Ties are allowed."""
    checks = [
        _build_check_result("rank_start", F.min("rank"), eq, 1),
        _build_check_result("rank_gaps", F.max("rank"), eq, F.count_distinct("rank")),
    ]
    return ranking.agg(explode_records(checks))


def audit_gold(summary: DataFrame, ranking: DataFrame) -> DataFrame:
    """Run all gold checks and count contract violations across both tables."""
    violations = _count_violations(summary, LAYERS[DAILY_SUMMARY]).unionByName(
        _count_violations(ranking, LAYERS[TOP_PRODUCTS])
    )
    return (
        rolling_bound(summary)
        .unionByName(date_coverage(summary))
        .unionByName(rank_integrity(ranking))
        .unionByName(
            violations.agg(
                explode_records(
                    _build_check_result(name, F.zeroifnull(F.sum(name)), eq, 0)
                    for name in _VIOLATION_TYPES
                )
            )
        )
    )


def _build_check_result(
    name: str,
    observed: Column,
    comparator: Callable[[Column, Column], Column],
    bound: Column | int,
) -> dict[str, Column | str]:
    """Build a check's result record. A comparison with null, such as the min or max of an empty table, fails."""
    return {
        "check_name": name,
        "observed": observed.cast(TOTAL_TYPE),
        "bound": F.lit(bound).cast(TOTAL_TYPE),
        "passed": comparator(observed, F.lit(bound)).eqNullSafe(True),
    }


def _count_violations(df: DataFrame, contract: LayerContract) -> DataFrame:
    """Count the rows that violate the contract per key, with one column per violation type."""
    columns = contract.columns.items()
    return (
        df.groupBy(*contract.key)
        .agg(
            F.count_if(
                any_of(
                    F.col(name) == "" for name, column in columns if column.min_length
                )
            ),
            F.count_if(any_null(contract.columns)),
            F.when(F.count("*") > 1, F.count("*")),
            F.count_if(
                any_of(
                    F.col(name) < 0
                    for name, column in columns
                    if column.minimum is not None
                )
            ),
        )
        .drop(*contract.key)
        .toDF(*_VIOLATION_TYPES)
    )
