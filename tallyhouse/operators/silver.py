"""Silver transformations: filter sales by the contract's quality rules and derive their revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.model import REJECT_ROW
from tallyhouse.contracts.sales import LAYERS, SALE_COLUMNS, SILVER
from tallyhouse.functions.logic import all_of, joined_labels
from tallyhouse.functions.money import sale_revenue

QUALITY_RULES = tuple(
    rule.holds for rule in LAYERS[SILVER].rules if rule.action == REJECT_ROW
)


def passes_quality(rules: Sequence[str] = QUALITY_RULES) -> Column:
    """Return a predicate for sales that pass every rule. Rules are SQL conditions, so predicate pushdown applies."""
    return all_of(F.expr(rule) for rule in rules)


def quality_filter(
    sales_df: DataFrame, rules: Sequence[str] = QUALITY_RULES
) -> DataFrame:
    """Keep the sales that pass every rule. By default, quantity and price must be positive."""
    return sales_df.filter(passes_quality(rules))


def derive_revenue(sales_df: DataFrame) -> DataFrame:
    """Select the six sale columns and append ``revenue``."""
    return sales_df.select(*SALE_COLUMNS, sale_revenue().alias("revenue"))


def to_silver(bronze: DataFrame) -> DataFrame:
    """Transform ``bronze`` into silver rows. Names and regions are not cleaned or validated."""
    return derive_revenue(quality_filter(bronze))


def rejected_rows(
    sales_df: DataFrame, rules: Sequence[str] = QUALITY_RULES
) -> DataFrame:
    """Return exactly the sales that :func:`quality_filter` drops, with their failed rules in ``reasons``.

    A rule that evaluates to null counts as failed, so every sale is either accepted or rejected.
    """
    violations = {rule: ~F.expr(rule).eqNullSafe(True) for rule in rules}
    rejected_df = sales_df.filter(~passes_quality(rules).eqNullSafe(True))
    return rejected_df.withColumn("reasons", joined_labels(violations, "; "))
