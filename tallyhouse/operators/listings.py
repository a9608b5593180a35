"""Sorted views of the layers for downstream consumers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import SALE_COLUMNS
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.profiles import row_count


def recent_sample(summary_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return the latest daily summary rows, newest first. Their averages still include older dates."""
    return summary_df.orderBy(F.desc("sale_date")).limit(limit)


def latest_days(summary_df: DataFrame, limit: int = 30) -> DataFrame:
    """Return :func:`recent_sample` with a ``position`` column numbered from the newest date."""
    position = F.row_number().over(Window.orderBy(F.desc("sale_date")))
    return recent_sample(summary_df, limit).select(
        position.alias("position"), *summary_df.columns
    )


def leaderboard(ranking_df: DataFrame) -> DataFrame:
    """Return every product with its ``position`` by rank and then name, plus the total product count."""
    numbered_df = with_running_totals(
        ranking_df, ["rank", "product"], position=F.lit(1)
    )
    product_count = row_count(ranking_df).scalar().alias("product_count")
    return numbered_df.select(
        "position", "rank", "product", "total_revenue", "total_units", product_count
    )


def bronze_sample(bronze_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the sales with the lowest ids, sorted by id. This is a preview, not a random sample."""
    return bronze_df.select(*SALE_COLUMNS).orderBy("sale_id").limit(limit)
