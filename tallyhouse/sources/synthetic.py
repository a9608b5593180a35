"""Generate seeded synthetic sales to populate bronze when no real source is configured."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import REGIONS
from tallyhouse.functions.money import CENT, PRICE_TYPE
from tallyhouse.functions.temporal import utc_now

# Demo product catalogue and the inclusive ranges that values are sampled from.
PRODUCTS = ("Widget A", "Widget B", "Gadget X", "Gadget Y", "Tool Z")
QUANTITY_RANGE = (1, 20)
PRICE_CENTS_RANGE = (999, 29999)

_ROWS_PER_TASK = 20_000_000


def generate_sales(
    spark: SparkSession,
    num_rows: int = 500,
    seed: int = 42,
    days: int = 90,
    as_of: date | None = None,
) -> DataFrame:
    """Generate sales with IDs 1 to ``num_rows``, uniform over ``days`` days ending on ``as_of`` (default: UTC today).

    Each value is derived from a hash of the seed, column name and sale ID. Unlike ``rand``, this is
    deterministic regardless of partitioning or task retries.
    """

    def sample_int(column: str, low: int, high: int) -> Column:
        return (
            low
            + F.pmod(F.xxhash64(F.lit(f"{seed}:{column}"), "id"), F.lit(high - low + 1))
        ).cast("int")

    def sample_from(column: str, values: Sequence[str]) -> Column:
        return F.element_at(
            F.lit(list(values)), sample_int(column, 1, len(values))
        ).alias(column)

    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).select(
        F.col("id").alias("sale_id"),
        F.date_sub(
            F.lit(as_of or utc_now().date()), sample_int("sale_date", 0, days - 1)
        ).alias("sale_date"),
        sample_from("product", PRODUCTS),
        sample_from("region", REGIONS),
        sample_int("quantity", *QUANTITY_RANGE).alias("quantity"),
        (sample_int("unit_price", *PRICE_CENTS_RANGE) * F.lit(CENT))
        .cast(PRICE_TYPE)
        .alias("unit_price"),
    )
