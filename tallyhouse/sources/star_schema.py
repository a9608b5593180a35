"""Extract sales from an order warehouse with a TPC-H style star schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import SALE_TYPES

STAR_TABLES = ("lineitem", "part", "supplier", "nation", "region")

# Number of hash buckets. Rows are numbered within each bucket, and the keys are interleaved across buckets.
_LANES = 2**20
# Maximum batch size when distributing duplicate rows across hash buckets.
_DUPLICATES_PER_BATCH = 2**20


def flatten_orders(
    lineitem: DataFrame,
    part: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    region: DataFrame,
) -> DataFrame:
    """Return one sale, without an ID, per line item that has matching dimensions and fits the bronze schema."""
    continent = F.col("r_name")
    sales_region = (
        F.when(continent == "AMERICA", "AMER")
        .when(continent == "ASIA", "APAC")
        .otherwise("EMEA")
    )
    supplier_regions_df = (
        supplier.join(nation, F.col("s_nationkey") == F.col("n_nationkey"))
        .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
        .select("s_suppkey", sales_region.alias("region"))
    )
    return (
        lineitem.join(supplier_regions_df, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(part, F.col("l_partkey") == F.col("p_partkey"))
        .select(
            F.col("l_shipdate").cast("date").alias("sale_date"),
            F.col("p_name").alias("product"),
            "region",
            F.col("l_quantity").try_cast(SALE_TYPES["quantity"]).alias("quantity"),
            F.col("p_retailprice")
            .try_cast(SALE_TYPES["unit_price"])
            .alias("unit_price"),
        )
        .dropna()
    )


def with_surrogate_key(
    df: DataFrame, key_col: str = "sale_id", batch_size: int = _DUPLICATES_PER_BATCH
) -> DataFrame:
    """Prepend a unique, positive surrogate key to every row, including duplicates.

    Keys depend only on the row values, so reruns and task retries produce the same table. Keys are not
    consecutive, which avoids a global sort. Duplicate rows are aggregated into counts before the shuffle.
    """
    batches_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(batch_size))),
        )
        .withColumn(
            "size", F.least(F.col("copies") - F.col("start"), F.lit(batch_size))
        )
        .withColumn("lane", F.pmod(F.xxhash64(*df.columns, "start"), F.lit(_LANES)))
    )
    running_window = (
        Window.partitionBy("lane")
        .orderBy(*df.columns, "start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        batches_df.withColumn("end", F.sum("size").over(running_window))
        .withColumn(
            "place",
            F.explode(F.sequence(F.col("end") - F.col("size"), F.col("end") - 1)),
        )
        .select(
            (F.col("place") * _LANES + F.col("lane") + 1).alias(key_col), *df.columns
        )
    )
