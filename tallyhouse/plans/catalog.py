"""Publish a data catalog of each layer's contract guarantees and column statistics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.model import LayerContract
from tallyhouse.contracts.sales import LAYERS, TERMS
from tallyhouse.storage.warehouse import Warehouse

CATALOG = "catalog"


def publish_catalog(warehouse: Warehouse) -> DataFrame:
    """Overwrite the catalog with one row per stored column and return it. A layer not yet built counts as empty."""
    entries = [
        entry
        for contract in LAYERS.values()
        for entry in _build_catalog_entries(
            warehouse.layer(contract.name).read(), contract
        )
    ]
    table = warehouse.table(CATALOG)
    return table.read(
        table.replace(reduce(DataFrame.unionByName, entries).repartition(1))
    )


def _build_catalog_entries(df: DataFrame, contract: LayerContract) -> list[DataFrame]:
    """Build one entry per column. Each column is scanned separately, and only its distinct values are shuffled."""
    guarantees = " ".join(
        f"{topic}: {guarantee}" for topic, guarantee in TERMS.guarantees.items()
    )
    return [
        df.select(name)
        .distinct()
        .agg(
            F.lit(contract.name).alias("layer"),
            F.lit(name).alias("column_name"),
            F.lit(TERMS.version).alias("contract_version"),
            F.lit(TERMS.owner).alias("owner"),
            F.lit(guarantees).alias("guarantees"),
            F.lit(contract.upstream).cast("string").alias("upstream"),
            F.lit(contract.freshness_minutes).alias("sla_minutes"),
            F.lit(name in contract.key).alias("is_key"),
            F.count(name).alias("distinct_values"),
            F.min(name).cast("string").alias("lowest"),
            F.max(name).cast("string").alias("highest"),
        )
        for name in contract.columns
    ]
