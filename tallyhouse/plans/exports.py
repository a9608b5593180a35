"""Export layers and listings for external consumers as JSON Lines, under ``exports/`` in the warehouse.

A layer that has not been built yet produces an empty export.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import DAILY_SUMMARY, LAYERS, TOP_PRODUCTS
from tallyhouse.operators import listings
from tallyhouse.storage import files
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.table import to_ddl_schema
from tallyhouse.storage.warehouse import Warehouse

_THIS_RUN = uuid4().hex


@dataclass(frozen=True)
class Export:
    """An exported directory of JSON Lines files. Sorting the files by name gives the record order.

    ``total_rows`` is the layer's full row count when the export is only a sample.
    """

    path: str
    types: Mapping[str, str]
    count: int
    total_rows: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records with the export's schema, failing on any malformed line."""
        return spark.read.json(self.path, to_ddl_schema(self.types), mode="FAILFAST")

    def read_with_text(self, spark: SparkSession) -> DataFrame:
        """Like :meth:`read`, but include the raw JSON line in a ``record`` column."""
        parsed = F.from_json("value", to_ddl_schema(self.types), {"mode": "FAILFAST"})
        lines = spark.read.text(self.path).select(
            parsed.alias("parsed"), F.col("value").alias("record")
        )
        return lines.select("parsed.*", "record")


def export_records(
    warehouse: Warehouse, name: str, rows: DataFrame, total_rows: int | None = None
) -> Export:
    """Write one JSON object per row to ``exports/<name>``, replacing any previous export.

    Dates are written as ``yyyy-MM-dd`` strings and amounts as exact numbers. The ``_EXPORT`` file holds the
    record count and schema. Output is staged first, so consumers never see a partial export. The previous
    export is deleted if this process wrote it; otherwise it is left unreferenced in the staging directory.
    """
    spark = warehouse.spark
    root = f"{warehouse.root.rstrip('/')}/exports"
    observation = Observation()
    staging = files.ManagedDirectory(spark, f"{root}/data", name)
    observed = rows.observe(observation, F.count("*").alias("records"))
    observed.write.option("ignoreNullFields", False).json(f"{staging.path}/next")
    export = Export(
        f"{root}/{name}", dict(rows.dtypes), observation.get["records"], total_rows
    )
    files.create_text(
        spark,
        f"{staging.path}/next/_EXPORT",
        json.dumps(asdict(export) | {"made_by": _THIS_RUN}),
    )

    keep_previous = False
    if files.exists(spark, export.path):
        metadata_path = f"{export.path}/_EXPORT"
        keep_previous = not (
            files.exists(spark, metadata_path)
            and _THIS_RUN in files.read_text(spark, metadata_path)
        )
        files.rename(spark, export.path, f"{staging.path}/previous")
    files.rename(spark, f"{staging.path}/next", export.path)
    if not keep_previous:
        staging.remove()
    return export


def export_layer(warehouse: Warehouse, layer: str) -> Export:
    """Export a full layer with the columns defined in its contract."""
    return export_records(
        warehouse, layer, warehouse.layer(layer).read().select(*LAYERS[layer].columns)
    )


def serve_latest_days(warehouse: Warehouse, rows: int = 30) -> Export:
    """Export the latest rows of the stored daily summary, newest first."""
    latest = listings.latest_days(warehouse.layer(DAILY_SUMMARY).read(), rows)
    return export_records(warehouse, "latest_days", latest.orderBy("position"))


@scratch_scope()
def serve_leaderboard(warehouse: Warehouse) -> Export:
    """Export the full stored product ranking in rank order."""
    leaderboard = listings.leaderboard(warehouse.layer(TOP_PRODUCTS).read())
    return export_records(warehouse, "leaderboard", leaderboard.orderBy("position"))


def serve_bronze_sample(warehouse: Warehouse, rows: int = 5) -> Export:
    """Export the bronze sales with the lowest ids, along with the total row count of the same snapshot."""
    bronze = warehouse.bronze.read()
    return export_records(
        warehouse, "bronze_sample", listings.bronze_sample(bronze, rows), bronze.count()
    )
