"""The warehouse: the four layers, their auxiliary tables and the run history under one root directory."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.contracts.sales import BRONZE, LAYERS, SALE_TYPES, SILVER
from tallyhouse.storage import files
from tallyhouse.storage.history import RunHistory
from tallyhouse.storage.layer import JOURNAL, Layer
from tallyhouse.storage.scratch import create_scratch_dir
from tallyhouse.storage.table import MONTHLY_PARTITIONING, Table

# Directories that never contain nested tables.
_EXCLUDED_DIRS = ("data", "manifests", "checkpoints", "run_history", "runs", JOURNAL)


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at a directory on any file system that Spark can write to.

    ``partitioning`` applies to bronze and silver on their next overwrite. Leave it unset for a warehouse
    that only gets full refreshes, so that sales load without a shuffle. Use ``DAILY_PARTITIONING`` or
    ``MONTHLY_PARTITIONING`` for one that receives merges and backfills.
    """

    spark: SparkSession
    root: str
    partitioning: str | None = None

    @classmethod
    def temporary(
        cls, spark: SparkSession, partitioning: str | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage."""
        return cls(spark, create_scratch_dir(spark, "warehouse"), partitioning)

    def layer(self, name: str, **lineage_types: str) -> Layer:
        """Return the named layer, with its contract's columns followed by any columns in ``lineage_types``."""
        partitioning = self.partitioning if name in (BRONZE, SILVER) else None
        return Layer(
            self.spark,
            f"{self.root}/{name}",
            LAYERS[name].types | lineage_types,
            partitioning,
        )

    def table(
        self,
        name: str,
        types: Mapping[str, str] | None = None,
        partitioning: str | None = None,
    ) -> Table:
        """Return an auxiliary table, such as a quarantine or report. Without ``types``, it uses the written schema."""
        return Table(self.spark, f"{self.root}/{name}", types, partitioning)

    @property
    def bronze(self) -> Layer:
        """The bronze layer: every sale as received."""
        return self.layer(BRONZE)

    @property
    def silver(self) -> Layer:
        """The silver layer: the sales that count as revenue."""
        return self.layer(SILVER)

    @property
    def archive(self) -> Table:
        """The archive of sales that have expired from bronze."""
        return self.table("archive", SALE_TYPES, MONTHLY_PARTITIONING)

    @property
    def history(self) -> RunHistory:
        """The run history of all layer builds."""
        return RunHistory(self.spark, f"{self.root}/run_history")

    def unused_paths(self) -> list[str]:
        """List directories that no table's latest snapshot references. Jobs never delete another run's directories."""
        unreferenced_paths = []
        dirs_to_visit = [self.root.rstrip("/")]
        while dirs_to_visit:
            directory = dirs_to_visit.pop()
            subdirs = files.list_subdirs(self.spark, directory)
            if "data" in subdirs:
                unreferenced_paths += _find_unreferenced_dirs(
                    Table(self.spark, directory)
                )
            dirs_to_visit += (
                f"{directory}/{name}" for name in subdirs if name not in _EXCLUDED_DIRS
            )
        return sorted(unreferenced_paths)


def _find_unreferenced_dirs(table: Table) -> Iterator[str]:
    snapshot = table.snapshot()
    for directory in (
        f"data/{name}" for name in files.list_subdirs(table.spark, f"{table.path}/data")
    ):
        path = table.path_of(directory)
        if not snapshot.mentions(directory):
            yield path
        elif directory in snapshot.folders:
            live_partitions = {
                f"period={period}" for period in snapshot.folders[directory]
            }
            yield from (
                f"{path}/{name}"
                for name in files.list_subdirs(table.spark, path)
                if name not in live_partitions
            )
