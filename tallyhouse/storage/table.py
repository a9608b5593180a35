"""Versioned tables, stored as Parquet directories plus a manifest that lists the current ones.

    <table>/data/write=<id>/[period=<date>/]part-*.parquet
    <table>/manifests/<version>.json

Overwriting a Parquet directory in place deletes the old rows before the new ones exist. Here Spark always writes
to a new directory and the manifest is committed last, so a failed job changes nothing and readers never see a
partial write. Partition discovery and pruning are left to Spark.
"""

import dataclasses
import json
from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.storage import files


def partition_by_day(column: str) -> str:
    """Return the SQL expression for a daily ``period`` partition column. Updates rewrite whole partitions."""
    return f"cast({column} AS date)"


def partition_by_month(column: str) -> str:
    """Like :func:`partition_by_day`, but with one partition per month."""
    return f"trunc({partition_by_day(column)}, 'month')"


DAILY_PARTITIONING = partition_by_day("sale_date")
MONTHLY_PARTITIONING = partition_by_month("sale_date")
# The partition value for rows with a null date, and for all rows of an unpartitioned table.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Thresholds for writing without a shuffle: the maximum average files per task and minimum average rows per file.
_FILES_PER_TASK, _ROWS_PER_FILE = 16, 20_000

# Directories published by this application, keyed by table path. No other published directories are ever deleted.
_published_dirs: dict[str, list[files.ManagedDirectory]] = {}


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at one version. Version 0 means unpublished.

    ``folders`` maps each directory to its current partitions. ``written`` holds the metrics observed during this
    version's write. ``notes`` holds metadata that lets jobs commit their progress atomically with their data.
    """

    types: Mapping[str, str]
    partitioning: str | None = None
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    written: Mapping[str, Any] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    version: int = 0

    def mentions(self, directory: str) -> bool:
        """Return whether ``folders`` or ``notes`` references the directory. Relies on its name being unique."""
        return directory.rpartition("/")[2] in f"{list(self.folders)}{self.notes}"


def to_ddl_schema(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], types: Mapping[str, str]
) -> DataFrame:
    """Read the given columns from Parquet directories. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return (
            spark.range(1)
            .select(
                *(
                    F.lit(None).cast(data_type).alias(name)
                    for name, data_type in types.items()
                )
            )
            .limit(0)
        )
    return (
        spark.read.schema(to_ddl_schema(types))
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )


def repartition_by_period(df: DataFrame, partitioning: str) -> DataFrame:
    """Add the ``period`` column, rebalance by it and sort within partitions for writing."""
    # Rebalancing coalesces small partitions into few files and splits a skewed one across many tasks.
    rebalanced_df = df.withColumn("period", F.expr(partitioning)).hint(
        "rebalance", "period"
    )
    # Sorting each file by its first column enables data skipping for ID lookups.
    return rebalanced_df.sortWithinPartitions("period", rebalanced_df[0])


class Table:
    """A versioned table that supports one writer at a time.

    Columns in ``types`` are matched by name and cast on every write, and read as null from files that
    predate them; any other columns are stored after them. Without ``partitioning``, a full overwrite
    keeps the table's existing partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str] | None = None,
        partitioning: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._types = dict(types or {})
        self._partitioning = partitioning
        self._unpublished: list[files.ManagedDirectory] = []

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, or an empty one at version 0 if the table has never been written."""
        manifest_path = files.find_last_file(
            self.spark, f"{self.path}/manifests", "*.json"
        )
        if manifest_path is None:
            return Snapshot(self._types, self._partitioning)
        manifest = json.loads(files.read_text(self.spark, manifest_path))
        return Snapshot(**manifest | {"types": self._types | manifest["types"]})

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return self.snapshot().version > 0

    def require(self) -> Self:
        """Return this table, or raise if it does not exist. Use where treating a missing table as empty is unsafe."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} has not been built yet")
        return self

    def path_of(self, directory: str) -> str:
        """Resolve a directory listed in a snapshot to its full path. Only attached ones are outside the table."""
        return directory if ":/" in directory else f"{self.path}/{directory}"

    def read(
        self, snapshot: Snapshot | None = None, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Read ``snapshot`` or the latest version, optionally limited to the partitions in ``periods``.

        A table that has never been written reads as empty. Any other problem, such as a missing directory, raises.
        """
        snapshot = snapshot or self.snapshot()
        selected_partitions = [
            (directory, period)
            for directory, dir_periods in snapshot.folders.items()
            for period in dir_periods
            if periods is None or period in periods
        ]
        paths = list(
            dict.fromkeys(
                self.path_of(directory) for directory, _ in selected_partitions
            )
        )
        if not (paths and snapshot.partitioning):
            return read_parquet_dirs(self.spark, paths, snapshot.types)
        if periods is not None:
            paths = [
                f"{self.path_of(directory)}/period={period}"
                for directory, period in selected_partitions
            ]
        reader = self.spark.read.schema(
            to_ddl_schema({**snapshot.types, "write": "string", "period": "date"})
        )
        partition_literals = ", ".join(
            f"'{directory}/{period}'" for directory, period in selected_partitions
        )
        with files.listing_in_one_wave(self.spark):
            df = reader.option("basePath", f"{self.path}/data").parquet(*paths)
        df = df.filter(
            f"concat('data/write=', write, '/', nvl(string(period), '{DEFAULT_PARTITION}')) IN ({partition_literals})"
        )
        if snapshot.partitioning == DAILY_PARTITIONING:
            # Deriving sale_date from the partition column enables partition pruning for any filter on it.
            df = df.withColumn("sale_date", F.col("period"))
        return df.drop("write", "period")

    def new_folder(self, parent: str = "data") -> str:
        """Create a directory for the next version. Under ``data``, it is deleted once no live version references it."""
        self._unpublished.append(
            files.ManagedDirectory(self.spark, f"{self.path}/{parent}", "write=id")
        )
        return self._unpublished[-1].path.removeprefix(f"{self.path}/")

    def can_mirror(self, source: Snapshot, base: Snapshot | None = None) -> bool:
        """Return whether ``source`` is a single write partitioned like this table, so needs no shuffle. Reads no rows."""
        return (
            len(source.folders) == 1
            and source.partitioning is not None
            and source.partitioning == self._layout(base)
        )

    def lies_by_period(self, df: DataFrame, base: Snapshot | None = None) -> bool:
        """Return whether writing ``df`` without a shuffle would produce reasonably sized files. Scans its dates."""
        if not (partitioning := self._layout(base)):
            return False
        task_periods_df = df.select(
            F.spark_partition_id().alias("task"), F.expr(partitioning).alias("period")
        )
        aggregates = F.count("*"), F.count_distinct("task"), F.sum("count")
        ((num_files, num_tasks, num_rows),) = (
            task_periods_df.groupBy("task", "period").count().agg(*aggregates).collect()
        )
        return num_files > 0 and num_files <= min(
            num_tasks * _FILES_PER_TASK, num_rows / _ROWS_PER_FILE
        )

    def stage(
        self,
        df: DataFrame,
        base: Snapshot | None = None,
        measures: Mapping[str, Column] | None = None,
        parent: str = "data",
        arranged: bool = False,
    ) -> Snapshot:
        """Write ``df`` without publishing it. To extend a snapshot, pass it as ``base`` to match its partitioning.

        ``row_count`` and the aggregates in ``measures`` are computed during the write. Set ``arranged`` to skip the
        shuffle and sort when the rows are already clustered by partition (see :meth:`lies_by_period`).
        """
        partitioning = self._layout(base)
        declared_columns = (
            F.col(name).cast(data_type) for name, data_type in self._types.items()
        )
        df = df.select(
            *declared_columns, *(name for name in df.columns if name not in self._types)
        )
        types = dict(df.dtypes)
        if partitioning and arranged:
            df = df.withColumn("period", F.expr(partitioning))
        elif partitioning:
            df = repartition_by_period(df, partitioning)

        observation = Observation()
        staging_dir = self.new_folder(parent)
        path = self.path_of(staging_dir)
        metrics = {"row_count": F.count("*"), **(measures or {})}
        df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        if partitioning:
            with (
                files.writing_without_sort(df.sparkSession, 2 * _FILES_PER_TASK)
                if arranged
                else nullcontext()
            ):
                df.write.parquet(path, "append", "period")
            periods = [
                unquote(name).removeprefix("period=")
                for name in files.list_subdirs(self.spark, path)
            ]
        else:
            df.write.parquet(path, "append")
            periods = [DEFAULT_PARTITION]
        return Snapshot(
            types,
            partitioning,
            {staging_dir: periods} if periods else {},
            written=observation.get,
        )

    def discard_staged(self) -> None:
        """Delete the directories this instance has staged since it last published."""
        while self._unpublished:
            self._unpublished.pop().remove()

    def publish(
        self, staged: Snapshot, notes: Mapping[str, Any] | None = None
    ) -> Snapshot:
        """Publish the staged rows as a full overwrite of the table."""
        return self._succeed(
            self.snapshot(), dataclasses.replace(staged, notes=notes or {})
        )

    def extend(
        self,
        base: Snapshot,
        staged: Snapshot,
        notes: Mapping[str, Any] | None = None,
        replacing: Collection[str] = (),
    ) -> Snapshot:
        """Append the staged rows to ``base``, overwriting the partitions in ``replacing`` and merging in ``notes``.

        Raises ``FileExistsError`` if another job has published since ``base`` was read.
        """
        retained = {
            directory: [period for period in periods if period not in replacing]
            for directory, periods in base.folders.items()
        }
        periods_by_dir = {
            directory: periods
            for directory, periods in (retained | dict(staged.folders)).items()
            if periods
        }
        types = {**base.types, **staged.types}
        merged_notes = {**base.notes, **(notes or {})}
        return self._succeed(
            base,
            Snapshot(
                types, base.partitioning, periods_by_dir, staged.written, merged_notes
            ),
        )

    def replace(
        self, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> Snapshot:
        """Overwrite the table with ``df``, creating the table if it does not exist."""
        return self.publish(self.stage(df), notes)

    def append(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> Snapshot:
        """Append ``df`` to the table, creating the table if it does not exist."""
        base = self.snapshot()
        return self.extend(base, self.stage(df, base), notes)

    def attach(self, path: str) -> Snapshot:
        """Register existing files as the table's content without copying them. They must have the declared columns."""
        return self.publish(
            Snapshot(
                self._types,
                folders={files.qualify_path(self.spark, path): [DEFAULT_PARTITION]},
            )
        )

    def _layout(self, base: Snapshot | None) -> str | None:
        return (
            base.partitioning
            if base
            else self._partitioning or self.snapshot().partitioning
        )

    def _succeed(self, previous: Snapshot, new_snapshot: Snapshot) -> Snapshot:
        """Publish the next version. The previous one is retained for in-flight queries."""
        published = dataclasses.replace(new_snapshot, version=previous.version + 1)
        staged_dirs, self._unpublished = self._unpublished, []
        manifest = json.dumps(asdict(published), default=str)
        files.create_text(
            self.spark, f"{self.path}/manifests/{published.version:08d}.json", manifest
        )

        managed_dirs = _published_dirs.setdefault(self.path, [])
        managed_dirs += (
            directory
            for directory in staged_dirs
            if directory.path.startswith(f"{self.path}/data/")
        )
        for directory in managed_dirs.copy():
            if not (
                published.mentions(directory.path) or previous.mentions(directory.path)
            ):
                managed_dirs.remove(directory)
                directory.remove()
        return published
