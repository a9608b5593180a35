"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet rather than cached. That survives the loss of executors, cuts the lineage,
and tells the planner their true size, so it broadcasts them only when they really are small.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.storage.files import ManagedDirectory

_scope: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory that is deleted when the enclosing :func:`scratch_scope`, or else the application, exits."""
    scratch_dir = ManagedDirectory(spark, get_shared_dir(spark), f"tallyhouse-{label}")
    scratch_dir.remove_at_exit()
    if (scoped_dirs := _scope.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block or decorated job on exit, so they do not accumulate.

    DataFrames used after the scope exits must not read from them.
    """
    scoped_dirs: list[ManagedDirectory] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that scans the written files."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get
