"""Helpers for multi-stage jobs: checkpointing, intermediate file cleanup and distributed array sums."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, wraps
from typing import Concatenate, ParamSpec

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.texts import Columns
from tallyhouse.storage.files import ManagedDirectory
from tallyhouse.storage.scratch import create_scratch_dir, scratch_scope, get_shared_dir

Options = ParamSpec("Options")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

CELL_SCHEMA = "cell long, amount double"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files once a step's output is written, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _run_and_checkpoint(
    spark: SparkSession, checkpoint_dir: str, job: Callable[[], DataFrame]
) -> DataFrame:
    with scratch_scope(), _eager_shuffle_cleanup(spark):
        result = job()
        result.write.parquet(f"{checkpoint_dir}/rows")
    return spark.read.schema(result.schema).parquet(f"{checkpoint_dir}/rows")


def keeps_only_result(
    job: Callable[Concatenate[DataFrame, Options], DataFrame],
) -> Callable[Concatenate[DataFrame, Options], DataFrame]:
    """Run the decorated job eagerly, checkpoint its result in the shared directory and delete intermediate files."""

    @wraps(job)
    def wrapper(
        df: DataFrame, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        spark = df.sparkSession
        return _run_and_checkpoint(
            spark,
            create_scratch_dir(spark, "result"),
            partial(job, df, *args, **kwargs),
        )

    return wrapper


def run_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the named stages in order. Each reads the previous stage's checkpoint, which is deleted once consumed."""
    spark, (*upstream_stages, (last_name, last_stage)), checkpoint_dirs = (
        docs.sparkSession,
        stages,
        [],
    )
    try:
        for name, stage in upstream_stages:
            checkpoint_dirs.append(
                ManagedDirectory(spark, get_shared_dir(spark), f"tallyhouse-{name}")
            )
            docs = _run_and_checkpoint(
                spark, checkpoint_dirs[-1].path, partial(stage, spark, docs, data_dir)
            )
            if len(checkpoint_dirs) > 1:
                checkpoint_dirs.pop(0).remove()
        return _run_and_checkpoint(
            spark,
            create_scratch_dir(spark, last_name),
            partial(last_stage, spark, docs, data_dir),
        )
    finally:
        for checkpoint_dir in checkpoint_dirs:
            checkpoint_dir.remove()


def as_cells(partial_sums: np.ndarray) -> Columns:
    """Convert a task's array of partial sums to sparse ``CELL_SCHEMA`` rows."""
    flat_idx = np.flatnonzero(partial_sums)
    return {"cell": flat_idx, "amount": partial_sums.ravel()[flat_idx]}


def sum_cells(cells: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Aggregate per-task partial sums in a shuffle, so only one array of ``shape`` is collected to the driver."""
    sums = cells.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return total
