"""Helpers for counting the rows a job reads from Parquet files."""

from collections.abc import Callable, Iterator
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


def count_scanned_rows(job: Callable[[], object], *path_substrings: str) -> list[int]:
    """Run the job and return, per substring, how many rows its writes and collects read from matching paths."""
    original_write = DataFrameWriter.parquet
    original_collect = DataFrame.collect
    scan_metrics = {}

    def count_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        scan_metrics.update(_iter_scan_metrics(execution.executedPlan()))
        original_write(writer, *args, **kwargs)

    def collect_and_count(df: DataFrame) -> list:
        rows = original_collect(df)
        scan_metrics.update(_iter_scan_metrics(df._jdf.queryExecution().executedPlan()))
        return rows

    with patch.object(DataFrameWriter, "parquet", count_and_write):
        with patch.object(DataFrame, "collect", collect_and_count):
            job()
    return [
        sum(count for paths, count in scan_metrics.values() if substring in paths)
        for substring in path_substrings
    ]


def _iter_scan_metrics(plan) -> Iterator[tuple[int, tuple[str, int]]]:
    """Yield each scan's paths and row count, keyed by metric ID so a scan that populates a cache is counted once."""
    class_name = plan.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec":
        yield from _iter_scan_metrics(plan.executedPlan())
    elif class_name.endswith("QueryStageExec"):
        yield from _iter_scan_metrics(plan.plan())
    elif class_name == "InMemoryTableScanExec":
        yield from _iter_scan_metrics(plan.relation().cachedPlan())
    elif class_name == "FileSourceScanExec":
        metric = plan.metrics().apply("numOutputRows")
        yield metric.id(), (
            plan.relation().location().rootPaths().mkString(" "),
            metric.value(),
        )
    children = plan.children()
    for i in range(children.size()):
        yield from _iter_scan_metrics(children.apply(i))
