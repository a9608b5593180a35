"""Helpers for counting the rows a job shuffles."""

from collections.abc import Callable
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

LARGE_ROW_COUNT = 120_000


def make_large_sales_df(spark: SparkSession) -> DataFrame:
    """Generate two months of synthetic sales, ordered by date and priced at 10.00 each."""
    return spark.range(LARGE_ROW_COUNT, numPartitions=2).selectExpr(
        "id AS sale_id",
        f"date_add(DATE '2025-07-01', int(id * 62 DIV {LARGE_ROW_COUNT})) AS sale_date",
        "string(id % 7) AS product",
        "'EMEA' AS region",
        "1 AS quantity",
        "CAST(10 + id DIV 1000000 AS decimal(10,2)) AS unit_price",
    )


def count_shuffled_rows(column: str, job: Callable[[], object]) -> int:
    """Run the job and count the rows in shuffles that include ``column``, summed over all of its Parquet writes."""
    original_write = DataFrameWriter.parquet
    counts = []

    def count_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        counts.append(_count_shuffled_rows_in_plan(execution.executedPlan(), column))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", count_and_write):
        job()
    return sum(counts)


def _count_shuffled_rows_in_plan(plan, column: str) -> int:
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return _count_shuffled_rows_in_plan(plan.executedPlan(), column)
    if node_name.endswith("QueryStage"):
        return _count_shuffled_rows_in_plan(plan.plan(), column)
    children = plan.children()
    upstream_count = sum(
        _count_shuffled_rows_in_plan(children.apply(i), column)
        for i in range(children.size())
    )
    if node_name == "Exchange" and column in list(plan.schema().fieldNames()):
        return upstream_count + plan.metrics().apply("shuffleRecordsWritten").value()
    return upstream_count
