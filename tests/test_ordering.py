"""Tests that ranks and running totals computed across range partitions match standard window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_dense_rank, with_running_totals
from tests.rows import values


@pytest.fixture(params=[2, 13])
def rows(request, spark):
    """Return skewed data: one team has most rows and half of those share a score, so both span several partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session.range(600).selectExpr(
        "id",
        "CASE WHEN id % 5 > 0 THEN 'big' WHEN id % 2 = 0 THEN NULL ELSE string(id % 7) END AS team",
        "CASE WHEN id % 2 = 1 THEN 50 ELSE pmod(hash(id), 100) END AS score",
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_dense_rank(rows, groups):
    expected_df = rows.withColumn(
        "rank",
        F.dense_rank().over(Window.partitionBy(*groups).orderBy(F.desc("score"))),
    )
    ranked_df = with_dense_rank(rows, "score", "id", groups)
    assert ranked_df.dtypes == expected_df.dtypes
    assert values(ranked_df) == values(expected_df)


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_running_totals(rows, groups):
    window = Window.partitionBy(*groups).orderBy("score", "id")
    rare_flag = (F.col("id") % 97 == 0).cast("int")
    expected_df = rows.withColumns(
        {"number": F.row_number().over(window), "rare": F.sum(rare_flag).over(window)}
    )
    assert values(
        with_running_totals(
            rows, ["score", "id"], groups, number=F.lit(1), rare=rare_flag
        )
    ) == values(expected_df)


def test_dense_rank_avoids_partition_skew_when_all_rows_tie(spread_spark):
    ranked_df = with_dense_rank(
        spread_spark.range(4000).selectExpr("id", "id * 0 AS score"), "score", "id"
    )
    partition_counts_df = (
        spread_spark.read.parquet(*ranked_df.inputFiles()).groupBy("_slice").count()
    )
    assert values(ranked_df.select("rank").distinct()) == [1]
    assert max(values(partition_counts_df, "count")) < 1500
