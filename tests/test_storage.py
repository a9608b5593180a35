"""Tests for table storage, incremental updates and scratch directories."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import SALE_TYPES
from tallyhouse.storage.files import listing_in_one_wave
from tallyhouse.storage.scratch import materialize, scratch_scope, get_shared_dir
from tallyhouse.storage.table import DAILY_PARTITIONING, Table
from tallyhouse.storage.updates import (
    upsert_increments,
    compact_partitions,
    insert_new_rows,
    replace_rows,
)
from tallyhouse.storage.warehouse import Warehouse
from tests.rows import day, get_files_by_date, sale, make_sales_df, values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "sales"), SALE_TYPES, DAILY_PARTITIONING)


def test_missing_table_reads_as_empty_with_schema(table):
    assert (table.exists(), table.read().count(), dict(table.read().dtypes)) == (
        False,
        0,
        SALE_TYPES,
    )


def test_read_raises_when_data_path_is_missing(table, tmp_path):
    table.attach(str(tmp_path / "nowhere"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read()


def test_columns_are_matched_by_name_and_cast(spark, table):
    df = (
        make_sales_df(spark, [sale(1)])
        .withColumn("quantity", F.lit("3"))
        .withColumn("note", F.lit("kept"))
    )
    table.replace(df.select(*reversed(df.columns)))
    assert table.read().dtypes == [*SALE_TYPES.items(), ("note", "string")]
    assert values(table.read()) == [(1, day(1), "Kettle", "EMEA", 3, "10.00", "kept")]


def test_failed_or_uncommitted_write_preserves_existing_rows(spark, table):
    table.replace(make_sales_df(spark, [sale(1)]))
    failing_df = (
        make_sales_df(spark, [sale(2)])
        .repartition(1)
        .withColumn("product", F.raise_error("lost").cast("string"))
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(failing_df)
    table.stage(make_sales_df(spark, [sale(3)]))
    assert values(table.read(), "sale_id") == [1]


def test_reads_use_snapshot_isolation(spark, table):
    table.replace(make_sales_df(spark, [sale(1)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("sale_id", F.col("sale_id") + 1))
    assert (values(snapshot_df, "sale_id"), values(table.read(), "sale_id")) == (
        [1],
        [2],
    )


def test_update_from_stale_snapshot_is_rejected(spark, table):
    base_snapshot = table.replace(make_sales_df(spark, [sale(1)]))
    table.append(make_sales_df(spark, [sale(2)]))
    with pytest.raises(FileExistsError):
        table.extend(
            base_snapshot, table.stage(make_sales_df(spark, [sale(3)]), base_snapshot)
        )
    assert values(table.read(), "sale_id") == [1, 2]


def test_replace_rows_rewrites_only_partitions_with_replaced_rows(
    spark, table, tmp_path
):
    base_snapshot = table.replace(
        make_sales_df(
            spark, [sale(1, on=1), sale(2, on=2), sale(3, on=3), sale(4, on=3)]
        )
    )
    files_before = get_files_by_date(table.read())
    updates_df = make_sales_df(spark, [sale(2, on=1), sale(3, on=9)])

    replace_rows(
        table,
        base_snapshot,
        table.read().filter("sale_id IN (2, 3)"),
        updates_df,
        "sale_id",
    )

    files_after = get_files_by_date(table.read())
    unused_paths = Warehouse(spark, str(tmp_path)).unused_paths()
    assert values(table.read(), "sale_id", "sale_date") == [
        (1, day(1)),
        (2, day(1)),
        (3, day(9)),
        (4, day(3)),
    ]
    assert [
        sale_date
        for sale_date in files_before
        if files_before[sale_date] & files_after.get(sale_date, set())
    ] == [day(1)]
    assert [Path(path).name for path in unused_paths] == [
        "period=2026-01-02",
        "period=2026-01-03",
    ]


def test_date_range_filter_prunes_partitions(spark, table, plan_of):
    table.replace(
        make_sales_df(spark, [sale(i, on=i) for i in range(1, 6)] + [sale(6, on=None)])
    )
    filtered_df = table.read().filter(F.col("sale_date").between(day(2), day(3)))
    assert re.search(
        r"PartitionFilters: .*period#\d+ >= 2026-01-02.*period#\d+ <= 2026-01-03",
        plan_of(filtered_df),
    )
    assert (
        values(filtered_df, "sale_id"),
        values(table.read().filter("sale_date IS NULL"), "sale_id"),
    ) == ([2, 3], [6])


def test_partition_discovery_uses_default_parallelism_unless_configured(spark):
    session = spark.newSession()
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with listing_in_one_wave(session):
        assert int(session.conf.get(conf_key)) == spark.sparkContext.defaultParallelism
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, 77)
    with listing_in_one_wave(session):
        assert session.conf.get(conf_key) == "77"
    assert session.conf.get(conf_key) == "77"


def test_insert_new_rows_is_idempotent(spark, table, tmp_path):
    insert_new_rows(table, make_sales_df(spark, [sale(1), sale(1)]), "sale_id")
    for _ in range(2):
        insert_new_rows(table, make_sales_df(spark, [sale(1), sale(2)]), "sale_id")
    assert (values(table.read(), "sale_id"), table.snapshot().version) == ([1, 2], 2)
    assert Warehouse(spark, str(tmp_path)).unused_paths() == []


def test_upsert_increments_adds_to_existing_rows_and_inserts_new_keys(spark, tmp_path):
    totals_table = Table(
        spark, str(tmp_path / "totals"), partitioning=DAILY_PARTITIONING
    )
    for days in ([1, 2], [2, 3]):
        increments_df = make_sales_df(
            spark, [sale(0, on=day_number) for day_number in days]
        ).select("sale_date", "quantity")
        upsert_increments(totals_table, increments_df, ["sale_date"])
    assert values(totals_table.read()) == [(day(1), 1), (day(2), 2), (day(3), 1)]


def test_appends_preserve_existing_files_until_compaction(spark, table):
    data_files = set()
    for i in range(1, 7):
        assert table.append(make_sales_df(spark, [sale(i)])).version == i
        assert data_files < (data_files := set(table.read().inputFiles()))
    compact_partitions(table)
    assert (values(table.read(), "sale_id"), len(table.read().inputFiles())) == (
        [1, 2, 3, 4, 5, 6],
        1,
    )


def test_replace_deletes_only_its_own_superseded_directories(spark, table):
    (Path(table.path) / "data/write=of-another-run").mkdir(parents=True)
    for sale_id in range(10):
        table.replace(make_sales_df(spark, [sale(sale_id)]))
    remaining_dirs = [path.name for path in (Path(table.path) / "data").iterdir()]
    assert (
        len(remaining_dirs) == 3
        and "write=of-another-run" in remaining_dirs
        and values(table.read(), "sale_id") == [9]
    )


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone else's").touch()
    assert get_shared_dir(session) == str(tmp_path)

    with scratch_scope():
        scratch_file = Path(
            urlparse(materialize(session.range(3)).inputFiles()[0]).path
        )
        assert scratch_file.is_relative_to(tmp_path) and scratch_file.exists()

    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]
