"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and crashes."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.contracts.sales import (
    BRONZE,
    DAILY_SUMMARY,
    LAYERS,
    SILVER,
    TOP_PRODUCTS,
)
from tallyhouse.operators.gold import daily_summary, top_products
from tallyhouse.plans.audits import require_consistency
from tallyhouse.plans.corrections import IGNORED_CHANGES, fold_revisions, merge_changes
from tallyhouse.plans.incremental import sync_gold
from tallyhouse.plans.refresh import refresh
from tallyhouse.queries import streams
from tallyhouse.queries.common import (
    CHANGE_VIEWS,
    LIVE_VIEW,
    TYPED_VIEW,
    warehouse_with_silver,
)
from tallyhouse.sources.inputs import stream_with_schema, stream_input
from tallyhouse.sources.synthetic import generate_sales
from tallyhouse.storage.layer import has_revisions
from tallyhouse.storage.table import DAILY_PARTITIONING, MONTHLY_PARTITIONING
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import layers, monitors
from tallyhouse.streaming.runner import CheckpointMismatch
from tests import awkward
from tests.comparison import assert_results_equal, run_sql, fetch_sql_rows
from tests.failures import crash_on_publish
from tests.rows import (
    at,
    change,
    day,
    delete,
    delivered,
    make_df,
    live,
    count_rows_on_disk,
    sale,
    make_sales_df,
    values,
    write_file,
)


class StreamJobSpec(NamedTuple):
    start: object
    source: str
    table: str
    sql: str
    other_table: str | None = None
    needs_silver: bool = False


JOBS = {
    "bronze": StreamJobSpec(
        layers.load_bronze, "raw_sales", BRONZE, streams.STREAM_LOAD_BRONZE_SQL
    ),
    "silver": StreamJobSpec(
        layers.load_silver, "sale_feed", SILVER, streams.STREAM_SILVER_SALES_SQL
    ),
    "changes": StreamJobSpec(
        layers.merge_changes,
        "sale_changes",
        SILVER,
        streams.STREAM_MERGE_CHANGES_SQL,
        needs_silver=True,
    ),
    "daily": StreamJobSpec(
        layers.update_daily_summary,
        "sale_feed",
        DAILY_SUMMARY,
        streams.STREAM_DAILY_SUMMARY_SQL,
        SILVER,
    ),
    "products": StreamJobSpec(
        layers.update_top_products,
        "sale_feed",
        TOP_PRODUCTS,
        streams.STREAM_TOP_PRODUCTS_SQL,
        SILVER,
    ),
    "warehouse": StreamJobSpec(
        layers.update_warehouse,
        "sale_feed",
        TOP_PRODUCTS,
        streams.STREAM_TOP_PRODUCTS_SQL,
        SILVER,
    ),
    "regions": StreamJobSpec(
        monitors.track_region_revenue,
        "sale_feed",
        monitors.REGION_REVENUE,
        streams.STREAM_REGION_REVENUE_SQL,
        f"{monitors.REGION_REVENUE}/seen/{monitors.REGION_REVENUE}",
    ),
    "quality": StreamJobSpec(
        monitors.monitor_quality,
        "sale_feed",
        monitors.FEED_QUALITY,
        streams.STREAM_QUALITY_MONITOR_SQL,
        f"{monitors.FEED_QUALITY}/seen/{monitors.FEED_QUALITY}",
    ),
    "gaps": StreamJobSpec(
        monitors.detect_gaps,
        "sale_feed",
        monitors.FEED_GAPS,
        streams.STREAM_FEED_GAPS_SQL,
    ),
    "alerts": StreamJobSpec(
        monitors.alert_on_prices,
        "sale_feed",
        monitors.PRICE_ALERTS,
        streams.STREAM_PRICE_ALERTS_SQL,
        needs_silver=True,
    ),
}


def run_with_crashes(
    spark, data_dir: str, landing: Path, job: StreamJobSpec
) -> Warehouse:
    """Run the job over three input files, injecting a crash and restarting on both the second and the third."""
    if job.needs_silver:
        warehouse = warehouse_with_silver(spark, data_dir, MONTHLY_PARTITIONING)
    else:
        warehouse = Warehouse.temporary(spark, MONTHLY_PARTITIONING)
    rows = awkward.generate_tables()[job.source]

    def process_available_files() -> None:
        job.start(
            warehouse, stream_with_schema(spark, str(landing), job.source)
        ).awaitTermination()

    table_paths = (
        f"{Path(warehouse.root).name}/{name}"
        for name in (job.table, job.other_table or job.table)
    )
    for file_index, crash_point in enumerate([None, *table_paths]):
        write_file(landing / f"{file_index}.parquet", job.source, rows[file_index::3])
        if crash_point:
            with crash_on_publish(crash_point), pytest.raises(
                StreamingQueryException, match="crashed"
            ):
                process_available_files()
        process_available_files()
    return warehouse


@pytest.fixture(scope="module")
def warehouses(spark, data_dirs, tmp_path_factory):
    """Run all jobs concurrently and return futures for the resulting warehouses, keyed by job name."""
    with ThreadPoolExecutor(max_workers=len(JOBS)) as pool:
        return {
            name: pool.submit(
                run_with_crashes,
                spark,
                data_dirs["awkward"],
                tmp_path_factory.mktemp(name),
                job,
            )
            for name, job in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_records_are_processed_exactly_once(warehouses, data_dirs, name):
    expected = run_sql(JOBS[name].sql, data_dirs["awkward"])
    warehouse = warehouses[name].result()
    table_name = JOBS[name].table
    output_table = (
        warehouse.layer(table_name)
        if table_name in LAYERS
        else warehouse.table(table_name)
    )
    assert_results_equal(output_table.read().select(*expected.column_names), expected)


@pytest.mark.parametrize("name", ["bronze", "changes"])
def test_compacting_revisions_into_base_files_preserves_rows(
    warehouses, data_dirs, name
):
    expected = run_sql(JOBS[name].sql, data_dirs["awkward"])
    warehouse = warehouses[name].result()
    assert not has_revisions(fold_revisions(warehouse.layer(JOBS[name].table)))
    assert_results_equal(
        warehouse.table(JOBS[name].table).read().select(*expected.column_names),
        expected,
    )


@pytest.mark.parametrize(
    "name", ["bronze", "silver", "daily", "products", "regions", "quality"]
)
def test_replay_after_checkpoint_loss_is_idempotent_or_raises(
    spark, warehouses, data_dirs, name
):
    job = JOBS[name]
    warehouse = warehouses[name].result()
    root = Path(urlparse(warehouse.root).path)
    (root / "checkpoints").rename(root / "lost_checkpoints")
    replay_stream = stream_input(spark, data_dirs["awkward"], job.source)
    if name in ("bronze", "regions", "quality"):
        with pytest.raises(CheckpointMismatch, match="restore that checkpoint"):
            job.start(warehouse, replay_stream)
    else:
        job.start(warehouse, replay_stream).awaitTermination()
        assert_results_equal(
            warehouse.layer(job.table).read(), run_sql(job.sql, data_dirs["awkward"])
        )


def test_interleaved_streaming_and_batch_jobs_keep_warehouse_consistent(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), DAILY_PARTITIONING)
    file_counter = count()

    def ingest_rows(start_query, rows: list[dict], source: str = "sale_feed") -> None:
        write_file(tmp_path / source / f"{next(file_counter)}.parquet", source, rows)
        start_query(
            warehouse, stream_with_schema(spark, str(tmp_path / source), source)
        ).awaitTermination()

    refresh(warehouse, make_sales_df(spark, [sale(10)]))
    ingest_rows(layers.load_silver, [live(1), live(2), live(10)])
    sync_gold(warehouse, DAILY_SUMMARY)
    ingest_rows(layers.update_daily_summary, [live(3, product="Ladder")])
    sync_gold(warehouse, DAILY_SUMMARY)
    assert values(warehouse.layer(DAILY_SUMMARY).read(), "daily_revenue") == [
        "10.00",
        "30.00",
    ]
    corrections = [delete(1, 1, minute=9), change(2, 2, minute=9, on=5), delete(3, 4)]
    merge_changes(warehouse, make_df(spark, "sale_changes", corrections), SILVER)
    ingest_rows(
        layers.merge_changes,
        [change(4, 1), change(5, 3, on=6, quantity=2), delete(6, 5)],
        "sale_changes",
    )
    ingest_rows(
        layers.update_top_products, [live(sale_id) for sale_id in (1, 2, 4, 5, 6)]
    )
    merge_changes(
        warehouse, make_df(spark, "sale_changes", [change(7, 10, quantity=3)]), SILVER
    )
    sync_gold(warehouse, TOP_PRODUCTS)
    ingest_rows(layers.update_daily_summary, [live(1)])

    silver_df = warehouse.silver.read()
    sales = values(silver_df, "sale_id", "sale_date", "quantity")
    assert sales == [(2, day(5), 1), (3, day(6), 2), (6, day(91), 1), (10, day(1), 3)]
    assert values(warehouse.layer(DAILY_SUMMARY).read()) == values(
        daily_summary(silver_df)
    )
    assert values(warehouse.layer(TOP_PRODUCTS).read()) == values(
        top_products(silver_df)
    )
    require_consistency(warehouse)


@pytest.mark.parametrize("size", [1000, 50_000])
def test_revision_batch_writes_only_changed_rows(spark, tmp_path, size):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), MONTHLY_PARTITIONING)
    sale_ids = range(1, size, size // 100)
    refresh(warehouse, generate_sales(spark, size), stop_after=SILVER)
    batches = [
        (
            layers.merge_changes,
            SILVER,
            "sale_changes",
            [change(sale_id, sale_id, quantity=99) for sale_id in sale_ids],
        ),
        (
            layers.load_bronze,
            BRONZE,
            "raw_sales",
            [
                delivered(sale_id, 1, str(sale_id), quantity="99")
                for sale_id in sale_ids
            ],
        ),
    ]
    for start_query, layer, source, rows in batches:
        count_before = count_rows_on_disk(warehouse.root)
        input_path = write_file(tmp_path / f"{source}.parquet", source, rows)
        start_query(
            warehouse, stream_with_schema(spark, input_path, source)
        ).awaitTermination()
        result_df = warehouse.layer(layer).read()
        assert count_rows_on_disk(warehouse.root) - count_before == 100
        assert (
            result_df.count(),
            values(result_df.filter("quantity = 99"), "sale_id"),
        ) == (size, list(sale_ids))


@pytest.mark.parametrize(
    ("name", "table", "key", "sql"),
    [
        (
            "bronze",
            layers.UNUSABLE_ROWS,
            "row_id",
            f"WITH {TYPED_VIEW} SELECT row_id FROM typed WHERE NOT usable",
        ),
        (
            "silver",
            layers.INVALID_SALES,
            "sale_id",
            f"WITH {LIVE_VIEW} SELECT sale_id FROM sale_feed EXCEPT SELECT sale_id FROM live",
        ),
        (
            "changes",
            IGNORED_CHANGES,
            "change_id",
            f"WITH {CHANGE_VIEWS} SELECT change_id FROM sale_changes EXCEPT SELECT change_id FROM changes",
        ),
    ],
    ids=["bronze", "silver", "changes"],
)
def test_each_invalid_row_is_quarantined_once(
    warehouses, data_dirs, name, table, key, sql
):
    expected = sorted(
        record_id for (record_id,) in fetch_sql_rows(sql, data_dirs["awkward"])
    )
    assert values(warehouses[name].result().table(table).read(), key) == expected != []


def test_late_arriving_rows_split_gap_in_running_stream(spark, warehouse, tmp_path):
    write_file(
        tmp_path / "feed/0.parquet",
        "sale_feed",
        [live(1, minute=0), live(2, minute=200)],
    )
    query = monitors.detect_gaps(
        warehouse,
        stream_with_schema(spark, str(tmp_path / "feed"), "sale_feed"),
        "100 milliseconds",
    )
    gaps_table = warehouse.table(monitors.FEED_GAPS)
    try:
        query.processAllAvailable()
        assert values(gaps_table.read()) == [("EMEA", at(0), at(200), 12_000)]
        staged_file = Path(
            write_file(
                tmp_path / "1.parquet",
                "sale_feed",
                [live(3, minute=60), live(4, minute=130)],
            )
        )
        (tmp_path / "feed/1.parquet").hardlink_to(staged_file)
        query.processAllAvailable()
        assert values(gaps_table.read()) == [
            ("EMEA", at(60), at(130), 4200),
            ("EMEA", at(130), at(200), 4200),
        ]
    finally:
        query.stop()
