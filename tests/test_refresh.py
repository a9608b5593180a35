"""Tests for the full refresh: idempotency, load validation, crash recovery, run metadata and exports."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.contracts.model import ContractError
from tallyhouse.contracts.sales import (
    BRONZE,
    DAILY_SUMMARY,
    LAYERS,
    SILVER,
    TOP_PRODUCTS,
)
from tallyhouse.contracts.validation import validate_layer
from tallyhouse.plans import audits, exports
from tallyhouse.plans.catalog import publish_catalog
from tallyhouse.plans.layers import ensure_layers, rebuild_layer
from tallyhouse.plans.refresh import refresh, refresh_from, resume_refresh
from tallyhouse.plans.status import run_ranking
from tallyhouse.quality.runs import order_violations
from tallyhouse.sources.synthetic import generate_sales
from tallyhouse.storage.warehouse import Warehouse
from tests.failures import SimulatedCrash, crash_on_publish
from tests.rows import day, sale, make_sales_df, values, write_file

SALES = [
    sale(n, on=n % 5, product=f"Kettle {n % 3}", quantity=n - 1) for n in range(12)
]


def read_all_layers(warehouse: Warehouse) -> dict:
    return {layer: values(warehouse.layer(layer).read()) for layer in LAYERS}


def versions(warehouse: Warehouse) -> list[int]:
    return [warehouse.layer(layer).snapshot().version for layer in LAYERS]


def records(export: exports.Export) -> list[dict]:
    lines = (
        line
        for part_file in sorted(Path(export.path).glob("*.json"))
        for line in part_file.read_bytes().splitlines()
    )
    return [json.loads(line, parse_float=Decimal) for line in lines]


@pytest.fixture(scope="module")
def demo(spark):
    warehouse = Warehouse.temporary(spark)
    assert refresh(warehouse, generate_sales(spark, as_of=date(2026, 3, 31))).success
    return warehouse


@pytest.mark.parametrize("layer", LAYERS)
def test_refresh_of_synthetic_sales_satisfies_contract(demo, layer):
    assert (
        values(
            validate_layer(demo.layer(layer).read(), LAYERS[layer]).filter("NOT passed")
        )
        == []
    )


@pytest.mark.parametrize(
    "audit",
    [
        audits.gold_audit,
        audits.revenue_audit,
        audits.row_count_audit,
        audits.freshness_audit,
    ],
)
def test_refresh_of_synthetic_sales_passes_all_audits(demo, audit):
    assert set(values(audit(demo), "passed")) == {True}


def test_refresh_of_synthetic_sales_has_expected_row_counts(demo, warehouse):
    assert set(
        values(
            audits.audit_layer_sizes(demo, sales=500, min_days=80, products=5), "passed"
        )
    ) == {True}
    assert values(
        audits.audit_layer_sizes(demo, 499, 80, 5).filter("NOT passed"),
        "layer",
        "difference",
    ) == [(BRONZE, 1)]
    assert values(audits.audit_layer_sizes(warehouse, 500, 80, 5), "actual_rows") == [
        0,
        0,
        0,
        0,
    ]


def test_catalog_has_contract_metadata_and_min_max_for_each_column(spark, warehouse):
    refresh(warehouse, make_sales_df(spark, SALES), stop_after=DAILY_SUMMARY)
    publish_catalog(warehouse)
    entries = {row[:2]: row for row in publish_catalog(warehouse).collect()}
    assert len(entries) == warehouse.table("catalog").read().count() == 20
    assert {row[2:4] for row in entries.values()} == {("1.0.0", "data-platform")}
    assert all(
        topic in entries[BRONZE, "sale_id"].guarantees
        for topic in ("idempotency", "complexity", "ordering")
    )
    assert entries[BRONZE, "sale_id"][5:] == (None, 60, True, 12, "0", "11")
    assert entries[SILVER, "revenue"][5:] == (BRONZE, 90, False, 10, "10.00", "100.00")
    assert entries[DAILY_SUMMARY, "sale_date"][5:] == (
        SILVER,
        120,
        True,
        5,
        "2025-12-31",
        "2026-01-04",
    )
    assert entries[TOP_PRODUCTS, "rank"][5:] == (SILVER, 120, False, 0, None, None)


def test_gold_is_stored_in_date_and_rank_order(demo):
    dates = [row.sale_date for row in demo.layer(DAILY_SUMMARY).read().collect()]
    assert dates == sorted(dates)
    assert [row["rank"] for row in demo.layer(TOP_PRODUCTS).read().collect()] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_run_history_records_builds_in_order_with_recent_sample(demo):
    history_df = demo.history.read()
    builds = history_df.orderBy("finished_at").collect()
    latest_rows = (
        demo.layer(DAILY_SUMMARY).read().orderBy("sale_date", ascending=False).take(3)
    )
    assert [(build.layer, build.status) for build in builds] == [
        (layer, "success") for layer in LAYERS
    ]
    assert builds[2].recent_sample == latest_rows
    assert order_violations(history_df).count() == 0


def test_listings_are_exported_in_order_with_row_counts(demo):
    latest_days = exports.serve_latest_days(demo)
    leaderboard = exports.serve_leaderboard(demo)
    sample = exports.serve_bronze_sample(demo)
    dates = [record["sale_date"] for record in records(latest_days)]
    assert (latest_days.count, dates) == (30, sorted(set(dates), reverse=True))
    assert (leaderboard.count, [record["rank"] for record in records(leaderboard)]) == (
        5,
        [1, 2, 3, 4, 5],
    )
    assert (sample.total_rows, [record["sale_id"] for record in records(sample)]) == (
        500,
        [1, 2, 3, 4, 5],
    )


def test_uninitialized_warehouse_serves_no_rows(warehouse):
    assert (
        exports.serve_latest_days(warehouse).count
        == exports.serve_leaderboard(warehouse).count
        == 0
    )
    sample = exports.serve_bronze_sample(warehouse)
    assert (sample.count, sample.total_rows, sample.read(warehouse.spark).count()) == (
        0,
        0,
        0,
    )


def test_export_replaces_previous_export(spark, warehouse, monkeypatch):
    for sale_ids in ([1, 2], [3]):
        warehouse.bronze.replace(
            make_sales_df(spark, [sale(sale_id) for sale_id in sale_ids])
        )
        export = exports.export_layer(warehouse, BRONZE)
    assert records(export) == [sale(3) | {"sale_date": "2026-01-01"}]
    assert values(spark.read.json(f"{warehouse.root}/exports/{BRONZE}"), "sale_id") == [
        3
    ]
    assert len(list(Path(warehouse.root, "exports").rglob("_EXPORT"))) == 1

    monkeypatch.setattr(exports, "_THIS_RUN", "a later run")
    exports.export_records(warehouse, BRONZE, make_sales_df(spark, [sale(4)]))
    (backup_dir,) = (path for path in warehouse.unused_paths() if "/exports/" in path)
    assert [
        values(spark.read.json(path), "sale_id")
        for path in (export.path, f"{backup_dir}/previous")
    ] == [[4], [3]]


def test_refresh_retains_two_sales_versions_and_all_run_rankings(spark, warehouse):
    runs = [
        refresh(warehouse, make_sales_df(spark, [sale(1, product=product)])).run
        for product in "abcd"
    ]
    assert [
        len(list(Path(warehouse.root, layer, "data").iterdir()))
        for layer in (BRONZE, SILVER)
    ] == [2, 2]
    for run, product in zip(runs, "abcd"):
        assert values(run_ranking(warehouse, run.run_id)) == [
            (product, "10.00", 1, 1, 1)
        ]
    with pytest.raises(FileNotFoundError, match="no ranking"):
        run_ranking(warehouse, 7)


def test_refresh_is_idempotent_and_preserves_run_history(spark, warehouse):
    first_report = refresh(warehouse, make_sales_df(spark, SALES))
    layers_before = read_all_layers(warehouse)
    second_report = refresh(warehouse, make_sales_df(spark, SALES[::-1]).repartition(3))
    assert read_all_layers(warehouse) == layers_before
    assert (
        values(warehouse.history.read(), "run_id")
        == [first_report.run.run_id] * 4 + [second_report.run.run_id] * 4
    )


def test_load_with_nulls_or_duplicate_ids_is_rejected_without_modifying_layers(
    spark, warehouse
):
    refresh(warehouse, make_sales_df(spark, SALES))
    for rows, expected_counts in [
        ([sale(1), sale(1)], (0, 1)),
        ([sale(None), sale(None), sale(2, region=None)], (3, 0)),
    ]:
        report = refresh(warehouse, make_sales_df(spark, rows))
        assert (
            report.success,
            report.built,
            (report.bad_rows, report.repeated_keys),
        ) == (False, (), expected_counts)
    assert (versions(warehouse), warehouse.unused_paths()) == ([1, 1, 1, 1], [])
    errors = values(warehouse.history.read().filter("status = 'failure'"), "error")
    assert len(errors) == 2 and "1 sale id(s) are repeated" in errors[0]


def test_source_missing_required_column_is_rejected(spark, warehouse, tmp_path):
    make_sales_df(spark, SALES).drop("region").write.parquet(str(tmp_path / "source"))
    with pytest.raises(ContractError, match="region"):
        refresh_from(warehouse, str(tmp_path / "source"))


def test_resume_after_crash_builds_only_missing_layers(spark, warehouse, tmp_path):
    source_path = write_file(tmp_path / "source.parquet", "source_sales", SALES)
    with crash_on_publish(TOP_PRODUCTS), pytest.raises(SimulatedCrash):
        refresh_from(warehouse, source_path)
    assert versions(warehouse) == [1, 1, 1, 0]

    report = resume_refresh(Warehouse(spark, warehouse.root), source_path)

    assert (report.built, report.run.attempt, versions(warehouse)) == (
        [TOP_PRODUCTS],
        2,
        [1, 1, 1, 1],
    )
    assert resume_refresh(warehouse, source_path).built == []
    expected_warehouse = Warehouse.temporary(spark)
    refresh_from(expected_warehouse, source_path)
    assert read_all_layers(warehouse) == read_all_layers(expected_warehouse)


def test_resume_rebuilds_stale_layers_from_earlier_refresh(warehouse, tmp_path):
    source_path = write_file(tmp_path / "source.parquet", "source_sales", SALES)
    refresh_from(warehouse, source_path)
    write_file(Path(source_path), "source_sales", [sale(1, on=9)])
    with crash_on_publish(SILVER), pytest.raises(SimulatedCrash):
        resume_refresh(warehouse, source_path)

    assert resume_refresh(warehouse, source_path).built == [
        SILVER,
        DAILY_SUMMARY,
        TOP_PRODUCTS,
    ]
    assert values(warehouse.layer(DAILY_SUMMARY).read()) == [(day(9), "10.00", "10.00")]


def test_ensure_layers_does_not_modify_existing_layers(spark, warehouse):
    warehouse.bronze.replace(make_sales_df(spark, SALES))
    ensure_layers(warehouse)
    assert set(values(ensure_layers(warehouse), "existed")) == {True}
    assert versions(warehouse) == [1, 1, 1, 1]
    data_files = warehouse.layer(TOP_PRODUCTS).read().inputFiles()
    assert dict(spark.read.parquet(*data_files).dtypes) == LAYERS[TOP_PRODUCTS].types


def test_rebuild_layer_fails_when_upstream_is_missing(warehouse):
    with pytest.raises(FileNotFoundError, match=SILVER):
        rebuild_layer(warehouse, DAILY_SUMMARY)
