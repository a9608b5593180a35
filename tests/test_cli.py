"""End-to-end CLI tests covering arguments, printed output and exit codes."""

import json
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tests.rows import change, delete, delivered, live, sale, write_file


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Run a command against the test warehouse and return its exit code and parsed JSON output."""

    def run_command(*args: str, warehouse: bool = True) -> tuple[int, list[dict]]:
        exit_code = main(
            [
                *args,
                *(["--warehouse", str(tmp_path / "warehouse")] if warehouse else []),
            ]
        )
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_warehouse_commands_end_to_end(run, tmp_path):
    source_path = write_file(
        tmp_path / "source.parquet",
        "source_sales",
        [sale(1), sale(2, on=2), sale(3, quantity=0)],
    )
    changes_path = write_file(
        tmp_path / "changes.parquet",
        "sale_changes",
        [change(1, 3, quantity=5), delete(2, 2)],
    )

    _, (refresh_report,) = run(
        "refresh", "--source", source_path, "--partition-by", "day"
    )
    assert refresh_report["success"]
    exit_code, size_checks = run(
        "check-sizes", "--sales", "3", "--min-days", "1", "--products", "1"
    )
    assert (exit_code, [check["passed"] for check in size_checks]) == (
        1,
        [True, False, True, True],
    )
    assert run("refresh", "--source", source_path, "--resume")[1][0]["built"] == []
    assert run("merge", "bronze_sales", "--changes", changes_path) == (
        0,
        [{"layer": "bronze_sales", "version": 2}],
    )
    assert run("audit", "row-counts")[0] == 1
    assert run("backfill", "2026-01-01", "2026-01-31") == (0, [{"rows_backfilled": 2}])
    assert (run("audit", "row-counts")[0], run("audit", "revenue")[0]) == (0, 1)
    assert (
        run(
            "update-gold",
            "gold_daily_summary",
            "--source",
            source_path,
            "--changes",
            changes_path,
        )[0]
        == 0
    )
    assert run("rebuild", "gold_top_products")[1] == [
        {"layer": "gold_top_products", "row_count": 1}
    ]
    assert [layer["revenue"] for layer in run("status")[1]] == [
        None,
        "60.00",
        "60.00",
        "60.00",
    ]
    assert run("serve", "leaderboard")[1][0]["count"] == 1
    assert run("export", "silver_sales")[1][0]["count"] == 2
    assert run("ranking", str(refresh_report["run"]["run_id"]))[1][0]["count"] == 1
    assert run("fold", "silver_sales") == (0, [{"layer": "silver_sales", "version": 2}])
    superseded = [Path(folder["path"]).parts[-3] for folder in run("unused")[1]]
    assert superseded == ["bronze_sales", "gold_daily_summary", "silver_sales"]


def test_rejected_load_exits_nonzero(run, tmp_path):
    source_path = write_file(
        tmp_path / "source.parquet", "source_sales", [sale(1), sale(1)]
    )
    exit_code, (report,) = run("refresh", "--source", source_path)
    assert (exit_code, report["success"], report["repeated_keys"]) == (1, False, 1)


def test_missing_or_invalid_source_exits_nonzero(run, tmp_path):
    wrong_schema_path = write_file(
        tmp_path / "source.parquet", "source_sales", [sale(1)]
    )
    assert run("refresh", "--source", str(tmp_path / "nowhere")) == (1, [])
    assert run("stream", "silver", "--source", wrong_schema_path) == (1, [])
    assert run("backfill", "2026-01-01", "2026-01-31") == (1, [])


def test_stream_processes_available_data_and_stops(run, tmp_path):
    run("init", "--partition-by", "day")
    (tmp_path / "feed").mkdir()
    assert run("stream", "silver", "--source", str(tmp_path / "feed")) == (0, [])
    write_file(tmp_path / "feed/0.parquet", "sale_feed", [live(1), live(1), live(2)])
    assert run("stream", "silver", "--source", str(tmp_path / "feed")) == (0, [])
    assert [layer["row_count"] for layer in run("status")[1]] == [0, 2, 0, 0]


def test_validation_fails_only_for_blocking_checks(run, spark, tmp_path):
    alert_only_path = write_file(
        tmp_path / "a.parquet", "raw_sales", [delivered(1, 1, "1", region="LATAM")]
    )
    invalid_path = write_file(
        tmp_path / "b.parquet", "raw_sales", [delivered(1, 1, "one")]
    )
    output_dir = str(tmp_path / "split")
    assert (
        run("validate", "bronze_sales", "--source", alert_only_path, warehouse=False)[0]
        == 0
    )
    assert (
        run(
            "validate",
            "bronze_sales",
            "--source",
            invalid_path,
            "--output",
            output_dir,
            warehouse=False,
        )[0]
        == 1
    )
    assert (
        spark.read.parquet(f"{output_dir}/held_back").first().reasons == "sale_id: type"
    )
    assert not (tmp_path / "split/accepted").exists()
    assert run("validate", "platinum", "--source", invalid_path, warehouse=False) == (
        1,
        [],
    )


def test_named_query_result_is_written_as_parquet(run, spark, data_dirs, tmp_path):
    output_dir = str(tmp_path / "result")
    assert run(
        "query",
        "check_enum",
        "--source",
        data_dirs["awkward"],
        "--output",
        output_dir,
        warehouse=False,
    ) == (0, [])
    assert spark.read.parquet(output_dir).count() == 5
