"""Tests for the quarantine and audit outputs of ingestion. Corrupt rows and lines are synthetic."""

import pyarrow as pa

from tallyhouse.contracts.sales import LAYERS
from tallyhouse.plans import ingest
from tallyhouse.plans.layers import REJECTED_SALES
from tallyhouse.sources.csv_files import read_lines
from tallyhouse.sources.star_schema import STAR_TABLES, with_surrogate_key
from tests.rows import at, day, delivered, make_df, values

RAW_SALES = [
    delivered(1, 1, "1"),
    delivered(2, 1, "2", quantity="0"),
    delivered(3, 2, "01", quantity="5"),
    delivered(4, 3, "3", region=None),
    delivered(5, 3, "4", sale_date="2026-02-30"),
    delivered(6, 4, "7"),
    delivered(7, 4, "07"),
    delivered(8, 5, "8"),
]


def test_invalid_deliveries_are_rejected_with_reasons_and_replaced_sales_are_reported(
    spark, warehouse
):
    manifest_df = make_df(
        spark,
        "deliveries",
        [{"delivery_id": 5, "received_at": at(0), "expected_rows": 2}],
    )
    for _ in range(2):
        run = ingest.refresh_from_deliveries(
            warehouse, make_df(spark, "raw_sales", RAW_SALES), manifest_df
        )

    assert values(warehouse.bronze.read(), "sale_id", "quantity", "delivery_id") == [
        (1, 5, 2),
        (2, 0, 1),
    ]
    assert values(
        warehouse.table(ingest.REFUSED_DELIVERIES).read(), "delivery_id", "reasons"
    ) == [
        (3, "null_field; bad_value"),
        (4, "repeated_key"),
        (5, "wrong_size"),
    ]
    assert values(warehouse.table(ingest.REPLACED_SALES).read()) == [(1, 3, 2, 1)]
    assert values(warehouse.table(REJECTED_SALES).read(), "sale_id", "reasons") == [
        (2, "quantity > 0")
    ]
    builds = (
        warehouse.history.read()
        .filter(f"run_id = {run.run_id}")
        .orderBy("finished_at")
        .collect()
    )
    assert [(build.layer, build.row_count) for build in builds] == list(
        zip(LAYERS, [2, 1, 1, 1])
    )


def test_row_level_load_quarantines_raw_values_of_rejected_rows(spark, warehouse):
    for _ in range(2):
        ingest.load_usable_rows(warehouse, make_df(spark, "raw_sales", RAW_SALES))

    assert values(warehouse.bronze.read(), "sale_id", "row_id") == [
        (1, 3),
        (2, 2),
        (7, 7),
        (8, 8),
    ]
    assert values(warehouse.silver.read(), "sale_id") == [1, 7, 8]
    assert values(
        warehouse.table(ingest.QUARANTINED_ROWS).read(),
        "row_id",
        "sale_date",
        "outcome",
        "bad_column",
    ) == [
        (1, "2026-01-01", "repeated_key", None),
        (2, "2026-01-01", "rejected", None),
        (4, "2026-01-01", "null_field", "region"),
        (5, "2026-02-30", "bad_value", "sale_date"),
        (6, "2026-01-01", "repeated_key", None),
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark, warehouse, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text(
        "\ufeffsale_id,sale_date,product,region,quantity,unit_price\r\n"
        '1,2026-01-01,"Rule 12"", steel",EMEA,2,3.50\r\n'
        "\r\n"
        '2,2026-01-01,"Kettle,EMEA,2,3.50\r\n'
        "3,2026-01-01,Kettle,EMEA,2\r\n"
        "4,2026-01-01,,EMEA,2,3.50\r\n"
        "5,2026-01-01,Kettle,EMEA,two,3.50\r\n"
    )
    (csv_dir / "b.csv").write_text(
        "unit_price,quantity,note,region,product,sale_date,sale_id\n9,1,x,APAC,NULL,2026-01-02,6"
    )
    (csv_dir / "c.csv").write_text("sale_id;sale_date\n7;2026-01-01\n")

    sales_df = ingest.load_csv(warehouse, read_lines(spark, str(csv_dir)))

    assert values(sales_df.drop("file_id")) == [
        (2, 1, day(1), 'Rule 12", steel', "EMEA", 2, "3.50"),
        (2, 6, day(2), "NULL", "APAC", 1, "9.00"),
    ]
    assert values(
        warehouse.table(ingest.QUARANTINED_LINES).read(),
        "line_no",
        "fault",
        "bad_column",
    ) == [
        (3, "blank_line", None),
        (4, "bad_quoting", None),
        (5, "wrong_field_count", None),
        (6, "null_field", "product"),
        (7, "bad_value", "quantity"),
    ]
    (rejected_file,) = warehouse.table(ingest.REFUSED_FILES).read().collect()
    assert rejected_file.file_id.endswith("c.csv") and rejected_file.data_lines == 1


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    for name in ("one.csv", "two.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 1001))
        )
    numbered_lines = values(read_lines(session, str(tmp_path)), "line_no", "line_text")
    assert numbered_lines == [
        (line_no, str(line_no)) for line_no in range(1, 1001) for _ in range(2)
    ]


def test_surrogate_keys_are_unique_for_duplicates_and_independent_of_row_order(spark):
    df = spark.createDataFrame(
        pa.table({"product": ["copy"] * 100 + [str(i) for i in range(5000)]})
    )
    keyed_rows = values(with_surrogate_key(df, batch_size=7))
    assert len({key for key, _ in keyed_rows}) == 5100 and keyed_rows[0][0] >= 1
    assert sorted(product for _, product in keyed_rows) == values(df)
    assert values(with_surrogate_key(df.repartition(5), batch_size=7)) == keyed_rows


def test_order_extract_reports_excluded_line_items(spark, warehouse, data_dirs):
    star_tables = {
        name: spark.read.parquet(f"{data_dirs['awkward']}/{name}.parquet")
        for name in STAR_TABLES
    }
    report = ingest.extract_orders(warehouse, star_tables).first()
    assert report.rows_loaded == warehouse.bronze.read().count() > 0
    assert (
        report.rows_left_out == star_tables["lineitem"].count() - report.rows_loaded > 0
    )
