"""Helpers for concisely building small input datasets in tests."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.conversion import precision_and_scale
from tallyhouse.operators.silver import to_silver
from tallyhouse.sources.inputs import INPUTS

STAR_SCHEMA_TYPES = {
    "lineitem": {
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_quantity": "double",
        "l_shipdate": "timestamp_ntz",
    },
    "part": {"p_partkey": "bigint", "p_name": "string", "p_retailprice": "double"},
    "supplier": {"s_suppkey": "bigint", "s_nationkey": "int"},
    "nation": {"n_nationkey": "int", "n_regionkey": "int"},
    "region": {"r_regionkey": "int", "r_name": "string"},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-01-01."""
    return date(2025, 12, 31) + timedelta(days=day_number)


def at(minutes: float) -> datetime:
    """Return the timestamp that is the given number of minutes after 2026-04-01 00:00."""
    return datetime(2026, 4, 1) + timedelta(minutes=minutes)


def sale(
    sale_id, on=1, product="Kettle", region="EMEA", quantity=1, price="10.00"
) -> dict:
    return {
        "sale_id": sale_id,
        "sale_date": day(on) if isinstance(on, int) else on,
        "product": product,
        "region": region,
        "quantity": quantity,
        "unit_price": None if price is None else Decimal(price),
    }


def change(change_id, sale_id, minute=0, **values) -> dict:
    return {
        "change_id": change_id,
        "changed_at": at(minute),
        "is_delete": False,
    } | sale(sale_id, **values)


def delete(change_id, sale_id, minute=0) -> dict:
    return {
        "change_id": change_id,
        "changed_at": at(minute),
        "is_delete": True,
        "sale_id": sale_id,
    }


def delivered(row_id, delivery_id, sale_id, **overrides) -> dict:
    defaults = {
        "sale_date": "2026-01-01",
        "product": "Kettle",
        "region": "EMEA",
        "quantity": "1",
        "unit_price": "10.00",
    }
    return (
        {"row_id": row_id, "delivery_id": delivery_id, "sale_id": sale_id}
        | defaults
        | overrides
    )


def live(sale_id, minute=0, delay=0, **values) -> dict:
    return {"sold_at": at(minute), "sent_at": at(minute + delay)} | sale(
        sale_id, **values
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input. Missing fields default to null."""
    fields = [
        (
            column,
            _ARROW_TYPES.get(data_type)
            or pa.decimal128(*precision_and_scale(data_type)),
        )
        for column, data_type in (INPUTS | STAR_SCHEMA_TYPES)[table_name].items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_sales_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, "source_sales", rows)


def make_silver_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return to_silver(make_sales_df(spark, rows))


def write_file(path: Path, table_name: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def get_files_by_date(df: DataFrame) -> dict[date, set[str]]:
    """Map each sale date to the data files its rows are read from."""
    date_file_pairs = df.selectExpr("sale_date", "input_file_name()").collect()
    return {
        target_date: {
            path for sale_date, path in date_file_pairs if sale_date == target_date
        }
        for target_date, _ in date_file_pairs
    }


def count_rows_on_disk(directory: str) -> int:
    """Count the rows in all Parquet part files under a local directory, including files no table references."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns as sorted tuples (scalars for a single column), with decimals as strings."""
    selected_df = df.select(*columns) if columns else df
    rows = [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in sorted(
            selected_df.collect(),
            key=lambda row: [(value is not None, value) for value in row],
        )
    ]
    return [value for (value,) in rows] if len(selected_df.columns) == 1 else rows
