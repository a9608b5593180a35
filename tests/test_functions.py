"""Test column expressions against expected values computed by hand or in plain Python."""

import csv
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.conversion import try_cast_text, exceeds_scale, type_range
from tallyhouse.functions.csv_text import header_names, split_fields, unquote
from tallyhouse.functions.money import mean_amount
from tallyhouse.functions.names import normal_name
from tallyhouse.functions.temporal import floor_time, seconds_between, time_literal


def evaluate_on_texts(spark, texts, build_expr) -> dict:
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.select("text", build_expr(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("data_type", "converted", "refused"),
    [
        (
            "int",
            {"007": 7, "-0": 0, "-2147483648": -(2**31)},
            ["2147483648", "+7", " 7", "7\n", "7.0", "٧", ""],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "2026-02-29",
                "0000-01-01",
                "2026-4-1",
                "2026-04",
                "2026-04-01 ",
                "2026-04-01T00:00:00",
            ],
        ),
        (
            "decimal(10,2)",
            {
                "20": 20,
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "1.004" + "9" * 60: 1,
            },
            ["99999999.995", ".5", "5.", "1,5", "1e2", "NaN", "$5"],
        ),
        ("boolean", {"true": True, "false": False}, ["yes", "1", "truefalse"]),
        (
            "timestamp_ntz",
            {"2026-04-01 02:03:04.5": datetime(2026, 4, 1, 2, 3, 4, 500_000)},
            ["2026-04-01"],
        ),
    ],
)
def test_try_cast_text_requires_strict_format(spark, data_type, converted, refused):
    expected = converted | dict.fromkeys([*refused, None])
    assert (
        evaluate_on_texts(spark, expected, lambda text: try_cast_text(text, data_type))
        == expected
    )


def test_exceeds_scale_handles_arbitrary_precision(spark):
    expected = {
        "19.99": False,
        "19.9900": False,
        "20": False,
        "1.005": True,
        "19.99" + "0" * 60 + "2": True,
    }
    assert (
        evaluate_on_texts(spark, expected, lambda text: exceeds_scale(text, 2))
        == expected
    )


def test_type_ranges_are_exact():
    assert type_range("int") == (-2_147_483_648, 2_147_483_647)
    assert type_range("decimal(10,2)") == (
        Decimal("-99999999.99"),
        Decimal("99999999.99"),
    )
    assert type_range("decimal(38,0)")[1] == 10**38 - 1


def test_mean_amount_avoids_double_rounding(spark):
    rng = Random(1)
    cases = [
        (201, 2),
        (-201, 2),
        (10_000, 20_001),
        (5 * 10**12, 10**13 + 1),
        (10**30 + 3, 7),
        (0, 3),
    ]
    cases += [
        (rng.randrange(10**12), rng.randrange(1, 10 ** rng.randint(1, 12)))
        for _ in range(200)
    ]
    amounts = pa.array(
        [Decimal(f"{cents}e-2") for cents, _ in cases], pa.decimal128(38, 2)
    )
    df = spark.createDataFrame(
        pa.table({"amount": amounts, "count": [count for _, count in cases]})
    )

    means = [
        Fraction(mean) * 100
        for (mean,) in df.select(mean_amount(F.col("amount"), F.col("count"))).collect()
    ]

    assert means == [
        (2 * abs(cents) + count) // (2 * count) * (-1 if cents < 0 else 1)
        for cents, count in cases
    ]


def test_csv_fields_match_python_csv_reader(spark):
    lines = [
        "a,b",
        ",",
        '"a,b",c',
        '"say ""hi""",',
        '"",x',
        "back\\slash,NULL",
        '"' + 'long "" ' * 20_000 + '",end',
    ]
    fields = evaluate_on_texts(
        spark, lines, lambda line: F.transform(split_fields(line), unquote)
    )
    csv.field_size_limit(10**6)
    assert fields == {line: next(csv.reader([line], strict=True)) for line in lines}


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['"open,b', 'a"b,c', '"a"b,c', ' "a",b', "a\rb,c", None]
    assert evaluate_on_texts(spark, lines, split_fields) == dict.fromkeys(lines)


def test_header_names_strips_one_byte_order_mark(spark):
    expected = {
        '\ufeff"a",b': ["a", "b"],
        "\ufeff\ufeffa": ["\ufeffa"],
        "\ufeff": [],
        "": [],
        '"a': [],
        None: [],
    }
    assert evaluate_on_texts(spark, expected, header_names) == expected


def test_name_normalization_preserves_accents(spark):
    expected = {
        " CAFE\u0301\u00a0\tTable\n": "café table",
        "ЖЕЛЬВА": "жельва",
        " \t": "",
        "a\u2003b": "a\u2003b",
    }
    assert evaluate_on_texts(spark, expected, normal_name) == expected


def test_time_arithmetic_ignores_session_dst_transition(spread_spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 40, 0, 1)
    end_time = datetime(2026, 3, 8, 5, 40, tzinfo=timezone(timedelta(hours=2)))
    result_df = spread_spark.range(1).select(
        floor_time(time_literal(dst_gap_time), 15),
        seconds_between(time_literal(dst_gap_time), time_literal(end_time)),
    )
    assert end_time.astimezone(UTC).hour == 3
    assert tuple(result_df.first()) == (datetime(2026, 3, 8, 2, 30), 3599)
