"""Tests for data contract parsing, validation, enforcement and drafting."""

import json
from decimal import Decimal

import pyarrow as pa
import pytest

from tallyhouse.contracts.drafting import draft_contract
from tallyhouse.contracts.model import (
    ContractError,
    format_contract,
    parse_contract,
    parse_terms,
)
from tallyhouse.contracts.sales import BRONZE, LAYERS, SALE_COLUMNS, SILVER, TERMS
from tallyhouse.contracts.validation import enforce_layer, validate_layer
from tallyhouse.functions.conversion import type_family
from tallyhouse.queries import validation
from tallyhouse.sources.inputs import read_input
from tests.comparison import fetch_sql_rows
from tests.rows import delivered, make_df, values

STOCK_CONTRACTS = {
    "base": {
        "columns": {"bin": {"type": "string", "pattern": "^[A-Z]+$", "max_length": 3}}
    },
    "counted": {
        "extends": "base",
        "key": ["bin", "shelf no."],
        "columns": {"shelf no.": {"type": "int", "maximum": 9}},
        "actions": {"maximum": "reject_row"},
    },
    "valued": {
        "extends": "counted",
        "columns": {
            "bin": {"nullable": True},
            "value": {"type": "decimal(6,2)", "multiple_of": 0.05},
            "note": {"type": "string", "required": False},
        },
        "rules": [
            {"name": "top_shelf_is_cheap", "holds": "`shelf no.` < 5 OR value < 10"}
        ],
    },
}
STOCK_ROWS = {
    "bin": ["AB", "AB", "long", None, None],
    "shelf no.": ["1", "01", "10", "x", "x"],
    "value": [0.15, 1.01, 20.0, float("nan"), None],
}


def contract(layers: dict) -> dict:
    return parse_contract(json.dumps({"layers": layers}))


def violations(report_df) -> dict:
    return {
        (row.check_name, row.column_name): row.violations
        for row in report_df.filter("NOT passed").collect()
    }


def test_sales_contract_has_four_layers_and_silver_inherits_from_bronze():
    assert [layer.freshness_minutes for layer in LAYERS.values()] == [60, 90, 120, 120]
    assert tuple(LAYERS[SILVER].columns) == (*SALE_COLUMNS, "revenue")
    assert (LAYERS[SILVER].key, LAYERS[SILVER].columns["region"]) == (
        ("sale_id",),
        LAYERS[BRONZE].columns["region"],
    )
    document = format_contract(*LAYERS.values(), terms=TERMS)
    assert (parse_contract(document), parse_terms(document), TERMS.version) == (
        LAYERS,
        TERMS,
        "1.0.0",
    )


def test_constraints_keys_and_rules_are_inherited_transitively(spark):
    report_df = validate_layer(
        spark.createDataFrame(pa.table(STOCK_ROWS)), contract(STOCK_CONTRACTS)["valued"]
    )
    assert violations(report_df) == {
        ("pattern", "bin"): 1,
        ("max_length", "bin"): 1,
        ("type", "shelf no."): 2,
        ("maximum", "shelf no."): 1,
        ("not_null", "value"): 1,
        ("type", "value"): 1,
        ("multiple_of", "value"): 1,
        ("top_shelf_is_cheap", None): 1,
        ("primary_key", "bin,shelf no."): 1,
    }
    assert values(
        report_df.filter("check_name = 'maximum'"), "action", "rows_checked"
    ) == [("reject_row", 5)]


def test_enforcement_rejects_violations_unless_alert_only(spark):
    alert_only_rows = pa.table({"bin": ["odd"], "shelf no.": ["2"], "value": [1.01]})
    df = spark.createDataFrame(
        pa.concat_tables([pa.table(STOCK_ROWS), alert_only_rows])
    )
    accepted_df, rejected_df = enforce_layer(df, contract(STOCK_CONTRACTS)["valued"])
    assert [tuple(row) for row in accepted_df.collect()] == [
        ("odd", 2, Decimal("1.01"))
    ]
    assert values(rejected_df, "`shelf no.`", "reasons") == [
        ("01", "bin,shelf no.: primary_key"),
        ("1", "bin,shelf no.: primary_key"),
        ("10", "shelf no.: maximum"),
        ("x", "shelf no.: type; value: not_null"),
        ("x", "shelf no.: type; value: type"),
    ]


@pytest.mark.parametrize(
    "stored_type", ["string", "bigint", "double", "decimal(20,2)", "decimal(16,4)"]
)
def test_decimal_overflow_is_rejected_for_any_source_type(spark, stored_type):
    layer = contract({"prices": {"columns": {"price": {"type": "decimal(10,2)"}}}})[
        "prices"
    ]
    df = spark.sql(
        f"SELECT CAST(col1 AS {stored_type}) AS price FROM VALUES 99999999, -100000000, 123456789012"
    )
    accepted_df, rejected_df = enforce_layer(df, layer)
    assert violations(validate_layer(df, layer)) == {("type", "price"): 2}
    assert (accepted_df.first().price, values(rejected_df, "reasons")) == (
        99999999,
        ["price: type"] * 2,
    )


def test_timestamps_with_offsets_are_normalized_to_utc(spread_spark):
    layer = contract(
        {"visits": {"properties": {"at": {"type": "string", "format": "date-time"}}}}
    )["visits"]
    timestamps = [
        f"2026-01-01T10:00:00{offset}"
        for offset in ("+02:00", "Z", "", "-00:30", "+99:00", "+2")
    ]
    accepted_df, rejected_df = enforce_layer(
        spread_spark.createDataFrame(pa.table({"at": timestamps})), layer
    )
    assert [f"{timestamp:%H:%M}" for timestamp in values(accepted_df)] == [
        "08:00",
        "10:00",
        "10:00",
        "10:30",
    ]
    assert values(rejected_df, "reasons") == ["at: type"] * 2


def test_numbers_must_fit_declared_integer_type(spark):
    layer = contract(
        {"counts": {"columns": {"wide": {"type": "int"}, "broken": {"type": "int"}}}}
    )["counts"]
    df = spark.createDataFrame(pa.table({"wide": [1, 2**31], "broken": [1.0, 1.5]}))
    assert violations(validate_layer(df, layer)) == {
        ("type", "wide"): 1,
        ("type", "broken"): 1,
    }


def test_missing_required_column_fails_validation(spark):
    with pytest.raises(ContractError, match="region"):
        validate_layer(
            make_df(spark, "raw_sales", [delivered(1, 1, "1")]).drop("region"),
            LAYERS[BRONZE],
        )


def test_contracts_support_json_schema_keywords(spark):
    layers = contract(
        {
            "visits": {
                "primary_key": ["day"],
                "sla_freshness_minutes": 5,
                "properties": {
                    "day": {"type": "string", "format": "date"},
                    "shop": {"type": "string", "minLength": 2},
                },
                "required": ["day"],
            },
            "paid_visits": {
                "extends": "visits",
                "additional_properties": {
                    "fee": {"type": "number", "multipleOf": 0.5, "nullable": False}
                },
                "quality_rules": [
                    {
                        "rule": "fee == ABS(fee)",
                        "action": "reject_row",
                        "description": "No refunds",
                    }
                ],
            },
        }
    )
    df = spark.createDataFrame(
        pa.table(
            {"day": ["2026-01-01", "soon"], "shop": ["x", None], "fee": ["-1", "0.7"]}
        )
    )
    assert layers["visits"].freshness_minutes == 5
    assert violations(validate_layer(df, layers["paid_visits"])) == dict.fromkeys(
        [
            ("type", "day"),
            ("min_length", "shop"),
            ("multiple_of", "fee"),
            ("fee == ABS(fee)", None),
        ],
        1,
    )


@pytest.mark.parametrize(
    ("layers", "message"),
    [
        ({}, "no layers"),
        ({"a": {"extends": "b"}, "b": {"extends": "a"}}, "circle"),
        ({"a": {"extends": "b"}}, "does not define"),
        ({"a": {"columns": {"x": {"type": "money"}}}}, "unsupported column type"),
        ({"a": {"columns": {"x": {"type": "int", "minimun": 1}}}}, "minimun"),
        (
            {
                "a": {
                    "properties": {
                        "x": {"type": ["integer", "null"], "exclusiveMinimum": 0}
                    }
                }
            },
            "exclusiveMinimum",
        ),
        ({"a": {"key": ["x"]}}, "required column"),
        ({"a": {"actions": {"enum": "shrug"}}}, "unknown action"),
    ],
)
def test_malformed_contracts_are_rejected(layers, message):
    with pytest.raises(ContractError, match=message):
        contract(layers)


def test_example_contract_violations_match_sql_counts(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    report_rows = validation.validate_custom_contract(spark, data_dir).collect()
    actual = {
        (row.table_name, row.check_name, row.column_name): row.violations
        for row in report_rows
    }
    conditions = {
        ("raw_sales", "max_length", "product"): "length(product) > 200",
        ("raw_sales", "named_product", "product"): "product = 'NULL'",
        ("reseller_sales", "not_null", "region"): "region IS NULL",
        ("reseller_sales", "paid_sale", None): "quantity <= 0 OR unit_price <= 0",
        ("reseller_sales", "maximum", "quantity"): "quantity > 100",
    }
    for check, condition in conditions.items():
        assert (
            actual[check]
            == fetch_sql_rows(
                f"SELECT count(*) FROM {check[0]} WHERE {condition}", data_dir
            )[0][0]
            > 0
        )
    assert ("raw_sales", "not_null", "region") not in actual


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01"])
def test_draft_from_dirty_data_approximates_bronze_contract(spark, data_dirs, data):
    draft = draft_contract(
        read_input(spark, data_dirs[data], "raw_sales"), SALE_COLUMNS
    )
    assert draft.key == ("sale_id",)
    assert list(map(type_family, draft.types.values())) == list(
        map(type_family, LAYERS[BRONZE].types.values())
    )
    assert (draft.columns["region"].enum, draft.columns["product"].enum) == (
        ["AMER", "APAC", "EMEA"],
        None,
    )
    assert (
        draft.columns["quantity"].minimum,
        draft.columns["unit_price"].multiple_of,
    ) == (1, Decimal("0.01"))
    assert parse_contract(format_contract(draft)) == {"draft": draft}


def test_draft_contract_generalizes_to_later_deliveries(spark, data_dirs):
    raw_df = read_input(spark, data_dirs["sf0.01"], "raw_sales")
    in_first_half = raw_df["row_id"] < raw_df.approxQuantile("row_id", [0.5], 0.01)[0]
    report_df = validate_layer(
        raw_df.filter(~in_first_half),
        draft_contract(raw_df.filter(in_first_half), SALE_COLUMNS),
    )
    assert report_df.filter("violations > 0.1 * rows_checked").collect() == []


def test_rules_are_suggested_for_every_populated_column(spark, data_dirs):
    rules_df = validation.suggest_contract_rules(spark, data_dirs["awkward"])
    assert set(values(rules_df, "column_name")) == set(SALE_COLUMNS)
    empty_rules_df = validation.suggest_contract_rules(spark, data_dirs["empty"])
    assert (empty_rules_df.dtypes, empty_rules_df.count()) == (rules_df.dtypes, 0)
