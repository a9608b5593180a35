"""Generate a small test dataset with a high proportion of edge cases.

All data is synthetic, including the corrupted strings. It satisfies only the input contracts:
non-null columns, unique keys, and which duplicates are exact copies.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tallyhouse.contracts.sales import LAYERS, SALE_COLUMNS, SALE_VALUES
from tests.rows import sale, write_file

LONG_NAME = "Crate " * 60
PRODUCTS = (
    *["Copper kettle"] * 12,
    *["Garden trowel"] * 6,
    *(
        "copper  KETTLE ",
        "Copper\u00a0kettle",
        "\tCopper kettle\n",
        "Copper kettl",
        "Copper kett",
        "Copper mettle",
    ),
    *(
        "Café table",
        "Cafe\u0301 table",
        "Ladder 🔧",
        "Ladder 🔩",
        "Ladder \uffee",
        "Ladder 🔧🔧",
    ),
    *(LONG_NAME, LONG_NAME[:200] + "x" + LONG_NAME[200:], LONG_NAME[1:-1]),
    *(
        "",
        " ",
        "NULL",
        'Rule 12", steel',
        "back\\slash",
        "Жельва",
        "Tongs A",
        "Tongs B",
    ),
)
REGIONS = ("EMEA", "EMEA", "EMEA", "APAC", "APAC", "AMER", "AMER", "emea", "AMER ", "")
QUANTITIES = (1, 1, 1, 2, 2, 3, 5, 8, 20, 0, -2)
PRICES = (
    "10.00",
    "10.00",
    "10.01",
    "12.50",
    "9.99",
    "20.00",
    "5.00",
    "30.01",
    "3.33",
    "0.01",
    "0.00",
    "-4.00",
)

EDGE_CASE_STRINGS = {
    "sale_id": (
        "007",
        "-0",
        "-5",
        " 7",
        "7\n",
        "+7",
        "7.0",
        "٧",
        "",
        "9223372036854775807",
        "9223372036854775808",
    ),
    "sale_date": (
        *(
            "0001-01-01",
            "1582-10-10",
            "9999-12-31",
            "2024-02-29",
            "2026-02-29",
            "0000-01-01",
            "2026-13-01",
        ),
        *(
            "2026-4-1",
            "2026-04",
            "2026-01-01 ",
            "2026-01-01\n",
            "2026-01-01T00:00:00",
            "０２６-01-01",
            "",
        ),
    ),
    "product": (),
    "region": (),
    "quantity": (
        "2147483647",
        "2147483648",
        "-2147483648",
        "0" * 40 + "3",
        "two",
        "1e1",
        "1 ",
        "",
    ),
    "unit_price": (
        *(
            "1.005",
            "-1.005",
            "0.004",
            "0.005",
            "19.9900",
            "20",
            "99999999.99",
            "99999999.995",
            "1" * 50 + ".001",
        ),
        *(
            "1.004" + "9" * 50,
            "19.99" + "0" * 50 + "1",
            "0" * 50 + "1.50",
            ".5",
            "5.",
            "1,50",
            "1.5e2",
            "NaN",
            "",
        ),
    ),
}
HEADER = ",".join(SALE_COLUMNS)
# Daylight saving time starts in New York on this date, so 02:00 to 03:00 does not exist.
DST_TRANSITION = datetime(2026, 3, 8)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    raw_sales = _generate_raw_sales(rng)
    return {
        "source_sales": _generate_source_sales(rng),
        "raw_sales": raw_sales,
        "deliveries": _generate_deliveries(rng, raw_sales),
        "csv_lines": _generate_csv_lines(rng),
        "reseller_sales": _generate_reseller_sales(rng),
        "sale_changes": _generate_sale_changes(rng),
        "sale_feed": _generate_sale_feed(rng),
        "product_renames": _generate_product_renames(rng),
        "run_log": _generate_run_log(rng),
        **_generate_star_schema(rng),
    }


def write(rows_by_table: dict[str, list[dict]], data_dir: Path) -> str:
    for name, rows in rows_by_table.items():
        write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def _random_sale(rng: Random, sale_id: int | None) -> dict:
    day_offset = rng.choice(
        [offset for offset in range(-60, 95) if offset % 9 and not 10 < offset < 25]
    )
    return sale(
        sale_id, day_offset, *map(rng.choice, (PRODUCTS, REGIONS, QUANTITIES, PRICES))
    )


def _inject_null(
    rng: Random, row: dict, columns: tuple[str, ...], null_rate: float = 0.15
) -> dict:
    return row | {rng.choice(columns): None} if rng.random() < null_rate else row


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 30
    return rng.sample(all_rows, len(all_rows))


def _generate_source_sales(rng: Random) -> list[dict]:
    return [
        *(_random_sale(rng, sale_id) for sale_id in range(-2, 700)),
        sale(2**63 - 1, -200, "Whole factory", "NORDICS", 2**31 - 1, "99999999.99"),
        sale(-(2**63), 27, "Only returned", "OCEANIA", -(2**31), "-99999999.99"),
        *(sale(1000 + i, 40, f"Tied {i}", "APAC", 10, "50.00") for i in range(40)),
        *(
            sale(2000 + i, i, f"Rare {i}", "AMER", 1, f"{i + 1}.01")
            for i in range(0, 90, 2)
        ),
    ]


def _generate_raw_fields(rng: Random, edge_case_rate: float) -> dict:
    row = {
        column: str(value)
        for column, value in _random_sale(rng, rng.randrange(150)).items()
    }
    while rng.random() < edge_case_rate:
        column = rng.choice(SALE_COLUMNS)
        row[column] = rng.choice((None, *EDGE_CASE_STRINGS[column]))
    return row


def _generate_raw_sales(rng: Random) -> list[dict]:
    batches = [
        [
            _generate_raw_fields(rng, 0.4 * (i % 3 == 0))
            for _ in range(rng.randint(1, 12))
        ]
        for i in range(60)
    ]
    batches += [
        [_generate_raw_fields(rng, 0) | {column: value}]
        for column, values in EDGE_CASE_STRINGS.items()
        for value in values
    ]
    batches += [
        batches[1],
        batches[3],
        [_generate_raw_fields(rng, 0) | {"sale_id": value} for value in ("7", "07")],
    ]
    rows = [
        {"delivery_id": delivery_id} | row
        for delivery_id, batch in enumerate(batches)
        for row in batch
    ]
    return rng.sample(
        [{"row_id": row_id} | row for row_id, row in enumerate(rows)], len(rows)
    )


def _generate_deliveries(rng: Random, raw_sales: list[dict]) -> list[dict]:
    manifest = []
    for delivery_id in rng.sample(range(130), 110):
        row_count = sum(row["delivery_id"] == delivery_id for row in raw_sales)
        manifest.append(
            {
                "delivery_id": delivery_id,
                "producer": rng.choice(("North", "north", "South", "", None)),
                "received_at": datetime(2026, 2, 1)
                + timedelta(hours=rng.choice((-900, -1, 0, 3, 800))),
                "expected_rows": rng.choice(
                    (
                        row_count,
                        row_count,
                        row_count,
                        row_count + 1,
                        row_count - 1,
                        None,
                    )
                ),
            }
        )
    return manifest


def _generate_csv_line(rng: Random, columns: list[str]) -> str | None:
    row = _generate_raw_fields(rng, 0.2)
    values = [(row.get(column) or "").replace("\n", " ") for column in columns]
    fields = [
        (
            '"{}"'.format(value.replace('"', '""'))
            if '"' in value or "," in value or rng.random() < 0.2
            else value
        )
        for value in values
    ]
    line = ",".join(fields)
    malformed_lines = (
        None,
        "",
        "  ",
        HEADER,
        line + ",",
        line.rpartition(",")[0],
        '"' + line,
        line + '"',
        f' "1",{line}',
    )
    return rng.choice(malformed_lines) if rng.random() < 0.3 else line


def _generate_csv_lines(rng: Random) -> list[dict]:
    headers = [
        *(
            HEADER,
            "\ufeff" + HEADER,
            "\ufeff\ufeff" + HEADER,
            '\ufeff"' + HEADER.replace(",", '","') + '"',
        ),
        *(
            ",".join(reversed(SALE_COLUMNS)),
            "note,note," + HEADER,
            HEADER + ",",
            HEADER + ",quantity,sale_id",
        ),
        *(
            HEADER.upper(),
            HEADER.replace(",", ";"),
            HEADER.replace(",", ", "),
            HEADER[8:],
            '"' + HEADER,
            "",
            None,
        ),
    ]
    rows = [
        {"file_id": 100, "line_no": 1, "line_text": HEADER},
        {"file_id": 101, "line_no": 2, "line_text": HEADER},
    ]
    for file_id, header in enumerate(headers):
        columns = (header or HEADER).replace("\ufeff", "").replace('"', "").split(",")
        lines = [header, *(_generate_csv_line(rng, columns) for _ in range(30))]
        rows += (
            {"file_id": file_id, "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(lines, 1)
        )
    return rows


def _generate_reseller_sales(rng: Random) -> list[dict]:
    rows = []
    for _ in range(200):
        row = _random_sale(rng, rng.randrange(-1, 150))
        row["unit_price"] += Decimal(
            rng.choice(("0", "0", "0", "0.005", "0.0025", "-0.0001"))
        )
        revenue_error = Decimal(
            rng.choice(("0", "0", "0", "0.01", "-0.01", "0.02", "0.0101"))
        )
        row |= {
            "revenue": row["quantity"] * row["unit_price"] + revenue_error,
            "reseller": rng.choice(("a", "A", "")),
        }
        rows.append(_inject_null(rng, row, (*SALE_COLUMNS, "revenue")))
    max_value_sale = sale(1, quantity=2**31 - 1, price="99999999.9999") | {
        "revenue": Decimal(-1),
        "reseller": "large",
    }
    return [*_with_duplicates(rng, rows), max_value_sale]


def _generate_sale_changes(rng: Random) -> list[dict]:
    rows = []
    for change_id in range(400):
        sale_id = rng.choice((5, 5000, rng.randrange(60), rng.randrange(660, 740)))
        row = _inject_null(rng, _random_sale(rng, sale_id), SALE_VALUES)
        is_delete = rng.random() < 0.25
        if is_delete and rng.random() < 0.8:
            row = {"sale_id": sale_id}
        delay = timedelta(
            days=rng.choice((0, 0, 1, 5, 40)), minutes=30 * rng.randrange(-1, 8)
        )
        rows.append(
            row
            | {
                "change_id": change_id,
                "changed_at": DST_TRANSITION + delay,
                "is_delete": is_delete,
            }
        )
    late_change = {"changed_at": DST_TRANSITION + timedelta(days=3), "is_delete": False}
    rows.append(
        late_change | {"change_id": 900, "sale_id": 2**63 - 1, "is_delete": True}
    )
    rows.append(
        late_change | {"change_id": 901} | sale(6000, date(2024, 2, 29), "Late booking")
    )
    return _with_duplicates(rng, rows)


def _generate_sale_feed(rng: Random) -> list[dict]:
    rows = []
    for sale_id in range(300):
        bucket_offset = timedelta(
            days=rng.choice((0, 0, 1, 23, 24)), minutes=15 * rng.randrange(-4, 40)
        )
        sold_at = (
            DST_TRANSITION
            + bucket_offset
            + timedelta(microseconds=rng.choice((0, 0, 1, -1, 500_000)))
        )
        delay = timedelta(seconds=rng.choice((0, 0, 3600, 3600.000001, -60, 200_000)))
        row = _random_sale(rng, sale_id) | {
            "sold_at": sold_at,
            "sent_at": sold_at + delay,
        }
        if sale_id % 40 == 39:
            row["product"] = "Never sold before"
        rows.append(
            _inject_null(
                rng, row, ("sold_at", "product", "region", "quantity", "unit_price")
            )
        )
    return _with_duplicates(rng, rows)


def _generate_product_renames(rng: Random) -> list[dict]:
    chain = [f"Rare {i}" for i in range(0, 70)]
    cycle = [f"Tied {i}" for i in range(8, 24)]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("Tied 0", "Tied 9"),
        ("Tied 1", "Tied 1"),
    ]
    names = (*sorted(set(PRODUCTS)), None)
    edges += ((rng.choice(names), rng.choice(names)) for _ in range(45))
    rows = [
        {
            "old_name": old,
            "new_name": new,
            "renamed_at": DST_TRANSITION + timedelta(hours=rng.choice((2.5, 3.25))),
        }
        for old, new in edges
    ]
    return _with_duplicates(rng, rows)


def _generate_run_log(rng: Random) -> list[dict]:
    rows = []
    for _ in range(300):
        run_id = rng.randrange(50)
        base_time = DST_TRANSITION if run_id % 2 else datetime(2026, 3, 31, 14)
        started_at = base_time + timedelta(minutes=15 * run_id + rng.choice((0, 15)))
        duration = timedelta(minutes=15, microseconds=rng.choice((0, 0, 0, 1)))
        row = {
            "run_id": run_id,
            "layer": rng.choice((*LAYERS, "Silver_Sales")),
            "status": rng.choice(
                ("success", "success", "failure", "started", "SUCCESS")
            ),
            "started_at": started_at,
            "finished_at": started_at + duration,
        }
        rows.append(_inject_null(rng, row, ("finished_at",)))
    return _with_duplicates(rng, rows)


def _generate_star_schema(rng: Random) -> dict[str, list[dict]]:
    prices = (
        1.005,
        2.675,
        -1.005,
        0.0,
        901.1,
        99999999.994,
        99999999.995,
        float("nan"),
        float("inf"),
        None,
    )
    quantities = (
        1.0,
        17.0,
        2.9,
        -2.9,
        0.0,
        2147483647.5,
        2147483648.0,
        float("nan"),
        float("-inf"),
        None,
    )
    line_items = [
        {
            "l_partkey": rng.choice((*range(12), None)),
            "l_suppkey": rng.randrange(7),
            "l_quantity": rng.choice(quantities),
            "l_shipdate": rng.choice(
                (datetime(1996, 1, 1), datetime(1998, 12, 31, 23, 59), None)
            ),
        }
        for _ in range(500)
    ]
    valid_line_item = {
        "l_partkey": 4,
        "l_suppkey": 0,
        "l_quantity": 1.0,
        "l_shipdate": datetime(1997, 1, 1),
    }
    parts = [
        {"p_partkey": key, "p_name": f"part {key}", "p_retailprice": price}
        for key, price in enumerate(prices)
    ]
    region_names = ("AMERICA", "ASIA", "AFRICA", None)
    return {
        "lineitem": _with_duplicates(rng, [valid_line_item, *line_items]),
        "part": [*parts, {"p_partkey": 10, "p_retailprice": 1.0}],
        "supplier": [{"s_suppkey": key, "s_nationkey": key} for key in range(6)],
        "nation": [{"n_nationkey": key, "n_regionkey": key} for key in range(5)],
        "region": [
            {"r_regionkey": key, "r_name": name}
            for key, name in enumerate(region_names)
        ],
    }
