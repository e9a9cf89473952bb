"""Generate a small synthetic dataset in which nearly every row is an edge case or deliberately corrupted."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import add_parquet_file, fact, june, line
from tillbook.schemas import FIELDS

PRODUCTS = [
    "Lamp",
    "lamp",
    "Lamp ",
    "Mug",
    "Vase",
    "Väse",
    "Desk Pad",
    "\U0001f4a1 Bulb",
    "\uff2camp",
    "",
]
PRODUCTS += [f"Gadget {number}" for number in range(8)]
CATALOG = {
    "Lamp": "Home",
    "Mug": "Home",
    "Desk Pad": "Office",
    "Gadget 1": "Toys",
    "Never Sold": "Toys",
}
REGIONS = [
    "North",
    "North",
    "North ",
    "north",
    "South",
    "Unknown",
    "Öst",
    "O\u0308st",
    "",
]
NAMES = [
    "Ann Lee",
    " Ann  Lee ",
    'Flo "F", Jr.',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "e\u0301",
    "é",
    "x" * 7000,
]
QUANTITIES = [
    "1",
    "2",
    "2.0",
    " 2 ",
    "+3",
    "2.5",
    "0.4",
    "1e1",
    "0",
    "-0",
    "-1",
    "NaN",
    "1d",
    "0x1p3",
    "two",
    "",
    None,
]
PRICES = [
    "10",
    "10.00",
    "5.05",
    "6.30",
    "8.50",
    ".5",
    "7.",
    "50.195",
    "-1.005",
    "0",
    "-0.0",
    "tbd",
    "1e999",
    "",
    None,
]
DISCOUNTS = [
    "0",
    "0.0",
    "0.1",
    "0.15",
    "0.05",
    ".125",
    "1",
    "1.5",
    "-0.1",
    "10%",
    "none",
    "nan",
    "",
    None,
]
OVERFLOW_VALUES = [
    {"quantity": "2147483647.5"},
    {"unit_price": "99999999.995"},
    {"discount": "99.995"},
]
OVERFLOW_VALUES += [
    {"quantity": "1e200", "unit_price": "1e200"},
    {"quantity": "1000", "unit_price": "1e7", "discount": "0"},
]
INVALID_DATES = [
    "06/04/2026",
    "04.06.2026",
    "02/30/2026",
    "2026-02-30",
    "0000-01-01",
    "2026-6-4",
    "2026-06-04x",
    "NA",
    None,
]
ROLLUP_TABLES = ("agg_daily_sales", "total_daily_sales")


def edge_case_line(rng: random.Random, day: int) -> dict:
    order_date = june(day) - timedelta(days=rng.choice([0] * 12 + [1, 3, -1]))
    return line(
        day,
        order_id=rng.choice([f"o{rng.randrange(60)}"] * 8 + ["NULL", None]),
        order_date=order_date.isoformat()
        + rng.choice(["", "", "", " 10:00", "Tjunk\n"]),
        customer_id=rng.choice(
            ["7", "7.0", "007", "8", "9" * 18, "9" * 19, "guest", "-7", "", None]
        ),
        customer_name=rng.choice([*NAMES, "None", None]),
        region=rng.choice([*REGIONS, "NA", None]),
        category=rng.choice(
            ["Home", "Home ", "Toys"] + ([None, "n/a"] if day == 5 else [])
        ),
        product=rng.choice([*PRODUCTS[:6], None]),
        quantity=rng.choice(QUANTITIES[:8] * 3 + QUANTITIES),
        unit_price="" if day == 3 else rng.choice(PRICES[:11] * 2 + PRICES),
        discount=rng.choice(DISCOUNTS),
    )


def edge_case_raw_lines(rng: random.Random) -> list[dict]:
    """Generate raw lines: June 3 has no prices, 4 and 8 are rejected, 5 has missing categories and 6 has no file."""
    lines = [
        edge_case_line(rng, day) for day in (1, 2, 3, 4, 5, 7, 8) for _ in range(70)
    ]
    lines += [line(4, order_date=text) for text in INVALID_DATES] + [
        line(8, **overrides) for overrides in OVERFLOW_VALUES
    ]
    lines += [
        line(7, quantity="2147483647.4", unit_price="1"),
        line(7, quantity="1", unit_price="99999999.994"),
    ]
    lines += [line(7, discount=text) for text in ("ten", "10%", "0", "-0", None)]
    lines += [
        line(7, order_date=text) for text in ("0001-01-01", "1582-10-10", "9999-12-31")
    ]
    lines += [{**dict.fromkeys(FIELDS), "ds": june(1)}]
    resent_lines = [{**row, "ds": june(2)} for row in lines[:15]]
    return lines + rng.choices(lines, k=60) + resent_lines


def edge_case_deliveries(rng: random.Random, raw_lines: list[dict]) -> list[dict]:
    def make_delivery(hour: int, rows: list[dict]) -> list[dict]:
        return [{**row, "delivered_at": datetime(2026, 6, 20, hour)} for row in rows]

    first_day_lines = [row for row in raw_lines if row["ds"] == june(1)]
    return [
        *make_delivery(
            9, first_day_lines[10:] + [edge_case_line(rng, 1) for _ in range(5)]
        ),
        *make_delivery(7, first_day_lines),
        *make_delivery(7, [edge_case_line(rng, 2) for _ in range(20)]),
        *make_delivery(8, [line(2), line(2, order_date="junk")]),
        *make_delivery(7, [line(4), line(4), line(4, quantity="2.0")]),
        *make_delivery(7, [line(6, region=None)]),
        *make_delivery(7, [line(7, quantity="0")]),
    ]


def edge_case_uploads(rng: random.Random) -> list[dict]:
    def format_csv_field(value: str | None) -> str:
        needs_quotes = value and (
            any(char in value for char in '",\r\n') or rng.random() < 0.1
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    lines_by_day = {
        day: [edge_case_line(rng, day) for _ in range(30)] for day in (1, 2, 5)
    }
    contents = []
    for day in (1, 2, 5) * 5:
        header = (
            rng.sample([*FIELDS, "channel"], 11) if rng.random() < 0.5 else list(FIELDS)
        )
        records = [header] + [
            [row.get(name, "web") for name in header]
            for row in rng.choices(lines_by_day[day], k=12)
        ]
        records.append(records[-1][:9])
        text = rng.choice(["\n", "\r\n", "\n\n"]).join(
            ",".join(map(format_csv_field, record)) for record in records
        )
        contents.append((day, rng.choice(["", "\ufeff", "\r\n"]) + text))
    header_line = ",".join(FIELDS)
    malformed = [
        None,
        "",
        "\ufeff\n",
        f'{header_line}\n"open',
        f"{header_line},region",
        header_line.upper(),
        f"{header_line}\n{',' * 10}",
    ]
    contents += [(1, text) for text in malformed] + [
        (3, header_line),
        (4, None),
        contents[0],
        contents[0],
        (2, contents[0][1]),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": f"sales_{june(day)}_{file_id}.csv",
            "ds": june(day),
            "arrived_at": datetime(2026, 6, day + 1, 6)
            + timedelta(microseconds=rng.choice([-1, 0, 1, 10**11])),
            "content": content,
        }
        for file_id, (day, content) in enumerate(contents, 1)
    ]


def edge_case_facts(rng: random.Random) -> list[dict]:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.06 else value

    days = [
        date(2025, 5, 31),
        date(2025, 6, 1),
        date(2025, 12, 31),
        date(2026, 3, 30),
        date(2026, 5, 30),
    ]
    days += [date(2026, 5, 31), *map(june, (1, 2, 3, 4, 6))]
    rows = []
    for day in days:
        for _ in range(rng.choice([3, 40, 90])):
            quantity, price = rng.choice([1, 1, 2, 8, 0, -1]), Decimal(
                rng.choice(["5", "5", "5", "5.01", "400", "0"])
            )
            discount = Decimal(rng.choice(["0", "0.10", "0.15", "1", "-0.10", "1.50"]))
            rows.append(
                fact(
                    day,
                    order_id=maybe_null(f"o{rng.randrange(220)}"),
                    customer_id=maybe_null(rng.choice([1000, rng.randrange(-5, 400)])),
                    customer_name=maybe_null(rng.choice(NAMES)),
                    region=rng.choice(REGIONS + [None] * (day.day == 31)),
                    category=rng.choice(
                        ["Home", "Toys", ""] + [None] * (day.day in (30, 2))
                    ),
                    product=maybe_null(rng.choice(PRODUCTS)),
                    quantity=maybe_null(quantity),
                    unit_price=maybe_null(price),
                    discount=maybe_null(discount),
                    revenue=maybe_null(
                        round(quantity * price * (1 - discount), 2)
                        + rng.choice([0] * 9 + [1])
                    ),
                    loaded_at=maybe_null(
                        datetime(day.year, day.month, day.day)
                        + timedelta(rng.randrange(-1, 4))
                    ),
                )
            )
    reloaded_rows = [
        {**row, "loaded_at": rng.choice([None, datetime(2026, 7, 1)])}
        for row in rng.sample(rows, 25)
    ]
    null_measures_row = fact(
        6,
        region="Void",
        category="Void",
        product="Void",
        customer_id=9,
        quantity=None,
        revenue=None,
    )
    outliers = [
        fact(4, product="Mug", unit_price=price)
        for price in [5] * 200 + [10**power for power in range(2, 8)]
    ]
    max_values = {
        "customer_id": 2**63 - 1,
        "unit_price": "99999999.99",
        "revenue": "9999999999.99",
        "product": "Vase",
    }
    boundary_rows = [fact(date(2026, 5, 31), category="Huge", **max_values)]
    boundary_rows += [fact(6, category="Huge", quantity=2**31 - 1, **max_values)]
    return [
        *rows,
        *rng.choices(rows, k=30),
        *reloaded_rows,
        null_measures_row,
        *outliers,
        *boundary_rows,
    ]


def edge_case_rollups(rng: random.Random, facts: list[dict]) -> list[dict]:
    """Build one rollup row per fact with a non-null key so totals reconcile, then corrupt four dates in different ways."""
    keyed_facts = [row for row in facts if None not in (row["region"], row["category"])]
    rows = [{**row, "orders": 1, "units": row["quantity"]} for row in keyed_facts]
    missing_date, wrong_revenue_date, wrong_region_date, extra_row_date = rng.sample(
        sorted({row["order_date"] for row in rows}), 4
    )
    row_by_date = {row["order_date"]: row for row in rows}
    row_by_date[wrong_revenue_date]["revenue"] = (
        row_by_date[wrong_revenue_date]["revenue"] or 0
    ) - Decimal("0.01")
    row_by_date[wrong_region_date]["region"] += " "
    null_measures_row = {
        **row_by_date[extra_row_date],
        "region": "Nowhere",
        "orders": None,
        "units": None,
        "revenue": None,
    }
    orphan_row = {**rows[0], "order_date": date(2024, 2, 29)}
    return [row for row in rows if row["order_date"] != missing_date] + [
        null_measures_row,
        orphan_row,
    ]


def write_order_system(data_dir: Path, rng: random.Random) -> None:
    nan, inf = float("nan"), float("inf")
    line_items = [
        {
            "l_orderkey": rng.randrange(8),
            "l_partkey": rng.choice([0, 1, 2, 3, 4, 5, None]),
            "l_linenumber": rng.randrange(2),
            "l_quantity": rng.choice([1.0, 2.5, 3.0, 0.0, 3e9, nan, inf, None]),
            "l_discount": rng.choice([0.0, 0.1, 100.0, nan, None]),
        }
        for _ in range(600)
    ]
    dates = [datetime(1998, 6, day % 3 + 1, 23) for day in range(6)] + [None]
    tables = {
        "lineitem": pa.Table.from_pylist(line_items + line_items[:50]),
        "orders": pa.table(
            {
                "o_orderkey": range(7),
                "o_custkey": [0, 1, 2, 3, 9, None, 0],
                "o_orderdate": dates,
            }
        ),
        "customer": pa.table(
            {
                "c_custkey": range(4),
                "c_name": list("abcd"),
                "c_nationkey": [0, 1, 7, None],
            }
        ),
        "nation": pa.table({"n_nationkey": [0, 1], "n_regionkey": [0, 5]}),
        "region": pa.table({"r_regionkey": [0], "r_name": ["EAST"]}),
        "part": pa.table(
            {
                "p_partkey": range(5),
                "p_name": list("vwxyz"),
                "p_type": ["TIN", "tin", None, "TIN", "TIN"],
                "p_retailprice": [5.05, -6.3, 1.0, nan, 1e8],
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    raw_lines = edge_case_raw_lines(rng)
    add_parquet_file(data_dir, "raw_order_lines", raw_lines)
    add_parquet_file(
        data_dir, "resent_order_lines", edge_case_deliveries(rng, raw_lines)
    )
    add_parquet_file(data_dir, "raw_csv_files", edge_case_uploads(rng))
    facts = edge_case_facts(rng)
    add_parquet_file(data_dir, "fact_sales", facts)
    add_parquet_file(
        data_dir,
        "product_catalog",
        [{"product": name, "category": category} for name, category in CATALOG.items()],
    )
    write_order_system(data_dir, rng)
    for table in ROLLUP_TABLES:
        add_parquet_file(data_dir, table, edge_case_rollups(rng, facts))


def write_empty_tables(data_dir: Path) -> None:
    """Write empty line item and sales tables. The catalog and the other order system tables still have rows."""
    write_order_system(data_dir, random.Random(0))
    pq.write_table(
        pq.read_table(data_dir / "lineitem.parquet").slice(0, 0),
        data_dir / "lineitem.parquet",
    )
    for table in (
        "raw_order_lines",
        "resent_order_lines",
        "raw_csv_files",
        "fact_sales",
        *ROLLUP_TABLES,
    ):
        add_parquet_file(data_dir, table, [])
    add_parquet_file(
        data_dir, "product_catalog", [{"product": "Lamp", "category": "Home"}]
    )
