"""Tests for inferring each file's date format and loading with it. Dates are synthetic and deliberately malformed."""

import random

from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    row_multiset,
    june,
    write_landing_file,
    line,
    make_raw_df,
    record,
    collect_tuples,
)
from tillbook.audits.deliveries import infer_date_formats
from tillbook.operators.date_formats import score_date_orders
from tillbook.plans.backfill import backfill
from tillbook.plans.daily import run_days
from tillbook.plans.outcomes import get_latest_load_results
from tillbook.sql_definitions import load_sql_definition

DATES_BY_DAY = {
    1: ["01/06/2026", "1/6/2026 10:00", "2026-06-01"],
    2: ["06/02/2026", "02.06.2026", "2026/6/2T"],
    3: ["06/03/2026", "06/03/2026", "13/05/2026"],
    4: ["01/02/2026"],
    5: ["05/06/2026", "31/06/2026"],
    6: ["06/06/2026", "6-6-2026"],
}


def test_picks_format_that_parses_most_lines_and_breaks_ties_by_file_date(spark):
    raw_df = make_raw_df(
        spark,
        [
            line(day, order_date=text)
            for day, texts in DATES_BY_DAY.items()
            for text in texts
        ],
    )
    scores_df = score_date_orders(raw_df).where("separator = '/'").orderBy("ds")
    assert collect_tuples(
        scores_df, "reading", "lines", "dated", "on_day", "ambiguous"
    ) == [
        ("DMY", 2, 2, 2, False),
        ("YMD", 2, 1, 1, True),
        ("DMY", 3, 3, 0, False),
        ("MDY", 1, 1, 0, True),
        ("DMY", 2, 1, 1, False),
        ("MDY", 1, 1, 1, False),
    ]


def test_inference_matches_sql_definition_on_random_date_strings(spark, tmp_path):
    rng = random.Random(1)
    date_parts = [
        "6",
        "06",
        "06",
        "1",
        "02",
        "3",
        "13",
        "29",
        "31",
        "0",
        "006",
        "2026",
        "2026",
        "2024",
        "0000",
        "0001",
        "٦",
    ]

    def random_date_string():
        separators = rng.choice(["--", "//", "//", "..", "/-"])
        first, second, third = rng.choice(
            [
                (date_parts, date_parts, date_parts),
                (date_parts[:7], date_parts[:7], ["2026"]),
            ]
        )
        text = f"{rng.choice(first)}{separators[0]}{rng.choice(second)}{separators[1]}{rng.choice(third)}"
        return rng.choice(
            [text] * 6
            + [
                f"{text} 1/1",
                f"{text}T\n",
                f"{text}\n",
                f" {text}",
                f"{text}t",
                "",
                None,
            ]
        )

    add_parquet_file(
        tmp_path,
        "raw_order_lines",
        [
            line(rng.randint(1, 30), order_date=random_date_string())
            for _ in range(3000)
        ],
    )
    resent_lines = [
        line(
            rng.randint(1, 6),
            order_date=random_date_string(),
            delivered_at=rng.randrange(200),
        )
        for _ in range(3000)
    ]
    add_parquet_file(tmp_path, "resent_order_lines", resent_lines)
    formats_df = infer_date_formats(spark, str(tmp_path))
    assert_matches_sql(formats_df, tmp_path, load_sql_definition(infer_date_formats))
    assert {
        ("MDY", True),
        ("DMY", False),
        ("YMD", False),
        (None, False),
    } <= row_multiset(formats_df, "reading", "ambiguous").keys()


def test_date_inference_is_opt_in_and_rejects_ambiguous_files(warehouse):
    for day, texts in DATES_BY_DAY.items():
        write_landing_file(
            warehouse,
            f"sales_{june(day)}.csv",
            *[record(1, sold=text) for text in texts],
        )
    days = list(map(june, DATES_BY_DAY))
    assert {load.status for load in run_days(warehouse, days)} == {"refused"}
    loads = run_days(warehouse, days, infer_dates=True)
    assert [(load.status, load.rows, load.file.ambiguous) for load in loads] == [
        ("ok", 3, False),
        ("refused", 0, True),
        ("empty", 0, False),
        ("refused", 0, True),
        ("refused", 0, False),
        ("ok", 2, False),
    ]
    assert (
        "ambiguous" in loads[3].file.reason
        and get_latest_load_results(warehouse) == loads
    )
    assert row_multiset(warehouse.facts.read(), "order_date") == {
        (june(1),): 3,
        (june(6),): 2,
    }


def test_ambiguous_dates_in_non_sale_lines_are_reported_without_rejecting_file(
    spark, warehouse
):
    raw_df = make_raw_df(
        spark,
        [
            line(20, order_date="20.6.2026"),
            line(20, order_date="01/02/2026", quantity="0"),
        ],
    )
    (load,) = backfill(warehouse, raw_df, infer_dates=True)
    assert (load.status, load.rows, load.file.ambiguous) == ("ok", 1, True)
