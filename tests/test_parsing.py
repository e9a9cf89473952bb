"""Tests for text parsing and monetary rounding, checked against Python reference implementations."""

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import collect_tuples
from tillbook.functions import money, parsing
from tillbook.functions.dates import (
    date_isin,
    explode_date_range,
    date_seed,
    date_literal,
    list_days,
)
from tillbook.functions.hashing import fingerprint
from tillbook.schemas import DISCOUNT, DOUBLE, PRICE, REVENUE, TEXT, build_schema
from tillbook.sources.scratch import create_local_dataframe


def read(spark, texts, expression):
    return [
        value
        for (value,) in collect_tuples(
            create_local_dataframe(spark, zip(texts), build_schema(text=TEXT)).select(
                expression
            )
        )
    ]


def test_parse_number_accepts_only_decimal_literals(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("0123456789+-.eE \tdfx_\n٣\x1f\xa0", k=rng.randrange(7)))
        for _ in range(20_000)
    ]
    texts += [
        "NaN",
        "Infinity",
        "inf",
        "0x1p3",
        "1e999",
        "1e-999",
        "2\u2028",
        "9" * 5000 + "x",
        None,
    ]
    assert read(spark, texts, parsing.parse_number(F.col("text"))) == [
        by_hand.number(text) for text in texts
    ]


def test_parse_iso_date_validates_date_and_ignores_time(spark):
    years = ("0000", "0001", "1582", "2024", "2026")
    texts = [
        f"{year}-{month_day}"
        for year in years
        for month_day in ("02-29", "10-10", "13-01")
    ]
    texts += [
        f"2026-06-01{suffix}" for suffix in ("", " ", "T", " 25:99\nx", "t", "x", "\n")
    ]
    texts += [" 2026-06-01", "2026-6-1", "20260601", "２０２６-06-01", "", None]
    assert read(spark, texts, parsing.parse_iso_date(F.col("text"))) == [
        by_hand.day(text) for text in texts
    ]


def test_non_iso_date_formats_are_parsed_strictly(spark):
    texts = [
        "06/02/2026",
        "06.02.2026",
        "02/30/2026",
        "6/2/2026",
        "2026-06-02",
        "01.01.0000",
    ]
    assert (
        read(spark, texts, parsing.parse_month_first_date(F.col("text")))
        == [date(2026, 6, 2)] + [None] * 5
    )
    assert (
        read(spark, texts, parsing.parse_day_first_date(F.col("text")))
        == [None, date(2026, 2, 6)] + [None] * 4
    )


def test_parse_id(spark):
    texts = [
        "12",
        "012.0",
        "9" * 18,
        "9" * 19,
        "12.00",
        "12.",
        " 12",
        "-1",
        "12\n",
        None,
    ]
    assert (
        read(spark, texts, parsing.parse_id(F.col("text")))
        == [12, 12, 10**18 - 1] + [None] * 7
    )


def test_null_tokens_match_exactly_and_are_configurable(spark):
    assert read(
        spark, ["NA", "", "na", " NA", "none"], parsing.null_if_missing("text")
    ) == [None, None, "na", " NA", "none"]
    assert read(
        spark, ["NA", "it's", "a\\b"], parsing.null_if_missing("text", ["it's", "a\\b"])
    ) == ["NA", None, None]


def test_revenue_rounding_matches_numpy_for_typical_inputs(spark):
    grid_df = spark.range(8 * 5 * 49_501).select(
        (F.col("id") % 8 + 1).cast("double").alias("quantity"),
        (F.floor(F.col("id") / 40 + 500) / 100).cast("double").alias("price"),
        F.get(F.lit([0.0, 0.05, 0.1, 0.15, 0.2]), (F.col("id") % 5).cast("int")).alias(
            "discount"
        ),
    )
    table = grid_df.withColumn(
        "revenue", money.line_revenue(*map(F.col, grid_df.columns))
    ).toArrow()
    quantity, price, discount, revenue = (column.to_numpy() for column in table.columns)
    assert np.array_equal(revenue, np.round(quantity * price * (1 - discount), 2))


@pytest.mark.parametrize("kind", [PRICE, DISCOUNT, REVENUE])
def test_fits_decimal_matches_cast_at_overflow_boundary(spark, kind):
    limit = 10 ** (kind.precision - 2) - 0.005
    edge_values = [
        np.nextafter(limit, 0),
        limit,
        np.nextafter(limit, np.inf),
        1.005,
        2.675,
        1e300,
        np.inf,
        np.nan,
    ]
    values = [float(sign * value) for value in edge_values for sign in (1, -1)]
    amount = F.col("amount")
    result_df = create_local_dataframe(
        spark, zip(values), build_schema(amount=DOUBLE)
    ).select(money.fits_decimal(amount, kind), amount.try_cast(kind))
    expected = [by_hand.to_decimal(value, 2, kind.precision) for value in values]
    assert collect_tuples(result_df) == [
        (value is not None, value) for value in expected
    ]


def test_format_money_adds_thousands_separators(spark):
    amounts = [
        Decimal("-1234.50"),
        Decimal("0.00"),
        Decimal("-0.05"),
        Decimal("12345678901234567890.12"),
    ]
    result_df = spark.range(1).select(
        *[money.format_money(F.lit(amount)) for amount in amounts]
    )
    assert collect_tuples(result_df) == [
        ("-1,234.50", "0.00", "-0.05", "12,345,678,901,234,567,890.12")
    ]


def test_calendar_helpers(spark):
    start_date = date(1582, 10, 3)
    end_date = date(1582, 10, 16)
    days_df = spark.range(1).select(
        explode_date_range(date_literal(start_date), date_literal(end_date)).alias(
            "day"
        )
    )
    assert collect_tuples(days_df) == list(zip(list_days(start_date, end_date)))
    assert collect_tuples(
        days_df.where(date_isin("day", [date(1582, 10, 10)])).select(date_seed("day"))
    ) == [(15821010,)]
    assert (
        spark.range(1)
        .select(explode_date_range(date_literal(end_date), date_literal(start_date)))
        .isEmpty()
    )


def test_fingerprint_distinguishes_column_positions_but_not_signed_zeros(spark):
    rows = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
        ("a", None, None),
        ("a", None, -0.0),
    ]
    hashes = collect_tuples(
        create_local_dataframe(
            spark, rows, build_schema(a=TEXT, b=TEXT, c=DOUBLE)
        ).select(fingerprint("a", "b", "c"))
    )
    assert len(set(hashes[:5])) == 5
    assert hashes[5] == hashes[0]
