"""Naive pure-Python reference implementations of the raw text parsing rules, used to verify Spark results."""

import math
import re
from collections.abc import Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from tillbook.functions.parsing import MISSING_TOKENS
from tillbook.schemas import FIELDS, NUMERIC_FIELDS

_HIGH_PRECISION_CONTEXT = Context(prec=400)


def null_if_missing(text: str | None) -> str | None:
    return None if text in MISSING_TOKENS else text


def number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def day(text: str | None) -> date | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)([ T].*)?", text or "", re.ASCII | re.DOTALL
    )
    try:
        return date(*map(int, match.groups()[:3])) if match else None
    except ValueError:
        return None


def dedup_key(line: dict) -> tuple:
    """Return a normalized key that is identical for duplicate lines."""
    values = {name: number(line[name]) for name in NUMERIC_FIELDS}
    return tuple(
        null_if_missing(line[name]) if values.get(name) is None else values[name]
        for name in FIELDS
    )


def to_decimal(value: float, scale: int, precision: int) -> Decimal | None:
    """Round to a decimal of the given scale and precision, or return None if the value is non-finite or overflows."""
    if not math.isfinite(value):
        return None
    rounded = Decimal(repr(value)).quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP, _HIGH_PRECISION_CONTEXT
    )
    return rounded if abs(rounded) < 10 ** (precision - scale) else None


def is_valid(line: dict) -> bool:
    return (
        number(line["unit_price"]) is not None and (number(line["quantity"]) or 0) > 0
    )


def sale(line: dict) -> tuple[int, Decimal] | None:
    """Return a line's stored quantity and revenue, or None if it cannot be loaded into its ``ds`` partition."""
    quantity = number(line["quantity"])
    price = number(line["unit_price"])
    discount = number(line["discount"]) or 0.0
    if not is_valid(line) or day(line["order_date"]) != line["ds"]:
        return None
    cents = (quantity * price) * (1 - discount) * 100
    revenue = to_decimal(round(cents) / 100, 2, 12) if math.isfinite(cents) else None
    units = to_decimal(quantity, 0, 10)
    if (
        None in (revenue, units, to_decimal(price, 2, 10), to_decimal(discount, 2, 4))
        or units >= 2**31
    ):
        return None
    return int(units), revenue


def read_csv(content: str | None) -> tuple[str, list[list[str]]]:
    """Parse CSV content character by character and return its status and records, header first."""
    text = (content or "").removeprefix("\ufeff")
    records = []
    fields = []
    field = ""
    pos = 0
    record_start = 0
    field_start = 0
    while pos <= len(text):
        if pos == field_start and text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos >= len(text):
                    return "open_quote", []
                field += text[pos]
                pos += 2 if text.startswith('""', pos) else 1
            pos += 1
        elif text.startswith(",", pos):
            fields, field, pos = [*fields, field], "", pos + 1
            field_start = pos
        elif pos == len(text) or text.startswith(("\n", "\r\n"), pos):
            if pos > record_start:
                records.append([*fields, field])
            fields = []
            field = ""
            pos = pos + (2 if text.startswith("\r\n", pos) else 1)
            record_start = field_start = pos
        else:
            field, pos = field + text[pos], pos + 1
    if not records:
        return "empty", []
    if any(records[0].count(name) != 1 for name in FIELDS):
        return "bad_header", records
    return (
        "long_record"
        if any(len(record) > len(records[0]) for record in records)
        else "ok"
    ), records


def read_csv_permissive(content: str | None) -> list[tuple]:
    """Return (line number, error, raw text, fields by name) for every record after the header."""
    text = (content or "").removeprefix("\ufeff")
    pos = 0
    records = []
    while pos < len(text):
        start = pos
        fields = [""]
        field_start = pos
        has_open_quote = False
        while pos < len(text) and not text.startswith(("\n", "\r\n"), pos):
            if pos == field_start and text[pos] == '"' and not has_open_quote:
                end = pos + 1
                while end < len(text) and (
                    text[end] != '"' or text.startswith('""', end)
                ):
                    end += 2 if text[end] == '"' else 1
                has_open_quote = end >= len(text)
                if not has_open_quote:
                    fields[-1], pos = text[pos + 1 : end].replace('""', '"'), end
            elif text[pos] == ",":
                fields, field_start = [*fields, ""], pos + 1
            else:
                fields[-1] += text[pos]
            pos += 1
        if pos > start:
            records.append(
                (
                    1 + text.count("\n", 0, start),
                    has_open_quote,
                    text[start:pos],
                    fields,
                )
            )
        pos += 2 if text.startswith("\r\n", pos) else 1
    _, header_has_open_quote, _, header = records[0] if records else (0, False, "", [])
    bad_header = header_has_open_quote or any(
        header.count(name) != 1 for name in FIELDS
    )
    parsed_records = []
    for line_number, has_open_quote, raw_text, fields in records[1:]:
        checks = {
            "bad_header": bad_header,
            "open_quote": has_open_quote,
            "long_record": len(fields) > len(header),
        }
        error = next((name for name, failed in checks.items() if failed), None)
        parsed_records.append(
            (line_number, error, raw_text, {} if error else dict(zip(header, fields)))
        )
    return parsed_records


def parse_uploads(uploads: Iterable[dict]) -> list[dict]:
    """Return the records of all well-formed uploads, each merged with its upload's columns."""
    lines = []
    for upload in uploads:
        status, records = read_csv(upload["content"])
        for record in records[1:] if status == "ok" else []:
            fields_by_name = dict(zip(records[0], record))
            lines.append(
                {
                    **upload,
                    **{
                        name: null_if_missing(fields_by_name.get(name))
                        for name in FIELDS
                    },
                }
            )
    return lines


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]
