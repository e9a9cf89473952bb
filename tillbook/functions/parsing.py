"""Parsers for raw text fields. Unparseable input returns null and never raises an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.literals import sql_text

# Strings treated as a missing value in any raw field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\z)"
_MONTH_FIRST_DATE_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4})\z"
_DAY_FIRST_DATE_PATTERN = r"\A(\d\d)\.(\d\d)\.(\d{4})\z"
_ID_PATTERN = r"\A\d{1,18}(?:\.0)?\z"


def null_if_missing(
    column: str, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace missing-value tokens in the named column with null."""
    return F.expr(
        f"CASE WHEN `{column}` NOT IN ({', '.join(map(sql_text, missing_tokens))}) THEN `{column}` END"
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null. Spark would otherwise sort NaN and positive infinity above zero."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number as a double. A cast alone would also accept ``1d``, ``0x1p3`` and ``NaN``."""
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date, ignoring anything after a following space or ``T``."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def parse_date_with_pattern(text: Column, pattern: str) -> Column:
    """Parse a valid date in the years 1 to 9999 that round-trips exactly through the datetime ``pattern``."""
    parsed_date = F.try_to_date(text, pattern)
    return F.when(
        (F.date_format(parsed_date, pattern) == text)
        & F.year(parsed_date).between(1, 9999),
        parsed_date,
    )


def parse_month_first_date(text: Column) -> Column:
    """Parse a valid ``MM/DD/YYYY`` date."""
    return F.when(
        text.rlike(_MONTH_FIRST_DATE_PATTERN),
        parse_iso_date(F.regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2")),
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid ``DD.MM.YYYY`` date."""
    return F.when(
        text.rlike(_DAY_FIRST_DATE_PATTERN),
        parse_iso_date(F.regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")),
    )


def parse_id(text: Column) -> Column:
    """Parse an account number, including one that a spreadsheet has converted from ``1234`` to ``1234.0``."""
    return F.when(
        text.rlike(_ID_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )
