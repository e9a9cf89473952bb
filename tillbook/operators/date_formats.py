"""Per-file format inference for ``order_date``, so that no format has to be configured.

A date is three digit groups joined by one separator. For each separator in a file, each date order (YMD, MDY, DMY) is
scored by the number of lines it parses as valid dates. ``03/04/2026`` is valid in two orders, so ties go to the order
with more lines matching the file's date. If that also ties and the orders disagree on a line, the file is *ambiguous*.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_isin, date_literal

DATE_ORDERS = ("YMD", "MDY", "DMY")
NO_SEPARATOR = "none"

_DATE_PATTERN = r"\A([0-9]++([-/.])[0-9]++\2[0-9]++)(?:[ T]|\z)"
_DATE_PART_PATTERNS = {
    "Y": "((?!0000)[0-9]{4})",
    "M": "([0-9]{1,2})",
    "D": "([0-9]{1,2})",
}


@dataclass(frozen=True)
class DateFormats:
    """Inferred formats: the file dates that use each (separator, date order) pair, and those that are ``ambiguous``."""

    days: dict[tuple[str, str], list[date]] = field(default_factory=dict)
    ambiguous: frozenset[date] = frozenset()

    def order_date(self) -> Column:
        """Parse ``order_date`` with the format inferred for its ``ds``; null if the format is unknown or ambiguous."""
        separator = _extract_separator(F.col("order_date"))
        text = _extract_date_text(F.col("order_date"))
        candidates = [
            F.when(
                date_isin("ds", days) & (separator == format_separator),
                parse_date_with_order(text, date_order),
            )
            for (format_separator, date_order), days in self.days.items()
        ]
        return F.coalesce(*candidates, date_literal(None))


def parse_date_with_order(text: Column, date_order: str) -> Column:
    """Parse three digit groups in ``date_order``. Return null unless they form a valid date in years 1 to 9999."""
    pattern = rf"\A{'[-/.]'.join(_DATE_PART_PATTERNS[part] for part in date_order)}\z"
    iso_replacement = "-".join(f"${date_order.index(part) + 1}" for part in "YMD")
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, iso_replacement).try_cast("date"),
    )


def score_date_orders(raw: DataFrame, file_key: Sequence[str] = ("ds",)) -> DataFrame:
    """Return the best date order (``reading``) per file and ``separator``, and whether it is ``ambiguous``.

    ``reading`` is null if no order parses any line. ``lines`` counts all lines, ``dated`` those that parse (ranging
    from ``first_date`` to ``last_date``), and ``on_day`` those matching ``ds``. Lines are pre-aggregated by date
    string, so each distinct string is parsed once and only counts are shuffled.
    """
    text_counts = raw.groupBy(
        *file_key, _extract_date_text(F.col("order_date")).alias("text")
    ).agg(F.count("*").alias("lines"))
    parsed = text_counts.withColumns(
        {
            date_order: parse_date_with_order(F.col("text"), date_order)
            for date_order in DATE_ORDERS
        }
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    def build_score(date_order: str) -> Column:
        parsed_date = F.col(date_order)
        return F.struct(
            count_lines_where(parsed_date.isNotNull()).alias("dated"),
            count_lines_where(parsed_date == F.col("ds")).alias("on_day"),
            F.lit(-DATE_ORDERS.index(date_order)).alias("precedence"),
            F.when(F.count(parsed_date) > 0, date_order).alias("reading"),
            F.min(parsed_date).alias("first_date"),
            F.max(parsed_date).alias("last_date"),
        )

    order_pairs = list(combinations(DATE_ORDERS, 2))
    scored = parsed.groupBy(
        *file_key, _extract_separator(F.col("text")).alias("separator")
    ).agg(
        F.sum("lines").alias("lines"),
        *[
            build_score(date_order).alias(f"{date_order}_score")
            for date_order in DATE_ORDERS
        ],
        *[
            F.bool_or(~F.col(left).eqNullSafe(F.col(right))).alias(
                f"{left}_not_{right}"
            )
            for left, right in order_pairs
        ],
    )

    def has_best_score(date_order: str) -> Column:
        score = F.col(f"{date_order}_score")
        return (score["dated"] == F.col("best.dated")) & (
            score["on_day"] == F.col("best.on_day")
        )

    conflicts = [
        has_best_score(left) & has_best_score(right) & F.col(f"{left}_not_{right}")
        for left, right in order_pairs
    ]
    return scored.withColumn(
        "best", F.greatest(*[f"{date_order}_score" for date_order in DATE_ORDERS])
    ).select(
        *file_key,
        "separator",
        "best.reading",
        "lines",
        *[f"best.{name}" for name in ("dated", "on_day", "first_date", "last_date")],
        F.greatest(*conflicts).alias("ambiguous"),
    )


def infer_formats(raw: DataFrame) -> DateFormats:
    """Infer the date formats for each ``ds``. At most three rows per day are collected to the driver."""
    days_by_format = defaultdict(list)
    ambiguous_days = set()
    for row in score_date_orders(raw).where(F.col("reading").isNotNull()).collect():
        if row.ambiguous:
            ambiguous_days.add(row.ds)
        else:
            days_by_format[row.separator, row.reading].append(row.ds)
    return DateFormats(dict(days_by_format), frozenset(ambiguous_days))


def _extract_date_text(order_date: Column) -> Column:
    """Extract the date portion before any time component, or null if it is not three separated digit groups."""
    return F.nullif(F.regexp_extract(order_date, _DATE_PATTERN, 1), F.lit(""))


def _extract_separator(order_date: Column) -> Column:
    return F.coalesce(
        F.nullif(F.regexp_extract(order_date, _DATE_PATTERN, 2), F.lit("")),
        F.lit(NO_SEPARATOR),
    )
