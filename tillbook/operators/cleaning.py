"""Cleaning steps that turn raw order lines into fact table rows.

A line passes through these stages:

* *raw*: ten string fields, plus the ``ds`` of its source file;
* *parsed*: missing fields are null and the three numeric fields are doubles. Lines are deduplicated at this stage, so
  ``10.0`` equals ``10.00``, while a blank region still differs from ``Unknown``;
* *clean*: defaults are filled, the date and customer ID are parsed, and revenue is computed;
* *stored*: cast to the exact types of the fact table.

Each step preserves unrecognized columns, so callers can pass their own through.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.functions.hashing import fingerprint, row_hash
from tillbook.functions.parsing import (
    MISSING_TOKENS,
    parse_iso_date,
    parse_date_with_pattern,
    parse_id,
    parse_number,
    null_if_missing,
)
from tillbook.operators.date_formats import DateFormats
from tillbook.operators.evaluation import compute_once
from tillbook.schemas import (
    CLEAN_LINES,
    DATE,
    DISCOUNT,
    FIELDS,
    INT,
    NUMERIC_FIELDS,
    PRICE,
    REVENUE,
    UNKNOWN_REGION,
    build_schema,
)
from tillbook.sources.scratch import create_local_dataframe

NO_PRICE = "no_price"
BAD_QUANTITY = "bad_quantity"
UNDATED = "undated"
TOO_LARGE = "too_large"
OTHER_DAY = "other_day"
REJECTION_REASONS = (NO_PRICE, BAD_QUANTITY, UNDATED, TOO_LARGE, OTHER_DAY)

_UNPARSED_COLUMNS = {name: f"{name}_junk" for name in NUMERIC_FIELDS}
# Two parsed lines are duplicates if they match on all of these columns.
DEDUP_COLUMNS = (*FIELDS, *_UNPARSED_COLUMNS.values())


def null_missing(raw: DataFrame, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Replace empty fields and missing-value markers such as ``N/A`` with null."""
    return raw.withColumns({name: null_if_missing(name, missing) for name in FIELDS})


def coerce_numerics(lines: DataFrame) -> DataFrame:
    """Parse quantity, price and discount as numbers. Unparseable values move to a ``_junk`` column."""
    with_originals = lines.withColumns(
        {unparsed_col: F.col(name) for name, unparsed_col in _UNPARSED_COLUMNS.items()}
    )
    parsed = compute_once(
        with_originals, {name: parse_number(F.col(name)) for name in NUMERIC_FIELDS}
    )
    return parsed.withColumns(
        {
            unparsed_col: F.when(F.isnull(name), F.col(unparsed_col))
            for name, unparsed_col in _UNPARSED_COLUMNS.items()
        }
    )


def parse_lines(raw: DataFrame) -> DataFrame:
    """Replace missing values with null and parse the numeric fields."""
    return raw.transform(null_missing).transform(coerce_numerics)


def drop_exact_duplicates(
    parsed: DataFrame, within: Sequence[str] = ("ds",)
) -> DataFrame:
    """Deduplicate lines within each file. Partial aggregation collapses any number of duplicates before the shuffle."""
    return parsed.select(*within, *DEDUP_COLUMNS).distinct()


def deduplicate_with_counts(
    parsed: DataFrame, within: Sequence[str] = ("ds",)
) -> DataFrame:
    """Deduplicate like ``drop_exact_duplicates``, adding each line's occurrence count as ``copies``."""
    return parsed.groupBy(*within, *DEDUP_COLUMNS).agg(F.count("*").alias("copies"))


def repartition_by_day(
    parsed: DataFrame, tasks_per_day: Mapping[date, int]
) -> DataFrame:
    """Keep only the given days and hash each into its own range of partitions. Duplicates get the same ``task``."""
    task_counts = list(tasks_per_day.values())
    schema = build_schema(ds=DATE, tasks=INT, first_task=INT)
    task_ranges = create_local_dataframe(
        parsed.sparkSession,
        zip(tasks_per_day, task_counts, accumulate(task_counts, initial=0)),
        schema,
    )
    task_id = F.col("first_task") + F.pmod(row_hash(*DEDUP_COLUMNS), F.col("tasks"))
    # Safe to broadcast: there is only one row per calendar day.
    assigned = parsed.join(F.broadcast(task_ranges), "ds").select(
        *parsed.columns, task_id.cast(INT).alias("task")
    )
    return assigned.repartitionById(max(sum(task_counts), 1), "task")


def with_line_key(parsed: DataFrame) -> DataFrame:
    """Add ``line_key``, a hash to store or shuffle in place of the full line when only its identity matters."""
    return parsed.withColumn("line_key", fingerprint(*DEDUP_COLUMNS))


def require_price(parsed: DataFrame) -> DataFrame:
    """Drop lines without a price. Zero and negative prices are kept."""
    return parsed.where(F.col("unit_price").isNotNull())


def require_positive_quantity(parsed: DataFrame) -> DataFrame:
    """Drop lines whose quantity is missing, zero or negative."""
    return parsed.where(F.col("quantity") > 0)


def filter_valid_lines(raw: DataFrame) -> DataFrame:
    """Parse raw lines and keep those with a non-null price and a positive quantity."""
    return (
        parse_lines(raw).transform(require_price).transform(require_positive_quantity)
    )


def fill_region(lines: DataFrame) -> DataFrame:
    """Fill null regions with ``UNKNOWN_REGION``, so that those lines still appear in reports."""
    return lines.withColumn("region", F.coalesce("region", F.lit(UNKNOWN_REGION)))


def default_discount(lines: DataFrame) -> DataFrame:
    """Default missing or unparseable discounts to zero."""
    return lines.withColumn("discount", F.coalesce("discount", F.lit(0.0)))


def net_revenue(lines: DataFrame) -> DataFrame:
    """Add the line's ``revenue`` after discount, rounded to the cent."""
    return lines.withColumn(
        "revenue",
        money.line_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount")),
    )


def normalize_date(
    lines: DataFrame, formats: Sequence[str] | DateFormats = ()
) -> DataFrame:
    """Parse ``order_date`` as an ISO date, falling back to ``formats``. Unparseable dates become null.

    ``formats`` is either a sequence of datetime patterns, tried in order, or the formats inferred for each file.
    """
    text = F.col("order_date")
    fallbacks = (
        [formats.order_date()]
        if isinstance(formats, DateFormats)
        else [parse_date_with_pattern(text, p) for p in formats]
    )
    return compute_once(
        lines, {"order_date": F.coalesce(parse_iso_date(text), *fallbacks)}
    )


def normalize_customer(lines: DataFrame) -> DataFrame:
    """Parse ``customer_id`` as a numeric ID. Invalid IDs become null."""
    return lines.withColumn("customer_id", parse_id(F.col("customer_id")))


def repair_lines(
    parsed: DataFrame, date_formats: Sequence[str] | DateFormats = ()
) -> DataFrame:
    """Clean parsed lines. Lines that only become identical through cleaning are distinct sales and are all kept."""
    return (
        parsed.transform(fill_region)
        .transform(default_discount)
        .transform(net_revenue)
        .transform(normalize_date, date_formats)
        .transform(normalize_customer)
    )


def select_clean_columns(lines: DataFrame) -> DataFrame:
    """Select the ``CLEAN_LINES`` columns in schema order."""
    return lines.select(*CLEAN_LINES.names)


def clean_sales(raw: DataFrame, date_formats: DateFormats = DateFormats()) -> DataFrame:
    """Validate, deduplicate and clean each file's lines, using a single shuffle."""
    return select_clean_columns(
        repair_lines(drop_exact_duplicates(filter_valid_lines(raw)), date_formats)
    )


def clean_sales_with_counts(
    raw: DataFrame,
    date_formats: DateFormats = DateFormats(),
    tasks_per_day: Mapping[date, int] | None = None,
) -> DataFrame:
    """Clean like ``clean_sales``, adding ``copies`` so that a load can reconcile row counts with the source file.

    With ``tasks_per_day``, only those days are returned, partitioned by day so they can be written without another
    shuffle. Deduplication then happens after the shuffle, so avoid this option for days with a heavily duplicated line.
    """
    valid = filter_valid_lines(raw)
    if tasks_per_day is None:
        deduplicated = deduplicate_with_counts(valid)
    else:
        deduplicated = deduplicate_with_counts(
            repartition_by_day(valid, tasks_per_day), within=("task", "ds")
        )
    return repair_lines(deduplicated, date_formats).select(*CLEAN_LINES.names, "copies")


def fits_fact_table() -> Column:
    """Return whether a clean line's numeric values fit the fact table's column types."""
    return (
        money.fits_int(F.col("quantity"))
        & money.fits_decimal(F.col("unit_price"), PRICE)
        & money.fits_decimal(F.col("discount"), DISCOUNT)
        & money.fits_decimal(F.col("revenue"), REVENUE)
    )


def rejection_reason() -> Column:
    """Return the first of ``REJECTION_REASONS`` that applies to a clean line, or null if it can be loaded."""
    return (
        F.when(F.col("unit_price").isNull(), NO_PRICE)
        .when(F.coalesce("quantity", F.lit(0)) <= 0, BAD_QUANTITY)
        .when(F.col("order_date").isNull(), UNDATED)
        .when(~fits_fact_table(), TOO_LARGE)
        .when(F.col("order_date") != F.col("ds"), OTHER_DAY)
    )


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Return every raw line unchanged, with a rejection ``reason`` that is null for loadable lines."""
    clean = (
        raw.withColumn("as_sent", F.struct(*raw.columns))
        .transform(parse_lines)
        .transform(repair_lines)
    )
    return clean.select("as_sent.*", rejection_reason().alias("reason"))


def conform_fact(clean: DataFrame) -> DataFrame:
    """Cast clean lines to the fact table's types, rounding half away from zero. Values that overflow become null."""
    return clean.withColumns(
        {
            "quantity": F.round("quantity").try_cast("int"),
            "unit_price": F.col("unit_price").try_cast(PRICE),
            "discount": F.col("discount").try_cast(DISCOUNT),
            "revenue": F.col("revenue").try_cast(REVENUE),
        }
    )


def select_loadable_lines(clean: DataFrame) -> DataFrame:
    """Keep valid clean lines whose order date matches ``ds`` and whose values fit, cast to the fact table's types."""
    return clean.where(
        (F.col("order_date") == F.col("ds")) & fits_fact_table()
    ).transform(conform_fact)


def stamp_loaded_at(lines: DataFrame) -> DataFrame:
    """Add the ``loaded_at`` timestamp, in UTC."""
    return lines.withColumn(
        "loaded_at", F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    )


def flag_high_value(lines: DataFrame) -> DataFrame:
    """Add ``is_high_value``, which is never null."""
    return lines.withColumn("is_high_value", money.is_high_value(F.col("revenue")))


def with_load_metadata(conformed: DataFrame) -> DataFrame:
    """Add the ``loaded_at`` and ``is_high_value`` columns that every load writes."""
    return conformed.transform(stamp_loaded_at).transform(flag_high_value)
