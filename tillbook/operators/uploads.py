"""Parse uploads, where each row's ``content`` is a complete CSV file with its own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.csv_text import has_open_quote, split_fields, split_records
from tillbook.operators.cleaning import null_missing
from tillbook.operators.evaluation import compute_once
from tillbook.schemas import FIELDS

STATUS_OK = "ok"


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Add each file's ``header``, its data ``records`` as arrays of fields, and its parse ``status``.

    The status is the first match among ``empty``, ``open_quote``, ``bad_header``, ``long_record`` and ``ok``.
    """
    raw_records = F.col("texts")
    parsed_records = F.col("table")
    parsed_df = (
        uploads_df.transform(compute_once, {"texts": split_records(F.col("content"))})
        .transform(compute_once, {"table": F.transform(raw_records, split_fields)})
        .withColumns(
            {
                "header": F.get(parsed_records, 0),
                "records": F.slice(
                    parsed_records, 2, F.greatest(F.size(parsed_records), F.lit(0))
                ),
            }
        )
    )
    header = F.col("header")
    recognized_fields = F.array_sort(F.filter(header, lambda name: name.isin(*FIELDS)))
    status = (
        F.when(header.isNull(), "empty")
        .when(has_open_quote(F.element_at(raw_records, -1)), "open_quote")
        .when(recognized_fields != F.lit(sorted(FIELDS)), "bad_header")
        .when(
            F.exists("records", lambda record: F.size(record) > F.size(header)),
            "long_record",
        )
        .otherwise(STATUS_OK)
    )
    return compute_once(parsed_df, {"status": status}).drop("texts", "table")


def is_readable() -> Column:
    """Return a predicate that is true for uploads that parsed successfully."""
    return F.col("status") == STATUS_OK


def extract_upload_lines(
    parsed_df: DataFrame, keep: Sequence[str] = ("file_id", "ds")
) -> DataFrame:
    """Explode readable files into raw order lines, mapping fields by header name and retaining the ``keep`` columns."""
    field_indices = F.array(
        *[F.array_position("header", name).cast("int") - 1 for name in FIELDS]
    )
    records_df = parsed_df.select(
        *keep,
        field_indices.alias("places"),
        F.when(is_readable(), F.col("records")).alias("records")
    )
    lines_df = records_df.select(*keep, "places", F.explode("records").alias("record"))
    fields = [
        F.get("record", F.col("places")[index]).alias(name)
        for index, name in enumerate(FIELDS)
    ]
    return null_missing(lines_df.select(*keep, *fields))
