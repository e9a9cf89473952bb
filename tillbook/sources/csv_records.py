"""Parallel CSV reader that applies one grammar to files of any size, including those with multiline values.

Spark's built-in reader assigns a multiline file to a single task, and silently loads only part of a malformed one. This
module reads files as plain lines and groups them into *chunks*, identified by the ``stretch`` column. Parsing a chunk
depends on whether it starts inside quotes, so its ending quote state is computed for both cases. A prefix scan over
those two flags resolves each chunk's actual starting state. If a chunk starts mid-record, the remainder of that record
is appended to the chunk where it began. Each chunk then holds complete records, and is parsed independently with
``functions.csv_text``.

Most chunks are *well-formed* (the ``tidy`` column): each line is one valid record. A single regex match verifies this,
so these chunks skip both boundary detection and per-record validation.

Invalid UTF-8 bytes all decode to the same replacement character, which would make distinct lines compare equal. Records
containing them are therefore flagged, unless a fallback encoding is given, which is then used for the whole file.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions import csv_text
from tillbook.functions.encodings import REPLACEMENT_CHAR, decode_bytes
from tillbook.schemas import FIELDS, INT, LONG, TEXT, build_schema
from tillbook.session import overridden, get_task_count
from tillbook.sources import archives, files
from tillbook.sources.partitioned import get_listing_settings
from tillbook.sources.scratch import create_local_dataframe, materialize

BAD_HEADER = "bad_header"
OPEN_QUOTE = "open_quote"
LONG_RECORD = "long_record"
BAD_ENCODING = "bad_encoding"
DAMAGED = "damaged"

_LINES_PER_STRETCH = 4000
_LINES = build_schema(file=TEXT, file_bytes=LONG, block=LONG, line=TEXT)


@dataclass(frozen=True)
class ParsedCsvFiles:
    """Parsed contents of a set of CSV files. ``file`` is the URI. Empty files appear in neither DataFrame.

    ``headers`` holds each ``file``, its ``header`` and the header's ``problem``, if any. ``records`` holds every record
    after the header: its ``file``, starting ``line_number``, raw ``text``, ``problem``, and the ten fields, mapped by
    header name and null if empty or missing. Field values are undefined when ``problem`` is set. A corrupt compressed
    file has a ``problem``, but no header or records.

    ``doubtful`` is a subset of ``records``, usually small, that includes every record with a problem or a line break.
    """

    headers: DataFrame
    records: DataFrame
    doubtful: DataFrame


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    labels: Mapping[str, Column],
    fallback_encoding: str | None = None,
) -> ParsedCsvFiles:
    """Read the files once into the scratch directory and parse them. An unclosed quote invalidates only its own record.

    ``labels`` are extra columns for both DataFrames, derived from ``file`` once per chunk rather than per record.
    Setting ``fallback_encoding`` adds a second scan to find the files that need it.
    """

    def materialize_chunks(readable_paths: Sequence[str]) -> DataFrame:
        return materialize(
            _group_lines_into_chunks(
                _read_lines(spark, readable_paths), fallback_encoding
            )
        )

    chunks, corrupt_uris = archives.read_skipping_corrupt_archives(
        spark, paths, materialize_chunks
    )
    boundaries = materialize(_resolve_record_boundaries(chunks.drop("text")))
    texts = chunks.select("stretch", "text")
    # The well-formed flag remains valid only if the chunk's records consist of exactly the text that was checked.
    is_aligned = (
        (F.col("skipped") == 0)
        & F.isnull("rest")
        & (F.col("true_length") == F.col("length"))
    )
    completed = boundaries.join(
        _collect_record_continuations(texts, boundaries), "stretch", "left"
    ).withColumn("tidy", F.col("tidy") & is_aligned)
    metadata = materialize(_with_header(completed).withColumns(dict(labels)))
    passthrough_cols = sorted({"file", *labels})
    headers = metadata.where(F.col("header").isNotNull() & (F.col("first_line") == 1))
    if corrupt_uris:
        corrupt_files = create_local_dataframe(
            spark,
            [(uri, DAMAGED) for uri in corrupt_uris],
            build_schema(file=TEXT, problem=TEXT),
        )
        headers = headers.unionByName(
            corrupt_files.withColumns(dict(labels)), allowMissingColumns=True
        )
    suspect_chunks = metadata.where(
        ~F.col("tidy") | F.col("garbled") | F.col("problem").isNotNull()
    )
    records, suspect_records = (
        _parse_records(texts.join(df, "stretch"), passthrough_cols)
        for df in (metadata, suspect_chunks)
    )
    return ParsedCsvFiles(
        headers.select(*passthrough_cols, "header", "problem"), records, suspect_records
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return create_local_dataframe(spark, [], _LINES)
    with overridden(spark, get_listing_settings(spark)):
        lines = spark.read.text(
            [files.escape_glob(path) for path in paths], lineSep="\n"
        )
    with_metadata = lines.select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        "value",
    )
    return with_metadata.toDF(*_LINES.names)


def _group_lines_into_chunks(
    lines: DataFrame, fallback_encoding: str | None
) -> DataFrame:
    """Concatenate consecutive lines into one ``text`` per chunk, and add the metadata needed by the prefix scan."""
    numbered = lines.withColumns(
        {"place": F.monotonically_increasing_id(), "reader": F.spark_partition_id()}
    )
    chunk_key = (
        F.col("reader") + F.floor(F.col("place") % 2**33 / _LINES_PER_STRETCH)
    ).cast(INT)
    repartitioned = numbered.withColumn("run", chunk_key).repartitionById(
        get_task_count(lines.sparkSession), "run"
    )
    chunk_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "line")))["line"], "\n"
    )
    chunks = repartitioned.groupBy("file", "file_bytes", "block", "run").agg(
        F.min("place").alias("stretch"),
        F.count("*").alias("lines"),
        F.concat(chunk_text, F.lit("\n")).alias("raw"),
    )
    decoded = _decode_chunks(
        chunks.withColumn("bytes", F.octet_length("raw")), lines, fallback_encoding
    )
    text = F.col("text")
    is_well_formed = F.col("tidy")
    continuation = F.col("rest")
    quote_prefixed = F.concat(F.lit('"'), text)
    matched = decoded.withColumns(
        {
            "tidy": csv_text.is_well_formed(text, len(FIELDS)),
            "rest": csv_text.truncate_after_first_record(quote_prefixed),
        }
    )
    return matched.withColumns(
        {
            "from_outside": ~is_well_formed & csv_text.ends_inside_quotes(text),
            # Once the first record has ended, well-formed lines cannot leave a quote open.
            "from_inside": csv_text.ends_inside_quotes(
                F.when(is_well_formed, continuation).otherwise(quote_prefixed)
            ),
            "closes": csv_text.can_close_quote(text),
            "rest_length": F.length(continuation) - 1,
            "opening": csv_text.truncate_after_first_record(text),
            "length": F.length(text),
        }
    ).drop("run", "raw", "rest")


def _decode_chunks(
    chunks: DataFrame, lines: DataFrame, fallback_encoding: str | None
) -> DataFrame:
    """Decode ``raw`` into ``text`` using one encoding per file, and flag decoding errors in ``garbled``."""
    raw = F.col("raw")
    text = F.make_valid_utf8(raw)
    has_errors = ~F.is_valid_utf8(raw)
    if fallback_encoding:
        non_utf8_files = (
            lines.where(~F.is_valid_utf8("line"))
            .select("file", F.lit(True).alias("falls_back"))
            .distinct()
        )
        chunks = chunks.join(materialize(non_utf8_files), "file", "left")
        fallback_text = decode_bytes(raw, fallback_encoding)
        text = F.when(F.col("falls_back"), fallback_text).otherwise(text)
        has_errors = F.when(
            F.col("falls_back"), F.col("text").contains(REPLACEMENT_CHAR)
        ).otherwise(has_errors)
    return (
        chunks.withColumn("text", text)
        .withColumn("garbled", has_errors)
        .drop("falls_back")
    )


def _has_decoding_errors(record: Column) -> Column:
    """Check for a replacement character in a file with undecodable bytes. In other files it is valid text."""
    return F.col("garbled") & record.contains(REPLACEMENT_CHAR)


def _file_window(
    first: int = Window.unboundedPreceding, last: int = Window.unboundedFollowing
) -> WindowSpec:
    """Return a window over a file's chunks, relative to the current one. Used on metadata only, never on chunk text."""
    return (
        Window.partitionBy("file").orderBy("block", "stretch").rowsBetween(first, last)
    )


def _resolve_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Run the prefix scan. A chunk's first ``skipped`` characters belong to a record that began in chunk ``owner``.

    A chunk either resets the quote state, by ending in the same state regardless of how it starts, or preserves or
    flips it. A chunk's starting state is therefore the last reset state, inverted once for each flip since. Quotes
    that are never closed are ignored.
    """
    preceding = _file_window(last=-1)
    following = _file_window(1, 1)
    whole_file = _file_window()
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    flipped = F.col("flipped")
    with_parity = chunks.withColumn(
        "flipped", F.count_if(from_outside & ~from_inside).over(preceding) % 2 == 1
    )
    base_state = F.coalesce(
        F.last(F.when(from_outside == from_inside, from_outside != flipped), True).over(
            preceding
        ),
        F.lit(False),
    )
    will_close = F.count_if("closes").over(whole_file) > F.count_if("closes").over(
        preceding
    )
    # A line feed was appended to every line. If the file had no trailing newline, the total is one byte over the file
    # size, less three for a stripped BOM. Compressed sizes are not comparable, so assume a trailing newline there.
    size_diff = F.sum("bytes").over(whole_file) - F.col("file_bytes")
    lacks_final_newline = size_diff.isin(1, -2) & ~F.col("file").rlike(
        f"{archives.COMPRESSION_EXTENSION_PATTERN}$"
    )
    with_offsets = with_parity.withColumns(
        {
            "skipped": F.when(
                (base_state != flipped) & will_close, F.col("rest_length")
            ).otherwise(0),
            "first_line": F.zeroifnull(F.sum("lines").over(preceding)) + 1,
            "true_length": F.col("length")
            - ((F.count("*").over(following) == 0) & lacks_final_newline).cast(INT),
            "garbled": F.bool_or("garbled").over(whole_file),
        }
    )
    owner = F.last(
        F.when(F.col("skipped") < F.col("length"), F.col("stretch")), True
    ).over(preceding)
    output_cols = (
        "file",
        "block",
        "stretch",
        "opening",
        "skipped",
        "first_line",
        "length",
        "true_length",
        "garbled",
        "tidy",
    )
    return with_offsets.select(*output_cols, owner.alias("owner"))


def _collect_record_continuations(texts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """For each chunk whose last record extends into later chunks, return that record's continuation as ``rest``."""
    continuing_chunks = texts.join(boundaries.where(F.col("skipped") > 0), "stretch")
    fragment = F.struct(
        "first_line", F.left("text", F.least("skipped", "true_length")).alias("text")
    )
    continuation = F.array_join(F.sort_array(F.collect_list(fragment))["text"], "")
    return continuing_chunks.groupBy(F.col("owner").alias("stretch")).agg(
        continuation.alias("rest")
    )


def _with_header(boundaries: DataFrame) -> DataFrame:
    """Add the file's ``header``, its starting ``header_line`` and any header ``problem`` to each chunk."""
    leading_text = F.concat_ws("", F.left("opening", "true_length"), "rest")
    is_record = F.transform("leading", lambda record: record != "")
    blank_lines = F.array_position(is_record, True).cast(INT) - 1
    line = (F.col("first_line") + blank_lines).alias("line")
    text = F.get("leading", blank_lines).alias("text")
    first_record = F.first(F.when(blank_lines >= 0, F.struct(line, text)), True).over(
        _file_window()
    )
    with_first_record = boundaries.withColumn(
        "leading", csv_text.split_records_by_line(leading_text)
    ).withColumn("first", first_record)
    known_fields = F.array_sort(F.filter("header", lambda name: name.isin(*FIELDS)))
    problem = (
        F.when(_has_decoding_errors(F.col("first.text")), BAD_ENCODING)
        .when(csv_text.has_open_quote(F.col("first.text")), OPEN_QUOTE)
        .when(known_fields != F.lit(sorted(FIELDS)), BAD_HEADER)
    )
    return (
        with_first_record.withColumns(
            {
                "header": csv_text.split_fields(F.col("first.text")),
                "header_line": F.col("first.line"),
            }
        )
        .withColumn("problem", problem)
        .drop("opening", "leading", "first")
    )


def _parse_records(chunks: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    owned_text = F.substring(
        "text", F.col("skipped") + 1, F.col("true_length") - F.col("skipped")
    )
    aligned_chunks = chunks.withColumns(
        {
            "text": F.concat_ws("", owned_text, "rest"),
            "first_line": F.col("first_line")
            + F.regexp_count(F.left("text", "skipped"), F.lit(r"\n")),
            "places": F.array(
                *[F.array_position("header", name).cast(INT) - 1 for name in FIELDS]
            ),
            "width": F.size("header"),
        }
    )
    text = F.col("text")
    records_by_line = F.when(
        F.col("tidy"), csv_text.split_well_formed_records(text)
    ).otherwise(csv_text.split_records_by_line(text))
    exploded = F.posexplode_outer(records_by_line).alias("offset", "text")
    lines = aligned_chunks.select(
        *passthrough_cols,
        "first_line",
        "header_line",
        "problem",
        "garbled",
        "places",
        "width",
        exploded,
    )
    line_number = (F.col("first_line") + F.col("offset")).alias("line_number")
    problem = (
        F.when(F.col("problem").isNotNull(), BAD_HEADER)
        .when(_has_decoding_errors(text), BAD_ENCODING)
        .when(csv_text.is_valid_record(text, len(FIELDS)), None)
        .when(csv_text.has_open_quote(text), OPEN_QUOTE)
        .when(csv_text.count_complete_fields(text) > F.col("width"), LONG_RECORD)
    )
    records = lines.where((text != "") & (line_number > F.col("header_line")))
    fields = [
        F.nullif(F.get("values", F.col("places")[i]), F.lit("")).alias(name)
        for i, name in enumerate(FIELDS)
    ]
    parsed = records.withColumn("values", csv_text.split_fields(text))
    return parsed.select(
        *passthrough_cols, line_number, text, problem.alias("problem"), *fields
    )
