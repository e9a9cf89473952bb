"""Deduplication of repeated runs of lines by winnowing (Schleimer et al., 2003). Spark built-ins only.

A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. The shortest qualifying run starting at
each line is a window, and its minimum line hash is a fingerprint. Windows depend only on content, so duplicate runs
share a fingerprint. Positions of shared fingerprints are joined and extended in both directions to every surrounding
run of up to ``min_lines`` lines; longer matches are chains of these runs. Each run is compared only with its first
occurrence rather than pairwise, so even a passage found in a third of all documents costs one row per occurrence.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.rows import DOCUMENT_KEY, unpack_columns, document_key, pack_columns
from tillbook.llm.text import WORD_PATTERN, bind, lines
from tillbook.operators.joins import broadcast_if_small, join_back
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

_RUN_KEY = ["fingerprint", "digest"]


def find_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    boilerplate_share: float | None = None,
) -> DataFrame:
    """Return the key and ``removed_lines`` (zero-based line numbers, ascending) of each document with repeats.

    A line is listed if it belongs to a run of ``min_lines`` lines or ``min_words`` words that also occurs in a document
    with a lower id, or earlier in the same document without overlap. Lines are trimmed and compared by two 64-bit
    hashes. Blank lines are skipped and never listed.

    A line too short to qualify on its own may repeat by chance. If ``boilerplate_share`` is set, its later occurrences
    are also listed when it appears in at least that fraction of all documents, with a minimum of two documents.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word.")
    hashed = materialize(docs.select(*document_key(), _hashed_lines().alias("lines")))
    fingerprints = _winnow_fingerprints(F.col("lines"), min_lines, min_words)
    positions = materialize(hashed.select(*DOCUMENT_KEY, F.inline(fingerprints)))
    shared_fingerprints = (
        positions.groupBy("fingerprint").count().where(F.col("count") > 1).drop("count")
    )
    matched = _sort_merge_join(
        positions, shared_fingerprints, ["fingerprint"], "left_semi"
    ).groupBy(*DOCUMENT_KEY)
    candidate_docs = _sort_merge_join(
        hashed, matched.agg(F.collect_set("place").alias("places")), DOCUMENT_KEY
    )
    candidate_runs = F.transform(
        "places",
        lambda place: _candidate_runs(F.col("lines"), place, min_lines, min_words),
    )
    runs = materialize(
        candidate_docs.select(*DOCUMENT_KEY, F.inline(F.flatten(candidate_runs)))
    )
    first_occurrences = runs.groupBy(*_RUN_KEY).agg(
        F.min(F.struct(*DOCUMENT_KEY, F.array_max("numbers"))).alias("first")
    )
    run_start = F.struct(*DOCUMENT_KEY, F.array_min("numbers"))
    duplicate_runs = _sort_merge_join(runs, first_occurrences, _RUN_KEY).where(
        run_start > F.col("first")
    )
    removed = duplicate_runs.select(*DOCUMENT_KEY, F.explode("numbers").alias("number"))
    if boilerplate_share is not None:
        removed = removed.union(
            _find_repeated_boilerplate(
                hashed, min_words, max(boilerplate_share * hashed.count(), 2)
            )
        )
    return removed.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("number")).alias("removed_lines")
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    boilerplate_share: float | None = None,
) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` from ``text`` and list their numbers in ``removed_lines``.

    All rows are returned, and the first occurrence of a run is always kept. A text with all lines removed becomes
    empty; null and empty texts are unchanged. Null ids sort first, and ties on id are broken by text hash. Rows with
    the same id and text are treated as one document and get the same result. Other columns are preserved, but an
    existing ``removed_lines`` column is replaced. Very long texts get no special handling, and empty input gives empty
    output.
    """
    repeats = materialize(
        find_repeated_lines(docs, min_lines, min_words, boilerplate_share)
    )
    joined = _sort_merge_join(
        pack_columns(docs, *document_key()), repeats, DOCUMENT_KEY, "left"
    )
    text = F.col("given.text")
    removed = F.col("removed_lines")

    def rebuild_text(all_lines: Column) -> Column:
        kept_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), removed
        )
        return F.array_join(
            F.transform(kept_line_numbers, lambda line_number: all_lines[line_number]),
            "\n",
        )

    cleaned_text = F.when(removed.isNull(), text).otherwise(
        bind(lines(text), rebuild_text)
    )
    cleaned = joined.select(
        "given",
        cleaned_text.alias("text"),
        F.coalesce(removed, F.array()).alias("removed_lines"),
    )
    return unpack_columns(cleaned, "text", "removed_lines")


def _find_repeated_boilerplate(
    hashed: DataFrame, min_words: int, min_documents: float
) -> DataFrame:
    """Find short lines that appear in at least ``min_documents`` documents.

    Return the document key and line ``number`` of every occurrence except the first.
    """
    short_lines = hashed.select(*DOCUMENT_KEY, F.inline("lines")).where(
        F.col("words") < min_words
    )
    position = F.struct(*DOCUMENT_KEY, "number")
    per_document = short_lines.groupBy("hash", "check", *DOCUMENT_KEY).agg(
        F.min("number").alias("number")
    )
    doc_frequencies = per_document.groupBy("hash", "check").agg(
        F.count("*").alias("documents"), F.min(position).alias("first")
    )
    boilerplate = broadcast_if_small(
        materialize(doc_frequencies.where(F.col("documents") >= min_documents))
    )
    return (
        short_lines.join(boilerplate, ["hash", "check"])
        .where(position > F.col("first"))
        .select(*DOCUMENT_KEY, "number")
    )


def _sort_merge_join(
    rows: DataFrame, summary: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, which can spill to disk. ``summary`` grows with the corpus, so it is never broadcast."""
    return join_back(rows, summary.hint("merge"), keys, how)


def _hashed_lines() -> Column:
    """Return the ``number``, word count (``words``) and two independent hashes of each line that contains a word."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words"),
            F.xxhash64(line).alias("hash"),
            F.xxhash64(F.lit(1), line).alias("check"),
        )

    trimmed = F.transform(
        lines(F.col("text")), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r"))
    )
    return F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line["words"] > 0
    )


def _counts(run: Column, min_lines: int, min_words: int) -> Column:
    n_words = F.aggregate(run, F.lit(0), lambda acc, line: acc + line["words"])
    return (F.size(run) >= min_lines) | (n_words >= min_words)


def _winnow_fingerprints(hashed: Column, min_lines: int, min_words: int) -> Column:
    """Return each window's minimum hash as ``fingerprint``, with its zero-based index in ``hashed`` as ``place``."""

    def find_min_position(_: Column, start: Column) -> Column:
        prefixes = F.array(
            *[F.slice(hashed, start + 1, length) for length in range(1, min_lines + 1)]
        )
        window = F.get(
            F.filter(prefixes, lambda run: _counts(run, min_lines, min_words)), 0
        )
        min_position = bind(
            window["hash"], lambda hashes: F.array_position(hashes, F.array_min(hashes))
        )
        return start + min_position.cast("int") - 1

    positions = F.array_distinct(
        F.array_compact(F.transform(hashed, find_min_position))
    )
    return F.transform(
        positions,
        lambda place: F.struct(
            hashed[place]["hash"].alias("fingerprint"), place.alias("place")
        ),
    )


def _candidate_runs(
    hashed: Column, place: Column, min_lines: int, min_words: int
) -> Column:
    """Return the qualifying runs around the fingerprint at index ``place``, with their line ``numbers``."""

    def slice_run(before: int, after: int) -> Column:
        in_bounds = (place >= before) & (place + after < F.size(hashed))
        return F.when(
            in_bounds, F.slice(hashed, place - before + 1, before + after + 1)
        )

    def build_run_struct(run: Column) -> Column:
        digest = F.xxhash64(run["check"]).alias("digest")
        return F.struct(
            hashed[place]["hash"].alias("fingerprint"),
            digest,
            run["number"].alias("numbers"),
        )

    runs = F.array(
        *[
            slice_run(before, after)
            for before in range(min_lines)
            for after in range(min_lines - before)
        ]
    )
    return F.transform(
        F.filter(F.array_compact(runs), lambda run: _counts(run, min_lines, min_words)),
        build_run_struct,
    )


def winnowed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of three lines or eight words removed.

    A shorter line is removed on its own only if it is boilerplate, appearing in at least 1% of documents.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_repeated_lines(
        docs, min_lines=3, min_words=8, boilerplate_share=0.01
    )
    return cleaned.select(
        "doc_id", "text", "removed_lines", F.size("removed_lines").alias("n_removed")
    )
