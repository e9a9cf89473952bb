"""License detection using the Dice coefficient over word bigrams, implemented with built-in Spark functions only.

Each passage (sentence, line, paragraph or full text) is normalized and compared with the templates. Two sets with a
Dice coefficient of ``t`` differ in size by a factor of at most ``(2 - t) / t``, so templates are indexed by the passage
sizes they could match, and size is the join key. The overlap is also at least ``t / (2 - t)`` of either set, so a
document below that overlap for every template is not split into passages. Document text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.literals import typed_literal
from tillbook.llm.license_templates import standard_templates
from tillbook.llm.rows import DOCUMENT_KEY, document_key
from tillbook.llm.text import TERM_PATTERN, bind, shingle_hashes
from tillbook.operators.joins import broadcast_if_small
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

# Maps spelling variants found in licenses to the canonical form used for matching.
_SPELLING_VARIANTS = {"licence": "license", "https": "http"}

# Copyright statements are stripped because the holder and year vary between copies of a license.
# A statement ends at the end of its sentence or line, or where a license notice begins.
_NOTICE_PATTERN = r"\b(?:all rights|(?:licen[sc]ed|released) under|spdx-|this (?:work|program|library|source)|permission)"
_COPYRIGHT_HOLDER_PATTERN = (
    r"^[^\p{L}\n]{0,8}copyright\s{0,3}(?:\(c\)|©|\d{4})[^\n]{0,200}?"
)
_COPYRIGHT_PATTERN = (
    rf"(?im){_COPYRIGHT_HOLDER_PATTERN}(?:\.(?=\s)|$|(?={_NOTICE_PATTERN}))"
)

# Delimiters for paragraphs, lines, sentences, and sentences within a line.
_PASSAGE_DELIMITERS = (
    r"\n[^\p{L}\p{N}\n]*\n",
    r"\n",
    r"(?<=[.!?])\s",
    r"\n|(?<=[.!?])\s",
)
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each document's key, best ``license`` and ``dice`` score, and its passages' best matches as ``licenses``.

    ``templates`` holds (license, text) pairs and defaults to ``standard_templates``. A passage matches if its Dice
    coefficient is at least ``threshold``. Case, punctuation, line wrapping and copyright lines are ignored.

    If nothing matches, as with null or empty text, ``license`` and ``dice`` are null and ``licenses`` is empty. Ties
    are broken by ascending license name. Rows are deduplicated by ID and text, with null treated as a regular ID.
    Long texts are not truncated. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    hashed_templates = _hash_templates(
        docs.sparkSession, standard_templates() if templates is None else templates
    )
    size_index = broadcast_if_small(
        materialize(_templates_by_size(hashed_templates, threshold)), max_rows=10_000
    )
    passage_array = _split_passages(
        F.col("text"), [row.bigrams for row in hashed_templates.collect()], threshold
    )
    passages = docs.select(
        *document_key(), F.explode_outer(passage_array).alias("passage")
    )
    passage_bigrams = passages.select(
        *DOCUMENT_KEY,
        F.inline(F.transform(F.array(_distinct_bigrams(F.col("passage"))), _with_size)),
    )
    passage_matches = passage_bigrams.join(size_index, "size", "left").select(
        *DOCUMENT_KEY, _best_match(threshold).alias("match")
    )
    doc_matches = passage_matches.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("match").alias("matches")
    )
    best_match = F.array_min("matches")
    return doc_matches.select(
        *DOCUMENT_KEY,
        best_match["license"].alias("license"),
        (-best_match["minus_dice"]).alias("dice"),
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
    )


def _split_passages(
    text: Column, templates: list[list[int]], threshold: float
) -> Column:
    """Split text into passages, or return null if it has too little bigram overlap to match any template.

    This prefilter is safe because a passage's bigrams are a subset of the full text's.
    """
    vocabulary = typed_literal(
        sorted({bigram for template in templates for bigram in template}), "array<long>"
    )
    min_overlap_ratio = threshold / (2 - threshold) - _EPSILON

    def could_match(shared_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            return (
                F.size(F.array_intersect(template, shared_bigrams))
                >= F.size(template) * min_overlap_ratio
            )

        return (F.size(shared_bigrams) > 0) & F.exists(
            typed_literal(templates, "array<array<long>>"), has_min_overlap
        )

    def split_if_candidate(full_text: Column) -> Column:
        passages = F.array_distinct(
            F.concat(
                *[F.split(full_text, pattern) for pattern in _PASSAGE_DELIMITERS],
                F.array(full_text),
            )
        )
        return F.when(
            bind(F.array_intersect(_bigram_hashes(full_text), vocabulary), could_match),
            passages,
        )

    return bind(F.regexp_replace(text, _COPYRIGHT_PATTERN, ""), split_if_candidate)


def _distinct_bigrams(text: Column) -> Column:
    return F.array_distinct(_bigram_hashes(text))


def _bigram_hashes(text: Column) -> Column:
    normalized = F.lower(F.coalesce(text, F.lit("")))
    for variant, canonical in _SPELLING_VARIANTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return shingle_hashes(F.regexp_extract_all(normalized, F.lit(TERM_PATTERN), 0), 2)


def _with_size(bigrams: Column) -> Column:
    return F.struct(bigrams.alias("bigrams"), F.size(bigrams).alias("size"))


def _hash_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template's ``license`` and hashed ``bigrams``, dropping templates with fewer than two words."""
    records = [{"license": name, "text": text} for name, text in templates]
    rows = F.inline(
        typed_literal(records, "array<struct<license: string, text: string>>")
    )
    templates_df = spark.range(1, numPartitions=1).select(rows)
    hashed_templates = templates_df.select(
        "license",
        _distinct_bigrams(F.regexp_replace("text", _COPYRIGHT_PATTERN, "")).alias(
            "bigrams"
        ),
    )
    return hashed_templates.where(F.size("bigrams") > 0)


def _templates_by_size(hashed_templates: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate ``templates`` that could meet the threshold for each passage ``size``."""
    template_size = F.size("bigrams")
    max_ratio = (2 - threshold) / threshold
    sizes = F.sequence(
        F.ceil(template_size / max_ratio - _EPSILON).cast("int"),
        F.floor(template_size * max_ratio + _EPSILON).cast("int"),
    )
    template = F.struct("license", "bigrams").alias("template")
    candidates = hashed_templates.select(template, F.explode(sizes).alias("size"))
    return candidates.groupBy("size").agg(F.collect_set("template").alias("templates"))


def _best_match(threshold: float) -> Column:
    """Return a passage's best match at or above the threshold. The score is negated so the best match sorts first."""

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(template["bigrams"], F.col("bigrams")))
        dice = 2 * overlap / (F.size(template["bigrams"]) + F.col("size"))
        return F.struct(
            (-dice).alias("minus_dice"), template["license"].alias("license")
        )

    scored_templates = F.transform("templates", score_template)
    return F.array_min(
        F.filter(
            scored_templates, lambda match: -match["minus_dice"] >= threshold - _EPSILON
        )
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document's sentences, lines, paragraphs or full text."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("text_hash")
