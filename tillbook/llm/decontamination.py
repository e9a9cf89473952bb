"""Detect benchmark contamination in documents with MinHash containment search, using only built-in Spark functions.

A ten-shingle item has near-zero Jaccard similarity to a long document that quotes it, so their signatures would rarely
match. Instead, only the items are sketched, using their smallest hashes, and every document shingle probes the
sketches (containment MinHash; Koslicki and Zabeti, 2019). Items are bucketed by size in powers of two. Each bucket's
sketch size exceeds the number of shingles its largest item may be missing, so a contained item always reaches the
required hit count. Documents too short to contain an item are not paired with it. Candidates are verified exactly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.bloom import bloom_join
from tillbook.llm.rows import DOCUMENT_KEY, document_key, only, without
from tillbook.llm.text import bind, shingle_hashes, shingles, terms
from tillbook.operators.joins import join_back
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

# A candidate must match at least this many hashes, or all of a shorter sketch, which filters out chance matches.
_EXTRA_SKETCH_HASHES = 3


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    min_words: int = 1,
) -> DataFrame:
    """Return document-item pairs where the document contains at least ``threshold`` of the item's distinct shingles.

    ``items`` has ``item_id`` and ``text``. The result has the document key, ``item_id``, ``item_shingles``,
    ``shared_shingles`` and ``containment``. Shingles are ``width`` words long, ignoring case and punctuation; shorter
    items must match in full. All items with at least one word are searched for by default. Raise ``min_words`` to skip
    short items that match by chance.

    Null and empty texts never match, and long texts are searched in full. Null ids are treated as regular ids,
    duplicate rows in either input count once, and all tied items are returned. Other columns are ignored. If either
    input is empty, the result is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    shingled_items = materialize(
        _shingle_items(items, threshold, width, max(min_words, 1))
    )
    widths = sorted(
        row.width for row in shingled_items.select("width").distinct().collect()
    ) or [width]
    candidates = materialize(
        _find_candidates(
            docs, materialize(_build_sketches(shingled_items, threshold)), widths
        )
    )
    return _verify_candidates(
        only(docs.select("doc_id", "text"), candidates),
        candidates,
        shingled_items,
        widths,
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    min_words: int = 1,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving the remaining rows unchanged."""
    return without(docs, find_contamination(docs, items, threshold, width, min_words))


def _shingle_items(
    items: DataFrame, threshold: float, width: int, min_words: int
) -> DataFrame:
    tokenized = items.select("item_id", terms(F.col("text")).alias("terms")).distinct()
    n_words = F.size("terms")
    ngrams = F.when(n_words < width, F.array(F.array_join("terms", " "))).otherwise(
        shingles(F.col("terms"), width)
    )
    shingled = tokenized.where(n_words >= min_words).select(
        F.xxhash64("item_id", "terms").alias("item"),
        "item_id",
        F.least(n_words, F.lit(width)).alias("width"),
        F.array_distinct(ngrams).alias("shingles"),
    )
    return shingled.withColumn("needed", F.ceil(F.size("shingles") * threshold - 1e-9))


def _build_sketches(shingled_items: DataFrame, threshold: float) -> DataFrame:
    """Build each item's sketch as one row per ``hash``, with the ``min_hits`` a containing document must reach.

    Shingles shared by many items, such as boilerplate instructions, are ranked last. Otherwise every document
    containing them would be paired with all of those items.
    """
    size = F.size("shingles").alias("size")
    hashed = shingled_items.select(
        "item", "needed", size, F.explode("shingles").alias("shingle")
    )
    hashed = hashed.select(
        "item", "needed", "size", F.xxhash64(F.split("shingle", " ")).alias("hash")
    )
    ranked = join_back(
        hashed, hashed.groupBy("hash").agg(F.count("*").alias("items")), ["hash"]
    )
    ranked = ranked.withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy("items", "hash"))
    )
    bucket_upper_bound = F.pow(2, F.ceil(F.log2("size")))
    sketch_size = F.least(
        F.ceil(bucket_upper_bound * (1 - threshold)) + _EXTRA_SKETCH_HASHES,
        F.col("size"),
    )
    min_hits = sketch_size - (F.col("size") - F.col("needed"))
    return ranked.where(F.col("rank") <= sketch_size).select(
        "hash", "item", "needed", min_hits.alias("min_hits")
    )


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, widths: list[int]
) -> DataFrame:
    hashed = docs.select(
        *document_key(), _concat_over_widths(shingle_hashes, widths).alias("hashes")
    )
    # Use explode_outer because explode would add a filter on the array, causing a second pass over the text.
    probes = hashed.select(*DOCUMENT_KEY, F.size("hashes").alias("size"), "hashes")
    probes = probes.select(
        *DOCUMENT_KEY, "size", F.explode_outer("hashes").alias("hash")
    )
    hits = bloom_join(probes, sketches, "hash").where(F.col("size") >= F.col("needed"))
    hit_counts = hits.groupBy(*DOCUMENT_KEY, "item", "min_hits").count()
    return hit_counts.where(F.col("count") >= F.col("min_hits")).select(
        *DOCUMENT_KEY, "item"
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, shingled_items: DataFrame, widths: list[int]
) -> DataFrame:
    """Filter candidates by exact containment, shingling each document once regardless of how many items it matches."""
    items_by_doc = join_back(candidates, shingled_items, ["item"]).groupBy(
        *DOCUMENT_KEY
    )
    items_by_doc = items_by_doc.agg(
        F.collect_list(F.struct("item_id", "shingles", "needed")).alias("items")
    )
    matched_shingles = F.array_intersect(
        F.flatten("items.shingles"), _concat_over_widths(shingles, widths)
    )

    def compute_overlaps(doc_shingles: Column) -> Column:
        return F.transform(
            "items",
            lambda item: F.struct(
                item["item_id"].alias("item_id"),
                F.size(item["shingles"]).alias("item_shingles"),
                F.size(F.array_intersect(item["shingles"], doc_shingles)).alias(
                    "shared_shingles"
                ),
                item["needed"].alias("needed"),
            ),
        )

    docs_with_items = join_back(
        docs.select(*document_key(), "text"), items_by_doc, DOCUMENT_KEY
    )
    overlaps = docs_with_items.select(
        *DOCUMENT_KEY, F.inline(bind(matched_shingles, compute_overlaps))
    )
    matches = (
        overlaps.where(F.col("shared_shingles") >= F.col("needed"))
        .drop("needed")
        .distinct()
    )
    return matches.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def _concat_over_widths(
    shingle_func: Callable[[Column, int], Column], widths: list[int]
) -> Column:
    return bind(
        terms(F.col("text")),
        lambda words: F.concat(*[shingle_func(words, width) for width in widths]),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document-item pairs where the document has at least 80% of the benchmark item's five-word shingles."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("text_hash")
