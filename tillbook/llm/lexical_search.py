"""Exact BM25 search over posting lists clustered into blocks (based on Bruch et al., 2024, without their pruning).

The inverted index has one row per document segment and term. Each row holds the term's posting list, clustered into
blocks of similar documents, and a summary vector (the element-wise maximum) per block. A search joins query terms to
the index and skips blocks whose score upper bound is below the current top-k threshold; see ``posting_blocks``.

Segments are built within the input partitions, so text is never shuffled and very frequent terms are spread across all
segments. Queries run in bounded batches, and only two corpus totals are collected to the driver.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.text import normalize_name
from tillbook.llm.posting_blocks import (
    HEADER_TERM,
    IndexLayout,
    BM25Params,
    Segment,
    build_posting_blocks,
    split_terms,
)
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.ranking import with_running_totals, top_per_group
from tillbook.session import get_task_count
from tillbook.sources.scratch import (
    create_local_dataframe,
    materialize,
    create_scratch_folder,
)
from tillbook.sources.tables import read_table

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_POSTING_LISTS_SCHEMA = (
    "segment long, term string, rank int, holders int, docs array<int>, counts array<int>, block_starts array<int>, "
    "summaries binary, doc_ids array<long>, norms array<long>"
)
_SETTINGS_SCHEMA = "documents long, k1_tenths int, b_percent int"
_HITS_SCHEMA = "item long, doc_id long, score long"


@dataclass(frozen=True)
class SearchIndex:
    """A reusable inverted index: the posting ``lists``, the count of indexed ``documents`` and the BM25 parameters."""

    lists: DataFrame
    documents: int
    scoring: BM25Params


def build_index(
    docs: DataFrame,
    path: str | None = None,
    scoring: BM25Params = BM25Params(),
    layout: IndexLayout = IndexLayout(),
) -> SearchIndex:
    """Build a full-text index and write it to the new directory ``path``, or to a scratch directory by default.

    A term is a run of letters, digits and non-ASCII characters, with A-Z lowercased. Null and empty texts have no terms
    and are not counted. Every row is a separate document, including duplicate rows and rows with null or duplicate IDs.
    Other columns are ignored. Empty input produces an empty index.
    """
    spark, length = docs.sparkSession, F.col("length")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    doc_lengths = texts.mapInArrow(_compute_doc_lengths, "length long")
    doc_count, total_terms = doc_lengths.agg(
        F.count_if(length > 0), F.sum(length)
    ).first()
    schema = to_arrow_schema(StructType.fromDDL(_POSTING_LISTS_SCHEMA))

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, rows in enumerate(
            _iter_segments(batches, layout), TaskContext.get().partitionId() << 32
        ):
            # Sort by doc_id so that breaking ties by position in the segment matches breaking them by ID.
            doc_ids, term_freqs = zip(
                *sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
            )
            norms = [
                scoring.norm(freqs.total(), doc_count, total_terms)
                for freqs in term_freqs
            ]
            for columns in build_posting_blocks(
                pa.array(doc_ids, pa.int64()), term_freqs, norms, scoring, layout
            ):
                row_count = len(columns["term"])
                nulls = {
                    field.name: pa.nulls(row_count, field.type) for field in schema
                }
                yield pa.record_batch(
                    {
                        **nulls,
                        **columns,
                        "segment": pa.array(np.full(row_count, segment_id)),
                    },
                    schema=schema,
                )

    path = path or create_scratch_folder(spark, "index")
    texts.mapInArrow(index_segments, _POSTING_LISTS_SCHEMA).write.parquet(
        f"{path}/lists"
    )
    settings = create_local_dataframe(
        spark,
        [(doc_count, scoring.k1_tenths, scoring.b_percent)],
        StructType.fromDDL(_SETTINGS_SCHEMA),
    )
    settings.write.parquet(f"{path}/settings")
    return open_index(spark, path)


def open_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load the index that ``build_index`` wrote to ``path``."""
    doc_count, *scoring = (
        spark.read.schema(_SETTINGS_SCHEMA).parquet(f"{path}/settings").first()
    )
    return SearchIndex(
        spark.read.schema(_POSTING_LISTS_SCHEMA).parquet(f"{path}/lists"),
        doc_count,
        BM25Params(*scoring),
    )


def search(
    index: SearchIndex, items: DataFrame, top: int = 10, batch_terms: int = 20_000
) -> DataFrame:
    """Return each item's ``top`` documents scoring above 0, as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text``. Query terms are weighted by frequency, and long items are not truncated.
    Ties are broken by ascending ``doc_id``, nulls last. Null and empty texts have no hits. Duplicate items are dropped,
    while different texts that share an ID (including null) are ranked separately. Other columns are ignored. Empty
    input returns no rows.
    """
    if top < 1:
        raise ValueError("Ask for at least one document per item.")
    terms = F.regexp_extract_all(
        normalize_name(F.coalesce("text", F.lit(""))), F.lit(_TERM_PATTERN), 0
    )
    distinct_items = (
        items.select("item_id", "text").distinct().withColumn("terms", terms)
    )
    running_totals = with_running_totals(
        distinct_items, ["item_id", "text"], {"rows": F.lit(1), "size": F.size("terms")}
    )
    batch_id = F.floor(F.col("size_so_far") / batch_terms).alias("batch")
    queries = materialize(
        running_totals.select(
            F.col("rows_so_far").alias("item"), "item_id", batch_id, "terms"
        )
    )
    scoring = index.scoring
    schema = to_arrow_schema(StructType.fromDDL(_HITS_SCHEMA))

    def search_segment(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                pa.record_batch(hits, schema)
                for hits in _search_segment(rows, scoring, top)
            ],
            schema,
        )

    matched_postings = index.lists.join(
        broadcast_if_small(materialize(_group_queries_by_term(index, queries))), "term"
    )
    partitioned_postings = matched_postings.repartition(
        get_task_count(items.sparkSession), "segment", "batch"
    )
    hits = partitioned_postings.groupBy("segment", "batch").applyInArrow(
        search_segment, _HITS_SCHEMA
    )
    top_hits = top_per_group(
        hits, [F.desc("score"), F.asc_nulls_last("doc_id")], ["item"], top
    )
    results = top_hits.join(queries.select("item", "item_id"), "item")
    return results.select("item_id", F.col("position").alias("rank"), "doc_id", "score")


def _compute_doc_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"length": [len(split_terms(text.as_py())) for text in batch["text"]]}
        )


def _iter_segments(
    batches: Iterator[pa.RecordBatch], layout: IndexLayout
) -> Iterator[list[tuple]]:
    """Split a partition into bounded segments of (doc_id, term frequencies), skipping documents with no terms."""
    rows, size_bytes = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            if term_freqs := Counter(split_terms(text := text.as_py())):
                rows.append((doc_id, term_freqs))
                size_bytes += len(text)
            if len(rows) >= layout.segment_docs or size_bytes >= layout.segment_bytes:
                yield rows
                rows, size_bytes = [], 0
    if rows:
        yield rows


def _group_queries_by_term(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Collect the query items and their TF-IDF weights per batch and term, and add the header term to every batch."""
    term_freqs = (
        queries.select("batch", "item", F.explode("terms").alias("term"))
        .groupBy("batch", "item", "term")
        .count()
    )
    vocabulary = broadcast_if_small(materialize(term_freqs.select("term").distinct()))
    idf = F.floor(
        1000 * F.log(F.lit(2 * index.documents + 2) / (2 * F.sum("holders") + 1))
    )
    idf_weights = (
        index.lists.join(vocabulary, "term")
        .groupBy("term")
        .agg(idf.alias("weight"))
        .where("weight > 0")
    )
    weighted_item = F.struct("item", (F.col("weight") * F.col("count")).alias("weight"))
    items_by_term = (
        term_freqs.join(idf_weights, "term")
        .groupBy("batch", "term")
        .agg(F.collect_list(weighted_item).alias("askers"))
    )
    headers = queries.select("batch", F.lit(HEADER_TERM).alias("term")).distinct()
    return items_by_term.unionByName(headers, allowMissingColumns=True)


def _search_segment(rows: pa.Table, scoring: BM25Params, top: int) -> Iterator[list]:
    """Yield the item, doc_id and score columns of each item's top hits in one segment."""
    sorted_rows = (
        rows.take(pc.sort_indices(rows["rank"].fill_null(-1)))
        .combine_chunks()
        .to_batches()[0]
    )
    doc_ids = sorted_rows["doc_ids"][0].values
    norms = sorted_rows["norms"][0].values.to_numpy()
    posting_lists = sorted_rows.slice(1)
    if not len(posting_lists):
        return
    segment = Segment(posting_lists, norms, scoring)
    list_indices = np.repeat(
        np.arange(len(posting_lists)), posting_lists["askers"].value_lengths()
    )
    items, weights = (
        column.to_numpy() for column in posting_lists["askers"].flatten().flatten()
    )
    item_order = np.argsort(items, kind="stable")
    for entry_indices in np.split(
        item_order, np.flatnonzero(np.diff(items[item_order])) + 1
    ):
        doc_indices, scores = segment.best(
            list_indices[entry_indices], weights[entry_indices], top
        )
        yield [
            np.full(len(doc_indices), items[entry_indices[0]]),
            doc_ids.take(doc_indices),
            scores,
        ]


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return search(index, read_table(spark, data_dir, "benchmark"))
