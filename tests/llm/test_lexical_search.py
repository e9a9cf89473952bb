"""Test BM25 search against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, row_multiset, collect_tuples
from tillbook.llm.lexical_search import (
    benchmark_rankings,
    build_index,
    open_index,
    search,
)
from tillbook.llm.posting_blocks import (
    IndexLayout,
    BM25Params,
    Segment,
    build_posting_blocks,
    split_terms,
)
from tillbook.sql_definitions import load_sql_definition

ITEMS_SCHEMA = "item_id long, text string"


def count_terms(text):
    return Counter(
        re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").encode().lower().decode(),
        )
    )


def reference_bm25_ranking(docs, items, top_k=10, k1=8, b=75):
    term_freqs = [
        (doc_id, terms) for doc_id, text, *_ in docs if (terms := count_terms(text))
    ]
    doc_freqs = Counter(term for _, terms in term_freqs for term in terms)
    total_terms = sum(terms.total() for _, terms in term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(term_freqs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }

    def score(query_terms, terms):
        norm = 100 - b + b * terms.total() * len(term_freqs) // total_terms
        shared_terms = query_terms.keys() & terms.keys()
        return sum(
            query_terms[t]
            * idf[t]
            * (10**9 * terms[t] // (1000 * terms[t] + k1 * norm))
            for t in shared_terms
        )

    expected = Counter()
    for item_id, text in set(items):
        query_terms = count_terms(text)
        hits = [
            (doc_id, doc_score)
            for doc_id, terms in term_freqs
            if (doc_score := score(query_terms, terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        expected.update(
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1)
        )
    return expected


def generate_topic_text(rng, topic, length):
    """Generate synthetic text from a few shared stop words and topic-specific words with Pareto-skewed frequencies."""
    words = [f"t{topic}w{int(rng.paretovariate(0.5)) % 60}" for _ in range(length)]
    return " ".join(["the", *rng.choices(["The", "of", "and"], k=length // 3), *words])


@pytest.mark.parametrize(
    "layout",
    [
        IndexLayout(),
        IndexLayout(segment_docs=90, block_docs=2, summary_terms=12),
        IndexLayout(segment_bytes=9000, block_docs=1),
    ],
)
def test_ranking_matches_reference_for_every_index_layout(spark, layout):
    rng = random.Random(1)
    texts = [
        generate_topic_text(rng, rng.randrange(5), rng.randrange(1, 60))
        for _ in range(800)
    ]
    docs = list(zip(rng.sample(range(5000), 1200), texts + [texts[0]] * 400))
    rng.shuffle(docs)
    items = list(
        enumerate(
            [generate_topic_text(rng, n % 6, n % 12) for n in range(60)]
            + [texts[0], "the", "unheard"]
        )
    )
    index = build_index(documents(spark, docs).coalesce(2), layout=layout)
    assert row_multiset(
        search(index, table(spark, items, ITEMS_SCHEMA), batch_terms=150)
    ) == reference_bm25_ranking(docs, items)


def test_blocks_cluster_similar_documents_and_most_are_pruned():
    rng, bm25_params = random.Random(2), BM25Params()
    term_freqs = [
        Counter(split_terms(generate_topic_text(rng, doc % 7, 40).encode()))
        for doc in range(2000)
    ]
    norms = np.full(len(term_freqs), 100)
    posting_lists = pa.record_batch(
        build_posting_blocks(
            pa.array(range(len(term_freqs))),
            term_freqs,
            norms,
            bm25_params,
            IndexLayout(),
        )[1]
    )
    rows = posting_lists.to_pylist()
    terms = posting_lists["term"].to_pylist()
    blocks = np.split(rows[0]["docs"], rows[0]["block_starts"][1:])
    assert terms[0] == "the" and sum(
        np.bincount(block % 7).max() for block in blocks
    ) > 0.9 * len(term_freqs)
    for row in rows[:40]:
        summaries = np.frombuffer(row["summaries"], np.uint8).reshape(
            len(row["block_starts"]), -1
        )
        for block, summary in zip(
            np.split(row["docs"], row["block_starts"][1:]), summaries, strict=True
        ):
            max_freqs = np.array(
                [
                    max(term_freqs[doc][term.encode()] for doc in block)
                    for term in terms[: row["rank"] + 1]
                ]
            )
            assert (
                summary.tolist()
                == np.ceil(
                    bm25_params.impacts(max_freqs, 100) / math.ceil(10**6 / 255)
                ).tolist()
            )
    segment = Segment(posting_lists, norms, bm25_params)
    query_term_ids = sorted(map(terms.index, ["the", "of", "t3w1", "t3w2", "t3w5"]))
    docs, _ = segment.best(
        np.array(query_term_ids), np.full(len(query_term_ids), 1000), 10
    )
    assert set(docs % 7) == {3} and segment.blocks_read < segment.blocks_met / 10


def test_handles_edge_case_documents_and_queries(spark):
    docs = edge_case_rows() + [
        (None, generate_text(2, 80)),
        (10, "a_b\x00c\x7fd\x80e `Q{ ÉTÉ"),
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ÉtÉ one ONE 😀\u00a0X"),
        (5, generate_text(6, 70_000)),
        (6, "A\x1fq d\x80E"),
    ]
    items += [
        (None, generate_text(2, 80)),
        (7, generate_text(1, 9)),
        (7, generate_text(1, 9)),
        (7, generate_text(3, 9)),
    ]
    index = build_index(
        with_conflicting_columns(documents(spark, docs)),
        layout=IndexLayout(block_docs=1),
    )
    result = search(
        index, with_conflicting_columns(table(spark, items, ITEMS_SCHEMA)), top=3
    )
    assert row_multiset(result) == reference_bm25_ranking(docs, items, 3)


def test_persisted_index_is_reusable_and_keeps_bm25_params(spark, tmp_path):
    docs = [(doc_id, generate_text(doc_id, 5 + doc_id)) for doc_id in range(80)]
    path = str(tmp_path / "index")
    build_index(documents(spark, docs), path, BM25Params(k1_tenths=12, b_percent=40))
    for items in ([(1, generate_text(500, 6))], [(2, generate_text(3, 8))]):
        result = search(open_index(spark, path), table(spark, items, ITEMS_SCHEMA))
        assert row_multiset(result) == reference_bm25_ranking(docs, items, k1=12, b=40)


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, None), (2, "-")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_query_set_returns_no_results(spark, docs, items):
    assert (
        collect_tuples(
            search(
                build_index(documents(spark, docs)), table(spark, items, ITEMS_SCHEMA)
            )
        )
        == []
    )


def test_benchmark_rankings_match_sql_definition(spark, medium_dir):
    assert_matches_sql(
        benchmark_rankings(spark, medium_dir),
        medium_dir,
        load_sql_definition(benchmark_rankings),
    )
