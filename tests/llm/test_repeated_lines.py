"""Tests for winnowing-based line deduplication against a brute-force reference."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, executed_plan, read_rows, collect_tuples
from tillbook.llm import repeated_lines
from tillbook.llm.repeated_lines import drop_repeated_lines, winnowed_texts


def reference_remove_repeated_lines(texts, min_lines=3, min_words=50, boilerplate=()):
    """Remove, by brute force, every qualifying run of lines that repeats an earlier, non-overlapping run."""
    first_end, cleaned = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        non_blank = [
            (line_no, line.encode().strip())
            for line_no, line in enumerate(lines)
            if line.encode().strip()
        ]
        removed = set()
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + min_lines + 3, len(non_blank)) + 1):
                line_nos, run = zip(*non_blank[start:end])
                if (
                    len(run) >= min_lines
                    or sum(len(line.split()) for line in run) >= min_words
                    or run in boilerplate
                ):
                    if first_end.setdefault(run, (doc_id, line_nos[-1])) < (
                        doc_id,
                        line_nos[0],
                    ):
                        removed.update(line_nos)
        cleaned[doc_id] = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        ), sorted(removed)
    return cleaned


def collect_results(df):
    return {
        doc_id: (text, removed)
        for doc_id, text, removed in collect_tuples(
            df, "doc_id", "text", "removed_lines"
        )
    }


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 12), (1, 50), (4, 1000)])
def test_random_documents_with_few_distinct_lines_match_reference(
    spark, min_lines, min_words
):
    rng = random.Random(min_lines)
    pool = [
        generate_text(i, length)
        for i, length in enumerate((1, 2, 3, 5, 8, 20, 30, 49, 50))
    ] + ["", " \r"]
    texts = {
        i: "\n".join(rng.choice(pool) + rng.choice(("", " ")) for _ in range(i % 14))
        for i in range(70)
    }
    cleaned = drop_repeated_lines(documents(spark, texts.items()), min_lines, min_words)
    assert collect_results(cleaned) == reference_remove_repeated_lines(
        texts, min_lines, min_words
    )
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoopJoin", executed_plan(cleaned)
    )


def test_extends_matches_to_full_length_and_keeps_short_matches(spark):
    passage = [f"line {i}" for i in range(12)]
    texts = {
        1: "\n".join(passage),
        2: "\n".join(["before", *passage[2:11], "after"]),
        3: "\n".join([*passage[:2], "own"]),
        4: "\n".join(["again"] * 7),
    }
    assert dict(
        collect_tuples(
            drop_repeated_lines(documents(spark, texts.items())), "doc_id", "text"
        )
    ) == {
        1: texts[1],
        2: "before\nafter",
        3: texts[3],
        4: "again\nagain\nagain",
    }


@pytest.mark.parametrize("settings", [(), (3, 8, 0.01)])
def test_handles_edge_case_rows_and_conflicting_columns(spark, settings):
    long_text = "\n".join(f"line {i % 15_000}" for i in range(30_000))
    rows = [
        *edge_case_rows(),
        (20, generate_text(5, 90), "en", "web"),
        (21, long_text, "en", "web"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned = drop_repeated_lines(docs, *settings)
    assert row_multiset(cleaned.drop("text", "removed_lines")) == row_multiset(
        docs.drop("text", "removed_lines")
    )
    changed_texts = {6: "", 20: "", 21: "\n".join(long_text.split("\n")[:15_000])}
    expected = documents(
        spark, [(doc_id, changed_texts.get(doc_id, text)) for doc_id, text, *_ in rows]
    )
    assert row_multiset(cleaned, "doc_id", "text") == row_multiset(
        expected, "doc_id", "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_job_matches_brute_force_with_fewer_fingerprints_than_lines(
    spark, medium_dir, monkeypatch
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    lines = [
        [line.encode().strip() for line in text.split("\n") if line.encode().strip()]
        for text in texts.values()
    ]
    doc_frequency = Counter(line for doc_lines in lines for line in set(doc_lines))
    boilerplate = {
        (line,)
        for line, doc_count in doc_frequency.items()
        if doc_count >= len(texts) / 100
    }
    original_materialize = repeated_lines.materialize
    materialized = []
    monkeypatch.setattr(
        repeated_lines,
        "materialize",
        lambda df: materialized.append(original_materialize(df)) or materialized[-1],
    )
    assert collect_results(
        winnowed_texts(spark, medium_dir)
    ) == reference_remove_repeated_lines(texts, 3, 8, boilerplate)
    assert next(df for df in materialized if "place" in df.columns).count() < sum(
        map(len, lines)
    )


def test_job_removes_short_boilerplate_and_duplicates(spark, tmp_path):
    # All of these texts are synthetic.
    footer = generate_text(1, 9)
    two_lines = f"{generate_text(2, 23)}\n{generate_text(3, 23)}"
    texts = {
        1: f"Menu\n{generate_text(4, 20)}\n{footer}",
        2: f"{generate_text(5, 20)}\n{footer}",
        3: f"Menu\n{generate_text(6, 20)}",
        4: two_lines,
        5: two_lines,
    }
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_results(winnowed_texts(spark, str(tmp_path))) == {
        1: (texts[1], []),
        2: (generate_text(5, 20), [1]),
        3: (generate_text(6, 20), [0]),
        4: (two_lines, []),
        5: ("", [0, 1]),
    }
