"""Tests for the window network's forward and backward passes, and for scoring held-out texts."""

import math
import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import read_rows, collect_tuples
from tillbook.llm import pseudo_likelihood, window_network
from tillbook.llm.pseudo_likelihood import (
    ModelConfig,
    pseudo_likelihood_scores,
    score_documents,
)
from tillbook.llm.vector_sums import split_into_blocks, sum_blocks
from tillbook.session import overridden


@pytest.fixture
def network():
    return window_network.WindowNetwork(
        symbols=np.arange(6), classes=np.arange(6), radius=2
    )


@pytest.fixture
def weights(network):
    initial = network.initial_weights(np.full(6, 1 / 6), hidden=5, seed=0)
    return {name: 5 * array.astype(float) for name, array in initial.items()}


def generate_markov_text(seed, length):
    """Generate a list of words from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    word = seed % 30
    words = []
    for _ in range(length):
        word = (7 * word + rng.choice((1, 4))) % 30
        words.append(f"w{word}")
    return words


def test_context_is_bidirectional_and_excludes_target_word_and_other_texts(
    network, weights
):
    def third_word_log_prob(ranks, lengths=(5,), start=0):
        return network.log_probabilities(weights, np.array(ranks), np.array(lengths))[
            start + 2
        ]

    assert sum(
        math.exp(third_word_log_prob([0, 1, word, 3, 4])) for word in range(6)
    ) == pytest.approx(1, abs=1e-5)
    assert (
        len(
            {
                third_word_log_prob(ranks)
                for ranks in ([0, 1, 2, 3, 4], [5, 1, 2, 3, 4], [0, 1, 2, 3, 5])
            }
        )
        == 3
    )
    assert third_word_log_prob(
        [5, 0, 1, 2, 4, 4], (1, 0, 3, 2), start=1
    ) == pytest.approx(third_word_log_prob([0, 1, 2], (3,)))


def test_log_probabilities_match_reference(network, weights):
    weights["context"] = np.random.default_rng(1).normal(size=weights["context"].shape)
    texts = [[0, 3, 3, 5], [], [1], [2, 4, 0]]
    tables = weights["context"].reshape(4, 13, 5)
    expected = []
    for text in texts:
        for pos, word in enumerate(text):
            hidden = weights["hidden_bias"].copy()
            for table, context_pos in zip(tables, (pos - 2, pos - 1, pos + 1, pos + 2)):
                hidden += (
                    table[text[context_pos]] + table[6 + text[context_pos]]
                    if 0 <= context_pos < len(text)
                    else 2 * table[12]
                )
            logits = weights["output"] @ np.maximum(hidden, 0) + weights["output_bias"]
            expected.append(logits[word] - math.log(sum(map(math.exp, logits))))
    actual = network.log_probabilities(
        weights, np.array(sum(texts, [])), np.array(list(map(len, texts)))
    )
    assert actual == pytest.approx(expected, abs=1e-4)


def test_gradients_match_finite_differences(network, weights):
    ranks = np.array([0, 3, 3, 5, 1, 2, 4])
    lengths = np.array([4, 3])
    ((_, contexts),) = network._windows(ranks, lengths, np.arange(7), 7)
    for name, gradient in window_network.gradients(weights, contexts, ranks).items():
        index = np.abs(gradient).argmax()
        before = network.log_probabilities(weights, ranks, lengths).mean(dtype=float)
        weights[name].flat[index] += 1e-3
        after = network.log_probabilities(weights, ranks, lengths).mean(dtype=float)
        assert (before - after) / 1e-3 == pytest.approx(gradient.flat[index], rel=0.05)


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark):
    corpus = documents(
        spark, [(i, " ".join(generate_markov_text(i, 400))) for i in range(200)]
    ).repartition(3)
    fluent = generate_markov_text(1000, 300)
    shuffled = random.Random(0).sample(fluent, len(fluent))
    docs = documents(spark, [(1, " ".join(fluent)), (2, " ".join(shuffled))])
    perplexity = dict(
        collect_tuples(
            score_documents(docs, corpus, ModelConfig(mask_rate=1.0)),
            "doc_id",
            "pseudo_perplexity",
        )
    )
    assert perplexity[1] < 2 and perplexity[2] > 30


def test_scores_are_independent_of_partitioning_and_task_count(spark):
    def compute_scores(num_partitions):
        with overridden(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            scored = score_documents(
                docs.repartition(num_partitions),
                settings=ModelConfig(group_words=700, rounds=2),
            )
            return [
                score
                for _, score in sorted(
                    collect_tuples(scored, "doc_id", "log_likelihood")
                )
            ]

    docs = documents(
        spark,
        [(i, " ".join(generate_markov_text(i, 100))) for i in [*range(100), *[0] * 50]],
    )
    expected = pytest.approx(compute_scores(1), rel=1e-6)
    assert compute_scores(8) == expected and compute_scores(32) == expected


def test_trainer_unpickles_without_tillbook_installed():
    unpickle_script = "import pickle, sys; sys.modules['tillbook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(pseudo_likelihood._Trainer),
        check=True,
    )


def test_tree_aggregation_matches_direct_sum(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-(2**17), 2**17, (5, 20_000)) * (
        rng.random((5, 20_000)) < 0.3
    )
    vectors[0], vectors[1], vectors[2] = 0, 128, -128
    blocks = pa.Table.from_batches(
        batch
        for sender, vector in enumerate(vectors)
        for batch in split_into_blocks(vector, sender)
    )
    assert (
        sum_blocks(spark.createDataFrame(blocks), 6, 20_000, fan_in=2)
        == vectors.sum(axis=0)
    ).all()


@pytest.mark.parametrize("common_words", [65_535, 602])
def test_rare_words_in_same_class_are_distinguished_as_context(spark, common_words):
    # Synthetic texts: "salt" and "bread" are equally frequent, and rarer than 602 other words.
    filler = " ".join(f"w{i}" for i in range(600))
    texts = (
        [filler] * 60
        + ["pepper", "butter"] * 700
        + ["salt pepper", "bread butter"] * 50
    )
    random.Random(0).shuffle(texts)
    corpus = documents(spark, enumerate(texts)).coalesce(1)
    docs = documents(
        spark, enumerate(["salt pepper", "bread pepper", "bread butter", "salt butter"])
    )
    config = ModelConfig(common_words=common_words, mask_rate=1.0)
    scores = dict(
        collect_tuples(
            score_documents(docs, corpus, config), "doc_id", "log_likelihood"
        )
    )
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1


def test_common_rare_and_unseen_word_probabilities_sum_to_one(spark):
    corpus = documents(spark, [(1, "a a a a a b b b c c d e")])
    docs = documents(spark, list(enumerate(["a", "b", "c", "d", "e", "unseen"])))
    scores = dict(
        collect_tuples(
            score_documents(docs, corpus, ModelConfig(common_words=2)),
            "doc_id",
            "log_likelihood",
        )
    )
    assert sum(map(math.exp, scores.values())) == pytest.approx(1, abs=1e-5)
    assert scores[2] > scores[3] == scores[4] > scores[5]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = score_documents(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    ).collect()
    assert len(rows) == len(edge_case_rows())
    assert {row[1:] for row in rows if row.doc_id in (1, 2, 3)} == {(0, 0.0, None)}
    assert all(row.log_likelihood < 0 for row in rows if row.n_words)
    assert [row.n_words for row in rows if row.doc_id in (-3, None)] in (
        [70_000, 90],
        [90, 70_000],
    )
    first, second = (row.log_likelihood for row in rows if row.doc_id == 7)
    assert first == pytest.approx(second)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert collect_tuples(score_documents(documents(spark, rows))) == [
        (doc_id, 0, 0.0, None) for doc_id, _ in rows
    ]


def test_job_scores_all_documents_and_training_improves_likelihood(spark, medium_dir):
    trained = pseudo_likelihood_scores(spark, medium_dir).collect()
    untrained = score_documents(
        spark.read.parquet(f"{medium_dir}/documents.parquet"),
        settings=ModelConfig(epochs=0),
    )
    assert len(trained) == len(read_rows(medium_dir, "documents"))
    assert sum(row.log_likelihood for row in trained) > sum(
        row.log_likelihood for row in untrained.collect()
    )
