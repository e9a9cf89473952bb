"""Tests for the toxicity network's forward and backward passes, held-out accuracy, and per-language thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_tuples
from tillbook.llm import convnet, toxicity

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("zzyxx", "qwoph", "jjarx")


def random_texts(lengths, seed=0):
    hashes = np.random.default_rng(seed).integers(
        -20, 20, (sum(lengths), 2), dtype=np.int32
    )
    return convnet.Texts(hashes, np.array(lengths))


@pytest.fixture
def random_net():
    net = convnet.train_convnet(random_texts([9] * 8), np.arange(8) % 2, steps=0)
    net.embeddings = np.random.default_rng(1).normal(size=net.embeddings.shape)
    net.embeddings[0] = 0
    net.weights = {name: array.astype(float) for name, array in net.weights.items()}
    return net


@pytest.fixture(scope="module")
def trained(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 40)} {TOXIC_WORDS[i % 3] * (i % 4 == 0)} {generate_text(-i, 40)}",
        )
        for i in range(1, 201)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(1, 201)] + [
        (1, None),
        (None, 1),
        (4, 0),
        (999, 1),
    ]
    return toxicity.train_toxicity(
        with_conflicting_columns(documents(spark, rows)),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_probabilities_match_reference(random_net):
    texts = random_texts([0, 1, 7, 30], seed=4)
    weights = random_net.weights
    expected = []
    embeddings = dict(zip(random_net.hashes, random_net.embeddings[1:]))
    zeros = np.zeros(4)
    for words in np.split(texts.words, np.cumsum(texts.lengths)[:-1]):
        vectors = [
            embeddings.get(word, zeros) + embeddings.get(stem, zeros)
            for word, stem in words
        ]
        padded, logit = [zeros, zeros, *vectors, zeros, zeros], weights["bias"][0]
        for filter_idx, kernel in enumerate(weights["filters"].reshape(12, 3, 4)):
            width = filter_idx // 4 + 1
            pooled = max(
                sum(kernel[i] @ padded[start + i] for i in range(width))
                for start in range(len(padded) - 2)
            )
            logit += weights["output"][filter_idx] * max(
                pooled + weights["filter_bias"][filter_idx], 0
            )
        expected.append(1 / (1 + np.exp(-logit)))
    assert random_net.probabilities(texts) == pytest.approx(expected, abs=1e-6)


def test_cross_fitted_score_is_independent_of_own_label():
    texts = random_texts([6, 7, 8] * 30)
    labels = np.arange(90) % 2
    texts.words[np.cumsum(texts.lengths)[labels == 1] - 1] = 99
    flipped = np.where(texts.lengths % 3 == 0, 1 - labels, labels)
    before, after = (
        toxicity.TrainingSample(texts, y, 0.0).cross_fit().probabilities(texts)
        for y in (labels, flipped)
    )
    assert ((before == after) == (labels != flipped)).all()


def test_gradients_match_finite_differences(random_net):
    texts = random_texts([5, 0, 12], seed=2)
    labels = np.array([1, 0, 0])

    def compute_loss():
        padded, starts = random_net._padded(random_net.look_up(texts))
        scores = random_net._classify(
            np.maximum.reduceat(random_net._convolve(padded)[1], starts, axis=1).T
        )[1]
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    dense_grads, row_indices, sparse_grads = random_net.gradients(
        random_net.look_up(texts), labels
    )
    embedding_grads = np.zeros_like(random_net.embeddings)
    np.add.at(embedding_grads, row_indices, sparse_grads[:, None, :])
    checks = [(random_net.weights[name], dense_grads[name], 0) for name in dense_grads]
    checks += [
        (random_net.embeddings, embedding_grads, index) for index in range(4, 60, 5)
    ]
    for array, gradient, index in checks:
        before = compute_loss()
        array.flat[index] += 1e-6
        assert (compute_loss() - before) / 1e-6 == pytest.approx(
            gradient.flat[index], abs=1e-4
        )


def test_scores_are_independent_of_batching_and_block_boundaries(
    random_net, monkeypatch
):
    texts = random_texts([0, 3, 50, 0, 1, 17, 0], seed=3)
    words_per_text = np.split(texts.words, np.cumsum(texts.lengths)[:-1])
    unbatched = [
        random_net.probabilities(convnet.Texts(words, np.array([len(words)])))[0]
        for words in words_per_text
    ]
    monkeypatch.setattr(convnet, "_WINDOWS_PER_BLOCK", 7)
    assert random_net.probabilities(texts) == pytest.approx(unbatched)


def test_scores_edge_case_rows_and_detects_toxic_word_at_end_of_long_text(
    spark, trained
):
    rows = [
        *edge_case_rows(),
        (20, f"{generate_text(6, 70_000)} {TOXIC_WORDS[0].upper()}!", None, None),
    ]
    scores = collect_tuples(
        toxicity.score_toxicity(
            with_conflicting_columns(documents(spark, rows)), trained
        )
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.3] == [20]
    assert len({score for doc_id, score in scores if doc_id in (1, 2, 3)}) == 1


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_lang = {"en": (0.05, 0.9), "de": (0.62, 0.8), None: (0.01, 0.12)}
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
        for _ in range(10)
    ]
    rows += [("fr", 0.9, 1), ("fr", 0.8, 0)]
    labelled = table(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, lang string, score double, toxic int",
    )
    thresholds = toxicity.calibrate_thresholds(
        labelled.drop("toxic"), labelled.select("doc_id", "toxic")
    )
    assert dict(collect_tuples(thresholds)) == {"en": 0.3, "de": 0.63, None: 0.12}


@pytest.mark.parametrize("labels", [[], [(5, 0), (7, 0)], [(5, 1)]])
def test_missing_or_single_class_labels_still_produce_scores(spark, labels):
    scored = toxicity.flag_toxic(
        documents(spark, edge_case_rows()), table(spark, labels, LABELS_SCHEMA)
    ).collect()
    assert len(scored) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 and row.threshold == 0.3 for row in scored
    )


def test_training_sample_respects_max_per_label_with_duplicate_ids(spark, monkeypatch):
    training_labels = []

    def spy_train_convnet(texts, labels, seed):
        training_labels.extend(labels)
        return convnet.train_convnet(texts, labels, steps=0)

    monkeypatch.setattr(toxicity, "train_convnet", spy_train_convnet)
    docs = documents(spark, [(i % 2, generate_text(i, 10)) for i in range(200)])
    toxicity.train_toxicity(
        docs, table(spark, [(0, 0), (1, 1)], LABELS_SCHEMA), max_per_label=5
    )
    assert sorted(training_labels) == [0] * 5 + [1] * 5


def test_empty_input_returns_no_rows(spark):
    assert (
        toxicity.flag_toxic(
            documents(spark, []), table(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_job_has_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    held_out = toxicity.toxicity_scores(spark, large_dir).where(F.col("held_out"))
    outcomes = [
        (labels[i], predicted)
        for i, predicted in collect_tuples(held_out, "doc_id", "predicted")
        if i in labels
    ]
    assert np.mean([predicted for label, predicted in outcomes if label]) > 0.9
    assert np.mean([predicted for label, predicted in outcomes if not label]) < 0.03
