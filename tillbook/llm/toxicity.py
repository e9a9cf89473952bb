"""Toxicity scoring with a small convolutional network, and per-language threshold calibration."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillbook.functions.literals import typed_literal
from tillbook.llm.convnet import ConvNet, Texts, train_convnet
from tillbook.llm.text import terms
from tillbook.operators.joins import join_back
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

DEFAULT_THRESHOLD = 0.3

_STEM_LENGTH = 4
_SCORE_STEPS = 100
_NUM_FOLDS = 3


@dataclass(frozen=True)
class CrossFitModel:
    """One network per held-out fold. Each text is scored by the network that was not trained on its fold.

    Folds are assigned by word count, so duplicate texts always share a fold.
    """

    nets: Sequence[ConvNet]

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the out-of-fold probability of label 1 for each full text."""
        result = np.empty(len(texts.lengths))
        for fold, net in enumerate(self.nets):
            in_fold = texts.lengths % len(self.nets) == fold
            result[in_fold] = net.probabilities(texts.where(in_fold))
        return result


@dataclass(frozen=True)
class TrainingSample:
    """Labelled training texts, with the prior ``log_odds`` of toxicity computed before sampling."""

    texts: Texts
    labels: np.ndarray
    log_odds: float
    seed: int = 0

    def fit(self) -> ConvNet:
        """Train a network on the full sample."""
        return self._fit(np.full(len(self.labels), True))

    def cross_fit(self, n_folds: int = _NUM_FOLDS) -> CrossFitModel:
        """Train one network per fold, holding that fold out."""
        return CrossFitModel(
            [self._fit(self.texts.lengths % n_folds != fold) for fold in range(n_folds)]
        )

    def _fit(self, train_mask: np.ndarray) -> ConvNet:
        net = train_convnet(
            self.texts.where(train_mask), self.labels[train_mask], seed=self.seed
        )
        net.weights["bias"] += self.log_odds
        return net


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 4000,
    max_words: int = 4_000_000,
    seed: int = 0,
) -> ConvNet:
    """Train the classifier on the ``docs`` whose ``toxic`` value in ``labels`` is 0 or 1.

    Training data is sampled by id hash, with at most ``max_per_label`` full texts per label and ``max_words`` words in
    total. Duplicate texts count once. Probabilities are then corrected for the class prior over all labels. Null
    labels are skipped, and an id with conflicting labels is treated as toxic. With no labels, every score is close
    to 0.5.
    """
    return draw_sample(docs, labels, max_per_label, max_words, seed).fit()


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 4000,
    max_words: int = 4_000_000,
    seed: int = 0,
) -> TrainingSample:
    """Draw the size-limited training sample described in ``train_toxicity``."""
    valid_labels = materialize(
        _clean_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    hashed_labels = valid_labels.withColumn("ticket", F.xxhash64(F.lit(seed), "doc_id"))
    sampled_labels = materialize(
        _limit_per_label(hashed_labels, ["ticket"], max_per_label)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("toxic", _hashed_words().alias("words")).agg(
        F.min("ticket").alias("ticket")
    )
    sample = _collect_within_budget(
        materialize(examples), max_per_label, max_words // 2
    )
    label_counts = dict(valid_labels.groupBy("toxic").count().collect())
    log_odds = np.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
    return TrainingSample(
        _to_texts(sample["words"].combine_chunks()),
        sample["toxic"].to_numpy(),
        log_odds,
        seed,
    )


def score_toxicity(docs: DataFrame, net: ConvNet, *extra_cols: str) -> DataFrame:
    """Return each row's ``doc_id``, ``extra_cols`` and a ``score`` in [0, 1] that depends only on the text.

    Long texts are not truncated. Null, empty and tokenless texts are all scored as an empty sequence. Duplicate rows
    get identical scores, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _score_with_models(docs, {"score": net}, extra_cols)


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_toxic: int = 10
) -> DataFrame:
    """Find the ``threshold`` for each ``lang``, in steps of 0.01, that maximizes F1 over all its labelled rows.

    Ties are broken by distance to ``DEFAULT_THRESHOLD``, then by the lower threshold. Languages with fewer than
    ``min_toxic`` toxic rows are omitted. Null is treated as a regular language.
    """
    labelled = scored.select("doc_id", "lang", "score").join(
        _clean_labels(labels), "doc_id"
    )
    binned = labelled.groupBy(
        "lang", F.floor(F.col("score") * _SCORE_STEPS).alias("step")
    )
    histogram = binned.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows"))
    candidates = histogram.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(_SCORE_STEPS - 1))).alias("cut")
    )
    is_flagged = F.col("step") >= F.col("cut")
    metrics = candidates.groupBy(
        "lang", (F.col("cut") / _SCORE_STEPS).alias("threshold")
    ).agg(
        F.sum("toxic").alias("toxic"),
        F.sum(F.when(is_flagged, F.col("toxic")).otherwise(0)).alias("caught"),
        F.sum(F.when(is_flagged, F.col("rows")).otherwise(0)).alias("flagged"),
    )
    f1 = 2 * F.col("caught") / (F.col("toxic") + F.col("flagged"))
    sort_key = F.struct(
        -f1, F.round(F.abs(F.col("threshold") - DEFAULT_THRESHOLD), 6), "threshold"
    )
    eligible = metrics.where(F.col("toxic") >= max(min_toxic, 1))
    return eligible.groupBy("lang").agg(F.min(sort_key)["threshold"].alias("threshold"))


def flag_toxic(
    docs: DataFrame, labels: DataFrame, max_per_label: int = 4000
) -> DataFrame:
    """Train, score and calibrate, returning ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` per row.

    The network is overconfident on its training data, so thresholds are calibrated on out-of-fold scores.
    """
    sample = draw_sample(docs, labels, max_per_label)
    scored = materialize(
        _score_with_models(
            docs, {"score": sample.fit(), "unseen": sample.cross_fit()}, ["lang"]
        )
    )
    thresholds = calibrate_thresholds(
        scored.withColumn("score", F.col("unseen")), labels
    )
    predictions = join_back(
        scored.drop("unseen"), materialize(thresholds), ["lang"], "left"
    )
    predictions = predictions.withColumn(
        "threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    )
    return predictions.withColumn("flagged", F.col("score") >= F.col("threshold"))


def _score_with_models(
    docs: DataFrame,
    models: Mapping[str, ConvNet | CrossFitModel],
    extra_cols: Sequence[str],
) -> DataFrame:
    """Compute one score column per model in a single pass over the texts."""
    base_schema = docs.select("doc_id", *extra_cols).schema

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _to_texts(batch.column(len(base_schema)))
            output = batch.select(range(len(base_schema)))
            for name, model in models.items():
                output = output.append_column(
                    name, pa.array(model.probabilities(texts))
                )
            yield output

    output_schema = StructType(
        [*base_schema, *[StructField(name, DoubleType()) for name in models]]
    )
    return docs.select("doc_id", *extra_cols, _hashed_words()).mapInArrow(
        score_batches, output_schema
    )


def _limit_per_label(rows: DataFrame, order_by: list[str], limit: int) -> DataFrame:
    non_toxic, toxic = (
        rows.where(F.col("toxic") == label).orderBy(*order_by).limit(limit)
        for label in (0, 1)
    )
    return non_toxic.union(toxic)


def _collect_within_budget(
    examples: DataFrame, texts_per_label: int, words_per_label: int
) -> pa.Table:
    """Collect examples by sampling hash (``ticket``), skipping any that exceed their label's remaining word budget.

    The per-label limit is reapplied here because any number of texts can share a sampled id.
    """
    keyed = examples.withColumn("example", F.xxhash64("ticket", "words"))
    sizes = keyed.select("ticket", "example", "toxic", F.size("words").alias("hashes"))
    candidates = _limit_per_label(
        sizes, ["ticket", "example"], texts_per_label
    ).collect()
    remaining_words = [words_per_label] * 2
    selected_ids = []
    for _, example_id, label, n_hashes in sorted(candidates):
        if n_hashes // 2 <= remaining_words[label]:
            remaining_words[label] -= n_hashes // 2
            selected_ids.append(example_id)
    selected = keyed.where(
        F.array_contains(typed_literal(selected_ids, "array<long>"), F.col("example"))
    )
    return selected.toArrow().sort_by("example")


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    ).where(F.col("toxic").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _hashed_words() -> Column:
    """Return a flat array with each word's hash followed by the hash of its stem."""

    def hash_word_and_stem(word: Column) -> Column:
        return F.array(
            F.hash(word), F.bitwise_not(F.hash(F.substring(word, 1, _STEM_LENGTH)))
        )

    return F.flatten(F.transform(terms(F.col("text")), hash_word_and_stem))


def _to_texts(hashes: pa.ListArray) -> Texts:
    return Texts(
        hashes.flatten().to_numpy().reshape(-1, 2),
        pc.list_value_length(hashes).to_numpy() // 2,
    )


def is_held_out() -> Column:
    """Return whether a row is in the test split, the 25% of ids whose labels are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without the held-out labels, score every document, and apply the default and per-language thresholds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = flag_toxic(docs, labels.where(~is_held_out()))
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )
