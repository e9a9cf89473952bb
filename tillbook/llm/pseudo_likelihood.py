"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020), using each word's left and right context.

A word's probability is the probability of its frequency class, predicted by a window network, times its relative
frequency within that class, counted over the whole corpus (Mikolov et al., 2011). Tasks hold only the 65,535 most
frequent words. The remaining words form one class and are joined to the full vocabulary; none of them can be a hot key.

The network trains on every document. A hash of the document's id and words assigns it to a group of bounded size and
determines its order within the group. Groups are split across a few rounds: each group in a round trains a copy of the
model on randomly masked words, and the mean weight delta is applied before the next round. The result is independent
of the input's file layout and partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.adam import Adam, Weights
from tillbook.llm.text import terms
from tillbook.llm.vector_sums import BLOCK_SCHEMA, split_into_blocks, sum_blocks
from tillbook.llm.window_network import WindowNetwork
from tillbook.operators.joins import broadcast_if_small, join_back
from tillbook.session import get_task_count
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

_RANK_DTYPE = np.uint32
_LEARNING_RATE = 0.02
_DOCUMENTS_PER_CHUNK = 1024

# Weight deltas are quantized to multiples of this step so that their sum is independent of summation order.
_DELTA_QUANTIZATION_STEP = 2.0**-11


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters. Common words have their own embeddings; rare words are hashed into buckets.

    A task holds one group of about ``group_words`` words at a time and trains on it for ``epochs`` epochs, resampling
    the masks each epoch.
    """

    radius: int = 2
    hidden: int = 24
    classes: int = 64
    common_words: int = 65_535
    rare_buckets: int = 4096
    epochs: int = 3
    mask_rate: float = 0.1
    group_words: int = 5_000_000
    rounds: int = 4
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Corpus word counts and frequency classes.

    ``counts`` covers every word hash. Per-word arrays are indexed by rank in ``common``, followed by the rare-word
    buckets.
    """

    counts: DataFrame
    n_words: int
    common: np.ndarray
    classes: np.ndarray
    class_totals: np.ndarray
    log_shares: np.ndarray


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    settings: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the total ``log_likelihood`` and ``pseudo_perplexity`` for each row.

    The model is trained on ``corpus``, which defaults to ``docs``. Words are lowercased runs of letters and digits.
    Out-of-vocabulary words get a lower probability than the rarest corpus word. The model is independent of
    partitioning.

    Text that is null or has no words gets a word count of 0, a log-likelihood of 0 and a null perplexity. Rows with
    duplicate or null ids are each scored and counted, but the network's training data is deduplicated by id and words.
    Very long texts are scored in blocks, without truncation. Other columns are ignored, and empty input gives empty
    output.
    """
    vocabulary = _build_vocabulary(docs if corpus is None else corpus, settings)
    network = WindowNetwork(
        np.arange(len(vocabulary.classes)), vocabulary.classes, settings.radius
    )
    encoded = _encode_documents(docs, vocabulary)
    weights = _train(
        encoded if corpus is None else _encode_documents(corpus, vocabulary),
        network,
        vocabulary,
        settings,
    )
    class_scores = _score_classes(encoded, network, weights, vocabulary.log_shares)
    scores = join_back(
        class_scores, _score_rare_words(encoded, vocabulary), ["row"], "left"
    )
    total = F.col("log_likelihood") + F.coalesce("rare_log_likelihood", F.lit(0.0))
    perplexity = F.exp(-F.try_divide(total, F.col("n_words")))
    return scores.select(
        "doc_id",
        "n_words",
        total.alias("log_likelihood"),
        perplexity.alias("pseudo_perplexity"),
    )


def _word_hashes() -> Column:
    return F.transform(terms(F.col("text")), lambda word: F.xxhash64(word))


def _build_vocabulary(corpus: DataFrame, settings: ModelConfig) -> Vocabulary:
    occurrences = corpus.select(F.explode(terms(F.col("text"))).alias("word"))
    counts = materialize(occurrences.groupBy(F.xxhash64("word").alias("hash")).count())
    top_words = (
        counts.orderBy(F.desc("count"), "hash").limit(settings.common_words).toArrow()
    )
    n_words, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    frequencies = top_words["count"].to_numpy()
    classes = _assign_frequency_classes(frequencies, settings.classes - 1)
    # Apply add-one smoothing to rare words, reserving one count for unseen words.
    rare_total = n_words - frequencies.sum() + n_distinct - len(top_words) + 1
    frequencies, classes = np.append(frequencies, rare_total), np.append(
        classes, classes.max(initial=-1) + 1
    )
    class_totals = np.bincount(classes, frequencies)
    log_shares = np.log(frequencies / class_totals[classes])
    classes, log_shares = (
        np.pad(array, (0, settings.rare_buckets - 1), "edge")
        for array in (classes, log_shares)
    )
    return Vocabulary(
        counts, n_words, top_words["hash"].to_numpy(), classes, class_totals, log_shares
    )


def _assign_frequency_classes(frequencies: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin descending frequencies into classes, giving each class an equal share of the remaining frequency mass."""
    cumulative = np.append(0, np.cumsum(frequencies))
    classes = np.zeros(len(frequencies), np.int32)
    start = 0
    for class_id in range(n_classes):
        end = np.searchsorted(
            cumulative,
            cumulative[start]
            + (cumulative[-1] - cumulative[start]) / (n_classes - class_id),
        )
        classes[start:end], start = class_id, end
    return classes


def _encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize each document with a ``row`` id, its packed word ``ranks`` and the hashes of its ``rare`` words."""
    common = vocabulary.common
    n_buckets = len(vocabulary.classes) - len(vocabulary.common)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(common)
        for batch in _split_batches(batches):
            hashes, ends = batch["hashes"].flatten(), np.cumsum(
                pc.list_value_length(batch["hashes"]).to_numpy()
            )
            indices = index.get_indexer(hashes.to_numpy())
            ranks = np.where(
                indices < 0, len(common) + hashes.to_numpy() % n_buckets, indices
            ).astype(_RANK_DTYPE)
            packed = pa.array(
                [doc_ranks.tobytes() for doc_ranks in np.split(ranks, ends[:-1])],
                pa.binary(),
            )
            rare_offsets = np.searchsorted(
                np.flatnonzero(indices < 0), np.append(0, ends)
            ).astype(np.int32)
            rare = pa.ListArray.from_arrays(rare_offsets, hashes.filter(indices < 0))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ranks": packed, "rare": rare}
            )

    schema = StructType(
        [
            docs.select("doc_id").schema[0],
            *StructType.fromDDL("ranks binary, rare array<long>"),
        ]
    )
    encoded = docs.select("doc_id", _word_hashes().alias("hashes")).mapInArrow(
        encode, schema
    )
    return materialize(encoded.withColumn("row", F.monotonically_increasing_id()))


def _train(
    encoded: DataFrame,
    network: WindowNetwork,
    vocabulary: Vocabulary,
    settings: ModelConfig,
) -> Weights:
    class_priors = vocabulary.class_totals / vocabulary.class_totals.sum()
    weights = network.initial_weights(class_priors, settings.hidden, settings.seed)
    n_groups = -(-vocabulary.n_words // settings.group_words)
    if not (n_groups and settings.epochs):
        return weights
    grouped = _deduplicate_with_shuffle_key(encoded, settings.seed).withColumn(
        "group", F.pmod("ticket", F.lit(n_groups))
    )
    n_rounds = min(settings.rounds, n_groups)
    learning_rates = np.linspace(
        _LEARNING_RATE, 0, n_rounds * settings.epochs, endpoint=False
    ).reshape(n_rounds, -1)
    for round_idx in range(n_rounds):
        groups = range(
            round_idx * n_groups // n_rounds, (round_idx + 1) * n_groups // n_rounds
        )
        weights = _train_round(
            grouped,
            groups,
            _Trainer(network, weights, settings, learning_rates[round_idx].tolist()),
        )
    return weights


def _deduplicate_with_shuffle_key(encoded: DataFrame, seed: int) -> DataFrame:
    """Return the shuffle key (``ticket``) and ``ranks`` of each distinct row. Duplicates could skew group sizes."""
    keyed = encoded.select(
        "row", "ranks", F.xxhash64(F.lit(seed), "doc_id", "ranks").alias("ticket")
    )
    key_stats = keyed.groupBy("ticket").agg(
        F.min("row").alias("first"), F.count("*").alias("repeats")
    )
    duplicate_keys = broadcast_if_small(
        materialize(key_stats.where(F.col("repeats") > 1))
    )
    joined = keyed.join(duplicate_keys, "ticket", "left")
    return joined.where(F.coalesce("first", "row") == F.col("row")).select(
        "ticket", "ranks"
    )


@dataclass(frozen=True)
class _Trainer:
    """Trains a copy of the ``start`` weights on each group, using one learning rate from ``rates`` per epoch.

    Instances are serialized to executors, so methods must not depend on library code outside this package.
    """

    network: WindowNetwork
    start: Weights
    settings: ModelConfig
    rates: Sequence[float]

    @property
    def size(self) -> int:
        return sum(array.size for array in self.start.values())

    def shaped(self, flat_values: np.ndarray) -> Weights:
        chunks = np.split(
            flat_values, np.cumsum([array.size for array in self.start.values()])
        )
        return {
            name: chunk.reshape(array.shape)
            for (name, array), chunk in zip(self.start.items(), chunks)
        }

    def summed_changes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["group"].to_pylist(), batch["ranks"].to_pylist())
        )
        flat_sums = np.zeros(self.size, np.int64)
        delta_sums = self.shaped(flat_sums)
        for group, group_rows in groupby(rows, itemgetter(0)):
            for name, delta in self._trained(
                group, [ranks for _, ranks in group_rows]
            ).items():
                delta -= self.start[name]
                delta /= _DELTA_QUANTIZATION_STEP
                delta_sums[name] += np.rint(delta, out=delta).astype(np.int32)
        yield from split_into_blocks(flat_sums, TaskContext.get().partitionId())

    def _trained(self, group: int, packed_docs: Sequence[bytes]) -> Weights:
        rng = np.random.default_rng([self.settings.seed, group])
        optimizer = Adam({name: array.copy() for name, array in self.start.items()})
        for learning_rate in self.rates:
            for offset in range(0, len(packed_docs), _DOCUMENTS_PER_CHUNK):
                ranks, lengths = _unpack_ranks(
                    packed_docs[offset : offset + _DOCUMENTS_PER_CHUNK]
                )
                masked = rng.permutation(
                    np.flatnonzero(rng.random(len(ranks)) < self.settings.mask_rate)
                )
                self.network.learn(optimizer, ranks, lengths, masked, learning_rate)
        return optimizer.weights


def _train_round(grouped: DataFrame, groups: range, trainer: _Trainer) -> Weights:
    """Train on each of ``groups`` and return the weights updated by the mean delta."""
    n_tasks = min(len(groups), get_task_count(grouped.sparkSession))
    group = F.col("group")
    partitioned = grouped.where(group.between(groups[0], groups[-1])).repartitionById(
        n_tasks, (group % n_tasks).cast("int")
    )
    blocks = partitioned.sortWithinPartitions("group", "ticket").mapInArrow(
        trainer.summed_changes, BLOCK_SCHEMA
    )
    mean_deltas = sum_blocks(blocks, n_tasks, trainer.size)
    mean_deltas *= _DELTA_QUANTIZATION_STEP / len(groups)
    return {
        name: trainer.start[name] + delta
        for name, delta in trainer.shaped(mean_deltas).items()
    }


def _score_classes(
    encoded: DataFrame, network: WindowNetwork, weights: Weights, log_shares: np.ndarray
) -> DataFrame:
    """Compute each row's log-likelihood, excluding the within-class probabilities of rare words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            ranks, lengths = _unpack_ranks(batch["ranks"].to_pylist())
            word_log_probs = (
                network.log_probabilities(weights, ranks, lengths) + log_shares[ranks]
            )
            totals = np.bincount(
                np.repeat(np.arange(len(lengths)), lengths),
                word_log_probs,
                len(lengths),
            )
            score_cols = {"n_words": lengths, "log_likelihood": totals.astype(float)}
            yield pa.record_batch(
                {"row": batch["row"], "doc_id": batch["doc_id"], **score_cols}
            )

    inputs = encoded.select("row", "doc_id", "ranks")
    schema = StructType(
        [*inputs.schema[:2], *StructType.fromDDL("n_words long, log_likelihood double")]
    )
    return inputs.mapInArrow(score, schema)


def _score_rare_words(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    rare_counts = encoded.select("row", F.explode("rare").alias("hash")).join(
        vocabulary.counts, "hash", "left"
    )
    log_share = F.log(
        (F.coalesce("count", F.lit(0)) + 1) / float(vocabulary.class_totals[-1])
    )
    exact_sum = F.sum(log_share.cast("decimal(18,9)")).cast("double")
    return rare_counts.groupBy("row").agg(exact_sum.alias("rare_log_likelihood"))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENTS_PER_CHUNK):
            yield batch.slice(start, _DOCUMENTS_PER_CHUNK)


def _unpack_ranks(packed: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, packed), np.int64) // np.dtype(_RANK_DTYPE).itemsize
    return np.frombuffer(b"".join(packed), _RANK_DTYPE), lengths


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by pseudo-likelihood, using a model trained on all documents."""
    return score_documents(read_table(spark, data_dir, "documents"))
