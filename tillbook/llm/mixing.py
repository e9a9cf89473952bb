"""Resample sources to target mixture weights by entropy balancing (Hainmueller, Political Analysis 2012).

The sampling rates closest to 1 in relative entropy that meet a source's token target are ``exp(multiplier * size)``,
capped at the maximum number of copies. Each document has one source, so the convex dual decomposes into one problem per
source, which depends only on that source's document size histogram. Spark computes the histograms, and executors run
the Newton iterations in parallel across sources. A source of ``n`` tokens has at most ``sqrt(2n) + 1`` distinct sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tillbook.llm.rows import unpack_columns, pack_columns
from tillbook.llm.text import words
from tillbook.operators.joins import broadcast_if_small, join_back
from tillbook.operators.ranking import with_row_number
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

MIX_COLUMNS = ("size", "source_size", "target", "rate", "copies")

_CELL_KEY = ["source", "size"]
_MAX_NEWTON_STEPS = 200
_RELATIVE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the total token count, with at most ``max_copies`` of each document.

    By default, rates for long documents deviate most from 1, since that meets a target by changing the fewest
    documents. If ``tilt_by_length`` is false, entropy is measured per token instead, which preserves each source's
    length distribution.
    """

    share: float = 1.5
    max_copies: int = 2
    tilt_by_length: bool = True
    seed: int = 0


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.size(words(F.col("text"))).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    ranked_sources = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(value) for value in cycle])[
        ((F.col("position") - 1) % len(cycle)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Add ``MIX_COLUMNS``, including the ``copies`` of each row needed to match ``weights`` (``source``, ``weight``).

    ``size`` is a row's token count and defaults to its word count. Within each (source, size) cell, a seeded hash of
    ``doc_id`` selects the documents to round up, so results are deterministic.

    Null is treated as a regular source. Sources without a positive weight get zero copies, and multiple weights for a
    source are summed. Rows with no tokens get one copy if their source has a positive target. Rows with the same ID,
    source and size get the same number of copies. Documents are never split, so a very long one can make a small source
    miss its target. Existing columns with the same names as the new ones are overwritten. Empty input returns no rows.
    """
    return unpack_columns(_plan_mix(docs, weights, config, size), *MIX_COLUMNS)


def resample_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return the input rows unchanged, each repeated by the number of copies that ``mix_sources`` assigns it."""
    docs_with_copies = _plan_mix(docs, weights, config, size)
    return unpack_columns(
        docs_with_copies.select(
            "given", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        )
    )


def _plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig, size: Column | None
) -> DataFrame:
    size = F.coalesce(word_count() if size is None else size, F.lit(0)).cast("long")
    packed_docs = pack_columns(
        docs,
        F.col("source"),
        size.alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id").alias("ticket"),
    )
    # Duplicate IDs have the same hash. A materialized row ID breaks ties so they can be ranked across multiple tasks.
    doc_hashes = materialize(
        packed_docs.drop("given").withColumn("row", F.monotonically_increasing_id())
    )
    cells = materialize(
        doc_hashes.groupBy(*_CELL_KEY).agg(F.count("*").alias("documents"))
    )
    cell_tokens = cells.select(
        "source", (F.col("size") * F.col("documents")).alias("size")
    )
    targets = compute_source_targets(
        cell_tokens, weights, config.share, config.max_copies
    )
    plan = materialize(_balance_sources(join_back(cells, targets, ["source"]), config))
    ranked_hashes = with_row_number(
        doc_hashes, ["ticket", "row"], within=_CELL_KEY
    ).withColumnRenamed("position", "rounded_up")
    hash_cutoffs = join_back(
        ranked_hashes,
        plan.select(*_CELL_KEY, "rounded_up"),
        [*_CELL_KEY, "rounded_up"],
        "left_semi",
    )
    plan = join_back(
        plan,
        hash_cutoffs.select(*_CELL_KEY, F.col("ticket").alias("last_ticket")),
        _CELL_KEY,
        "left",
    )
    copies = F.floor("rate") + F.when(
        F.col("ticket") <= F.col("last_ticket"), 1
    ).otherwise(0)
    return join_back(
        packed_docs, broadcast_if_small(materialize(plan)), _CELL_KEY
    ).withColumn("copies", copies.cast("int"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate ``share`` times the total size by weight, returning ``source``, ``source_size`` and ``target``.

    Each target is capped at ``max_copies`` times the source size. The excess is redistributed among the remaining
    sources until no target exceeds its cap (water-filling).
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources = join_back(
        source_sizes, source_weights, ["source"], "left"
    ).withColumn("weight", F.greatest("weight", F.lit(0.0)))
    sources = materialize(weighted_sources)
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    tokens_per_weight, capped_count = 0.0, None
    while True:
        is_capped = cap < weight * tokens_per_weight
        stats = sources.agg(
            F.count_if(is_capped).alias("full"),
            F.sum(
                F.col("source_size") * share - F.when(is_capped, cap).otherwise(0)
            ).alias("tokens"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if stats.full == capped_count or not stats.weight:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, weight * tokens_per_weight).alias("target"),
            )
        tokens_per_weight = max(tokens_per_weight, stats.tokens / stats.weight)
        capped_count = stats.full


def _balance_sources(cells: DataFrame, config: MixConfig) -> DataFrame:
    """Add each cell's sampling ``rate`` and ``rounded_up``, the number of its documents that get an extra copy."""

    def balance_source(source_cells: pa.Table) -> pa.Table:
        source_cells = source_cells.sort_by([("size", "descending")])
        sizes, doc_counts = (
            source_cells[name].to_numpy().astype(float)
            for name in ("size", "documents")
        )
        covariate = sizes if config.tilt_by_length else np.sign(sizes)
        rates = solve_sampling_rates(
            sizes * doc_counts,
            covariate,
            source_cells["target"][0].as_py(),
            config.max_copies,
        )
        return source_cells.append_column("rate", [rates]).append_column(
            "rounded_up", [_round_with_error_diffusion(sizes, doc_counts, rates)]
        )

    new_fields = [
        StructField("rate", DoubleType()),
        StructField("rounded_up", LongType()),
    ]
    input_fields = [StructField(field.name, field.dataType) for field in cells.schema]
    return cells.groupBy("source").applyInArrow(
        balance_source, StructType(input_fields + new_fields)
    )


def solve_sampling_rates(
    tokens: np.ndarray, covariate: np.ndarray, target: float, max_rate: float
) -> np.ndarray:
    """Solve for rates ``min(max_rate, exp(multiplier * covariate))`` such that ``tokens @ rates`` equals ``target``.

    The gradient of the dual is the sampled token count minus the target. Falls back to bisection when a Newton step
    would leave the interval bracketing the optimum, since the curvature vanishes where rates are capped.
    """
    if target <= 0:
        return np.zeros(len(tokens))
    if target >= max_rate * tokens.sum():
        return np.where(tokens > 0, float(max_rate), 1.0)
    log_ratio = np.log(target / tokens.sum())
    low, high = sorted(
        (log_ratio / covariate[tokens > 0].min(), log_ratio / covariate.max())
    )
    multiplier = log_ratio / np.average(covariate, weights=tokens)
    for _ in range(_MAX_NEWTON_STEPS):
        is_uncapped = multiplier * covariate < np.log(max_rate)
        rates = np.exp(
            multiplier * covariate,
            out=np.full(len(tokens), float(max_rate)),
            where=is_uncapped,
        )
        gradient = tokens @ rates - target
        curvature = (tokens * covariate) @ (rates * is_uncapped)
        if abs(gradient) <= _RELATIVE_TOLERANCE * target:
            break
        low, high = (low, multiplier) if gradient > 0 else (multiplier, high)
        step_in_bracket = abs(gradient) < curvature * (high - low)
        multiplier = (
            multiplier - gradient / curvature if step_in_bracket else (low + high) / 2
        )
    return rates


def _round_with_error_diffusion(
    sizes: np.ndarray, doc_counts: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Return how many documents to round up per cell, carrying the rounding error over to the next cell.

    Expects cells in descending size order, so that shorter documents compensate for the error.
    """
    round_up_counts = np.zeros(len(sizes), np.int64)
    residual = 0.0
    for cell in np.flatnonzero((rates % 1 > 0) & (sizes > 0)):
        residual += rates[cell] % 1 * doc_counts[cell] * sizes[cell]
        round_up_counts[cell] = min(
            max(round(residual / sizes[cell]), 0), doc_counts[cell]
        )
        residual -= round_up_counts[cell] * sizes[cell]
    return round_up_counts


def entropy_balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``) for a 150% mix with round-robin source weights 5, 2, 1."""
    docs = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    docs_with_copies = mix_sources(
        docs, assign_cyclic_weights(docs), size=F.col("size")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return docs_with_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
