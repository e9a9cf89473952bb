"""Quality filtering: two fixed rules, then robust outlier detection per language and source. Spark built-ins only."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.hashing import row_hash
from tillbook.llm.robust_covariance import fit_mcd, pool_models, squared_distance
from tillbook.llm.rows import DOCUMENT_KEY, document_key, without
from tillbook.llm.text import WORD_PATTERN, bind, lines, shingle_hashes, words
from tillbook.operators.joins import join_back
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Grouping keys for a document's peer groups, from most specific to global.
_PEER_GROUP_KEYS = (("lang", "source"), ("lang",), ())


def compute_text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` and full-text counts for each row. All counts are 0 for null or blank text.

    ``word_chars`` counts code points in words, ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts
    lines that contain a word and duplicate an earlier line, and ``n_repeat_words`` counts words covered by any repeated
    eight-word window.
    """
    text = F.coalesce("text", F.lit(""))
    nonblank_lines = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(all_words: Column) -> Column:
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.array_join(all_words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": bind(
                nonblank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": bind(
                shingle_hashes(all_words, REPEAT_WINDOW), _count_repeated_words
            ),
            "n_distinct_words": F.size(F.array_distinct(all_words)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_marks": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return docs.select(
        *passthrough_cols, F.inline(F.transform(F.array(words(text)), build_counts))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count words covered by repeated windows, counting overlaps once. Sorting makes duplicate hashes adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_hash = F.get(sorted_windows, i - 1)["hash"]
            next_hash = F.get(sorted_windows, i + 1)["hash"]
            return (prev_hash == window["hash"]) | (next_hash == window["hash"])

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        bind(bind(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
    )


def _features() -> list[tuple[Column, float]]:
    """Return features transformed towards normality, each with its noise floor (smallest meaningful difference)."""

    def sqrt_ratio(numerator: str, denominator: str) -> Column:
        return F.sqrt(F.try_divide(numerator, denominator))

    return [
        (F.log(F.try_divide("word_chars", "n_words")), 0.05),
        (F.try_divide(F.log("n_distinct_words"), F.log("n_words")), 0.02),
        (sqrt_ratio("n_symbols", "word_chars"), 0.025),
        (sqrt_ratio("n_capitals", "word_chars"), 0.03),
        (sqrt_ratio("n_marks", "word_chars"), 0.03),
        (sqrt_ratio("n_repeat_words", "n_words"), 0.2),
    ]


def evaluate_quality(
    docs: DataFrame,
    max_distance: float = 5.0,
    support: float = 0.75,
    prior_strength: float = 50,
    length_scale: float = 50,
) -> DataFrame:
    """Return the document key, ``BASE_STATISTICS``, ``base_failed``, ``distance`` and ``kept`` for each row.

    A document fails the fixed rules if it has fewer than 20 words or more than 30% of its words are in repeats. The
    rest are compared with the minimum covariance determinant estimate for their ``lang`` and ``source``, and kept if
    within ``max_distance``. Every group is fitted, on deduplicated texts. The estimate for a group of ``n`` texts has
    weight ``n / (n + prior_strength)``. The remaining weight goes to the language-level estimate, which is shrunk
    towards the global estimate in the same way.

    Ratios vary more in short texts, so the covariance is inflated by ``1 + length_scale / n_words`` for each document.
    ``distance`` is the Mahalanobis distance under that covariance. Set ``length_scale`` to 0 to disable the inflation.

    Null and empty texts fail. Very long texts are measured in full and are not rejected for their length. A null
    language or source forms its own group. Duplicate rows get the same result, and ties between equal statistics are
    never broken. Other columns are ignored, and empty input gives empty output.
    """
    features, noise = zip(*_features())
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    stats = materialize(
        compute_text_statistics(docs, *document_key(), "lang", "source")
    )
    stats = stats.withColumns(
        {"base_failed": failed, "point": F.when(~failed, F.array(*features))}
    )
    scopes = F.array(
        *[
            row_hash(*group_keys, seed=level)
            for level, group_keys in enumerate(_PEER_GROUP_KEYS)
        ]
    )
    passing = stats.where(~F.col("base_failed")).select(
        F.explode(scopes).alias("scope"), "text_hash", "point"
    )
    points = materialize(passing.distinct().drop("text_hash"))
    models = fit_mcd(points, noise, support).join(
        points.groupBy("scope").count(), "scope"
    )

    groups = (
        stats.select("lang", "source")
        .distinct()
        .select("*", F.posexplode(scopes).alias("level", "scope"))
    )
    level_weight = F.when(
        F.col("level") + 1 < len(_PEER_GROUP_KEYS),
        F.col("count") / (F.col("count") + prior_strength),
    ).otherwise(1.0)
    finer_levels = (
        Window.partitionBy("lang", "source")
        .orderBy("level")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weight = level_weight * F.coalesce(
        F.product(1 - level_weight).over(finer_levels), F.lit(1.0)
    )
    pooled = pool_models(
        join_back(groups, models, ["scope"]).withColumn("weight", weight),
        _PEER_GROUP_KEYS[0],
        len(noise),
    )
    with_model = join_back(stats, materialize(pooled), _PEER_GROUP_KEYS[0], "left")
    inflation = 1 + F.try_divide(F.lit(length_scale), "n_words")
    distance = F.sqrt(
        F.abs(squared_distance(F.col("point"), F.col("model"), len(noise))) / inflation
    )
    scored = with_model.select(
        *DOCUMENT_KEY, *BASE_STATISTICS, "base_failed", distance.alias("distance")
    )
    return scored.withColumn(
        "kept",
        ~F.col("base_failed")
        & F.coalesce(F.col("distance") <= max_distance, F.lit(True)),
    )


def drop_low_quality(docs: DataFrame, max_distance: float = 5.0) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    return without(docs, evaluate_quality(docs, max_distance).where(~F.col("kept")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, fixed-rule result and outlier check against its language and source."""
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.select("doc_id", *BASE_STATISTICS, "base_failed", "kept", "distance")
