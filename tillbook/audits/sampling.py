"""Reproducible stratified sampling of fact rows for manual review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.hashing import fingerprint
from tillbook.operators.joins import broadcast_if_small, join_back
from tillbook.operators.ranking import with_row_number
from tillbook.schemas import SALE_COLUMNS
from tillbook.session import get_task_count
from tillbook.sources.scratch import IterationCheckpoint, materialize
from tillbook.sources.tables import read_facts

STRATUM_COLUMNS = ("month", "region")
LINES_PER_SAMPLE = 100
MIN_SAMPLES_PER_STRATUM = 5
_DUPLICATES_PER_BLOCK = 100_000


def draw_stratified_sample(
    facts: DataFrame, seed: int = 0, margin: float = 7.0
) -> DataFrame:
    """Sample exactly 1% of the lines in each month and region, at least five, and add their sampling weights.

    Each line gets a random key hashed from its values, and the lowest keys in each stratum are selected. Only
    candidates are ranked: keys below a threshold that admits ``margin`` standard deviations more rows than needed.
    If a stratum still has too few candidates, the threshold is raised, which affects the cost but never the sample.
    Duplicates are counted by fingerprint, and full rows are shuffled only for candidates.
    """
    stratum_size = F.col("size")
    sample_size = F.col("draws")
    strata = materialize(
        facts.groupBy(month_start().alias("month"), "region")
        .agg(F.count("*").alias("size"))
        .withColumn(
            "draws",
            F.least(
                F.greatest(
                    F.ceil(stratum_size / LINES_PER_SAMPLE),
                    F.lit(MIN_SAMPLES_PER_STRATUM),
                ),
                stratum_size,
            ),
        )
    )
    lines = facts.select(
        *SALE_COLUMNS,
        month_start().alias("month"),
        fingerprint(*SALE_COLUMNS).alias("sale"),
    )

    def random_key(copy_number: Column) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "sale", copy_number.cast("bigint")), 1
        )

    keyed_lines = join_back(
        _number_duplicates(lines).withColumn("ticket", random_key(F.col("copy"))),
        strata,
        STRATUM_COLUMNS,
    )
    checkpoint = IterationCheckpoint()
    while True:
        threshold = (
            (sample_size + margin * (F.sqrt(sample_size) + 3)) / stratum_size * 2.0**63
        )
        candidates = checkpoint.advance(keyed_lines.where(F.col("ticket") <= threshold))
        candidate_counts = join_back(
            strata,
            candidates.groupBy(*STRATUM_COLUMNS).count(),
            STRATUM_COLUMNS,
            "left",
        )
        if candidate_counts.where(
            F.coalesce("count", F.lit(0)) < sample_size
        ).isEmpty():
            break
        margin = 4 * margin + 1
    sampled = materialize(
        with_row_number(candidates, ["ticket"], STRATUM_COLUMNS).where(
            F.col("position") <= sample_size
        )
    )

    # Recover full rows by filtering on the first copy's key. Only rows sampled solely as a later copy need a lookup.
    is_candidate = random_key(F.lit(1)) <= threshold
    later_copies = broadcast_if_small(
        materialize(sampled.where(~is_candidate).select("sale"))
    )
    full_rows = (
        join_back(lines, strata, STRATUM_COLUMNS)
        .where(is_candidate)
        .select("sale", *SALE_COLUMNS)
    )
    full_rows = full_rows.unionByName(
        lines.join(later_copies, "sale", "left_semi").select("sale", *SALE_COLUMNS)
    ).distinct()
    return (
        sampled.select("sale", (stratum_size / sample_size).alias("weight"))
        .join(full_rows, "sale")
        .select(*SALE_COLUMNS, "weight")
    )


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw the audit sample; the same rows and seed give the same sample, regardless of storage order."""
    return draw_stratified_sample(read_facts(spark, data_dir), seed)


def _number_duplicates(lines: DataFrame) -> DataFrame:
    """Return fingerprints with a ``copy`` number per duplicate. Large groups are split into blocks to avoid skew."""
    copy_count = F.col("copies")
    duplicate_counts = lines.groupBy(*STRATUM_COLUMNS, "sale").agg(
        F.count("*").alias("copies")
    )
    small_groups = duplicate_counts.where(
        copy_count <= _DUPLICATES_PER_BLOCK
    ).withColumn("first", F.lit(1).cast("bigint"))
    large_groups = (
        duplicate_counts.where(copy_count > _DUPLICATES_PER_BLOCK)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), copy_count, F.lit(_DUPLICATES_PER_BLOCK))),
        )
        .repartition(
            get_task_count(lines.sparkSession), "first", *STRATUM_COLUMNS, "sale"
        )
    )
    copy_numbers = F.sequence(
        "first", F.least(F.col("first") + (_DUPLICATES_PER_BLOCK - 1), copy_count)
    )
    return small_groups.unionByName(large_groups).select(
        *STRATUM_COLUMNS, "sale", F.explode(copy_numbers).alias("copy")
    )
