"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and pack.

Each stage is checkpointed to Parquet and read back by the next, so losing an executor only reruns its active tasks.
A checkpoint is deleted once the next one is written, so at most two copies of the corpus are stored at a time.

Every stage handles texts of any length without truncation, returns empty output for empty input, and passes extra
columns through unchanged, regardless of name. Only the last stage adds columns, overwriting any existing ``shard``
or ``slot``. A null id, language or source is treated as a regular value.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.mixing import assign_cyclic_weights, resample_sources
from tillbook.llm.quality import drop_low_quality
from tillbook.llm.sharding import pack_shards
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.sources.scratch import IterationCheckpoint
from tillbook.sources.tables import read_table

NUM_SHARDS = 40


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster, linking documents whose 4-gram SimHashes are within Hamming distance 4.

    The document with the lowest id is kept once, even if its row is duplicated. Null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs, width=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to cyclic source weights of 5, 2, 1, targeting 150% of the input word count.

    Ties are broken by a hash of the id. Null and empty texts are kept once if their source has any words.
    Duplicate rows are treated identically.
    """
    return resample_sources(docs, assign_cyclic_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, balancing shards by bytes and co-locating duplicates.

    Null texts and empty texts form two separate groups. Duplicate rows get adjacent slots.
    """
    return pack_shards(docs, shards=NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
