"""From raw documents to a shuffled training mix.

Each stage takes what the one before it kept, written as Parquet and read
again, so a lost job resumes from files and no plan grows too long.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from blobtide.llm.decontaminate import clean_documents
from blobtide.llm.mixing import mixed_documents
from blobtide.llm.near_dups import without_near_duplicates
from blobtide.llm.quality import good_documents
from blobtide.llm.shards import shard_documents
from blobtide.session import ensure_checkpoint_dir


#: Settings at Spark's defaults, and what suits whole texts: batches for Python tasks of a few MB instead of up to 64.
BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "1000"),
    "spark.sql.execution.arrow.maxBytesPerBatch": ("67108864b", "8388608b"),
}


def bound_batches(spark: SparkSession) -> None:
    """Keep the memory of Python tasks low, unless the session has settings of its own."""
    for key, (default, value) in BATCHES.items():
        if spark.conf.get(key, default) == default:
            spark.conf.set(key, value)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that fail the quality rules; null and empty texts fail."""
    bound_batches(spark)
    return good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    bound_batches(spark)
    return without_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    bound_batches(spark)
    return clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources take their target shares; some come several times, some not at all."""
    bound_batches(spark)
    return mixed_documents(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard and slot."""
    bound_batches(spark)
    return shard_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_clean),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written under ``spark.checkpoint.dir``."""
    ensure_checkpoint_dir(spark)
    base = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
