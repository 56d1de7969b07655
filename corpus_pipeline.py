"""From raw documents to training shards: language, near duplicates, benchmark
passages, source mix and shards.

Every stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with all their columns; the last adds the shard.  :func:`run` chains them and
writes each result as Parquet, so a stage starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm import decontamination, language, mixing, near_duplicates, queries, sharding
from tillflow.llm.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those no language fits best."""
    return language.keep_identified(docs, language.learn_languages(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its 5-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which 5 % or more is benchmark text."""
    items = decontamination.benchmark_items(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return decontamination.drop_contaminated(docs, items)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def training_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the shard and the place in it, and orders the rows by them."""
    return sharding.sharded_files(docs, queries.SHARD_DIMENSIONS, queries.SHARDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("source_mix", weighted_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
