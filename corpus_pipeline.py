"""Cleaning, mixing and sharding a corpus for language-model training.

Five stages run one after the other. Each gets the documents that the stage
before it kept, and its result is written as Parquet under the session's
``spark.checkpoint.dir`` and read again, so a later failure never repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daypulse.llm.decontamination import without_benchmark
from daypulse.llm.mixing import mixed_order
from daypulse.llm.neardup import without_near_duplicates
from daypulse.llm.rows import read_table
from daypulse.llm.sharding import shard_mixed_rows
from daypulse.llm.toxicity import without_toxic
from daypulse.sources.workspace import fresh_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their places in an order that mixes their sources to the target weights."""
    return mixed_order(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard and the slot they are stored in, each shard in the mixed order."""
    return shard_mixed_rows(docs, "doc_id")


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
