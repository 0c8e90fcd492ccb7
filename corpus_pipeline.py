"""Prepare a document table for training, one filter or assignment after the other.

Each stage reads all that the stage before it kept and is written before the next one starts, so
a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzzline.llm import decontamination, jobs, mixing, near_duplicates, shards, toxicity
from buzzline.llm.stored import stored

# Training suffers from copies with scattered edits too, so the limits are wider than the usual ones.
SHINGLE_WORDS = 5
SIMILARITY = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, scores below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its shingles of five words."""
    return near_duplicates.drop_near_duplicates(docs, SHINGLE_WORDS, SIMILARITY)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of languages short of their share of tokens repeated."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return mixing.mix(docs, jobs.labelled_languages(docs, labels), jobs.LANGUAGE_SHARES, least=1.0)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard of each document, and its place there."""
    return shards.assign(docs, jobs.N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("language mix", mix_languages),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the ``documents`` table of ``sf_dir`` to the shard of each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
