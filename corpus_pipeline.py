"""Prepare a corpus for training, from raw documents to shards.

Each stage takes ``(spark, docs, root)`` and returns the documents that go on.
Stages are written as Parquet and read again, so a stage never repeats the
work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.llm.decontaminate import drop_leaks
from shoplane.llm.language import keep_identified
from shoplane.llm.mixing import take_mix
from shoplane.llm.near_duplicates import drop_near_duplicates
from shoplane.llm.sharding import add_shard
from shoplane.llm.storage import corpus_table, saved


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text has no identifiable language."""
    return keep_identified(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, corpus_table(spark, root, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out or repeat documents so that every source has its share of the words."""
    return take_mix(docs)


def even_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the column ``shard``: eight shards of near-equal bytes."""
    return add_shard(docs, shards=8)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark leaks", no_benchmarks),
    ("source mix", weighted_sources),
    ("shards", even_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The prepared corpus of a folder of tables, with the shard of every document."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
