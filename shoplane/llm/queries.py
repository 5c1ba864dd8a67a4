"""Corpus jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm.chat import format_chats
from shoplane.llm.decontaminate import find_leaks
from shoplane.llm.html_text import extract_text
from shoplane.llm.language import identify_languages
from shoplane.llm.mixing import mix_sources
from shoplane.llm.near_duplicates import group_near_duplicates
from shoplane.llm.neighbours import nearest_neighbours
from shoplane.llm.repeated_bytes import remove_repeated_bytes
from shoplane.llm.repeated_passages import remove_repeated_passages
from shoplane.llm.sharding import shard_documents
from shoplane.llm.similarity_join import join_similar
from shoplane.llm.storage import corpus_table
from shoplane.llm.token_alignment import align_tokens, rate_links


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents, with their place and matched share."""
    return find_leaks(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document when sources weigh 5, 2, 1 in turn."""
    return mix_sources(corpus_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    return shard_documents(corpus_table(spark, root, "documents"), shards=8)


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of the logged conversations, outgrown snapshots left out."""
    return format_chats(corpus_table(spark, root, "conversations"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language that every document's text is written in."""
    return identify_languages(corpus_table(spark, root, "documents"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(corpus_table(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their shingles."""
    return group_near_duplicates(corpus_table(spark, root, "documents"), percent=85)


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word counts and the digest of what stays without repeated passages."""
    cleaned = remove_repeated_passages(corpus_table(spark, root, "documents"), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def bytes_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's byte counts and the digest of what earlier documents do not have."""
    cleaned = remove_repeated_bytes(corpus_table(spark, root, "documents"), window=50)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_groups(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level tokenizer's tokens of every document match a sentence-piece one's.

    ``tokenizers`` is the folder of both vocabularies, by default the one that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    a, b = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    aligned = align_tokens(corpus_table(spark, root, "documents"), a, b)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    columns = ["doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), F.size("links").cast("long").alias("n_links")]
    rated = rate_links(aligned.select(*columns, digest.alias("groups_sha256"), "links", "n_overlaps"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share at least 80 per cent of their shingles."""
    return join_similar(corpus_table(spark, root, "documents"), percent=80)
