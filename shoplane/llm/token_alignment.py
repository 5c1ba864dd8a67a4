"""Align the tokens that two tokenizers make of the same text.

Scores and labels that one tokenizer's model gives to tokens can only be used
with another one if it is known which tokens cover the same bytes.  Tokens are
laid out by their byte offsets.  A join to the last token that starts at or
before each token's start finds the token that covers it on the other side; the
pairs of both directions are all overlaps.  Where both tokens of a pair end
together, a group of tokens ends that stand for the same bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplane.llm.slices import int_lists
from shoplane.llm.storage import saved
from shoplane.llm.words import text_blocks, text_bytes

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pair of token ids is one number: the first id times this, plus the second.
PAIR = 1 << 32
COLUMNS = "doc_id long, n_a long, n_b long, n_overlaps long, groups string, links array<long>"

# Encodes texts, and the bytes of every token id.
Tokenizer = tuple[Callable[[list[str]], list[list[int]]], list[bytes]]


def byte_tokenizer(ranks: bytes) -> Tokenizer:
    """A byte-level tokenizer from its rank file; a space is put before the text."""
    found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=found, special_tokens={})
    table = [b""] * (max(found.values()) + 1)
    for token, rank in found.items():
        table[rank] = token
    return lambda texts: [encoding.encode_ordinary(f" {text}") for text in texts], table


def piece_tokenizer(model: bytes) -> Tokenizer:
    """A sentence-piece tokenizer from its model file; it puts a space before the text itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    table = [
        bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
    ]
    return lambda texts: pieces.encode(texts, num_threads=1), table


KINDS = {".tiktoken": byte_tokenizer, ".model": piece_tokenizer}


def _laid_out(ids: list[list[int]], sizes: np.ndarray) -> pd.DataFrame:
    """Every token of some texts in a row, with the bytes where it starts and ends."""
    token = np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))
    end = np.cumsum(sizes[token])
    return pd.DataFrame({"token": token, "start": end - sizes[token], "end": end, "row": np.arange(len(token))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of tokens that share a byte.

    Documents lie behind each other, so a byte offset is also the key of its document.
    """
    in_b = pd.merge_asof(a[["start"]], b[["start", "row"]], on="start")["row"].to_numpy()
    in_a = pd.merge_asof(b[["start"]], a[["start", "row"]], on="start")["row"].to_numpy()
    # Tokens that start together are found from both sides and count once.
    later = np.flatnonzero(a["start"].to_numpy()[in_a] != b["start"].to_numpy())
    return np.concatenate([np.arange(len(a)), in_a[later]]), np.concatenate([in_b, later])


def _groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The ids of all groups in a row as text, each with the mark that follows it."""
    before_a = np.searchsorted(last_a, np.arange(len(a)))
    before_b = np.searchsorted(last_b, np.arange(len(b)))
    at_a = np.arange(len(a)) + np.append(0, last_b + 1)[before_a]
    at_b = np.arange(len(b)) + (last_a + 1)[before_b]
    said = np.empty(len(a) + len(b), object)
    said[at_a], said[at_b] = names[0][a], names[0][b]
    said[at_a[last_a]], said[at_b[last_b]] = names[1][a[last_a]], names[2][b[last_b]]
    return said


def _align(a: tuple[str, bytes], b: tuple[str, bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_a, table_a), (encode_b, table_b) = KINDS[a[0]](a[1]), KINDS[b[0]](b[1])
        sizes_a, sizes_b = (np.array([len(t) for t in table]) for table in (table_a, table_b))
        n_ids = max(len(table_a), len(table_b))
        names = np.array([[f"{i}{mark}" for i in range(n_ids)] for mark in ",|;"], object)
        for batch in batches:
            _, offsets = text_bytes(batch["text"])
            for first, last in text_blocks(offsets):
                texts = [t or "" for t in batch["text"][first:last].to_pylist()]
                ids_a, ids_b = encode_a(texts), encode_b(texts)
                for i, text in enumerate(texts):
                    whole = f" {text}".encode()
                    if not text or any(b"".join([t[k] for k in ids[i]]) != whole for t, ids in ((table_a, ids_a), (table_b, ids_b))):
                        ids_a[i] = ids_b[i] = []
                left, right = _laid_out(ids_a, sizes_a), _laid_out(ids_b, sizes_b)
                pair_a, pair_b = overlaps(left, right)
                together = left["end"].to_numpy()[pair_a] == right["end"].to_numpy()[pair_b]
                last_a, last_b = np.sort(pair_a[together]), np.sort(pair_b[together])
                token_a, token_b = left["token"].to_numpy(), right["token"].to_numpy()
                said = _groups(token_a, token_b, last_a, last_b, names)
                links = token_a[last_a] * PAIR + token_b[last_b]
                ends_a, ends_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
                cuts = np.searchsorted(last_a, ends_a)
                groups = ["".join(said[i:j])[:-1] for i, j in pairwise(ends_a + ends_b)]
                columns = [
                    batch["doc_id"][first:last],
                    pa.array(np.diff(ends_a)),
                    pa.array(np.diff(ends_b)),
                    pa.array(np.diff(np.searchsorted(np.sort(pair_a), ends_a))),
                    pa.array(groups, pa.string()),
                    int_lists(np.split(links, cuts[1:-1])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_overlaps", "groups", "links"])

    return run


def _tokenizer_file(path: str) -> tuple[str, bytes]:
    with open(path, "rb") as file:
        return os.path.splitext(path)[1], file.read()


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """The tokens of every document by two tokenizers, in groups that cover the same bytes.

    ``a`` and ``b`` are files that the driver can read: ranks of a byte-level
    vocabulary (``.tiktoken``) or a sentence-piece model (``.model``).  Their
    contents, below 2 MB as a rule, go to the workers with the job.  Both sides
    encode the text with a space before it.  Returns, for every row,

    * ``doc_id, n_a, n_b``: the numbers of tokens,
    * ``n_overlaps``: pairs of tokens that share a byte,
    * ``groups``: the ids of each group, ``a1,a2|b1;a3|b2,b3``, in order,
    * ``links``: for each group the pair of tokens that end it, as
      ``id_a * PAIR + id_b``.

    A text that is null or empty has no tokens, nor has one that a tokenizer
    does not give back byte by byte; its numbers are 0 and its lists empty.
    Repeated rows stay; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_align(_tokenizer_file(a), _tokenizer_file(b)), COLUMNS)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``link, n, best`` of every linked pair of ids: how often it is linked, and whether
    no other id of ``a`` is linked more often with that id of ``b``.

    Tokens that end together end in the same bytes, so one is an ending of the
    other.  That bounds the rows by the summed lengths of the vocabularies' tokens,
    some hundred thousand, whatever the size of the corpus.
    """
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    most = F.max("n").over(W.partitionBy(F.col("link") % PAIR))
    return pairs.withColumn("best", F.col("n") == most)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best, count_sum`` in place of ``links``.

    They count the links of a row whose pair is the commonest one of its id of
    ``b`` in the whole corpus, ties included, and sum the counts of all its pairs.
    """
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "token-links")
    rated = (
        aligned.select("row", F.explode("links").alias("link"))
        .join(F.broadcast(count_pairs(aligned)), "link")
        .groupBy("row")
        .agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    )
    return aligned.join(rated, "row", "left").drop("row", "links").fillna(0, ["n_best", "count_sum"])
