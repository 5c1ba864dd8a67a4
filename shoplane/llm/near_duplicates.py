"""Group near-duplicate documents by min-max hashing and exact set similarity.

A document is the set of its five-word shingles.  Each hash function orders all
shingles, and both its least and its greatest value over a set go into the
signature, so one evaluation gives two chances to agree.  Documents that agree
on a band of the signature fall in one candidate group.  Within a group the
full sets are compared, and the links that hold make the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.components import connected_components
from shoplane.llm.slices import int_lists
from shoplane.llm.storage import saved
from shoplane.llm.words import find_words, hash_runs, hash_words, mix, text_blocks, text_bytes

SHINGLE = 5
# Signature values in a band.
ROWS = 7
# Chance that two documents just similar enough share no band.
MISS = 1e-5
# Shingles compared in one piece of work, about.
PIECE = 500_000


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """For every text the sorted hashes of its distinct shingles.

    A to Z count as lower case.  A text with fewer than ``size`` words has
    them all as its one shingle; without a word the set is empty.
    """
    data, offsets = text_bytes(texts)
    for first, last in text_blocks(offsets):
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        part = np.where((part >= 65) & (part <= 90), part + 32, part)
        starts, ends, begins = find_words(part, own)
        words = hash_words(part, starts, ends)
        runs = hash_runs(words, size)
        for i, j in zip(begins[:-1], begins[1:]):
            if j - i >= size:
                yield np.unique(runs[i : j - size + 1])
            else:
                yield hash_runs(words[i:j], j - i) if j > i else np.zeros(0, np.uint64)


def band_count(percent: int) -> int:
    """Bands needed to miss a pair of that similarity with a chance of ``MISS`` at most."""
    return 2 * ceil(log(MISS) / log(1 - (percent / 100) ** ROWS) / 2)


def min_max_bands(shingles: np.ndarray, bands: int) -> np.ndarray:
    """Hashes of the signature's bands; half of them are of minima, half of maxima."""
    draw = np.random.default_rng(5)
    n = bands * ROWS // 2
    factor = draw.integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = draw.integers(0, 1 << 32, n, dtype=np.uint32)
    least, most = np.full(n, 0xFFFFFFFF, np.uint32), np.zeros(n, np.uint32)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(keys), 8192):
        ordered = keys[None, k : k + 8192] * factor[:, None] + shift[:, None]
        np.minimum(least, ordered.min(axis=1), out=least)
        np.maximum(most, ordered.max(axis=1), out=most)
    signature = np.concatenate([least, most]).astype(np.uint64).reshape(bands, ROWS)
    found = np.arange(bands, dtype=np.uint64)
    for k in range(ROWS):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + signature[:, k] + np.uint64(1))
    return found


def _signatures(bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, found = [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                marks.append((np.bitwise_xor.reduce(mix(shingles)), np.sum(mix(shingles + np.uint64(1)))))
                found.append(min_max_bands(shingles, bands) if len(shingles) else shingles)
            mark = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(mark[:, 0]), pa.array(mark[:, 1]), int_lists(found)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "mark_a", "mark_b", "bands"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], int_lists(list(shingle_sets(batch["text"])))], ["doc_id", "shingles"]
        )


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the first one that a chain of similar sets leads to."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column) > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, 4_000_000 // len(sets))
    for k in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(column, [k, k + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[i:j], column[i:j] - k] = 1
        common += holds @ holds.T
    both = common.astype(np.int64)
    similar = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    label = np.arange(len(sets))
    while True:
        lower = np.minimum(label, np.where(similar, label[None, :], len(sets)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compare(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, group in rows.groupby("candidate", sort=False):
            if len(group) > 1:
                ids = group["doc_id"].to_numpy()
                first = linked_rows([np.asarray(s) for s in group["shingles"]], percent)
                moved = first != np.arange(len(ids))
                links.append(pd.DataFrame({"a": ids[moved], "b": ids[first[moved]]}))
        return pd.concat(links) if links else pd.DataFrame({"a": [], "b": []})

    return run


def _similar_links(docs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links that join exactly the similar documents of each candidate group.

    ``candidates`` has ``doc_id, n_shingles, candidate``.  A group with more than
    ``PIECE`` shingles is dealt into parts and every pair of parts is a piece of
    work of its own; small groups share pieces.
    """
    sizes = candidates.groupBy("candidate").agg(F.sum("n_shingles").alias("shingles"))
    total = sizes.agg(F.sum("shingles")).first()[0] or 0
    shares = F.ceil(F.col("shingles") / PIECE).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least(other, F.col("part")).alias("low"), F.greatest(other, F.col("part")).alias("high")),
    )
    pooled = F.pmod(F.xxhash64("candidate"), F.lit(total // PIECE + 1))
    dealt = (
        candidates.join(sizes.select("candidate", shares.alias("parts")), "candidate")
        .withColumn("part", part)
        .select(
            "doc_id",
            "candidate",
            F.when(F.col("parts") > 1, F.col("candidate")).otherwise(-1 - pooled).alias("work"),
            F.explode(others).alias("pair"),
        )
    )
    sets = docs.join(candidates.select("doc_id"), "doc_id").mapInArrow(_sets, "doc_id long, shingles array<long>")
    return (
        sets.join(dealt, "doc_id")
        .groupBy("work", "pair")
        .applyInPandas(_compare(percent), "a long, b long")
    )


def group_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked if the shingles they share are at least ``percent``
    per cent of those that either has; groups are what chains of links join.
    Returns ``doc_id, n_shingles, component_id, kept``: the size of the set, the
    least ``doc_id`` of the group, and whether the document is that one.  Null
    texts and texts without a word have no shingles and are alone.  An empty
    table gives no rows.  Equal sets are compared once, so any number of exact
    copies costs no more than one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(
        texts.mapInArrow(
            _signatures(band_count(percent)),
            "doc_id long, n_shingles long, mark_a long, mark_b long, bands array<long>",
        ),
        "signatures",
    )
    marks = ["n_shingles", "mark_a", "mark_b"]
    firsts = saved(signed.where("n_shingles > 0").groupBy(*marks).agg(F.min("doc_id").alias("first")), "distinct-sets")
    distinct = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = connected_components(banded.join(shared, "band").select(F.col("doc_id").alias("a"), "b"))
    candidates = candidates.union(candidates.select("component", "component").distinct())
    candidates = saved(
        candidates.toDF("doc_id", "candidate").join(signed.select("doc_id", "n_shingles"), "doc_id"), "candidates"
    )
    groups = connected_components(_similar_links(texts, candidates, percent))
    named = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        *marks, F.coalesce("component", "first").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return (
        signed.select("doc_id", *marks)
        .join(named, marks, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least ``doc_id``.

    Of rows that share both ``doc_id`` and text, one stays.
    """
    groups = saved(group_near_duplicates(docs, percent).where("NOT kept").select("doc_id"), "near-duplicates")
    return docs.join(groups.hint("merge"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
