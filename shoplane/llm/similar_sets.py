"""Find which of many candidate documents have similar shingle sets, without comparing all pairs.

One minus the Jaccard similarity is a distance, so the triangle inequality
holds.  Members of a group are compared with one of them, the pivot.  A member
can only be linked to another if their distances from the pivot differ by no
more than a link allows; the rest of the comparisons is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.near_duplicates import shingle_sets
from shoplane.llm.slices import int_lists
from shoplane.llm.storage import saved

# Shingles compared in one piece of work, about.
PIECE = 2_000_000
# Distances are rounded; this much more never hides a link.
SLACK = 1e-9


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the first one that a chain of similar sets leads to.

    Shared values are looked up in an index of who has them, so memory is in
    proportion to the sets, and a set costs what it shares with others.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    holder = np.repeat(np.arange(len(sets)), sizes)[order]
    begins = np.searchsorted(column[order], np.arange(len(values) + 1))

    def distances(row: int) -> np.ndarray:
        own = column[starts[row] : starts[row + 1]]
        spans = begins[own + 1] - begins[own]
        at = np.arange(spans.sum()) + np.repeat(begins[own] - np.cumsum(spans) + spans, spans)
        common = np.bincount(holder[at], minlength=len(sets))
        either = sizes[row] + sizes - common
        return np.where(100 * common >= percent * either, -1, 1) * (1 - common / either + SLACK)

    allowed = 1 - percent / 100
    label = np.full(len(sets), -1)
    for first in range(len(sets)):
        if label[first] >= 0:
            continue
        pivot = distances(first)
        label[(pivot < 0) & (label < 0)] = first
        waiting = np.flatnonzero(label == first).tolist()
        while waiting:
            row = waiting.pop()
            outside = np.flatnonzero(label < 0)
            outside = outside[np.abs(pivot[outside]) <= np.abs(pivot[row]) + allowed + 2 * SLACK]
            if row != first and len(outside):
                found = outside[distances(row)[outside] < 0]
                label[found] = first
                waiting += found.tolist()
    return label


def _pivot_distances(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, far = [], []
            for own, other in zip(shingle_sets(batch["text"]), shingle_sets(batch["pivot_text"])):
                common = len(np.intersect1d(own, other, assume_unique=True))
                either = len(own) + len(other) - common
                linked.append(100 * common >= percent * either)
                far.append(1 - common / either)
            columns = [batch["doc_id"], batch["candidate"], pa.array(linked, pa.bool_()), pa.array(far, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "candidate", "linked", "far"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["doc_id"], int_lists(list(shingle_sets(batch["text"])))], ["doc_id", "shingles"])


def _chains(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, group in rows.groupby("candidate", sort=False):
            ids = group["doc_id"].to_numpy()
            first = linked_rows([np.asarray(s) for s in group["shingles"]], percent)
            links.append(pd.DataFrame({"a": ids, "b": ids[first]})[first != np.arange(len(ids))])
        return pd.concat(links)

    return run


def similar_links(texts: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join exactly the similar documents of each candidate group.

    ``texts`` has ``doc_id, text``, ``candidates`` ``doc_id, n_shingles, candidate``
    with one row for each document, ``candidate`` being a member of the group.  That
    member is the pivot.  Documents that no other but those linked to the pivot
    can be linked to are done; the others are compared in pieces of bounded size.
    """
    pivots = candidates.select(F.col("candidate").alias("doc_id")).distinct()
    pivots = texts.join(pivots.hint("merge"), "doc_id").select(F.col("doc_id").alias("candidate"), F.col("text").alias("pivot_text"))
    compared = saved(
        texts.join(candidates.where("doc_id != candidate").hint("merge"), "doc_id")
        .join(pivots.hint("merge"), "candidate")
        .select("doc_id", "candidate", "text", "pivot_text")
        .mapInArrow(_pivot_distances(percent), "doc_id long, candidate long, linked boolean, far double"),
        "pivot-distances",
    )
    outside = compared.where("NOT linked").groupBy("candidate").agg(F.min("far").alias("nearest"))
    open_rows = compared.join(outside.hint("merge"), "candidate").where(F.col("far") + (1 - percent / 100 + SLACK) >= F.col("nearest"))
    left = saved(open_rows.select("doc_id").join(candidates.hint("merge"), "doc_id"), "open-candidates")
    sizes = left.groupBy("candidate").agg(F.sum("n_shingles").alias("shingles"))
    total = sizes.agg(F.sum("shingles")).first()[0] or 0
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least(other, F.col("part")).alias("low"), F.greatest(other, F.col("part")).alias("high")),
    )
    pooled = F.pmod(F.xxhash64("candidate"), F.lit(total // PIECE + 1))
    dealt = (
        left.join(sizes.select("candidate", F.ceil(F.col("shingles") / PIECE).cast("int").alias("parts")), "candidate")
        .withColumn("part", part)
        .withColumn("work", F.when(F.col("parts") > 1, F.col("candidate")).otherwise(-1 - pooled))
        .select("doc_id", "candidate", "work", F.explode(others).alias("pair"))
    )
    sets = texts.join(left.select("doc_id").hint("merge"), "doc_id").mapInArrow(_sets, "doc_id long, shingles array<long>")
    pieces = sets.join(dealt.hint("merge"), "doc_id").groupBy("work", "pair").applyInPandas(_chains(percent), "a long, b long")
    return compared.where("linked").select(F.col("doc_id").alias("a"), F.col("candidate").alias("b")).union(pieces)
