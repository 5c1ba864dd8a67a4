"""Nearest neighbours, and exact silhouettes computed block by block.

Nearest neighbours are found through a tree of cells.  An exact silhouette
needs every distance: points are dealt into blocks, and each pair of blocks is
one piece of work that adds up its distances for every cluster.  No pair is ever
a row, and what a piece holds and hands on is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.functions import hash_int
from shoplane.operators.cells import first_cells, into_cells, open_cells, search
from shoplane.sources.sinks import stored_once

# Points of a block whose silhouettes are asked for: few where that keeps more tasks busy.
LEAST_ROWS, MOST_ROWS, SHARES = 1_024, 32_768, 64
# Points of a block that they are compared with.
OTHER_ROWS = 262_144
# Points whose sums make one row.
PIECE_ROWS = 2_048
# Squared distances below this share of the squared lengths are taken from differences.
CLOSE = 1e-8


def _k_best(candidates: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("qid").orderBy("dist", "rid")
    return candidates.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).drop("_r")


def nearest(queries: DataFrame, refs: DataFrame, k: int, slack: float = 0.0) -> DataFrame:
    """``qid, rid, dist, label``: each query's ``k`` nearest references, ties by ``rid``.

    queries: (qid string, x array<double>); refs: (rid string, x array<double>, label int).
    With ``slack`` the search leaves out cells that cannot bring a neighbour's distance
    down by more than that share: no chosen neighbour is then farther than
    ``1 + slack`` times the exact k-th one.  Without references there is no row.
    """
    refs, boxes = into_cells(refs.select("rid", "x", "label"))
    if not len(boxes.cell):
        return queries.sparkSession.createDataFrame([], "qid string, rid string, dist double, label int")
    near = stored_once(_k_best(search(first_cells(queries.select("qid", "x"), boxes, k), refs, boxes, k), k), "first-neighbours")
    bounds = near.groupBy("qid").agg(F.max("dist").alias("bound"))
    more = search(open_cells(queries.select("qid", "x").join(bounds, "qid"), boxes, k, slack), refs, boxes, k)
    return _k_best(near.unionByName(more), k)


def knn_probability(queries: DataFrame, refs: DataFrame, k: int = 15, slack: float = 0.0) -> DataFrame:
    """k-NN: the share of positives among each query's k nearest references (equal votes); see ``nearest``."""
    return nearest(queries, refs, k, slack).groupBy("qid").agg((F.sum("label") / F.lit(float(k))).alias("probability"))


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return values.astype(kind).reshape(len(column), -1)


def _tiles(n: int, rows: int) -> Iterator[slice]:
    return (slice(i, min(i + rows, n)) for i in range(0, n, rows))


def distance_sums(a: np.ndarray, b: np.ndarray, member: Callable[[slice], np.ndarray], groups: int) -> np.ndarray:
    """Each row of ``a``'s summed distance to the rows of ``b`` in every group.

    ``member`` gives the 0/1 membership of a range of ``b``.  Distances come from products of
    the rows; where two rows are so close that this would lose digits, from their differences.
    """
    length_a, length_b = (a**2).sum(axis=1), (b**2).sum(axis=1)
    left = np.column_stack([-2 * a, length_a, np.ones(len(a))])
    right = np.column_stack([b, np.ones(len(b)), length_b])
    close = CLOSE * (length_a.max() + length_b.max())
    sums = np.zeros((len(a), groups))
    for other in _tiles(len(b), 2_048):
        turned, held = np.ascontiguousarray(right[other].T), member(other)
        for own in _tiles(len(a), 64):
            far = left[own] @ turned
            i, j = np.nonzero(far <= close)
            far[i, j] = ((a[own][i] - b[other][j]) ** 2).sum(axis=1)
            sums[own] += np.sqrt(far, out=far) @ held
    return sums


def _block_sums(starts: np.ndarray, groups: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The sums of one block's points over another block, in pieces of points in a fixed order."""

    def run(own: pa.Table, others: pa.Table) -> pa.Table:
        if not len(own) or not len(others):
            return pa.table({"block": pa.array([], pa.int32()), "piece": pa.array([], pa.int32()),
                             "labels": pa.array([], pa.binary()), "sums": pa.array([], pa.binary())})
        x, labels = _matrix(own["x"], float), _matrix(own["labels"], np.int32)
        # Every piece of work puts the block's points in this order; equal points have equal sums.
        order = np.lexsort((*labels.T, *x.T))
        x, labels = x[order], labels[order]
        held = _matrix(others["labels"], np.int64) + starts

        def member(part: slice) -> np.ndarray:
            found = np.zeros((part.stop - part.start, groups))
            np.put_along_axis(found, held[part], 1.0, axis=1)
            return found

        sums = distance_sums(x, _matrix(others["x"], float), member, groups)
        parts = list(_tiles(len(x), PIECE_ROWS))
        return pa.table({
            "block": pa.array(np.full(len(parts), own["block"][0].as_py(), np.int32)),
            "piece": pa.array(np.arange(len(parts), dtype=np.int32)),
            "labels": pa.array([labels[p].tobytes() for p in parts], pa.binary()),
            "sums": pa.array([sums[p].tobytes() for p in parts], pa.binary()),
        })

    return run


def _add_silhouettes(sizes: list[np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """Per labelling the summed silhouettes of one piece's points, and their number."""

    def run(rows: pa.Table) -> pa.Table:
        labels = np.frombuffer(rows["labels"][0].as_py(), np.int32).reshape(-1, len(sizes))
        sums = np.sum([np.frombuffer(s.as_py()) for s in rows["sums"]], axis=0).reshape(len(labels), -1)
        at, total, every = 0, [], np.arange(len(labels))
        for j, size in enumerate(sizes):
            mean, own = sums[:, at:at + len(size)] / np.maximum(size, 1), labels[:, j]
            at += len(size)
            a = mean[every, own] * size[own] / np.maximum(size[own] - 1, 1)
            mean[:, size == 0] = np.inf
            mean[every, own] = np.inf
            b = mean.min(axis=1)
            counts = (size[own] > 1) & np.isfinite(b) & (np.maximum(a, b) > 0)
            total.append(float(((b[counts] - a[counts]) / np.maximum(a, b)[counts]).sum()))
        return pa.table({"lab": pa.array(np.arange(len(sizes), dtype=np.int32)), "total": pa.array(total),
                         "n": pa.array(np.full(len(sizes), len(labels)))})

    return run


def mean_silhouettes(points: DataFrame, anchors: DataFrame | None = None, block_rows: int | None = None) -> DataFrame:
    """Exact mean silhouette of every labelling: (lab, silhouette, anchors); null with fewer than two clusters.

    points: (pid, labels array<int>, x array<double>): one label from 0 on per
    labelling, so several clusterings of the same points share every
    distance computed.  ``anchors`` (same columns) are the points whose
    silhouettes are averaged, all by default.
    """
    anchors = points if anchors is None else anchors
    counted = points.select(F.posexplode("labels").alias("lab", "cluster")).groupBy("lab", "cluster").count().collect()
    sizes = [np.zeros(1 + max(r["cluster"] for r in counted if r["lab"] == lab)) for lab in range(len({r["lab"] for r in counted}))]
    for r in counted:
        sizes[r["lab"]][r["cluster"]] = r["count"]
    starts = np.cumsum([0, *map(len, sizes)])
    n = anchors.count()
    blocks = -(-n // (block_rows or min(max(n // SHARES, LEAST_ROWS), MOST_ROWS))) or 1
    others = -(-int(sizes[0].sum() if sizes else 0) // (block_rows or OTHER_ROWS)) or 1

    def dealt(rows: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        # New names for the columns: both sides may come from the same rows.
        return rows.select(
            F.col("labels").alias("labels"), F.col("x").alias("x"), F.pmod(F.xxhash64("pid", "x"), F.lit(count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
        ).repartition(blocks * others, "block", "other")

    work = dealt(anchors, "block", blocks, "other", others).groupBy("block", "other").cogroup(
        dealt(points, "other", others, "block", blocks).groupBy("block", "other"))
    sums = work.applyInArrow(_block_sums(starts[:-1], int(starts[-1])), "block int, piece int, labels binary, sums binary")
    added = sums.groupBy("block", "piece").applyInArrow(_add_silhouettes(sizes), "lab int, total double, n long")
    parted = F.array(*[F.lit(int((size > 0).sum()) > 1) for size in sizes] or [F.lit(False)])
    return added.groupBy("lab").agg(F.sum("total").alias("total"), F.sum("n").alias("anchors")).select(
        "lab", F.when(parted[F.col("lab")], F.col("total") / F.col("anchors")).alias("silhouette"), "anchors"
    )


def _one_labelling(points: DataFrame) -> DataFrame:
    return points.select("pid", F.array(F.col("cluster").cast("int")).alias("labels"), "x")


def silhouette(points: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Exact mean silhouette on plain Euclidean distance of (pid, cluster, x) points."""
    return mean_silhouettes(_one_labelling(points), block_rows=block_rows).select("silhouette")


def silhouettes(points: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Exact mean silhouette of every labelling of (pid, labels array<int>, x) points: (lab, silhouette)."""
    return mean_silhouettes(points, block_rows=block_rows).select("lab", "silhouette")


def silhouette_sampled(points: DataFrame, rate: float, seed: int = 42, block_rows: int | None = None) -> DataFrame:
    """Mean silhouette over hash-sampled anchor points (distances to all points)."""
    anchor = (hash_int(F.concat(F.lit(f"{seed}:"), F.col("pid"))).cast("double") / F.lit(4294967296.0)) < F.lit(rate)
    labelled = _one_labelling(points)
    return mean_silhouettes(labelled, labelled.where(anchor), block_rows).select("silhouette", "anchors")
