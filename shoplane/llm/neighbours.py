"""Exact nearest neighbours with an inverted multi-index.

Vectors are cut in two halves and each half is assigned to its nearest
centroid; the pair of centroids names the cell a vector is listed under.  A
query first visits cells by the summed distance of its halves to their
centroids, taken from a heap, until it has seen enough vectors.  The farthest
of the best ones bounds its search: it then visits every other cell that can
hold a vector as near as that, so no neighbour is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import heappop, heappush
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplane.llm.storage import saved

# Vectors the centroids are fitted on, at most.
SAMPLE = 20_000
# Vector components that one task compares with as many of its visitors, at most.
BLOCK = 1 << 22
# Blocks that the vectors are dealt into, at least.
BLOCKS = 32
# Visitors compared at once.
TOGETHER = 64
# Allowance for rounding, as a share of the numbers compared.
TINY = 1e-9


def usable(vector: Column) -> Column:
    """True for a vector with only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distances of points to their centres, without the rounding of ``_squares``."""
    return np.sqrt(((points - centres) ** 2).sum(axis=-1))


def fit_centroids(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centroids of at most ``k`` clusters by Lloyd's algorithm from spread-out starts."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def visited_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Non-empty cells in order of ``left[i] + right[j]`` until they list ``wanted`` vectors.

    The heap starts at the nearest pair; a pair lets in its right neighbour,
    and the first of a row also the next row, so each pair enters once.
    """
    rows, columns = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, cells, seen = [(left[rows[0]] + right[columns[0]], 0, 0)], [], 0
    while heap and seen < wanted:
        _, i, j = heappop(heap)
        cell = int(rows[i]) * len(right) + int(columns[j])
        if sizes[cell]:
            cells.append(cell)
            seen += int(sizes[cell])
        if j + 1 < len(columns):
            heappush(heap, (left[rows[i]] + right[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heappush(heap, (left[rows[i + 1]] + right[columns[0]], i + 1, 0))
    return cells


def _compare(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` entries nearest to each visitor and not beyond its ``bound``."""

    def run(entries: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(entries) and len(visitors):
            ids, points = entries["vec_id"].to_numpy(), np.stack(entries["vector"].to_list())
            norms = (points**2).sum(axis=1)
            for first in range(0, len(visitors), TOGETHER):
                some = visitors.iloc[first : first + TOGETHER]
                vectors = np.stack(some["vector"].to_list())
                products = vectors @ points.T
                for query, vector, bound, product in zip(some["query_id"], vectors, some["bound"], products):
                    # Rounded squares only rule out what is clearly too far.
                    own = (vector**2).sum()
                    squares, limit = norms - 2 * product + own, np.square(bound)
                    if len(ids) > k + 1:
                        limit = np.minimum(limit, np.partition(squares, k)[k])
                    near = np.flatnonzero(~(squares > limit + TINY * (norms.max() + own)) & (ids != query))
                    score = _distances(points[near], vector)
                    best = np.lexsort((ids[near], score))[:k]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found[1:] or found)

    return run


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, candidates: int = 40_000
) -> DataFrame:
    """The ``k`` nearest vectors of every query row by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id, rank,
    vec_id, score``, ranks from 1, ties to the smaller ``vec_id``; the score is
    the distance.  The result is exact at every table size, and a row is never
    its own neighbour.  ``candidates`` is the number of vectors that bound a
    query's search; it changes the work, not the result.  Vectors without
    clusters leave little to rule out, so nearly all are compared with every
    query then.  Null and zero vectors, and vectors with null or non-finite
    components or another length than the commonest, take no part.  An empty
    table gives no rows.
    """
    good = vectors.where(usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    lengths = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    length, total = lengths["length"], lengths["count"]
    good = good.where(F.size("vector") == length)
    chosen = good.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    sample, half = np.stack(chosen.to_list()), (length + 1) // 2
    words = min(1024, max(4, isqrt(total) // 28))
    left, right = fit_centroids(sample[:, :half], words), fit_centroids(sample[:, half:], words)

    @F.pandas_udf("cell int, left double, right double")
    def cell_of(rows: pd.Series) -> pd.DataFrame:
        points = np.stack(rows.to_list())
        i, j = _squares(points[:, :half], left).argmin(1), _squares(points[:, half:], right).argmin(1)
        gaps = _distances(points[:, :half], left[i]), _distances(points[:, half:], right[j])
        return pd.DataFrame({"cell": i * len(right) + j, "left": gaps[0], "right": gaps[1]})

    index = saved(good.withColumn("at", cell_of("vector")).select("vec_id", "vector", "is_query", "at.*"), "vector-index")
    sizes, radii = np.zeros(len(left) * len(right), np.int64), np.zeros((2, len(left) * len(right)))
    for cell, *radius, size in index.groupBy("cell").agg(F.max("left"), F.max("right"), F.count("*")).collect():
        sizes[cell], radii[:, cell] = size, radius

    # Cells stand in a row, which is cut into blocks of equal size.
    begins = np.cumsum(sizes) - sizes
    room = max(1, min(BLOCK // length, -(-total // BLOCKS)))

    @F.pandas_udf("int")
    def block_of(cells: pd.Series, hashes: pd.Series) -> pd.Series:
        return pd.Series((begins[cells] + hashes.to_numpy() % sizes[cells]) // room)

    def holding(cells: np.ndarray | list[int]) -> np.ndarray:
        """The blocks over which some cells that are not empty are spread."""
        edges = np.zeros(total // room + 2, np.int64)
        np.add.at(edges, begins[cells] // room, 1)
        np.add.at(edges, (begins[cells] + sizes[cells] - 1) // room + 1, -1)
        return np.flatnonzero(np.cumsum(edges))

    @F.pandas_udf("array<int>")
    def nearest_blocks(rows: pd.Series) -> pd.Series:
        near = ((_squares(v[None, :half], left)[0], _squares(v[None, half:], right)[0]) for v in rows)
        return pd.Series([holding(visited_cells(*both, sizes, candidates + 1)) for both in near])

    @F.pandas_udf("array<int>")
    def other_blocks(rows: pd.Series, visited: pd.Series, bounds: pd.Series) -> pd.Series:
        found = []
        for vector, done, bound in zip(rows, visited, bounds):
            near = np.repeat(_distances(vector[:half], left), len(right)), np.tile(_distances(vector[half:], right), len(left))
            least = np.hypot(*np.maximum(np.stack(near) * (1 - TINY) - radii * (1 + TINY), 0))
            found.append(np.setdiff1d(holding(np.flatnonzero((sizes > 0) & ~(least > bound))), done))
        return pd.Series(found)

    queries = index.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").repartition("query_id")
    queries = saved(queries.withColumn("visited", nearest_blocks("vector")), "vector-queries")
    lanes = queries.count() * length // BLOCK + 1
    entries = index.select("vec_id", "vector", block_of("cell", F.xxhash64("vec_id")).alias("block"))
    entries = entries.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).groupBy("block", "lane")

    def ranked(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    def visit(visitors: DataFrame, blocks: Column) -> DataFrame:
        lane = F.pmod(F.xxhash64("query_id"), F.lit(lanes)).cast("int").alias("lane")
        visits = visitors.select("query_id", "vector", "bound", lane, F.explode(blocks).alias("block"))
        near = entries.cogroup(visits.groupBy("block", "lane"))
        return ranked(near.applyInPandas(_compare(k), "query_id long, vec_id long, score double"))

    endless = F.lit(float("inf"))
    first = saved(visit(queries.withColumn("bound", endless), F.col("visited")), "vector-candidates")
    bounds = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    bounded = queries.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", endless))
    rest = visit(bounded, other_blocks("vector", "visited", "bound"))
    return ranked(first.unionByName(rest).drop("rank"))
