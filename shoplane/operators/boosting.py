"""Second-order boosted trees for yes/no labels, grown from merged histograms.

Feature values are cut into bins once.  A level of a tree then costs one short
job: every task sums gradients and curvatures per node and bin, the sums are
merged, and only the best split of each node comes back.  Where the rows fill
no more than one partition there is nothing to merge, and one job grows several trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Penalty on leaf values, and the least curvature that each side of a split holds.
PENALTY = 1.0
LEAST_CURVATURE = 1.0
# Rounds after which the rows' margins are worked out anew and kept; one job grows as many trees where nothing is merged.
KEPT_ROUNDS = 16

# (number, bins by feature, labels, weights, margins)
Block = tuple[tuple[int, int], np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def places(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Where each column of ``x`` (features by rows) stands, from the left, below ``levels`` levels of splits.

    Splits are numbered level by level; a value up to the cut goes left, and where nothing is split (-1) all rows do.
    """
    at = np.zeros(x.shape[1], np.uint16)
    for level in range(levels):
        first, right = (1 << level) - 1, np.zeros(len(at), bool)
        for node in range(1 << level):
            if feature[first + node] >= 0:
                right |= (at == node) & ~(x[feature[first + node]] <= cut[first + node])
        at = 2 * at + right
    return at


def margins(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The summed leaf values of all trees for each column of ``x``."""
    total = np.zeros(x.shape[1])
    for f, c, v in zip(feature, cut, value):
        total += v[places(x, f, c, len(v).bit_length() - 1)]
    return total


@dataclass
class BoostedTrees:
    """Fitted trees; their summed leaf values are the log-odds of label 1.

    feature, threshold, gain: (trees, splits); value, cover: (trees, leaves), cover being the curvature in a leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    n_features: int

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's mean gain per split, as a share of all features'."""
        used = self.feature >= 0
        gain, splits = (np.bincount(self.feature[used], w, self.n_features) for w in (self.gain[used], None))
        mean = gain / np.maximum(splits, 1)
        return Vectors.dense(mean / max(mean.sum(), 1e-300))

    def probability(self, features: Column) -> Column:
        """The probability of label 1 for a column of feature arrays."""
        feature, threshold, value = self.feature, self.threshold, self.value

        @F.arrow_udf("double")
        def score(rows: pa.Array) -> pa.Array:
            x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            return pa.array(1 / (1 + np.exp(-margins(np.ascontiguousarray(x.T), feature, threshold, value))))

        return score(features.cast("array<double>"))

    def nodes(self) -> dict[int, dict[int, dict]]:
        """Every tree's nodes by number, without those below an unsplit node."""
        depth = self.value.shape[1].bit_length() - 1
        splits = self.feature.shape[1]
        trees = {}
        for t in range(len(self.feature)):
            found, todo = {}, [(0, 0, 1 << depth)]
            while todo:
                node, start, end = todo.pop()
                split = node < splits and self.feature[t, node] >= 0
                found[node] = {
                    "prediction": float(self.value[t, start]), "cover": float(self.cover[t, start:end].sum()),
                    "left": 2 * node + 1 if split else -1, "right": 2 * node + 2 if split else -1,
                    "feature": int(self.feature[t, node]) if split else -1,
                    "threshold": float(self.threshold[t, node]) if split else 0.0,
                }
                if split:
                    middle = (start + end) // 2
                    todo += [(2 * node + 1, start, middle), (2 * node + 2, middle, end)]
            trees[t] = found
        return trees

    def save(self, path: str) -> None:
        """Write one row per tree."""
        rows = [(t, self.n_features, *(a[t].tolist() for a in (self.feature, self.threshold, self.gain, self.value, self.cover)))
                for t in range(len(self.feature))]
        schema = ("tree int, n_features int, feature array<int>, threshold array<double>, gain array<double>, "
                  "value array<double>, cover array<double>")
        SparkSession.getActiveSession().createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        return cls(*(np.array([r[c] for r in rows]) for c in ("feature", "threshold", "gain", "value", "cover")), rows[0]["n_features"])


def bin_edges(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """Each feature's upper bin edges but the last: its smallest value and its quantiles."""
    n = len(rows.select("features").first()["features"])
    shares = F.array(*[F.lit(i / (bins - 1)) for i in range(1, bins - 1)])
    found = rows.agg(*[
        F.struct(F.min(x).alias("low"), F.max(x).alias("high"), F.percentile_approx(x, shares).alias("cuts")).alias(f"f{i}")
        for i, x in enumerate(F.col("features")[i] for i in range(n))
    ]).first()
    return [np.array(sorted({f["low"], *f["cuts"]} - {f["high"]})) for f in found]


def _blocks(rows: DataFrame, edges: list[np.ndarray]) -> RDD:
    """The rows as blocks of binned values, with margins of 0."""

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            bins = np.array([np.searchsorted(e, v) for e, v in zip(edges, x.T)], np.uint8)
            parts = (bins, *(batch[c].to_numpy(zero_copy_only=False) for c in ("label", "w")))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["bins", "label", "w"])

    def read(part: int, found: Iterator) -> Iterator[Block]:
        for k, r in enumerate(found):
            label = np.frombuffer(r["label"])
            yield (part, k), np.frombuffer(r["bins"], np.uint8).reshape(-1, len(label)), label, np.frombuffer(r["w"]), np.zeros(len(label))

    plain = rows.select("features", *[F.col(c).cast("double").alias(c) for c in ("label", "w")])
    return plain.mapInArrow(binned, "bins binary, label binary, w binary").rdd.mapPartitionsWithIndex(read)


def _sums(rows: list[tuple], feature: np.ndarray, cut: np.ndarray, level: int, widths: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Gradients and curvatures of (bins, gradients, curvatures) by node of the level and bin: (nodes, 2, bins of all features)."""
    nodes, end = 1 << level, np.cumsum(widths)
    total = np.zeros((nodes, 2, end[-1]))
    for bins, *values in rows:
        at = places(bins, feature, cut, level).astype(np.intp)
        for f in np.flatnonzero(used):
            spot = at * widths[f] + bins[f]
            for k, x in enumerate(values):
                total[:, k, end[f] - widths[f]:end[f]] += np.bincount(spot, x, nodes * widths[f]).reshape(nodes, -1)
    return total


def _best_split(widths: np.ndarray, used: np.ndarray) -> Callable[[np.ndarray], tuple]:
    """Of one node's (gradient, curvature) sums per bin: feature, bin, gain, and the sums left of the split and in all."""
    owner = np.repeat(np.arange(len(widths)), widths)
    start = np.cumsum(widths) - widths
    open_bins = used[owner]
    open_bins[start + widths - 1] = False
    some = int(np.flatnonzero(used)[0])

    def best(sums: np.ndarray) -> tuple:
        g, h = sums[:, start[some]:start[some] + widths[some]].sum(axis=1)
        before = np.concatenate([np.zeros((2, 1)), np.cumsum(sums, axis=1)], axis=1)
        left_g, left_h = before[:, 1:] - before[:, start[owner]]
        gain = left_g**2 / (left_h + PENALTY) + (g - left_g) ** 2 / (np.maximum(h - left_h, 0) + PENALTY) - g**2 / (h + PENALTY)
        gain[~open_bins | (left_h < LEAST_CURVATURE) | (h - left_h < LEAST_CURVATURE)] = 0
        at = int(gain.argmax())
        if gain[at] <= 1e-9:
            return -1, 0, 0.0, float(g), float(h), float(g), float(h)
        return int(owner[at]), int(at - start[owner[at]]), float(gain[at]), float(left_g[at]), float(left_h[at]), float(g), float(h)

    return best


@dataclass
class _Trees:
    """Trees as they grow: splits by bin, and the values and curvatures of the leaves."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def unsplit(cls, trees: int, depth: int) -> _Trees:
        splits, leaves = (trees, (1 << depth) - 1), (trees, 1 << depth)
        return cls(np.full(splits, -1), np.zeros(splits, np.uint8), np.zeros(splits), np.zeros(leaves), np.zeros(leaves))

    def split(self, t: int, node: int, found: tuple, step: float) -> None:
        """Enter a split as ``_best_split`` gives it; on the last level its two leaves too."""
        self.feature[t, node], self.cut[t, node], self.gain[t, node], left_g, left_h, g, h = found
        if (leaf := 2 * node + 1 - self.feature.shape[1]) >= 0:
            self.cover[t, leaf:leaf + 2] = left_h, h - left_h
            self.value[t, leaf:leaf + 2] = -step * np.array([left_g, g - left_g]) / (self.cover[t, leaf:leaf + 2] + PENALTY)

    def grown(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features, cuts and leaf values of some of the trees."""
        return self.feature[first:last], self.cut[first:last], self.value[first:last]


def _advanced(grown: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Callable[[Block], Block]:
    """Adds these trees' values to a block's margins."""
    return lambda block: (*block[:4], block[4] + margins(block[1], *grown))


def _gradients(block: Block, rate: float, seed: list[int]) -> tuple:
    """A block's (bins, gradients, curvatures), of a drawn share of its rows."""
    number, bins, label, weight, margin = block
    p = 1 / (1 + np.exp(-margin))
    w = weight * (np.random.default_rng([*seed, *number]).random(len(label)) < rate)
    return bins, w * (p - label), w * p * (1 - p)


def _level_sums(ready: Callable[[Block], tuple], feature: np.ndarray, cut: np.ndarray, level: int, widths: np.ndarray,
                used: np.ndarray) -> Callable[[Iterator[Block]], Iterator[tuple]]:
    """A task's (node, sums) of one level of a tree."""

    def run(blocks: Iterator[Block]) -> Iterator[tuple]:
        return enumerate(_sums([ready(b) for b in blocks], feature, cut, level, widths, used), (1 << level) - 1)

    return run


def _whole_trees(draws: list[np.ndarray], first: int, depth: int, step: float, rate: float, seed: int,
                 widths: np.ndarray) -> Callable[[Iterator[Block]], Iterator[tuple]]:
    """The (tree, node, split) of one tree for each draw of features, where no other task has rows."""

    def run(blocks: Iterator[Block]) -> Iterator[tuple]:
        kept, trees = list(blocks), _Trees.unsplit(len(draws), depth)
        added = [np.zeros(len(b[4])) for b in kept]
        for t, used in enumerate(draws):
            best = _best_split(widths, used)
            rows = [_gradients((*b[:4], b[4] + more), rate, [seed, first + t]) for b, more in zip(kept, added)]
            for level in range(depth):
                for node, sums in enumerate(_sums(rows, trees.feature[t], trees.cut[t], level, widths, used), (1 << level) - 1):
                    found = best(sums)
                    trees.split(t, node, found, step)
                    yield first + t, node, found
            for b, more in zip(kept, added):
                more += margins(b[1], *trees.grown(t, t + 1))

    return run


@dataclass
class GBTClassifier:
    """Boosted trees over rows of ``features`` (array), ``label`` (0 or 1) and the weight ``w``."""

    maxIter: int
    maxDepth: int
    stepSize: float = 0.1
    maxBins: int = 128
    subsamplingRate: float = 1.0
    featureSubsetStrategy: str = "all"
    seed: int = 42

    def fit(self, rows: DataFrame) -> BoostedTrees:
        edges = bin_edges(rows, self.maxBins)
        widths = np.array([len(e) + 1 for e in edges])
        share = 1.0 if self.featureSubsetStrategy == "all" else float(self.featureSubsetStrategy)
        trees = _Trees.unsplit(self.maxIter, self.maxDepth)
        chance, draws = np.random.default_rng(self.seed), np.zeros((self.maxIter, len(widths)), bool)
        for used in draws:
            used[chance.permutation(len(widths))[:max(1, round(share * len(widths)))]] = True
        blocks = _blocks(rows, edges).persist()
        parts, kept = blocks.getNumPartitions(), blocks
        for since in range(0, self.maxIter, KEPT_ROUNDS):
            if since:
                before, kept = kept, blocks.map(_advanced(trees.grown(0, since))).persist()
                if before is not blocks:
                    before.unpersist()
            batch = draws[since:since + KEPT_ROUNDS]
            if parts == 1:
                grow = _whole_trees(list(batch), since, self.maxDepth, self.stepSize, self.subsamplingRate, self.seed, widths)
                for t, node, split in kept.mapPartitions(grow).collect():
                    trees.split(t, node, split, self.stepSize)
                continue
            for t, used in enumerate(batch, since):
                ready = self._ready(trees.grown(since, t), t)
                for level in range(self.maxDepth):
                    found = kept.mapPartitions(_level_sums(ready, trees.feature[t], trees.cut[t], level, widths, used))
                    best = found.reduceByKey(np.add, min(parts, 1 << level)).mapValues(_best_split(widths, used))
                    for node, split in best.collect():
                        trees.split(t, node, split, self.stepSize)
        kept.unpersist()
        blocks.unpersist()
        ends = [np.append(e, np.inf) for e in edges]
        threshold = np.array([ends[f][c] if f >= 0 else 0.0 for f, c in zip(trees.feature.ravel(), trees.cut.ravel())])
        return BoostedTrees(trees.feature, threshold.reshape(trees.feature.shape), trees.gain, trees.value, trees.cover, len(edges))

    def _ready(self, grown: tuple[np.ndarray, np.ndarray, np.ndarray], t: int) -> Callable[[Block], tuple]:
        """A block's gradients for tree ``t``, after the trees grown since its margins were kept."""
        advanced, rate, seed = _advanced(grown), self.subsamplingRate, [self.seed, t]
        return lambda block: _gradients(advanced(block), rate, seed)
