"""Model building blocks against NumPy on small made-up inputs."""

from __future__ import annotations

import numpy as np
import pytest

from shoplane.operators import  metrics, neighbors, regression
from shoplane.plans.history import customers


def _points(spark, x, labels=None, ids=None):
    ids = ids or [f"p{i:03d}" for i in range(len(x))]
    rows = [(ids[i], [float(v) for v in x[i]], int(labels[i]) if labels is not None else 0) for i in range(len(x))]
    return spark.createDataFrame(rows, "pid string, x array<double>, cluster int")


def test_regressions_match_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, 4))
    x = np.column_stack([x, x[:, 0] + x[:, 1]])  # a collinear column makes least squares rank-deficient
    y = x @ np.array([1.0, -2.0, 0.5, 0.0, 0.3]) + rng.normal(scale=0.1, size=60)
    df = spark.createDataFrame([([float(v) for v in r], float(t)) for r, t in zip(x, y)],
                               "features array<double>, label double")
    m = regression.moments(df, 5)
    xc, yc = x - x.mean(0), y - y.mean()
    w, _ = regression.ols(m)
    assert np.allclose(w, np.linalg.pinv(xc) @ yc, atol=1e-8)
    w, _ = regression.ridge(m, 1.0)
    assert np.allclose(w, np.linalg.solve(xc.T @ xc + np.eye(5), xc.T @ yc), atol=1e-8)
    w, _ = regression.elastic_net(m, 0.1, 0.5)
    grad = -xc.T @ (yc - xc @ w) / 60 + 0.1 * 0.5 * w
    assert all(abs(g + 0.05 * np.sign(v)) < 1e-8 if v else abs(g) <= 0.05 + 1e-8 for g, v in zip(grad, w))


def test_auc_matches_pair_count(spark):
    rng = np.random.default_rng(3)
    p = np.round(rng.random(200), 2)  # rounding makes ties
    y = (rng.random(200) < p).astype(int)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)], "label int, probability double")
    pos, neg = p[y == 1], p[y == 0]
    want = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(want)


def test_exact_knn_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    train = np.round(rng.normal(size=(300, 3)), 1)  # rounding makes distance ties
    test = np.round(rng.normal(size=(40, 3)), 1)
    labels = rng.integers(0, 2, size=300)
    tid = [f"t{i:03d}" for i in range(300)]
    refs = spark.createDataFrame([(tid[i], [float(v) for v in train[i]], int(labels[i])) for i in range(300)],
                                 "rid string, x array<double>, label int")
    qs = spark.createDataFrame([(f"q{i}", [float(v) for v in test[i]]) for i in range(40)], "qid string, x array<double>")
    got = {r["qid"]: r["probability"] for r in neighbors.knn_probability(qs, refs, 15).collect()}
    for i in range(40):
        d = np.sqrt(((train - test[i]) ** 2).sum(1))
        order = sorted(range(300), key=lambda j: (d[j], tid[j]))[:15]
        assert got[f"q{i}"] == pytest.approx(labels[order].sum() / 15)


def test_adjusted_rand_index(spark):
    rows = [(1, 1), (1, 1), (2, 2), (2, 2), (3, 3)]
    df = spark.createDataFrame(rows, "a int, b int")
    assert metrics.adjusted_rand_index(df, "a", "b").first()["ari"] == pytest.approx(1.0)
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (1, 0)]
    df = spark.createDataFrame(rows, "a int, b int")
    # Worked by hand: S = 1 + 0 + 1 + 0 = 2, E = 6 * 6 / 15 = 2.4, M = (6 + 6) / 2 = 6.
    assert metrics.adjusted_rand_index(df, "a", "b").first()["ari"] == pytest.approx((2 - 2.4) / (6 - 2.4))


def test_neighbours_of_few_or_no_rows(spark):
    refs = spark.createDataFrame([("a", [0.0], 1), ("b", [0.0], 1), ("c", [5.0], 0)], "rid string, x array<double>, label int")
    asked = spark.createDataFrame([("q", [0.0]), ("p", [9.0])], "qid string, x array<double>")
    assert {tuple(r) for r in neighbors.knn_probability(asked, refs, 1).collect()} == {("q", 1.0), ("p", 0.0)}
    assert neighbors.knn_probability(asked, refs, 5).count() == 2
    assert neighbors.knn_probability(asked, refs.limit(0), 5).count() == 0
    assert neighbors.knn_probability(asked.limit(0), refs, 5).count() == 0
