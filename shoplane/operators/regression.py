"""Linear models from sufficient statistics.

Two small distributed aggregations compute the count, the means, and the
centred cross-products ``X'X`` and ``X'y`` (a d x d matrix, d being the
number of features).  Every fit then solves a d-dimensional problem on the
driver: the minimum-norm least-squares solution through a pseudo-inverse,
ridge in closed form, and lasso and elastic net by coordinate descent on
the covariance matrix.  The data pass is the same whatever the model, and
only model-sized numbers ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZERO_TOL = 1e-6


@dataclass
class Moments:
    """Centred second moments of a design matrix and its label."""

    n: int
    mean_x: np.ndarray
    mean_y: float
    xtx: np.ndarray  # centred X'X
    xty: np.ndarray  # centred X'y
    yty: float  # centred y'y


def moments(df: DataFrame, n_features: int, features: str = "features", label: str = "label") -> Moments:
    """Count, means and centred cross-products of the rows.

    Two small aggregations: the means, then the cross-products summed about
    them (two-pass centring keeps unscaled inputs accurate).  Only
    d + 1 means and d(d + 3)/2 + 1 sums reach the driver.
    """
    d = n_features
    base = df.select(*[F.col(features)[i].cast("double").alias(f"x{i}") for i in range(d)],
                     F.col(label).cast("double").alias("y"))
    first = base.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"),
                     *[F.avg(f"x{i}").alias(f"m{i}") for i in range(d)]).first()
    n = int(first["n"])
    if n == 0:
        raise ValueError("no rows to fit")
    mx = np.array([first[f"m{i}"] or 0.0 for i in range(d)], dtype=float)
    my = float(first["my"] or 0.0)
    xc = [F.col(f"x{i}") - F.lit(float(mx[i])) for i in range(d)]
    yc = F.col("y") - F.lit(my)
    aggs = [F.sum(yc * yc).alias("syy")]
    aggs += [F.sum(xc[i] * yc).alias(f"sxy{i}") for i in range(d)]
    aggs += [F.sum(xc[i] * xc[j]).alias(f"sxx{i}_{j}") for i in range(d) for j in range(i, d)]
    row = base.agg(*aggs).first()
    xtx = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            xtx[i, j] = xtx[j, i] = row[f"sxx{i}_{j}"] or 0.0
    xty = np.array([row[f"sxy{i}"] or 0.0 for i in range(d)])
    return Moments(n, mx, my, xtx, xty, float(row["syy"] or 0.0))


def _intercept(m: Moments, w: np.ndarray) -> float:
    return float(m.mean_y - m.mean_x @ w)


def ols(m: Moments) -> tuple[np.ndarray, float]:
    """Least squares with intercept; the minimum-norm solution when X is rank-deficient."""
    w = np.linalg.pinv(m.xtx, rcond=1e-10, hermitian=True) @ m.xty
    return w, _intercept(m, w)


def ridge(m: Moments, alpha: float) -> tuple[np.ndarray, float]:
    """Minimise RSS + alpha |w|^2 (intercept unpenalised)."""
    d = m.xtx.shape[0]
    w = np.linalg.solve(m.xtx + alpha * np.eye(d), m.xty)
    return w, _intercept(m, w)


def elastic_net(m: Moments, alpha: float, l1_ratio: float, max_iter: int = 100_000,
                tol: float = 1e-13) -> tuple[np.ndarray, float]:
    """Minimise RSS/(2n) + alpha r |w|_1 + alpha (1 - r) |w|^2 / 2 by coordinate descent.

    Works on the covariance form G = X'X / n, c = X'y / n (centred), so each
    sweep costs O(d^2) and needs no further pass over the data.
    """
    g = m.xtx / m.n
    c = m.xty / m.n
    d = g.shape[0]
    w = np.zeros(d)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(d):
            if g[j, j] <= 0.0 and l2 == 0.0:
                new = 0.0
            else:
                rho = c[j] - g[j] @ w + g[j, j] * w[j]
                new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (g[j, j] + l2)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest <= tol:
            break
    return w, _intercept(m, w)


def lasso(m: Moments, alpha: float, max_iter: int = 8_000) -> tuple[np.ndarray, float]:
    """Minimise RSS/(2n) + alpha |w|_1."""
    return elastic_net(m, alpha, 1.0, max_iter=max_iter)


def vif(m: Moments) -> np.ndarray:
    """Variance inflation factor of each column on the others (with intercept); nan when R^2 = 1."""
    d = m.xtx.shape[0]
    out = np.full(d, np.nan)
    for j in range(d):
        others = [k for k in range(d) if k != j]
        sjj = m.xtx[j, j]
        if sjj <= 0:
            continue
        if not others:
            out[j] = 1.0
            continue
        soo = m.xtx[np.ix_(others, others)]
        soj = m.xtx[others, j]
        beta = np.linalg.pinv(soo, rcond=1e-12, hermitian=True) @ soj
        sse = sjj - soj @ beta
        r2 = 1.0 - sse / sjj
        if r2 < 1.0 - 1e-10:
            out[j] = 1.0 / (1.0 - r2)
    return out


def coefficient_rows(spark, model: str | None, names: list[str], w: np.ndarray, b: float) -> DataFrame:
    """(feature, coefficient) rows plus the ``intercept`` row."""
    rows = [(n, float(v)) for n, v in zip(names, w)] + [("intercept", float(b))]
    df = spark.createDataFrame(rows, "feature string, coefficient double")
    return df if model is None else df.select(F.lit(model).alias("model"), "*")


def predict(df: DataFrame, w: np.ndarray, b: float, features: str = "features", out: str = "prediction") -> DataFrame:
    """Add ``b + w . x`` as a column expression (the weights are literals; no UDF)."""
    expr = F.lit(float(b))
    for i, v in enumerate(w):
        expr = expr + F.lit(float(v)) * F.col(features)[i]
    return df.withColumn(out, expr)
