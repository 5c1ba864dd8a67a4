"""Willingness-to-pay regression jobs over the merchant survey."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplane.functions import rnd
from shoplane.operators import features, metrics, regression
from shoplane.plans.history import survey
from shoplane.session import fresh_dir
from shoplane.sources.sinks import stored_once, write_table

TEST_FRACTION = 0.25
ALPHA = 1.0
L1_RATIO = 0.5
PATH_ALPHAS = [0.001, 0.1, 1.0, 10.0, 100.0]


def _wtp(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    data = stored_once(features.wtp_features(survey(spark, root)), "features")
    names = list(data.select("feature_names").first()["feature_names"])
    return data, names


def split_scaled(spark: SparkSession, root: str, scale: bool = True) -> tuple[DataFrame, DataFrame, list[str]]:
    """(train, test, names): unstratified 25% hold-out; features standardized on training rows."""
    data, names = _wtp(spark, root)
    split = features.train_test_split(data, "brand_id", None, TEST_FRACTION)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    if scale:
        d = len(names)
        train_scaled = features.standardize_array(train, d, fit_on=train)
        test = features.standardize_array(test, d, fit_on=train)
        train = train_scaled
    return train, test, names


def fit(model: str, m: regression.Moments, alpha: float = ALPHA) -> tuple[np.ndarray, float]:
    if model == "ols":
        return regression.ols(m)
    if model == "ridge":
        return regression.ridge(m, alpha)
    if model == "lasso":
        return regression.lasso(m, alpha)
    if model == "elastic_net":
        return regression.elastic_net(m, alpha, L1_RATIO)
    raise ValueError(model)


def _coefficients(spark: SparkSession, root: str, model: str) -> DataFrame:
    train, _, names = split_scaled(spark, root)
    w, b = fit(model, regression.moments(train, len(names)))
    return regression.coefficient_rows(spark, None, names, w, b)


def ols_regression(spark: SparkSession, root: str) -> DataFrame:
    return _coefficients(spark, root, "ols")


def ridge_regression(spark: SparkSession, root: str) -> DataFrame:
    return _coefficients(spark, root, "ridge")


def lasso_regression(spark: SparkSession, root: str) -> DataFrame:
    return _coefficients(spark, root, "lasso")


def elastic_net_regression(spark: SparkSession, root: str) -> DataFrame:
    return _coefficients(spark, root, "elastic_net")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Test-set R-squared (log space) and dollar RMSE of the alpha-1 ridge fit."""
    train, test, names = split_scaled(spark, root)
    w, b = fit("ridge", regression.moments(train, len(names)))
    return metrics.regression_metrics(regression.predict(test, w, b))


def regression_suite(spark: SparkSession, root: str) -> DataFrame:
    """Least squares, ridge, lasso and elastic net on one split: fit, sparsity and size."""
    train, test, names = split_scaled(spark, root)
    m = regression.moments(train, len(names))
    parts = []
    weights = []
    for model in ["ols", "ridge", "lasso", "elastic_net"]:
        w, b = fit(model, m)
        weights += [(model, n, float(v)) for n, v in zip(names, w)]
        scored = metrics.regression_metrics(regression.predict(test, w, b))
        parts.append(
            scored.select(
                F.lit(model).alias("model"),
                "r2",
                "rmse_usd",
                F.lit(int(np.sum(np.abs(w) < regression.ZERO_TOL))).cast("bigint").alias("zero_count"),
                F.lit(float(np.linalg.norm(w))).alias("l2_norm"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ranked = top_model_features(spark.createDataFrame(weights, "model string, feature string, weight double"), None)
    write_table(ranked, fresh_dir(spark, "regression-suite-coefficients"))
    return out


def ranked_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Every suite model's coefficients ranked by absolute size (ties by name)."""
    train, _, names = split_scaled(spark, root)
    m = regression.moments(train, len(names))
    rows = []
    for model in ["ols", "ridge", "lasso", "elastic_net"]:
        w, _ = fit(model, m)
        rows += [(model, n, float(v)) for n, v in zip(names, w)]
    weights = spark.createDataFrame(rows, "model string, feature string, weight double")
    return top_model_features(weights, None)


def regularization_path(spark: SparkSession, root: str) -> DataFrame:
    """Ridge coefficient norm and lasso zero count for alphas 0.001 to 100."""
    train, _, names = split_scaled(spark, root)
    m = regression.moments(train, len(names))
    rows = []
    for a in PATH_ALPHAS:
        wr, _ = regression.ridge(m, a)
        wl, _ = regression.lasso(m, a)
        rows.append((float(a), float(np.linalg.norm(wr)), int(np.sum(np.abs(wl) < regression.ZERO_TOL))))
    return spark.createDataFrame(rows, "alpha double, ridge_l2_norm double, lasso_zeros bigint")


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    """VIF of each survey feature with more than two distinct values (all rows)."""
    data, names = _wtp(spark, root)
    distinct = data.agg(*[F.count_distinct(F.col("features")[i]).alias(f"d{i}") for i in range(len(names))]).first()
    kept = [i for i in range(len(names)) if distinct[f"d{i}"] > 2]
    sub = data.select(F.array(*[F.col("features")[i] for i in kept]).alias("features"), "label")
    v = regression.vif(regression.moments(sub, len(kept)))
    rows = [(names[i], None if np.isnan(x) else float(x)) for i, x in zip(kept, v)]
    out = spark.createDataFrame(rows, "feature string, vif double")
    return out.select("feature", rnd(F.col("vif"), 2).alias("vif"))


def wtp_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Ridge (alpha 1) on unscaled features: per-respondent predicted WTP and test fit quality."""
    train, test, names = split_scaled(spark, root, scale=False)
    w, b = fit("ridge", regression.moments(train, len(names)))
    quality = metrics.regression_metrics(regression.predict(test, w, b)).agg(
        F.struct(F.first("r2").alias("r2"), F.first("rmse_usd").alias("rmse"))
    ).scalar()
    coefs = spark.createDataFrame([("wtp_ridge", n, float(v)) for n, v in zip(names, w)],
                                  "model string, feature string, weight double")
    write_table(top_model_features(coefs, 8), fresh_dir(spark, "wtp-ridge-coefficients"))
    data, _ = _wtp(spark, root)
    scored = regression.predict(data, w, b).withColumn("predicted_wtp", F.expm1("prediction"))
    mean_pred = scored.agg(F.avg("predicted_wtp")).scalar()
    return scored.select(
        "brand_id",
        "predicted_wtp",
        rnd(quality.getField("r2"), 3).alias("r2"),
        rnd(quality.getField("rmse"), 0).alias("rmse_usd"),
        rnd(mean_pred, 0).alias("mean_predicted_wtp"),
    )


def wtp_ridge_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """(model, feature, weight) of the unscaled WTP ridge fit."""
    train, _, names = split_scaled(spark, root, scale=False)
    w, _ = fit("ridge", regression.moments(train, len(names)))
    return spark.createDataFrame([("wtp_ridge", n, float(v)) for n, v in zip(names, w)],
                                 "model string, feature string, weight double")


def top_model_features(weights: DataFrame, k: int | None) -> DataFrame:
    """Per model, rank features by absolute weight (ties by name) and keep the top k."""
    w = Window.partitionBy("model").orderBy(F.abs("weight").desc(), F.col("feature"))
    ranked = weights.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("model", "rank", "feature", "weight")


def top_wtp_features(spark: SparkSession, root: str) -> DataFrame:
    """The eight largest unscaled WTP ridge coefficients by absolute size, sign kept."""
    return top_model_features(wtp_ridge_coefficients(spark, root), 8)
