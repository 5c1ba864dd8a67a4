"""Evaluation metrics as aggregations over prediction tables.

Exact ROC AUC needs, for each positive, the number of negatives with a
lower score.  Scores are bucketed on their top bits; bucket totals give
the cross-bucket part, and only ties inside a bucket are ordered inside
that bucket, so no global sort or single-partition window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AUC_BUCKETS = 1 << 16


def binary_metrics(preds: DataFrame, thresholds: list[float], label: str = "label", prob: str = "probability",
                   group: list[str] | None = None) -> DataFrame:
    """Accuracy, precision, recall and F1 per threshold (p >= t is positive); 0 on a zero denominator."""
    group = group or []
    y = F.col(label) == 1
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, t in enumerate(thresholds):
        yhat = F.col(prob) >= F.lit(t)
        aggs += [
            F.count_if(yhat & y).alias(f"_tp{i}"),
            F.count_if(yhat & ~y).alias(f"_fp{i}"),
            F.count_if(~yhat & y).alias(f"_fn{i}"),
            F.count_if(~yhat & ~y).alias(f"_tn{i}"),
        ]
    agg = preds.groupBy(*group).agg(*aggs)

    def safe(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    rows = []
    for i, t in enumerate(thresholds):
        tp, fp, fn, tn = (F.col(f"_{k}{i}") for k in ("tp", "fp", "fn", "tn"))
        precision = safe(tp, tp + fp)
        recall = safe(tp, tp + fn)
        rows.append(
            F.struct(
                F.lit(float(t)).alias("threshold"),
                safe(tp + tn, F.col("_n")).alias("accuracy"),
                precision.alias("precision"),
                recall.alias("recall"),
                F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
                .otherwise(F.lit(0.0))
                .alias("f1"),
            )
        )
    return agg.select(*group, F.inline(F.array(*rows)))


def roc_auc(preds: DataFrame, label: str = "label", prob: str = "probability",
            group: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve, ties counted as half; null when a class is absent."""
    group = group or []
    pos = (F.col(label) == 1).cast("long")
    neg = (F.col(label) != 1).cast("long")
    p = F.col(prob).cast("double")
    bucket = F.least(F.greatest(F.floor(p * _AUC_BUCKETS), F.lit(0)), F.lit(_AUC_BUCKETS - 1)).cast("long")
    per_score = preds.groupBy(*group, bucket.alias("_b"), p.alias("_p")).agg(
        F.sum(pos).alias("_pos"), F.sum(neg).alias("_neg")
    )
    per_bucket = per_score.groupBy(*group, "_b").agg(F.sum("_neg").alias("_bneg"))
    below_bucket = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*group, "_b", F.coalesce(F.sum("_bneg").over(below_bucket), F.lit(0)).alias("_nb"))
    in_bucket = Window.partitionBy(*group, "_b").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    scored = per_score.withColumn("_ni", F.coalesce(F.sum("_neg").over(in_bucket), F.lit(0))).join(
        per_bucket, [*group, "_b"]
    )
    wins = F.col("_pos").cast("double") * (F.col("_nb") + F.col("_ni") + 0.5 * F.col("_neg"))
    agg = scored.groupBy(*group).agg(
        F.sum(wins).alias("_w"), F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N")
    )
    return agg.select(
        *group,
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_w") / F.col("_P").cast("double") / F.col("_N")).alias("auc"),
    )


def confusion_matrix(preds: DataFrame, threshold: float = 0.5, label: str = "label", prob: str = "probability",
                     group: list[str] | None = None) -> DataFrame:
    """Four (actual, predicted) counts per group; empty cells are 0."""
    group = group or []
    predicted = (F.col(prob) >= F.lit(threshold)).cast("int")
    actual = (F.col(label) == 1).cast("int")
    cells = [(a, b) for a in (0, 1) for b in (0, 1)]
    agg = preds.groupBy(*group).agg(
        *[F.count_if((actual == a) & (predicted == b)).alias(f"_c{a}{b}") for a, b in cells]
    )
    rows = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"_c{a}{b}").cast("bigint").alias("count"))
        for a, b in cells
    ])
    return agg.select(*group, F.inline(rows))


def regression_metrics(preds: DataFrame, y: str = "label", yhat: str = "prediction",
                       group: list[str] | None = None) -> DataFrame:
    """R-squared in log space (null for a constant label) and RMSE in dollars after expm1."""
    group = group or []
    agg = preds.groupBy(*group).agg(
        F.sum((F.col(y) - F.col(yhat)) ** 2).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.avg((F.expm1(F.col(y)) - F.expm1(F.col(yhat))) ** 2).alias("_mse_usd"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        *group,
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        F.sqrt("_mse_usd").alias("rmse_usd"),
        F.col("n").cast("bigint"),
    )


def adjusted_rand_index(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chance-corrected agreement of two labellings, from the contingency table (as doubles)."""
    def pairs(c: Column) -> Column:
        return c.cast("double") * (c.cast("double") - 1.0) / 2.0

    cont = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("_nij"))
    s = cont.agg(F.sum(pairs(F.col("_nij"))).alias("_s")).scalar()
    sa = df.groupBy(a).agg(F.count(F.lit(1)).alias("_ai")).agg(F.sum(pairs(F.col("_ai")))).scalar()
    sb = df.groupBy(b).agg(F.count(F.lit(1)).alias("_bj")).agg(F.sum(pairs(F.col("_bj")))).scalar()
    n = df.agg(F.count(F.lit(1))).scalar()
    e = sa * sb / pairs(n)
    m = (sa + sb) / 2.0
    return df.sparkSession.range(1).select(
        F.when(m == e, F.lit(1.0)).otherwise((s - e) / (m - e)).alias("ari")
    )
