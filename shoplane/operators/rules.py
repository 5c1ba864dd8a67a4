"""Baskets, frequent item sets and association rules.

Frequent item sets come from MLlib's parallel FP-growth.  Rules are
derived from the item sets themselves, so multi-item consequents are
included: each frequent set is split by every proper non-empty bit mask,
and the supports of both sides are looked up by joining on the (sorted)
item arrays.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions import rnd


def _basket(parts: list[Column]) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*parts))))


def _prefixed(prefix: str, col: str) -> Column:
    return F.when(F.col(col).isNotNull(), F.concat(F.lit(prefix), F.col(col).cast("string")))


def shopper_baskets(hist: DataFrame) -> DataFrame:
    """Customer_ID and sorted items: device, traffic, category, time of day, and Converted."""
    items = _basket([
        _prefixed("Device_", "Device_Type"),
        _prefixed("Traffic_", "Traffic_Source"),
        _prefixed("Category_", "Product_Category"),
        _prefixed("Time_", "Time_of_Day"),
        F.when(F.col("Converted") == "Yes", F.lit("Converted")),
    ])
    return hist.select("Customer_ID", items.alias("items"))


def brand_baskets(survey: DataFrame) -> DataFrame:
    """brand_id and sorted items: platform, pain point, sales tier and three flags.

    ``High WTP`` compares with the exact median over all respondents, a
    one-row scalar subquery.
    """
    median_wtp = survey.agg(F.median("willingness_to_pay_usd")).scalar()
    flagged = survey.withColumn("_high_wtp", F.col("willingness_to_pay_usd") > median_wtp)
    items = _basket([
        _prefixed("Platform_", "platform"),
        _prefixed("Pain_", "checkout_pain_point"),
        _prefixed("GMV_", "gmv_tier"),
        F.when(F.col("pricing_preference") == "Revenue Share", F.lit("Prefers Revenue Share")),
        F.when(F.col("_high_wtp"), F.lit("High WTP")),
        F.when(F.col("adoption_likelihood") >= 7, F.lit("High Adoption Intent")),
    ])
    return flagged.select("brand_id", items.alias("items"))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Every non-empty item set whose support (share of baskets containing it) is >= min_support."""
    n = baskets.agg(F.count(F.lit(1))).scalar()
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=1.0).fit(
        baskets.select("items")
    )
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("count"))
    sets = sets.withColumn("support", F.col("count") / n)
    return sets.where(F.col("support") >= F.lit(min_support)).select("items", "support", "count")


def association_rules(itemsets: DataFrame) -> DataFrame:
    """Support, confidence and lift of every split of every frequent set of two or more items."""
    multi = itemsets.where(F.size("items") >= 2)
    masks = multi.select(
        "items",
        F.col("support").alias("support"),
        F.explode(F.expr("sequence(1, (1 << size(items)) - 2)")).alias("_mask"),
    )
    split = masks.select(
        F.expr("filter(items, (x, i) -> ((_mask >> i) & 1) = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> ((_mask >> i) & 1) = 0)").alias("consequents"),
        "support",
    )
    sup = itemsets.select(F.col("items"), F.col("support").alias("_s"))
    a = sup.withColumnRenamed("items", "antecedents").withColumnRenamed("_s", "_sa")
    c = sup.withColumnRenamed("items", "consequents").withColumnRenamed("_s", "_sc")
    rules = split.join(a, "antecedents").join(c, "consequents")
    conf = F.col("support") / F.col("_sa")
    return rules.select(
        "antecedents",
        "consequents",
        "support",
        conf.alias("confidence"),
        (conf / F.col("_sc")).alias("lift"),
    )


def top_rules(
    rules: DataFrame,
    targets: list[str],
    min_confidence: float | None,
    min_lift: float,
    lift_strict: bool = False,
    max_rules: int = 25,
) -> DataFrame:
    """Rules whose consequent holds any target, above the thresholds, top by lift, as text."""
    keep = F.arrays_overlap("consequents", F.array(*[F.lit(t) for t in targets]))
    if min_confidence is not None:
        keep = keep & (F.col("confidence") >= F.lit(min_confidence))
    keep = keep & ((F.col("lift") > F.lit(min_lift)) if lift_strict else (F.col("lift") >= F.lit(min_lift)))
    text = rules.where(keep).select(
        F.array_join("antecedents", ", ").alias("antecedents"),
        F.array_join("consequents", ", ").alias("consequents"),
        "support",
        "confidence",
        "lift",
    )
    top = text.orderBy(F.col("lift").desc(), "antecedents", "consequents").limit(max_rules)
    return top.select(
        "antecedents",
        "consequents",
        rnd(F.col("support"), 3).alias("support"),
        rnd(F.col("confidence"), 3).alias("confidence"),
        rnd(F.col("lift"), 3).alias("lift"),
    )


def targeted_rules(
    baskets: DataFrame,
    min_support: float,
    min_confidence: float,
    min_lift: float,
    targets: list[str],
    max_rules: int = 25,
) -> DataFrame:
    """Mine rules at min_support and keep the top ``max_rules`` implying a target item."""
    rules = association_rules(frequent_itemsets(baskets, min_support))
    return top_rules(rules, targets, min_confidence, min_lift, lift_strict=False, max_rules=max_rules)
