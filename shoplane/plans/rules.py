"""Association-rule jobs over shopper and merchant baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import rules
from shoplane.plans.history import customers, survey

# Shopper rules: support, confidence, lift floors and the target item.
SHOPPER_SETTINGS = (0.04, 0.3, 1.1, ["Converted"])
# Merchant rules: support, confidence, lift floors and the target items.
BRAND_SETTINGS = (0.05, 0.3, 1.2, ["High WTP", "High Adoption Intent"])


def shopper_baskets(spark: SparkSession, root: str) -> DataFrame:
    return rules.shopper_baskets(customers(spark, root))


def brand_baskets(spark: SparkSession, root: str) -> DataFrame:
    return rules.brand_baskets(survey(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return rules.frequent_itemsets(shopper_baskets(spark, root), 0.05)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    return rules.association_rules(frequent_itemsets(spark, root))


def targeted_rules(spark: SparkSession, root: str) -> DataFrame:
    """Top rules implying conversion (shoppers) and high WTP or adoption (merchants)."""
    s, c, lift, targets = SHOPPER_SETTINGS
    shoppers = rules.targeted_rules(shopper_baskets(spark, root), s, c, lift, targets)
    s, c, lift, targets = BRAND_SETTINGS
    brands = rules.targeted_rules(brand_baskets(spark, root), s, c, lift, targets)
    return shoppers.unionByName(brands)


def wtp_driver_rules(spark: SparkSession, root: str) -> DataFrame:
    """Ten strongest merchant rules implying high WTP or adoption: support >= 0.06, lift > 1.3."""
    sets = rules.frequent_itemsets(brand_baskets(spark, root), 0.06)
    return rules.top_rules(
        rules.association_rules(sets), ["High WTP", "High Adoption Intent"], None, 1.3, lift_strict=True, max_rules=10
    )
