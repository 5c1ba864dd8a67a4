"""Jobs over the historical session export and the merchant survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators import features, history
from shoplane.sources import read_table


def customers(spark: SparkSession, root: str) -> DataFrame:
    """One row per historical customer."""
    return history.customers(read_table(spark, root, "session_history"))


def survey(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brand_survey")


def read_session_history(spark: SparkSession, root: str) -> DataFrame:
    return history.read_session_history(read_table(spark, root, "session_history"))


def read_brand_survey(spark: SparkSession, root: str) -> DataFrame:
    return survey(spark, root)


def normalize_history(spark: SparkSession, root: str) -> DataFrame:
    return history.normalize_history(customers(spark, root))


def clean_sessions(spark: SparkSession, root: str) -> DataFrame:
    return history.clean_sessions(customers(spark, root))


def missingness_audit(spark: SparkSession, root: str) -> DataFrame:
    return history.missingness_audit(customers(spark, root))


def category_hygiene_audit(spark: SparkSession, root: str) -> DataFrame:
    return history.category_hygiene_audit(customers(spark, root))


def cleaning_log(spark: SparkSession, root: str) -> DataFrame:
    return history.cleaning_log(customers(spark, root))


def category_price_proxy(spark: SparkSession, root: str) -> DataFrame:
    return history.category_price_proxy(customers(spark, root))


def impute_cart_value(spark: SparkSession, root: str) -> DataFrame:
    return history.impute_cart_value(customers(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return history.class_balance(customers(spark, root))


def category_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return history.category_crosstab(customers(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return history.correlation_matrix(customers(spark, root))


def one_hot_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Traffic source of every stored session against the scoring vocabulary."""
    from shoplane.functions.vocab import TRAFFIC_SOURCES

    return features.one_hot_fixed(
        read_table(spark, root, "session_state"), "traffic_source", TRAFFIC_SOURCES, ["brand_id", "session_id"]
    )


def intent_features(spark: SparkSession, root: str) -> DataFrame:
    return features.intent_features(read_table(spark, root, "session_state"))


def one_hot_observed(spark: SparkSession, root: str) -> DataFrame:
    return features.one_hot_observed(customers(spark, root), "Device_Type", "Customer_ID")


def conversion_features(spark: SparkSession, root: str) -> DataFrame:
    return features.conversion_features(customers(spark, root))


def adoption_features(spark: SparkSession, root: str) -> DataFrame:
    return features.adoption_features(survey(spark, root))


def wtp_features(spark: SparkSession, root: str) -> DataFrame:
    return features.wtp_features(survey(spark, root))


def company_size_features(spark: SparkSession, root: str) -> DataFrame:
    return features.company_size_features(survey(spark, root))


def brand_ordinal_features(spark: SparkSession, root: str) -> DataFrame:
    return features.brand_ordinal_features(survey(spark, root))


def survey_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlations of the merchants' tiers and numbers with each other and with both outcomes."""
    rows = survey(spark, root)
    outcomes = ["adoption_likelihood", "willingness_to_pay_usd"]
    codes = features.brand_ordinal_features(rows)
    both = codes.join(rows.select("brand_id", *outcomes), "brand_id")
    return history.correlation_matrix(both, [c for c in codes.columns if c != "brand_id"] + outcomes)


def clustering_features(spark: SparkSession, root: str) -> DataFrame:
    """Shopper and merchant clustering inputs together (ids do not collide)."""
    return features.clustering_features(customers(spark, root), "shoppers").unionByName(
        features.clustering_features(survey(spark, root), "brands")
    )


def standardize(spark: SparkSession, root: str) -> DataFrame:
    sessions = read_table(spark, root, "session_state")
    cols = ["time_on_site", "pages_viewed", "cart_value", "engagement_score"]
    base = sessions.select(
        "brand_id",
        "session_id",
        F.coalesce(F.col("time_on_site"), F.lit(0.0)).alias("time_on_site"),
        F.coalesce(F.col("pages_viewed").cast("double"), F.lit(0.0)).alias("pages_viewed"),
        F.coalesce(F.col("cart_value"), F.lit(0.0)).alias("cart_value"),
    ).withColumn("engagement_score", F.col("time_on_site") * F.col("pages_viewed"))
    return features.standardize(base, cols).select("brand_id", "session_id", *[f"z_{c}" for c in cols])


def _converted():
    return F.col("Converted") == "Yes"


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return features.train_test_split(customers(spark, root), "Customer_ID", _converted(), 0.2).select(
        "Customer_ID", "is_test"
    )


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    return features.stratified_folds(customers(spark, root), "Customer_ID", _converted(), 5).select(
        "Customer_ID", "fold"
    )
