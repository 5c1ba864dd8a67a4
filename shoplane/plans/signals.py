"""Jobs over browser signals and storefront cart actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import signals
from shoplane.sources import read_table


def _sig(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_signals")


def _cart(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cart_actions")


def consent_filter(spark: SparkSession, root: str) -> DataFrame:
    return signals.consent_filter(_sig(spark, root))


def device_class(spark: SparkSession, root: str) -> DataFrame:
    return signals.device_class(_sig(spark, root))


def traffic_attribution(spark: SparkSession, root: str) -> DataFrame:
    return signals.traffic_attribution(_sig(spark, root))


def page_engagement(spark: SparkSession, root: str) -> DataFrame:
    return signals.page_engagement(_sig(spark, root))


def cart_lines(spark: SparkSession, root: str) -> DataFrame:
    return signals.cart_lines(_cart(spark, root))


def returning_customer_flag(spark: SparkSession, root: str) -> DataFrame:
    return signals.returning_customer_flag(_cart(spark, root))


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    return signals.cart_totals(signals.cart_lines(_cart(spark, root)), read_table(spark, root, "catalog"))
