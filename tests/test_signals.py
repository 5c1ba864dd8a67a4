"""Browser signals and cart actions against DuckDB statements and hand-built cases."""

from __future__ import annotations

import pytest

from shoplane.operators import signals as ops
from shoplane.plans import signals, signals_sql
from tests.oracle import assert_matches

ORACLES = [(name[:-4].lower(), getattr(signals_sql, name)) for name in dir(signals_sql) if name.endswith("_SQL") and hasattr(signals, name[:-4].lower())]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_statement(spark, root, name, sql):
    assert_matches(getattr(signals, name)(spark, root), root, sql)


def test_cart_rules(spark):
    rows = [
        ("a1", "B", "V", 1, "add", 1, 2), ("a2", "B", "V", 2, "add", 1, 3), ("a3", "B", "V", 3, "add", 2, 1),
        ("a4", "B", "V", 4, "remove", 2, None), ("a5", "B", "V", 5, "ADD", 3, 9), ("a6", "B", "V", 6, "add", 4, 0),
        ("a7", "B", "W", 1, "add", 1, 1), ("a8", "B", "W", 2, "purchase", None, None), ("a9", "B", "W", 3, "add", 5, -1),
    ]
    df = spark.createDataFrame(rows, "action_id string, brand_id string, visitor_id string, seq long, action string,"
                                     " product_id long, qty long")
    got = {(r["visitor_id"], r["product_id"]): r["qty"] for r in ops.cart_lines(df).collect()}
    assert got == {("V", 1): 5, ("V", 4): 0, ("W", 5): -1}
    flags = {r["action_id"]: r["returning"] for r in ops.returning_customer_flag(df).collect()}
    assert (flags["a7"], flags["a8"], flags["a9"]) == (False, True, True)


def test_traffic_rules(spark):
    rows = [("p1", 1, "/x?utm_source=News%20Letter", None), ("p2", 1, "/x", "https://www.plumbing.example/a"),
            ("p3", 1, "/x", "not a url"), ("p4", 1, "/x", "https://m.facebook.com/"), ("p5", 1, "/x", ""),
            ("p6", 1, "/x?utm_source=", "https://shop.example/")]
    df = spark.createDataFrame(rows, "page_load_id string, seq long, url string, referrer string")
    df = df.withColumn("signal_id", df.page_load_id)
    got = {r["page_load_id"]: r["traffic_source"] for r in ops.traffic_attribution(df).collect()}
    assert got == {"p1": "news letter", "p2": "organic", "p3": "direct", "p4": "social media", "p5": "direct",
                   "p6": "referral"}


@pytest.mark.parametrize("chunk", [1, 3])
def test_page_engagement_chunks_agree(spark, root, chunk):
    from pyspark.sql import functions as F

    table = spark.read.parquet(f"{root}/page_signals.parquet")
    a = ops.page_engagement(table, chunk).withColumnRenamed("avg_scroll", "a")
    b = ops.page_engagement(table).withColumnRenamed("avg_scroll", "b")
    j = a.join(b.select("signal_id", "b"), "signal_id")
    assert j.count() == table.count()
    assert j.where(F.abs(F.col("a") - F.col("b")) > 1e-12).count() == 0
