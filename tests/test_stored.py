"""Reports, score lookups and discount rules over the stored tables, against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shoplane.plans import events_sql, stored, stored_sql
from tests.oracle import assert_matches

ORACLES = [
    (name[:-4].lower(), getattr(stored_sql, name))
    for name in dir(stored_sql)
    if name.endswith("_SQL") and hasattr(stored, name[:-4].lower())
] + [("conversion_funnel", events_sql.CONVERSION_FUNNEL_SQL)]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_statement(spark, root, name, sql):
    assert_matches(getattr(stored, name)(spark, root), root, sql)


def test_odd_tables_discounts(spark):
    from tests.conftest import odd_root

    root = odd_root()
    assert_matches(stored.discount_decisions(spark, root), root, stored_sql.DISCOUNT_DECISIONS_SQL)
    assert_matches(stored.overview_kpis(spark, root), root, stored_sql.OVERVIEW_KPIS_SQL)


def test_tenant_scan_is_isolated_and_complete(spark, root):
    table = spark.read.parquet(f"{root}/session_state.parquet")
    brands = [r[0] for r in table.select("brand_id").distinct().collect()]
    parts = [stored.tenant_scan(spark, root, b) for b in brands]
    assert all(p.where(F.col("brand_id") != b).count() == 0 for p, b in zip(parts, brands))
    assert sum(p.count() for p in parts) == table.count()
    assert stored.tenant_scan(spark, root, "no-such-tenant").count() == 0


def test_tenant_filter_reaches_the_scan(spark, root):
    plan = stored.tenant_scan(spark, root, "x")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(brand_id), EqualTo(brand_id,x)]" in plan


def test_session_page_positions_and_total(spark, root):
    brand = stored.busiest_tenant(spark, root)
    first = stored.session_page(spark, root, brand, 1, 7).orderBy("position").collect()
    second = stored.session_page(spark, root, brand, 2, 7).orderBy("position").collect()
    total = spark.read.parquet(f"{root}/session_state.parquet").where(F.col("brand_id") == brand).count()
    assert [r["position"] for r in first] == list(range(1, 8))
    assert [r["position"] for r in second] == list(range(8, 15))
    assert {r["total"] for r in first + second} == {total}
    assert stored.session_page(spark, root, brand, 10_000, 7).count() == 0


def test_intent_segment_boundary(spark):
    from shoplane.operators.reports import intent_segment

    out = intent_segment(spark.createDataFrame([(0.39996,), (0.69949,), (0.2,)], "probability double")).collect()
    assert [(r["score"], r["segment"]) for r in out] == [(40.0, "Medium"), (69.9, "Medium"), (20.0, "Low")]
