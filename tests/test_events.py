"""Event validation, session fold and funnel: DuckDB statements and hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplane.operators import reports, validation
from shoplane.plans import events, events_sql
from shoplane.sources.tables import SCHEMAS
from tests.oracle import assert_matches

ORACLES = [
    ("validate_events", events.validate_events, events_sql.VALIDATE_EVENTS_SQL),
    ("validate_batches", events.validate_batches, events_sql.VALIDATE_BATCHES_SQL),
    ("strip_url_query", events.strip_url_query, events_sql.STRIP_URL_QUERY_SQL),
    ("time_of_day", events.time_of_day, events_sql.TIME_OF_DAY_SQL),
    ("scoring_triggers", events.scoring_triggers, events_sql.SCORING_TRIGGERS_SQL),
    ("build_sessions", events.session_table, events_sql.BUILD_SESSIONS_SQL),
    ("funnel_from_events", events.funnel_from_events, events_sql.FUNNEL_FROM_EVENTS_SQL),
    ("append_event_log", events.append_event_log, events_sql.APPEND_EVENT_LOG_SQL),
    ("session_snapshots", events.session_snapshots, events_sql.SESSION_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_statement(spark, root, name, job, sql):
    assert assert_matches(job(spark, root), root, sql) > 0


def test_odd_tables_match(spark):
    from tests.conftest import odd_root

    root = odd_root()
    assert_matches(events.session_table(spark, root), root, events_sql.BUILD_SESSIONS_SQL)
    assert_matches(events.validate_batches(spark, root), root, events_sql.VALIDATE_BATCHES_SQL)
    assert_matches(events.session_snapshots(spark, root), root, events_sql.SESSION_SNAPSHOTS_SQL)


T0 = dt.datetime(2026, 1, 1, 10, 0, 0)


def _event(seq, etype, **kw):
    base = {
        "event_id": f"e{seq}", "batch_id": f"b{seq}", "seq": seq, "brand_id": "B", "session_id": "S",
        "event_type": etype, "timestamp": T0 + dt.timedelta(seconds=seq), "received_at": T0 + dt.timedelta(seconds=seq),
        "device_type": "mobile", "page_url": "/p", "traffic_source": None, "cart_value": None, "cart_items": None,
        "scroll_depth": None, "time_on_page": None, "return_customer": None, "order_value": None,
        "product_category": None, "discount_code": None,
    }
    base.update(kw)
    return base


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["shop_events"])


def test_mixed_session_batch_is_rejected(spark):
    rows = [_event(1, "page_view", batch_id="x"), _event(2, "page_view", batch_id="x", session_id="T")]
    out = validation.validate_batches(_frame(spark, rows)).collect()
    assert [(r["accepted"], r["reason"]) for r in out] == [(False, "mixed sessions")]


def test_time_of_day_edges(spark):
    from shoplane.functions import time_of_day_bucket

    hours = [4, 5, 12, 17, 21]
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, h, 0),) for h in hours], "t timestamp")
    got = [r[0] for r in df.select(time_of_day_bucket(F.col("t"))).collect()]
    assert got == ["night", "morning", "afternoon", "evening", "night"]


def test_funnel_drop_off_example(spark):
    counts = spark.createDataFrame([("B", 10, 0, 4, 4, 2)], "brand_id string, c1 long, c2 long, c3 long, c4 long, c5 long")
    brands = spark.createDataFrame([("B",), ("EMPTY",)], "brand_id string")
    out = {(r["brand_id"], r["stage_order"]): r["drop_off_pct"]
           for r in reports.funnel_from_counts(counts, brands).collect()}
    assert [out[("B", i)] for i in range(1, 6)] == [0.0, 100.0, 60.0, 0.0, 50.0]
    assert [out[("EMPTY", i)] for i in range(1, 6)] == [0.0] * 5
