"""Logs that are appended to twice, strict request values, and inputs beyond former limits."""

import os

import pytest
from pyspark.sql import functions as F

from shoplane.operators import ingest
from shoplane.plans import events, stored
from shoplane.plans import ingest as ingest_jobs
from shoplane.session import log_dir
from shoplane.sources.sinks import append_new


@pytest.mark.parametrize("job", [events.append_event_log, stored.append_decision_logs, ingest_jobs.ingest_event_batches])
def test_a_rerun_logs_nothing_twice(spark, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = sorted(map(str, job(spark, root).collect()))
    assert first and sorted(map(str, job(spark, root).collect())) == first


def _copy(spark, root, to, names, **changed):
    """A table folder with the named tables of another, some of them changed."""
    for name in names:
        table = changed.get(name, lambda df: df)(spark.read.parquet(f"{root}/{name}.parquet"))
        table.write.mode("overwrite").parquet(f"{to}/{name}.parquet")


def test_a_replaced_table_returns_its_own_requests(spark, small_root, tmp_path):
    _copy(spark, small_root, tmp_path, ["ingest_requests"])
    old = {r["request_id"] for r in ingest_jobs.ingest_event_batches(spark, str(tmp_path)).collect()}
    # The new table holds one accepted request, in two rows.
    kept = min(old)
    _copy(spark, small_root, tmp_path, ["ingest_requests"],
          ingest_requests=lambda df: df.where(F.col("request_id") == kept).union(df.where(F.col("request_id") == kept)))
    rows = ingest_jobs.ingest_event_batches(spark, str(tmp_path)).collect()
    assert {r["request_id"] for r in rows} == {kept} and len({r["position"] for r in rows}) == len(rows)
    log = spark.read.parquet(f"{log_dir(spark, 'ingest', str(tmp_path))}/events")
    assert {r[0] for r in log.select("request_id").distinct().collect()} == old


def test_a_replaced_event_table_returns_its_own_events(spark, small_root, tmp_path):
    _copy(spark, small_root, tmp_path, ["shop_events"])
    first = events.append_event_log(spark, str(tmp_path)).count()
    _copy(spark, small_root, tmp_path, ["shop_events"], shop_events=lambda df: df.where("received_at < '2026-01-20'"))
    second = events.append_event_log(spark, str(tmp_path))
    assert 0 < second.count() < first and second.agg(F.max("event_date")).first()[0].day < 20
    assert spark.read.parquet(log_dir(spark, "event_log", str(tmp_path))).count() >= first


def test_an_event_resent_on_a_later_day_is_logged_once(spark, tmp_path):
    path = str(tmp_path / "log")
    for day in ("2026-01-01", "2026-01-02"):
        rows = spark.createDataFrame([("e1", day)], "event_id string, event_date string")
        append_new(rows, path, ["event_id"], partition_by="event_date")
    assert spark.read.parquet(path).count() == 1


def test_request_values_are_read_strictly(spark):
    texts = ["12d", "NaN", "Infinity", "0x10", "", " 3.50 ", "-1e2", "7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    value, broken = ingest._number(F.col("t"))
    got = df.select(value.alias("v"), broken.alias("b")).collect()
    assert [r["v"] for r in got] == [None] * 5 + [3.5, -100.0, 7.0]
    assert [r["b"] for r in got] == [True] * 5 + [False] * 3

    times = ["10:00:00", "2026-01-05", "now", "2026-01-05T10:00:00", "2026-01-05T10:00:00+02:00", "2026-01-05 10:00:00.5Z"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(F.unix_millis(ingest.parse_instant(F.col("t")))).collect()]
    noon = 1767607200000  # 2026-01-05 10:00 UTC
    assert got == [None, None, None, noon, noon - 7_200_000, noon + 500]
