"""Nightly per-tenant refresh: rebuild sessions from the event log and write every report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators import discounts, reports, scores
from shoplane.plans.events import session_table
from shoplane.session import fresh_dir
from shoplane.sources import read_table
from shoplane.sources.sinks import write_table


def tenant_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the session table, then write overview, funnel, channel, revenue and discount reports.

    The session table is written first and every report reads the written
    copy, so the fold runs once.  ``discount_used`` is set from issued
    ledger rows.  Returns one row per written table: name, path and rows.
    """
    out = fresh_dir(spark, "tenant-reports")
    brands = read_table(spark, root, "brands")
    ledger = read_table(spark, root, "discount_ledger")
    built = session_table(spark, root)
    flags = discounts.apply_discount_flags(built.withColumn("discount_used", F.lit(False)), ledger)
    write_table(built.join(flags, ["brand_id", "session_id"], "left"), f"{out}/sessions")
    sessions = spark.read.parquet(f"{out}/sessions")
    tables = {
        "overview": reports.overview_kpis(sessions, brands),
        "funnel": reports.conversion_funnel(sessions, brands),
        "channels": reports.channel_conversion(sessions),
        "revenue": reports.revenue_by_category(sessions),
        "discounts": reports.discount_lift(ledger, sessions, brands),
        "latest_scores": scores.sessions_with_latest_score(sessions, read_table(spark, root, "intent_scores")),
    }
    rows = [("sessions", f"{out}/sessions", sessions.count())]
    for name, df in tables.items():
        write_table(df, f"{out}/{name}")
        rows.append((name, f"{out}/{name}", spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")
