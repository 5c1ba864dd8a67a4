"""Jobs over the raw event log: validation, URL and time helpers, sessions, funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions import strip_query, time_of_day_bucket
from shoplane.functions.vocab import SCORING_TRIGGER_TYPES
from shoplane.operators import reports, sessions, validation
from shoplane.sources import read_table
from shoplane.sources.sinks import append_event_log as append_event_log_sink
from shoplane.sources.sinks import EVENT_LOG_COLUMNS, stored_once, write_table
from shoplane.session import fresh_dir, log_dir


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_events")


def accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, de-duplicated events of the log."""
    return validation.accepted_events(_events(spark, root))


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """Every raw event with its accepted flag and the rules it breaks.

    Accepted and quarantined rows (the latter with their errors) are also
    written apart under the shared working folder.
    """
    checked = validation.with_errors(_events(spark, root)).persist()
    out = fresh_dir(spark, "event-validation")
    write_table(checked.where("accepted").drop("errors", "accepted"), f"{out}/accepted")
    write_table(checked.where(~F.col("accepted")).drop("accepted"), f"{out}/quarantined")
    return checked.select("event_id", "batch_id", "received_at", "accepted", "errors")


def validate_batches(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each delivered batch as a whole; rejected batches are kept aside with their reason."""
    batches = validation.validate_batches(_events(spark, root)).persist()
    write_table(batches.where(~F.col("accepted")), fresh_dir(spark, "rejected-batches"))
    return batches


def strip_url_query(spark: SparkSession, root: str) -> DataFrame:
    """Page URL cut before the first ``?``, one row per event id."""
    ev = _events(spark, root).where(F.col("page_url").isNotNull())
    return ev.groupBy("event_id").agg(F.min(strip_query(F.col("page_url"))).alias("page_url"))


def time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Part of the day of each event's client timestamp (UTC hour)."""
    ev = _events(spark, root).where(F.col("timestamp").isNotNull())
    return ev.groupBy("event_id").agg(F.min(time_of_day_bucket(F.col("timestamp"))).alias("time_of_day"))


def scoring_triggers(spark: SparkSession, root: str) -> DataFrame:
    """Events after which the live service scores and checks for a discount."""
    ev = _events(spark, root).where(F.col("event_type").isin(SCORING_TRIGGER_TYPES))
    return validation.first_copies(ev).select("event_id", "brand_id", "session_id", "seq", "event_type", "received_at")


def session_table(spark: SparkSession, root: str) -> DataFrame:
    """Sessions folded from the accepted event log (not written).

    The accepted events are persisted so the aggregate side and the
    scroll side of the fold share one validation and de-duplication pass.
    """
    return sessions.session_rollup(accepted(spark, root).persist())


def build_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Fold the accepted event log into the session table and write it.

    The table is written under the shared working folder, hash-partitioned
    by tenant and session and sorted by them inside each file (so Parquet
    statistics let a tenant scan skip row groups); the returned DataFrame
    reads the written copy, so later jobs start from the table and not from
    the fold's lineage.
    """
    path = fresh_dir(spark, "sessions")
    table = session_table(spark, root).sortWithinPartitions("brand_id", "session_id")
    write_table(table, path, partition_by=None)
    return spark.read.parquet(path)


def session_latest_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Latest device, traffic, return flag, category, cart and order values per session."""
    return sessions.session_aggregates(accepted(spark, root)).select(
        "brand_id",
        "session_id",
        "device_type",
        "traffic_source",
        "return_customer",
        "product_category",
        "cart_value",
        "items_in_cart",
        "order_value",
    )


def session_counters(spark: SparkSession, root: str) -> DataFrame:
    """Page views, payments, exit intents, minutes on site and cart/conversion flags."""
    return sessions.session_aggregates(accepted(spark, root)).select(
        "brand_id",
        "session_id",
        "pages_viewed",
        "payment_attempts",
        "exit_intent_count",
        "time_on_site",
        "added_to_cart",
        "converted",
    )


def session_scroll_depth(spark: SparkSession, root: str) -> DataFrame:
    """The running scroll-depth value of each session."""
    return sessions.session_scroll_chunked(accepted(spark, root))


def session_abandonment_stage(spark: SparkSession, root: str) -> DataFrame:
    """Furthest checkout stage since the last purchase, and the conversion flag."""
    return sessions.session_aggregates(accepted(spark, root)).select(
        "brand_id", "session_id", "abandonment_point", "converted")


def session_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Session state as of each accepted event."""
    return sessions.session_snapshots(stored_once(accepted(spark, root), "accepted-events"))


def funnel_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Validate the event log, fold sessions, report the five-stage funnel per tenant."""
    built = sessions.session_aggregates(accepted(spark, root))
    return reports.conversion_funnel(built, read_table(spark, root, "brands"))


def append_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Append accepted events to a date-partitioned log; returns this table's events as logged.

    The log outlives the table: events of earlier tables stay there and are not returned.
    """
    return append_event_log_sink(accepted(spark, root), log_dir(spark, "event_log", root)).select(*EVENT_LOG_COLUMNS)
