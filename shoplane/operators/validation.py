"""Event validation: per-row schema rules and all-or-nothing batch acceptance.

The live endpoint accepts a delivery (one ``batch_id``) whole or not at
all: one invalid event, or events of more than one session, reject the
batch.  Accepted rows then feed session building; rejected batches are
kept aside with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.functions.vocab import DEVICE_TYPES, EVENT_TYPES

# Rule names in the order they are reported.
RULES = [
    "session_id_missing",
    "event_type_invalid",
    "timestamp_missing",
    "device_type_invalid",
    "page_url_missing",
    "cart_value_negative",
    "cart_items_negative",
    "time_on_page_negative",
    "order_value_negative",
    "scroll_depth_out_of_range",
]

# Among copies of one event id, the one kept: earliest received, then a fixed
# order over the remaining fields so conflicting copies resolve the same way.
COPY_ORDER = [
    "received_at", "batch_id", "seq", "session_id", "event_type", "timestamp", "time_on_page", "page_url",
    "scroll_depth", "cart_value", "cart_items", "order_value", "device_type", "traffic_source", "product_category",
    "return_customer", "discount_code", "brand_id",
]

REASON_INVALID = "invalid event"
REASON_MIXED = "mixed sessions"


def rule_checks(
    session_id: Column,
    event_type: Column,
    timestamp: Column,
    device_type: Column,
    page_url: Column,
    cart_value: Column,
    cart_items: Column,
    time_on_page: Column,
    order_value: Column,
    scroll_depth: Column,
) -> list[tuple[str, Column]]:
    """(rule name, broken?) pairs; every condition is a non-null boolean."""
    return [
        ("session_id_missing", session_id.isNull()),
        ("event_type_invalid", F.coalesce(~event_type.isin(EVENT_TYPES), F.lit(True))),
        ("timestamp_missing", timestamp.isNull()),
        ("device_type_invalid", F.coalesce(~device_type.isin(DEVICE_TYPES), F.lit(True))),
        ("page_url_missing", page_url.isNull()),
        ("cart_value_negative", F.coalesce(cart_value < 0, F.lit(False))),
        ("cart_items_negative", F.coalesce(cart_items < 0, F.lit(False))),
        ("time_on_page_negative", F.coalesce(time_on_page < 0, F.lit(False))),
        ("order_value_negative", F.coalesce(order_value < 0, F.lit(False))),
        ("scroll_depth_out_of_range", F.coalesce(~scroll_depth.between(0.0, 1.0), F.lit(False))),
    ]


def error_list(checks: list[tuple[str, Column]]) -> Column:
    """Array of the broken rules' names, in rule order; empty when none."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def _checks_of(events: DataFrame) -> list[tuple[str, Column]]:
    return rule_checks(
        F.col("session_id"),
        F.col("event_type"),
        F.col("timestamp"),
        F.col("device_type"),
        F.col("page_url"),
        F.col("cart_value"),
        F.col("cart_items"),
        F.col("time_on_page"),
        F.col("order_value"),
        F.col("scroll_depth"),
    )


def passes(checks: list[tuple[str, Column]]) -> Column:
    """True when no rule is broken: a plain boolean expression (stays in generated code)."""
    ok = F.lit(True)
    for _, broken in checks:
        ok = ok & ~broken
    return ok


def with_errors(events: DataFrame) -> DataFrame:
    """Add ``errors`` (array of broken rules) and ``accepted`` to raw events."""
    checks = _checks_of(events)
    return events.withColumn("errors", error_list(checks)).withColumn("accepted", passes(checks))


def with_accepted(events: DataFrame) -> DataFrame:
    """Add only the ``accepted`` flag (no error list), for the hot path."""
    return events.withColumn("accepted", passes(_checks_of(events)))


def validate_events(raw: DataFrame) -> DataFrame:
    """One row per raw event: event_id, batch_id, received_at, accepted, errors."""
    return with_errors(raw).select("event_id", "batch_id", "received_at", "accepted", "errors")


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with their errors)."""
    checked = with_errors(raw)
    return (
        checked.where("accepted").drop("errors", "accepted"),
        checked.where(~F.col("accepted")).drop("accepted"),
    )


def validate_batches(raw: DataFrame) -> DataFrame:
    """Accept or reject each delivered batch whole.

    One row per batch_id: brand_id (smallest), accepted, reason (null when
    accepted), accepted_count (distinct event ids when accepted, else 0)
    and session_id (the single session when accepted).
    """
    checked = with_accepted(raw)
    agg = checked.groupBy("batch_id").agg(
        F.min("brand_id").alias("brand_id"),
        F.bool_and("accepted").alias("all_valid"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.count_distinct("event_id").alias("n_events"),
        F.min("session_id").alias("first_session"),
    )
    accepted = F.col("all_valid") & (F.col("n_sessions") == 1)
    return agg.select(
        "batch_id",
        "brand_id",
        accepted.alias("accepted"),
        F.when(~F.col("all_valid"), F.lit(REASON_INVALID))
        .when(F.col("n_sessions") != 1, F.lit(REASON_MIXED))
        .alias("reason"),
        F.when(accepted, F.col("n_events")).otherwise(F.lit(0)).cast("bigint").alias("accepted_count"),
        F.when(accepted, F.col("first_session")).alias("session_id"),
    )


def rejected_batches(checked: DataFrame) -> DataFrame:
    """Batch ids with an invalid row or more than one session (one small grouped aggregate)."""
    summary = checked.groupBy("batch_id").agg(
        F.bool_and("accepted").alias("_ok"),
        F.min("session_id").alias("_lo"),
        F.max("session_id").alias("_hi"),
    )
    return summary.where(~F.col("_ok") | (F.col("_lo") != F.col("_hi"))).select("batch_id")


def accepted_events(raw: DataFrame) -> DataFrame:
    """Rows of accepted batches, one per event_id (the earliest received copy).

    Batch acceptance is a grouped aggregate (partial aggregation, one row
    per batch) whose rejected ids are anti-joined back; rejected batches are
    rare, so adaptive execution broadcasts them when their measured size
    allows and keeps a shuffle join otherwise, and the events themselves are
    not shuffled for it.  De-duplication is a window over ``event_id`` with a
    map-side top-1 (``WindowGroupLimit``), because copies of one event may
    sit in different batches or even carry another session.
    """
    checked = with_accepted(raw)
    kept = checked.join(rejected_batches(checked), "batch_id", "left_anti").drop("accepted")
    return first_copies(kept)


def first_copies(events: DataFrame) -> DataFrame:
    """One row per event_id: the earliest received copy, ties resolved by ``COPY_ORDER``."""
    order = Window.partitionBy("event_id").orderBy(*[F.col(c).asc_nulls_last() for c in COPY_ORDER])
    return events.withColumn("_copy", F.row_number().over(order)).where("_copy = 1").drop("_copy")
