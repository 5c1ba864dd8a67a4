"""Jobs over the stored service tables: reports, score lookups and discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators import discounts, reports, scores
from shoplane.plans.events import accepted
from shoplane.session import log_dir
from shoplane.sources import read_table
from shoplane.sources.sinks import append_new, stored_once

SALT_KEY = "spark.shoplane.coupon.salt"


def coupon_salt(spark: SparkSession) -> str:
    """The coupon-code secret, taken from the session configuration."""
    return spark.conf.get(SALT_KEY, discounts.DEFAULT_SALT)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.overview_kpis(_t(spark, root, "session_state"), _t(spark, root, "brands"))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.conversion_funnel(_t(spark, root, "session_state"), _t(spark, root, "brands"))


def channel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_conversion(_t(spark, root, "session_state"))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_category(_t(spark, root, "session_state"))


def order_values(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_values(_t(spark, root, "session_state"))


def discount_lift(spark: SparkSession, root: str) -> DataFrame:
    return reports.discount_lift(
        _t(spark, root, "discount_ledger"), _t(spark, root, "session_state"), _t(spark, root, "brands")
    )


def engagement_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.engagement_metrics(_t(spark, root, "session_state"))


def intent_segment(spark: SparkSession, root: str) -> DataFrame:
    """Re-derive score and segment from each logged score's probability."""
    probs = _t(spark, root, "intent_scores").select("score_id", (F.col("score") / 100.0).alias("probability"))
    return reports.intent_segment(probs).select("score_id", "score", "segment")


def latest_score(spark: SparkSession, root: str) -> DataFrame:
    return scores.latest_score(_t(spark, root, "intent_scores"))


def sessions_with_latest_score(spark: SparkSession, root: str) -> DataFrame:
    return scores.sessions_with_latest_score(_t(spark, root, "session_state"), _t(spark, root, "intent_scores"))


def busiest_tenant(spark: SparkSession, root: str) -> str:
    """The tenant with the most stored sessions (ties by id): one small aggregate."""
    top = (
        _t(spark, root, "session_state")
        .groupBy("brand_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("brand_id"))
        .first()
    )
    return top["brand_id"] if top else ""


def session_page(spark: SparkSession, root: str, brand_id: str | None = None, page: int = 1,
                 page_size: int = 100) -> DataFrame:
    """A page of one tenant's sessions (the busiest tenant when none is named)."""
    brand = brand_id if brand_id is not None else busiest_tenant(spark, root)
    return scores.session_page(
        _t(spark, root, "session_state"), _t(spark, root, "intent_scores"), brand, page, page_size
    )


def session_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every scored (brand_id, session_id) pair against the stored sessions."""
    return scores.session_lookup(_t(spark, root, "intent_scores"), _t(spark, root, "session_state"))


def tenant_scan(spark: SparkSession, root: str, brand_id: str | None = None) -> DataFrame:
    brand = brand_id if brand_id is not None else busiest_tenant(spark, root)
    return scores.tenant_scan(_t(spark, root, "session_state"), brand)


def brand_policies(spark: SparkSession, root: str) -> DataFrame:
    return discounts.brand_policies(_t(spark, root, "brands"))


def holdout_assignment(spark: SparkSession, root: str) -> DataFrame:
    return discounts.holdout_assignment(_t(spark, root, "session_state"))


def coupon_terms(spark: SparkSession, root: str) -> DataFrame:
    return discounts.coupon_terms(
        _t(spark, root, "session_state"),
        discounts.brand_policies(_t(spark, root, "brands")),
        _t(spark, root, "intent_scores"),
        coupon_salt(spark),
    )


def _decisions(spark: SparkSession, root: str) -> DataFrame:
    return discounts.discount_decisions(
        _t(spark, root, "session_state"),
        _t(spark, root, "intent_scores"),
        discounts.brand_policies(_t(spark, root, "brands")),
        _t(spark, root, "discount_ledger"),
        coupon_salt(spark),
    )


def discount_decisions(spark: SparkSession, root: str) -> DataFrame:
    return _decisions(spark, root).select(
        "brand_id", "session_id", "issued", "reason", "is_holdout", "pct", "expires_at", "code"
    )


def discount_once_per_session(spark: SparkSession, root: str) -> DataFrame:
    return discounts.discount_once_per_session(
        _t(spark, root, "intent_scores"),
        _t(spark, root, "session_state"),
        discounts.brand_policies(_t(spark, root, "brands")),
        _t(spark, root, "discount_ledger"),
    )


def apply_discount_flags(spark: SparkSession, root: str) -> DataFrame:
    return discounts.apply_discount_flags(_t(spark, root, "session_state"), _t(spark, root, "discount_ledger"))


def append_decision_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log issued and held-out decisions beside the stored ledger; returns the rows due now.

    A session that the ledger or the log already holds is not logged again,
    so a rerun appends nothing, and no existing row is rewritten.  Decisions
    logged from earlier tables stay in the log and are not returned.
    """
    keys = ["brand_id", "session_id"]
    due = discounts.decision_ledger_rows(_decisions(spark, root), coupon_salt(spark))
    due = stored_once(due.join(_t(spark, root, "discount_ledger").select(*keys), keys, "left_anti"), "decisions")
    append_new(due, log_dir(spark, "discount_log", root), keys)
    return due


def discount_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay score-then-discount decisions with the session state of each score's moment."""
    raw_keys = _t(spark, root, "shop_events").select("brand_id", "session_id").distinct()
    requests = _t(spark, root, "intent_scores").join(raw_keys, ["brand_id", "session_id"], "left_semi")
    return discounts.discount_replay(
        accepted(spark, root), requests, discounts.brand_policies(_t(spark, root, "brands"))
    )


def abandonment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Where non-converted stored sessions stopped, per tenant."""
    return reports.abandonment_breakdown(_t(spark, root, "session_state"))


def segment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Stored sessions per tenant by latest intent segment, with each segment's conversion rate."""
    sessions = _t(spark, root, "session_state")
    latest = scores.latest_score(_t(spark, root, "intent_scores")).select("brand_id", "session_id", "segment")
    return reports.segment_mix(sessions.join(latest, ["brand_id", "session_id"], "left"))


def daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Stored sessions per tenant and UTC day: volume, cart adders, converters and revenue."""
    return reports.daily_sessions(_t(spark, root, "session_state"))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How stored sessions' latest intent scores line up with their observed conversion."""
    sessions = _t(spark, root, "session_state")
    latest = scores.latest_score(_t(spark, root, "intent_scores")).select("brand_id", "session_id", "score")
    return reports.score_calibration(sessions.join(latest, ["brand_id", "session_id"], "inner"))
