"""Per-tenant reports over the session table.

Each report is one grouped aggregation keyed by ``brand_id`` (map-side
partial aggregation, then one shuffle of per-tenant partials), so one job
serves every tenant.  Reports that must list every tenant left-join the
small aggregate onto ``brands``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.functions import pct, rnd
from shoplane.functions.vocab import SEGMENT_BOUNDS, SEGMENT_FLOOR

FUNNEL_STAGES = ["Visited", "Added to Cart", "Reached Checkout", "Reached Payment", "Converted"]


def funnel_counts(sessions: DataFrame) -> DataFrame:
    """Per tenant, the five stage counts as columns c1..c5."""
    ap = F.col("abandonment_point")
    conv = F.coalesce(F.col("converted"), F.lit(False))
    return sessions.groupBy("brand_id").agg(
        F.count(F.lit(1)).alias("c1"),
        F.count_if(F.coalesce(F.col("added_to_cart"), F.lit(False))).alias("c2"),
        F.count_if(F.coalesce(ap.isin("Checkout", "Payment Gateway"), F.lit(False)) | conv).alias("c3"),
        F.count_if(F.coalesce(ap == "Payment Gateway", F.lit(False)) | conv).alias("c4"),
        F.count_if(conv).alias("c5"),
    )


def funnel_from_counts(counts: DataFrame, brands: DataFrame) -> DataFrame:
    """Five (stage, count, drop_off_pct) rows per tenant of ``brands``.

    drop-off = 100 (1 - count / prev), prev being the last non-zero count
    among earlier stages (Visited compares with itself).  Tenants without
    sessions get five zero rows.
    """
    per_brand = brands.select("brand_id").join(counts, "brand_id", "left")
    stack = ", ".join(f"'{name}', {i + 1}, coalesce(c{i + 1}, 0L)" for i, name in enumerate(FUNNEL_STAGES))
    long = per_brand.selectExpr("brand_id", f"stack(5, {stack}) as (stage, stage_order, count)")
    earlier = Window.partitionBy("brand_id").orderBy("stage_order").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.coalesce(F.last(F.nullif(F.col("count"), F.lit(0)), ignorenulls=True).over(earlier), F.col("count"))
    drop = F.when(prev > 0, rnd(F.lit(100.0) * (F.lit(1.0) - F.col("count") / prev), 1)).otherwise(F.lit(0.0))
    return long.select(
        "brand_id",
        "stage",
        F.col("stage_order").cast("int").alias("stage_order"),
        F.col("count").cast("bigint").alias("count"),
        drop.alias("drop_off_pct"),
    )


def conversion_funnel(sessions: DataFrame, brands: DataFrame) -> DataFrame:
    """Per tenant, the five-stage funnel with drop-off percentages."""
    return funnel_from_counts(funnel_counts(sessions), brands)


def flag(name: str):
    """A boolean column with null read as false."""
    return F.coalesce(F.col(name), F.lit(False))


def overview_kpis(sessions: DataFrame, brands: DataFrame) -> DataFrame:
    """Per tenant: sessions, four rates in percent (1 dp) and average order value (2 dp)."""
    agg = sessions.groupBy("brand_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(flag("added_to_cart")).alias("_cart"),
        F.count_if(flag("converted")).alias("_conv"),
        F.count_if(flag("return_customer")).alias("_ret"),
        F.count_if(flag("discount_used")).alias("_disc"),
        F.avg(F.when(flag("converted"), F.col("order_value"))).alias("_aov"),
    )
    j = brands.select("brand_id").join(agg, "brand_id", "left")
    n = F.coalesce(F.col("sessions"), F.lit(0))
    return j.select(
        "brand_id",
        n.cast("bigint").alias("sessions"),
        pct(F.col("_cart"), n).alias("cart_add_rate"),
        pct(F.col("_conv"), n).alias("conversion_rate"),
        pct(F.col("_ret"), n).alias("return_customer_rate"),
        pct(F.col("_disc"), n).alias("discount_usage_rate"),
        F.coalesce(rnd(F.col("_aov"), 2), F.lit(0.0)).alias("avg_order_value"),
    )


def channel_conversion(sessions: DataFrame) -> DataFrame:
    """Per tenant and traffic source (as stored): sessions, conversions, rate."""
    agg = sessions.groupBy("brand_id", "traffic_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.coalesce(F.col("converted"), F.lit(False))).alias("conversions"),
    )
    return agg.select(
        "brand_id",
        "traffic_source",
        F.col("sessions").cast("bigint"),
        F.col("conversions").cast("bigint"),
        pct(F.col("conversions"), F.col("sessions")).alias("conversion_rate"),
    )


def revenue_by_category(sessions: DataFrame) -> DataFrame:
    """Converted sessions per tenant and category: mean order value and order count."""
    conv = sessions.where(F.col("converted") & F.col("product_category").isNotNull())
    return conv.groupBy("brand_id", "product_category").agg(
        F.avg("order_value").alias("avg_order_value"),
        F.count("order_value").cast("bigint").alias("orders"),
    )


def order_values(sessions: DataFrame) -> DataFrame:
    """Order values of converted sessions, kept distributed."""
    return sessions.where(F.col("converted") & F.col("order_value").isNotNull()).select(
        "brand_id", "session_id", "order_value"
    )


def discount_lift(ledger: DataFrame, sessions: DataFrame, brands: DataFrame) -> DataFrame:
    """Per tenant: issued and held-out counts and each arm's conversion rate."""
    conv = sessions.select("brand_id", "session_id", F.col("converted").alias("_converted"))
    matched = ledger.select("brand_id", "session_id", "is_holdout").join(
        conv, ["brand_id", "session_id"], "left"
    )
    treated = ~F.col("is_holdout")
    agg = matched.groupBy("brand_id").agg(
        F.count_if(treated).alias("issued"),
        F.count_if(F.col("is_holdout")).alias("holdout"),
        F.count_if(treated & F.col("_converted").isNotNull()).alias("_t_n"),
        F.count_if(treated & F.col("_converted")).alias("_t_c"),
        F.count_if(F.col("is_holdout") & F.col("_converted").isNotNull()).alias("_h_n"),
        F.count_if(F.col("is_holdout") & F.col("_converted")).alias("_h_c"),
    )
    j = brands.select("brand_id").join(agg, "brand_id", "left")
    return j.select(
        "brand_id",
        F.coalesce(F.col("issued"), F.lit(0)).cast("bigint").alias("issued"),
        F.coalesce(F.col("holdout"), F.lit(0)).cast("bigint").alias("holdout"),
        pct(F.col("_t_c"), F.col("_t_n")).alias("treated_conversion_rate"),
        pct(F.col("_h_c"), F.col("_h_n")).alias("holdout_conversion_rate"),
    )


def engagement_metrics(sessions: DataFrame) -> DataFrame:
    """Per session: engagement_score = time x pages, avg_time_per_page = time / (pages + 1)."""
    t = F.col("time_on_site")
    p = F.col("pages_viewed").cast("double")
    return sessions.select(
        "brand_id",
        "session_id",
        (t * p).alias("engagement_score"),
        (t / (p + 1.0)).alias("avg_time_per_page"),
    )


def segment_of(score):
    """Segment name of a (rounded) 0-100 intent score column."""
    expr = None
    for bound, name in SEGMENT_BOUNDS:
        expr = F.when(score >= bound, name) if expr is None else expr.when(score >= bound, name)
    return expr.otherwise(SEGMENT_FLOOR)


def intent_segment(probabilities: DataFrame, prob_col: str = "probability") -> DataFrame:
    """Add ``score`` = 100p rounded half-even to 1 place and its ``segment``."""
    score = rnd(F.col(prob_col) * 100.0, 1)
    return probabilities.withColumn("score", score).withColumn("segment", segment_of(F.col("score")))


def abandonment_breakdown(sessions: DataFrame) -> DataFrame:
    """Per tenant and abandonment point of non-converted sessions: sessions and share (percent, 1 place)."""
    lost = sessions.where(~flag("converted"))
    counts = lost.groupBy("brand_id", "abandonment_point").agg(F.count(F.lit(1)).alias("sessions"))
    per_tenant = Window.partitionBy("brand_id")
    return counts.select(
        "brand_id",
        "abandonment_point",
        F.col("sessions").cast("bigint"),
        pct(F.col("sessions"), F.sum("sessions").over(per_tenant)).alias("share_pct"),
    )


def segment_mix(scored_sessions: DataFrame) -> DataFrame:
    """Per tenant and latest intent segment (``Unscored`` when none): sessions and conversion rate."""
    seg = F.coalesce(F.col("segment"), F.lit("Unscored"))
    agg = scored_sessions.groupBy("brand_id", seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(flag("converted")).alias("_conv")
    )
    return agg.select("brand_id", "segment", F.col("sessions").cast("bigint"),
                      pct(F.col("_conv"), F.col("sessions")).alias("conversion_rate"))


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Per tenant and UTC day of first activity: sessions, cart adders, converters and revenue."""
    from shoplane.functions import utc_date

    return sessions.groupBy("brand_id", utc_date(F.col("first_seen")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count_if(flag("added_to_cart")).cast("bigint").alias("cart_adders"),
        F.count_if(flag("converted")).cast("bigint").alias("converters"),
        F.coalesce(F.sum(F.when(flag("converted"), F.col("order_value"))), F.lit(0.0)).alias("revenue"),
    )


def score_calibration(scored_sessions: DataFrame) -> DataFrame:
    """Per ten-point band of the latest intent score: sessions, mean score and observed conversion (percent)."""
    scored = scored_sessions.where(F.col("score").isNotNull())
    band = F.least(F.floor(F.col("score") / 10.0), F.lit(9)).cast("int") * 10
    agg = scored.groupBy(band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("score").alias("mean_score"),
        F.count_if(flag("converted")).alias("_conv"),
    )
    return agg.select("band_low", F.col("sessions").cast("bigint"), "mean_score",
                      pct(F.col("_conv"), F.col("sessions")).alias("conversion_rate"))
