"""Browser signals and storefront cart actions, re-aimed from client code to batch jobs.

Per-page-load "first signal" values use a grouped ``min_by`` (partial
aggregation, so a page load with very many samples is reduced map-side).
Cart lines and the returning flag are grouped maxima and minima of the
action key joined back on keys; the running scroll of a page load is a
two-level chunked scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_ACTIONS = ["add", "remove", "purchase"]
MOBILE_MAX_WIDTH = 768
TABLET_MAX_WIDTH = 1024
ORGANIC_HOSTS = "google|bing"
SOCIAL_HOSTS = "facebook|instagram|tiktok"


def consent_filter(signals: DataFrame) -> DataFrame:
    """Signals captured with consent exactly ``1``; each row is judged on its own consent."""
    return signals.where(F.col("consent") == "1").select("signal_id", "brand_id", "session_id")


def _first_signal(signals: DataFrame, *cols: str) -> DataFrame:
    first = signals.groupBy("page_load_id").agg(
        F.min_by(F.struct(*cols), F.struct("seq", "signal_id")).alias("f")
    )
    return first.select("page_load_id", *[F.col(f"f.{c}").alias(c) for c in cols])


def device_of_width(width: Column) -> Column:
    """``mobile`` below 768 px, ``tablet`` below 1024, else ``desktop``; null stays null."""
    return (
        F.when(width.isNull(), F.lit(None).cast("string"))
        .when(width < MOBILE_MAX_WIDTH, "mobile")
        .when(width < TABLET_MAX_WIDTH, "tablet")
        .otherwise("desktop")
    )


def device_class(signals: DataFrame) -> DataFrame:
    """Device class of each page load from its first signal's viewport width."""
    first = _first_signal(signals, "viewport_width")
    return first.select("page_load_id", device_of_width(F.col("viewport_width")).alias("device_type"))


def source_of(url: Column, referrer: Column) -> Column:
    """UTM tag first (percent-decoded, lower-cased), else the referrer host's class."""
    utm = F.try_url_decode(F.try_parse_url(url, F.lit("QUERY"), F.lit("utm_source")))
    host = F.try_parse_url(referrer, F.lit("HOST"))
    return (
        F.when(F.coalesce(utm, F.lit("")) != "", F.lower(utm))
        .when(F.coalesce(host, F.lit("")) == "", "direct")
        .when(F.lower(host).rlike(ORGANIC_HOSTS), "organic")
        .when(F.lower(host).rlike(SOCIAL_HOSTS), "social media")
        .otherwise("referral")
    )


def traffic_attribution(signals: DataFrame) -> DataFrame:
    """Traffic source of each page load from its first signal's URL and referrer."""
    first = _first_signal(signals, "url", "referrer")
    return first.select("page_load_id", source_of(F.col("url"), F.col("referrer")).alias("traffic_source"))


PAGE_CHUNK = 65_536


def page_engagement(signals: DataFrame, chunk: int = PAGE_CHUNK) -> DataFrame:
    """Per sample: the page load's running mean scroll depth and ms since page entry.

    The running mean is a two-level scan: sums and counts per ``seq`` chunk
    are prefix-summed over a page load's chunks, and the running part inside
    a chunk is a window over that chunk only, so one page load with a very
    large number of samples is spread over many tasks.
    """
    depth = F.when(F.col("scrollable_height") == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.col("scroll_y") / F.col("scrollable_height"))
    )
    rows = signals.select("signal_id", "page_load_id", "seq", "timestamp", "entered_at", depth.alias("_d"),
                          F.floor(F.col("seq") / chunk).alias("_chunk"))
    per_chunk = rows.groupBy("page_load_id", "_chunk").agg(F.sum("_d").alias("_s"), F.count("_d").alias("_c"))
    before = Window.partitionBy("page_load_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        "page_load_id", "_chunk",
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_s_off"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_c_off"),
    )
    w = Window.partitionBy("page_load_id", "_chunk").orderBy("seq", "signal_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    j = rows.join(offsets, ["page_load_id", "_chunk"])
    mean = (F.col("_s_off") + F.sum("_d").over(w)) / (F.col("_c_off") + F.count("_d").over(w))
    return j.select(
        "signal_id",
        "page_load_id",
        mean.alias("avg_scroll"),
        F.floor((F.unix_micros("timestamp") - F.unix_micros("entered_at")) / 1000).cast("bigint").alias("ms_on_page"),
    )


def _action_key() -> Column:
    return F.struct("seq", "action_id")


def cart_lines(actions: DataFrame) -> DataFrame:
    """Current (brand, visitor, product) quantities: adds accumulate, a removal deletes the
    line, a purchase empties the cart.

    The last purchase of each visitor and the last removal of each line are
    grouped maxima of the action key; adds after both are then summed.  All
    steps aggregate map-side, and the joins back are on keys, so adaptive
    execution can split a very busy visitor across tasks.
    """
    valid = actions.where(F.col("action").isin(VALID_ACTIONS))
    key = _action_key()
    purchases = valid.where(F.col("action") == "purchase").groupBy("brand_id", "visitor_id").agg(
        F.max(key).alias("_last_purchase")
    )
    removals = valid.where((F.col("action") == "remove") & F.col("product_id").isNotNull()).groupBy(
        "brand_id", "visitor_id", "product_id"
    ).agg(F.max(key).alias("_last_remove"))
    adds = valid.where((F.col("action") == "add") & F.col("product_id").isNotNull()).withColumn("_key", key)
    marked = adds.join(purchases, ["brand_id", "visitor_id"], "left").join(
        removals, ["brand_id", "visitor_id", "product_id"], "left"
    )
    after_reset = F.coalesce(F.col("_key") > F.col("_last_purchase"), F.lit(True)) & F.coalesce(
        F.col("_key") > F.col("_last_remove"), F.lit(True)
    )
    return marked.where(after_reset).groupBy("brand_id", "visitor_id", "product_id").agg(
        F.sum(F.coalesce(F.col("qty"), F.lit(0))).cast("bigint").alias("qty")
    )


def returning_customer_flag(actions: DataFrame) -> DataFrame:
    """True from the visitor's first purchase on, that purchase included.

    The first purchase key per visitor is a grouped minimum joined back on
    the visitor key (no per-visitor sort).
    """
    key = _action_key()
    first = actions.where(F.col("action") == "purchase").groupBy("brand_id", "visitor_id").agg(
        F.min(key).alias("_first_purchase")
    )
    j = actions.withColumn("_key", key).join(first, ["brand_id", "visitor_id"], "left")
    return j.select("action_id", F.coalesce(F.col("_key") >= F.col("_first_purchase"), F.lit(False)).alias("returning"))


def cart_totals(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Value and item count of each visitor's current cart; unknown products are dropped."""
    priced = lines.join(catalog.select("product_id", "price"), "product_id", "inner")
    return priced.groupBy("brand_id", "visitor_id").agg(
        F.sum(F.col("price") * F.col("qty")).alias("total"),
        F.sum("qty").cast("bigint").alias("item_count"),
    )
