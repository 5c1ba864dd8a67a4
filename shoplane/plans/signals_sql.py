"""DuckDB statements stating what the signal and cart jobs return (checks of the Spark jobs)."""

from __future__ import annotations

CONSENT_FILTER_SQL = "SELECT signal_id, brand_id, session_id FROM page_signals WHERE consent = '1'"

_FIRST = """(SELECT * FROM page_signals
  QUALIFY row_number() OVER (PARTITION BY page_load_id ORDER BY seq, signal_id) = 1)"""

DEVICE_CLASS_SQL = f"""
SELECT page_load_id, CASE WHEN viewport_width IS NULL THEN NULL WHEN viewport_width < 768 THEN 'mobile'
  WHEN viewport_width < 1024 THEN 'tablet' ELSE 'desktop' END AS device_type
FROM {_FIRST}
"""

TRAFFIC_ATTRIBUTION_SQL = f"""
WITH f AS (
  SELECT page_load_id,
    url_decode(nullif(regexp_extract(url, '[?&]utm_source=([^&#]*)', 1), '')) AS utm,
    nullif(regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1), '') AS host
  FROM {_FIRST})
SELECT page_load_id, CASE WHEN coalesce(utm, '') <> '' THEN lower(utm)
  WHEN host IS NULL THEN 'direct'
  WHEN regexp_matches(lower(host), 'google|bing') THEN 'organic'
  WHEN regexp_matches(lower(host), 'facebook|instagram|tiktok') THEN 'social media'
  ELSE 'referral' END AS traffic_source
FROM f
"""

PAGE_ENGAGEMENT_SQL = """
SELECT signal_id, page_load_id,
  avg(CASE WHEN scrollable_height = 0 THEN 0.0 ELSE least(1.0, scroll_y / scrollable_height) END)
    OVER (PARTITION BY page_load_id ORDER BY seq, signal_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS avg_scroll,
  floor((epoch_us("timestamp") - epoch_us(entered_at)) / 1000)::BIGINT AS ms_on_page
FROM page_signals
"""

CART_LINES_SQL = """
WITH v AS (
  SELECT *, max(CASE WHEN action = 'purchase' THEN (seq, action_id) END)
              OVER (PARTITION BY brand_id, visitor_id) AS lp,
            max(CASE WHEN action = 'remove' THEN (seq, action_id) END)
              OVER (PARTITION BY brand_id, visitor_id, product_id) AS lr
  FROM cart_actions WHERE action IN ('add', 'remove', 'purchase'))
SELECT brand_id, visitor_id, product_id, sum(coalesce(qty, 0))::BIGINT AS qty
FROM v
WHERE action = 'add' AND product_id IS NOT NULL
  AND (lp IS NULL OR (seq, action_id) > lp) AND (lr IS NULL OR (seq, action_id) > lr)
GROUP BY brand_id, visitor_id, product_id
"""

RETURNING_CUSTOMER_FLAG_SQL = """
SELECT action_id, coalesce(bool_or(action = 'purchase') OVER (PARTITION BY brand_id, visitor_id ORDER BY seq, action_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS returning
FROM cart_actions
"""

CART_TOTALS_SQL = f"""
SELECT l.brand_id, l.visitor_id, sum(c.price * l.qty) AS total, sum(l.qty)::BIGINT AS item_count
FROM ({CART_LINES_SQL}) l JOIN catalog c USING (product_id)
GROUP BY l.brand_id, l.visitor_id
"""
