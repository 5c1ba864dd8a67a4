"""DuckDB statements stating what the stored-table jobs return (checks of the Spark jobs)."""

from __future__ import annotations

from shoplane.operators.discounts import DEFAULT_SALT
from shoplane.plans.events_sql import ACCEPTED_EVENTS_SQL

OVERVIEW_KPIS_SQL = """
WITH a AS (
  SELECT brand_id, count(*) AS n,
    count(*) FILTER (WHERE added_to_cart) AS cart, count(*) FILTER (WHERE converted) AS conv,
    count(*) FILTER (WHERE return_customer) AS ret, count(*) FILTER (WHERE discount_used) AS disc,
    avg(order_value) FILTER (WHERE converted) AS aov
  FROM session_state GROUP BY brand_id)
SELECT b.brand_id, coalesce(a.n, 0)::BIGINT AS sessions,
  coalesce(round_even(100.0 * a.cart / a.n * 10, 0) / 10, 0.0) AS cart_add_rate,
  coalesce(round_even(100.0 * a.conv / a.n * 10, 0) / 10, 0.0) AS conversion_rate,
  coalesce(round_even(100.0 * a.ret / a.n * 10, 0) / 10, 0.0) AS return_customer_rate,
  coalesce(round_even(100.0 * a.disc / a.n * 10, 0) / 10, 0.0) AS discount_usage_rate,
  coalesce(round_even(a.aov * 100, 0) / 100, 0.0) AS avg_order_value
FROM brands b LEFT JOIN a USING (brand_id)
"""

CHANNEL_CONVERSION_SQL = """
SELECT brand_id, traffic_source, count(*)::BIGINT AS sessions,
  (count(*) FILTER (WHERE converted))::BIGINT AS conversions,
  round_even(100.0 * count(*) FILTER (WHERE converted) / count(*) * 10, 0) / 10 AS conversion_rate
FROM session_state GROUP BY brand_id, traffic_source
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT brand_id, product_category, avg(order_value) AS avg_order_value, count(order_value)::BIGINT AS orders
FROM session_state WHERE converted AND product_category IS NOT NULL GROUP BY brand_id, product_category
"""

ORDER_VALUES_SQL = """
SELECT brand_id, session_id, order_value FROM session_state WHERE converted AND order_value IS NOT NULL
"""

DISCOUNT_LIFT_SQL = """
WITH m AS (
  SELECT l.brand_id, l.is_holdout, s.converted
  FROM discount_ledger l LEFT JOIN session_state s ON s.brand_id = l.brand_id AND s.session_id = l.session_id),
a AS (
  SELECT brand_id, count(*) FILTER (WHERE NOT is_holdout) AS issued, count(*) FILTER (WHERE is_holdout) AS holdout,
    count(converted) FILTER (WHERE NOT is_holdout) AS tn, count(*) FILTER (WHERE NOT is_holdout AND converted) AS tc,
    count(converted) FILTER (WHERE is_holdout) AS hn, count(*) FILTER (WHERE is_holdout AND converted) AS hc
  FROM m GROUP BY brand_id)
SELECT b.brand_id, coalesce(a.issued, 0)::BIGINT AS issued, coalesce(a.holdout, 0)::BIGINT AS holdout,
  CASE WHEN coalesce(a.tn, 0) > 0 THEN round_even(100.0 * a.tc / a.tn * 10, 0) / 10 ELSE 0.0 END
    AS treated_conversion_rate,
  CASE WHEN coalesce(a.hn, 0) > 0 THEN round_even(100.0 * a.hc / a.hn * 10, 0) / 10 ELSE 0.0 END
    AS holdout_conversion_rate
FROM brands b LEFT JOIN a USING (brand_id)
"""

ENGAGEMENT_METRICS_SQL = """
SELECT brand_id, session_id, time_on_site * pages_viewed AS engagement_score,
       time_on_site / (pages_viewed + 1) AS avg_time_per_page
FROM session_state
"""

INTENT_SEGMENT_SQL = """
SELECT score_id, s AS score,
  CASE WHEN s >= 70 THEN 'High Intent' WHEN s >= 40 THEN 'Medium' WHEN s >= 20 THEN 'Low' ELSE 'Bounce Risk' END
    AS segment
FROM (SELECT score_id, round_even(score / 100.0 * 100.0 * 10, 0) / 10 AS s FROM intent_scores)
"""

LATEST_SCORE_SQL = """
SELECT brand_id, session_id, score_id, score, segment, created_at FROM intent_scores
QUALIFY row_number() OVER (PARTITION BY brand_id, session_id ORDER BY created_at DESC, score_id DESC) = 1
"""

SESSIONS_WITH_LATEST_SCORE_SQL = f"""
SELECT s.brand_id, s.session_id, s.last_seen, l.score, l.segment, l.created_at AS scored_at
FROM session_state s LEFT JOIN ({LATEST_SCORE_SQL}) l ON l.brand_id = s.brand_id AND l.session_id = s.session_id
"""

SESSION_LOOKUP_SQL = """
SELECT r.brand_id, r.session_id, s.session_id IS NOT NULL AS found
FROM (SELECT DISTINCT brand_id, session_id FROM intent_scores) r
LEFT JOIN (SELECT DISTINCT brand_id, session_id FROM session_state) s
  ON s.brand_id = r.brand_id AND s.session_id = r.session_id
"""

BRAND_POLICIES_SQL = """
SELECT brand_id, name, coalesce(discount_score_threshold, 40.0) AS score_threshold,
  coalesce(discount_min_cart_value, 0.0) AS min_cart_value, coalesce(discount_max_pct, 15.0) AS max_pct
FROM brands
"""

_HOLDOUT = "(('0x' || substr(md5('holdout:' || {b} || ':' || {s}), 1, 8))::BIGINT / 4294967296.0 < 0.10)"

HOLDOUT_ASSIGNMENT_SQL = f"""
SELECT brand_id, session_id, {_HOLDOUT.format(b='brand_id', s='session_id')} AS is_holdout FROM session_state
"""

DISCOUNT_DECISIONS_SQL = f"""
WITH l AS ({LATEST_SCORE_SQL}),
p AS ({BRAND_POLICIES_SQL}),
j AS (
  SELECT s.brand_id, s.session_id, s.cart_value, s.return_customer, l.score, l.created_at,
    coalesce(p.score_threshold, 40.0) AS thr, coalesce(p.min_cart_value, 0.0) AS mn, coalesce(p.max_pct, 15.0) AS mx,
    EXISTS (SELECT 1 FROM discount_ledger d WHERE d.brand_id = s.brand_id AND d.session_id = s.session_id) AS used,
    {_HOLDOUT.format(b='s.brand_id', s='s.session_id')} AS held
  FROM session_state s
  LEFT JOIN l ON l.brand_id = s.brand_id AND l.session_id = s.session_id
  LEFT JOIN p ON p.brand_id = s.brand_id),
r AS (
  SELECT *, CASE WHEN score IS NULL THEN 'No score yet'
    WHEN used THEN 'Discount already issued for this session'
    WHEN score >= thr THEN 'Score above discount threshold'
    WHEN coalesce(cart_value, 0) <= mn THEN 'Cart value below brand minimum'
    WHEN held THEN 'Holdout group (control, no intervention shown)'
    ELSE 'Eligible: low score + cart value above brand minimum' END AS reason
  FROM j)
SELECT brand_id, session_id, reason LIKE 'Eligible%' AS issued, reason, reason LIKE 'Holdout%' AS is_holdout,
  CASE WHEN reason LIKE 'Eligible%' OR reason LIKE 'Holdout%'
       THEN least(10.0 + CASE WHEN return_customer THEN 5.0 ELSE 0.0 END, mx) END AS pct,
  CASE WHEN reason LIKE 'Eligible%' THEN created_at + INTERVAL 2 HOUR END AS expires_at,
  CASE WHEN reason LIKE 'Eligible%' THEN 'DSC-' || upper(substr(sha256('{DEFAULT_SALT}' || ':' || brand_id || ':' || session_id), 1, 8)) END
    AS code
FROM r
"""

DISCOUNT_ONCE_PER_SESSION_SQL = f"""
WITH p AS ({BRAND_POLICIES_SQL}),
q AS (
  SELECT i.score_id, i.brand_id, i.session_id, i.created_at,
    (i.score < coalesce(p.score_threshold, 40.0) AND coalesce(s.cart_value, 0) > coalesce(p.min_cart_value, 0.0)) AS ok,
    EXISTS (SELECT 1 FROM discount_ledger d WHERE d.brand_id = i.brand_id AND d.session_id = i.session_id) AS used
  FROM intent_scores i
  JOIN session_state s ON s.brand_id = i.brand_id AND s.session_id = i.session_id
  LEFT JOIN p ON p.brand_id = i.brand_id),
f AS (
  SELECT *, min(CASE WHEN ok THEN (created_at, score_id) END) OVER (PARTITION BY brand_id, session_id) AS fe FROM q)
SELECT score_id, brand_id, session_id,
  CASE WHEN used THEN 'already_issued'
       WHEN fe IS NULL OR (created_at, score_id) < fe THEN 'not_eligible'
       WHEN (created_at, score_id) = fe THEN 'recorded'
       ELSE 'already_issued' END AS outcome
FROM f
"""

APPLY_DISCOUNT_FLAGS_SQL = """
SELECT s.brand_id, s.session_id,
  s.discount_used OR EXISTS (SELECT 1 FROM discount_ledger d WHERE d.brand_id = s.brand_id
                              AND d.session_id = s.session_id AND NOT d.is_holdout) AS discount_used
FROM session_state s
"""

COUPON_TERMS_SQL = f"""
WITH l AS ({LATEST_SCORE_SQL}), p AS ({BRAND_POLICIES_SQL})
SELECT s.brand_id, s.session_id,
  least(10.0 + CASE WHEN s.return_customer THEN 5.0 ELSE 0.0 END, coalesce(p.max_pct, 15.0)) AS pct,
  {_HOLDOUT.format(b='s.brand_id', s='s.session_id')} AS is_holdout,
  CASE WHEN {_HOLDOUT.format(b='s.brand_id', s='s.session_id')} THEN ''
       ELSE 'DSC-' || upper(substr(sha256('{DEFAULT_SALT}' || ':' || s.brand_id || ':' || s.session_id), 1, 8)) END AS code,
  l.created_at + INTERVAL 2 HOUR AS expires_at
FROM session_state s JOIN l ON l.brand_id = s.brand_id AND l.session_id = s.session_id
LEFT JOIN p ON p.brand_id = s.brand_id
"""

DISCOUNT_REPLAY_SQL = f"""
WITH acc AS ({ACCEPTED_EVENTS_SQL}),
p AS ({BRAND_POLICIES_SQL}),
req AS (
  SELECT i.* FROM intent_scores i
  WHERE EXISTS (SELECT 1 FROM shop_events e WHERE e.brand_id = i.brand_id AND e.session_id = i.session_id)),
st AS (
  SELECT r.score_id, r.brand_id, r.session_id, r.score, r.created_at,
    coalesce((SELECT arg_max(a.cart_value, (a.seq, a.received_at, a.event_id)) FROM acc a
              WHERE a.brand_id = r.brand_id AND a.session_id = r.session_id AND a.received_at <= r.created_at
                AND a.cart_value IS NOT NULL), 0.0) AS cart_value,
    coalesce((SELECT arg_max(a.return_customer, (a.seq, a.received_at, a.event_id)) FROM acc a
              WHERE a.brand_id = r.brand_id AND a.session_id = r.session_id AND a.received_at <= r.created_at
                AND a.return_customer IS NOT NULL), false) AS return_customer
  FROM req r),
e AS (
  SELECT st.*, coalesce(p.score_threshold, 40.0) AS thr, coalesce(p.min_cart_value, 0.0) AS mn,
    coalesce(p.max_pct, 15.0) AS mx,
    (st.score < coalesce(p.score_threshold, 40.0) AND st.cart_value > coalesce(p.min_cart_value, 0.0)) AS ok
  FROM st LEFT JOIN p ON p.brand_id = st.brand_id),
f AS (SELECT *, min(CASE WHEN ok THEN (created_at, score_id) END) OVER (PARTITION BY brand_id, session_id) AS fe FROM e),
r AS (
  SELECT *, CASE WHEN fe IS NOT NULL AND (created_at, score_id) > fe THEN 'Discount already issued for this session'
    WHEN score >= thr THEN 'Score above discount threshold'
    WHEN cart_value <= mn THEN 'Cart value below brand minimum'
    WHEN {_HOLDOUT.format(b='brand_id', s='session_id')} THEN 'Holdout group (control, no intervention shown)'
    ELSE 'Eligible: low score + cart value above brand minimum' END AS reason
  FROM f)
SELECT score_id, brand_id, session_id, reason LIKE 'Eligible%' AS issued, reason, reason LIKE 'Holdout%' AS is_holdout,
  CASE WHEN reason LIKE 'Eligible%' OR reason LIKE 'Holdout%'
       THEN least(10.0 + CASE WHEN return_customer THEN 5.0 ELSE 0.0 END, mx) END AS pct
FROM r
"""

_BUSIEST = "(SELECT brand_id FROM session_state GROUP BY brand_id ORDER BY count(*) DESC, brand_id LIMIT 1)"

TENANT_SCAN_SQL = f"SELECT * FROM session_state WHERE brand_id = {_BUSIEST}"

SESSION_PAGE_SQL = f"""
WITH l AS ({LATEST_SCORE_SQL}),
s AS (
  SELECT s.session_id, s.last_seen, l.score, l.segment, l.created_at AS scored_at,
    row_number() OVER (ORDER BY s.last_seen DESC NULLS LAST, s.session_id) AS position,
    count(*) OVER () AS total
  FROM session_state s LEFT JOIN l ON l.brand_id = s.brand_id AND l.session_id = s.session_id
  WHERE s.brand_id = {_BUSIEST})
SELECT session_id, position, last_seen, score, segment, scored_at, total FROM s WHERE position <= 100
"""

ABANDONMENT_BREAKDOWN_SQL = """
SELECT brand_id, abandonment_point, count(*)::BIGINT AS sessions,
  round_even(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY brand_id) * 10, 0) / 10 AS share_pct
FROM session_state WHERE NOT coalesce(converted, false) GROUP BY brand_id, abandonment_point
"""

SEGMENT_MIX_SQL = f"""
SELECT s.brand_id, coalesce(l.segment, 'Unscored') AS segment, count(*)::BIGINT AS sessions,
  round_even(100.0 * count(*) FILTER (WHERE s.converted) / count(*) * 10, 0) / 10 AS conversion_rate
FROM session_state s LEFT JOIN ({LATEST_SCORE_SQL}) l ON l.brand_id = s.brand_id AND l.session_id = s.session_id
GROUP BY s.brand_id, coalesce(l.segment, 'Unscored')
"""

DAILY_SESSIONS_SQL = """
SELECT brand_id, CAST(timezone('UTC', first_seen) AS DATE) AS day, count(*)::BIGINT AS sessions,
  (count(*) FILTER (WHERE added_to_cart))::BIGINT AS cart_adders,
  (count(*) FILTER (WHERE converted))::BIGINT AS converters,
  coalesce(sum(order_value) FILTER (WHERE converted), 0.0) AS revenue
FROM session_state GROUP BY brand_id, CAST(timezone('UTC', first_seen) AS DATE)
"""

SCORE_CALIBRATION_SQL = f"""
SELECT (least(floor(l.score / 10.0), 9) * 10)::INTEGER AS band_low, count(*)::BIGINT AS sessions,
  avg(l.score) AS mean_score,
  round_even(100.0 * count(*) FILTER (WHERE s.converted) / count(*) * 10, 0) / 10 AS conversion_rate
FROM session_state s JOIN ({LATEST_SCORE_SQL}) l ON l.brand_id = s.brand_id AND l.session_id = s.session_id
GROUP BY 1
"""
