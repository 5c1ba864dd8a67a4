"""DuckDB statements that state what the event-log jobs return.

They are written independently of the Spark code (a sequential
``list_reduce`` fold instead of the closed form, grouped ``arg_max``
instead of windows) and serve as checks of it over the same tables,
registered as views under their table names.
"""

from __future__ import annotations

_VALID_EVENT = """
    session_id IS NOT NULL
    AND coalesce(event_type IN ('page_view', 'add_to_cart', 'remove_from_cart', 'checkout_start',
                                'checkout_step', 'payment_attempt', 'purchase', 'exit_intent'), false)
    AND "timestamp" IS NOT NULL
    AND coalesce(device_type IN ('mobile', 'desktop', 'tablet'), false)
    AND page_url IS NOT NULL
    AND coalesce(cart_value >= 0, true)
    AND coalesce(cart_items >= 0, true)
    AND coalesce(time_on_page >= 0, true)
    AND coalesce(order_value >= 0, true)
    AND coalesce(scroll_depth BETWEEN 0 AND 1, true)
"""

VALIDATE_EVENTS_SQL = """
SELECT event_id, batch_id, received_at,
       len(errs) = 0 AS accepted, errs AS errors
FROM (
  SELECT *, list_filter([
      CASE WHEN session_id IS NULL THEN 'session_id_missing' END,
      CASE WHEN NOT coalesce(event_type IN ('page_view', 'add_to_cart', 'remove_from_cart', 'checkout_start',
                'checkout_step', 'payment_attempt', 'purchase', 'exit_intent'), false) THEN 'event_type_invalid' END,
      CASE WHEN "timestamp" IS NULL THEN 'timestamp_missing' END,
      CASE WHEN NOT coalesce(device_type IN ('mobile', 'desktop', 'tablet'), false) THEN 'device_type_invalid' END,
      CASE WHEN page_url IS NULL THEN 'page_url_missing' END,
      CASE WHEN cart_value < 0 THEN 'cart_value_negative' END,
      CASE WHEN cart_items < 0 THEN 'cart_items_negative' END,
      CASE WHEN time_on_page < 0 THEN 'time_on_page_negative' END,
      CASE WHEN order_value < 0 THEN 'order_value_negative' END,
      CASE WHEN NOT (scroll_depth BETWEEN 0 AND 1) THEN 'scroll_depth_out_of_range' END
    ], lambda x: x IS NOT NULL) AS errs
  FROM shop_events
)
"""

VALIDATE_BATCHES_SQL = f"""
WITH chk AS (SELECT *, ({_VALID_EVENT}) AS ok FROM shop_events)
SELECT batch_id, min(brand_id) AS brand_id,
       bool_and(ok) AND count(DISTINCT session_id) = 1 AS accepted,
       CASE WHEN NOT bool_and(ok) THEN 'invalid event'
            WHEN count(DISTINCT session_id) <> 1 THEN 'mixed sessions' END AS reason,
       CASE WHEN bool_and(ok) AND count(DISTINCT session_id) = 1 THEN count(DISTINCT event_id) ELSE 0 END
         AS accepted_count,
       CASE WHEN bool_and(ok) AND count(DISTINCT session_id) = 1 THEN min(session_id) END AS session_id
FROM chk GROUP BY batch_id
"""

STRIP_URL_QUERY_SQL = """
SELECT event_id, min(split_part(page_url, '?', 1)) AS page_url
FROM shop_events WHERE page_url IS NOT NULL GROUP BY event_id
"""

TIME_OF_DAY_SQL = """
SELECT event_id, min(CASE WHEN h >= 5 AND h < 12 THEN 'morning' WHEN h >= 12 AND h < 17 THEN 'afternoon'
                          WHEN h >= 17 AND h < 21 THEN 'evening' ELSE 'night' END) AS time_of_day
FROM (SELECT event_id, hour(timezone('UTC', "timestamp")) AS h FROM shop_events WHERE "timestamp" IS NOT NULL)
GROUP BY event_id
"""

_COPY_ORDER = """received_at NULLS LAST, batch_id NULLS LAST,
  seq NULLS LAST, session_id NULLS LAST, event_type NULLS LAST, "timestamp" NULLS LAST, time_on_page NULLS LAST,
  page_url NULLS LAST, scroll_depth NULLS LAST, cart_value NULLS LAST, cart_items NULLS LAST, order_value NULLS LAST,
  device_type NULLS LAST, traffic_source NULLS LAST, product_category NULLS LAST, return_customer NULLS LAST,
  discount_code NULLS LAST, brand_id NULLS LAST"""

SCORING_TRIGGERS_SQL = f"""
SELECT event_id, brand_id, session_id, seq, event_type, received_at
FROM shop_events
WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'checkout_start', 'checkout_step', 'payment_attempt', 'purchase')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_COPY_ORDER}) = 1
"""

ACCEPTED_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT c.* FROM (SELECT *, ({_VALID_EVENT}) AS ok FROM shop_events) c
  WHERE c.batch_id IN (
    SELECT batch_id FROM (SELECT batch_id, session_id, ({_VALID_EVENT}) AS ok FROM shop_events)
    GROUP BY batch_id HAVING bool_and(ok) AND count(DISTINCT session_id) = 1)
)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_COPY_ORDER}) = 1
"""

BUILD_SESSIONS_SQL = f"""
WITH acc AS ({ACCEPTED_EVENTS_SQL}),
ordered AS (
  SELECT *,
    row_number() OVER w AS pos,
    coalesce(sum(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END)
             OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pv_before,
    sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)
             OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS purchases_upto,
    sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) OVER (PARTITION BY brand_id, session_id) AS purchases
  FROM acc
  WINDOW w AS (PARTITION BY brand_id, session_id ORDER BY seq, received_at, event_id)
)
SELECT brand_id, session_id,
  arg_max(device_type, pos) AS device_type,
  coalesce(arg_max(traffic_source, pos) FILTER (WHERE traffic_source IS NOT NULL AND traffic_source <> ''),
           'direct') AS traffic_source,
  CASE WHEN hour(timezone('UTC', arg_min("timestamp", pos))) >= 5 AND hour(timezone('UTC', arg_min("timestamp", pos))) < 12 THEN 'morning'
       WHEN hour(timezone('UTC', arg_min("timestamp", pos))) >= 12 AND hour(timezone('UTC', arg_min("timestamp", pos))) < 17 THEN 'afternoon'
       WHEN hour(timezone('UTC', arg_min("timestamp", pos))) >= 17 AND hour(timezone('UTC', arg_min("timestamp", pos))) < 21 THEN 'evening'
       ELSE 'night' END AS time_of_day,
  coalesce(arg_max(return_customer, pos) FILTER (WHERE return_customer IS NOT NULL), false) AS return_customer,
  arg_max(product_category, pos) FILTER (WHERE product_category IS NOT NULL AND product_category <> '')
    AS product_category,
  coalesce(sum(time_on_page), 0) / 60000.0 AS time_on_site,
  count(*) FILTER (WHERE event_type = 'page_view') AS pages_viewed,
  coalesce(arg_max(cart_value, pos) FILTER (WHERE cart_value IS NOT NULL), 0.0) AS cart_value,
  coalesce(arg_max(cart_items, pos) FILTER (WHERE cart_items IS NOT NULL), 0) AS items_in_cart,
  coalesce(list_reduce(list({{'s': scroll_depth, 'n': greatest(pv_before, 1)}} ORDER BY pos)
                         FILTER (WHERE scroll_depth IS NOT NULL),
                       lambda acc, x: (acc * (x.n - 1) + x.s) / x.n, 0.0::DOUBLE), 0.0) AS scroll_depth_avg,
  count(*) FILTER (WHERE event_type = 'exit_intent') AS exit_intent_count,
  count(*) FILTER (WHERE event_type = 'payment_attempt') AS payment_attempts,
  bool_or(event_type = 'add_to_cart') AS added_to_cart,
  bool_or(event_type = 'purchase') AS converted,
  arg_max(order_value, pos) FILTER (WHERE event_type = 'purchase' AND order_value IS NOT NULL) AS order_value,
  CASE max(CASE WHEN purchases_upto = purchases THEN
               CASE WHEN event_type = 'add_to_cart' THEN 1
                    WHEN event_type IN ('checkout_start', 'checkout_step') THEN 2
                    WHEN event_type = 'payment_attempt' THEN 3 ELSE 0 END END)
       WHEN 1 THEN 'Cart' WHEN 2 THEN 'Checkout' WHEN 3 THEN 'Payment Gateway'
       ELSE CASE WHEN max(purchases) > 0 THEN 'None' ELSE 'Product Page' END END AS abandonment_point,
  arg_min("timestamp", pos) AS first_seen,
  arg_max("timestamp", pos) AS last_seen
FROM ordered
GROUP BY brand_id, session_id
"""

SESSION_LATEST_ATTRIBUTES_SQL = f"""
SELECT brand_id, session_id, device_type, traffic_source, return_customer, product_category,
       cart_value, items_in_cart, order_value
FROM ({BUILD_SESSIONS_SQL})
"""

SESSION_COUNTERS_SQL = f"""
SELECT brand_id, session_id, pages_viewed, payment_attempts, exit_intent_count, time_on_site,
       added_to_cart, converted
FROM ({BUILD_SESSIONS_SQL})
"""

SESSION_SCROLL_DEPTH_SQL = f"SELECT brand_id, session_id, scroll_depth_avg FROM ({BUILD_SESSIONS_SQL})"

SESSION_ABANDONMENT_STAGE_SQL = (
    f"SELECT brand_id, session_id, abandonment_point, converted FROM ({BUILD_SESSIONS_SQL})"
)

FUNNEL_FROM_SESSIONS_SQL = """
WITH c AS (
  SELECT b.brand_id,
    count(s.session_id) AS c1,
    count(*) FILTER (WHERE s.added_to_cart) AS c2,
    count(*) FILTER (WHERE s.abandonment_point IN ('Checkout', 'Payment Gateway') OR s.converted) AS c3,
    count(*) FILTER (WHERE s.abandonment_point = 'Payment Gateway' OR s.converted) AS c4,
    count(*) FILTER (WHERE s.converted) AS c5
  FROM brands b LEFT JOIN ({sessions}) s ON s.brand_id = b.brand_id
  GROUP BY b.brand_id
),
l AS (
  SELECT brand_id, 'Visited' AS stage, 1 AS stage_order, c1 AS count, NULL AS prev FROM c
  UNION ALL SELECT brand_id, 'Added to Cart', 2, c2, c1 FROM c
  UNION ALL SELECT brand_id, 'Reached Checkout', 3, c3, CASE WHEN c2 > 0 THEN c2 ELSE c1 END FROM c
  UNION ALL SELECT brand_id, 'Reached Payment', 4, c4,
    CASE WHEN c3 > 0 THEN c3 WHEN c2 > 0 THEN c2 ELSE c1 END FROM c
  UNION ALL SELECT brand_id, 'Converted', 5, c5,
    CASE WHEN c4 > 0 THEN c4 WHEN c3 > 0 THEN c3 WHEN c2 > 0 THEN c2 ELSE c1 END FROM c
)
SELECT brand_id, stage, stage_order::INTEGER AS stage_order, count::BIGINT AS count,
  CASE WHEN coalesce(prev, count) > 0
       THEN round_even(100.0 * (1 - count / coalesce(prev, count)::DOUBLE) * 10, 0) / 10
       ELSE 0.0 END AS drop_off_pct
FROM l
"""

FUNNEL_FROM_EVENTS_SQL = FUNNEL_FROM_SESSIONS_SQL.format(sessions=BUILD_SESSIONS_SQL)

CONVERSION_FUNNEL_SQL = FUNNEL_FROM_SESSIONS_SQL.format(sessions="SELECT * FROM session_state")

APPEND_EVENT_LOG_SQL = f"""
SELECT event_id, batch_id, seq, brand_id, session_id, event_type, "timestamp" AS event_time, received_at,
       CAST(timezone('UTC', received_at) AS DATE) AS event_date, device_type,
       split_part(page_url, '?', 1) AS page_url, traffic_source, cart_value, cart_items, scroll_depth,
       time_on_page, return_customer, order_value, product_category, discount_code
FROM ({ACCEPTED_EVENTS_SQL})
"""

SESSION_SNAPSHOTS_SQL = f"""
WITH acc AS ({ACCEPTED_EVENTS_SQL}),
o AS (
  SELECT *,
    coalesce(sum(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END)
             OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pv_before,
    sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)
             OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS purchases_upto
  FROM acc
  WINDOW w AS (PARTITION BY brand_id, session_id ORDER BY seq, received_at, event_id)
),
r AS (
  SELECT *,
    list(CASE WHEN scroll_depth IS NOT NULL THEN {{'s': scroll_depth, 'n': greatest(pv_before, 1)}} END)
      OVER (PARTITION BY brand_id, session_id ORDER BY seq, received_at, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS samples,
    max(CASE WHEN event_type = 'add_to_cart' THEN 1 WHEN event_type IN ('checkout_start', 'checkout_step') THEN 2
             WHEN event_type = 'payment_attempt' THEN 3 ELSE 0 END)
      OVER (PARTITION BY brand_id, session_id, purchases_upto ORDER BY seq, received_at, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stage_rank
  FROM o
)
SELECT event_id, seq, brand_id, session_id, device_type,
  coalesce(last_value(nullif(traffic_source, '') IGNORE NULLS) OVER w, 'direct') AS traffic_source,
  CASE WHEN hour(timezone('UTC', first_value("timestamp") OVER w)) >= 5
        AND hour(timezone('UTC', first_value("timestamp") OVER w)) < 12 THEN 'morning'
       WHEN hour(timezone('UTC', first_value("timestamp") OVER w)) >= 12
        AND hour(timezone('UTC', first_value("timestamp") OVER w)) < 17 THEN 'afternoon'
       WHEN hour(timezone('UTC', first_value("timestamp") OVER w)) >= 17
        AND hour(timezone('UTC', first_value("timestamp") OVER w)) < 21 THEN 'evening'
       ELSE 'night' END AS time_of_day,
  coalesce(last_value(return_customer IGNORE NULLS) OVER w, false) AS return_customer,
  last_value(nullif(product_category, '') IGNORE NULLS) OVER w AS product_category,
  coalesce(sum(time_on_page) OVER w, 0) / 60000.0 AS time_on_site,
  sum(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) OVER w AS pages_viewed,
  coalesce(last_value(cart_value IGNORE NULLS) OVER w, 0.0) AS cart_value,
  coalesce(last_value(cart_items IGNORE NULLS) OVER w, 0) AS items_in_cart,
  list_reduce(list_filter(samples, lambda x: x IS NOT NULL),
              lambda acc, x: (acc * (x.n - 1) + x.s) / x.n, 0.0::DOUBLE) AS scroll_depth_avg,
  sum(CASE WHEN event_type = 'exit_intent' THEN 1 ELSE 0 END) OVER w AS exit_intent_count,
  sum(CASE WHEN event_type = 'payment_attempt' THEN 1 ELSE 0 END) OVER w AS payment_attempts,
  bool_or(event_type = 'add_to_cart') OVER w AS added_to_cart,
  purchases_upto > 0 AS converted,
  last_value(CASE WHEN event_type = 'purchase' THEN order_value END IGNORE NULLS) OVER w AS order_value,
  CASE stage_rank WHEN 1 THEN 'Cart' WHEN 2 THEN 'Checkout' WHEN 3 THEN 'Payment Gateway'
       ELSE CASE WHEN purchases_upto > 0 THEN 'None' ELSE 'Product Page' END END AS abandonment_point,
  first_value("timestamp") OVER w AS first_seen,
  "timestamp" AS last_seen
FROM r
WINDOW w AS (PARTITION BY brand_id, session_id ORDER BY seq, received_at, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
