"""DuckDB statements stating what the history and survey jobs return (checks of the Spark jobs)."""

from __future__ import annotations

CUSTOMERS = "(SELECT * FROM session_history QUALIFY row_number() OVER (PARTITION BY Customer_ID) = 1)"

READ_SESSION_HISTORY_SQL = f"""
SELECT Customer_ID, Age, nullif(Gender, '') AS Gender, nullif(Location, '') AS Location,
  nullif(Device_Type, '') AS Device_Type, nullif(Traffic_Source, '') AS Traffic_Source, Session_Count, Pages_Viewed,
  Time_Spent_on_Site, nullif(Time_of_Day, '') AS Time_of_Day, nullif(Product_Category, '') AS Product_Category,
  nullif(Product_Category_2, '') AS Product_Category_2, nullif(Payment_Method, '') AS Payment_Method,
  nullif(Added_to_Cart, '') AS Added_to_Cart, Items_in_Cart, nullif(Discount_Code_Used, '') AS Discount_Code_Used,
  nullif(Return_Customer, '') AS Return_Customer, nullif(Abandonment_Point, '') AS Abandonment_Point, Order_Value,
  nullif(Converted, '') AS Converted
FROM {CUSTOMERS}
"""

READ_BRAND_SURVEY_SQL = "SELECT * FROM brand_survey"

CATEGORY_PRICE_PROXY_SQL = f"""
WITH r AS (
  SELECT lower(Product_Category) AS category,
    Order_Value / CASE WHEN Items_in_Cart < 1 THEN 1.0 ELSE Items_in_Cart END AS ratio
  FROM {CUSTOMERS} WHERE Converted = 'Yes')
SELECT category, false AS is_overall, avg(ratio) AS price_per_item FROM r GROUP BY category
UNION ALL SELECT NULL, true, avg(ratio) FROM r
"""

IMPUTE_CART_VALUE_SQL = f"""
WITH p AS ({CATEGORY_PRICE_PROXY_SQL})
SELECT h.Customer_ID,
  CASE WHEN h.Added_to_Cart = 'Yes' THEN
    round_even(coalesce(h.Items_in_Cart, 0) * coalesce(c.price_per_item, (SELECT price_per_item FROM p WHERE is_overall))
               * 100, 0) / 100
  ELSE 0.0 END AS cart_value
FROM {CUSTOMERS} h LEFT JOIN p c ON NOT c.is_overall AND c.category = lower(h.Product_Category)
"""

NORMALIZE_HISTORY_SQL = f"""
SELECT 'seed_' || h.Customer_ID AS session_id, lower(Device_Type) AS device_type,
  lower(Traffic_Source) AS traffic_source, lower(Time_of_Day) AS time_of_day,
  lower(Product_Category) AS product_category, coalesce(Return_Customer = 'Yes', false) AS return_customer,
  coalesce(Discount_Code_Used = 'Yes', false) AS discount_used, coalesce(Added_to_Cart = 'Yes', false) AS added_to_cart,
  coalesce(Converted = 'Yes', false) AS converted, trunc(coalesce(Items_in_Cart, 0))::BIGINT AS items_in_cart,
  i.cart_value, Time_Spent_on_Site AS time_on_site, Pages_Viewed AS pages_viewed, Order_Value AS order_value,
  coalesce(Abandonment_Point, 'None') AS abandonment_point, 0.0 AS scroll_depth_avg,
  0::BIGINT AS exit_intent_count, 0::BIGINT AS payment_attempts
FROM {CUSTOMERS} h JOIN ({IMPUTE_CART_VALUE_SQL}) i USING (Customer_ID)
"""

CLEAN_SESSIONS_SQL = f"""
SELECT * REPLACE (coalesce(Items_in_Cart, 0.0) AS Items_in_Cart,
                  coalesce(Product_Category_2, 'No Second Category') AS Product_Category_2),
  (Converted = 'Yes')::INTEGER AS Converted_bin, (Return_Customer = 'Yes')::INTEGER AS Return_bin,
  (Discount_Code_Used = 'Yes')::INTEGER AS Discount_bin, (Added_to_Cart = 'Yes')::INTEGER AS Cart_bin,
  Time_Spent_on_Site * Pages_Viewed AS Engagement_Score, Time_Spent_on_Site / (Pages_Viewed + 1) AS Avg_Time_Per_Page
FROM {CUSTOMERS}
"""

MISSINGNESS_AUDIT_SQL = f"""
WITH h AS {CUSTOMERS}
SELECT 'items_null' AS metric, count(*) FILTER (WHERE Items_in_Cart IS NULL)::BIGINT AS value FROM h
UNION ALL SELECT 'no_cart', count(*) FILTER (WHERE Added_to_Cart = 'No') FROM h
UNION ALL SELECT 'items_null_not_no_cart',
  count(*) FILTER (WHERE Items_in_Cart IS NULL AND NOT coalesce(Added_to_Cart = 'No', false)) FROM h
UNION ALL SELECT 'order_null', count(*) FILTER (WHERE Order_Value IS NULL) FROM h
UNION ALL SELECT 'not_converted', count(*) FILTER (WHERE Converted = 'No') FROM h
UNION ALL SELECT 'order_null_mismatch',
  count(*) FILTER (WHERE (Order_Value IS NULL) <> coalesce(Converted = 'No', false)) FROM h
UNION ALL SELECT 'category2_null', count(*) FILTER (WHERE Product_Category_2 IS NULL) FROM h
"""

CATEGORY_HYGIENE_AUDIT_SQL = f"""
WITH l AS (
  UNPIVOT (SELECT Device_Type, Traffic_Source, Location, Product_Category, Payment_Method, Time_of_Day
           FROM {CUSTOMERS})
  ON Device_Type, Traffic_Source, Location, Product_Category, Payment_Method, Time_of_Day
  INTO NAME column_name VALUE v)
SELECT column_name, count(DISTINCT v) AS distinct_raw, count(DISTINCT lower(v)) AS distinct_lower,
  count(DISTINCT regexp_replace(v, '^\\s+|\\s+$', '', 'g')) AS distinct_stripped,
  count(DISTINCT lower(v)) < count(DISTINCT v) AS casing_issue,
  count(DISTINCT regexp_replace(v, '^\\s+|\\s+$', '', 'g')) < count(DISTINCT v) AS whitespace_issue
FROM l WHERE v IS NOT NULL GROUP BY column_name
"""

CLASS_BALANCE_SQL = f"""
WITH a AS (SELECT count(*) AS n, count(*) FILTER (WHERE Converted = 'Yes') AS pos FROM {CUSTOMERS})
SELECT n::BIGINT AS n, pos::BIGINT AS positives, pos / n::DOUBLE AS positive_rate,
  greatest(pos / n::DOUBLE, 1 - pos / n::DOUBLE) AS majority_baseline,
  (n - pos) / greatest(pos, 1)::DOUBLE AS pos_weight,
  CASE WHEN pos > 0 THEN n / (2.0 * pos) END AS weight_positive,
  CASE WHEN n - pos > 0 THEN n / (2.0 * (n - pos)) END AS weight_negative
FROM a
"""

CATEGORY_CROSSTAB_SQL = f"""
SELECT Traffic_Source AS row_value, Converted AS col_value, count(*)::BIGINT AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY Traffic_Source) AS row_share
FROM {CUSTOMERS} GROUP BY Traffic_Source, Converted
"""

_NUM = ["Age", "Session_Count", "Pages_Viewed", "Time_Spent_on_Site", "Items_in_Cart", "Order_Value"]

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
        AND var_pop({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) > 0
        AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) > 0
       THEN corr({a}, {b}) END AS corr,
  count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS n
FROM {CUSTOMERS}"""
    for a in _NUM
    for b in _NUM
)

_TRAFFIC = ["direct", "email", "organic", "paid search", "referral", "social media"]
_NORM = "lower(regexp_replace(coalesce(traffic_source, 'unknown'), '^\\s+|\\s+$', '', 'g'))"

ONE_HOT_FIXED_SQL = (
    "SELECT brand_id, session_id, ["
    + ", ".join(f"CASE WHEN {_NORM} = '{v}' THEN 1.0 ELSE 0.0 END" for v in _TRAFFIC)
    + "] AS indicators FROM session_state"
)

ONE_HOT_OBSERVED_SQL = f"""
WITH h AS {CUSTOMERS},
lv AS (SELECT DISTINCT Device_Type AS level FROM h WHERE Device_Type IS NOT NULL)
SELECT h.Customer_ID, lv.level, coalesce((h.Device_Type = lv.level)::INTEGER, 0) AS indicator
FROM h, lv
"""

_TIERS = {
    "gmv": ["<$10K/mo", "$10K-50K/mo", "$50K-200K/mo", "$200K-1M/mo", "$1M-5M/mo", ">$5M/mo"],
    "orders": ["<100/mo", "100-500/mo", "500-2,000/mo", "2,000-10,000/mo", "10,000+/mo"],
    "team": ["1-5", "6-15", "16-50", "51-200", "200+"],
}


def _case(col: str, tiers: list[str]) -> str:
    return "CASE " + " ".join(f"WHEN {col} = '{t}' THEN {i}" for i, t in enumerate(tiers)) + " END"


BRAND_ORDINAL_FEATURES_SQL = f"""
SELECT brand_id, ({_case('gmv_tier', _TIERS['gmv'])})::INTEGER AS gmv_code,
  ({_case('monthly_orders', _TIERS['orders'])})::INTEGER AS orders_code,
  ({_case('team_size', _TIERS['team'])})::INTEGER AS team_code,
  cart_abandonment_rate::DOUBLE AS abandonment, current_tool_sophistication::DOUBLE AS sophistication,
  coalesce(pricing_preference = 'Revenue Share', false)::INTEGER AS revenue_share
FROM brand_survey
"""

_H = "('0x' || substr(md5('42:' || Customer_ID), 1, 8))::BIGINT"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT Customer_ID,
  row_number() OVER (PARTITION BY Converted = 'Yes' ORDER BY {_H}, Customer_ID)
    <= ceil(0.2 * count(*) OVER (PARTITION BY Converted = 'Yes')) AS is_test
FROM {CUSTOMERS}
"""

STRATIFIED_FOLDS_SQL = f"""
SELECT Customer_ID,
  ((row_number() OVER (PARTITION BY Converted = 'Yes' ORDER BY {_H}, Customer_ID) - 1) % 5)::INTEGER AS fold
FROM {CUSTOMERS}
"""

STANDARDIZE_SQL = """
WITH b AS (
  SELECT brand_id, session_id, coalesce(time_on_site, 0.0) AS t, coalesce(pages_viewed, 0)::DOUBLE AS p,
    coalesce(cart_value, 0.0) AS c, coalesce(time_on_site, 0.0) * coalesce(pages_viewed, 0) AS e
  FROM session_state),
s AS (SELECT avg(t) mt, stddev_pop(t) st, avg(p) mp, stddev_pop(p) sp, avg(c) mc, stddev_pop(c) sc,
             avg(e) me, stddev_pop(e) se FROM b)
SELECT brand_id, session_id,
  CASE WHEN st > 0 THEN (t - mt) / st ELSE 0.0 END AS z_time_on_site,
  CASE WHEN sp > 0 THEN (p - mp) / sp ELSE 0.0 END AS z_pages_viewed,
  CASE WHEN sc > 0 THEN (c - mc) / sc ELSE 0.0 END AS z_cart_value,
  CASE WHEN se > 0 THEN (e - me) / se ELSE 0.0 END AS z_engagement_score
FROM b, s
"""

_BUSIEST = "(SELECT brand_id FROM session_state GROUP BY brand_id ORDER BY count(*) DESC, brand_id LIMIT 1)"

RESEED_SESSIONS_SQL = f"""
WITH run AS (SELECT max(last_seen) AS r FROM session_state)
SELECT * FROM session_state WHERE NOT (brand_id = {_BUSIEST} AND is_seed)
UNION ALL
SELECT n.session_id, {_BUSIEST} AS brand_id, n.device_type, n.traffic_source, n.time_of_day, n.return_customer,
  n.product_category, n.time_on_site, n.pages_viewed, n.cart_value, n.items_in_cart, n.scroll_depth_avg,
  n.exit_intent_count, n.payment_attempts, n.discount_used, n.added_to_cart, n.converted, n.order_value,
  n.abandonment_point, run.r AS first_seen, run.r AS last_seen, true AS is_seed
FROM ({NORMALIZE_HISTORY_SQL}) n, run
"""


def _intent_features_sql() -> str:
    """The 34 intent features of every stored session, spelled out column by column."""
    def norm(col: str) -> str:
        return f"lower(regexp_replace(coalesce({col}, 'unknown'), '^\\s+|\\s+$', '', 'g'))"

    exprs = {
        "time_on_site": "coalesce(time_on_site, 0.0)",
        "pages_viewed": "coalesce(pages_viewed, 0)::DOUBLE",
        "items_in_cart": "coalesce(items_in_cart, 0)::DOUBLE",
        "cart_value": "coalesce(cart_value, 0.0)",
        "added_to_cart": "coalesce(added_to_cart::INTEGER, 0)::DOUBLE",
        "return_customer": "coalesce(return_customer::INTEGER, 0)::DOUBLE",
        "discount_used": "coalesce(discount_used::INTEGER, 0)::DOUBLE",
        "scroll_depth_avg": "coalesce(scroll_depth_avg, 0.0)",
        "exit_intent_count": "coalesce(exit_intent_count, 0)::DOUBLE",
        "payment_attempts": "coalesce(payment_attempts, 0)::DOUBLE",
        "engagement_score": "coalesce(time_on_site, 0.0) * coalesce(pages_viewed, 0)",
        "avg_time_per_page": "coalesce(time_on_site, 0.0) / (coalesce(pages_viewed, 0) + 1)",
    }
    blocks = {
        "device": ("device_type", ["desktop", "mobile", "tablet"], False),
        "traffic": ("traffic_source", ["direct", "email", "organic", "paid search", "referral", "social media"], False),
        "time": ("time_of_day", ["morning", "afternoon", "evening", "night"], False),
        "category": ("product_category", ["apparel", "beauty", "books", "electronics", "grocery", "home & kitchen",
                                          "sports", "toys", "unknown"], True),
    }
    for prefix, (col, vocab, unlisted_unknown) in blocks.items():
        value = norm(col)
        if unlisted_unknown:
            listed = ", ".join(f"'{v}'" for v in vocab)
            value = f"(CASE WHEN {value} IN ({listed}) THEN {value} ELSE 'unknown' END)"
        for v in vocab:
            exprs[f"{prefix}_{v}"] = f"CASE WHEN {value} = '{v}' THEN 1.0 ELSE 0.0 END"
    ordered = sorted(exprs, key=lambda s: s.encode("utf-8"))
    return "SELECT brand_id, session_id, [" + ", ".join(exprs[n] for n in ordered) + "] AS features FROM session_state"


INTENT_FEATURES_SQL = _intent_features_sql()
