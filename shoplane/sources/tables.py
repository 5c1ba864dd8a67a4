"""Declared schemas of the stored tables and a reader for a table folder.

Every table is read with an explicit schema (no inference), so a job sees
the same types whatever file it is pointed at, and Catalyst can push
filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "brands": (
        "brand_id string, name string, created_at timestamp, discount_score_threshold double, "
        "discount_min_cart_value double, discount_max_pct double"
    ),
    "shop_events": (
        "event_id string, batch_id string, seq bigint, brand_id string, session_id string, "
        "event_type string, timestamp timestamp, received_at timestamp, device_type string, "
        "page_url string, traffic_source string, cart_value double, cart_items bigint, "
        "scroll_depth double, time_on_page bigint, return_customer boolean, order_value double, "
        "product_category string, discount_code string"
    ),
    "ingest_requests": (
        "request_id string, brand_id string, received_at timestamp, content_type string, body string"
    ),
    "session_state": (
        "session_id string, brand_id string, device_type string, traffic_source string, "
        "time_of_day string, return_customer boolean, product_category string, time_on_site double, "
        "pages_viewed bigint, cart_value double, items_in_cart bigint, scroll_depth_avg double, "
        "exit_intent_count bigint, payment_attempts bigint, discount_used boolean, "
        "added_to_cart boolean, converted boolean, order_value double, abandonment_point string, "
        "first_seen timestamp, last_seen timestamp, is_seed boolean"
    ),
    "intent_scores": (
        "score_id string, brand_id string, session_id string, score double, segment string, "
        "top_features array<struct<feature:string,contribution:double>>, created_at timestamp"
    ),
    "discount_ledger": (
        "discount_id string, brand_id string, session_id string, code string, pct double, "
        "is_holdout boolean, created_at timestamp, expires_at timestamp, redeemed boolean"
    ),
    "session_history": (
        "Customer_ID string, Age bigint, Gender string, Location string, Device_Type string, "
        "Traffic_Source string, Session_Count bigint, Pages_Viewed bigint, Time_Spent_on_Site double, "
        "Time_of_Day string, Product_Category string, Product_Category_2 string, "
        "Payment_Method string, Added_to_Cart string, Items_in_Cart double, "
        "Discount_Code_Used string, Return_Customer string, Abandonment_Point string, "
        "Order_Value double, Converted string"
    ),
    "brand_survey": (
        "brand_id string, company_name string, industry string, region string, gmv_tier string, "
        "monthly_orders string, team_size string, company_size string, platform string, "
        "cart_abandonment_rate double, checkout_pain_point string, current_tool_used string, "
        "current_tool_sophistication bigint, pricing_preference string, adoption_likelihood bigint, "
        "willingness_to_pay_usd double"
    ),
    "page_signals": (
        "signal_id string, brand_id string, session_id string, page_load_id string, seq bigint, "
        "timestamp timestamp, entered_at timestamp, consent string, url string, referrer string, "
        "viewport_width bigint, scroll_y double, scrollable_height double"
    ),
    "cart_actions": (
        "action_id string, brand_id string, visitor_id string, seq bigint, action_at timestamp, "
        "action string, product_id bigint, qty bigint"
    ),
    "catalog": "product_id bigint, name string, category string, price double",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
