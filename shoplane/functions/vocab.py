"""Fixed vocabularies and names shared by validation, features and scoring.

These values define the live event contract and the scoring model's
one-hot columns; they must stay exactly as listed.
"""

from __future__ import annotations

# Event types the tracking snippet may send.
EVENT_TYPES = [
    "page_view",
    "add_to_cart",
    "remove_from_cart",
    "checkout_start",
    "checkout_step",
    "payment_attempt",
    "purchase",
    "exit_intent",
]

# Device classes the tracking snippet may send.
DEVICE_TYPES = ["desktop", "mobile", "tablet"]

# Event types after which the live service scores a session and checks
# for a discount (every type except page_view and exit_intent).
SCORING_TRIGGER_TYPES = [
    "add_to_cart",
    "remove_from_cart",
    "checkout_start",
    "checkout_step",
    "payment_attempt",
    "purchase",
]

# Scoring vocabularies for the one-hot blocks of the intent features.
TRAFFIC_SOURCES = ["direct", "email", "organic", "paid search", "referral", "social media"]
TIME_OF_DAY = ["morning", "afternoon", "evening", "night"]
PRODUCT_CATEGORIES = [
    "apparel",
    "beauty",
    "books",
    "electronics",
    "grocery",
    "home & kitchen",
    "sports",
    "toys",
    "unknown",
]

# Session columns passed straight into the intent features (null -> 0).
PASSTHROUGH_FEATURES = [
    "time_on_site",
    "pages_viewed",
    "items_in_cart",
    "cart_value",
    "added_to_cart",
    "return_customer",
    "discount_used",
    "scroll_depth_avg",
    "exit_intent_count",
    "payment_attempts",
]

# Checkout stages in rising order; a purchase resets the stage to the text "None".
STAGES = ["Product Page", "Cart", "Checkout", "Payment Gateway"]

# Intent segments by rounded score: (lower bound, name), highest first.
SEGMENT_BOUNDS = [(70.0, "High Intent"), (40.0, "Medium"), (20.0, "Low")]
SEGMENT_FLOOR = "Bounce Risk"


def intent_feature_names() -> list[str]:
    """The 34 intent feature names in ascending byte-wise order."""
    names = list(PASSTHROUGH_FEATURES) + ["engagement_score", "avg_time_per_page"]
    names += [f"device_{v}" for v in DEVICE_TYPES]
    names += [f"traffic_{v}" for v in TRAFFIC_SOURCES]
    names += [f"time_{v}" for v in TIME_OF_DAY]
    names += [f"category_{v}" for v in PRODUCT_CATEGORIES]
    return sorted(names, key=lambda s: s.encode("utf-8"))
