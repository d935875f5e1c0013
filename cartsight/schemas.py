"""Names, schemas and constants of the shop's data model."""

from __future__ import annotations

from pyspark.sql import types as T

LABEL_COLUMN = "purchased_within_session"

# The nine model features, in the order the model consumes them.
FEATURE_COLUMNS = [
    "user_total_orders",
    "user_avg_order_value",
    "product_conversion_rate_7d",
    "product_view_count_7d",
    "seller_avg_review_score",
    "session_page_views",
    "session_cart_value",
    "minutes_since_last_event",
    "checkout_started",
]

# Order statuses that count as a purchase (exact text match).
PURCHASE_STATUSES = ["delivered", "shipped", "invoiced", "processing", "approved"]

# Click event types the session fold understands (exact text match).
EVENT_TYPES = ["page_view", "add_to_cart", "checkout_start", "purchase"]

ID_COLUMNS = ["session_id", "customer_id", "product_id", "seller_id"]

# Column order of the session training table.
SESSION_COLUMNS = [
    "session_id",
    "customer_id",
    "product_id",
    "seller_id",
    "session_ts",
    "user_total_orders",
    "user_avg_order_value",
    "product_conversion_rate_7d",
    "product_view_count_7d",
    "seller_avg_review_score",
    "session_page_views",
    "session_cart_value",
    "minutes_since_last_event",
    "checkout_started",
    LABEL_COLUMN,
]

# Feature views: key column, time to live in seconds, features.
VIEW_TTL_SECONDS = {
    "user": 365 * 86400,
    "product": 7 * 86400,
    "seller": 365 * 86400,
    "session": 6 * 3600,
}
VIEW_KEYS = {
    "user": "customer_id",
    "product": "product_id",
    "seller": "seller_id",
    "session": "session_id",
}
VIEW_FEATURES = {
    "user": ["user_total_orders", "user_avg_order_value"],
    "product": ["product_view_count_7d", "product_conversion_rate_7d"],
    "seller": ["seller_avg_review_score"],
    "session": [
        "session_page_views",
        "session_cart_value",
        "minutes_since_last_event",
        "checkout_started",
    ],
}
# Tiebreakers of same-time rows in each view, compared in this order.
VIEW_TIEBREAKERS = {
    "user": ["order_id"],
    "product": ["session_id"],
    "seller": ["review_id", "order_id"],
    "session": ["session_id"],
}

SHOP_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.StringType()),
        T.StructField("order_approved_at", T.StringType()),
        T.StructField("order_delivered_customer_date", T.StringType()),
        T.StructField("order_estimated_delivery_date", T.StringType()),
    ]
)

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("freight_value", T.DoubleType()),
    ]
)

SHOPPERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]
)

ORDER_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", T.StringType()),
        T.StructField("review_answer_timestamp", T.StringType()),
    ]
)

CLICK_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# Fields of a click event's JSON value; anything else (such as a context
# object) is ignored.
EVENT_VALUE_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.StringType()),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("features", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

SERVE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("latency_seconds", T.DoubleType()),
        T.StructField("exception", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("will_purchase", T.BooleanType()),
    ]
)

RAW_SCHEMAS = {
    "shop_orders": SHOP_ORDERS_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
    "shoppers": SHOPPERS_SCHEMA,
    "order_reviews": ORDER_REVIEWS_SCHEMA,
    "click_messages": CLICK_MESSAGES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "serve_log": SERVE_LOG_SCHEMA,
}

ORDER_TABLES = ["shop_orders", "order_lines", "shoppers", "order_reviews"]

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("session_ts", T.TimestampType()),
        T.StructField("user_total_orders", T.LongType()),
        T.StructField("user_avg_order_value", T.DoubleType()),
        T.StructField("product_conversion_rate_7d", T.DoubleType()),
        T.StructField("product_view_count_7d", T.IntegerType()),
        T.StructField("seller_avg_review_score", T.DoubleType()),
        T.StructField("session_page_views", T.IntegerType()),
        T.StructField("session_cart_value", T.DoubleType()),
        T.StructField("minutes_since_last_event", T.DoubleType()),
        T.StructField("checkout_started", T.IntegerType()),
        T.StructField(LABEL_COLUMN, T.IntegerType()),
    ]
)
