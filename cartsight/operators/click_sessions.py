"""Labelled sessions taken from real clicks, with what was known at each funnel stage.

A session passes up to three stages: ``browse`` while its cart is empty, ``cart``
once it holds something and ``checkout`` once checkout has started. Each stage
gives one row, taken at its last message before the purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsight.operators.running import totals_before
from cartsight.schemas import FEATURE_COLUMNS, LABEL_COLUMN

PRODUCT_WINDOW_SECONDS = 7 * 86400
_MONEY = "decimal(20,2)"


def session_outcomes(validated: DataFrame) -> DataFrame:
    """Per session with a valid message: its product, whether it bought, and when it ended.

    It ends with its first purchase, else with its last message.
    """
    bought = F.when(F.col("event_type") == "purchase", F.col("msg_offset"))
    ends = validated.where("valid").groupBy("session_id").agg(
        F.any_value("open_product_id").alias("product_id"),
        F.min(bought).alias("purchase_offset"),
        F.min_by("event_timestamp", bought).alias("_bought_at"),
        F.max_by("event_timestamp", "msg_offset").alias("_last_at"),
    )
    return ends.select(
        "session_id",
        "product_id",
        "purchase_offset",
        F.coalesce("_bought_at", "_last_at").alias("ended_at"),
        F.col("purchase_offset").isNotNull().cast("int").alias(LABEL_COLUMN),
    )


def stage_rows(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The last feature row of each session and stage before the session's first purchase."""
    stage = (
        F.when(F.col("checkout_started") == 1, "checkout").when(F.col("session_cart_value") > 0, "cart").otherwise("browse")
    )
    row = F.struct(*[c for c in features.columns if c not in ("session_id", "msg_offset")])
    return (
        features.join(outcomes.drop("product_id"), "session_id")
        .where(F.col("purchase_offset").isNull() | (F.col("msg_offset") < F.col("purchase_offset")))
        .groupBy("session_id", stage.alias("stage"))
        .agg(
            F.max_by(row, "msg_offset").alias("_row"),
            F.any_value("ended_at").alias("ended_at"),
            F.any_value(LABEL_COLUMN).alias(LABEL_COLUMN),
        )
        .select("session_id", "stage", "_row.*", "ended_at", LABEL_COLUMN)
        .withColumnRenamed("event_timestamp", "session_ts")
    )


def buyer_history(rows: DataFrame, purchases: DataFrame, ts: str) -> DataFrame:
    """Add ``user_total_orders`` and ``user_avg_order_value``: the customer's orders strictly before ``ts``."""
    out = totals_before(
        rows, "customer_id", ts, purchases, "customer_id", "order_purchase_timestamp",
        {"user_total_orders": F.lit(1).cast("long"), "_spent": F.col("order_value").cast(_MONEY)},
    )
    return out.withColumn(
        "user_avg_order_value", F.try_divide(F.col("_spent").cast("double"), F.col("user_total_orders"))
    ).drop("_spent")


def seller_history(rows: DataFrame, credited: DataFrame, ts: str) -> DataFrame:
    """Add ``seller_avg_review_score``: the mean score of the seller's reviews created strictly before ``ts``."""
    out = totals_before(
        rows, "seller_id", ts, credited.where("review_score is not null"), "seller_id", "review_creation_date",
        {"_reviews": F.lit(1).cast("long"), "_scores": F.col("review_score").cast("long")},
    )
    return out.withColumn("seller_avg_review_score", F.try_divide("_scores", "_reviews")).drop("_scores", "_reviews")


def product_history(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add count and purchase share of the product's other sessions that ended in the seven days before ``session_ts``."""
    begin = F.timestamp_add("SECOND", F.lit(-PRODUCT_WINDOW_SECONDS), F.col("session_ts"))
    out = rows.withColumn("_begin", begin)
    for ts, name in (("session_ts", "now"), ("_begin", "then")):
        sums = {f"_n_{name}": F.lit(1).cast("long"), f"_bought_{name}": F.col(LABEL_COLUMN).cast("long")}
        out = totals_before(out, "product_id", ts, outcomes, "product_id", "ended_at", sums)
    # A late message can date a session's end before one of its rows.
    own = ((F.col("ended_at") >= F.col("_begin")) & (F.col("ended_at") < F.col("session_ts"))).cast("long")
    bought = F.col("_bought_now") - F.col("_bought_then") - own * F.col(LABEL_COLUMN)
    return out.withColumn("product_view_count_7d", F.col("_n_now") - F.col("_n_then") - own).withColumn(
        "product_conversion_rate_7d", F.try_divide(bought, "product_view_count_7d")
    )


def click_sessions(
    features: DataFrame, outcomes: DataFrame, purchases: DataFrame, credited: DataFrame
) -> DataFrame:
    """One labelled row per session and stage with the nine model features as known then."""
    rows = buyer_history(stage_rows(features, outcomes), purchases, "session_ts")
    rows = product_history(seller_history(rows, credited, "session_ts"), outcomes)
    ids = ["session_id", "stage", "customer_id", "product_id", "seller_id", "session_ts"]
    return rows.select(*ids, *FEATURE_COLUMNS, LABEL_COLUMN)
