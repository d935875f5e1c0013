"""Order-level operators: staging, purchases, roll-ups and point-in-time history.

Every ordered computation takes a unique tiebreaker after the time column
(order_id for orders; review_id then order_id for reviews), so results never
depend on file or partition order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsight.functions.temporal import as_shop_time
from cartsight.operators.ordering import newest_rows
from cartsight.operators.running import running_aggregates, time_bucket
from cartsight.schemas import PURCHASE_STATUSES
from cartsight.session import stored

# Money is summed as exact decimals, so totals do not depend on row order.
_MONEY = "decimal(20,2)"


def stage_orders(shop_orders: DataFrame) -> DataFrame:
    """Four typed columns; orders without a purchase time are dropped."""
    return shop_orders.select(
        F.col("order_id").cast("string"),
        F.col("customer_id").cast("string"),
        F.col("order_status").cast("string"),
        as_shop_time(shop_orders, "order_purchase_timestamp").alias("order_purchase_timestamp"),
    ).where(F.col("order_purchase_timestamp").isNotNull())


def stage_order_items(order_lines: DataFrame) -> DataFrame:
    """Five typed columns of each order line; freight is not kept."""
    return order_lines.select(
        F.col("order_id").cast("string"),
        F.col("order_item_id").cast("int"),
        F.col("product_id").cast("string"),
        F.col("seller_id").cast("string"),
        F.col("price").cast("double"),
    )


def stage_customers(shoppers: DataFrame) -> DataFrame:
    """The order-level customer id and the person id."""
    return shoppers.select(
        F.col("customer_id").cast("string"), F.col("customer_unique_id").cast("string")
    )


def stage_reviews(order_reviews: DataFrame) -> DataFrame:
    """Four typed columns; reviews without a creation time are dropped."""
    return order_reviews.select(
        F.col("review_id").cast("string"),
        F.col("order_id").cast("string"),
        F.col("review_score").cast("int"),
        as_shop_time(order_reviews, "review_creation_date").alias("review_creation_date"),
    ).where(F.col("review_creation_date").isNotNull())


def purchased_orders(staged_orders: DataFrame) -> DataFrame:
    """Orders with a purchase time and one of the five purchase statuses (exact text)."""
    return staged_orders.where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_status").isin(*PURCHASE_STATUSES)
    )


def order_rollup(items: DataFrame) -> DataFrame:
    """Per order: total line price, and product and seller of the lowest line number.

    A partial (map-side) aggregation, so an order never moves more than one
    row per map task through the shuffle.
    """
    first_line = F.min_by(F.struct("product_id", "seller_id"), F.col("order_item_id"))
    return (
        items.groupBy("order_id")
        .agg(
            F.sum(F.col("price").cast(_MONEY)).cast("double").alias("order_value"),
            first_line.alias("_first"),
        )
        .select("order_id", "order_value", "_first.product_id", "_first.seller_id")
    )


def order_sellers(items: DataFrame) -> DataFrame:
    """Distinct (order_id, seller_id) pairs."""
    return items.select("order_id", "seller_id").distinct()


def seller_reviews(staged_reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Each review credited once to every distinct seller of its order.

    Whatever the order's status; repeated review rows stay repeated.
    """
    return (
        staged_reviews.where(F.col("review_creation_date").isNotNull())
        .join(order_sellers(items), "order_id", "inner")
        .select("seller_id", "review_id", "order_id", "review_score", "review_creation_date")
    )


def person_orders(purchased: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchased orders with lines; customer_id becomes the person id when known."""
    rollup = order_rollup(items)
    people = customers.select(
        F.col("customer_id").alias("_cid"), F.col("customer_unique_id").alias("_person")
    )
    return (
        purchased.join(rollup, "order_id", "inner")
        .join(people, F.col("customer_id") == F.col("_cid"), "left")
        .withColumn("customer_id", F.coalesce(F.col("_person"), F.col("customer_id")))
        .drop("_cid", "_person")
    )


def purchase_sums(value_col: str = "order_value") -> dict[str, Column]:
    """What is added up per customer: purchases and their value."""
    return {"_n_before": F.lit(1).cast("long"), "_v_before": F.col(value_col).cast(_MONEY)}


def review_sums() -> dict[str, Column]:
    """What is added up per seller: reviews with a score, and the scores."""
    return {
        "_n": F.col("review_score").isNotNull().cast("long"),
        "_s": F.coalesce(F.col("review_score").cast("long"), F.lit(0).cast("long")),
    }


def add_user_history(
    orders: DataFrame,
    customer_col: str = "customer_id",
    ts_col: str = "order_purchase_timestamp",
    value_col: str = "order_value",
    tiebreak_col: str = "order_id",
    opening: DataFrame | None = None,
) -> DataFrame:
    """Count and mean value of the customer's earlier rows (0 and NULL for the first).

    Rows of a customer are ordered by (time, tiebreak); a same-time row with a
    lower tiebreak counts as history. ``opening`` holds the ``purchase_sums`` of
    orders before these.
    """
    out = running_aggregates(
        orders,
        keys=[customer_col],
        order_cols=[ts_col, tiebreak_col],
        bucket=time_bucket(ts_col),
        sums=purchase_sums(value_col),
        include_current=False,
        opening=opening,
    )
    return out.withColumn("user_total_orders", F.col("_n_before").cast("long")).withColumn(
        "user_avg_order_value",
        F.when(F.col("_n_before") > 0, F.col("_v_before").cast("double") / F.col("_n_before")),
    ).drop("_n_before", "_v_before")


def user_history(purchased: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Earlier purchased orders of each buyer: how many, and their mean value."""
    return add_user_history(person_orders(purchased, items, customers)).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "user_total_orders",
        "user_avg_order_value",
    )


def seller_running_score(
    credited: DataFrame, include_current: bool = True, opening: DataFrame | None = None
) -> DataFrame:
    """Running mean of a seller's non-NULL review scores, ordered by (time, review_id, order_id).

    With ``include_current`` the row's own review counts; without it the mean
    covers strictly earlier rows only (the warehouse feature view). ``opening``
    holds the ``review_sums`` of reviews before these.
    """
    out = running_aggregates(
        credited,
        keys=["seller_id"],
        order_cols=["review_creation_date", "review_id", "order_id"],
        bucket=time_bucket("review_creation_date"),
        sums=review_sums(),
        include_current=include_current,
        opening=opening,
    )
    return out.withColumn(
        "seller_avg_review_score",
        F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n")),
    ).drop("_n", "_s")


def seller_score_asof(
    orders: DataFrame,
    credited: DataFrame,
    seller_col: str = "seller_id",
    ts_col: str = "order_purchase_timestamp",
) -> DataFrame:
    """Mean score of the seller's reviews created strictly before each order's time.

    Orders and reviews are stacked and scanned in (time, side) order per
    seller, with orders sorting before reviews of the same instant, so a
    review at the purchase instant does not count. Adds
    ``seller_avg_review_score`` to ``orders`` (NULL when there is none).
    """
    payload = F.struct(*[F.col(c) for c in orders.columns])
    left = orders.select(
        payload.alias("_order"),
        F.col(seller_col).alias("_seller"),
        F.col(ts_col).alias("_ts"),
        F.lit(0).alias("_side"),
        F.col("order_id").alias("_tb1"),
        F.lit(None).cast("string").alias("_tb2"),
        F.lit(None).cast("int").alias("_score"),
    )
    right = credited.select(
        F.lit(None).cast(orders.select(payload.alias("p")).schema["p"].dataType).alias("_order"),
        F.col("seller_id").alias("_seller"),
        F.col("review_creation_date").alias("_ts"),
        F.lit(1).alias("_side"),
        F.col("review_id").alias("_tb1"),
        F.col("order_id").alias("_tb2"),
        F.col("review_score").alias("_score"),
    )
    scanned = running_aggregates(
        left.unionByName(right),
        keys=["_seller"],
        order_cols=["_ts", "_side", "_tb1", "_tb2"],
        bucket=time_bucket("_ts"),
        sums={
            "_n": F.col("_score").isNotNull().cast("long"),
            "_s": F.coalesce(F.col("_score").cast("long"), F.lit(0).cast("long")),
        },
    )
    # The orders ride through the scan as a struct, so they are read once.
    return scanned.where(F.col("_side") == 0).select(
        "_order.*",
        F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n")).alias(
            "seller_avg_review_score"
        ),
    )


def order_grain(
    purchased: DataFrame, items: DataFrame, customers: DataFrame, credited: DataFrame
) -> DataFrame:
    """One row per purchased order with lines, with history known at purchase time.

    Purchased orders inner-join their roll-up and left-join customers (an
    unknown customer keeps the order-level id); then the buyer's earlier-order
    count and mean value, and the first-line seller's mean review score from
    reviews created strictly before the purchase. Orders and reviews are read more
    than once, so their joins are written first.
    """
    grain = add_user_history(stored(person_orders(purchased, items, customers), "person-orders"))
    grain = seller_score_asof(grain, stored(credited, "credited-reviews"))
    return grain.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_value",
        "product_id",
        "seller_id",
        "user_total_orders",
        "user_avg_order_value",
        "seller_avg_review_score",
    )


def customer_purchases(
    purchased: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Warehouse form of purchases: both joins inner, so unknown customers drop out."""
    value = items.groupBy("order_id").agg(
        F.sum(F.col("price").cast(_MONEY)).cast("double").alias("order_value")
    )
    return (
        purchased.join(value, "order_id", "inner")
        .join(stage_customers(customers), "customer_id", "inner")
        .select(
            F.col("customer_unique_id").alias("customer_id"),
            F.col("order_purchase_timestamp").alias("event_timestamp"),
            "order_value",
            "order_id",
        )
    )


def user_feature_mart(purchases: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """At each purchase, the person's count and mean value of earlier purchases."""
    out = add_user_history(
        purchases,
        customer_col="customer_id",
        ts_col="event_timestamp",
        value_col="order_value",
        tiebreak_col="order_id",
        opening=opening,
    )
    return out.select(
        "customer_id",
        "event_timestamp",
        "order_id",
        F.col("user_total_orders").cast("int").alias("user_total_orders"),
        "user_avg_order_value",
    )


def seller_feature_mart(credited: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """At each credited review, the mean of that seller's strictly earlier reviews."""
    out = seller_running_score(credited, include_current=False, opening=opening)
    return out.select(
        "seller_id",
        F.col("review_creation_date").alias("event_timestamp"),
        "review_id",
        "order_id",
        "seller_avg_review_score",
    )


def recent_order_history(grain: DataFrame, max_orders: int | None) -> DataFrame:
    """Keep the newest ``max_orders`` orders and recompute buyer history among them.

    Seller scores keep their full-history values. The newest orders are found
    by a bounded top-k for small caps and a distributed ranking otherwise.
    """
    kept = grain
    if max_orders is not None and max_orders > 0:
        kept = newest_rows(grain, max_orders, ["order_purchase_timestamp", "order_id"])
    recomputed = add_user_history(
        kept.drop("user_total_orders", "user_avg_order_value"),
    )
    return recomputed.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "user_total_orders",
        "user_avg_order_value",
        "seller_avg_review_score",
    )
