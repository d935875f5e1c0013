"""Order jobs over a folder of raw tables: ``job(spark, raw_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.operators import orders as ops
from cartsight.sources import raw


class OrderInputs:
    """Staged order tables of one raw folder, built lazily and shared by jobs.

    With ``after`` and ``until``, only orders purchased and reviews created in
    (after, until] are read. Export times are text that sorts like time, so the
    bounds reach the Parquet scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        fmt: str = "parquet",
        after: dt.datetime | None = None,
        until: dt.datetime | None = None,
    ):
        tables = raw.read_order_tables(spark, raw_dir, fmt)
        for name, time in (("shop_orders", "order_purchase_timestamp"), ("order_reviews", "review_creation_date")):
            if after is not None:
                tables[name] = tables[name].where(F.col(time) > f"{after:%Y-%m-%d %H:%M:%S}")
            if until is not None:
                tables[name] = tables[name].where(F.col(time) <= f"{until:%Y-%m-%d %H:%M:%S}")
        self.spark = spark
        self.raw_dir = raw_dir
        self.shop_orders = tables["shop_orders"]
        self.order_lines = tables["order_lines"]
        self.shoppers = tables["shoppers"]
        self.order_reviews = tables["order_reviews"]
        self.orders = ops.stage_orders(self.shop_orders)
        self.items = ops.stage_order_items(self.order_lines)
        self.customers = ops.stage_customers(self.shoppers)
        self.reviews = ops.stage_reviews(self.order_reviews)

    @property
    def purchased(self) -> DataFrame:
        return ops.purchased_orders(self.orders)

    @property
    def credited(self) -> DataFrame:
        return ops.seller_reviews(self.reviews, self.items)

    def order_grain(self) -> DataFrame:
        return ops.order_grain(self.purchased, self.items, self.customers, self.credited)

    def person_orders(self) -> DataFrame:
        return ops.person_orders(self.purchased, self.items, self.customers)

    def customer_purchases(self) -> DataFrame:
        return ops.customer_purchases(self.purchased, self.items, self.customers)


def stage_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed orders with a purchase time."""
    return OrderInputs(spark, raw_dir).orders


def stage_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed order lines without freight."""
    return OrderInputs(spark, raw_dir).items


def stage_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order-level customer ids with their person ids."""
    return OrderInputs(spark, raw_dir).customers


def stage_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed reviews with a creation time."""
    return OrderInputs(spark, raw_dir).reviews


def purchased_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders that count as purchases."""
    return OrderInputs(spark, raw_dir).purchased


def order_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order: value and first-line product and seller."""
    return ops.order_rollup(OrderInputs(spark, raw_dir).items)


def order_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct sellers of each order."""
    return ops.order_sellers(OrderInputs(spark, raw_dir).items)


def order_grain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchased orders with buyer history and seller score at purchase time."""
    return OrderInputs(spark, raw_dir).order_grain()


def customer_purchases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Warehouse form of purchases with person id and value."""
    return OrderInputs(spark, raw_dir).customer_purchases()


def user_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Earlier-order count and mean value of each purchase's buyer."""
    inp = OrderInputs(spark, raw_dir)
    return ops.user_history(inp.purchased, inp.items, inp.customers)


def seller_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reviews credited to each distinct seller of their order."""
    return OrderInputs(spark, raw_dir).credited


def seller_running_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running mean review score per seller, current review included."""
    out = ops.seller_running_score(OrderInputs(spark, raw_dir).credited)
    return out.select(
        "seller_id", "review_id", "order_id", "review_creation_date", "seller_avg_review_score"
    )


def seller_score_asof(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seller score from reviews strictly before each purchase."""
    inp = OrderInputs(spark, raw_dir)
    grain = inp.order_grain()
    return grain.select(
        "order_id", "seller_id", "order_purchase_timestamp", "seller_avg_review_score"
    )


def user_feature_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """User feature view rows."""
    return ops.user_feature_mart(OrderInputs(spark, raw_dir).customer_purchases())


def seller_feature_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seller feature view rows."""
    return ops.seller_feature_mart(OrderInputs(spark, raw_dir).credited)


def recent_order_history(spark: SparkSession, raw_dir: str, max_orders: int | None = None) -> DataFrame:
    """Newest orders with buyer history recomputed among them.

    ``max_orders`` defaults to half the order grain, rounded down.
    """
    grain = OrderInputs(spark, raw_dir).order_grain()
    if max_orders is None:
        max_orders = grain.count() // 2
    return ops.recent_order_history(grain, max_orders)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names. Written as plain joins and correlated aggregates, unlike the
# Spark plans, so each is an independent statement of what the job returns.

_PURCHASED_SQL = """
  select order_id, customer_id, order_status,
         try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') as order_purchase_timestamp
  from shop_orders
  where try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') is not null
    and order_status in ('delivered', 'shipped', 'invoiced', 'processing', 'approved')
"""

PURCHASED_ORDERS_SQL = _PURCHASED_SQL

ORDER_ROLLUP_SQL = """
select order_id,
       cast(sum(cast(price as decimal(20,2))) as double) as order_value,
       arg_min(product_id, order_item_id) as product_id,
       arg_min(seller_id, order_item_id) as seller_id
from order_lines group by order_id
"""

ORDER_SELLERS_SQL = "select distinct order_id, seller_id from order_lines"

SELLER_REVIEWS_SQL = """
select s.seller_id, r.review_id, r.order_id, r.review_score,
       try_strptime(r.review_creation_date, '%Y-%m-%d %H:%M:%S') as review_creation_date
from order_reviews r
join (select distinct order_id, seller_id from order_lines) s on s.order_id = r.order_id
where try_strptime(r.review_creation_date, '%Y-%m-%d %H:%M:%S') is not null
"""

ORDER_GRAIN_SQL = f"""
with p as ({_PURCHASED_SQL}),
v as ({ORDER_ROLLUP_SQL}),
g as (
  select p.order_id, coalesce(c.customer_unique_id, p.customer_id) as customer_id,
         p.order_status, p.order_purchase_timestamp, v.order_value, v.product_id, v.seller_id
  from p join v on v.order_id = p.order_id
  left join shoppers c on c.customer_id = p.customer_id
),
sr as ({SELLER_REVIEWS_SQL})
select g.*,
  (select count(*) from g h where h.customer_id = g.customer_id
     and (h.order_purchase_timestamp < g.order_purchase_timestamp
          or (h.order_purchase_timestamp = g.order_purchase_timestamp and h.order_id < g.order_id))
  ) as user_total_orders,
  (select avg(h.order_value) from g h where h.customer_id = g.customer_id
     and (h.order_purchase_timestamp < g.order_purchase_timestamp
          or (h.order_purchase_timestamp = g.order_purchase_timestamp and h.order_id < g.order_id))
  ) as user_avg_order_value,
  (select avg(sr.review_score) from sr where sr.seller_id = g.seller_id
     and sr.review_creation_date < g.order_purchase_timestamp) as seller_avg_review_score
from g
"""

STAGE_ORDERS_SQL = """
select order_id, customer_id, order_status,
       try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') as order_purchase_timestamp
from shop_orders
where try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') is not null
"""

CUSTOMER_PURCHASES_SQL = f"""
with p as ({_PURCHASED_SQL}),
v as (select order_id, cast(sum(cast(price as decimal(20,2))) as double) as order_value
      from order_lines group by order_id)
select c.customer_unique_id as customer_id, p.order_purchase_timestamp as event_timestamp,
       v.order_value, p.order_id
from p join v on v.order_id = p.order_id join shoppers c on c.customer_id = p.customer_id
"""
