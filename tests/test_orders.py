"""Order grain, point-in-time history and the as-of seller score."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cartsight.operators import orders as ops
from cartsight.plans import orders as plans
from conftest import ts

ORDERS = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp"
ITEMS = "order_id string, order_item_id int, product_id string, seller_id string, price double"
CUSTOMERS = "customer_id string, customer_unique_id string"
REVIEWS = "review_id string, order_id string, review_score int, review_creation_date timestamp"


def _grain(spark, orders, items, customers, reviews):
    o = spark.createDataFrame(orders, ORDERS)
    i = spark.createDataFrame(items, ITEMS)
    c = spark.createDataFrame(customers, CUSTOMERS)
    r = spark.createDataFrame(reviews, REVIEWS)
    return ops.order_grain(ops.purchased_orders(o), i, c, ops.seller_reviews(r, i))


def test_seller_score_is_point_in_time(spark):
    rows = _grain(
        spark,
        [("o1", "c1", "delivered", ts("2018-01-01 00:00:00")), ("o2", "c2", "delivered", ts("2018-01-20 00:00:00"))],
        [("o1", 1, "p1", "s1", 10.0), ("o2", 1, "p1", "s1", 20.0)],
        [("c1", "u1"), ("c2", "u2")],
        [("r1", "o1", 2, ts("2018-01-10 00:00:00")), ("r2", "o2", 5, ts("2018-01-25 00:00:00"))],
    ).orderBy("order_id").collect()
    assert rows[0]["seller_avg_review_score"] is None
    assert rows[1]["seller_avg_review_score"] == 2.0


def test_review_at_purchase_instant_does_not_count(spark):
    rows = _grain(
        spark,
        [("o1", "c1", "delivered", ts("2018-01-01 00:00:00")), ("o2", "c2", "shipped", ts("2018-01-05 00:00:00"))],
        [("o1", 1, "p1", "s1", 10.0), ("o2", 1, "p1", "s1", 20.0)],
        [("c1", "u1")],
        [("r1", "o1", 4, ts("2018-01-05 00:00:00"))],
    ).orderBy("order_id").collect()
    assert rows[1]["seller_avg_review_score"] is None
    # The unknown customer keeps its order-level id.
    assert rows[1]["customer_id"] == "c2"


def test_user_history_ties_and_first_order(spark):
    rows = _grain(
        spark,
        [
            ("a", "c1", "delivered", ts("2018-01-01 10:00:00")),
            ("b", "c1", "delivered", ts("2018-01-01 10:00:00")),
            ("c", "c1", "delivered", ts("2018-02-01 10:00:00")),
            ("d", "c1", "canceled", ts("2018-01-15 10:00:00")),
        ],
        [("a", 1, "p", "s", 10.0), ("b", 1, "p", "s", 20.0), ("b", 2, "q", "t", 5.0), ("c", 1, "p", "s", 1.0), ("d", 1, "p", "s", 99.0)],
        [("c1", "u1")],
        [],
    ).orderBy("order_id").collect()
    assert [r["user_total_orders"] for r in rows] == [0, 1, 2]
    assert rows[0]["user_avg_order_value"] is None
    assert rows[1]["user_avg_order_value"] == 10.0
    assert rows[2]["user_avg_order_value"] == 17.5
    assert rows[1]["order_value"] == 25.0 and rows[1]["product_id"] == "p"


def test_purchase_status_is_exact_text(spark):
    o = spark.createDataFrame(
        [
            ("a", "c", "delivered", ts("2018-01-01 00:00:00")),
            ("b", "c", "Delivered", ts("2018-01-01 00:00:00")),
            ("c", "c", "delivered ", ts("2018-01-01 00:00:00")),
            ("d", "c", "approved", None),
        ],
        ORDERS,
    )
    assert [r["order_id"] for r in ops.purchased_orders(o).collect()] == ["a"]


def _duck(data_dir: str, sf: str):
    con = duckdb.connect()
    for t in ["shop_orders", "order_lines", "shoppers", "order_reviews"]:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{sf}/{t}.parquet')")
    return con


def _compare(spark_df, ref: pd.DataFrame, key: list[str]):
    got = spark_df.toPandas()
    assert len(got) == len(ref)
    got = got.sort_values(key).reset_index(drop=True)
    ref = ref.sort_values(key).reset_index(drop=True)
    for c in ref.columns:
        a, b = got[c], ref[c]
        if a.dtype.kind in "fi" or b.dtype.kind in "fi":
            assert np.allclose(a.astype(float).fillna(-1e18), b.astype(float).fillna(-1e18)), c
        elif a.dtype.kind == "M" or b.dtype.kind == "M":
            assert (pd.to_datetime(a).dt.tz_localize(None) == pd.to_datetime(b).dt.tz_localize(None)).all(), c
        else:
            assert a.fillna("<null>").tolist() == b.fillna("<null>").tolist(), c


def test_order_grain_matches_reference_sql(spark, data_dir):
    ref = _duck(data_dir, "sf0.01").sql(plans.ORDER_GRAIN_SQL).df()
    _compare(plans.order_grain(spark, f"{data_dir}/sf0.01"), ref, ["order_id"])


def test_order_parts_match_reference_sql(spark, data_dir):
    con = _duck(data_dir, "sf0.01")
    raw = f"{data_dir}/sf0.01"
    _compare(plans.order_rollup(spark, raw), con.sql(plans.ORDER_ROLLUP_SQL).df(), ["order_id"])
    _compare(plans.purchased_orders(spark, raw), con.sql(plans.PURCHASED_ORDERS_SQL).df(), ["order_id"])
    _compare(plans.order_sellers(spark, raw), con.sql(plans.ORDER_SELLERS_SQL).df(), ["order_id", "seller_id"])


def test_order_grain_on_odd_rows(spark, data_dir):
    odd = data_dir.rstrip("/") + "/odd"
    import os

    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    con = duckdb.connect()
    for t in ["shop_orders", "order_lines", "shoppers", "order_reviews"]:
        con.execute(f"create view {t} as select * from read_parquet('{odd}/{t}.parquet')")
    _compare(plans.order_grain(spark, odd), con.sql(plans.ORDER_GRAIN_SQL).df(), ["order_id"])


def test_seller_running_score_lags_in_mart(spark):
    i = spark.createDataFrame([("o1", 1, "p", "s", 1.0), ("o2", 1, "p", "s", 1.0)], ITEMS)
    r = spark.createDataFrame(
        [("r1", "o1", 2, ts("2018-01-10 00:00:00")), ("r2", "o2", 5, ts("2018-01-25 00:00:00"))], REVIEWS
    )
    credited = ops.seller_reviews(r, i)
    running = ops.seller_running_score(credited).orderBy("review_id").collect()
    mart = ops.seller_feature_mart(credited).orderBy("review_id").collect()
    assert [x["seller_avg_review_score"] for x in running] == [2.0, 3.5]
    assert [x["seller_avg_review_score"] for x in mart] == [None, 2.0]
    assert credited.where(F.col("seller_id") == "s").count() == 2
