"""Session table: product window, seeded sampling, funnel draws, splits."""

from __future__ import annotations

import math

import duckdb
import numpy as np
from pyspark.sql import functions as F

from cartsight.operators import ordering
from cartsight.operators import sessions as ops
from cartsight.plans import orders as order_plans
from cartsight.plans import sessions as plans
from conftest import ts

SESS = "session_id string, product_id string, session_ts timestamp, purchased_within_session int"


def test_product_window_boundaries(spark):
    df = spark.createDataFrame(
        [
            ("a", "p", ts("2018-01-01 00:00:00"), 1),
            ("b", "p", ts("2018-01-08 00:00:00"), 0),
            ("c", "p", ts("2018-01-14 00:00:00"), 1),
        ],
        SESS,
    )
    rows = ops.product_window_7d(df).orderBy("session_id").collect()
    assert [r["product_view_count_7d"] for r in rows] == [0, 1, 1]
    assert [r["product_conversion_rate_7d"] for r in rows] == [None, 1.0, 0.0]


def test_product_window_ties(spark):
    df = spark.createDataFrame(
        [("a", "p", ts("2018-01-01 00:00:00"), 1), ("b", "p", ts("2018-01-01 00:00:00"), 0)], SESS
    )
    rows = ops.product_window_7d(df).orderBy("session_id").collect()
    assert [r["product_view_count_7d"] for r in rows] == [0, 1]
    assert [r["product_conversion_rate_7d"] for r in rows] == [None, 1.0]


def test_product_window_moves_each_session_once(spark):
    """Sessions pass through one scan: none is joined back by its id, so a repeated id multiplies no rows."""
    rows = [("s1", "p", ts("2018-01-01 00:00:00"), 1)] * 2 + [("s2", "p", ts("2018-01-08 00:00:00"), 0)]
    found = ops.product_window_7d(spark.createDataFrame(rows, SESS)).collect()
    assert sorted(r.product_view_count_7d for r in found) == [0, 1, 2]


def test_session_table_shape_and_window(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    table = plans.build_sessions(spark, raw)
    g = order_plans.order_grain(spark, raw).count()
    pdf = table.toPandas()
    assert len(pdf) == 3 * g
    assert pdf.session_id.is_unique
    assert set(pdf.purchased_within_session) == {0, 1}
    assert set(pdf.checkout_started) <= {0, 1}
    con = duckdb.connect()
    con.register("s", pdf)
    ref = con.sql(
        """select a.session_id, count(b.session_id) n, avg(b.purchased_within_session) r
           from s a left join s b on a.product_id = b.product_id
            and b.session_ts >= a.session_ts - interval 7 day
            and (b.session_ts < a.session_ts or (b.session_ts = a.session_ts and b.session_id < a.session_id))
           group by 1"""
    ).df()
    m = pdf.merge(ref, on="session_id")
    assert (m.n == m.product_view_count_7d).all()
    assert np.allclose(m.r.fillna(-1), m.product_conversion_rate_7d.fillna(-1))
    # Browse sessions have an empty cart; others carry the order value.
    assert (pdf.loc[pdf.session_cart_value == 0, "checkout_started"] == 0).all()


def test_weighted_sample_follows_weights(spark, data_dir):
    grain = order_plans.order_grain(spark, f"{data_dir}/sf0.01")
    draws = ops.weighted_sample(grain, 2.0, 42)
    weights = ops.abandon_weights(grain).toPandas()
    counts = draws.groupBy("order_id").count().toPandas()
    m = len(draws.collect())
    assert m == round(grain.count() * 2.0)
    w = weights.merge(counts, on="order_id", how="left").fillna({"count": 0})
    w = w.sort_values(["weight", "order_id"]).reset_index(drop=True)
    groups = np.array_split(np.arange(len(w)), 10)
    for idx in groups:
        p = w.loc[idx, "weight"].sum()
        share = w.loc[idx, "count"].sum() / m
        assert abs(share - p) <= 0.01 + 4 * math.sqrt(p * (1 - p) / m)
    # Same seed, same draws.
    again = ops.weighted_sample(grain, 2.0, 42).orderBy("draw_index").collect()
    assert again == draws.orderBy("draw_index").collect()


def test_funnel_stage_shares(spark, data_dir):
    table = plans.build_sessions(spark, f"{data_dir}/sf0.01")
    staged = table.withColumn(
        "stage",
        F.when(F.col("checkout_started") == 1, "checkout").when(F.col("session_cart_value") > 0, "cart").otherwise("browse"),
    )
    for label, probs in ((1, ops.CONVERT_STAGE_P), (0, ops.ABANDON_STAGE_P)):
        part = staged.where(F.col("purchased_within_session") == label)
        n = part.count()
        got = {r["stage"]: r["count"] / n for r in part.groupBy("stage").count().collect()}
        for stage, p in zip(("browse", "cart", "checkout"), probs):
            assert abs(got.get(stage, 0) - p) <= 4 * math.sqrt(p * (1 - p) / n) + 0.01


def test_split_point_in_double_precision():
    assert ordering.split_point(90, 0.3) == 62


def test_time_split_and_latest_n(spark):
    df = spark.range(90).select(
        F.format_string("s%03d", "id").alias("session_id"),
        F.timestamp_seconds(F.lit(1_500_000_000) + F.col("id") * 3600).alias("session_ts"),
    )
    split = ordering.time_split(df, 0.3).orderBy("session_ts").collect()
    assert sum(r["split"] == "train" for r in split) == 62
    assert all(r["split"] == "train" for r in split[:62])
    newest = ordering.latest_n(df, 5).orderBy("position").collect()
    assert [r["session_id"] for r in newest] == ["s085", "s086", "s087", "s088", "s089"]
    everything = ordering.latest_n(df, None).orderBy("position").collect()
    assert [r["position"] for r in everything] == list(range(1, 91))
