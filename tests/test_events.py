"""Click events: validation, the session fold (batch and stream) and expansion."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from cartsight.operators import events as ops
from cartsight.schemas import CLICK_MESSAGES_SCHEMA
from cartsight.streaming import sessions as stream
from conftest import ts


def _messages(spark, events):
    """Click messages built from (offset, dict) pairs; the contents are made up for the test."""
    rows = [
        (off, 0, e.get("session_id") if isinstance(e, dict) else None, json.dumps(e) if isinstance(e, dict) else e, ts("2018-01-01 12:00:00"))
        for off, e in events
    ]
    return spark.createDataFrame(rows, CLICK_MESSAGES_SCHEMA)


def _event(etype, when, price=0.0, session="s1", **extra):
    e = {"session_id": session, "customer_id": "u1", "product_id": "p1", "seller_id": "x1",
         "price": price, "event_type": etype, "event_ts": when}
    e.update(extra)
    return e


def _fold(spark, events):
    validated = ops.validate_events(ops.decode_events(_messages(spark, events)))
    return ops.session_features(validated).orderBy("msg_offset").collect()


def test_four_event_funnel(spark):
    rows = _fold(spark, [
        (1, _event("page_view", "2018-01-01T10:00:00Z")),
        (2, _event("page_view", "2018-01-01T10:02:00+00:00")),
        (3, _event("add_to_cart", "2018-01-01T10:03:00Z", 49.9)),
        (4, _event("checkout_start", "2018-01-01T10:04:00Z", 49.9)),
    ])
    assert [r["session_page_views"] for r in rows] == [1, 2, 2, 2]
    assert [r["session_cart_value"] for r in rows] == [0.0, 0.0, 49.9, 49.9]
    assert [r["minutes_since_last_event"] for r in rows] == [0.0, 2.0, 1.0, 1.0]
    assert [r["checkout_started"] for r in rows] == [0, 0, 0, 1]


def test_add_first_and_checkout_first(spark):
    rows = _fold(spark, [
        (1, _event("add_to_cart", "2018-01-01T10:00:00Z", 10.0)),
        (2, _event("page_view", "2018-01-01T10:01:00Z")),
        (3, _event("checkout_start", "2018-01-01T10:00:00Z", 30.0, session="s2")),
        (4, _event("add_to_cart", "2018-01-01T10:01:00Z", 5.0, session="s2")),
    ])
    assert [r["session_page_views"] for r in rows] == [1, 2, 0, 1]
    assert [r["session_cart_value"] for r in rows] == [10.0, 10.0, 30.0, 35.0]


def test_negative_price_and_late_events(spark):
    rows = _fold(spark, [
        (1, _event("add_to_cart", "2018-01-01T10:00:00Z", 10.0)),
        (2, _event("add_to_cart", "2018-01-01T10:01:00Z", -15.0)),
        (3, _event("purchase", "2018-01-01T10:02:00Z", 7.0)),
        (4, _event("page_view", "2018-01-01T10:05:00Z", session="s3")),
        (5, _event("page_view", "2018-01-01T10:01:00Z", session="s3")),
        (6, _event("page_view", "2018-01-01T10:06:00Z", session="s3")),
    ])
    assert [r["session_cart_value"] for r in rows[:3]] == [10.0, -5.0, 7.0]
    assert [r["minutes_since_last_event"] for r in rows[3:]] == [0.0, 0.0, 5.0]


def test_rejections(spark):
    judged = ops.validate_events(ops.decode_events(_messages(spark, [
        (1, _event("refund", "2018-01-01T10:00:00Z")),
        (2, _event("page_view", "2018-01-01T10:00:00")),
        (3, '{"session_id": "s9", "event_type": "page_v'),
        (4, {"session_id": "s8", "event_type": "page_view", "event_ts": "2018-01-01T10:00:00Z"}),
        (5, _event("Page_View", "2018-01-01T10:00:00Z")),
    ]))).orderBy("msg_offset").collect()
    assert [r["reason"] for r in judged] == ["unknown_type", "bad_time", "malformed", "missing_field", "unknown_type"]


def test_expansion(spark):
    df = spark.createDataFrame(
        [("s", "u", "p", "x", ts("2018-01-01 10:00:00"), 2, 49.9, 1, 1)],
        "session_id string, customer_id string, product_id string, seller_id string, session_ts timestamp, "
        "session_page_views int, session_cart_value double, checkout_started int, purchased_within_session int",
    )
    rows = ops.session_events(df).orderBy("event_index").collect()
    assert [r["event_type"] for r in rows] == ["page_view", "page_view", "add_to_cart", "checkout_start", "purchase"]
    assert rows[4]["event_ts"] == "2018-01-01T10:00:04+00:00"
    assert all(r["price"] == 49.9 for r in rows)


def test_stream_equals_batch_across_restart(spark, data_dir):
    """Split the topic into files, stop after the first batches, restart, compare with batch."""
    src = tempfile.mkdtemp(prefix="topic-")
    msgs = spark.read.parquet(f"{data_dir}/sf0.001/click_messages.parquet")
    bounds = list(msgs.selectExpr("percentile_approx(msg_offset, array(0.33, 0.66))").first()[0])
    parts = [
        msgs.where(F.col("msg_offset") <= bounds[0]),
        msgs.where((F.col("msg_offset") > bounds[0]) & (F.col("msg_offset") <= bounds[1])),
        msgs.where(F.col("msg_offset") > bounds[1]),
    ]
    out = tempfile.mkdtemp(prefix="consumer-")
    checkpoint = os.path.join(out, "_checkpoint")
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        os.rename(
            next(os.path.join(src, f"part{i}", f) for f in os.listdir(os.path.join(src, f"part{i}")) if f.endswith(".parquet")),
            os.path.join(src, f"click_messages_{i}.parquet"),
        )
    stream.start_consumer(spark, src, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    parts[2].coalesce(1).write.parquet(os.path.join(src, "part2"))
    os.rename(
        next(os.path.join(src, "part2", f) for f in os.listdir(os.path.join(src, "part2")) if f.endswith(".parquet")),
        os.path.join(src, "click_messages_2.parquet"),
    )
    stream.start_consumer(spark, src, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    streamed = stream.read_messages(spark, out).where("valid").select(*ops.FEATURE_OUTPUT)
    batch = ops.session_features(ops.validate_events(ops.decode_events(msgs)))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_validation_matches_reference_sql(spark, data_dir):
    import duckdb

    from cartsight.plans import events as plans

    raw = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"create view click_messages as select * from read_parquet('{raw}/click_messages.parquet')")
    ref = {r[0]: (r[1], r[2], r[3]) for r in con.sql(plans.VALIDATE_EVENTS_SQL).fetchall()}
    got = {r["msg_offset"]: (r["session_id"], r["valid"], r["reason"]) for r in plans.validate_events(spark, raw).collect()}
    assert got == ref
