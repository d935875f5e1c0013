"""The session fold, cut anywhere, against a plain loop; and the table that carries it between batches."""

from __future__ import annotations

import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cartsight.operators import events as ops
from cartsight.schemas import CLICK_MESSAGES_SCHEMA
from cartsight.sources import keyed
from cartsight.streaming import sessions as stream
from conftest import ts

KINDS = ["page_view", "add_to_cart", "add_to_cart", "checkout_start", "purchase", "refund"]


def made_up_messages(seed: int, n: int = 400) -> list[dict]:
    """Events of a few sessions, one of them with a third of all, with prices of either sign."""
    rng = random.Random(seed)
    events = []
    for offset in range(n):
        session = "hot" if rng.random() < 0.35 else f"s{rng.randrange(12)}"
        price = rng.choice([0, 0, 8, 8, 5, 21, None])
        if session in ("hot", "s1", "s2") and rng.random() < 0.4:
            price = -rng.choice([3, 8, 16])
        event = {
            "session_id": session,
            "customer_id": "u" if rng.random() < 0.9 else None,
            "product_id": "p",
            "seller_id": f"x{offset}",
            "event_type": rng.choice(KINDS),
            "event_ts": f"2018-01-01T10:{rng.randrange(60):02}:00Z",
        }
        events.append({"offset": offset, "price": price} | event)
    return events


def messages(spark, events: list[dict]):
    rows = [
        (e["offset"], 0, e["session_id"], json.dumps({k: v for k, v in e.items() if k != "offset"}), ts("2018-01-01 12:00:00"))
        for e in events
    ]
    return spark.createDataFrame(rows, CLICK_MESSAGES_SCHEMA)


def plain_fold(events: list[dict]) -> dict[int, tuple]:
    """Features after each valid message, one message after the other."""
    state, out = {}, {}
    for e in events:
        named = e["customer_id"] is not None
        if e["session_id"] not in state:
            if not named:
                continue
            state[e["session_id"]] = {"seller": e["seller_id"], "views": 0, "cart": 0.0, "checkout": 0, "last": None}
        s, price = state[e["session_id"]], e["price"] or 0
        if e["event_type"] == "refund":
            continue
        if e["event_type"] == "page_view":
            s["views"] += 1
        elif e["event_type"] == "add_to_cart":
            s["views"] = max(s["views"], 1)
            s["cart"] += price
        else:
            s["checkout"] = 1
            s["cart"] = s["cart"] if s["cart"] > 0 else price
        minute = int(e["event_ts"][14:16])
        gap = 0 if s["last"] is None else max(minute - s["last"], 0)
        s["last"] = minute
        out[e["offset"]] = (e["session_id"], s["seller"], s["views"], s["cart"], gap, s["checkout"])
    return out


def features(rows) -> dict[int, tuple]:
    return {
        r.msg_offset: (
            r.session_id,
            r.seller_id,
            r.session_page_views,
            r.session_cart_value,
            r.minutes_since_last_event,
            r.checkout_started,
        )
        for r in rows.collect()
    }


@pytest.mark.parametrize("offsets", [1, 7, 100_000])
def test_fold_in_ranges_equals_a_loop(spark, monkeypatch, offsets):
    monkeypatch.setattr(ops, "OFFSET_BUCKET", offsets)
    events = made_up_messages(offsets)
    judged = ops.validate_events(ops.decode_events(messages(spark, events)))
    assert features(ops.session_features(judged)) == plain_fold(events)


def test_runs_apply_one_after_the_other():
    rng = random.Random(2)
    for _ in range(300):
        steps = [(rng.choice(KINDS[:5]), rng.choice([-9, -4, 0, 3, 7])) for _ in range(rng.randrange(25))]
        cut = rng.randint(0, len(steps))
        runs = [ops.CartRun(), ops.CartRun()]
        for i, step in enumerate(steps):
            runs[i >= cut].add(*step)
        for cart in range(-30, 31):
            expected = cart
            for step in steps:
                expected = ops.next_cart(*step, expected)
            assert runs[1](runs[0](cart)) == expected


def test_a_hot_session_with_a_negative_price_is_shared_out(spark, monkeypatch):
    monkeypatch.setattr(ops, "OFFSET_BUCKET", 50)
    events = [e | {"session_id": "hot", "customer_id": "u"} for e in made_up_messages(4)]
    judged = ops.validate_events(ops.decode_events(messages(spark, events)))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # small partitions stay apart, as large ones would
    try:
        tasks = ops.folded_events(judged).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(merging)
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < len(events) / 2


def test_a_batch_reads_json_and_scans_sessions_once(spark, monkeypatch):
    """What a batch writes comes from stored rows, not from the messages' text all over again."""
    plans, write = [], stream.tables.write_batch

    def noted(df, *rest):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, *rest)

    monkeypatch.setattr(stream.tables, "write_batch", noted)
    stream.consume(messages(spark, made_up_messages(5)), 0, tempfile.mkdtemp(prefix="consumer-"))
    assert len(plans) == 2
    assert not any(step in plan for plan in plans for step in ("from_json", "Window"))


def test_batches_of_any_size_equal_one_loop(spark):
    """Batches are made up, and one is repeated as after a failure."""
    events = made_up_messages(9)
    out = tempfile.mkdtemp(prefix="consumer-")
    edges = [0, 1, 30, 31, 180, 400]
    for batch_id, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
        batch = messages(spark, events[start:end])
        for _ in range(2 if batch_id in (1, 3) else 1):
            stream.consume(batch, batch_id, out)
    expected = plain_fold(events)
    read = stream.read_messages(spark, out)
    assert read.count() == len(events)
    assert features(read.where("valid")) == expected
    newest = {}
    for offset, row in expected.items():
        newest[row[0]] = (offset, row)
    snapshot = stream.read_snapshot(spark, out).withColumnRenamed("last_msg_offset", "msg_offset")
    assert features(snapshot) == dict(newest.values())
    assert snapshot.count() == len(newest)


def test_keyed_table_keeps_one_row_a_key(spark):
    path, expected, rng = tempfile.mkdtemp(prefix="keyed-"), {}, random.Random(3)
    for batch_id in range(12):
        rows = {f"k{rng.randrange(40)}": batch_id * 100 + i for i in range(rng.choice([1, 5, 30]))}
        for _ in range(2 if batch_id % 5 == 0 else 1):  # every fifth batch is repeated
            keyed.merge_keyed(spark.createDataFrame(list(rows.items()), "k string, v int"), path, ["k"], batch_id)
        before = keyed.read_keyed(spark, path, "k string, v int", ["k"], before=batch_id)
        assert dict(map(tuple, before.collect())) == expected
        expected = expected | rows
        now = keyed.read_keyed(spark, path, "k string, v int", ["k"])
        assert sorted(map(tuple, now.collect())) == sorted(expected.items())
        folders = [folder for _, folder in keyed.segments(spark, path)]
        assert spark.read.parquet(*folders).count() < 2 * len(expected)


def test_validation_moves_only_the_columns_asked_for(spark):
    judged = ops.validate_events(ops.decode_events(messages(spark, made_up_messages(1))))
    plan = judged.select("msg_offset", "event_timestamp", "valid", "reason")._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    moved = plan.children().head().output()
    names = {moved.apply(i).name() for i in range(moved.size())}
    assert {"session_id", "event_timestamp"} <= names
    assert not names & {"customer_id", "product_id", "seller_id", "event_ts"}


def test_first_batch_of_a_keyed_table_is_computed_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        seen.add(1)
        return True

    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int").where(counted("k"))
    keyed.merge_keyed(rows, str(tmp_path), ["k"], 0)
    assert seen.value == 2
    assert {tuple(r) for r in keyed.read_keyed(spark, str(tmp_path), "k string, v int", ["k"]).collect()} == {("a", 1), ("b", 2)}
