"""Drift scores against NumPy, histories against a nested loop, and sessions built from clicks."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from conftest import ts
from cartsight.operators import drift
from cartsight.operators.click_sessions import click_sessions, session_outcomes
from cartsight.operators.events import session_features, validate_events
from cartsight.operators.running import totals_before
from pyspark.sql import functions as F


def expected_psi(ref, cur):
    ref, cur = ([v for v in side if v is not None and math.isfinite(v)] for side in (ref, cur))
    if not ref or not cur:
        return None
    if len(set(ref)) <= 20:
        bins = sorted(set(ref) | set(cur))
        r, c = ([side.count(b) / len(side) for b in bins] for side in (ref, cur))
    else:
        k = math.ceil(math.log2(len(ref)) + 1)
        span = (min(ref + cur), max(ref + cur))
        r, c = (np.histogram(side, k, span)[0] / len(side) for side in (ref, cur))
    pairs = [(max(a, 1e-4) if a == 0 else a, 1e-4 if b == 0 else b) for a, b in zip(r, c)]
    return sum((b - a) * math.log(b / a) for a, b in pairs)


def test_drift_of_each_group_against_numpy(spark):
    rng = random.Random(5)
    ref = [(rng.gauss(0, 1), float(rng.randrange(3)), None) for _ in range(128)] + [(float("inf"), float("nan"), None)]
    days = {
        1: [(rng.gauss(0.5, 2), float(rng.randrange(500)), 1.0) for _ in range(300)],
        2: [(rng.gauss(9, 1), 1.0, None), (float("nan"), None, None)],
        3: [(None, None, None)],
    }
    schema = "a double, b double, c double"
    current = spark.createDataFrame([(d, *row) for d, rows in days.items() for row in rows], f"day int, {schema}")
    out = drift.column_drift(spark.createDataFrame(ref, schema), current, ["a", "b", "c"], by=["day"]).collect()
    assert len(out) == 9
    for row in out:
        i = "abc".index(row.feature)
        want = expected_psi([r[i] for r in ref], [r[i] for r in days[row.day]])
        assert row.psi == (None if want is None else pytest.approx(want))
        assert row.drifted == (want is not None and want >= 0.1)


def test_drift_without_current_rows(spark):
    rows = spark.createDataFrame([(1.0,)], "a double")
    row = drift.column_drift(rows, rows.limit(0), ["a"]).first()
    assert (row.psi, row.drifted, row.n_reference, row.n_current) == (None, False, 1, 0)


def test_totals_before_against_a_nested_loop(spark):
    rng = random.Random(1)
    start = ts("2018-08-01 00:00:00").timestamp()
    rows = [(i, rng.choice(["hot", "hot", "b", None]), start + rng.randrange(40) * 7200) for i in range(60)]
    facts = [(rng.choice(["hot", "b", None]), start + rng.randrange(40) * 7200, rng.randrange(9)) for _ in range(80)]
    asked = spark.createDataFrame(rows, "id int, k string, t double").withColumn("t", F.timestamp_seconds("t"))
    dated = spark.createDataFrame(facts, "k string, t double, v long").withColumn("t", F.timestamp_seconds("t"))
    out = totals_before(asked, "k", "t", dated, "k", "t", {"total": F.col("v")})
    want = {i: sum(v for fk, ft, v in facts if k is not None and fk == k and ft < t) for i, k, t in rows}
    assert {r.id: r.total for r in out.collect()} == want


# Made-up clicks: (offset, session, product, type, time of day on 2018-08-10, price).
CLICKS = [
    (1, "s1", "p", "page_view", "10:00:00", None),
    (2, "s1", "p", "page_view", "10:05:00", None),
    (3, "s1", "p", "add_to_cart", "10:06:00", 20.0),
    (4, "s1", "p", "purchase", "10:10:00", 20.0),
    (5, "s1", "p", "page_view", "10:20:00", None),
    (6, "s2", "p", "page_view", "10:10:00", None),
    (7, "s3", "p", "page_view", "12:00:00", None),
    (8, "s3", "p", "checkout_start", "12:01:00", 5.0),
    (9, "s4", "p", "purchase", "12:30:00", 5.0),
]


def test_click_sessions_know_only_what_came_before(spark):
    decoded = spark.createDataFrame(
        [(o, s, True, s, "c", p, "v", e, f"2018-08-10T{t}Z", price) for o, s, p, e, t, price in CLICKS],
        "msg_offset long, msg_key string, is_json boolean, session_id string, customer_id string, product_id string, "
        "seller_id string, event_type string, event_ts string, price double",
    )
    validated = validate_events(decoded)
    purchases = spark.createDataFrame(
        [("c", ts("2018-08-10 10:05:00"), 10.0), ("c", ts("2018-08-10 11:00:00"), 20.0)],
        "customer_id string, order_purchase_timestamp timestamp, order_value double",
    )
    credited = spark.createDataFrame(
        [("v", ts("2018-08-10 00:00:00"), 4), ("v", ts("2018-08-10 00:00:00"), None), ("v", ts("2018-08-11 00:00:00"), 1)],
        "seller_id string, review_creation_date timestamp, review_score int",
    )
    table = click_sessions(session_features(validated), session_outcomes(validated), purchases, credited)
    rows = {
        (r.session_id, r.stage): (
            r.user_total_orders, r.user_avg_order_value, r.product_view_count_7d, r.product_conversion_rate_7d,
            r.seller_avg_review_score, r.session_page_views, r.purchased_within_session,
        )
        for r in table.collect()
    }
    assert rows == {
        ("s1", "browse"): (0, None, 0, None, 4.0, 2, 1),
        ("s1", "cart"): (1, 10.0, 0, None, 4.0, 2, 1),
        ("s2", "browse"): (1, 10.0, 0, None, 4.0, 1, 0),
        ("s3", "browse"): (2, 15.0, 2, 0.5, 4.0, 1, 0),
        ("s3", "checkout"): (2, 15.0, 2, 0.5, 4.0, 1, 0),
    }
