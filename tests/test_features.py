"""Point-in-time joins, TTL bounds and incremental snapshots."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cartsight.operators import features as ops
from cartsight.plans import features as plans
from cartsight.plans import sessions
from cartsight.schemas import VIEW_KEYS
from cartsight.session import cut_lineage
from conftest import ts

SPINE = "session_id string, customer_id string, product_id string, seller_id string, event_timestamp timestamp, purchased_within_session int"
USER = "customer_id string, event_timestamp timestamp, order_id string, user_total_orders int, user_avg_order_value double"


def _join_user(spark, user_rows, at="2018-06-01 00:00:00"):
    spine = spark.createDataFrame([("s1", "u1", "p", "x", ts(at), 1)], SPINE)
    user = spark.createDataFrame(user_rows, USER)
    return ops.point_in_time_join(spine, {"user": user}).first()


def test_ttl_bound_is_inclusive(spark):
    exactly = _join_user(spark, [("u1", ts("2017-06-01 00:00:00"), "o1", 3, 5.0)])
    assert exactly["user_total_orders"] == 3
    older = _join_user(spark, [("u1", ts("2017-05-31 23:59:59.999999"), "o1", 3, 5.0)])
    assert older["user_total_orders"] is None


def test_null_feature_is_not_filled_from_older_row(spark):
    row = _join_user(
        spark,
        [("u1", ts("2018-01-01 00:00:00"), "o1", 1, 5.0), ("u1", ts("2018-02-01 00:00:00"), "o2", 2, None)],
    )
    assert row["user_total_orders"] == 2 and row["user_avg_order_value"] is None


def test_same_time_rows_rank_by_tiebreaker(spark):
    row = _join_user(
        spark,
        [("u1", ts("2018-06-01 00:00:00"), "o1", 1, 1.0), ("u1", ts("2018-06-01 00:00:00"), "o2", 2, 2.0)],
    )
    assert row["user_total_orders"] == 2


def test_missing_column_fails(spark):
    spine = spark.createDataFrame([("s1", "u1", "p", "x", ts("2018-01-01 00:00:00"), 1)], SPINE)
    user = spark.createDataFrame([("u1", ts("2018-01-01 00:00:00"), "o1", 1, 1.0)], USER).drop("user_avg_order_value")
    try:
        ops.point_in_time_join(spine, {"user": user})
    except ValueError as exc:
        assert "user_avg_order_value" in str(exc)
    else:
        raise AssertionError("expected a failure")


def _rows(snapshot):
    return sorted((r.view, r.entity_key, r.event_timestamp, sorted(r.features.items(), key=str)) for r in snapshot.collect())


def test_a_second_run_needs_only_newer_rows(spark, data_dir, monkeypatch):
    """The second run sees no order, review or session that the first one has taken up."""
    raw, newer = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="newer-")
    store, other = tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="store-")
    sessions = cut_lineage(plans.stage_sessions(spark, raw))
    first, last = dt.datetime(2018, 3, 1), dt.datetime(2018, 9, 1)
    for name, time in {"shop_orders": "order_purchase_timestamp", "order_reviews": "review_creation_date"}.items():
        rows = spark.read.parquet(f"{raw}/{name}.parquet")
        rows.where(F.col(time) > "2018-03-01 00:00:00").write.parquet(f"{newer}/{name}.parquet")
    for name in ("order_lines", "shoppers"):
        spark.read.parquet(f"{raw}/{name}.parquet").write.parquet(f"{newer}/{name}.parquet")
    monkeypatch.setattr(plans, "stage_sessions", lambda spark, folder: sessions)
    full = _rows(plans.materialize(spark, raw, other, last))
    early = _rows(plans.materialize(spark, raw, store, first))
    monkeypatch.setattr(plans, "stage_sessions", lambda spark, folder: sessions.where("session_ts > '2018-03-01'"))
    with monkeypatch.context() as broken:  # a run that fails at its last step leaves the snapshot as it was
        broken.setattr(plans.tables, "write_json_record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            plans.materialize(spark, newer, store, dt.datetime(2018, 7, 1))
    assert _rows(plans.online_snapshot(spark, store)) == early != full
    assert _rows(plans.materialize(spark, newer, store, last)) == full
    assert plans.recorded_end(spark, store) == last
    assert _rows(plans.materialize(spark, newer, store, first)) == full


def test_incremental_equals_full(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    full = plans.latest_snapshot(spark, raw)
    inc = plans.incremental_snapshot(spark, raw)

    def norm(df):
        return df.select("view", "entity_key", "event_timestamp", F.to_json("features").alias("f"),
                         "customer_id", "product_id", "seller_id")

    assert norm(full).exceptAll(norm(inc)).count() == 0
    assert norm(inc).exceptAll(norm(full)).count() == 0


def test_one_scan_matches_each_view_alone(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    views = {name: cut_lineage(rows) for name, rows in plans.feature_views(spark, raw).items()}
    spine = plans.stage_sessions(spark, raw).withColumnRenamed("session_ts", "event_timestamp")
    spine = spine.select("session_id", "customer_id", "product_id", "seller_id", "event_timestamp")
    odd = spine.limit(3).withColumns({"customer_id": F.lit(None).cast("string"), "seller_id": F.lit("nobody")})
    spine = cut_lineage(spine.unionByName(odd).unionByName(odd).unionByName(odd.select("session_id", *[
        F.lit(None).cast(spine.schema[c].dataType).alias(c) for c in spine.columns[1:]
    ])))
    together = ops.asof_views(spine, "event_timestamp", views)
    alone = spine
    for name, rows in views.items():
        spec = ops.default_view(name)
        alone = cut_lineage(ops.asof_attach(alone, spec.key, "event_timestamp", "session_id", rows, spec, f"_m_{name}"))
    assert sorted(map(str, together.collect())) == sorted(map(str, alone.collect()))


def test_views_of_one_session_hold_its_entities_only(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    newest = sessions.session_lookup(spark, raw).first().asDict()
    every = plans.feature_views(spark, raw)
    for name, rows in plans.entity_views(spark, raw, newest).items():
        key = VIEW_KEYS[name]
        expected = every[name].where(F.col(key) == newest[key])
        found = sorted(map(str, rows.collect()))
        assert found == sorted(map(str, expected.collect()))
        assert found or name != "product"
