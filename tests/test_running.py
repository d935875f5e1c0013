"""Running aggregates: keys with few rows move once, keys with many are cut, and both give the same."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartsight.operators import ordering, running
from cartsight.plans import features, serving

ROWS = [(key, at, 10 * at + len(key or "")) for key in ("a", "bb", None) for at in range(1, 8)] + [("ccc", 5, None)]


def scan(spark, opening=None):
    rows = spark.createDataFrame(ROWS, "key string, at long, value long")
    return running.running_aggregates(
        rows,
        keys=["key"],
        order_cols=["at"],
        bucket=F.floor(F.col("at") / 3).cast("long"),
        sums={"total": F.col("value")},
        lasts={} if opening else {"newest": F.when(F.col("at") % 2 == 0, F.col("value"))},
        firsts={} if opening else {"oldest": F.when(F.col("at") > 1, F.col("value"))},
        include_current=False,
        opening=opening,
    )


@pytest.mark.parametrize("limit", [0, 5, 1000])
def test_running_aggregates_with_cut_and_whole_keys(spark, monkeypatch, limit):
    monkeypatch.setattr(running, "MAX_UNCUT_ROWS", limit)
    found = {(r["key"], r["at"]): (r["total"], r["newest"], r["oldest"]) for r in scan(spark).collect()}
    assert len(found) == len(ROWS)
    for key, at, _ in ROWS:
        # Rows without a key see only their own bucket.
        before = [(t, v) for k, t, v in ROWS if k == key and t < at and (key is not None or t // 3 == at // 3)]
        newest = [v for t, v in before if t % 2 == 0]
        oldest = [v for t, v in before if t > 1]
        expected = (sum(v for _, v in before), newest[-1] if newest else None, oldest[0] if oldest else None)
        assert found[key, at] == expected


@pytest.mark.parametrize("limit", [0, 5, 1000])
def test_running_sums_go_on_from_an_opening(spark, monkeypatch, limit):
    monkeypatch.setattr(running, "MAX_UNCUT_ROWS", limit)
    opening = spark.createDataFrame([("a", 1000), ("ccc", 500)], "key string, total long")
    found = {(r["key"], r["at"]): r["total"] for r in scan(spark, opening).collect()}
    assert len(found) == len(ROWS)
    for key, at, _ in ROWS:
        if key is not None:
            earlier = sum(v for k, t, v in ROWS if k == key and t < at)
            assert found[key, at] == {"a": 1000, "ccc": 500}.get(key, 0) + earlier


def test_rows_of_small_keys_are_shuffled_once(spark):
    plan = scan(spark)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_time_split_sorts_only_times_and_ids(spark, monkeypatch):
    sorted_columns = []

    def recorded(df, *args, **kwargs):
        sorted_columns.append(df.columns)
        return positions(df, *args, **kwargs)

    positions = ordering.global_positions
    monkeypatch.setattr(ordering, "global_positions", recorded)
    rows = spark.range(10).select(
        F.timestamp_seconds("id").alias("session_ts"), F.lit("s").alias("session_id"), F.lit("wide").alias("text")
    )
    split = ordering.time_split(rows, 0.3)
    assert split.where("split = 'train'").count() == 7
    assert sorted_columns == [["session_ts", "session_id"]]
    # Rows that are equal in both are still dealt to both sides.
    alike = rows.withColumn("session_ts", F.timestamp_seconds(F.lit(0)))
    assert ordering.time_split(alike, 0.3).where("split = 'train'").count() == 7


def test_rows_read_repeatedly_are_written_first(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    live = serving.live_session_rows(spark, folder)
    views = features.feature_views(spark, folder)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (live, views["user"], views["seller"])]
    assert not any("Join" in plan for plan in plans)
