"""Folder tables as streams, bounded consumer runs, reloads of new data, and strict parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartsight.functions.temporal import event_time_accepted
from cartsight.operators import ordering
from cartsight.plans import events, serving, warehouse
from cartsight.schemas import ORDER_TABLES
from cartsight.streaming import sessions as stream


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """The click messages as a folder of part files, beside the plain tables' folder."""
    out = str(tmp_path_factory.mktemp("tables"))
    messages = spark.read.parquet(f"{data_dir}/sf0.001/click_messages.parquet")
    messages.repartitionByRange(5, "msg_offset").write.parquet(f"{out}/click_messages.parquet")
    return out, messages.count()


def test_stopped_run_goes_on_without_losing_messages(spark, folders, tmp_path):
    source, total = folders
    out = str(tmp_path / "consumer")
    events.run_consumer(spark, source, out, max_messages=1)
    assert 0 < stream.read_messages(spark, out).count() <= total
    events.run_consumer(spark, source, out)
    messages = stream.read_messages(spark, out)
    assert messages.count() == messages.select("msg_offset").distinct().count() == total
    rejected = events.validate_events(spark, source).where("not valid").select("msg_offset", "reason")
    held = stream.read_quarantine(spark, out)
    assert sorted(held.select("msg_offset", "reason").collect()) == sorted(rejected.collect())
    assert held.where("published_at is null").count() == 0


def test_reload_takes_the_given_folder(spark, data_dir, tmp_path):
    first = f"{data_dir}/sf0.001"
    for name in ORDER_TABLES:
        table = spark.read.parquet(f"{first}/{name}.parquet")
        if name == "order_lines":
            table = table.where("order_item_id = 1")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for folder in (first, str(tmp_path)):
        rows = {r.relation: r.row_count for r in warehouse.feature_marts_refresh(spark, folder).collect()}
        assert rows["stg_order_items"] == spark.read.parquet(f"{folder}/order_lines.parquet").count()


def test_unparsable_review_time_fails_the_read(spark, data_dir, tmp_path):
    for name in ORDER_TABLES:
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "order_reviews":
            table = table.withColumn("review_creation_date", F.lit("n/a"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(Exception, match="review time"):
        warehouse.csv_source(spark, str(tmp_path)).collect()


def test_event_time_ends_with_its_zone(spark):
    rows = spark.createDataFrame([("2018-08-01T10:00:00Z",), ("2018-08-01T10:00:00Z\n",)], "t string")
    assert [r[0] for r in rows.select(event_time_accepted("t")).collect()] == [True, False]


def test_latest_rows_are_numbered_oldest_first(spark):
    rows = spark.createDataFrame([(i, f"s{i}") for i in range(20)], "session_ts long, session_id string")
    newest = ordering.latest_n(rows, 3).orderBy("position").collect()
    assert [(r.session_ts, r.position) for r in newest] == [(17, 1), (18, 2), (19, 3)]


def test_calibration_covers_every_prediction(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = serving.served_calibration(spark, folder).collect()
    scored = serving.served_prediction_labels(spark, folder).where("score is not null and not isnan(score)")
    assert sum(r.predictions for r in rows) == scored.count()
    assert all(r.mean_score <= r.upper_bound and r.purchases <= r.predictions for r in rows)


def test_daily_funnel_counts_each_session_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = events.daily_click_funnel(spark, folder).collect()
    sessions = events.session_features(spark, folder).select("session_id").distinct().count()
    assert sum(r.sessions for r in rows) == sessions
