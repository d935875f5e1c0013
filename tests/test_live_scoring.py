"""Live scoring of click sessions against a batch join over all feature history."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cartsight.operators.features import point_in_time_join
from cartsight.plans import events, features
from cartsight.schemas import FEATURE_COLUMNS, LABEL_COLUMN
from cartsight.session import cut_lineage
from cartsight.sources import tables
from cartsight.streaming import jobs

BATCH_VIEWS = ("user", "product", "seller")


def plain_scorer(rows):
    """Made up: a probability that depends on one feature."""
    return rows.withColumn("probability", F.coalesce(1 / (1 + F.col("session_page_views")), F.lit(0.0)))


def test_scores_after_a_restart_equal_a_join_over_all_history(spark, data_dir):
    raw, topic, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="scores-")
    clicks = spark.read.parquet(f"{raw}/click_messages.parquet")
    middle = clicks.agg(F.median("msg_offset")).first()[0]
    store = tempfile.mkdtemp(prefix="store-")
    folded = cut_lineage(events.session_features(spark, raw))
    later = folded.where(F.col("msg_offset") >= middle).agg(F.date_format(F.min("event_timestamp"), "yyyy-MM-dd HH:mm:ss"))
    # The first run ends just before the second half, so the first half has no snapshot to start from.
    features.materialize(spark, raw, store, dt.datetime.fromisoformat(later.first()[0]) - dt.timedelta(seconds=1))
    features.materialize(spark, raw, store, events.event_span(spark, raw)[1])
    asked = []

    def views_between(since, until):
        asked.append(views := features.stored_views(spark, store, BATCH_VIEWS, since, until))
        return views

    # The second half arrives after the query has stopped.
    for part, rows in enumerate([clicks.where(F.col("msg_offset") < middle), clicks.where(F.col("msg_offset") >= middle)]):
        rows.coalesce(1).write.parquet(f"{topic}/click_messages-{part}.parquet")
        jobs.start_live_scoring(spark, topic, out, views_between, plain_scorer).awaitTermination()
    log = tables.read_batches(spark, os.path.join(out, "predictions"), jobs.PREDICTION_SCHEMA)

    views = {name: cut_lineage(rows) for name, rows in features.feature_views(spark, raw).items() if name in BATCH_VIEWS}
    spine = folded.select(
        F.col("msg_offset").cast("string").alias("session_id"),
        "customer_id", "product_id", "seller_id", "event_timestamp", F.lit(0).alias(LABEL_COLUMN),
    )
    joined = point_in_time_join(spine, views).withColumnRenamed("session_id", "msg_offset")
    batch = [c for c in FEATURE_COLUMNS if c in joined.columns]
    expected = {int(r["msg_offset"]): [None if r[c] is None else float(r[c]) for c in batch] for r in joined.collect()}
    found = {r["msg_offset"]: [r["features"][c] for c in batch] for r in log.collect()}
    assert found == expected and log.count() == folded.count()
    assert any(None not in row for row in found.values())
    assert len(asked) == 2
    for name in BATCH_VIEWS:  # later batches read less than the whole history
        assert asked[1][name].count() < views[name].count()


def test_without_a_store_features_are_missing(spark):
    empty = tempfile.mkdtemp(prefix="store-")
    views = features.stored_views(spark, empty, BATCH_VIEWS, 0, 10)
    assert {name: rows.count() for name, rows in views.items()} == dict.fromkeys(BATCH_VIEWS, 0)
