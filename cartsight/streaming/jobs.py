"""Streaming jobs: request rates on the serving log and live scoring of click sessions."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.operators import traffic
from cartsight.operators.features import asof_views, default_view, within_ttl
from cartsight.operators.scoring import feature_map
from cartsight.schemas import FEATURE_COLUMNS, SERVE_LOG_SCHEMA, VIEW_FEATURES
from cartsight.session import scratch_path
from cartsight.sources import tables
from cartsight.streaming import sessions as session_stream

# Rows later than this behind the newest started_at seen may be dropped.
LATENESS = "15 minutes"


def read_serve_log(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SERVE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source}/serve_log*.parquet")


def start_request_rates(
    spark: SparkSession, source: str, output_path: str, max_files_per_trigger: int | None = None
):
    """Sliding-window request rates as a stream; per-batch window updates are logged.

    Exact repeats are dropped within the lateness bound, windows are kept
    until the watermark passes them, and each micro-batch's updated windows
    are written idempotently by batch id.
    """
    log = read_serve_log(spark, source, max_files_per_trigger).withWatermark("started_at", LATENESS)
    deduped = log.dropDuplicates(SERVE_LOG_SCHEMA.fieldNames())
    rates = traffic.request_rates(traffic.request_outcomes(deduped.select(*SERVE_LOG_SCHEMA.fieldNames())))

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(batch.withColumn("_batch", F.lit(batch_id).cast("long")), output_path, batch_id)

    return (
        rates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", os.path.join(output_path, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def read_request_rates(spark: SparkSession, output_path: str) -> DataFrame:
    """Final window rows: the latest update of each (window, grouping, value)."""
    schema = (
        "window_start timestamp, window_end timestamp, grouping string, group_value string, "
        "requests long, rate double, _batch long"
    )
    updates = tables.read_batches(spark, output_path, schema)
    keys = ["window_start", "window_end", "grouping", "group_value"]
    return (
        updates.groupBy(*keys)
        .agg(F.max_by(F.struct("requests", "rate"), F.col("_batch")).alias("_v"))
        .select(*keys, "_v.requests", "_v.rate")
    )


def request_rates_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Request rates maintained by a streaming query over the serving log."""
    out = scratch_path(spark, "request-rates")
    start_request_rates(spark, raw_dir, out).awaitTermination()
    return read_request_rates(spark, out)


def score_live_batch(batch: DataFrame, views: dict[str, DataFrame], scorer) -> DataFrame:
    """Score one micro-batch of session feature rows with the newest feature rows at their times."""
    keys = {name: default_view(name).key for name in ("user", "product", "seller")}
    history = {name: views[name].join(batch.select(key).distinct(), key, "left_semi") for name, key in keys.items()}
    frame = asof_views(batch.where(F.col("valid")), "event_timestamp", history)
    cols = []
    for name in ("user", "product", "seller"):
        spec = default_view(name)
        live = within_ttl(f"_m_{name}", "event_timestamp", spec.ttl_seconds)
        for feat in spec.features:
            cols.append(F.when(live, F.col(f"_m_{name}.{feat}")).cast("double").alias(feat))
    session_cols = [F.col(f).cast("double").alias(f) for f in VIEW_FEATURES["session"]]
    feats = frame.select(
        "msg_offset", "session_id", "customer_id", "product_id", "seller_id", "event_timestamp",
        *cols, *session_cols,
    ).select("msg_offset", "session_id", "customer_id", "product_id", "seller_id", "event_timestamp",
             *FEATURE_COLUMNS)
    scored = scorer(feats)
    return scored.select(
        "msg_offset",
        "session_id",
        "customer_id",
        "product_id",
        "seller_id",
        "event_timestamp",
        feature_map().alias("features"),
        F.col("probability").alias("conversion_probability"),
        (F.col("probability") >= 0.5).alias("will_purchase"),
        F.lit("online").alias("source"),
    )


def start_live_scoring(
    spark: SparkSession,
    source: str,
    output_path: str,
    views_between: Callable[[int, int], dict[str, DataFrame]],
    scorer,
    max_files_per_trigger: int | None = None,
):
    """Live scoring: click stream, session state, batch features, model, prediction log.

    ``views_between(first, last)`` gives the rows of the user, product and seller
    views that events from ``first`` to ``last`` (seconds since 1970) can need. So a
    micro-batch reads what its own time span asks for, not all feature history.
    """
    stream = session_stream.read_click_topic(spark, source, max_files_per_trigger=max_files_per_trigger)
    log_path = os.path.join(output_path, "predictions")

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = session_stream.consume(batch, batch_id, output_path)
        second = F.unix_seconds("event_timestamp")
        span = judged.where("valid").agg(F.min(second).alias("first"), F.max(second).alias("last")).first()
        if span["first"] is not None:
            views = views_between(span["first"], span["last"])
            tables.write_batch(score_live_batch(judged, views, scorer), log_path, batch_id)

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(output_path, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


PREDICTION_SCHEMA = (
    "msg_offset long, session_id string, customer_id string, product_id string, seller_id string, "
    "event_timestamp timestamp, features map<string,double>, conversion_probability double, "
    "will_purchase boolean, source string"
)


def live_scoring_stream(spark: SparkSession, raw_dir: str, store_path: str | None = None) -> DataFrame:
    """Prediction log of live scoring over the whole click topic.

    Features come from the online store at ``store_path``, as the daily runs
    keep it. Without one, a store is built in two runs: up to the topic's first
    event, and from there to its last.
    """
    from cartsight.operators.model import probability_of
    from cartsight.plans.events import event_span
    from cartsight.plans.features import materialize, stored_views
    from cartsight.plans.training import serving_model

    model = serving_model(spark, raw_dir)
    if store_path is None:
        store_path = scratch_path(spark, "online-store")
        for end in event_span(spark, raw_dir):
            materialize(spark, raw_dir, store_path, end)
    out = scratch_path(spark, "live-scoring")
    start_live_scoring(
        spark,
        raw_dir,
        out,
        partial(stored_views, spark, store_path, ("user", "product", "seller")),
        lambda df: probability_of(model, df, "probability"),
    ).awaitTermination()
    return tables.read_batches(spark, os.path.join(out, "predictions"), PREDICTION_SCHEMA)
