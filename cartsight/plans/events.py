"""Click-stream jobs: decode, validate, fold, consume, expand and replay."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.operators import events as ops
from cartsight.operators import ordering
from cartsight.functions.temporal import parse_event_time as event_instant
from cartsight.operators.click_sessions import click_sessions, session_outcomes
from cartsight.operators.sessions import session_lookup
from cartsight.plans.orders import OrderInputs
from cartsight.plans.sessions import build_sessions
from cartsight.schemas import CLICK_MESSAGES_SCHEMA
from cartsight.session import cut_lineage, scratch_path, stored
from cartsight.sources import raw, tables
from cartsight.streaming import sessions as stream


def decoded_messages(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ops.decode_events(raw.read_raw(spark, raw_dir, "click_messages"))


def event_source(spark: SparkSession, raw_dir: str, output_path: str | None = None) -> DataFrame:
    """Decode the click topic as a stream from its earliest message.

    Runs until the available input is consumed and returns what the stream
    wrote (an exactly-once Parquet sink).
    """
    output_path = output_path or scratch_path(spark, "event-source")
    decoded = ops.decode_events(stream.read_click_topic(spark, raw_dir))
    query = (
        decoded.writeStream.format("parquet")
        .option("path", os.path.join(output_path, "data"))
        .option("checkpointLocation", os.path.join(output_path, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(output_path, "data"))


def parse_event_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Acceptance and UTC instant of every event time text."""
    return ops.parse_event_times(decoded_messages(spark, raw_dir))


def event_span(spark: SparkSession, raw_dir: str) -> tuple[dt.datetime, ...]:
    """A whole second before the first accepted event time and one after the last; nothing without events."""
    second = F.unix_seconds("event_timestamp")
    span = parse_event_time(spark, raw_dir).agg(F.min(second) - 2, F.max(second) + 1).first()
    return tuple(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s) for s in span if s is not None)


def validate_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Verdict and first rejection reason of every message."""
    return ops.validate_events(decoded_messages(spark, raw_dir)).select(
        "msg_offset", "session_id", "valid", "reason"
    )


def quarantine(spark: SparkSession, raw_dir: str, path: str | None = None, strict: bool = False) -> DataFrame:
    """Write rejected messages with their reason to a quarantine table.

    With ``strict`` the job fails at the first (lowest-offset) rejected message.
    """
    judged = ops.validate_events(decoded_messages(spark, raw_dir))
    rejected = judged.where(~F.col("valid")).select(
        "msg_offset", "msg_key", "published_at", "session_id", "reason"
    )
    if strict:
        first = rejected.orderBy("msg_offset").limit(1).collect()
        if first:
            raise ValueError(
                f"message {first[0]['msg_offset']} rejected: {first[0]['reason']}"
            )
    path = path or scratch_path(spark, "quarantine")
    tables.write_table(rejected, path)
    return tables.read_table(spark, path)


def validated_messages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every message with its verdict, for jobs that read them more than once; each JSON value is read once."""
    decoded = stored(decoded_messages(spark, raw_dir), "decoded-clicks")
    return stored(ops.validate_events(decoded).select(*ops.JUDGED_COLUMNS), "validated-clicks")


def session_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running session features after each valid message (batch form)."""
    return ops.session_features(validated_messages(spark, raw_dir))


def offset_after(messages: DataFrame, count: int, done: int | None = None) -> int | None:
    """The offset that follows the first ``count`` messages after ``done``; None if there are fewer."""
    newer = messages.select("msg_offset").where(F.col("msg_offset") > (-1 if done is None else done))
    reached = ordering.global_positions(newer, ["msg_offset"]).where(F.col("position") == count).first()
    return reached and reached["msg_offset"] + 1


def run_consumer(
    spark: SparkSession, source: str, output_path: str | None = None, max_messages: int | None = None
) -> str:
    """Run the consumer over everything available now; returns its output folder.

    With ``max_messages`` it reads that many messages in the order of their
    offsets and stops, also inside a file (messages that share the last offset are
    read together). A later run on the same folder goes on where it stopped.
    """
    output_path = output_path or scratch_path(spark, "consumer")
    by_file, by_offset = (os.path.join(output_path, name) for name in ("_checkpoint", "_offsets"))
    if max_messages is None and not tables.path_exists(spark, by_offset):
        stream.start_consumer(spark, source, output_path, by_file).awaitTermination()
        return output_path
    if tables.path_exists(spark, by_file):
        raise ValueError(f"{output_path} was filled file by file; give a run with a bound a folder of its own")
    options = {}
    if max_messages is not None:
        done = stream.read_messages(spark, output_path).agg(F.max("msg_offset")).first()[0]
        topic = spark.read.schema(CLICK_MESSAGES_SCHEMA).parquet(f"{source}/click_messages*.parquet")
        until = offset_after(topic, max_messages, done)
        options = {} if until is None else {"until": str(until)}
    stream.start_consumer(spark, source, output_path, by_offset, "offsets", options).awaitTermination()
    return output_path


def session_features_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Session features from the stateful streaming consumer."""
    out = run_consumer(spark, raw_dir)
    return stream.read_messages(spark, out).where(F.col("valid")).select(*ops.FEATURE_OUTPUT)


def session_feature_consumer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Online session snapshot kept by the consumer."""
    return stream.read_snapshot(spark, run_consumer(spark, raw_dir))


def session_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The messages the consumer rejected, as its quarantine table holds them."""
    return stream.read_quarantine(spark, run_consumer(spark, raw_dir))


def daily_click_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per day of a session's first valid message: sessions by step reached, and abandoned cart value."""
    judged = validated_messages(spark, raw_dir)
    folded = ops.session_features(judged).select("msg_offset", "event_timestamp", "session_cart_value")
    valid = judged.where(F.col("valid")).select("msg_offset", "session_id", "event_type").join(folded, "msg_offset")
    reached = {"cart": "add_to_cart", "checkout": "checkout_start", "purchase": "purchase"}
    sessions = valid.groupBy("session_id").agg(
        F.to_date(F.min_by("event_timestamp", "msg_offset")).alias("day"),
        F.max_by("session_cart_value", "msg_offset").alias("cart_value"),
        *(F.max((F.col("event_type") == kind).cast("int")).alias(step) for step, kind in reached.items()),
    )
    return (
        sessions.groupBy("day")
        .agg(
            F.count("*").alias("sessions"),
            *(F.sum(step).alias(f"{step}_sessions") for step in reached),
            F.coalesce(F.sum(F.when(F.col("purchase") == 0, F.col("cart_value"))), F.lit(0.0)).alias("lost"),
        )
        .select(
            "day",
            "sessions",
            *(f"{step}_sessions" for step in reached),
            (F.col("purchase_sessions") / F.col("sessions")).alias("conversion_rate"),
            F.col("lost").alias("abandoned_cart_value"),
        )
    )


def stream_summary(spark: SparkSession, raw_dir: str, max_messages: int | None = None) -> DataFrame:
    """Messages read, updates pushed, messages rejected and sessions seen by one bounded run."""
    messages = stream.read_messages(spark, run_consumer(spark, raw_dir, max_messages=max_messages))
    return messages.agg(
        F.count("*").alias("messages_read"),
        F.count_if(F.col("valid")).alias("updates_pushed"),
        F.count_if(~F.col("valid")).alias("messages_rejected"),
        F.count_distinct(F.when(F.col("valid"), F.col("session_id"))).alias("sessions_seen"),
    )


def session_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Funnel events of every session of the session table."""
    return ops.session_events(build_sessions(spark, raw_dir))


def publish(messages: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write keyed messages to a topic folder (or Kafka), keeping per-key order.

    Messages of a key go to one partition, sorted by position, so a reader of
    that partition sees them in event order.
    """
    ordered = messages.repartition("key").sortWithinPartitions("key", "position")
    if fmt == "kafka":
        writer = ordered.select("key", "value").write.format("kafka")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    ordered.select("key", "position", "value").write.mode("errorifexists").parquet(path)


def event_sink(spark: SparkSession, raw_dir: str, path: str | None = None) -> DataFrame:
    """Publish every session's events as JSON messages keyed by session id."""
    messages = ops.event_messages(ops.session_events(build_sessions(spark, raw_dir)))
    path = path or scratch_path(spark, "event-topic")
    publish(messages, path)
    return spark.read.parquet(path).select("key", "position", "value")


def event_replay(
    spark: SparkSession,
    raw_dir: str,
    n_sessions: int = 500,
    session_table: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Replay the newest sessions as a click stream, oldest first."""
    sessions = build_sessions(spark, raw_dir, output_path=session_table)
    newest = ordering.latest_n(sessions, n_sessions)
    events = ops.session_events(newest.drop("position"))
    ordered = events.join(newest.select("session_id", "position"), "session_id")
    sequenced = ordering.global_positions(ordered, ["position", "event_index"], "sequence")
    messages = ops.event_messages(sequenced.drop("position")).join(
        sequenced.select(F.col("session_id").alias("key"), "event_index", "sequence"),
        ["key", "event_index"],
    )
    path = path or scratch_path(spark, "replay-topic")
    publish(messages.select("key", "position", "value", "event_index", "sequence"), path)
    return spark.read.parquet(path).join(
        messages.select("key", "position", "event_index", "sequence"), ["key", "position"]
    ).select("sequence", "key", "event_index", "value")


def topic_messages(spark: SparkSession, path: str) -> DataFrame:
    """A published topic folder as click messages, offsets in the order of positions."""
    topic = spark.read.parquet(path).withColumnRenamed("key", "msg_key")
    return topic.select(
        F.col("position").alias("msg_offset"),
        F.lit(0).alias("msg_partition"),
        "msg_key",
        "value",
        event_instant(F.get_json_object("value", "$.event_ts")).alias("published_at"),
    )


def publish_session(
    spark: SparkSession, raw_dir: str, path: str, session_id: str | None = None, session_table: str | None = None
) -> DataFrame:
    """Publish the events of one session, the newest by default; returns its row of the session table."""
    sessions = build_sessions(spark, raw_dir, output_path=session_table)
    chosen = cut_lineage(session_lookup(sessions, session_id))
    publish(ops.event_messages(ops.session_events(chosen)), path)
    return chosen


# Reference SQL (DuckDB dialect) over click_messages registered as a view:
# an independent statement of each message's verdict and first reason.
VALIDATE_EVENTS_SQL = r"""
with m as (
  select msg_offset,
         case when coalesce(json_valid(value), false) then json_type(value) = 'OBJECT' else false end as is_json,
         value
  from click_messages
),
d as (
  select msg_offset, is_json,
         case when is_json then json_extract_string(value, '$.session_id') end as session_id,
         case when is_json then json_extract_string(value, '$.customer_id') end as customer_id,
         case when is_json then json_extract_string(value, '$.product_id') end as product_id,
         case when is_json then json_extract_string(value, '$.event_type') end as event_type,
         case when is_json then json_extract_string(value, '$.event_ts') end as event_ts
  from m
),
o as (
  select session_id, min(msg_offset) as open_offset from d
  where is_json and session_id is not null and customer_id is not null and product_id is not null
  group by session_id
),
r as (
  select d.msg_offset, d.session_id,
    case
      when not d.is_json then 'malformed'
      when d.session_id is null or d.event_type is null or d.event_ts is null
           or ((d.customer_id is null or d.product_id is null)
               and not coalesce(o.open_offset < d.msg_offset, false)) then 'missing_field'
      when not regexp_full_match(d.event_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
           or try_cast(d.event_ts as timestamptz) is null then 'bad_time'
      when d.event_type not in ('page_view', 'add_to_cart', 'checkout_start', 'purchase') then 'unknown_type'
    end as reason
  from d left join o on o.session_id = d.session_id
)
select msg_offset, session_id, reason is null as valid, reason from r
"""


def click_session_table(spark: SparkSession, raw_dir: str, path: str | None = None) -> DataFrame:
    """Labelled training table from real click sessions, one row per session and funnel stage.

    Written as a new version of the Parquet table at ``path``.
    """
    validated = validated_messages(spark, raw_dir)
    inp = OrderInputs(spark, raw_dir)
    table = click_sessions(
        stored(ops.session_features(validated), "click-features"),
        stored(session_outcomes(validated), "session-outcomes"),
        inp.person_orders(),
        inp.credited,
    )
    return spark.read.parquet(tables.write_table(table, path or scratch_path(spark, "click-sessions")))
