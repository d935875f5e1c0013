"""The click-topic consumer as a Structured Streaming query.

Each micro-batch is judged and folded by the same code as a batch job
(``operators.events``), starting from what earlier batches left of its sessions.
The newest features of every session are kept in a table with one row per
session, which is both the state of the consumer and the online snapshot. A
session that fills a batch is spread over tasks. There is no watermark and no
timeout: an idle session keeps its row, and a late event is still applied.

Everything a micro-batch writes carries its id, so a batch repeated after a
failure starts from the same state and counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.operators.events import (
    BEFORE_ALL,
    FEATURE_OUTPUT,
    JUDGED_COLUMNS,
    decode_events,
    folded_events,
    validate_events,
)
from cartsight.schemas import CLICK_MESSAGES_SCHEMA
from cartsight.session import cut_lineage, stored
from cartsight.sources import tables
from cartsight.sources.keyed import latest_batch, merge_keyed, read_keyed
from cartsight.sources.offset_topic import OffsetTopic

FEATURE_SCHEMA = (
    "session_id string, customer_id string, product_id string, seller_id string, event_timestamp timestamp, "
    "session_page_views int, session_cart_value double, minutes_since_last_event double, checkout_started int"
)
SNAPSHOT_SCHEMA = f"{FEATURE_SCHEMA}, last_msg_offset long"
MESSAGE_SCHEMA = (
    f"msg_offset long, valid boolean, reason string, event_type string, {FEATURE_SCHEMA}, "
    "msg_key string, published_at timestamp, open_offset long"
)
QUARANTINE_SCHEMA = "msg_offset long, msg_key string, published_at timestamp, reason string"


def read_click_topic(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The click topic as a stream of (msg_offset, msg_key, value, published_at, ...).

    ``fmt='parquet'`` reads ``click_messages*.parquet`` in the folder, each a file
    or a folder of part files, with the declared message schema, from the
    earliest file on;
    ``fmt='offsets'`` reads the same files by message offset, up to the option
    ``until`` (see ``sources.offset_topic``);
    ``fmt='kafka'`` reads a Kafka topic from the earliest offset (options
    carry the servers and topic).
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("published_at"),
        )
    if fmt == "offsets":
        spark.dataSource.register(OffsetTopic)
        return spark.readStream.format(OffsetTopic.name()).options(path=source, **(options or {})).load()
    reader = spark.readStream.schema(CLICK_MESSAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(f"{source}/click_messages*.parquet")


def judged_messages(decoded: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Every decoded message with its verdict and, when valid, its session's features after it.

    Messages of an open session name the ids of the message that opened it.
    """
    judged = stored(validate_events(decoded, carried).select(*JUDGED_COLUMNS), "validated-clicks")
    valid = folded_events(judged, carried, keep=["msg_key", "published_at"])
    valid = valid.withColumns({"valid": F.lit(True), "reason": F.lit(None).cast("string")})
    rejected = judged.where("not valid").select(
        "msg_offset",
        "valid",
        "reason",
        "event_type",
        "session_id",
        *[F.col(f"open_{name}").alias(name) for name in ("customer_id", "product_id", "seller_id")],
        "msg_key",
        "published_at",
        "open_offset",
    )
    return valid.unionByName(rejected, allowMissingColumns=True)


def session_updates(judged: DataFrame) -> DataFrame:
    """The newest features of each session that a batch opened or changed.

    Features are NULL for a session that only has rejected messages so far.
    """
    ids = ["customer_id", "product_id", "seller_id"]
    features = [c for c in FEATURE_OUTPUT if c not in ("msg_offset", "session_id", *ids)]
    accepted = F.when(F.col("valid"), F.col("msg_offset"))
    return (
        judged.where(F.col("open_offset").isNotNull())
        .groupBy("session_id")
        .agg(
            F.any_value(F.struct(*ids)).alias("_ids"),
            F.max_by(F.struct(*features), accepted).alias("_newest"),
            F.max(accepted).alias("last_msg_offset"),
            F.max("open_offset").alias("_opened"),
        )
        .where(F.col("last_msg_offset").isNotNull() | (F.col("_opened") > BEFORE_ALL))
        .select("session_id", "_ids.*", *[F.col(f"_newest.{c}").alias(c) for c in features], "last_msg_offset")
    )


def consume(batch: DataFrame, batch_id: int, output_path: str) -> DataFrame:
    """Judge and fold one micro-batch; returns its messages as written.

    Writes ``messages`` (every judged message), ``quarantine`` (the rejected
    ones with their reason) and ``sessions`` (the snapshot) under ``output_path``.
    """
    spark = batch.sparkSession
    sessions_path = os.path.join(output_path, "sessions")
    # Reading the JSON values is most of the work, so it is done once.
    decoded = stored(decode_events(batch), "decoded-clicks")
    carried = None
    if latest_batch(spark, sessions_path, before=batch_id) is not None:
        known = read_keyed(spark, sessions_path, SNAPSHOT_SCHEMA, ["session_id"], before=batch_id)
        touched = decoded.select("session_id").distinct()
        carried = cut_lineage(known.join(touched, "session_id", "left_semi"))
    written = tables.write_batch(judged_messages(decoded, carried), os.path.join(output_path, "messages"), batch_id)
    judged = spark.read.schema(MESSAGE_SCHEMA).parquet(written)
    rejected = judged.where("not valid").select("msg_offset", "msg_key", "published_at", "reason")
    tables.write_batch(rejected, os.path.join(output_path, "quarantine"), batch_id)
    merge_keyed(session_updates(judged), sessions_path, ["session_id"], batch_id)
    return judged


def start_consumer(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the consumer on a click topic; see :func:`consume` for what it writes."""
    stream = read_click_topic(spark, source, fmt, options, max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        consume(batch, batch_id, output_path)

    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_messages(spark: SparkSession, output_path: str) -> DataFrame:
    return tables.read_batches(spark, os.path.join(output_path, "messages"), MESSAGE_SCHEMA)


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Rejected messages with their key, publish time and reason."""
    return tables.read_batches(spark, os.path.join(output_path, "quarantine"), QUARANTINE_SCHEMA)


def read_snapshot(spark: SparkSession, output_path: str) -> DataFrame:
    """The online session snapshot: the features of each session after its latest valid message."""
    sessions = read_keyed(spark, os.path.join(output_path, "sessions"), SNAPSHOT_SCHEMA, ["session_id"])
    return sessions.where(F.col("last_msg_offset").isNotNull())
