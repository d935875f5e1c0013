"""Reads that are split by key over JDBC, and topics that are read by offset."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartsight.plans import events
from cartsight.sources import tables
from cartsight.streaming import sessions as stream

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_a_bound_stops_inside_a_file(spark, data_dir):
    topic, out = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="consumer-")
    clicks = spark.read.parquet(f"{data_dir}/sf0.001/click_messages.parquet")
    offsets = sorted(r[0] for r in clicks.select("msg_offset").collect())
    # Two files with a gap of offsets between them; the second comes later.
    first, second = offsets[:500], offsets[510:]
    clicks.where(F.col("msg_offset") <= first[-1]).coalesce(1).write.parquet(f"{topic}/click_messages-a.parquet")

    def read():
        return sorted(r[0] for r in stream.read_messages(spark, out).select("msg_offset").collect())

    events.run_consumer(spark, topic, out, max_messages=123)
    assert read() == first[:123]
    clicks.where(F.col("msg_offset") >= second[0]).repartition(3).write.parquet(f"{topic}/click_messages-b.parquet")
    events.run_consumer(spark, topic, out, max_messages=400)
    assert read() == (first + second)[:523]
    events.run_consumer(spark, topic, out)
    assert read() == first + second
    events.run_consumer(spark, topic, out, max_messages=5)
    assert read() == first + second


def test_written_tables_are_packed_tightly(spark, tmp_path):
    rows = spark.range(5).select(F.sha2(F.col("id").cast("string"), 256).alias("key")).coalesce(1)
    written = [tables.write_table(rows, f"{tmp_path}/table"), tables.write_batch(rows, f"{tmp_path}/log", 0)]
    for folder in written:
        (file,) = Path(folder).glob("*.parquet")
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
