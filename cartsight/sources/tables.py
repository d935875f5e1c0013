"""Versioned Parquet tables on any Hadoop-compatible store.

A table path is a folder of versions ``v000001``, ``v000002``, ... Each write
adds a new version next to the old ones, and a reader takes the newest
version whose write completed (it holds ``_SUCCESS``). A table is therefore
never overwritten while someone reads it, a failed write leaves the previous
version in place, and nothing is deleted.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession

from cartsight.session import CODEC

_VERSION = re.compile(r"^v(\d{6,})$")
_BATCH = re.compile(r"^batch=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            success = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                out.append((int(m.group(1)), status.getPath().toString()))
    return sorted(out)


def _next_version_path(spark: SparkSession, path: str) -> str:
    fs, jpath, _ = _fs(spark, path)
    highest = 0
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            m = _VERSION.match(status.getPath().getName())
            if m:
                highest = max(highest, int(m.group(1)))
    return f"{path.rstrip('/')}/v{highest + 1:06d}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the path holds at least one complete version."""
    return bool(_versions(spark, path))


def latest_version(spark: SparkSession, path: str) -> str | None:
    versions = _versions(spark, path)
    return versions[-1][1] if versions else None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table."""
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(latest)


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path``; returns the version path."""
    target = _next_version_path(df.sparkSession, path)
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(target, compression=CODEC)
    return target


def write_json_record(spark: SparkSession, record: dict, path: str) -> str:
    """Write one JSON record as a new version at ``path`` (through Spark, to any store)."""
    target = _next_version_path(spark, path)
    spark.createDataFrame([(json.dumps(record, sort_keys=True, default=str),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(target)
    return target


def read_json_record(spark: SparkSession, path: str) -> dict | None:
    latest = latest_version(spark, path)
    if latest is None:
        return None
    rows = spark.read.text(latest).collect()
    return json.loads(rows[0]["value"]) if rows else None


def write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    """Write one micro-batch's rows idempotently, never replacing earlier files.

    Each attempt goes to ``batch=<id>/attempt=<uuid>``; readers take one
    complete attempt per batch, so a replayed batch (which recomputes the
    same rows from the same offsets and state) is counted once.
    """
    import uuid

    target = f"{path.rstrip('/')}/batch={int(batch_id):012d}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target, compression=CODEC)
    return target


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders under ``path`` whose write completed."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    folders = [status.getPath() for status in fs.listStatus(jpath) if status.isDirectory()]
    return sorted(f.toString() for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def complete_batches(
    spark: SparkSession, path: str, after: int | None = None, until: int | None = None
) -> list[str]:
    """One complete attempt folder per batch under ``path``, in batch order.

    With ``after``, only later batches; with ``until``, none beyond the first
    that has this id or a greater one.
    """
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = {m[1]: s for s in fs.listStatus(jpath) if (m := _BATCH.match(s.getPath().getName()))}
    chosen: list[str] = []
    for batch_id, batch in sorted((int(name), status.getPath().toString()) for name, status in found.items()):
        if after is not None and batch_id <= after:
            continue
        complete = complete_folders(spark, batch)[:1]
        chosen += complete
        if complete and until is not None and batch_id >= until:
            break
    return chosen


def read_batches(
    spark: SparkSession, path: str, schema, after: int | None = None, until: int | None = None
) -> DataFrame:
    """Rows written by :func:`write_batch`, each batch once; bounds as for :func:`complete_batches`."""
    paths = complete_batches(spark, path, after, until)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
