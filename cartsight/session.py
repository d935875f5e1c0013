"""Spark session settings the jobs rely on, and shared scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Codec of the Parquet files that jobs write: ids are long hex texts, which zstd packs much tighter than snappy.
CODEC = "zstd"


def build_session(app_name: str = "cartsight", master: str | None = None) -> SparkSession:
    """A session with the settings every job assumes (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return ensure_utc(spark)


def ensure_utc(spark: SparkSession) -> SparkSession:
    """All instants are UTC; pin the session zone so parsing agrees."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting (tests, a laptop) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="cartsight-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where several later stages read one intermediate result: they scan
    the copy instead of recomputing (and re-planning) its whole lineage, and
    a lost executor costs a re-read, not a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Like ``cut_lineage``, for results of which later stages need only some columns.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)
