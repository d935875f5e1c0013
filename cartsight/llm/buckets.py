"""Large hash buckets, shared out among tasks so that every two rows still meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most buckets that are ever split. Their sizes are broadcast, 16 bytes each.
SPLIT_BUCKETS = 200_000


def share_out(rows: DataFrame, total: int, part_rows: int) -> DataFrame:
    """Replace ``bucket`` (long) of ``rows`` (bucket, id, ...) so that no bucket is too large for a task.

    A bucket with more than ``part_rows`` rows is cut into parts of about that
    many, and every two parts get a bucket of their own, as does each part
    alone. Adds ``part`` and ``across``: in a bucket of two parts (``across``),
    only pairs from different parts are new. ``total`` is the number of rows;
    in tables of billions it raises ``part_rows``, which bounds the broadcast.
    """
    part_rows = max(part_rows, total // SPLIT_BUCKETS)
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("bucket_rows")).where(F.col("bucket_rows") > part_rows)
    parts = F.ceil(F.coalesce("bucket_rows", F.lit(1)) / part_rows).cast("int")
    shared = (
        rows.join(F.broadcast(sizes), "bucket", "left")
        .withColumn("part", F.pmod(F.xxhash64("id", F.lit(9)), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    )
    return (
        shared.withColumn("bucket", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
        .withColumn("across", F.col("part") != F.col("other"))
        .drop("other", "bucket_rows")
    )
