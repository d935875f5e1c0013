"""A table with one row per key, kept up to date batch by batch.

Every batch writes one segment: its own rows merged with the segments before
it, for as long as those are at most twice as large. So there are few segments,
each more than twice the next, and reading them costs less than two rows per
key however many batches ran. A row is rewritten about as often as the table
doubles. Rows are dealt by the hash of their key, for the merge and for reads.

A segment's folder names the batches it covers. A batch that is repeated after
a failure starts from the same earlier segments and writes the same rows; of
several complete attempts, readers take one. Nothing is deleted: folders that
no read can reach any more may be cleared by the table's owner.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.session import CODEC
from cartsight.sources.tables import complete_folders

_SEGMENT = re.compile(r"to=(\d+)-from=(\d+)-[0-9a-f]+$")


def segments(spark: SparkSession, path: str, before: int | None = None) -> list[tuple[int, str]]:
    """(first batch, folder) of the segments that make up the table, newest first.

    With ``before``, the table as it stood before that batch.
    """
    found = [(int(m[1]), int(m[2]), folder) for folder in complete_folders(spark, path) if (m := _SEGMENT.search(folder))]
    chosen: list[tuple[int, str]] = []
    upper = before
    for last, first, folder in sorted(found, key=lambda s: (-s[0], s[2])):
        if upper is None or last < upper:
            chosen.append((first, folder))
            upper = first
    return chosen


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The last batch the table holds; ``before`` as for :func:`segments`."""
    found = segments(spark, path, before)
    return int(_SEGMENT.search(found[0][1])[1]) if found else None


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: that of the latest batch."""
    others = F.struct(*[c for c in rows.columns if c not in keys])
    merged = rows.groupBy(*keys).agg(F.max_by(others, "batch_id").alias("_row"))
    return merged.select(*[F.col(c) if c in keys else F.col(f"_row.{c}") for c in rows.columns])


def read_keyed(spark: SparkSession, path: str, schema: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The newest row of every key; ``before`` as for :func:`segments`."""
    folders = [folder for _, folder in segments(spark, path, before)]
    schema = f"{schema}, batch_id long"
    if not folders:
        return spark.createDataFrame([], schema).drop("batch_id")
    rows = spark.read.schema(schema).parquet(*folders)
    return (rows if len(folders) == 1 else _newest(rows, keys)).drop("batch_id")


def merge_keyed(updates: DataFrame, path: str, keys: Sequence[str], batch_id: int) -> None:
    """Replace the rows of the keys in ``updates`` (one row per key), as batch ``batch_id``."""
    spark = updates.sparkSession
    rows = updates.withColumn("batch_id", F.lit(batch_id).cast("long"))
    earlier = segments(spark, path, before=batch_id)
    size, first = updates.count() if earlier else 0, batch_id
    merged = []
    for begin, folder in earlier:
        held = spark.read.schema(rows.schema).parquet(folder)
        count = held.count()
        if count > 2 * size:
            break
        merged.append(held)
        size, first = size + count, begin
    for held in merged:
        rows = rows.unionByName(held)
    rows = _newest(rows, keys) if merged else rows.repartition(*keys)
    folder = f"{path.rstrip('/')}/to={batch_id}-from={first}-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(folder, compression=CODEC)
