"""WARC fixity: find damaged records between two replicas of web archives.

Each record is hashed once. Hashes are joined into trees over ordered offset
ranges: a range of 64 KiB covers its records, a range sixteen times as long
covers sixteen of those, up to one root per archive. Replicas are compared from
the roots down, and only branches that differ are followed to the records.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsight.session import stored

#: Bytes of web pages per archive, about.
ARCHIVE_BYTES = 1 << 26
#: A lowest range covers 2 ** LOWEST bytes, and each level above 2 ** FAN times as many.
LOWEST, FAN = 16, 4


def archive_pages(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """(archive, offset, record_id, record): ``pages`` (page_id, url, html) as WARC response records.

    Records stand gapless in their archive in order of page_id. Null urls and
    pages are empty. Repeated rows give repeated records.
    """
    body = F.coalesce("html", F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"),
        F.col("page_id").cast("string"),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    records = pages.select(F.col("page_id").alias("record_id"), F.concat(header, body, F.lit("\r\n\r\n")).alias("record"))
    size = F.octet_length("record").cast("long")
    archives = max(1, ceil((records.agg(F.sum(size)).first()[0] or 0) / archive_bytes))
    records = records.withColumn("archive", F.pmod(F.xxhash64("record_id"), F.lit(archives)).cast("int"))
    earlier = Window.partitionBy("archive").orderBy("record_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select(
        "archive", F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("offset"), "record_id", "record"
    )


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves: archive, offset, record_id, size in bytes and hash of every record."""
    text = F.coalesce("record", F.lit(""))
    return records.select(
        "archive", "offset", "record_id", F.octet_length(text).alias("size"), F.sha2(text, 256).alias("hash")
    )


def hash_trees(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (archive, place, hash) from the lowest ranges up; ``place`` numbers the ranges of a level."""
    trees = []
    below = leaves.select("archive", F.col("offset").alias("at"), "hash")
    for level in range(levels):
        place = F.shiftright("at", FAN if level else LOWEST).alias("place")
        parts = F.array_sort(F.collect_list(F.struct("at", "hash")))
        listed = F.array_join(F.transform(parts, lambda x: F.concat_ws(":", x["at"], x["hash"])), "\n")
        nodes = stored(below.groupBy("archive", place).agg(F.sha2(listed, 256).alias("hash")), "hash-tree")
        trees.append(nodes)
        below = nodes.select("archive", F.col("place").alias("at"), "hash")
    return trees


def _differing(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    """Keys under which the replicas' hashes differ or one has none."""
    both = first.select(*keys, F.col("hash").alias("h1")).join(
        second.select(*keys, F.col("hash").alias("h2")), keys, "full_outer"
    )
    return both.where(~F.col("h1").eqNullSafe(F.col("h2"))).select(*keys)


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas (archive, offset, record_id, record).

    Returns archive, offset, record_id, state (``changed``, ``missing`` from the
    second, or ``added`` to it), and size and hash in each replica. Null records
    count as empty; equal replicas, empty ones included, give no rows. Records
    repeated at one offset are compared by their least hash. Other columns are ignored.
    """
    keys = ["archive", "offset"]
    leaves = []
    for records in (first, second):
        own = record_hashes(records).groupBy(*keys).agg(F.min(F.struct("hash", "record_id", "size")).alias("r"))
        leaves.append(stored(own.select(*keys, "r.record_id", "r.size", "r.hash"), "record-hashes"))
    last = max(x.agg(F.max("offset")).first()[0] or 0 for x in leaves)
    levels = 1 + max(0, ceil((last.bit_length() - LOWEST) / FAN))
    trees = [hash_trees(x, levels) for x in leaves]

    wrong = _differing(trees[0][-1], trees[1][-1], ["archive", "place"])
    for level in reversed(range(levels - 1)):
        parents = wrong.withColumnRenamed("place", "parent")
        one, two = (
            t[level].withColumn("parent", F.shiftright("place", FAN)).join(parents, ["archive", "parent"], "left_semi")
            for t in trees
        )
        wrong = _differing(one, two, ["archive", "place"])
    one, two = (
        x.withColumn("place", F.shiftright("offset", LOWEST)).join(wrong, ["archive", "place"], "left_semi").alias(name)
        for x, name in zip(leaves, ("a", "b"), strict=True)
    )
    state = F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "added").otherwise("changed")
    return (
        one.join(two, keys, "full_outer")
        .where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
        .select(
            *keys,
            F.coalesce("a.record_id", "b.record_id").alias("record_id"),
            state.alias("state"),
            F.col("a.size").alias("first_size"),
            F.col("b.size").alias("second_size"),
            F.col("a.hash").alias("first_hash"),
            F.col("b.hash").alias("second_hash"),
        )
    )
