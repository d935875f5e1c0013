"""Sharding: documents in shards of nearly equal bytes, copies of a text side by side.

A size-weighted sample of keys yields quantile splitters that cut the key space
into ranges of about equal bytes. A text whose copies overfill a range gets
splitters of its own inside, by document id. Prefix sums over the ranges then
place every document exactly, and no task sees more than one range.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartsight.session import stored

SHARDS = 16
#: Ranges of the key space, and keys sampled (expected number) to place their splitters.
RANGES = 1024
SAMPLE = 16 * RANGES
#: Low bits of a key come from the document id, the others from the text.
ID_BITS = (1 << 24) - 1


def splitters(sample: list[int], ranges: int = RANGES) -> list[int]:
    """Sorted first keys of all ranges but the first, from a size-weighted sample of keys."""
    ordered = sorted(sample)
    picks = [ordered[len(ordered) * i // ranges] for i in range(1, ranges)] if ordered else []
    often = Counter(k & ~ID_BITS for k in picks)
    # A text picked once stays whole; one picked again would overfill a range and is subdivided.
    return sorted({k & ~ID_BITS for k in picks} | {k for k in picks if often[k & ~ID_BITS] > 1})


def _longs(values: list[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<bigint>")


def _range_of(key: Column, starts: list[int]) -> Column:
    """How many of the sorted ``starts`` are at most ``key``; looks at two short lists."""
    step = 32

    def upto(values: Column) -> Column:
        return F.size(F.filter(values, lambda start: start <= key))

    block = upto(_longs(starts[step - 1 :: step])) * step
    return block + upto(F.slice(_longs(starts), block + 1, F.lit(step)))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    ``size`` is the UTF-8 bytes of the text plus 1; a null text has no bytes.
    Shards hold nearly equal sums of it. ``slot`` counts from 0 within a shard
    without gaps. Equal texts are neighbours and share a shard, unless a
    shard's edge falls into a group that overfills a range and is more than
    twice as large as the largest document. Repeated rows
    get a slot each. No rows give no rows; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64(text).bitwiseAND(F.lit(~ID_BITS)).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(ID_BITS)))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            key.alias("key"),
        ),
        "keys",
    )
    total, largest = (x or 1 for x in rows.agg(F.sum("size"), F.max("size")).first())
    chance = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    sample = [r[0] for r in rows.where(chance < F.col("size") * (SAMPLE / total)).select("key").collect()]
    rows = rows.withColumn("range", _range_of(F.col("key"), splitters(sample)))

    sums = {r["range"]: r for r in rows.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("b")).collect()}
    upto = range(max(sums, default=0) + 1)
    first_row = _longs([0, *accumulate(sums[r]["n"] if r in sums else 0 for r in upto)])
    first_byte = _longs([0, *accumulate(sums[r]["b"] if r in sums else 0 for r in upto)])

    ordered = Window.partitionBy("range").orderBy("key", "doc_id")
    group = Window.partitionBy("range", F.col("key").bitwiseAND(F.lit(~ID_BITS)))
    before = F.get(first_byte, F.col("range")) + F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    # A group goes where its middle lies. So it moves a shard's edge by half its bytes, which is no more
    # than the largest document or half a range.
    held = F.sum("size").over(group)
    whole = held <= max(2 * largest, total / RANGES)
    placed = stored(
        rows.withColumn("nth", F.get(first_row, F.col("range")) + F.row_number().over(ordered) - 1)
        .withColumn("before", before - F.col("size"))
        .withColumn("at", F.when(whole, F.min("before").over(group) + held / 2).otherwise(F.col("before")))
        .select(
            "doc_id", "size", "text_crc32", "nth", F.floor(F.col("at") * shards / total).cast("int").alias("shard")
        ),
        "shards",
    )
    first = dict(placed.groupBy("shard").agg(F.min("nth")).collect())
    starts = _longs([first.get(s, 0) for s in range(shards)])
    return placed.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("nth") - F.get(starts, F.col("shard"))).alias("slot")
    )


def document_shards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The shard and slot of every document, under the law of near-equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{raw_dir}/documents.parquet"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
