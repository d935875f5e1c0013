"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

A pair within the radius must agree on whole blocks of bits, so fingerprints are
compared only inside buckets of equal blocks. That search is exact. Equal
fingerprints count once, whatever the number of their documents. Inside a
bucket, comparison is bit-sliced (``bit_slices``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.llm.bit_slices import link_buckets
from cartsight.llm.buckets import share_out
from cartsight.llm.components import components
from cartsight.session import stored

WORDS = 4
RADIUS = 4
SEED = 42
#: Shingles counted at a time, to bound the memory of very long texts.
AT_ONCE = 1 << 16
#: Bucket rows gathered before they are compared.
BUCKET_ROWS = 1 << 17
#: Larger buckets are shared out among tasks in parts of this size.
PART_ROWS = 1 << 16


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """Bit i is 1 if it is set in over half of the shingles' hashes; without words it is zero."""
    found = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and spaces only
    if not found:
        return 0
    size = min(words, len(found))
    counts, total = np.zeros(64, np.int64), len(found) - size + 1
    for start in range(0, total, AT_ONCE):
        part = found[start : start + AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def block_masks(radius: int) -> list[int]:
    """Masks of two of ``radius + 2`` blocks of bits: a pair within the radius agrees under one of them."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, radius: int, part_rows: int = PART_ROWS) -> DataFrame:
    """Links (a, b) that connect the ids of distinct fingerprints (fp, id) within ``radius`` bits."""
    keys = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(block_masks(radius))]
    rows = prints.select("fp", "id", F.explode(F.array(*keys)).alias("bucket"))

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            ids = rows["id"].to_numpy()
            label = link_buckets(rows["bucket"].to_numpy(), rows["fp"].to_numpy().view(np.uint64), radius)
            linked = label != np.arange(len(ids))
            return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            if sum(map(len, held)) >= BUCKET_ROWS:
                rows = pd.concat(held, ignore_index=True)
                whole = int(rows["bucket"].searchsorted(rows["bucket"].iloc[-1]))  # the last bucket may go on
                yield links(rows[:whole])
                held = [rows[whole:]]
        if held:
            yield links(pd.concat(held, ignore_index=True))

    return (
        share_out(rows, prints.count() * len(keys), part_rows)
        .select("fp", "id", "bucket")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(compare, "a long, b long")
    )


def simhash_groups(
    docs: DataFrame, words: int = WORDS, radius: int = RADIUS, part_rows: int = PART_ROWS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``fingerprint`` has 16 hex digits; ``component_id`` is the least doc_id
    reachable over fingerprints at most ``radius`` bits apart. Texts that are
    null, empty or without a word have fingerprint zero and link like any other.
    Repeated rows come back as often as they occur. Other columns are ignored.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    prints = stored(docs.select("doc_id", prints_of("text").alias("fp")), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = components(near_links(distinct, radius, part_rows))
    named = distinct.join(groups, F.col("id") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def simhash_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash_groups(spark.read.parquet(f"{raw_dir}/documents.parquet"))
