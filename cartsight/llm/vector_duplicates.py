"""Embedding near-duplicates by Euclidean p-stable hashing, then exact cosines.

Vectors are scaled to length one and projected on random directions; the
projections, quantised to equal steps, name a bucket in each of several tables.
Vectors that share a bucket and a label are compared exactly in double
precision. A pair that meets in several tables counts in the first only, so
links are counted without listing pairs. Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.llm.bit_slices import merge_labels
from cartsight.llm.buckets import share_out
from cartsight.llm.components import components
from cartsight.session import stored

COSINE = 0.93
#: Width of a quantisation step, on vectors of length one.
STEP = 2.0
#: Chance that a pair just at the threshold shares a bucket in some table.
RECALL = 0.97
SEED = 11
#: Rows of a bucket compared at a time, and bucket rows gathered before they are compared.
BLOCK = 1024
BUCKET_ROWS = 1 << 15
#: Larger buckets are shared out among tasks in parts of this size.
PART_ROWS = 1 << 14


def chance_of_one_step(cosine: float) -> float:
    """Chance that one projection puts two vectors of length one into the same step."""
    distance = math.sqrt(2 - 2 * cosine)
    ratio = STEP / distance
    edge = 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio * ratio / 2))
    return 1 - 2 * NormalDist().cdf(-ratio) - edge


def hash_sizes(rows: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """(projections per table, tables): about one unrelated vector per bucket, and the recall asked for."""
    projections = max(4, math.ceil(math.log(max(rows, 2)) / -math.log(chance_of_one_step(0.0))))
    meet = chance_of_one_step(cosine) ** projections
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN exceeds infinity
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The vectors scaled to length one, short ones filled up with zeros, and how many components each has."""
    sizes = vectors.map(len).to_numpy()
    units = np.zeros((len(vectors), sizes.max(initial=0)))
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        units[rows, :size] = np.stack(vectors.to_numpy()[rows])
    return units / np.linalg.norm(units, axis=1, keepdims=True), sizes


def _close_pairs(units: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays of pairs (i, j), i < j, at or above ``cosine``, found block by block."""
    for low in range(0, len(units), BLOCK):
        for start in range(low, len(units), BLOCK):
            i, j = np.nonzero(units[low : low + BLOCK] @ units[start : start + BLOCK].T >= cosine)
            i, j = i + low, j + start
            later = i < j
            if later.any():
                yield i[later], j[later]


def vector_groups(
    vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, part_rows: int = PART_ROWS
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Links join vectors of one non-null label with a cosine of at least
    ``cosine``; none is ever made below it. ``n_links`` counts the rows linked
    directly, ``component_id`` is the least vec_id reachable, and ``kept`` marks
    it. Null or zero vectors, and those with a null or non-finite component, link
    with nothing, nor do vectors of different lengths. Repeated rows link with
    each other. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    can_link = usable(F.col("embedding")) & F.col("label").isNotNull()
    same = (
        vectors.where(can_link)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    same = stored(same, "vectors")
    largest = same.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    projections, tables = hash_sizes(largest, cosine, recall)

    def bucket_codes(embedding: pd.Series) -> pd.Series:
        out: list = [None] * len(embedding)
        sizes = embedding.map(len).to_numpy()
        for size in np.unique(sizes):
            rng = np.random.default_rng([SEED, int(size)])
            directions = rng.standard_normal((size, tables * projections))
            shift = rng.uniform(0, STEP, tables * projections)
            odd = rng.integers(1, 1 << 62, tables * projections) | 1
            rows = np.flatnonzero(sizes == size)
            units = np.stack(embedding.iloc[rows].to_numpy()).astype(float)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            steps = np.floor((units @ directions + shift) / STEP).astype(np.int64)
            codes = ((steps * odd).reshape(len(rows), tables, projections).sum(axis=2) >> 20).astype(np.int32)
            for row, code in zip(rows, codes, strict=True):
                out[row] = code
        return pd.Series(out)

    codes = F.pandas_udf(bucket_codes, "array<int>")
    hashed = stored(same.withColumn("codes", codes("embedding")), "bucket-codes")

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows[rows["bucket"].duplicated(keep=False)]
            bucket, ids, copies = (rows[c].to_numpy() for c in ("bucket", "id", "copies"))
            kind, table, part, across = (rows[c].to_numpy() for c in ("label", "table", "part", "across"))
            n_links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
            if not len(ids):
                return pd.DataFrame({"id": ids, "to": ids, "n_links": n_links})
            units, sizes = _units(rows["embedding"])
            known = np.stack(rows["codes"].to_numpy())
            edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                nearest = np.arange(high - low)
                for i, j in _close_pairs(units[low:high], cosine):
                    i, j = i + low, j + low
                    new = (kind[i] == kind[j]) & (sizes[i] == sizes[j]) & ((part[i] != part[j]) == across[i])
                    i, j = i[new], j[new]
                    merge_labels(nearest, i - low, j - low)
                    for earlier in range(table[low]):  # a pair counts in the first table where it meets
                        new = known[i, earlier] != known[j, earlier]
                        i, j = i[new], j[new]
                    np.add.at(n_links, i, copies[j])
                    np.add.at(n_links, j, copies[i])
                label[low:high] = nearest + low
            linked = (label != np.arange(len(ids))) | (n_links > 0)
            return pd.DataFrame({"id": ids[linked], "to": ids[label[linked]], "n_links": n_links[linked]})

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

    in_tables = (
        hashed.select("*", F.posexplode("codes").alias("table", "code"))
        .withColumn("bucket", F.xxhash64("label", F.size("embedding"), "table", "code"))
        .drop("code")
    )
    found = (
        share_out(in_tables, hashed.count() * tables, part_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(compare, "id long, to long, n_links long")
    )
    found = stored(found, "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counted = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    named = (
        same.join(counted, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    out = vectors.where(can_link).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~can_link).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return out.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return vector_groups(spark.read.parquet(f"{raw_dir}/embeddings.parquet"))
