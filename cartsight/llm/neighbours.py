"""Approximate nearest neighbours by inner product, with collision-counting hashing.

Each block of vectors is indexed by single random projections, each kept as a
sorted array. A query opens a window around its own projection in every array;
vectors that lie in enough windows are verified exactly. If the windows were too
narrow to settle the query, they are widened in place, without hashing anew.
Vectors get one more component that makes the largest inner product the
smallest distance, so vectors of any length are searched alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartsight.llm.vector_duplicates import usable

NEIGHBOURS = 20
QUERY_EVERY = 20
PROJECTIONS = 96
#: Half-width of the windows and arrays looked at, first narrow and then wide. The longest vector of a
#: block counts as length one.
WINDOWS = ((0.5, 24), (1.8, PROJECTIONS))
#: Part of the windows that a vector must lie in to be verified after the first look.
COLLISIONS = 0.8
#: Distance up to which the narrow windows find practically every vector.
SETTLED = 0.3
#: Part of a block that is verified at least once the windows are wide: the collision threshold follows from it.
VERIFIED = 0.12
#: The same as a number of vectors, for small blocks.
VERIFIED_ROWS = 500
#: Vectors and queries that meet in one task.
BLOCK, QUERIES = 16384, 2048
#: Places in the sorted arrays are 16-bit numbers.
LARGEST_INDEX = (1 << 16) - 1
SEED = 5


class SortedProjections:
    """Collision-counting index of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.scale = lengths.max()
        extra = np.sqrt(np.maximum(0, 1 - (lengths / self.scale) ** 2))
        rng = np.random.default_rng(SEED)
        self.directions = rng.standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        values = (np.c_[vectors / self.scale, extra] @ self.directions).T
        order = values.argsort(axis=1, kind="stable")
        self.sorted = np.take_along_axis(values, order, 1)
        self.places = np.empty(order.shape, np.uint16)  # where each vector stands in each array
        np.put_along_axis(self.places, order, np.arange(len(ids), dtype=np.uint16)[None], 1)

    def _windows(self, projected: np.ndarray, half: float) -> tuple[np.ndarray, np.ndarray]:
        """First place and width of every query's window in every array."""
        low = [v.searchsorted(x - half, "left") for v, x in zip(self.sorted, projected.T, strict=True)]
        high = [v.searchsorted(x + half, "right") for v, x in zip(self.sorted, projected.T, strict=True)]
        low, high = np.array(low).T, np.array(high).T
        return low.astype(np.uint16)[:, :, None], (high - low).astype(np.uint16)[:, :, None]

    def search(self, own_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and inner products of the k nearest found but for its own id."""
        lengths = np.linalg.norm(queries, axis=1)
        projected = np.c_[queries / lengths[:, None], np.zeros(len(queries))] @ self.directions
        looks = [(arrays, *self._windows(projected, half)) for half, arrays in WINDOWS]
        for i, (own_id, query) in enumerate(zip(own_ids, queries, strict=True)):
            for arrays, low, width in looks:
                inside = (self.places[:arrays] - low[i, :arrays]) < width[i, :arrays]
                counts = inside.view(np.uint8).sum(axis=0, dtype=np.uint8)
                least = COLLISIONS * arrays
                if arrays == PROJECTIONS:
                    wanted = min(len(counts), k + 1 + max(VERIFIED_ROWS, int(VERIFIED * len(counts))))
                    least = min(least, np.partition(counts, len(counts) - wanted)[len(counts) - wanted])
                rows = np.flatnonzero(counts >= least)
                rows = rows[self.ids[rows] != own_id]
                if len(rows) > k:
                    near = self.vectors[rows] @ query
                    kth = np.partition(near, len(near) - k)[len(near) - k]
                    rows = rows[near >= kth - 1e-9 * self.scale * lengths[i]]
                    if 2 - 2 * kth / (self.scale * lengths[i]) <= SETTLED**2:
                        break
            scores = (self.vectors[rows] * query).sum(axis=1)  # equal vectors get equal scores
            best = np.lexsort((self.ids[rows], -scores))[:k]
            yield self.ids[rows][best], scores[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found in ``vectors`` for each of ``queries``.

    Both hold vec_id and embedding. Score is the inner product in double
    precision; ties go to the smaller vec_id, and ranks start at 1. A query never
    finds its own vec_id. Vectors that are null, zero or hold a null or
    non-finite component take no part, and only vectors of the query's length
    are found. A repeated query row is answered once; repeated vectors are
    found as often as they occur. Every vector is indexed. Other columns are ignored.
    """
    size = F.size("embedding").alias("dims")
    vectors = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding", size)
    queries = queries.where(usable(F.col("embedding"))).select("vec_id", "embedding", size).dropDuplicates(["vec_id"])
    blocks, parts = max(1, ceil(vectors.count() / BLOCK)), max(1, ceil(queries.count() / QUERIES))

    def own(n: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = vectors.withColumn("block", own(blocks)).withColumn("part", every(parts))
    asked = queries.withColumn("part", own(parts)).withColumn("block", every(blocks))

    def meet(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(part):
            for low in range(0, len(block), LARGEST_INDEX):
                rows = block.iloc[low : low + LARGEST_INDEX]
                index = SortedProjections(rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float))
                queries = np.stack(part["embedding"]).astype(float)
                answers = index.search(part["vec_id"].to_numpy(), queries, k)
                for own_id, (ids, scores) in zip(part["vec_id"], answers, strict=True):
                    found.append(pd.DataFrame({"query_id": own_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["dims", "block", "part"]
    found = indexed.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(meet, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{raw_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
