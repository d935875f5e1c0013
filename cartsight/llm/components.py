"""Connected components of a link table, as alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsight.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least id around it."""
    turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    ends = links.select(F.explode(F.array(F.struct("a", "b"), turned)).alias("e")).select("e.*")
    least = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return ends.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b: long); component is the least id reachable.

    Self-links, repeats and links in either direction are fine; no links give no
    rows. Every round pulls nodes closer to their least id until all point at it.
    The links stay distributed: the driver sees a count and a checksum a round.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.toDF("node", "component").unionByName(roots)
        state = now
