"""Exact global order without a single-partition window.

``Window.orderBy(...)`` with no partition runs on one task. Instead the rows
are range-partitioned on the full (unique) sort key, sorted inside each
partition and written once to the checkpoint folder so partition membership
is fixed; per-partition counts (one number per partition) then give each
partition's offset, and a row's position is its offset plus its index inside
the partition. A hot time value is split too, because the range key includes
the unique tiebreaker.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsight.session import checkpoint_dir, cut_lineage


def _cols(cols: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_positions(
    df: DataFrame,
    order_cols: list[str | Column],
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in ascending ``order_cols``.

    ``order_cols`` must be unique per row for positions to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = _cols(order_cols)
    ranked = (
        df.repartitionByRange(n_parts, *ordered)
        .sortWithinPartitions(*ordered)
        .withColumn("_gp_part", F.spark_partition_id())
        .withColumn("_gp_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted(
        (r["_gp_part"], r["count"]) for r in ranked.groupBy("_gp_part").count().collect()
    )
    starts = [0] + list(accumulate(c for _, c in counts))[:-1]
    offsets = spark.createDataFrame(
        [(p, s) for (p, _), s in zip(counts, starts)], "_gp_p int, _gp_offset long"
    )
    local_index = F.col("_gp_mid") - F.shiftleft(F.col("_gp_part").cast("long"), 33)
    return (
        ranked.join(F.broadcast(offsets), F.col("_gp_part") == F.col("_gp_p"), "inner")
        .withColumn(position_col, F.col("_gp_offset") + local_index + F.lit(1))
        .drop("_gp_part", "_gp_mid", "_gp_p", "_gp_offset")
    )


def latest_n(
    df: DataFrame,
    n: int | None,
    ts_col: str = "session_ts",
    tiebreak_col: str = "session_id",
    position_col: str = "position",
) -> DataFrame:
    """The newest ``n`` rows by (time, tiebreak), numbered 1.. oldest first.

    With ``n`` absent or 0 every row is numbered in that order.
    """
    asc = [F.col(ts_col), F.col(tiebreak_col)]
    if n is None or n <= 0:
        return global_positions(df, asc, position_col)
    ranked = global_positions(df, asc, "_ln_pos")
    total = ranked.count()
    return (
        ranked.where(F.col("_ln_pos") > F.lit(total - n))
        .withColumn(position_col, F.col("_ln_pos") - F.lit(max(total - n, 0)))
        .drop("_ln_pos")
    )


def split_point(n: int, test_fraction: float) -> int:
    """Rows in the earlier part: floor(n * (1 - f)) in double precision."""
    return int(math.floor(n * (1.0 - test_fraction)))


def time_split(
    df: DataFrame,
    test_fraction: float = 0.2,
    ts_col: str | None = None,
    tiebreak_col: str = "session_id",
) -> DataFrame:
    """Chronological split: the first floor(n * (1 - f)) rows are 'train', the rest 'test'.

    The time column is ``session_ts``, else ``event_timestamp``. Fails when
    either side would be empty. Only times and tiebreaks are sorted, to find the
    last row of the earlier part; whole rows are sorted only when that row has an
    equal on the other side.
    """
    if ts_col is None:
        ts_col = "session_ts" if "session_ts" in df.columns else "event_timestamp"
    order = F.struct(ts_col, tiebreak_col)
    keys = global_positions(df.select(ts_col, tiebreak_col), [ts_col, tiebreak_col], "_ts_pos")
    n = keys.count()
    cut = split_point(n, test_fraction)
    if cut <= 0 or cut >= n:
        raise ValueError(f"time split of {n} rows at fraction {test_fraction} leaves a side empty")
    around = cut_lineage(keys.where(F.col("_ts_pos").isin(cut, cut + 1)).select("_ts_pos", order.alias("_last")))
    if around.select("_last").distinct().count() == 2:
        last = around.where(F.col("_ts_pos") == cut).select("_last")
        earlier = order <= F.col("_last")
        return df.crossJoin(F.broadcast(last)).select(
            *df.columns, F.when(earlier, F.lit("train")).otherwise(F.lit("test")).alias("split")
        )
    ranked = global_positions(df, [ts_col, tiebreak_col], "_ts_pos")
    return ranked.withColumn(
        "split", F.when(F.col("_ts_pos") <= F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
    ).drop("_ts_pos")


def newest_rows(
    df: DataFrame, n: int, order_cols: list[str]
) -> DataFrame:
    """The ``n`` greatest rows by ``order_cols`` (all when there are fewer)."""
    ranked = global_positions(df, order_cols, "_nr_pos")
    total = ranked.count()
    return ranked.where(F.col("_nr_pos") > F.lit(total - n)).drop("_nr_pos")
