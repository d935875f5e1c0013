"""Running aggregates per key that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task. While no key has many rows, that is the cheapest way: each row moves
once. When one seller, product or customer holds a large share of the rows, that
task holds a large share of the job. The time axis of such keys is cut into
buckets: per-(key, bucket) totals come from a partial aggregation, a small
window over those totals gives what came before each bucket, and the row-level
window runs inside (key, bucket) only. A hot key is thus spread over as many
tasks as it has buckets, and the result equals the single-window answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400
# Bucket of what happened before the rows at hand.
BEFORE_ALL = -(2**62)
# The only bucket of a key that is not cut.
UNCUT = 0
# Rows are counted per group of keys with one hash; the keys of a group with more rows than the limit are cut.
KEY_GROUPS = 65_536
MAX_UNCUT_ROWS = 200_000


def time_bucket(ts: str | Column, bucket_seconds: int = DAY_SECONDS) -> Column:
    """Bucket number of a timestamp; monotone in time, NULL for NULL."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def hot_keys(df: DataFrame, keys: list[str]) -> Column | None:
    """True for keys with too many rows for one task; None when there are none.

    Counts the rows of ``df`` per group of keys, so that only these few counts are
    shuffled. A key with few rows is taken for hot when its group is.
    """
    if not keys:
        return F.lit(True)
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    sizes = df.where(known).groupBy(group.alias("_group")).agg(F.count("*").alias("_rows"))
    crowded = [row["_group"] for row in sizes.where(F.col("_rows") > MAX_UNCUT_ROWS).collect()]
    return group.isin(crowded) if crowded else None


def running_aggregates(
    df: DataFrame,
    keys: list[str],
    order_cols: list[Column | str],
    bucket: Column,
    sums: dict[str, Column] | None = None,
    lasts: dict[str, Column] | None = None,
    firsts: dict[str, Column] | None = None,
    include_current: bool = True,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add running sums and carried-forward values per key in a total order.

    ``order_cols`` must order rows within a key, and ``bucket`` must be
    non-decreasing along that order (a time bucket of the leading time
    column). For each row:

    * ``sums[name]`` is the sum of that expression over the key's rows up to
      the row (inclusive when ``include_current``), 0 when there are none;
    * ``lasts[name]`` is the value, from the latest such row where it is not
      NULL, of that expression (use a struct to carry several columns
      together), NULL when there is none;
    * ``firsts[name]`` is the same from the earliest such row.

    ``opening`` (key columns and sums) holds what earlier rows of the keys add
    up to, as :func:`closing_totals` gives it; the sums go on from there.

    Key columns must not be NULL: rows with a NULL key only see their own
    bucket.
    """
    sums = sums or {}
    carried = {n: (expr, F.max_by, F.last) for n, expr in (lasts or {}).items()}
    carried |= {n: (expr, F.min_by, F.first) for n, expr in (firsts or {}).items()}
    ordered = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    group = keys + ["_rb"]
    hot = hot_keys(df, keys)
    cut = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys], F.lit(False) if hot is None else hot)
    work = df.withColumn("_rb", F.when(cut, bucket).otherwise(F.lit(UNCUT)))
    prior = _before_buckets(work, keys, ordered, sums, carried, hot, opening)
    if prior is not None:
        renamed = {c: f"_rk{i}" for i, c in enumerate(group)}
        cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(new) for c, new in renamed.items()])
        work = work.join(prior.withColumnsRenamed(renamed), cond, "left")
    up_to = Window.currentRow if include_current else -1
    inside = Window.partitionBy(*group).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, up_to)
    outputs = []
    for n, expr in sums.items():
        total = F.coalesce(F.sum(expr).over(inside), F.lit(0))
        outputs.append((total if prior is None else total + F.coalesce(F.col(f"_ps_{n}"), F.lit(0))).alias(n))
    for n, (expr, _, end) in carried.items():
        value = end(expr, ignorenulls=True).over(inside)
        if f"_pl_{n}" in work.columns:
            both = [value, F.col(f"_pl_{n}")]
            value = F.coalesce(*(reversed(both) if end is F.first else both))
        outputs.append(value.alias(n))
    return work.select(*[F.col(c) for c in df.columns if c not in sums and c not in carried], *outputs)


def _before_buckets(
    work: DataFrame,
    keys: list[str],
    ordered: list[Column],
    sums: dict[str, Column],
    carried: dict[str, tuple],
    hot: Column | None,
    opening: DataFrame | None,
) -> DataFrame | None:
    """What came before each bucket (``_rb``) of a key: sums ``_ps_*`` and carried values ``_pl_*``.

    None when nothing did: no key is hot and there is no ``opening``.
    """
    prior = None
    if hot is not None:
        # Taken from the input itself, so that only partial sums are shuffled for the totals.
        position = F.struct(*ordered)
        totals = work.where(hot).groupBy(*keys, "_rb").agg(
            *[F.sum(expr).alias(f"_ts_{n}") for n, expr in sums.items()],
            *[pick(expr, F.when(expr.isNotNull(), position)).alias(f"_tl_{n}") for n, (expr, pick, _) in carried.items()],
        )
        if opening is not None:
            earlier = opening.where(hot).select(
                *keys, *[F.col(n).alias(f"_ts_{n}") for n in sums], F.lit(BEFORE_ALL).alias("_rb")
            )
            totals = totals.unionByName(earlier, allowMissingColumns=True)
        before = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
        prior = totals.select(
            *keys,
            "_rb",
            *[F.sum(f"_ts_{n}").over(before).alias(f"_ps_{n}") for n in sums],
            *[end(f"_tl_{n}", ignorenulls=True).over(before).alias(f"_pl_{n}") for n, (_, _, end) in carried.items()],
        )
    if opening is not None and keys:
        uncut = opening if hot is None else opening.where(~hot)
        uncut = uncut.select(
            *keys, F.lit(UNCUT).cast("long").alias("_rb"), *[F.col(n).alias(f"_ps_{n}") for n in sums]
        )
        prior = uncut if prior is None else prior.unionByName(uncut, allowMissingColumns=True)
    return prior


def closing_totals(
    df: DataFrame, keys: list[str], sums: dict[str, Column], opening: DataFrame | None = None
) -> DataFrame:
    """The sums per key after all rows of ``df``, for the keys in it (and in ``opening``)."""
    totals = df.groupBy(*keys).agg(*[F.sum(expr).alias(n) for n, expr in sums.items()])
    if opening is None:
        return totals
    both = totals.unionByName(opening.select(*totals.columns))
    return both.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in sums])


def totals_before(
    rows: DataFrame,
    key: str,
    ts: str,
    facts: DataFrame,
    fact_key: str,
    fact_ts: str,
    sums: dict[str, Column],
) -> DataFrame:
    """Add to each row the sums over the facts of its key dated strictly before its time.

    ``sums`` maps new column names to expressions over ``facts``; a sum over no
    fact is 0. Rows with a NULL key or time have no facts.
    """
    payload = F.struct(*[F.col(c) for c in rows.columns])
    payload_type = rows.select(payload.alias("p")).schema["p"].dataType
    values = facts.where(F.col(fact_key).isNotNull() & F.col(fact_ts).isNotNull()).select(
        F.lit(None).cast(payload_type).alias("_row"),
        F.col(fact_key).alias("_key"),
        F.col(fact_ts).alias("_ts"),
        F.lit(1).alias("_side"),
        *[expr.alias(f"_v_{name}") for name, expr in sums.items()],
    )
    asked = rows.select(
        payload.alias("_row"),
        F.col(key).alias("_key"),
        F.col(ts).alias("_ts"),
        F.lit(0).alias("_side"),
        *[F.lit(None).cast(values.schema[f"_v_{name}"].dataType).alias(f"_v_{name}") for name in sums],
    )
    # Rows sort before facts of the same instant, so those do not count.
    scanned = running_aggregates(
        asked.unionByName(values),
        keys=["_key"],
        order_cols=["_ts", "_side"],
        bucket=time_bucket("_ts"),
        sums={name: F.col(f"_v_{name}") for name in sums},
    )
    return scanned.where(F.col("_side") == 0).select("_row.*", *sums)
