"""Session training table: converting and reconstructed abandoned sessions.

Each purchased order becomes a converting session. Abandoned sessions are
drawn, with replacement, from the purchased orders in proportion to a weight
favouring first-time buyers and poorly reviewed sellers, and placed 1 to 71
hours before their source order. Both kinds get a funnel stage and four
in-session features drawn from stage distributions, then a 7-day product
window over the union.

All draws are seeded per row (:func:`cartsight.functions.hash_uniform`), so a
seed fixes the table whatever the partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsight.functions.numeric import round_half_even
from cartsight.functions.random import hash_below, hash_uniform
from cartsight.operators.running import running_aggregates, time_bucket
from cartsight.schemas import LABEL_COLUMN, SESSION_COLUMNS
from cartsight.session import cut_lineage

# Stage probabilities (browse, cart, checkout) for converting and abandoned sessions.
CONVERT_STAGE_P = (0.20, 0.30, 0.50)
ABANDON_STAGE_P = (0.55, 0.30, 0.15)
# Per stage: Poisson mean and offset of page views, mean minutes since the last event.
STAGE_PAGE_VIEWS = {"browse": (2.0, 1), "cart": (4.0, 2), "checkout": (6.0, 3)}
STAGE_MINUTES = {"browse": 6.0, "cart": 4.0, "checkout": 1.5}
MINUTES_CLIP = (0.05, 45.0)

# Scale of integer weights: prefix sums of integers are exact in any order.
WEIGHT_SCALE = 1_000_000


def poisson_thresholds(lam: float, tail: float = 1e-16) -> list[float]:
    """CDF values P(X <= k) of Poisson(lam) for k = 0, 1, ... until the tail is negligible.

    A uniform u maps to the number of thresholds below it (inverse CDF).
    """
    out, k, p, cdf = [], 0, math.exp(-lam), 0.0
    while True:
        cdf += p
        out.append(cdf)
        if 1.0 - cdf < tail or k > 200:
            return out
        k += 1
        p *= lam / k


def _poisson(u: Column, lam: float) -> Column:
    return sum((u > F.lit(t)).cast("int") for t in poisson_thresholds(lam))


def converting_sessions(grain: DataFrame) -> DataFrame:
    """One session per purchased order at its purchase time, label 1."""
    return grain.select(
        F.concat(F.lit("s-buy-"), F.col("order_id")).alias("session_id"),
        F.col("order_id").alias("source_order_id"),
        "customer_id",
        "product_id",
        "seller_id",
        F.col("order_purchase_timestamp").alias("session_ts"),
        "user_total_orders",
        "user_avg_order_value",
        "seller_avg_review_score",
        F.lit(1).alias(LABEL_COLUMN),
        "order_value",
    )


def raw_abandon_weight() -> Column:
    """1 / (1 + earlier orders) * clip((6 - seller score) / 5, 0.05, 1); missing score = 4."""
    score = F.coalesce(F.col("seller_avg_review_score"), F.lit(4.0))
    quality = F.least(F.greatest((F.lit(6.0) - score) / F.lit(5.0), F.lit(0.05)), F.lit(1.0))
    return F.lit(1.0) / (F.lit(1.0) + F.col("user_total_orders").cast("double")) * quality


def abandon_weights(grain: DataFrame) -> DataFrame:
    """Normalised sampling weight of each order (weights sum to 1)."""
    total = grain.agg(F.sum(raw_abandon_weight()).alias("t")).first()["t"]
    return grain.select("order_id", (raw_abandon_weight() / F.lit(total)).alias("weight"))


def weighted_sample(grain: DataFrame, ratio: float = 2.0, seed: int = 42) -> DataFrame:
    """``round(g * ratio)`` independent draws with replacement, proportional to weight.

    Weights become integers (scale 10^6, at least 1) so their prefix sums are
    exact. Orders are laid out in a fixed, hash-bucketed order and prefix
    sums come from :func:`running_aggregates` (no global sort). Draw ``j``
    targets ``floor(u_j * total)``; it matches the order whose interval
    ``[cum, cum + w)`` holds the target. Both sides are keyed by
    ``target div 10^6``, and an interval spans at most two such keys, so the
    match is an equi-join.
    """
    spark = grain.sparkSession
    weighted = grain.select(
        "order_id",
        F.greatest(F.lit(1), F.round(raw_abandon_weight() * F.lit(WEIGHT_SCALE)))
        .cast("long")
        .alias("_w"),
    )
    stats = weighted.agg(F.count("*").alias("n"), F.sum("_w").alias("total")).first()
    n, total = int(stats["n"]), int(stats["total"] or 0)
    m = int(round(n * ratio))
    if n == 0 or m == 0:
        return spark.createDataFrame([], "draw_index long, order_id string")
    n_buckets = max(1, min(65536, n // 200_000))
    laid_out = weighted.withColumn(
        "_lb", F.pmod(F.xxhash64("order_id"), F.lit(n_buckets)).cast("long")
    )
    cum = running_aggregates(
        laid_out,
        keys=[],
        order_cols=["_lb", "order_id"],
        bucket=F.col("_lb"),
        sums={"_cum": F.col("_w")},
        include_current=False,
    )
    spans = cum.withColumn(
        "_key",
        F.explode(
            F.sequence(
                F.floor(F.col("_cum") / WEIGHT_SCALE).cast("long"),
                F.floor((F.col("_cum") + F.col("_w") - 1) / WEIGHT_SCALE).cast("long"),
            )
        ),
    )
    draws = spark.range(m).select(
        F.col("id").alias("draw_index"),
        hash_below(total, seed, "draw", "id").alias("_t"),
    ).withColumn("_key", F.floor(F.col("_t") / WEIGHT_SCALE).cast("long"))
    return draws.join(spans, "_key", "inner").where(
        (F.col("_t") >= F.col("_cum")) & (F.col("_t") < F.col("_cum") + F.col("_w"))
    ).select("draw_index", "order_id")


def abandoned_sessions(grain: DataFrame, draws: DataFrame, seed: int = 42) -> DataFrame:
    """Each draw becomes session 's-drop-%07d', 1 to 71 whole hours before its order, label 0."""
    lag = (F.lit(1) + F.floor(hash_uniform(seed, "lag", "draw_index") * 71)).cast("int")
    return draws.join(grain, "order_id", "inner").select(
        F.format_string("s-drop-%07d", F.col("draw_index")).alias("session_id"),
        F.col("order_id").alias("source_order_id"),
        "customer_id",
        "product_id",
        "seller_id",
        F.timestamp_add("HOUR", -lag, F.col("order_purchase_timestamp")).alias("session_ts"),
        "user_total_orders",
        "user_avg_order_value",
        "seller_avg_review_score",
        F.lit(0).alias(LABEL_COLUMN),
        "order_value",
    )


def funnel_snapshot(sessions: DataFrame, seed: int = 42) -> DataFrame:
    """Funnel stage and the four in-session features of each reconstructed session.

    Needs ``session_id``, the label and ``order_value``; adds ``stage``,
    ``session_page_views``, ``session_cart_value``, ``minutes_since_last_event``
    and ``checkout_started``.
    """
    converting = F.col(LABEL_COLUMN) == 1
    u_stage = hash_uniform(seed, "stage", "session_id")
    p_browse = F.when(converting, F.lit(CONVERT_STAGE_P[0])).otherwise(F.lit(ABANDON_STAGE_P[0]))
    p_cart = F.when(converting, F.lit(CONVERT_STAGE_P[1])).otherwise(F.lit(ABANDON_STAGE_P[1]))
    stage = (
        F.when(F.col("_us") < p_browse, F.lit("browse"))
        .when(F.col("_us") < p_browse + p_cart, F.lit("cart"))
        .otherwise(F.lit("checkout"))
    )
    u_views = F.col("_uv")
    views = F.lit(0)
    minutes = F.lit(0.0)
    for name, (lam, offset) in STAGE_PAGE_VIEWS.items():
        views = F.when(F.col("stage") == name, _poisson(u_views, lam) + F.lit(offset)).otherwise(
            views
        )
        mean = STAGE_MINUTES[name]
        minutes = F.when(
            F.col("stage") == name, -F.lit(mean) * F.log(F.lit(1.0) - F.col("_um"))
        ).otherwise(minutes)
    lo, hi = MINUTES_CLIP
    return (
        sessions.withColumn("_us", u_stage)
        .withColumn("_uv", hash_uniform(seed, "page_views", "session_id"))
        .withColumn("_um", hash_uniform(seed, "minutes", "session_id"))
        .withColumn("stage", stage)
        .withColumn("session_page_views", views.cast("int"))
        .withColumn(
            "minutes_since_last_event",
            round_half_even(F.least(F.greatest(minutes, F.lit(lo)), F.lit(hi)), 3),
        )
        .withColumn(
            "session_cart_value",
            F.when(F.col("stage") == "browse", F.lit(0.0)).otherwise(
                round_half_even(F.col("order_value").cast("double"), 2)
            ),
        )
        .withColumn("checkout_started", (F.col("stage") == "checkout").cast("int"))
        .drop("_us", "_uv", "_um")
    )


def product_window_7d(
    sessions: DataFrame, window_seconds: int = 7 * 86400
) -> DataFrame:
    """Earlier sessions of the same product in [t - 7 d, t): count and converted share.

    Same-time sessions count when their session_id sorts lower. Each session
    adds itself to its product's window at t and leaves it after t + 7 d, so a
    running sum over both kinds of rows is the window at any time. The sessions
    ride through this one scan and need no join afterwards. The scan is bucketed
    by day, so a best-selling product is spread over many tasks. Adds
    ``product_view_count_7d`` (int) and ``product_conversion_rate_7d`` (NULL when
    the count is 0).
    """
    label = F.col(LABEL_COLUMN).cast("long")
    enters = sessions.withColumns(
        {"_ts": F.col("session_ts"), "_side": F.lit(0), "_count": F.lit(1).cast("long"), "_label": label}
    )
    # At the same instant a session still sees those that leave.
    leaves = sessions.select(
        "product_id",
        F.timestamp_add("SECOND", F.lit(window_seconds), F.col("session_ts")).alias("_ts"),
        F.lit(1).alias("_side"),
        F.lit(-1).cast("long").alias("_count"),
        (-label).alias("_label"),
    )
    scanned = running_aggregates(
        enters.unionByName(leaves, allowMissingColumns=True),
        keys=["product_id"],
        order_cols=["_ts", "_side", "session_id"],
        bucket=time_bucket("_ts"),
        sums={"_n": F.col("_count"), "_l": F.col("_label")},
        include_current=False,
    )
    return scanned.where(F.col("_side") == 0).select(
        *sessions.columns,
        F.col("_n").cast("int").alias("product_view_count_7d"),
        F.when(F.col("_n") > 0, F.col("_l").cast("double") / F.col("_n")).alias("product_conversion_rate_7d"),
    )


def build_session_table(
    grain: DataFrame, seed: int = 42, abandon_ratio: float = 2.0
) -> DataFrame:
    """Converting plus abandoned sessions with the nine features and the label.

    Returns the 15 session columns (unsorted; writers sort by ``session_ts``).
    """
    converting = converting_sessions(grain)
    draws = weighted_sample(grain, abandon_ratio, seed)
    abandoned = abandoned_sessions(grain, draws, seed)
    # Read more than once by the product window: write it once.
    both = cut_lineage(funnel_snapshot(converting.unionByName(abandoned), seed))
    out = product_window_7d(both)
    return out.select(
        *[
            F.col(c).cast("long").alias(c) if c == "user_total_orders" else F.col(c)
            for c in SESSION_COLUMNS
        ]
    )


def dataset_summary(sessions: DataFrame) -> DataFrame:
    """Session count, converter count and conversion rate."""
    return sessions.agg(
        F.count("*").alias("n_sessions"),
        F.count_if(F.col(LABEL_COLUMN) == 1).alias("n_converters"),
    ).withColumn(
        "conversion_rate", F.try_divide(F.col("n_converters").cast("double"), F.col("n_sessions"))
    )


def session_lookup(sessions: DataFrame, session_id: str | None = None) -> DataFrame:
    """The session with the given id (an error when absent), else the newest one."""
    if session_id is not None:
        hit = sessions.where(F.col("session_id") == F.lit(session_id)).limit(1)
        if not hit.take(1):
            raise LookupError(f"session {session_id!r} not found")
        return hit
    return sessions.orderBy(F.col("session_ts").desc(), F.col("session_id").desc()).limit(1)
