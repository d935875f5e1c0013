"""Feature views, point-in-time joins and online snapshots.

A feature view is a time series of ``(entity key, event_timestamp,
tiebreakers, features)`` with a time to live. Training joins views to a spine
as of each spine row's time; serving reads the newest row per entity up to a
given time (the online snapshot).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsight.operators.ordering import latest_n
from cartsight.operators.running import running_aggregates, time_bucket
from cartsight.session import stored
from cartsight.schemas import (
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    VIEW_FEATURES,
    VIEW_KEYS,
    VIEW_TIEBREAKERS,
    VIEW_TTL_SECONDS,
)


@dataclass(frozen=True)
class FeatureView:
    """A named time series of features for one entity key."""

    name: str
    key: str
    features: tuple[str, ...]
    tiebreakers: tuple[str, ...]
    ttl_seconds: int
    ts: str = "event_timestamp"


def default_view(name: str) -> FeatureView:
    return FeatureView(
        name=name,
        key=VIEW_KEYS[name],
        features=tuple(VIEW_FEATURES[name]),
        tiebreakers=tuple(VIEW_TIEBREAKERS[name]),
        ttl_seconds=VIEW_TTL_SECONDS[name],
    )


def stage_sessions(sessions: DataFrame) -> DataFrame:
    """The 15 session columns cast to their declared types."""
    ints = {
        "user_total_orders",
        "product_view_count_7d",
        "session_page_views",
        "checkout_started",
        LABEL_COLUMN,
    }
    ids = ["session_id", "customer_id", "product_id", "seller_id"]
    cols = [F.col(c).cast("string").alias(c) for c in ids]
    cols.append(F.col("session_ts").cast("timestamp").alias("session_ts"))
    for c in FEATURE_COLUMNS + [LABEL_COLUMN]:
        cols.append(F.col(c).cast("int" if c in ints else "double").alias(c))
    order = ids + ["session_ts"] + [
        "user_total_orders",
        "user_avg_order_value",
        "product_conversion_rate_7d",
        "product_view_count_7d",
        "seller_avg_review_score",
        "session_page_views",
        "session_cart_value",
        "minutes_since_last_event",
        "checkout_started",
        LABEL_COLUMN,
    ]
    return sessions.select(cols).select(order)


def product_feature_mart(staged_sessions: DataFrame) -> DataFrame:
    """Each session's product, time and two 7-day features (one row per session)."""
    return staged_sessions.select(
        "product_id",
        F.col("session_ts").alias("event_timestamp"),
        "session_id",
        "product_view_count_7d",
        "product_conversion_rate_7d",
    )


def session_feature_mart(staged_sessions: DataFrame) -> DataFrame:
    """Ids, time and the four in-session features of each session."""
    return staged_sessions.select(
        "session_id",
        "customer_id",
        "product_id",
        "seller_id",
        F.col("session_ts").alias("event_timestamp"),
        "session_page_views",
        "session_cart_value",
        "minutes_since_last_event",
        "checkout_started",
    )


def entity_spine(staged_sessions: DataFrame, max_sessions: int | None = None) -> DataFrame:
    """Session keys, time and label; only the newest N when ``max_sessions`` > 0.

    ``position`` numbers the rows in ascending (event_timestamp, session_id).
    """
    spine = staged_sessions.select(
        "session_id",
        "customer_id",
        "product_id",
        "seller_id",
        F.col("session_ts").alias("event_timestamp"),
        LABEL_COLUMN,
    )
    return latest_n(spine, max_sessions, "event_timestamp", "session_id").select(
        "position",
        "session_id",
        "customer_id",
        "product_id",
        "seller_id",
        "event_timestamp",
        LABEL_COLUMN,
    )


def asof_attach(
    left: DataFrame,
    left_key: str,
    left_ts: str,
    left_tiebreak: str,
    view_rows: DataFrame,
    view: FeatureView,
    out_name: str,
    strict: bool = False,
) -> DataFrame:
    """Attach to each left row the newest view row with the same key at or before its time.

    The view row's time and features travel together as one struct
    ``out_name`` (``ts`` plus the features), so a NULL feature is never filled
    from an older row. At equal times view rows sort before left rows
    (inclusive match) unless ``strict``. Same-time view rows are ranked by
    the view's tiebreakers, highest winning. A NULL key never matches. The
    TTL is not applied here; see :func:`within_ttl`.
    """
    side_left = 0 if strict else 1
    side_view = 1 - side_left
    tbs = list(view.tiebreakers) + [None] * (2 - len(view.tiebreakers))
    struct_fields = [F.col(view.ts).alias("ts")] + [F.col(f) for f in view.features]
    carried = F.struct(*struct_fields)
    carried_type = view_rows.select(carried.alias("c")).schema["c"].dataType
    payload = F.struct(*[F.col(c) for c in left.columns])
    payload_type = left.select(payload.alias("p")).schema["p"].dataType

    keyed = left.where(F.col(left_key).isNotNull())
    unkeyed = left.where(F.col(left_key).isNull())
    lrows = keyed.select(
        payload.alias("_row"),
        F.col(left_key).cast("string").alias("_key"),
        F.col(left_ts).alias("_ts"),
        F.lit(side_left).alias("_side"),
        F.col(left_tiebreak).cast("string").alias("_tb1"),
        F.lit(None).cast("string").alias("_tb2"),
        F.lit(None).cast(carried_type).alias("_val"),
    )
    vrows = view_rows.where(F.col(view.key).isNotNull() & F.col(view.ts).isNotNull()).select(
        F.lit(None).cast(payload_type).alias("_row"),
        F.col(view.key).cast("string").alias("_key"),
        F.col(view.ts).alias("_ts"),
        F.lit(side_view).alias("_side"),
        (F.col(tbs[0]) if tbs[0] else F.lit(None)).cast("string").alias("_tb1"),
        (F.col(tbs[1]) if tbs[1] else F.lit(None)).cast("string").alias("_tb2"),
        carried.alias("_val"),
    )
    scanned = running_aggregates(
        lrows.unionByName(vrows),
        keys=["_key"],
        order_cols=["_ts", "_side", "_tb1", "_tb2"],
        bucket=time_bucket("_ts"),
        lasts={"_match": F.col("_val")},
    )
    matched = scanned.where(F.col("_side") == side_left).select(
        "_row.*", F.col("_match").alias(out_name)
    )
    return matched.unionByName(
        unkeyed.withColumn(out_name, F.lit(None).cast(carried_type))
    )


def asof_views(
    left: DataFrame, left_ts: str, views: dict[str, DataFrame], specs: dict[str, FeatureView] | None = None
) -> DataFrame:
    """Attach to each left row the newest row at or before its time of every view, as ``_m_<view>``.

    Each match is what :func:`asof_attach` gives for that view. All views are
    scanned at once: a left row goes into the scan once per view, as no more than
    its number, key and time, and its matches are gathered by that number.
    """
    specs = specs or {name: default_view(name) for name in views}
    # Written once, so that the number of a row stays the same wherever it is read.
    left = stored(left.withColumn("_row", F.monotonically_increasing_id()), "asof-rows")
    names = {name: f"_m_{name}" for name in views}
    empty = F.lit(None).cast("string")
    history = []
    for name, rows in views.items():
        spec = specs[name]
        first, second = [*map(F.col, spec.tiebreakers), empty, empty][:2]
        history.append(
            rows.where(F.col(spec.key).isNotNull() & F.col(spec.ts).isNotNull()).select(
                F.lit(name).alias("_view"),
                F.col(spec.key).cast("string").alias("_key"),
                F.col(spec.ts).alias("_ts"),
                F.lit(0).alias("_side"),
                first.cast("string").alias("_tb1"),
                second.cast("string").alias("_tb2"),
                F.struct(F.col(spec.ts).alias("ts"), *spec.features).alias(names[name]),
            )
        )
    keys = F.array(*[F.struct(F.lit(n).alias("_view"), F.col(specs[n].key).cast("string").alias("_key")) for n in views])
    asked = (
        left.select("_row", F.col(left_ts).alias("_ts"), F.lit(1).alias("_side"), F.inline(keys))
        .where(F.col("_key").isNotNull())
    )
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*history, asked])
    scanned = running_aggregates(
        rows.select(
            *[c for c in rows.columns if c not in names.values()],
            F.when(F.col("_side") == 0, F.struct(*names.values())).alias("_found"),
        ),
        keys=["_view", "_key"],
        order_cols=["_ts", "_side", "_tb1", "_tb2"],
        bucket=time_bucket("_ts"),
        lasts={"_match": F.col("_found")},
    )
    matches = scanned.where((F.col("_side") == 1) & F.col("_match").isNotNull()).select("_row", "_match.*")
    given = left.select("_row", F.struct(*[c for c in left.columns if c != "_row"]).alias("_left"))
    # Hardly two matches of a row are in one task before they are gathered, so aggregate only then.
    gathered = given.unionByName(matches, allowMissingColumns=True).repartition("_row").groupBy("_row")
    return gathered.agg(
        *[F.any_value(c, F.lit(True)).alias(c) for c in ("_left", *names.values())]
    ).select("_left.*", *names.values())


def within_ttl(match: str, at: str | Column, ttl_seconds: int) -> Column:
    """True when the matched row's time lies in [at - ttl, at]."""
    at_c = F.col(at) if isinstance(at, str) else at
    lower = F.timestamp_add("SECOND", F.lit(-ttl_seconds), at_c)
    return F.col(f"{match}.ts").isNotNull() & (F.col(f"{match}.ts") >= lower)


def point_in_time_join(
    spine: DataFrame,
    views: dict[str, DataFrame],
    view_specs: dict[str, FeatureView] | None = None,
) -> DataFrame:
    """Join each view to the spine as of the spine row's time, within the view's TTL.

    ``views`` maps view names (user, product, seller, session) to their rows.
    Spine ids and label win over the session view's ids. Fails when a
    required column is missing from the spine or a view.
    """
    specs = view_specs or {name: default_view(name) for name in views}
    required = ["session_id", "event_timestamp", LABEL_COLUMN] + [
        specs[n].key for n in views
    ]
    missing = [c for c in required if c not in spine.columns]
    for name, rows in views.items():
        spec = specs[name]
        missing += [
            f"{name}.{c}"
            for c in [spec.key, spec.ts, *spec.tiebreakers, *spec.features]
            if c not in rows.columns
        ]
    if missing:
        raise ValueError(f"point-in-time join is missing columns: {', '.join(missing)}")

    out = asof_views(spine, "event_timestamp", views, specs)
    features = []
    for name in views:
        spec = specs[name]
        live = within_ttl(f"_m_{name}", "event_timestamp", spec.ttl_seconds)
        for feat in spec.features:
            features.append(F.when(live, F.col(f"_m_{name}.{feat}")).alias(feat))
    out = out.select(
        "session_id",
        "customer_id",
        "product_id",
        "seller_id",
        F.col("event_timestamp").alias("session_ts"),
        *features,
        LABEL_COLUMN,
    )
    ordered = ["session_id", "customer_id", "product_id", "seller_id", "session_ts"]
    casts = {
        "user_total_orders": "bigint",
        "product_view_count_7d": "bigint",
        "session_page_views": "bigint",
        "checkout_started": "int",
    }
    return out.select(
        *ordered,
        *[
            F.col(c).cast(casts.get(c, "double")).alias(c)
            for c in FEATURE_COLUMNS
            if c in out.columns
        ],
        F.col(LABEL_COLUMN).cast("int").alias(LABEL_COLUMN),
    )


def dedupe_keep_last(frame: DataFrame, key: str = "session_id", ts: str = "session_ts") -> DataFrame:
    """One row per key: the one with the greatest time (partial aggregation)."""
    others = [c for c in frame.columns if c != key]
    return (
        frame.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(ts)).alias("_last"))
        .select(key, "_last.*")
    )


def _feature_map(features: tuple[str, ...]) -> Column:
    pairs = []
    for f in features:
        pairs += [F.lit(f), F.col(f).cast("double")]
    return F.create_map(*pairs)


def latest_per_key(view_rows: DataFrame, view: FeatureView, end: Column | None = None) -> DataFrame:
    """Newest row per key of one view with time not after ``end``.

    Ranked by (event_timestamp, tiebreakers), highest winning; a partial
    aggregation, so a hot key is combined map-side.
    """
    rows = view_rows.where(F.col(view.key).isNotNull() & F.col(view.ts).isNotNull())
    if end is not None:
        rows = rows.where(F.col(view.ts) <= end)
    ids = ["customer_id", "product_id", "seller_id"] if view.name == "session" else []
    value = F.struct(
        F.col(view.ts).alias("event_timestamp"),
        _feature_map(view.features).alias("features"),
        *[F.col(c) for c in ids],
    )
    # The values come last, so that rows equal in all else still have one order.
    rank = F.struct(view.ts, *view.tiebreakers, *(f for f in view.features if f not in view.tiebreakers))
    latest = rows.groupBy(F.col(view.key).cast("string").alias("entity_key")).agg(
        F.max_by(value, rank).alias("_v"), F.max(rank).alias("_rank")
    )
    return latest.select(
        F.lit(view.name).alias("view"),
        "entity_key",
        "_v.event_timestamp",
        "_v.features",
        *[
            (F.col(f"_v.{c}") if ids else F.lit(None).cast("string")).alias(c)
            for c in ["customer_id", "product_id", "seller_id"]
        ],
        F.to_json("_rank").alias("_rank"),
    )


SNAPSHOT_COLUMNS = [
    "view",
    "entity_key",
    "event_timestamp",
    "features",
    "customer_id",
    "product_id",
    "seller_id",
]


def latest_snapshot(
    views: dict[str, DataFrame], end: Column | None = None, keep_rank: bool = False
) -> DataFrame:
    """Online snapshot: newest feature row per entity of each view, up to ``end``."""
    parts = [latest_per_key(rows, default_view(name), end) for name, rows in views.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if keep_rank else out.select(*SNAPSHOT_COLUMNS)


def ttl_seconds_of(view_col: Column) -> Column:
    expr = None
    for name, ttl in VIEW_TTL_SECONDS.items():
        expr = (F.when(view_col == name, F.lit(ttl)) if expr is None else expr.when(
            view_col == name, F.lit(ttl)
        ))
    return expr


def feature_expiry(snapshot: DataFrame, as_of: Column) -> DataFrame:
    """Live snapshot rows at ``as_of``: those no older than their view's TTL."""
    ttl = ttl_seconds_of(F.col("view"))
    lower = F.timestamp_add("SECOND", -ttl, as_of)
    age = F.floor(
        (F.unix_micros(as_of) - F.unix_micros(F.col("event_timestamp"))) / F.lit(1_000_000)
    ).cast("long")
    return snapshot.where(F.col("event_timestamp") >= lower).select(
        "view", "entity_key", "event_timestamp", age.alias("age_seconds")
    )
