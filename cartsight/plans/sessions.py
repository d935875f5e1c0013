"""Session-table jobs: build, cache, sample, order and summarise the training sessions.

The session table is built once per Spark application and raw folder (or
read from a given path) and stored as a versioned Parquet table in the
cluster's checkpoint folder, so the many jobs that start from it read it
instead of rebuilding it.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.operators import ordering
from cartsight.operators import orders as order_ops
from cartsight.operators import sessions as ops
from cartsight.plans.orders import OrderInputs
from cartsight.schemas import LABEL_COLUMN
from cartsight.session import cut_lineage, scratch_path
from cartsight.sources import tables

DEFAULT_SEED = 42
DEFAULT_RATIO = 2.0

_built: dict[tuple, str] = {}
_lock = threading.Lock()


def sessions_from_raw(
    spark: SparkSession,
    raw_dir: str,
    seed: int = DEFAULT_SEED,
    max_orders: int | None = None,
    abandon_ratio: float = DEFAULT_RATIO,
) -> DataFrame:
    """The session table as a plan over the raw tables (not stored).

    The order grain is written once to the checkpoint folder because both
    session kinds and the weighted draws read it.
    """
    grain = cut_lineage(OrderInputs(spark, raw_dir).order_grain())
    if max_orders is not None and max_orders > 0:
        recent = order_ops.recent_order_history(grain, max_orders)
        grain = grain.drop("user_total_orders", "user_avg_order_value").join(
            recent.select("order_id", "user_total_orders", "user_avg_order_value"),
            "order_id",
            "inner",
        )
    return ops.build_session_table(grain, seed, abandon_ratio)


def build_sessions(
    spark: SparkSession,
    raw_dir: str,
    output_path: str | None = None,
    seed: int = DEFAULT_SEED,
    max_orders: int | None = None,
    abandon_ratio: float = DEFAULT_RATIO,
    rebuild: bool = False,
) -> DataFrame:
    """Stored session table: reuse the one at ``output_path`` unless ``rebuild``.

    A build writes the table as a new version (readers sort by
    ``session_ts`` when they need order), plus a metadata record (n_sessions, n_converters, conversion_rate, source) next
    to it. Without ``output_path`` the table lives in the checkpoint folder
    for the rest of the application.
    """
    key = (raw_dir, seed, max_orders, abandon_ratio)
    with _lock:
        path = output_path or _built.get(key)
        if path and not rebuild and tables.table_exists(spark, path):
            return tables.read_table(spark, path)
        path = path or scratch_path(spark, "sessions")
        built = sessions_from_raw(spark, raw_dir, seed, max_orders, abandon_ratio)
        tables.write_table(built, path)
        stored = tables.read_table(spark, path)
        summary = ops.dataset_summary(stored).first().asDict()
        summary["source"] = raw_dir
        tables.write_json_record(spark, summary, os.path.join(path, "_meta"))
        if output_path is None:
            _built[key] = path
        return stored


def session_table_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The session training table, sorted by session time."""
    return build_sessions(spark, raw_dir).orderBy("session_ts", "session_id")


def parquet_session_cache(
    spark: SparkSession, raw_dir: str, path: str | None = None, rebuild: bool = False
) -> DataFrame:
    """Stored session table at ``path`` if present, else build, store and return it."""
    path = path or scratch_path(spark, "session-cache")
    return build_sessions(spark, raw_dir, output_path=path, rebuild=rebuild)


def _grain(spark: SparkSession, raw_dir: str) -> DataFrame:
    return OrderInputs(spark, raw_dir).order_grain()


def converting_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Converting sessions, one per purchased order."""
    return ops.converting_sessions(_grain(spark, raw_dir)).drop("source_order_id", "order_value")


def abandon_weights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Normalised abandon weight of each purchased order."""
    return ops.abandon_weights(_grain(spark, raw_dir))


def weighted_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weighted draws of source orders for abandoned sessions."""
    return ops.weighted_sample(_grain(spark, raw_dir), DEFAULT_RATIO, DEFAULT_SEED)


def abandoned_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Abandoned sessions reconstructed from the weighted draws."""
    grain = _grain(spark, raw_dir)
    draws = ops.weighted_sample(grain, DEFAULT_RATIO, DEFAULT_SEED)
    return ops.abandoned_sessions(grain, draws, DEFAULT_SEED).drop("order_value")


def funnel_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Funnel stage and in-session features of every reconstructed session."""
    grain = _grain(spark, raw_dir)
    draws = ops.weighted_sample(grain, DEFAULT_RATIO, DEFAULT_SEED)
    both = ops.converting_sessions(grain).unionByName(
        ops.abandoned_sessions(grain, draws, DEFAULT_SEED)
    )
    return ops.funnel_snapshot(both, DEFAULT_SEED).select(
        "session_id",
        "stage",
        "session_page_views",
        "session_cart_value",
        "minutes_since_last_event",
        "checkout_started",
    )


def product_window_7d(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seven-day product window of every session of the table."""
    return build_sessions(spark, raw_dir).select(
        "session_id", "product_id", "session_ts", "product_view_count_7d",
        "product_conversion_rate_7d",
    )


def dataset_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Size and conversion rate of the session table."""
    return ops.dataset_summary(build_sessions(spark, raw_dir))


def session_lookup(spark: SparkSession, raw_dir: str, session_id: str | None = None) -> DataFrame:
    """One session row: the given id, else the newest."""
    return ops.session_lookup(build_sessions(spark, raw_dir), session_id).select(
        "session_id", "customer_id", "product_id", "seller_id", "session_ts",
        "session_page_views", "session_cart_value", "checkout_started", LABEL_COLUMN,
    )


def latest_n(spark: SparkSession, raw_dir: str, n: int | None = 500) -> DataFrame:
    """The newest ``n`` sessions, numbered oldest first."""
    out = ordering.latest_n(build_sessions(spark, raw_dir), n)
    return out.select("position", "session_id", "session_ts")


def time_split(spark: SparkSession, raw_dir: str, test_fraction: float = 0.2) -> DataFrame:
    """Chronological train/test split of the session table."""
    return ordering.time_split(build_sessions(spark, raw_dir), test_fraction).select(
        "session_id", "session_ts", "split"
    )


def recent_order_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest half of the order grain with buyer history recomputed among them."""
    from cartsight.plans import orders as order_plans

    return order_plans.recent_order_history(spark, raw_dir)


def session_meta(spark: SparkSession, path: str) -> dict | None:
    """Metadata record stored beside a session table."""
    return tables.read_json_record(spark, os.path.join(path, "_meta"))


def newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("session_ts").desc(), F.col("session_id").desc())
