"""Feature-store jobs: marts, training frames, online snapshots and their expiry."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.operators import features as ops
from cartsight.operators import orders as order_ops
from cartsight.operators.running import closing_totals
from cartsight.plans.orders import OrderInputs
from cartsight.plans.sessions import build_sessions
from cartsight.session import cut_lineage, scratch_path, stored
from cartsight.sources import tables
from cartsight.sources.keyed import latest_batch, merge_keyed, read_keyed

# Default end of the online snapshot and of the daily materialization.
SNAPSHOT_END = dt.datetime(2018, 9, 1, 0, 0, 0)
# Previous end used to show that an incremental advance equals a full build.
PREVIOUS_END = dt.datetime(2018, 6, 1, 0, 0, 0)


def ts_literal(value: dt.datetime):
    """A UTC instant as a timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def entity_views(spark: SparkSession, raw_dir: str, ids: dict[str, str | None]) -> dict[str, DataFrame]:
    """The user, product and seller views of one customer, product and seller; others' history is not joined or scanned."""
    inp = OrderInputs(spark, raw_dir)
    buyer = inp.customers.where(F.col("customer_unique_id") == F.lit(ids["customer_id"]))
    sold = inp.items.where(F.col("seller_id") == F.lit(ids["seller_id"]))
    sessions = stage_sessions(spark, raw_dir).where(F.col("product_id") == F.lit(ids["product_id"]))
    purchases = order_ops.customer_purchases(inp.purchased, inp.items, buyer)
    credited = order_ops.seller_reviews(inp.reviews, sold)
    return {
        "user": order_ops.user_feature_mart(stored(purchases, "purchases")),
        "product": ops.product_feature_mart(sessions),
        "seller": order_ops.seller_feature_mart(stored(credited, "credited-reviews")),
    }


def feature_views(spark: SparkSession, raw_dir: str, sessions: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four feature views (user, product, seller, session) of a raw folder."""
    inp = OrderInputs(spark, raw_dir)
    staged = ops.stage_sessions(sessions if sessions is not None else build_sessions(spark, raw_dir))
    return {
        "user": order_ops.user_feature_mart(stored(inp.customer_purchases(), "purchases")),
        "product": ops.product_feature_mart(staged),
        "seller": order_ops.seller_feature_mart(stored(inp.credited, "credited-reviews")),
        "session": ops.session_feature_mart(staged),
    }


def stage_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed session table."""
    return ops.stage_sessions(build_sessions(spark, raw_dir))


def product_feature_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product feature view."""
    return ops.product_feature_mart(stage_sessions(spark, raw_dir))


def session_feature_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Session feature view."""
    return ops.session_feature_mart(stage_sessions(spark, raw_dir))


def entity_spine(spark: SparkSession, raw_dir: str, max_sessions: int | None = None) -> DataFrame:
    """Training spine, optionally the newest ``max_sessions``."""
    return ops.entity_spine(stage_sessions(spark, raw_dir), max_sessions)


def point_in_time_join(spark: SparkSession, raw_dir: str, max_sessions: int | None = None) -> DataFrame:
    """Training frame: the four views joined to the spine as of each session time."""
    spine = ops.entity_spine(stage_sessions(spark, raw_dir), max_sessions).drop("position")
    return ops.point_in_time_join(spine, feature_views(spark, raw_dir))


def dedupe_keep_last(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Training frame with one row per session (the latest)."""
    frame = point_in_time_join(spark, raw_dir).drop("customer_id", "product_id", "seller_id")
    return ops.dedupe_keep_last(frame)


def latest_snapshot(spark: SparkSession, raw_dir: str, end: dt.datetime = SNAPSHOT_END) -> DataFrame:
    """Newest feature row per entity of every view up to ``end``."""
    return ops.latest_snapshot(feature_views(spark, raw_dir), ts_literal(end))


def incremental_snapshot(
    spark: SparkSession,
    raw_dir: str,
    previous_end: dt.datetime = PREVIOUS_END,
    end: dt.datetime = SNAPSHOT_END,
    store_path: str | None = None,
) -> DataFrame:
    """The snapshot at ``previous_end`` advanced to ``end`` with only the rows after it."""
    store_path = store_path or scratch_path(spark, "online-store")
    materialize(spark, raw_dir, store_path, previous_end)
    return materialize(spark, raw_dir, store_path, end)


SNAPSHOT_SCHEMA = (
    "view string, entity_key string, event_timestamp timestamp, features map<string,double>, "
    "customer_id string, product_id string, seller_id string"
)
CUSTOMER_TOTALS = "customer_id string, _n_before long, _v_before decimal(38,2)"
SNAPSHOT_KEYS = ["view", "entity_key"]
SELLER_TOTALS = "seller_id string, _n long, _s long"


def recorded_end(spark: SparkSession, store_path: str) -> dt.datetime | None:
    """The time up to which the store's snapshot is complete."""
    record = tables.read_json_record(spark, os.path.join(store_path, "end_time"))
    return dt.datetime.fromisoformat(record["end"]) if record else None


def _version(end: dt.datetime | None) -> int | None:
    return None if end is None else int(end.replace(tzinfo=dt.timezone.utc).timestamp())


def _add_up(
    rows: DataFrame, store_path: str, name: str, schema: str, sums: dict[str, Column], since: dt.datetime | None, end: dt.datetime
) -> DataFrame | None:
    """Bring the stored totals of the keys in ``rows`` up to ``end``; returns them as they stood before."""
    spark, path, key = rows.sparkSession, os.path.join(store_path, name), schema.split()[0]
    opening = None
    if since is not None:
        held = read_keyed(spark, path, schema, [key], before=_version(since) + 1)
        opening = cut_lineage(held.join(rows.select(key).distinct(), key, "left_semi"))
    totals = closing_totals(rows.where(F.col(key).isNotNull()), [key], sums, opening)
    typed = [F.col(name).cast(kind).alias(name) for name, kind in (column.split() for column in schema.split(", "))]
    merge_keyed(totals.select(*typed), path, [key], _version(end))
    return opening


def materialize(spark: SparkSession, raw_dir: str, store_path: str, end: dt.datetime = SNAPSHOT_END) -> DataFrame:
    """Advance the online snapshot stored at ``store_path`` up to ``end``.

    Next to the newest features of each entity, the store keeps what every
    customer's purchases and every seller's reviews add up to. The features of
    new orders and reviews follow from these totals, so a run reads only orders,
    reviews and sessions later than the recorded end; the first one reads all
    history. Each run's feature rows are kept as well, for :func:`stored_views`. The end time is recorded last: after a failed run, readers still see
    the previous snapshot, and the next run starts from it. A run that does not
    move the end forward changes nothing. Rows that arrive with a time before
    the recorded end are not taken up.
    """
    since = recorded_end(spark, store_path)
    if since is None or since < end:
        inp = OrderInputs(spark, raw_dir, after=since, until=end)
        purchases = stored(inp.customer_purchases(), "new-purchases")
        credited = stored(inp.credited, "new-reviews")
        customers = _add_up(purchases, store_path, "customers", CUSTOMER_TOTALS, order_ops.purchase_sums(), since, end)
        sellers = _add_up(credited, store_path, "sellers", SELLER_TOTALS, order_ops.review_sums(), since, end)
        sessions = stage_sessions(spark, raw_dir)
        if since is not None:
            sessions = sessions.where(F.col("session_ts") > ts_literal(since))
        views = {
            "user": order_ops.user_feature_mart(purchases, customers),
            "product": ops.product_feature_mart(sessions),
            "seller": order_ops.seller_feature_mart(credited, sellers),
            "session": ops.session_feature_mart(sessions),
        }
        for name, rows in views.items():
            known = rows.where(F.col("event_timestamp") <= ts_literal(end))
            written = tables.write_batch(known, _history(store_path, name), _version(end))
            views[name] = spark.read.schema(rows.schema).parquet(written)
        newest = stored(ops.latest_snapshot(views), "new-features")
        merge_keyed(newest, os.path.join(store_path, "snapshot"), SNAPSHOT_KEYS, _version(end))
        tables.write_json_record(spark, {"end": end.isoformat(sep=" ")}, os.path.join(store_path, "end_time"))
    return online_snapshot(spark, store_path)


def _history(store_path: str, view: str) -> str:
    return os.path.join(store_path, "history", view)


def stored_views(
    spark: SparkSession, store_path: str, names: Sequence[str], first: int, last: int
) -> dict[str, DataFrame]:
    """The stored feature rows that a look at any time from ``first`` to ``last`` can need.

    Times are in whole seconds since 1970. Of each entity these are its newest
    row in the last snapshot before ``first``, and the rows of the runs after it,
    up to the one that reaches ``last``. Earlier history is not read, unless
    ``first`` lies before every snapshot. Features are doubles.
    """
    path = os.path.join(store_path, "snapshot")
    snapshot = read_keyed(spark, path, SNAPSHOT_SCHEMA, SNAPSHOT_KEYS, before=first)
    since = latest_batch(spark, path, before=first)
    views = {}
    for name in names:
        spec = ops.default_view(name)
        opening = snapshot.where(F.col("view") == name).select(
            F.col("entity_key").alias(spec.key),
            "event_timestamp",
            *[F.col("features")[feature].alias(feature) for feature in spec.features],
        )
        columns = [f"{spec.key} string", "event_timestamp timestamp", *[f"{c} string" for c in spec.tiebreakers]]
        folders = tables.complete_batches(spark, _history(store_path, name), since, last + 1)
        if folders:
            newer = spark.read.parquet(*folders).select(
                F.col(spec.key).cast("string").alias(spec.key),
                "event_timestamp",
                *[F.col(c).cast("string").alias(c) for c in spec.tiebreakers],
                *[F.col(c).cast("double").alias(c) for c in spec.features],
            )
        else:
            newer = spark.createDataFrame([], ", ".join(columns + [f"{c} double" for c in spec.features]))
        views[name] = newer.unionByName(opening, allowMissingColumns=True)
    return views


def online_snapshot(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored snapshot at its recorded end time; empty before the first run."""
    end = recorded_end(spark, store_path)
    if end is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    path = os.path.join(store_path, "snapshot")
    return read_keyed(spark, path, SNAPSHOT_SCHEMA, SNAPSHOT_KEYS, before=_version(end) + 1)


def feature_materialize(
    spark: SparkSession,
    raw_dir: str,
    store_path: str | None = None,
    end: dt.datetime = SNAPSHOT_END,
    database: str | None = None,
) -> DataFrame:
    """Daily job: refresh the marts, then materialize the snapshot up to ``end``."""
    from cartsight.plans import warehouse

    warehouse.refresh_marts(spark, raw_dir, database=database)
    return materialize(spark, raw_dir, store_path or scratch_path(spark, "online-store"), end)


def feature_expiry(spark: SparkSession, raw_dir: str, as_of: dt.datetime = SNAPSHOT_END) -> DataFrame:
    """Snapshot rows still live at ``as_of`` with their age in seconds."""
    snapshot = ops.latest_snapshot(feature_views(spark, raw_dir), ts_literal(as_of))
    return ops.feature_expiry(snapshot, ts_literal(as_of))
