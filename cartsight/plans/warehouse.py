"""Warehouse jobs: raw loads, staging views, feature mart tables and JDBC round trips."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.operators import features as feature_ops
from cartsight.operators import orders as order_ops
from cartsight.plans.sessions import build_sessions
from cartsight.schemas import ORDER_TABLES
from cartsight.session import scratch_path, stored
from cartsight.sources import raw, warehouse

RAW_DB = "cartsight_raw"
MARTS_DB = "cartsight_marts"

_roots: dict[str, str] = {}


def _database(spark: SparkSession, name: str) -> str:
    """A warehouse database; created under the shared checkpoint folder when new."""
    if not spark.catalog.databaseExists(name):
        root = _roots.setdefault(spark.sparkContext.applicationId, scratch_path(spark, "warehouse"))
        warehouse.ensure_database(spark, name, os.path.join(root, f"{name}.db"))
    return name


def warehouse_load(
    spark: SparkSession,
    raw_dir: str,
    session_path: str | None = None,
    rebuild: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Reload the four raw order tables and the session table into the warehouse.

    Date-like text columns become UTC timestamps (junk becomes NULL). Each
    target is created when absent, else emptied and refilled. Returns one row
    per table with rows written and column count.
    """
    db = _database(spark, database or RAW_DB)
    sources = {name: raw.read_raw(spark, raw_dir, name) for name in ORDER_TABLES}
    sources["sessions"] = build_sessions(spark, raw_dir, output_path=session_path, rebuild=rebuild)
    rows = []
    for name, df in sources.items():
        loaded = warehouse.table_reload(raw.timestamp_coercion(df), name, db)
        rows.append((name, loaded.count(), len(loaded.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count long, n_columns int")


def refresh_marts(
    spark: SparkSession, raw_dir: str, database: str | None = None, rebuild: bool = True
) -> dict[str, str]:
    """Publish staging views and feature mart tables; returns relation -> table name.

    The warehouse raw tables are loaded anew from ``raw_dir`` each time, with the
    session table built anew unless ``rebuild`` is false, and the
    staging views are defined over them. Mart tables are reloaded in place, so a rerun replaces them.
    """
    raw_db = _database(spark, database or RAW_DB)
    warehouse_load(spark, raw_dir, rebuild=rebuild, database=raw_db)
    marts_db = _database(spark, MARTS_DB)
    src = {n: spark.table(f"{raw_db}.{n}") for n in ORDER_TABLES + ["sessions"]}
    staged = {
        "stg_orders": order_ops.stage_orders(src["shop_orders"]),
        "stg_order_items": order_ops.stage_order_items(src["order_lines"]),
        "stg_customers": order_ops.stage_customers(src["shoppers"]),
        "stg_reviews": order_ops.stage_reviews(src["order_reviews"]),
        "stg_sessions": feature_ops.stage_sessions(src["sessions"]),
    }
    names = {}
    for view, df in staged.items():
        df.createOrReplaceTempView(view)
        names[view] = view
    purchased = order_ops.purchased_orders(spark.table("stg_orders"))
    items = spark.table("stg_order_items")
    credited = order_ops.seller_reviews(spark.table("stg_reviews"), items)
    purchases = order_ops.customer_purchases(purchased, items, spark.table("stg_customers"))
    marts = {
        "fct_user_features": order_ops.user_feature_mart(stored(purchases, "purchases")),
        "fct_product_features": feature_ops.product_feature_mart(spark.table("stg_sessions")),
        "fct_seller_features": order_ops.seller_feature_mart(stored(credited, "credited-reviews")),
        "fct_session_features": feature_ops.session_feature_mart(spark.table("stg_sessions")),
    }
    for table, df in marts.items():
        warehouse.table_reload(df, table, marts_db)
        names[table] = f"{marts_db}.{table}"
    return names


def feature_marts_refresh(spark: SparkSession, raw_dir: str, database: str | None = None) -> DataFrame:
    """Publish the five staging views and four mart tables; one row per relation."""
    names = refresh_marts(spark, raw_dir, database)
    rows = [
        (rel, "view" if rel.startswith("stg_") else "table", spark.table(full).count())
        for rel, full in names.items()
    ]
    return spark.createDataFrame(rows, "relation string, kind string, row_count long")


def timestamp_coercion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """shop_orders with its date-like columns as UTC timestamps."""
    return raw.timestamp_coercion(raw.read_raw(spark, raw_dir, "shop_orders"))


def csv_source(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Orders of the raw export, read with declared types and strict time parsing.

    Review times are checked too: one that does not parse fails the job.
    """
    tables = raw.csv_source(spark, raw_dir, fmt)
    tables["reviews"].agg(F.max("review_creation_date")).collect()
    return tables["orders"]


def table_reload(spark: SparkSession, raw_dir: str, table: str = "order_reviews_export") -> DataFrame:
    """Load the raw reviews into a warehouse table in place (twice: idempotent)."""
    db = _database(spark, RAW_DB)
    frame = raw.read_raw(spark, raw_dir, "order_reviews")
    view = f"{table}_reload_check"
    warehouse.table_reload(frame, table, db)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT * FROM {db}.{table}")
    warehouse.table_reload(frame, table, db)
    # The view defined before the second load still resolves.
    return spark.table(view)


DERBY_URL = "jdbc:derby:memory:cartsight_{name};create=true"


def jdbc_table(
    spark: SparkSession, raw_dir: str, url: str | None = None, table: str = "SHOPPERS"
) -> DataFrame:
    """Write shoppers over JDBC in batches of 2,000 and read them back by query.

    Without a URL an in-memory Derby database inside this JVM is used (no
    server, no port). Other executors cannot reach it, so a cluster needs a URL.
    """
    if not url and not spark.sparkContext.master.startswith("local"):
        raise ValueError("name a database that all executors can reach")
    url = url or DERBY_URL.format(name=spark.sparkContext.applicationId.replace("-", "_"))
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby") else {}
    shoppers = raw.read_raw(spark, raw_dir, "shoppers")
    warehouse.jdbc_write(shoppers, url, table, 2000, props)
    warehouse.jdbc_write(shoppers, url, table, 2000, props)
    # Spark stores text in columns that some databases only compare after a cast.
    key = 'cast("customer_id" as varchar(64))'
    back = warehouse.jdbc_query(spark, url, f"select * from {table}", props, key)
    lower = {c.lower(): c for c in back.columns}
    return back.select([F.col(lower[c]).alias(c) for c in shoppers.columns])
