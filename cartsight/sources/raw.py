"""Readers of the shop's raw exports.

Every raw table is read with a declared schema and its columns are chosen by
name, so column order in the files does not matter. Tables live in one folder
as ``<folder>/<name>.<format>``; Parquet is the default, CSV (the shop's dump
format, header row, quoted multi-line text) is supported too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.functions.temporal import parse_shop_time
from cartsight.schemas import ORDER_TABLES, RAW_SCHEMAS
from cartsight.session import ensure_utc


def table_path(raw_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{raw_dir.rstrip('/')}/{name}.{fmt}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, so it works on any store."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_raw(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table with its declared column names and types.

    Values are cast to the declared types, so a CSV (all text) and a Parquet
    export give the same frame.
    """
    ensure_utc(spark)
    schema = RAW_SCHEMAS[name]
    path = table_path(raw_dir, name, fmt)
    if fmt == "csv":
        df = spark.read.csv(path, header=True, multiLine=True, escape='"', inferSchema=False)
    else:
        df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_order_tables(
    spark: SparkSession, raw_dir: str, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """The four order tables: shop_orders, order_lines, shoppers, order_reviews."""
    return {name: read_raw(spark, raw_dir, name, fmt) for name in ORDER_TABLES}


def _strict_time(text_col: str, what: str):
    parsed = parse_shop_time(text_col)
    return F.when(
        F.col(text_col).isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: "), F.col(text_col))),
    ).otherwise(parsed)


def csv_source(spark: SparkSession, raw_dir: str, fmt: str = "csv") -> dict[str, DataFrame]:
    """Read the four order tables, parsing purchase and review times as UTC.

    Fails before reading when a table is absent, and fails the job on a
    non-NULL purchase or review creation time that does not parse.
    """
    missing = [n for n in ORDER_TABLES if not path_exists(spark, table_path(raw_dir, n, fmt))]
    if missing:
        raise FileNotFoundError(f"raw tables missing under {raw_dir}: {', '.join(missing)}")
    tables = read_order_tables(spark, raw_dir, fmt)
    orders = tables["shop_orders"].select(
        "order_id",
        "customer_id",
        "order_status",
        _strict_time("order_purchase_timestamp", "purchase time").alias(
            "order_purchase_timestamp"
        ),
    )
    reviews = tables["order_reviews"].withColumn(
        "review_creation_date", _strict_time("review_creation_date", "review time")
    )
    return {
        "orders": orders,
        "items": tables["order_lines"],
        "customers": tables["shoppers"],
        "reviews": reviews,
    }


def is_date_like(name: str) -> bool:
    """Columns whose name contains 'timestamp' or ends in '_date' hold times."""
    return "timestamp" in name or name.endswith("_date")


def timestamp_coercion(df: DataFrame) -> DataFrame:
    """Every date-like text column becomes a UTC timestamp; junk becomes NULL.

    Other columns keep their values, types and position.
    """
    return df.select(
        [
            parse_shop_time(F.col(c)).alias(c)
            if is_date_like(c) and dict(df.dtypes)[c] == "string"
            else F.col(c)
            for c in df.columns
        ]
    )
