"""Monitoring jobs: numeric feature frames, drift baselines, drift scores and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.functions.numeric import nan_to_null
from cartsight.functions.random import hash_uniform
from cartsight.operators import drift as ops
from cartsight.operators import ordering
from cartsight.operators import scoring
from cartsight.plans.sessions import build_sessions
from cartsight.schemas import FEATURE_COLUMNS
from cartsight.session import scratch_path, stored
from cartsight.sources import raw, tables

BASELINE_ROWS = 20_000
BASELINE_SEED = 42
CURRENT_FRACTION = 0.2


def numeric_frame(df: DataFrame, features: list[str] = FEATURE_COLUMNS, key: str = "session_id") -> DataFrame:
    """``key`` and the features in model order as doubles; text that is no number becomes NULL.

    Fails when a feature column is absent.
    """
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"feature columns missing: {', '.join(missing)}")
    cols = []
    for f in features:
        c = F.col(f)
        if dict(df.dtypes)[f] == "string":
            c = F.trim(c).try_cast("double")
        cols.append(nan_to_null(c).alias(f))
    return df.select(key, *cols)


def numeric_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The session table as loaded in the warehouse, as model-ordered doubles."""
    from cartsight.plans import warehouse

    db = warehouse.RAW_DB
    warehouse.warehouse_load(spark, raw_dir)
    return numeric_frame(spark.table(f"{db}.sessions"))


def reference_sample(frame: DataFrame, max_rows: int = BASELINE_ROWS, seed: int = BASELINE_SEED) -> DataFrame:
    """At most ``max_rows`` distinct rows, each equally likely, fixed by the seed.

    Rows are ranked by a seeded hash of their key and the lowest ranks kept:
    a bounded top-k, the same whatever the partitioning.
    """
    ranked = frame.withColumn("_u", hash_uniform(seed, "baseline", "session_id"))
    return ranked.orderBy("_u", "session_id").limit(max_rows).drop("_u")


def save_reference_sample(sessions: DataFrame, path: str, max_rows: int = BASELINE_ROWS) -> DataFrame:
    """Save the drift baseline sample as a versioned table."""
    sample = reference_sample(numeric_frame(sessions), max_rows)
    tables.write_table(sample, path)
    return tables.read_table(sessions.sparkSession, path)


def reference_sample_job(spark: SparkSession, raw_dir: str, path: str | None = None) -> DataFrame:
    """Drift baseline: a seeded sample of at most 20,000 session feature rows, saved."""
    return save_reference_sample(build_sessions(spark, raw_dir), path or scratch_path(spark, "drift-reference"))


def _request_features(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    reqs = raw.read_raw(spark, raw_dir, "score_requests")
    vec = scoring.feature_vector(reqs).join(reqs.select("request_id", "received_at"), "request_id")
    split = ordering.time_split(vec, CURRENT_FRACTION, ts_col="received_at", tiebreak_col="request_id")
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def column_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """PSI of each model feature between older and newer served feature maps."""
    reference, current = _request_features(spark, raw_dir)
    return ops.column_drift(reference, current)


def drift_by_day(spark: SparkSession, raw_dir: str, baseline_days: int = 7) -> DataFrame:
    """PSI of each feature of served feature maps, per day, against the first days as baseline."""
    reqs = raw.read_raw(spark, raw_dir, "score_requests")
    served = stored(
        scoring.feature_vector(reqs)
        .join(reqs.select("request_id", F.to_date("received_at").alias("day")), "request_id")
        .select("day", *FEATURE_COLUMNS),
        "served-features",
    )
    first = served.agg(F.min("day")).first()[0]
    later = F.col("day") >= F.date_add(F.lit(first).cast("date"), baseline_days)
    return ops.column_drift(served.where(~later), served.where(later), by=["day"])


def drift_summary(spark: SparkSession, raw_dir: str, share: float = ops.SHARE_THRESHOLD) -> DataFrame:
    """Dataset-level drift verdict over the nine features."""
    return ops.drift_summary(column_drift(spark, raw_dir), share_threshold=share)


def drift_monitor(
    spark: SparkSession,
    raw_dir: str,
    baseline: str | None = None,
    current_table: str | None = None,
    time_split: bool = False,
    current_fraction: float = CURRENT_FRACTION,
    share: float = ops.SHARE_THRESHOLD,
    fail_on_drift: bool = False,
    report_path: str | None = None,
    warehouse_source: bool = False,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Drift job on session features, choosing reference and current by precedence.

    An explicit current table with the saved baseline ('parquet_pair'); else a
    time split when asked or when there is no baseline ('parquet_time_split');
    else the saved baseline against all sessions ('parquet_vs_reference').
    The sessions are those of the session table, or with ``warehouse_source``
    those of the training frame joined from the feature views; ``until`` leaves
    later ones out. The report is written before any failure on drift.
    """
    from cartsight.plans.features import dedupe_keep_last, ts_literal

    def sessions() -> DataFrame:
        rows = dedupe_keep_last(spark, raw_dir) if warehouse_source else build_sessions(spark, raw_dir)
        return rows if until is None else rows.where(F.col("session_ts") <= ts_literal(until))

    have_baseline = baseline is not None and tables.table_exists(spark, baseline)
    if current_table is not None:
        if not have_baseline:
            raise FileNotFoundError("an explicit current table needs a saved baseline")
        reference = tables.read_table(spark, baseline)
        current = numeric_frame(spark.read.parquet(current_table))
        source = "parquet_pair"
    elif time_split or not have_baseline:
        split = ordering.time_split(sessions(), current_fraction)
        reference = numeric_frame(split.where(F.col("split") == "train"))
        current = numeric_frame(split.where(F.col("split") == "test"))
        source = "parquet_time_split"
    else:
        reference = tables.read_table(spark, baseline)
        current = numeric_frame(sessions())
        source = "parquet_vs_reference"
    report = ops.drift_summary(ops.column_drift(reference, current), share_threshold=share).select(
        "*",
        F.lit(reference.count()).cast("long").alias("n_reference"),
        F.lit(current.count()).cast("long").alias("n_current"),
        F.lit(source).alias("source"),
    )
    report_path = report_path or scratch_path(spark, "drift-report")
    written = spark.read.parquet(tables.write_table(report, report_path))
    if fail_on_drift and written.first()["dataset_drift"]:
        raise RuntimeError("dataset drift detected; report written to " + report_path)
    return written.select("dataset_drift", "drifted_share", "drifted_columns", "n_reference", "n_current", "source")


def report_sink(spark: SparkSession, raw_dir: str, base: str | None = None) -> DataFrame:
    """Write one run's dataset, params, metrics and drift (JSON) and importance (CSV)."""
    import uuid

    from cartsight.operators.sessions import dataset_summary
    from cartsight.plans import training
    from cartsight.sources import reports

    base = base or scratch_path(spark, "reports")
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    dataset = dataset_summary(build_sessions(spark, raw_dir)).withColumn("source", F.lit(raw_dir))
    params = spark.createDataFrame([{"seed": 42, "test_fraction": 0.2, "importance": True}])
    written = reports.write_reports(
        spark,
        base,
        run_id,
        {
            "dataset": dataset,
            "params": params,
            "metrics": training.evaluation_report(spark, raw_dir),
            "drift": drift_summary(spark, raw_dir),
        },
        {"importance": training.permutation_importance(spark, raw_dir)},
    )
    rows = [
        (name, fmt, rid, reports.read_report(spark, path, fmt).count())
        for name, fmt, rid, path in written
    ]
    return spark.createDataFrame(rows, "report string, format string, run_id string, n_records long")


def online_feature_skew(spark: SparkSession, raw_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """How far the buyer and seller features served online are from the full history at request time."""
    from cartsight.operators.click_sessions import buyer_history, seller_history
    from cartsight.plans.orders import OrderInputs
    from cartsight.plans.serving import online_features

    features = ["user_total_orders", "user_avg_order_value", "seller_avg_review_score"]
    inp = OrderInputs(spark, raw_dir)
    served = online_features(spark, raw_dir).select(
        "request_id", "customer_id", "seller_id", *[F.col(f).alias(f"online_{f}") for f in features]
    )
    requests = raw.read_raw(spark, raw_dir, "score_requests").select("request_id", "received_at")
    # Each history reads these rows more than once.
    rows = stored(served.join(requests, "request_id"), "served-features")
    rows = stored(buyer_history(rows, inp.person_orders(), "received_at"), "buyer-history")
    rows = seller_history(rows, inp.credited, "received_at")
    pairs = F.array(*[
        F.struct(
            F.lit(f).alias("feature"), F.col(f"online_{f}").alias("online"), F.col(f).cast("double").alias("history")
        )
        for f in features
    ])
    difference = F.col("online") - F.col("history")
    one_missing = F.col("online").isNull() != F.col("history").isNull()
    return rows.select(F.inline(pairs)).groupBy("feature").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("online").isNull()).alias("n_online_missing"),
        F.count_if(F.col("history").isNull()).alias("n_history_missing"),
        F.count_if(one_missing | (F.abs(difference) > tolerance)).alias("n_different"),
        F.avg("history").alias("mean_history"),
        F.avg(difference).alias("mean_difference"),
    )
