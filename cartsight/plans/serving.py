"""Serving jobs: request scoring, served-outcome metrics and traffic analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.functions.numeric import clamped
from cartsight.operators import evaluation
from cartsight.operators import events as event_ops
from cartsight.operators import scoring as ops
from cartsight.operators import traffic
from cartsight.session import scratch_path, stored
from cartsight.sources import raw, tables


def _requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw.read_raw(spark, raw_dir, "score_requests")


def live_session_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Session feature rows of the click topic with their publish time."""
    from cartsight.plans.events import validated_messages

    feats = event_ops.folded_events(validated_messages(spark, raw_dir), keep=["published_at"])
    # A lookup reads these rows more than once.
    return stored(feats.select(*event_ops.FEATURE_OUTPUT, "published_at"), "click-features")


def requests_with_known_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Requests with the ids of their session, where it was known by then.

    A session keeps the ids of its first message, so no newer snapshot needs to be looked up.
    """
    decoded = event_ops.decode_events(raw.read_raw(spark, raw_dir, "click_messages"))
    return ops.session_ids_asof(_requests(spark, raw_dir), event_ops.validate_events(decoded))


def requests_with_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ops.session_snapshot_asof(_requests(spark, raw_dir), live_session_rows(spark, raw_dir))


def feature_vector(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Model-ordered features of every request that carries a feature map."""
    return ops.feature_vector(_requests(spark, raw_dir))


def resolve_entities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Request ids completed from the live session snapshot, with unresolved names."""
    return ops.resolve_entities(requests_with_known_ids(spark, raw_dir)).select(
        "request_id", "session_id", "customer_id", "product_id", "seller_id", "unresolved"
    )


def online_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The nine online features of each resolved request at receipt time."""
    from cartsight.plans.features import feature_views

    resolved = ops.resolve_entities(requests_with_snapshot(spark, raw_dir))
    ok = resolved.where(F.size("unresolved") == 0)
    return ops.online_features(ok, feature_views(spark, raw_dir))


def _scorer(spark: SparkSession, raw_dir: str, serving_dir: str | None = None):
    from cartsight.plans.training import serving_model
    from cartsight.operators.model import probability_of

    model = serving_model(spark, raw_dir, serving_dir)
    return lambda df: probability_of(model, df, "probability")


def score_override(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Requests scored on their own feature maps (no lookup)."""
    reqs = _requests(spark, raw_dir).where(ops.has_override())
    vec = ops.feature_vector(reqs).drop("n_missing")
    with_ids = reqs.select("request_id", "session_id", "customer_id", "product_id", "seller_id").join(
        vec, "request_id"
    )
    scored = _scorer(spark, raw_dir)(with_ids)
    return scored.select(
        "request_id",
        "session_id",
        "customer_id",
        "product_id",
        "seller_id",
        ops.feature_map().alias("features"),
        F.lit("override").alias("source"),
        F.col("probability").alias("conversion_probability"),
        (F.col("probability") >= 0.5).alias("will_purchase"),
    )


def score_sessions(
    spark: SparkSession, raw_dir: str, serving_dir: str | None = None, log_path: str | None = None
) -> DataFrame:
    """Every request scored: override or online lookups, with a per-row error.

    Uses the model in service in ``serving_dir``; while none is released, every row has the error
    'not_found'. Without a folder it uses the model of this folder's sessions. All rows, failed ones
    included, are added to the prediction log at ``log_path``, a new version for each run.
    """
    from cartsight.plans.features import feature_views

    try:
        scorer = _scorer(spark, raw_dir, serving_dir)
    except FileNotFoundError:
        scorer = None
    scored = ops.score_requests(requests_with_snapshot(spark, raw_dir), feature_views(spark, raw_dir), scorer)
    written = tables.write_table(
        scored.withColumn("scored_at", F.current_timestamp()), log_path or scratch_path(spark, "prediction-log")
    )
    return spark.read.parquet(written).drop("scored_at")


def publish_and_score_session(
    spark: SparkSession,
    raw_dir: str,
    session_id: str | None = None,
    session_table: str | None = None,
    topic: str | None = None,
    serving_dir: str | None = None,
) -> DataFrame:
    """Send one session through the click topic, then score it at the time of its last event.

    The newest session is taken unless an id is given; an unknown id is an error.
    """
    from cartsight.plans import events
    from cartsight.plans.features import entity_views

    topic = topic or scratch_path(spark, "session-topic")
    events.publish_session(spark, raw_dir, topic, session_id, session_table)
    messages = events.topic_messages(spark, topic)
    consumed = scratch_path(spark, "session-consumer")
    events.stream.consume(messages, 0, consumed)
    live = events.stream.read_snapshot(spark, consumed).withColumn("published_at", F.col("event_timestamp"))
    ids = ["session_id", *ops.ID_NAMES]
    request = live.select(
        F.lit(1).cast("long").alias("request_id"),
        F.col("event_timestamp").alias("received_at"),
        *ids,
        F.lit(None).cast("map<string,double>").alias("features"),
    )
    known = ops.session_snapshot_asof(request, live.withColumnRenamed("last_msg_offset", "msg_offset"))
    named = known.select(*ops.ID_NAMES).first()
    views = entity_views(spark, raw_dir, named.asDict() if named else dict.fromkeys(ops.ID_NAMES))
    scored = ops.score_requests(known, views, _scorer(spark, raw_dir, serving_dir))
    return scored.select(
        *ids,
        F.lit(messages.count()).alias("events_published"),
        "features",
        "conversion_probability",
        "will_purchase",
        "source",
    )


def served_calibration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Observed purchase rate per bucket of served probability."""
    rows = served_prediction_labels(spark, raw_dir).where(F.col("score").isNotNull())
    bounds = F.array(*map(F.lit, traffic.PROBABILITY_BOUNDS))
    bucket = F.size(F.filter(bounds, lambda b: b < F.col("score"))) + 1
    return (
        rows.groupBy(bucket.alias("bucket"))
        .agg(F.count("*").alias("predictions"), F.sum("label").alias("purchases"), F.avg("score").alias("mean_score"))
        .select(
            "bucket",
            F.element_at(bounds, F.col("bucket")).alias("upper_bound"),
            "predictions",
            "purchases",
            "mean_score",
            (F.col("purchases") / F.col("predictions")).alias("purchase_rate"),
        )
    )


def served_prediction_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct successful served prediction with its observed purchase outcome.

    The score is NULL where no probability was logged; the metrics leave such rows out.
    """
    log = raw.read_raw(spark, raw_dir, "serve_log").distinct().where(F.col("exception").isNull())
    reqs = _requests(spark, raw_dir).select("request_id", "session_id")
    decoded = event_ops.decode_events(raw.read_raw(spark, raw_dir, "click_messages"))
    bought = (
        event_ops.validate_events(decoded)
        .where(F.col("valid") & (F.col("event_type") == "purchase"))
        .select("session_id")
        .distinct()
        .withColumn("_bought", F.lit(1))
    )
    return (
        log.join(reqs, "request_id", "left")
        .join(bought, "session_id", "left")
        .select(
            "request_id",
            "started_at",
            "session_id",
            clamped(F.col("probability"), 0.0, 1.0).alias("score"),
            F.coalesce(F.col("_bought"), F.lit(0)).cast("int").alias("label"),
        )
    )


def roc_auc(spark: SparkSession, raw_dir: str) -> DataFrame:
    """ROC AUC of served scores against observed outcomes."""
    return evaluation.roc_auc(served_prediction_labels(spark, raw_dir))


def average_precision(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average precision of served scores against observed outcomes."""
    return evaluation.average_precision(served_prediction_labels(spark, raw_dir))


def probability_losses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Log loss and Brier score of served probabilities."""
    return evaluation.probability_losses(served_prediction_labels(spark, raw_dir))


def threshold_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Precision, recall, positive rate and base rate at 0.5."""
    return evaluation.threshold_metrics(served_prediction_labels(spark, raw_dir))


def _outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return traffic.request_outcomes(raw.read_raw(spark, raw_dir, "serve_log"))


def request_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Status, source and error category of every distinct logged request."""
    return _outcomes(spark, raw_dir)


def request_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Request counts by status, source and error category."""
    return traffic.request_totals(_outcomes(spark, raw_dir))


def request_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sliding five-minute request rates by grouping."""
    return traffic.request_rates(_outcomes(spark, raw_dir))


def error_ratio(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failed share of requests per sliding window."""
    return traffic.error_ratio(_outcomes(spark, raw_dir))


def latency_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cumulative latency histogram."""
    return traffic.latency_histogram(_outcomes(spark, raw_dir))


def latency_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bucket-estimated latency quantiles per sliding window."""
    return traffic.latency_quantiles(_outcomes(spark, raw_dir))


def score_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Histogram of served probabilities with bucket quantiles."""
    return traffic.score_distribution(_outcomes(spark, raw_dir))


def predicted_class_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rates of each predicted class per sliding window."""
    return traffic.predicted_class_rates(_outcomes(spark, raw_dir))


def in_flight(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Concurrent requests over time."""
    return traffic.in_flight(_outcomes(spark, raw_dir))


def serving_traffic_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The serving dashboard as one frame: one row per panel value.

    Columns: panel, window_start, label and value. Panels are totals, rates,
    error ratio, latency and score histograms, quantiles, class rates and
    concurrency, all from one read of the log.
    """
    outcomes = stored(_outcomes(spark, raw_dir), "request-outcomes")
    parts = [
        traffic.request_totals(outcomes).select(
            F.lit("request_totals").alias("panel"),
            F.lit(None).cast("timestamp").alias("window_start"),
            F.concat_ws("/", "status", "source", "error").alias("label"),
            F.col("requests").cast("double").alias("value"),
        ),
        traffic.request_rates(outcomes).select(
            F.lit("request_rates").alias("panel"), "window_start",
            F.concat_ws("/", "grouping", "group_value").alias("label"), "rate",
        ),
        traffic.error_ratio(outcomes).select(
            F.lit("error_ratio").alias("panel"), "window_start", F.lit("error_ratio").alias("label"), "error_ratio"
        ),
        traffic.latency_histogram(outcomes).select(
            F.lit("latency_histogram").alias("panel"), F.lit(None).cast("timestamp").alias("window_start"),
            F.col("le").cast("string").alias("label"), F.col("cumulative_count").cast("double"),
        ),
        traffic.latency_quantiles(outcomes).select(
            F.lit("latency_quantiles").alias("panel"), "window_start",
            F.explode(F.create_map(F.lit("p50"), "p50", F.lit("p95"), "p95", F.lit("p99"), "p99")).alias("label", "value"),
        ),
        traffic.score_distribution(outcomes).select(
            F.lit("score_distribution").alias("panel"), F.lit(None).cast("timestamp").alias("window_start"),
            F.col("le").cast("string").alias("label"), F.col("cumulative_count").cast("double"),
        ),
        traffic.predicted_class_rates(outcomes).select(
            F.lit("predicted_class_rates").alias("panel"), "window_start", "will_purchase", "rate"
        ),
        traffic.in_flight(outcomes).select(
            F.lit("in_flight").alias("panel"), F.col("ts").alias("window_start"),
            F.lit("in_flight").alias("label"), F.col("in_flight").cast("double"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.toDF("panel", "window_start", "label", "value")


# Reference SQL (DuckDB dialect) over the raw tables registered as views under
# their own names: independent statements of what the traffic jobs return.

REQUEST_OUTCOMES_SQL = """
select request_id, started_at,
       case when exception is null then 'ok' else 'error' end as status,
       source,
       case when exception is null then 'none'
            when exception = 'FileNotFoundError' then 'not_found'
            when exception = 'ValueError' then 'invalid'
            when exception = 'RuntimeError' then 'store'
            else 'other' end as error,
       latency_seconds, probability, will_purchase
from (select distinct * from serve_log)
"""

REQUEST_TOTALS_SQL = f"""
select status, source, error, count(*) as requests
from ({REQUEST_OUTCOMES_SQL}) group by status, source, error
"""

LATENCY_HISTOGRAM_SQL = """
with o as (select distinct * from serve_log),
b(le) as (values (0.005), (0.01), (0.025), (0.05), (0.1), (0.25), (0.5), (1.0), (2.5), (5.0), (10.0),
                 ('Infinity'::double))
select b.le,
       (select count(*) from o where o.latency_seconds <= b.le) as cumulative_count,
       (select count(*) from o) as total_count,
       (select sum(latency_seconds) from o) as latency_sum
from b
"""
