"""Training jobs: split, weights, fit, evaluation, importance, bundle, gate and reports.

The model of one raw folder is fitted once per application and saved as a
bundle in the checkpoint folder, so the jobs that score with it share one fit.
A serving folder names the bundle in service: promotion adds a record to it,
and scoring loads the bundle that the newest record names.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import threading
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.operators import evaluation
from cartsight.operators import model as ops
from cartsight.operators import ordering
from cartsight.plans.sessions import build_sessions
from cartsight.schemas import FEATURE_COLUMNS, LABEL_COLUMN
from cartsight.session import cut_lineage, scratch_path, stored
from cartsight.sources import tables

log = logging.getLogger(__name__)

_fits: dict[tuple, tuple[PipelineModel, DataFrame]] = {}
_bundles: dict[tuple, str] = {}
_lock = threading.Lock()


def split_sessions(spark: SparkSession, raw_dir: str, test_fraction: float = 0.2) -> DataFrame:
    """Session table with its chronological split, written once."""
    return cut_lineage(ordering.time_split(build_sessions(spark, raw_dir), test_fraction))


def fitted(spark: SparkSession, raw_dir: str, seed: int = ops.SEED) -> tuple[PipelineModel, DataFrame]:
    """The fitted model and the split sessions (fitted once per application)."""
    key = (spark.sparkContext.applicationId, raw_dir, seed)
    with _lock:
        split = _fits.get(key)
        if split is None:
            sessions = split_sessions(spark, raw_dir)
            model = ops.train_classifier(sessions.where(F.col("split") == "train"), seed)
            _fits[key] = (model, sessions)
        return _fits[key]


def own_bundle(spark: SparkSession, raw_dir: str) -> str:
    """Path of the saved bundle of this folder's model (saved once per application)."""
    key = (spark.sparkContext.applicationId, raw_dir)
    if key not in _bundles:
        model, sessions = fitted(spark, raw_dir)
        path = scratch_path(spark, "model-bundle")
        ops.save_bundle(model, path, bundle_metrics(evaluate(model, sessions)))
        _bundles[key] = path
    return _bundles[key]


def serving_model(spark: SparkSession, raw_dir: str, serving_dir: str | None = None) -> PipelineModel:
    """The model in service in ``serving_dir``; without a folder, the model of this folder's sessions.

    A serving folder in which no model was ever released is a not-found error.
    """
    if serving_dir is None:
        path = own_bundle(spark, raw_dir)
    else:
        record = tables.read_json_record(spark, serving_dir)
        if record is None:
            raise FileNotFoundError(f"no model was released in {serving_dir}")
        path = record["bundle"]
    model, meta = ops.load_bundle(path)
    if meta["features"] != FEATURE_COLUMNS:
        raise ValueError("the bundle's feature order differs from the one features are served in")
    return model


def class_weights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Balanced weights of the training split."""
    train = split_sessions(spark, raw_dir).where(F.col("split") == "train")
    return ops.class_weights(train)


def train_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchase probability of every test session from the fitted model."""
    model, sessions = fitted(spark, raw_dir)
    test = sessions.where(F.col("split") == "test")
    return ops.probability_of(model, test, "probability").select("session_id", "probability")


def evaluate(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """The eight metrics of both splits; every session is scored once."""
    scored = stored(
        ops.probability_of(model, sessions, "score").select("split", "score", F.col(LABEL_COLUMN).alias("label")),
        "scored-sessions",
    )
    measured = {r["split"]: r.asDict() for r in evaluation.all_metrics(scored, "split").collect()}
    sizes = {split: measured.get(split, {}).get("n", 0) for split in ("train", "test")}
    rows = [
        (split, n, *[measured.get(split, {}).get(m) for m in evaluation.METRICS], *sizes.values(), len(FEATURE_COLUMNS))
        for split, n in sizes.items()
    ]
    return sessions.sparkSession.createDataFrame(rows, EVALUATION_SCHEMA)


def bundle_metrics(report: DataFrame) -> dict[str, dict]:
    """The metrics as stored with a model: one record per split."""
    return {r["split"]: {m: r[m] for m in ["n_rows", *evaluation.METRICS]} for r in report.collect()}


EVALUATION_SCHEMA = (
    "split string, n_rows long, roc_auc double, pr_auc double, log_loss double, brier double, "
    "precision double, recall double, positive_rate double, base_rate double, n_train long, "
    "n_test long, n_features int"
)


def evaluation_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The eight metrics on train and test with split sizes."""
    model, sessions = fitted(spark, raw_dir)
    return evaluate(model, sessions)


def permutation_importance(spark: SparkSession, raw_dir: str, enabled: bool = True) -> DataFrame:
    """AUC drop per shuffled feature over five repeats on the first test rows."""
    model, sessions = fitted(spark, raw_dir)
    return ops.permutation_importance(model, sessions.where(F.col("split") == "test"), enabled=enabled)


def model_bundle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Save the model with its metadata, load it back and score the test split with both."""
    model, sessions = fitted(spark, raw_dir)
    loaded = serving_model(spark, raw_dir)
    test = sessions.where(F.col("split") == "test")
    a = ops.probability_of(model, test, "probability_saved").select("session_id", "probability_saved")
    b = ops.probability_of(loaded, test, "probability_loaded").select("session_id", "probability_loaded")
    return a.join(b, "session_id")


def promotion_gate(spark: SparkSession, raw_dir: str, threshold: float = ops.PROMOTION_AUC) -> DataFrame:
    """Pass only when the test ROC AUC is present and at least the threshold."""
    report = evaluation_report(spark, raw_dir)
    return gate(report, threshold)


def gate(report: DataFrame, threshold: float = ops.PROMOTION_AUC) -> DataFrame:
    row = report.where(F.col("split") == "test").first()
    auc = None if row is None else row["roc_auc"]
    if auc is None or auc < threshold:
        raise RuntimeError(f"promotion gate failed: test roc_auc {auc} below {threshold}")
    spark = report.sparkSession
    return spark.createDataFrame(
        [(float(auc), row["pr_auc"], row["n_train"], row["n_test"], True)],
        "test_roc_auc double, test_pr_auc double, n_train long, n_test long, passed boolean",
    )


def release(
    spark: SparkSession, bundle: str, test_auc: float | None, serving_dir: str, threshold: float = ops.PROMOTION_AUC
) -> bool:
    """Put a bundle in service if its test ROC AUC passes the gate; else the previous one stays."""
    if test_auc is None or test_auc < threshold:
        log.warning("model not released: test roc_auc %s below %s", test_auc, threshold)
        return False
    tables.write_json_record(spark, {"bundle": bundle}, serving_dir)
    return True


def run_training(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    seed: int = ops.SEED,
    test_fraction: float = 0.2,
    rebuild: bool = False,
    importance: bool = True,
    warehouse_source: bool = False,
    max_trees: int = ops.MAX_TREES,
    until: dt.datetime | None = None,
) -> tuple[str, DataFrame]:
    """Training job; writes bundle, params, metrics, importance and drift baseline.

    With ``until``, only sessions up to that time are used.

    Returns the path of the bundle and the model's evaluation rows.
    """
    from cartsight.plans import features as feature_plans
    from cartsight.plans.monitoring import save_reference_sample
    from cartsight.sources import reports

    if warehouse_source:
        from cartsight.operators.features import dedupe_keep_last

        frame = dedupe_keep_last(
            feature_plans.point_in_time_join(spark, raw_dir).drop("customer_id", "product_id", "seller_id")
        )
    else:
        frame = build_sessions(spark, raw_dir, rebuild=rebuild)
    if until is not None:
        frame = frame.where(F.col("session_ts") <= feature_plans.ts_literal(until))
    sessions = cut_lineage(ordering.time_split(frame, test_fraction))
    model = ops.train_classifier(sessions.where(F.col("split") == "train"), seed, max_trees)
    report = evaluate(model, sessions)
    imp = ops.permutation_importance(model, sessions.where(F.col("split") == "test"), seed=seed, enabled=importance)
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    bundle = os.path.join(output_dir, "runs", run_id, "bundle")
    ops.save_bundle(model, bundle, bundle_metrics(report))
    params = {"seed": seed, "test_fraction": test_fraction, "importance": importance,
              "warehouse_source": warehouse_source, "max_trees": max_trees}
    try:
        reports.write_reports(
            spark, os.path.join(output_dir, "reports"), run_id,
            {"params": spark.createDataFrame([params]), "metrics": report}, {"importance": imp},
        )
    except Exception as exc:  # tracking output must not fail the training run
        log.warning("could not write training reports: %s", exc)
    save_reference_sample(frame, os.path.join(output_dir, "drift_reference"))
    return bundle, report


def model_training(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Training job over the stored session table; returns the evaluation rows."""
    _, report = run_training(spark, raw_dir, scratch_path(spark, "training"))
    return report


def model_release_review(spark: SparkSession, raw_dir: str, serving_dir: str | None = None) -> DataFrame:
    """Retrain, then compare the model now in service with the predictions served at the time.

    Both are judged on the logged predictions whose request the model in service can score.
    """
    from cartsight.plans import serving
    from cartsight.plans.daily import daily_retraining

    serving_dir = serving_dir or scratch_path(spark, "serving")
    daily_retraining(spark, raw_dir, serving_dir)
    serving_model(spark, raw_dir, serving_dir)  # without a released model there is nothing to review
    scored = serving.score_sessions(spark, raw_dir, serving_dir).where("error is null")
    logged = serving.served_prediction_labels(spark, raw_dir).where("score is not null and not isnan(score)")
    both = logged.join(scored.select("request_id", "conversion_probability"), "request_id").select(
        "label", F.explode(F.create_map(F.lit("served"), "score", F.lit("released"), "conversion_probability"))
    )
    scores = stored(both.toDF("label", "model", "score"), "release-review")
    return evaluation.all_metrics(scores, "model").select(
        "model", "n", "base_rate", "roc_auc", "pr_auc", "log_loss", "brier"
    )
