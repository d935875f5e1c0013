"""Metrics, drift and histogram quantiles on worked examples."""

from __future__ import annotations

import math

from cartsight.operators import drift, evaluation
from conftest import ts


def test_ranking_metrics(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "score double, label int")
    assert evaluation.roc_auc(df).first()["roc_auc"] == 0.75
    assert math.isclose(evaluation.average_precision(df).first()["pr_auc"], 0.8333333, rel_tol=1e-6)


def test_auc_ties_and_single_class(spark):
    tied = spark.createDataFrame([(0.5, 0), (0.5, 1)], "score double, label int")
    assert evaluation.roc_auc(tied).first()["roc_auc"] == 0.5
    one = spark.createDataFrame([(0.5, 1), (0.7, 1)], "score double, label int")
    assert evaluation.roc_auc(one).first()["roc_auc"] is None


def test_threshold_and_losses(spark):
    df = spark.createDataFrame([(0.9, 1), (0.2, 0), (0.6, 0), (0.4, 1)], "score double, label int")
    r = evaluation.threshold_metrics(df).first()
    assert (r["precision"], r["recall"], r["positive_rate"], r["base_rate"]) == (0.5, 0.5, 0.5, 0.5)
    losses = evaluation.probability_losses(df).first()
    assert math.isclose(losses["brier"], (0.01 + 0.04 + 0.36 + 0.36) / 4)


def test_missing_scores_count_nowhere(spark):
    rows = [(0.9, 1), (0.2, 0), (0.6, 0), (0.4, 1)]
    plain = spark.createDataFrame(rows, "score double, label int")
    gaps = spark.createDataFrame([*rows, (None, 1), (float("nan"), 0), (None, 0)], "score double, label int")
    for metric in (
        evaluation.roc_auc,
        evaluation.average_precision,
        evaluation.probability_losses,
        evaluation.threshold_metrics,
    ):
        assert metric(gaps).first() == metric(plain).first()


def test_psi_example(spark):
    halves = spark.createDataFrame([(0.0,), (1.0,)], "x double")
    quarters = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (1.0,)], "x double")
    assert math.isclose(drift.column_drift(halves, quarters, ["x"]).first()["psi"], 0.2747, abs_tol=1e-4)


def test_mean_shift_drifts(spark):
    import numpy as np

    rng = np.random.default_rng(0)
    names = ["a", "b"]
    ref = spark.createDataFrame([(float(x), float(y)) for x, y in rng.normal(1, 0.4, (2000, 2))], "a double, b double")
    cur = spark.createDataFrame([(float(x), float(y)) for x, y in rng.normal(6, 0.4, (2000, 2))], "a double, b double")
    same = spark.createDataFrame([(float(x), float(y)) for x, y in rng.normal(1, 0.4, (2000, 2))], "a double, b double")
    shifted = drift.drift_summary(drift.column_drift(ref, cur, names), names, 0.3).first()
    assert shifted["dataset_drift"] and shifted["failed_checks"] == ["a", "b"]
    calm = drift.drift_summary(drift.column_drift(ref, same, names), names, 0.5).first()
    assert not calm["dataset_drift"]


def test_traffic_matches_reference_sql(spark, data_dir):
    import duckdb

    from cartsight.plans import serving

    raw = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"create view serve_log as select * from read_parquet('{raw}/serve_log.parquet')")
    totals = {tuple(r[:3]): r[3] for r in con.sql(serving.REQUEST_TOTALS_SQL).fetchall()}
    got = {(r["status"], r["source"], r["error"]): r["requests"] for r in serving.request_totals(spark, raw).collect()}
    assert got == totals
    hist = {r[0]: r[1] for r in con.sql(serving.LATENCY_HISTOGRAM_SQL).fetchall()}
    mine = {r["le"]: r["cumulative_count"] for r in serving.latency_histogram(spark, raw).collect()}
    assert mine == hist
