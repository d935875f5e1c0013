"""The daily retraining: what one run leaves behind, the next one starts from.

A home folder holds the model in service, the online feature store, the drift
baseline of the last training, and a record of each run. Every step's result is
added to the run's record as soon as it is there, so a run that failed goes on
with the failed step when it is started again.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.plans import features, monitoring, training, warehouse
from cartsight.plans.sessions import build_sessions
from cartsight.schemas import LABEL_COLUMN
from cartsight.session import scratch_path
from cartsight.sources import tables

log = logging.getLogger(__name__)


def run_day(
    spark: SparkSession,
    raw_dir: str,
    home: str,
    end: dt.datetime = features.SNAPSHOT_END,
    fail_on_drift: bool = False,
    importance: bool = True,
    rebuild: bool = True,
    retries: int = 1,
) -> dict:
    """One run with what was known at ``end``: marts, online features, drift, training, release.

    Each failing step is repeated ``retries`` times; a failed step ends the run.
    Drift is measured against the baseline that the previous run saved, if any.
    A model that misses the quality gate leaves the one in service as it is.
    Returns the run's record, which has one entry per step.
    """
    record_path = os.path.join(home, "runs", f"{end:%Y%m%dT%H%M%S}")
    record = tables.read_json_record(spark, record_path) or {}
    output = os.path.join(home, "training")

    def step(name: str, action: Callable[[], dict]) -> dict:
        failures = 0
        while name not in record:
            try:
                record[name] = action()
                tables.write_json_record(spark, record, record_path)
            except Exception:
                failures += 1
                if failures > retries:
                    raise
                log.warning("step %s failed, repeating it", name, exc_info=True)
        return record[name]

    def marts() -> dict:
        return warehouse.refresh_marts(spark, raw_dir, rebuild=rebuild)

    def online() -> dict:
        previous = features.recorded_end(spark, os.path.join(home, "online-store"))
        snapshot = features.materialize(spark, raw_dir, os.path.join(home, "online-store"), end)
        return {"previous_end": previous and str(previous), "users": snapshot.where("view = 'user'").count()}

    def drift() -> dict:
        return monitoring.drift_monitor(
            spark, raw_dir, baseline=os.path.join(output, "drift_reference"), until=end, fail_on_drift=fail_on_drift
        ).first().asDict()

    def train() -> dict:
        bundle, report = training.run_training(spark, raw_dir, output, importance=importance, until=end)
        test = report.where("split = 'test'").first()
        return {"bundle": bundle, "test_roc_auc": test["roc_auc"], "n_test": test["n_rows"]}

    step("marts", marts)
    step("online", online)
    step("drift", drift)
    trained = step("train", train)
    step("release", lambda: {"promoted": training.release(spark, trained["bundle"], trained["test_roc_auc"], home)})
    return record


def daily_retraining(
    spark: SparkSession,
    raw_dir: str,
    home: str | None = None,
    end: dt.datetime = features.SNAPSHOT_END,
    fail_on_drift: bool = False,
) -> DataFrame:
    """One daily run: drift verdict, quality of the new model, and whether it went into service."""
    run = run_day(spark, raw_dir, home or scratch_path(spark, "serving"), end, fail_on_drift)
    row = (run["drift"]["dataset_drift"], run["train"]["test_roc_auc"], run["train"]["n_test"], run["release"]["promoted"])
    return spark.createDataFrame(
        [row], "dataset_drift boolean, test_roc_auc double, n_test long, promoted boolean"
    )


#: End times at which past runs are replayed.
REPLAYED_ENDS = (dt.datetime(2018, 7, 1), dt.datetime(2018, 8, 1), dt.datetime(2018, 9, 1))


def retraining_replay(
    spark: SparkSession, raw_dir: str, home: str | None = None, ends: Sequence[dt.datetime] = REPLAYED_ENDS
) -> DataFrame:
    """The daily run at past end times, each going on from the one before.

    Shows when drift or the quality gate would have struck, and which run's model would be in service.
    """
    home = home or scratch_path(spark, "replayed-runs")
    sessions = build_sessions(spark, raw_dir)
    rows, served = [], None
    for end in sorted(ends):
        run = run_day(spark, raw_dir, home, end, importance=False, rebuild=False)
        served = end if run["release"]["promoted"] else served
        previous = run["online"]["previous_end"]
        rows.append(
            (
                end,
                previous and dt.datetime.fromisoformat(previous),
                sessions.where((F.col(LABEL_COLUMN) == 1) & (F.col("session_ts") <= features.ts_literal(end))).count(),
                run["online"]["users"],
                run["drift"]["source"],
                run["drift"]["dataset_drift"],
                run["train"]["test_roc_auc"],
                run["release"]["promoted"],
                served,
            )
        )
    texts = [tuple(str(v) if isinstance(v, dt.datetime) else v for v in row) for row in rows]
    times = ("end_time", "previous_end_time", "served_end_time")
    table = spark.createDataFrame(
        texts,
        "end_time string, previous_end_time string, purchases long, snapshot_users long, drift_source string, "
        "dataset_drift boolean, test_roc_auc double, promoted boolean, served_end_time string",
    )
    return table.withColumns({name: F.col(name).cast("timestamp") for name in times})
