"""Run reports: JSON and CSV files tagged with a run id, one folder set per run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_reports(
    spark: SparkSession,
    base: str,
    run_id: str,
    json_reports: dict[str, DataFrame],
    csv_reports: dict[str, DataFrame] | None = None,
) -> list[tuple[str, str, str, str]]:
    """Write each report under ``base/run_id=<id>/<name>``; an existing run is never overwritten.

    Returns (report, format, run_id, path) per report.
    """
    written = []
    root = os.path.join(base, f"run_id={run_id}")
    for name, df in json_reports.items():
        path = os.path.join(root, name)
        df.coalesce(1).write.mode("errorifexists").json(path)
        written.append((name, "json", run_id, path))
    for name, df in (csv_reports or {}).items():
        path = os.path.join(root, name)
        df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
        written.append((name, "csv", run_id, path))
    return written


def read_report(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    return spark.read.json(path)
