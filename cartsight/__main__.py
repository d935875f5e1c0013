"""Command line of the recurring jobs: ``python -m cartsight JOB DATA [options]``.

On a cluster, pass this file to ``spark-submit``. Each job prints its result rows.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartsight.operators.sessions import dataset_summary
from cartsight.plans import daily, events, features, monitoring, serving, training, warehouse
from cartsight.plans.sessions import DEFAULT_RATIO, DEFAULT_SEED, build_sessions
from cartsight.session import build_session


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return warehouse.warehouse_load(spark, args.data, session_path=args.sessions, rebuild=args.rebuild)


def consume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    events.run_consumer(spark, args.data, args.output, max_messages=args.max_messages)
    return events.stream.read_messages(spark, args.output).groupBy("valid").count()


def sessions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    built = build_sessions(
        spark, args.data, args.output, seed=args.seed, max_orders=args.max_orders, abandon_ratio=args.abandon_ratio,
        rebuild=args.rebuild,
    )
    return dataset_summary(built)


def materialize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return features.feature_materialize(spark, args.data, args.store, args.end).groupBy("view").count()


def replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    sent = events.event_replay(spark, args.data, args.count, session_table=args.sessions, path=args.output)
    return sent.selectExpr("count(distinct key) as sessions", "count(*) as messages")


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.publish_only:
        return events.publish_session(spark, args.data, args.output, args.session, args.sessions)
    return serving.publish_and_score_session(spark, args.data, args.session, args.sessions, args.output, args.serving)


def quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return events.quarantine(spark, args.data, args.output, strict=args.strict).groupBy("reason").count()


def drift(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return monitoring.drift_monitor(
        spark, args.data, baseline=args.baseline, current_table=args.current, time_split=args.time_split,
        share=args.share, fail_on_drift=args.fail_on_drift, report_path=args.output,
        warehouse_source=args.warehouse_source,
    )


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    _, report = training.run_training(
        spark, args.data, args.output, seed=args.seed, test_fraction=args.test_fraction, rebuild=args.rebuild,
        importance=not args.no_importance, warehouse_source=args.warehouse_source,
    )
    return report


def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return daily.daily_retraining(spark, args.data, args.serving, args.end, fail_on_drift=args.fail_on_drift)


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return serving.score_sessions(spark, args.data, args.serving, args.output).groupBy("source", "error").count()


def end_time(text: str) -> dt.datetime:
    """A UTC time without a zone, as all jobs take it."""
    value = dt.datetime.fromisoformat(text)
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="cartsight", description=__doc__.splitlines()[0])
    jobs = top.add_subparsers(dest="job", required=True)

    def job(run, text: str, output: str | None = None, output_required: bool = True) -> argparse.ArgumentParser:
        sub = jobs.add_parser(run.__name__, help=text)
        sub.add_argument("data", help="folder of the raw tables")
        if output:
            sub.add_argument("--output", required=output_required, help=output)
        sub.set_defaults(run=run)
        return sub

    sub = job(load, "reload the warehouse's raw tables and the session table")
    sub.add_argument("--sessions", help="folder of the stored session table")
    sub.add_argument("--rebuild", action="store_true", help="build the session table anew")

    sub = job(consume, "fold the click topic into live session features", "folder of the consumer's state and output")
    sub.add_argument("--max-messages", type=int, help="stop once this many messages are through")

    sub = job(sessions, "build the session table, or reuse the stored one", "folder of the session table")
    sub.add_argument("--seed", type=int, default=DEFAULT_SEED)
    sub.add_argument("--max-orders", type=int, help="use the newest orders only")
    sub.add_argument("--abandon-ratio", type=float, default=DEFAULT_RATIO, help="abandoned sessions per purchase")
    sub.add_argument("--rebuild", action="store_true", help="build the table anew")

    sub = job(materialize, "refresh the feature marts and advance the online snapshot")
    sub.add_argument("--store", required=True, help="folder of the online feature store")
    sub.add_argument("--end", type=end_time, default=features.SNAPSHOT_END, help="end time in UTC, such as 2018-09-01")

    sub = job(replay, "publish the newest sessions as click events, oldest first", "topic folder, new")
    sub.add_argument("--sessions", help="folder of the stored session table")
    sub.add_argument("--count", type=int, default=500, help="number of sessions")

    sub = job(publish, "publish one session as click events and score it", "topic folder, new")
    sub.add_argument("--sessions", help="folder of the stored session table")
    sub.add_argument("--session", help="session id; the newest session by default")
    sub.add_argument("--publish-only", action="store_true", help="do not score it")
    sub.add_argument("--serving", help="folder that names the model in service")

    sub = job(quarantine, "write rejected click messages with their reason", "quarantine table")
    sub.add_argument("--strict", action="store_true", help="fail on the first rejected message")

    sub = job(drift, "compare session features with a baseline", "report table", output_required=False)
    sub.add_argument("--baseline", help="saved baseline table")
    sub.add_argument("--current", help="Parquet table to compare with the baseline")
    sub.add_argument("--time-split", action="store_true", help="compare the newest sessions with the older ones")
    sub.add_argument("--share", type=float, default=monitoring.ops.SHARE_THRESHOLD, help="share of drifted features that counts")
    sub.add_argument("--fail-on-drift", action="store_true")
    sub.add_argument("--warehouse-source", action="store_true", help="read the training frame of the feature views")

    sub = job(train, "train, evaluate and save a model", "folder of bundles, reports and the drift baseline")
    sub.add_argument("--seed", type=int, default=training.ops.SEED)
    sub.add_argument("--test-fraction", type=float, default=0.2)
    sub.add_argument("--rebuild", action="store_true", help="build the session table anew")
    sub.add_argument("--no-importance", action="store_true", help="skip permutation importance")
    sub.add_argument("--warehouse-source", action="store_true", help="read the training frame of the feature views")

    sub = job(retrain, "refresh features, retrain, and release the model if it passes the gate")
    sub.add_argument("--serving", required=True, help="folder of the model in service and of what runs pass on")
    sub.add_argument("--end", type=end_time, default=features.SNAPSHOT_END, help="end time in UTC, such as 2018-09-01")
    sub.add_argument("--fail-on-drift", action="store_true")

    sub = job(score, "score all requests with the model in service", "prediction log table")
    sub.add_argument("--serving", required=True, help="folder that names the model in service")
    return top


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    args.run(build_session(f"cartsight-{args.job}"), args).show(100, truncate=False)


if __name__ == "__main__":
    main()
