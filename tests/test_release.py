"""Releasing a model behind its gate, and scoring with what is in service."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartsight.operators import evaluation
from cartsight.plans import serving, training
from cartsight.schemas import FEATURE_COLUMNS, LABEL_COLUMN


@pytest.fixture(scope="module")
def sessions(spark):
    """Sessions that buy mostly when they view many pages."""
    rows = spark.range(600).select(
        F.format_string("s%04d", "id").alias("session_id"),
        *[F.when(F.col("id") % 7 > 0, (F.col("id") % (11 + i)).cast("double")).alias(f) for i, f in enumerate(FEATURE_COLUMNS)],
        F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"),
    )
    return rows.withColumn(LABEL_COLUMN, (F.coalesce("session_page_views", F.lit(0)) > 7).cast("int"))


def test_scoring_without_a_released_model_logs_every_request(spark, data_dir, tmp_path):
    folder, log = f"{data_dir}/sf0.001", str(tmp_path / "log")
    scored = serving.score_sessions(spark, folder, str(tmp_path / "serving"), log)
    requests = spark.read.parquet(f"{folder}/score_requests.parquet").count()
    assert scored.where("error = 'not_found' and conversion_probability is null").count() == requests
    assert training.tables.read_table(spark, log).where("scored_at is not null").count() == requests


def test_session_ids_are_known_from_the_first_valid_message(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    from_ids, from_snapshot = (
        serving.ops.resolve_entities(rows).select("request_id", "customer_id", "product_id", "seller_id", "unresolved")
        for rows in (serving.requests_with_known_ids(spark, folder), serving.requests_with_snapshot(spark, folder))
    )
    assert sorted(from_ids.collect(), key=str) == sorted(from_snapshot.collect(), key=str)


def test_metrics_of_groups_equal_those_of_each_group_alone(spark):
    rows = spark.createDataFrame(
        [("a", 0.1, 0), ("a", 0.1, 1), ("a", 0.8, 1), ("a", 0.6, 0), ("b", 0.5, 1), ("b", 0.5, 0)],
        "split string, score double, label int",
    )
    for row in evaluation.all_metrics(rows, "split").collect():
        alone = rows.where(F.col("split") == row.split)
        assert row.roc_auc == evaluation.roc_auc(alone).first().roc_auc
        assert row.pr_auc == evaluation.average_precision(alone).first().pr_auc
    one = evaluation.all_metrics(rows, "split").where("split = 'a'").first()
    assert (one.roc_auc, one.precision, one.recall) == (0.625, 0.5, 0.5)
