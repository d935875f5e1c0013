"""Exact quality metrics of scores against binary labels, as aggregations.

Scores are grouped by distinct value first, so ties are handled exactly and
a repeated score costs one row. Running sums over the distinct scores use the
bucketed scan of :mod:`cartsight.operators.running`, so no single task orders
the whole input. Every metric takes ``by``, columns that split the input into
groups (a few, such as train and test) with one result row each. Rows without
a score (NULL or NaN) are left out of every metric and of its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsight.operators.running import running_aggregates

# Score buckets of the running scans: the bucket of a score is monotone in it.
# One task scans the bucket totals, so this also bounds that task's rows.
_SCORE_BUCKETS = 65_536.0


def _scored(df: DataFrame, score: str) -> DataFrame:
    return df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score).cast("double")))


def _by_score(df: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    return _scored(df, score).groupBy(*by, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("_pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("_neg"),
    )


def _score_bucket(desc: bool = False):
    b = F.floor(F.col("_s") * F.lit(_SCORE_BUCKETS)).cast("long")
    return -b if desc else b


def roc_auc(df: DataFrame, score: str = "score", label: str = "label", by: list[str] = []) -> DataFrame:
    """Area under the ROC curve with ties counted half; NULL with one class."""
    scanned = running_aggregates(
        _by_score(df, score, label, by),
        keys=by,
        order_cols=["_s"],
        bucket=_score_bucket(),
        sums={"_neg_below": F.col("_neg")},
        include_current=False,
    )
    agg = scanned.groupBy(*by).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / F.lit(2.0))).alias("_num"),
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
    )
    return agg.select(
        *by,
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg")),
        ).alias("roc_auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
    )


def average_precision(df: DataFrame, score: str = "score", label: str = "label", by: list[str] = []) -> DataFrame:
    """Step-wise area under the precision-recall curve (ties as one step); NULL without positives."""
    scanned = running_aggregates(
        _by_score(df, score, label, by),
        keys=by,
        order_cols=[F.col("_s").desc()],
        bucket=_score_bucket(desc=True),
        sums={"_cum_pos": F.col("_pos"), "_cum_n": F.col("_pos") + F.col("_neg")},
    )
    agg = scanned.groupBy(*by).agg(
        F.sum(
            F.when(F.col("_pos") > 0, F.col("_pos") * (F.col("_cum_pos") / F.col("_cum_n")))
        ).alias("_num"),
        F.sum("_pos").alias("n_pos"),
    )
    return agg.select(
        *by,
        F.when(F.col("n_pos") > 0, F.col("_num") / F.col("n_pos")).alias("pr_auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
    )


def probability_losses(df: DataFrame, score: str = "score", label: str = "label", by: list[str] = []) -> DataFrame:
    """Log loss (probabilities clipped to [1e-15, 1 - 1e-15]) and Brier score."""
    p = F.least(F.greatest(F.col(score), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col(label).cast("double")
    return _scored(df, score).groupBy(*by).agg(
        (-F.avg(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))).alias("log_loss"),
        F.avg(F.pow(F.col(score) - y, 2)).alias("brier"),
        F.count("*").alias("n"),
    )


def threshold_metrics(
    df: DataFrame, score: str = "score", label: str = "label", threshold: float = 0.5, by: list[str] = []
) -> DataFrame:
    """Precision and recall (0 when undefined), predicted positive rate and base rate."""
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    agg = _scored(df, score).groupBy(*by).agg(
        F.count_if(pred & pos).alias("_tp"),
        F.count_if(pred).alias("_pp"),
        F.count_if(pos).alias("_p"),
        F.count("*").alias("n"),
    )
    return agg.select(
        *by,
        F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_pp")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_p")), F.lit(0.0)).alias("recall"),
        F.try_divide(F.col("_pp").cast("double"), F.col("n")).alias("positive_rate"),
        F.try_divide(F.col("_p").cast("double"), F.col("n")).alias("base_rate"),
        "n",
    )


METRICS = ["roc_auc", "pr_auc", "log_loss", "brier", "precision", "recall", "positive_rate", "base_rate"]


def all_metrics(df: DataFrame, by: str, score: str = "score", label: str = "label", threshold: float = 0.5) -> DataFrame:
    """The eight metrics and the row count ``n`` of each group of the column ``by``."""
    losses = probability_losses(df, score, label, [by]).drop("n")
    return (
        threshold_metrics(df, score, label, threshold, [by])
        .join(losses, by)
        .join(roc_auc(df, score, label, [by]), by)
        .join(average_precision(df, score, label, [by]).drop("n_pos"), by)
        .select(by, "n", *METRICS)
    )
