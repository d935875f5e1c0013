"""Feature drift between a reference and a current frame (population stability index).

Per feature, missing and infinite values are dropped. With at most 20
distinct reference values every distinct value of either side is a bin;
otherwise ``ceil(log2(n_reference) + 1)`` equal-width bins (Sturges) span the
pooled range, the last bin closed. Shares of zero become 1e-4, and
``psi = sum((c - r) * ln(c / r))``. Binning and the index itself are Spark
aggregations: what is left is one row per feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsight.functions.numeric import nan_to_null
from cartsight.schemas import FEATURE_COLUMNS

DRIFT_THRESHOLD = 0.1
SHARE_THRESHOLD = 0.5
MAX_CATEGORIES = 20
EMPTY_SHARE = 1e-4


def _value_counts(df: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """How often each feature has each value; a missing value is NULL."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), nan_to_null(F.col(f)).alias("value")) for f in features])
    return (
        df.select(*by, F.explode(pairs).alias("_p"))
        .groupBy(*by, "_p.feature", "_p.value")
        .agg(F.count("*").alias("n"))
    )


def _bin(value: Column) -> Column:
    """The bin of a value: itself for few categories, else its equal-width interval."""
    width = (F.col("hi") - F.col("lo")) / F.col("n_bins")
    interval = F.least(F.floor((value - F.col("lo")) / width), F.col("n_bins") - 1)
    return F.when(F.col("categories") <= MAX_CATEGORIES, value).when(width > 0, interval.cast("double")).otherwise(0.0)


def column_drift(
    reference: DataFrame,
    current: DataFrame,
    features: list[str] | None = None,
    threshold: float = DRIFT_THRESHOLD,
    by: list[str] | None = None,
) -> DataFrame:
    """PSI per feature with its drift flag and non-missing counts on each side.

    With ``by``, columns of ``current`` that split it into groups such as days,
    each group is compared with the whole reference on its own.
    """
    features = features or FEATURE_COLUMNS
    by = by or []
    missing = [f for f in features if f not in reference.columns or f not in current.columns]
    if missing:
        raise ValueError(f"drift input lacks columns: {', '.join(missing)}")
    ref, cur = _value_counts(reference, features, []), _value_counts(current, features, by)
    present = F.when(F.col("value").isNotNull(), F.col("n"))
    ref_stats = ref.groupBy("feature").agg(
        F.sum(present).alias("n_ref"),
        F.count("value").alias("categories"),
        F.min("value").alias("ref_lo"),
        F.max("value").alias("ref_hi"),
    )
    cur_stats = cur.groupBy(*by, "feature").agg(
        F.sum(present).alias("n_cur"), F.min("value").alias("cur_lo"), F.max("value").alias("cur_hi")
    )
    named = reference.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    sides = named.join(cur_stats, "feature", "inner" if by else "left").join(ref_stats, "feature", "left")
    sides = sides.select(
        *by,
        "feature",
        "categories",
        F.coalesce("n_ref", F.lit(0)).alias("n_reference"),
        F.coalesce("n_cur", F.lit(0)).alias("n_current"),
        F.least("ref_lo", "cur_lo").alias("lo"),
        F.greatest("ref_hi", "cur_hi").alias("hi"),
        # ceil(log2(n)) is the number of binary digits of n - 1.
        (F.length(F.bin(F.col("n_ref") - 1)) + 1).alias("n_bins"),
    )
    # One row per feature and group, so it is small enough to send to every task.
    small = F.broadcast(sides.where("n_reference > 0 and n_current > 0"))
    nothing = F.lit(0).cast("long")
    ref_bins = ref.where("value is not null").join(small, "feature").select(
        *by, "feature", _bin(F.col("value")).alias("bin"), F.col("n").alias("r"), nothing.alias("c")
    )
    cur_bins = cur.where("value is not null").join(small, [*by, "feature"]).select(
        *by, "feature", _bin(F.col("value")).alias("bin"), nothing.alias("r"), F.col("n").alias("c")
    )
    bins = ref_bins.unionByName(cur_bins).groupBy(*by, "feature", "bin").agg(F.sum("r").alias("r"), F.sum("c").alias("c"))

    def share(count: str, total: str) -> Column:
        return F.when(F.col(count) > 0, F.col(count) / F.col(total)).otherwise(EMPTY_SHARE)

    r, c = share("r", "n_reference"), share("c", "n_current")
    scores = bins.join(small, [*by, "feature"]).groupBy(*by, "feature").agg(F.sum((c - r) * F.log(c / r)).alias("psi"))
    return sides.join(scores, [*by, "feature"], "left").select(
        *by,
        "feature",
        "psi",
        F.coalesce(F.col("psi") >= threshold, F.lit(False)).alias("drifted"),
        "n_reference",
        "n_current",
    )


def drift_summary(
    drift: DataFrame, features: list[str] | None = None, share_threshold: float = SHARE_THRESHOLD
) -> DataFrame:
    """Dataset verdict: drifted count and share, per-feature scores, drifted features in model order."""
    features = features or FEATURE_COLUMNS
    n = len(features)
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    agg = drift.agg(
        F.count_if(F.col("drifted")).alias("drifted_columns"),
        F.map_from_entries(F.collect_list(F.struct("feature", "psi"))).alias("column_scores"),
        F.sort_array(
            F.collect_list(F.when(F.col("drifted"), F.struct(order[F.col("feature")].alias("i"), F.col("feature"))))
        ).alias("_failed"),
    )
    return agg.select(
        F.lit("psi").alias("method"),
        "drifted_columns",
        (F.col("drifted_columns") / F.lit(float(n))).alias("drifted_share"),
        ((F.col("drifted_columns") / F.lit(float(n))) >= F.lit(share_threshold)).alias("dataset_drift"),
        "column_scores",
        F.transform("_failed", lambda x: x["feature"]).alias("failed_checks"),
    )
