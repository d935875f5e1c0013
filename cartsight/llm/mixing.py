"""Mixing: how often to use each document so that domains reach target weights.

Documents belong to domains softly: a classifier fitted on a labelled table
gives each its posterior. Projected gradient steps then fit the rates, copies to
expect per document, by nonnegative least squares, until the expected tokens per
domain match the targets. A step needs sums over all documents and gives one
number per domain, so rates stay with their rows.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.session import stored

log = logging.getLogger(__name__)

#: Expected labelled documents that the classifier is fitted on; small enough to broadcast their ids.
TRAINING_ROWS = 20_000
WORD_FEATURES = 1 << 15
#: The fit ends once every domain's tokens are this close to its target, as a part of all target tokens.
CLOSE = 1e-4
#: Part of a domain's size added to its curvature, which keeps steps finite where domains cannot be told apart.
RIDGE = 1e-3
#: Shortest part of a step that is tried before the fit counts as done.
SHORTEST = 1e-3
#: What full membership of an unwanted domain takes off a rate.
UNWANTED = 3.0

#: How often the tokens of a scarce domain are used by default; more repeats teach a model little.
MOST_USES = 4.0

#: Domains by quality and toxicity labels, and their share of tokens in the training mixture.
TARGETS = {"useful": 0.95, "poor": 0.05, "toxic": 0.0}


def _chance(seed: int) -> Column:
    """A number from 0 to 1 that depends on the document id alone."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")


def domain_posteriors(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """(doc_id, tokens, shares) for every row of ``docs`` (doc_id, text); shares follow the sorted domains.

    ``labelled`` (doc_id, domain) names the domain of some documents. A bounded
    sample of them teaches a logistic regression which words mark a domain.
    Domains without a labelled document have no share. If no wanted domain has
    one, there is nothing to learn from: labelled documents belong to their own
    domain, and all others count as mixed by target.
    """
    domains = sorted(targets)
    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    tokens = F.size("words").cast("long").alias("tokens")

    whole = sum(targets.values()) or 1.0
    by_target = F.array(*[F.lit(targets[d] / whole) for d in domains])
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    labelled = labelled.select("doc_id", number.cast("int").alias("domain")).where("domain >= 0")
    known = labelled.count()
    if not known:
        return words.select("doc_id", tokens, by_target.alias("shares"))
    sample = labelled.where(_chance(3) < TRAINING_ROWS / known)
    counted = HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_FEATURES, binary=True)
    examples = stored(counted.transform(words.join(F.broadcast(sample), "doc_id")).select("domain", "features"), "domain-sample")
    seen = sorted(r[0] for r in examples.select("domain").distinct().collect())
    if not any(targets[domains[i]] for i in seen):
        own = labelled.groupBy("doc_id").agg(F.min("domain").alias("domain"))
        alone = F.array(*[(F.col("domain") == i).cast("double") for i in range(len(domains))])
        shares = F.when(F.col("domain").isNull(), by_target).otherwise(alone)
        return words.join(own, "doc_id", "left").select("doc_id", tokens, shares.alias("shares"))
    if len(seen) == 1:
        return words.select("doc_id", tokens, F.array(*[F.lit(float(i in seen)) for i in range(len(domains))]).alias("shares"))
    label = (F.array_position(F.array(*map(F.lit, seen)), F.col("domain")) - 1).cast("double")
    classifier = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=30, probabilityCol="p")
    found = classifier.fit(examples.withColumn("label", label)).transform(counted.transform(words))
    found = found.withColumn("p", vector_to_array("p"))
    shares = [F.get("p", seen.index(i)) if i in seen else F.lit(0.0) for i in range(len(domains))]
    return found.select("doc_id", tokens, F.array(*shares).alias("shares"))


def fit_rates(members: DataFrame, targets: list[float], most_uses: float | None = MOST_USES) -> DataFrame:
    """Add ``rate`` to ``members`` (tokens, shares): copies to expect of each row, 0 or more.

    ``targets`` are weights in the order of ``shares``. The domain of the largest
    weight is used once, whole; scarcer ones repeat up to ``most_uses`` times to
    reach their weight, or as often as it takes if that is None. Documents that
    belong to unwanted domains by a third or more are hardly used or not at all.

    Rates start at 1 and follow the gradient of the squared gaps between tokens
    held and wanted. A step changes a row by its shares times one number per
    domain, and no rate goes below 0. The log tells how far each domain ends from
    its target.
    """
    n = range(len(targets))
    pairs = [(i, j) for i in n for j in n if i <= j]
    share = [F.get("shares", i) for i in n]
    sizes = np.array([x or 0.0 for x in members.agg(*(F.sum(F.col("tokens") * s) for s in share)).first()])
    fitted = np.array([t > 0 for t in targets]) & (sizes > 0)
    weight, size = max(((targets[i], sizes[i]) for i in n if fitted[i]), default=(1.0, 0.0))
    wanted = np.array(targets) * size / weight
    if most_uses is not None:
        wanted = np.minimum(wanted, most_uses * sizes)

    def rate(steps: list[np.ndarray]) -> Column:
        moves = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])

        def moved(rate: Column, step: Column) -> Column:
            return F.greatest(F.lit(0.0), sum((share[i] * F.get(step, i) for i in n), rate))

        return F.aggregate(moves, F.lit(1.0), moved)

    def state(steps: list[np.ndarray]) -> tuple[float, np.ndarray, np.ndarray]:
        """Squared gaps, gap of each domain, and how tokens answer to a step."""
        rated = members.select("tokens", "shares", rate(steps).alias("rate"))
        moving = F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0)
        sums = [F.sum(F.col("tokens") * F.col("rate") * s) for s in share]
        sums += [F.sum(moving * share[i] * share[j]) for i, j in pairs]
        found = [x or 0.0 for x in rated.agg(*sums).first()]
        gap, curve = np.where(fitted, wanted - found[: len(n)], 0.0), np.diag(RIDGE * sizes)
        for (i, j), x in zip(pairs, found[len(n) :], strict=True):
            curve[i, j] += x
            curve[j, i] = curve[i, j]
        return float((gap[fitted] ** 2 / sizes[fitted]).sum()), gap, curve

    steps = [np.where(np.array(targets) > 0, 0.0, -UNWANTED)]
    loss, gap, curve = state(steps)
    part = 1.0
    while np.abs(gap).max(initial=0.0) > CLOSE * wanted.sum() and part > SHORTEST:
        # The curvature scales the gradient, so that domains of all sizes close their gaps alike.
        step = np.zeros(len(n))
        step[fitted] = np.linalg.solve(curve[np.ix_(fitted, fitted)], gap[fitted])
        part = 1.0
        while part > SHORTEST:
            after = state([*steps, part * step])
            if after[0] < (1 - part * CLOSE) * loss:
                steps.append(part * step)
                loss, gap, curve = after
                break
            part /= 4
    log.info("gap to the wanted tokens by domain: %s of %s", gap.round().tolist(), wanted.round().tolist())
    return members.withColumn("rate", rate(steps))


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], most_uses: float | None = MOST_USES
) -> DataFrame:
    """(doc_id, tokens, shares, rate) for every row of ``docs`` (doc_id, text).

    ``tokens`` counts words; null and empty texts have none and still get a
    rate. ``shares`` maps each domain to its posterior. Repeated rows each count.
    No rows give no rows; other columns are ignored. ``most_uses`` is as for
    :func:`fit_rates`.
    """
    domains = sorted(targets)
    members = stored(domain_posteriors(docs, labelled, targets), "domains")
    names = F.array(*map(F.lit, domains))
    rated = fit_rates(members, [targets[d] for d in domains], most_uses)
    return rated.select("doc_id", "tokens", F.map_from_arrays(names, "shares").alias("shares"), "rate")


def copies(rate: Column) -> Column:
    """Whole copies of a document for its rate: the same on every run, and right on average.

    Rates within a fifth of 1 count as 1, so documents wanted once are neither
    lost nor repeated by chance. Chance decides on the fraction of all others.
    """
    return F.when(F.abs(rate - 1) <= 0.2, 1).otherwise(F.floor(rate + _chance(4))).cast("int")


def labelled_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from ``labels`` (doc_id, quality, toxic); rows that lack a label are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "useful").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null")


def document_mixture(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Domain shares and mixing rate of every document."""
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet")
    labels = spark.read.parquet(f"{raw_dir}/labels.parquet")
    return mixing_rates(docs, labelled_domains(labels), TARGETS)
