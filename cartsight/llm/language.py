"""Language identification in two steps: the language family, then languages within it.

Families are told apart by a multinomial logistic regression. Within a family,
one linear support vector machine per pair of languages votes. Both read how
often hashed byte trigrams occur in the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.session import stored

#: Languages by family, as ISO 639-1 codes. Any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "semitic": "ar he mt",
}
UNKNOWN = "und"
#: Expected rows per language that the classifiers are fitted on.
TRAINING_ROWS = 600
FEATURES = 2048
#: Bytes of text counted at a time, to bound the memory of very long texts.
AT_ONCE = 1 << 20
BATCH = 256

#: ASCII bytes other than letters count as spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_FACTORS = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]


def trigrams(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams in ``text``."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" ", np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, len(data) - 2, AT_ONCE):
        part = data[start : start + AT_ONCE + 2].astype(np.uint32)
        mixed = part[:-2] * _FACTORS[0] + part[1:-1] * _FACTORS[1] + part[2:] * _FACTORS[2]
        counts += np.bincount(mixed >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


@dataclass
class LanguageModel:
    """Weights of the fitted classifiers; a row of weights ends with its intercept."""

    families: dict[str, list[str]] = field(default_factory=dict)
    family_weights: np.ndarray | None = None
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and score (0 to 1) per text; a few hundred at a time, to bound memory."""
        if len(texts) > BATCH:
            parts = [self.predict(texts.iloc[i : i + BATCH]) for i in range(0, len(texts), BATCH)]
            return pd.concat(parts, ignore_index=True)
        known = np.array([has_letter(t) for t in texts], bool) & bool(self.families)
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=range(len(texts)))
        rows = np.flatnonzero(known)
        if not len(rows):
            return out
        found = np.stack([np.append(trigrams(texts.iloc[i]), np.float32(1)) for i in rows])
        names = sorted(self.families)
        if self.family_weights is None:
            shares = np.ones((len(rows), 1))
        else:
            margin = found @ self.family_weights.T
            shares = np.exp(margin - margin.max(axis=1, keepdims=True))
            shares /= shares.sum(axis=1, keepdims=True)
        for i, name in enumerate(names):
            mine = shares.argmax(axis=1) == i
            languages = self.families[name]
            votes = np.zeros((mine.sum(), len(languages)))
            for a, b in combinations(range(len(languages)), 2):
                for_b = 1 / (1 + np.exp(-2 * (found[mine] @ self.pairs[languages[a], languages[b]])))
                votes[:, a] += 1 - for_b
                votes[:, b] += for_b
            best = votes.argmax(axis=1)
            sure = votes.max(axis=1) / max(1, len(languages) - 1) if len(languages) > 1 else 1.0
            out.loc[rows[mine], "lang"] = np.array(languages, object)[best]
            out.loc[rows[mine], "score"] = np.clip(shares[mine, i] * sure, 0, 1)
        return out


def fit_languages(labelled: DataFrame, rows_per_language: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang), of which a bounded sample per language is used.

    Rows without a language or a letter are skipped. Without any other row the
    model knows no language and predicts ``und``.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel()
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_language / n))))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigrams(t) if has_letter(t) else None)

    sample = labelled.where(chance < share[F.col("lang")]).select("lang", features("text").alias("found"))
    sample = stored(sample.where(F.col("found").isNotNull()), "language-sample")
    model = LanguageModel()
    for (language,) in sorted(sample.select("lang").distinct().collect()):
        model.families.setdefault(family_of(language), []).append(language)
    sample = sample.select("lang", array_to_vector(F.col("found").cast("array<double>")).alias("features")).coalesce(4)

    def numbered(column: Column) -> DataFrame:
        return sample.withColumn("label", column.cast("double")).where(F.col("label").isNotNull())

    names = sorted(model.families)
    if len(names) > 1:
        number = F.create_map(*(F.lit(x) for i, n in enumerate(names) for k in model.families[n] for x in (k, i)))
        fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30, standardization=False).fit(
            numbered(number[F.col("lang")])
        )
        model.family_weights = np.c_[fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()]
    for languages in model.families.values():
        for a, b in combinations(languages, 2):
            side = F.when(F.col("lang") == a, 0).when(F.col("lang") == b, 1)
            fitted = LinearSVC(regParam=1e-4, maxIter=30, standardization=False).fit(numbered(side))
            model.pairs[a, b] = np.append(fitted.coefficients.toArray(), fitted.intercept)
    return model


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score``; null texts and texts without a letter give ``und`` and 0."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return predict(text)


def held_out() -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), predicted_language(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
