"""Secret scans: find and mask credentials in whole texts with built-in Spark functions only.

Three patterns find credentials by their form. Sliding-window Shannon entropy
finds those without a known form: each candidate string is walked once, one
character enters the window and one leaves it, and only their two counts change
the entropy. A threshold holds per character class, and an allow-list
suppresses identifiers that merely look random. Characters are code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_VALUE_CHARS = 8
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

#: Strings whose entropy is measured: long runs of key characters with a digit and a letter among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits per character that a window must reach, by the first class that the whole string fits.
#: About one in a hundred random strings of ``WINDOW`` characters stays below.
CLASSES = (
    ("^[0-9a-fA-F]+$", 2.9),
    ("^[0-9a-z]+$|^[0-9A-Z]+$", 3.4),
    ("", 3.65),
)
#: Strings that are random or varied by nature and no secrets.
ALLOWED = (
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    "^(.{1,10})\\1+.{0,9}$",  # one short string over and over
    "(?i)abcdefgh|01234567|example|placeholder",  # alphabets and stand-ins
    # Words and numbers joined by marks. The possessive ++ keeps the match of a very long string off the stack.
    "^[A-Za-z]*([-_/+=]+([A-Za-z]+|[0-9]+))++[-_/+=]*$",
    # Names of several words with one short number in them.
    "^([A-Z]*+[a-z]{3,}+|[-_/+=]++)*+[0-9]{1,4}+([A-Z]*+[a-z]{3,}+|[-_/+=]++)*+$",
)

#: Items summed one by one before sums are kept, so that running totals stay near linear.
CHUNK = 64


def _once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often the function uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def _running_total(values: Column) -> Column:
    """For each item, the sum up to and including it."""

    def of_chunk(own: Column, before: Column) -> Column:
        return F.transform(own, lambda _, k: before + _sum(F.slice(own, F.lit(1), k + 1)))

    def totals(known: Column) -> Column:
        chunks = F.sequence(F.lit(0), F.floor((F.size(known) - 1) / CHUNK).cast("int"))
        parts = F.transform(
            chunks,
            lambda i: _once(
                F.struct(
                    F.slice(known, i * CHUNK + 1, F.lit(CHUNK)).alias("own"),
                    _sum(F.slice(known, F.lit(1), i * CHUNK)).alias("before"),
                ),
                lambda x: of_chunk(x["own"], x["before"]),
            ),
        )
        return F.when(F.size(known) == 0, known).otherwise(F.flatten(parts))

    return _once(values, totals)


def _matches(text: Column, pattern: str, kind: str, wanted=None, value_group: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches; ``wanted`` tests the text of ``value_group``."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
    sizes = F.zip_with(
        F.slice(between, F.lit(1), F.size(found)), found, lambda gap, hit: F.length(gap) + F.length(hit)
    )
    spans = F.transform(
        F.arrays_zip(_running_total(sizes).alias("end"), found.alias("hit"), values.alias("value")),
        lambda x: F.struct(
            (x["end"] - F.length(x["hit"])).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            x["end"].alias("end"),
            x["value"].alias("value"),
        ),
    )
    if wanted is not None:
        spans = F.filter(spans, lambda x: wanted(x["value"]))
    spans = F.transform(spans, lambda x: F.struct(x["start"], x["kind"], x["end"]))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of any ``window`` characters in a row; else 0."""

    def count(text: Column, char: Column) -> Column:
        return (F.length(text) - F.length(F.replace(text, char, F.lit("")))).cast("double")

    def state(held: Column, weight: Column, peak: Column) -> Column:
        return F.struct(held.alias("held"), weight.alias("weight"), peak.alias("peak"))

    def leave(s: Column) -> Column:
        first = F.substring(s["held"], 1, 1)
        n = count(s["held"], first)
        full = F.length(s["held"]) == window
        return F.when(
            full, state(F.substring(s["held"], 2, window), s["weight"] - _weight(n) + _weight(n - 1), s["peak"])
        ).otherwise(s)

    def enter(s: Column, char: Column) -> Column:
        n = count(s["held"], char)
        weight = s["weight"] - _weight(n) + _weight(n + 1)
        entropy = F.when(F.length(s["held"]) == window - 1, F.log2(F.lit(float(window))) - weight / window)
        return state(F.concat(s["held"], char), weight, F.greatest(s["peak"], entropy))

    start = state(F.lit(""), F.lit(0.0), F.lit(0.0))
    return F.aggregate(
        F.split(value, ""),
        start,
        lambda s, char: _once(leave(s), lambda left: enter(left, char)),
        lambda s: s["peak"],
    )


def _looks_random(value: Column) -> Column:
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(value.rlike(pattern), bits).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when(allowed, False).otherwise(peak_entropy(value) >= least)


def secret_spans(text: Column) -> Column:
    """Array of (start, kind, end), sorted: 0-based start, exclusive end, index into ``KINDS``.

    Null and empty texts have none. High-entropy strings that lie within a span
    found by its form are left out.
    """
    text = F.coalesce(text, F.lit(""))
    by_form = F.concat(
        _matches(text, ASSIGN, "assign", lambda v: F.length(v) >= ASSIGN_VALUE_CHARS, value_group=2),
        _matches(text, ACCESS, "access"),
        _matches(text, HEX, "hex"),
    )
    varied = _matches(text, CANDIDATE, "entropy", _looks_random)

    def with_varied(known: Column) -> Column:
        def apart(x: Column) -> Column:
            return ~F.exists(known, lambda y: (y["start"] <= x["start"]) & (x["end"] <= y["end"]))

        return F.array_sort(F.concat(known, F.filter(varied, apart)))

    return _once(by_form, with_varied)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs`` (doc_id, text); see ``secret_spans``.

    Repeated rows come back as often as they occur; other columns are ignored.
    """
    return docs.select("doc_id", secret_spans(F.col("text")).alias("secrets"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``. Null texts and other columns stay."""
    spans = F.col("__spans")

    def before(i: Column) -> Column:
        """End of all spans before the i-th (from 0)."""
        return F.coalesce(F.array_max(F.transform(F.slice(spans, F.lit(1), i), lambda x: x["end"])), F.lit(0))

    def gap(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i)["start"], F.length("text"))
        return F.substring("text", before(i) + 1, F.greatest(F.lit(0), start - before(i)))

    pieces = F.transform(F.sequence(F.lit(0), F.size(spans)), gap)
    escaped = "".join("\\" + c if not c.isalnum() else c for c in mask)
    masked = F.regexp_replace(F.array_join(pieces, mask), f"({escaped})+", escaped)  # spans may overlap
    return (
        docs.withColumn("__spans", secret_spans(F.col("text")))
        .withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text")))
        .drop("__spans")
    )


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ","
    )


def document_secrets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of those found by form, and the list of all."""
    found = find_secrets(spark.read.parquet(f"{raw_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == KINDS.index(kind))).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    by_form = F.filter("secrets", lambda x: x["kind"] < 3)
    return found.select(
        "doc_id", *counts, F.sha2(_listed(by_form), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
