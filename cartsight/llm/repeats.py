"""Periodic runs: passages in which a document says the same words over and over.

Suffixes of a document are sorted by their words. Going through them bottom-up
gives the tree of intervals with a common prefix (LCP intervals). An interval
lists where its suffixes start, in the order of the text, and the word to the
left of each is its class. Neighbours of different classes whose words also
differ after the common prefix are a maximal pair. If their distance q is small
against the prefix, the stretch from the first to the end of the second repeats
with period q and cannot be extended: it is a run. Occurrences that close lie
evenly spaced, so neighbours give every run once, at its smallest period.

Many documents are sorted at a time with NumPy. Only suffixes whose first words
occur twice in their document go through the tree.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
#: Words sorted at a time, to bound memory; a longer document is sorted alone.
BATCH_WORDS = 1 << 18

SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def sorted_suffixes(words: np.ndarray, at_least: int) -> np.ndarray:
    """Starts of the suffixes that share about ``at_least`` first words with another, in sorted order.

    Prefix doubling: ranks by the first h words give ranks by the first 2h, and
    only suffixes of equal rank are sorted again. ``words`` must end with a word
    that occurs once, which no shared prefix reaches.
    """
    _, word, counts = np.unique(words, return_inverse=True, return_counts=True)
    rank, width = (np.cumsum(counts) - counts)[word], 1
    repeated = active = np.flatnonzero(counts[word] > 1)
    while len(active):
        key = rank[active] * len(words) + rank[active + width]
        order = np.argsort(key)
        active, key = active[order], key[order]
        old = rank[active]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(starts, len(key)))
        rank[active] = old + np.repeat(starts, sizes) - np.searchsorted(old, old)
        active = active[np.repeat(sizes, sizes) > 1]
        width *= 2
        if width <= at_least:
            repeated = active
    return repeated[np.argsort(rank[repeated])]


def least_prefix(min_words: int, min_repeats: int) -> int:
    """The fewest words that two occurrences one period apart share in a run."""
    return -(-min_words * (min_repeats - 1) // min_repeats)


def common_prefixes(words: list[int], order: list[int], at_least: int) -> list[int]:
    """How many words each of the sorted suffixes shares with the next one; ``at_least`` as for the sorting."""
    following = dict(zip(order, order[1:], strict=False))
    shared, known, last = {}, 0, -2
    for start in sorted(following):  # a suffix shares at least one word less than the one that starts before it
        other = following[start]
        known = known - 1 if known > at_least and start == last + 1 else 0
        while words[start + known] == words[other + known]:
            known += 1
        shared[start], last = known, start
    return [shared.get(start, 0) for start in order]


def find_runs(words: list[int], order: list[int], min_words: int, min_repeats: int) -> set[tuple[int, int, int]]:
    """All runs (start, length, period), from the sorted suffixes in ``order``."""
    runs: set[tuple[int, int, int]] = set()

    def joined(parts: list[list[int]], depth: int) -> list[int]:
        """The starts of an interval, from those of its parts; adds the runs it shows."""
        starts = max(parts, key=len)
        added = [start for part in parts if part is not starts for start in part]
        if 64 * len(added) < len(starts):
            for start in added:
                insort(starts, start)
        else:
            starts += added
            starts.sort()
        for start in added:
            at = bisect_left(starts, start)
            for a, b in zip(starts[max(at - 1, 0) : at + 1], starts[at if at else 1 : at + 2], strict=False):
                period = b - a
                if (
                    period * (min_repeats - 1) <= depth
                    and period + depth >= min_words
                    and words[a - 1] != words[b - 1]
                    and words[a + depth] != words[b + depth]
                ):
                    runs.add((a, period + depth, period))
        return starts

    least = least_prefix(min_words, min_repeats)
    open_intervals: list[tuple[int, list[list[int]]]] = []
    for start, depth in zip(order, common_prefixes(words, order, least), strict=True):
        part = [start]
        while open_intervals and open_intervals[-1][0] > depth:
            closed, parts = open_intervals.pop()
            part = joined([*parts, part], closed)
        if open_intervals and open_intervals[-1][0] == depth:
            open_intervals[-1][1].append(part)
        elif depth >= least:
            open_intervals.append((depth, [part]))
    return runs


def _documents_runs(texts: list[list[bytes]], min_words: int, min_repeats: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each document, by start and period; documents never match each other."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    ids = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts]
    ends = np.cumsum([len(words) + 1 for words in texts])
    parts = []
    for i, own in enumerate(ids):
        parts += [own + i * len(numbers), [-1 - i]]  # every document has words and an end of its own
    words = np.concatenate(parts)
    order = sorted_suffixes(words, least_prefix(min_words, min_repeats))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if len(order):
        for start, length, period in sorted(find_runs(words.tolist(), order.tolist(), min_words, min_repeats)):
            i = int(np.searchsorted(ends, start, "right"))
            found[i].append((start - (int(ends[i - 1]) if i else 0), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run only repeats, joined by spaces."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


def word_runs(text: Column | str, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """The periodic runs of a text: struct of n_words, runs (start, length, period) and the collapsed text.

    A run is a stretch of at least ``min_words`` words that repeats with its
    smallest period ``min_repeats`` times or more (at least 3) and that neither
    neighbour extends. Words are what ASCII white space separates, counted from
    0. The collapsed text keeps of each run the first period only. Null texts
    and texts without a word have no runs and an empty collapsed text.
    """
    if min_repeats < 3:
        raise ValueError("runs are told apart from 3 repeats on")

    @F.arrow_udf(SCHEMA)
    def of_batch(texts: pa.Array) -> pa.Array:
        rows: list[tuple] = []
        waiting: list[list[bytes]] = []

        def finish() -> None:
            found = _documents_runs(waiting, min_words, min_repeats) if waiting else []
            for words, runs in zip(waiting, found, strict=True):
                named = [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs]
                rows.append((len(words), named, collapsed(words, runs).decode()))
            waiting.clear()

        size = 0
        for text in texts:
            words = (text.as_py() or "").encode().split()
            if size + len(words) > BATCH_WORDS:
                finish()
                size = 0
            waiting.append(words)
            size += len(words)
        finish()
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        types = [pa.int64(), pa.list_(run), pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["n_words", "runs", "collapsed"]
        )

    return of_batch(text)


def document_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs`` (doc_id, text).

    Repeated rows and null ids come back as they are. Other columns are ignored,
    and no rows give no rows.
    """
    return docs.select("doc_id", word_runs("text").alias("found")).select("doc_id", "found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less")),
        )
    )
    return (
        document_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.before")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.less")).alias("period"),
            F.expr("1000 * longest.length div -longest.less").alias("exponent_milli"),
            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
