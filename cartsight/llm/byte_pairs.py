"""Byte-level byte-pair encoding of whole texts, and decoding, with a public rank file.

A text is split by a pattern and each match is merged on its own. A segment
tree over the match's bytes holds, for every live part, the rank of the pair it
starts; its root names the leftmost pair of least rank. A merge changes three
leaves, so a match of n bytes takes O(n log n) steps even if it is a megabyte
long. A corpus repeats its words, so each is merged once per worker.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Contractions, words, numbers and marks, each with the space before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Children of a node of the segment tree; most words fit under one.
FAN_OUT = 32
#: Matches held per worker before the table starts afresh, and the longest one held, to bound its memory.
MAX_KNOWN, LONGEST_KNOWN = 1_000_000, 64
#: Characters split at a time, to bound the memory of very long texts.
CHUNK_CHARS = 1_000_000

_WORD_END = regex.compile(r"\S(?=\s)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``piece`` once no pair of neighbours has a rank; the least rank merges first, then the leftmost."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    nothing = n << 32
    after, before = list(range(1, n + 2)), list(range(-1, n))
    pairs = [rank_of(piece[i : i + 2]) for i in range(n - 1)]
    leaves = [nothing if rank is None else rank * n + i for i, rank in enumerate(pairs)]
    levels = [leaves]
    while len(levels[-1]) > FAN_OUT:
        below = levels[-1]
        levels.append([min(below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    top, inner = levels[-1], list(zip(levels, levels[1:], strict=False))
    while (least := min(top)) != nothing:
        start = least % n
        gone = after[start]
        end = after[start] = after[gone]
        before[end] = start
        if gone < n - 1:
            leaves[gone] = nothing
        rank = rank_of(piece[start : after[end]]) if end < n else None
        leaves[start] = nothing if rank is None else rank * n + start
        left = before[start]
        if left >= 0:
            rank = rank_of(piece[left:end])
            leaves[left] = nothing if rank is None else rank * n + left
        for below, above in inner:
            left, start, gone = left // FAN_OUT, start // FAN_OUT, gone // FAN_OUT
            for node in {left, start, gone}:
                if 0 <= node < len(above):
                    above[node] = min(below[node * FAN_OUT : (node + 1) * FAN_OUT])
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : after[start]]])
        start = after[start]
    return ids


@lru_cache(maxsize=1)
def _newer_characters() -> dict[str, str]:
    """Per character class, those that ``regex`` puts there and tiktoken, with older tables, does not."""
    single = {bytes([b]): b for b in range(256)}
    every = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    newer = {}
    for name in (r"\p{L}", r"\p{N}"):
        seen = tiktoken.Encoding(name, pat_str=name, mergeable_ranks=single, special_tokens={})
        older = set(seen.decode(seen.encode_ordinary(every)))
        newer[name] = "".join(c for c in regex.findall(name, every) if c not in older)
    return newer


class BytePairs:
    """Encodes and decodes texts with one rank file."""

    def __init__(self, path: str, pattern: str = SPLIT):
        self._ranks = read_ranks(path)
        self._pattern = pattern
        self._split = regex.compile(pattern)
        self._known: dict[str, bytes] = {}
        self._tokens = {rank: token for token, rank in self._ranks.items()}

    @lru_cache(maxsize=1)
    def _exact_split(self) -> regex.Pattern:
        """The pattern with character classes as old as tiktoken's."""
        pattern = self._pattern
        for name, newer in _newer_characters().items():
            if newer:
                pattern = pattern.replace(name, f"[{name}--[{newer}]]")
        return regex.compile(pattern, regex.V1)

    def _chunks(self, text: str) -> Iterator[str]:
        """The text in parts that end with a word: no match goes on from a word into white space."""
        start = 0
        while len(text) - start > CHUNK_CHARS:
            end = _WORD_END.search(text, start + CHUNK_CHARS)
            if end is None:
                break
            yield text[start : end.end()]
            start = end.end()
        yield text[start:]

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of new pieces, as 32-bit integers; those of short pieces are kept."""
        if len(self._known) > MAX_KNOWN:
            self._known = {}
        learned = {p: array("i", merge_pairs(p.encode(), self._ranks)).tobytes() for p in pieces}
        self._known.update((p, ids) for p, ids in learned.items() if len(p) <= LONGEST_KNOWN)
        return learned

    def encode(self, text: str | None) -> bytes:
        """The text's ids as 32-bit integers in the machine's order; null counts as empty."""
        out = []
        for chunk in self._chunks(text or ""):
            pieces = self._split.findall(chunk)
            ids = list(map(self._known.get, pieces))
            if None in ids:
                new = {p for p, known in zip(pieces, ids, strict=True) if known is None}
                if any(unicodedata.category(c) == "Cn" for c in set("".join(new)) if c > "\x7f"):
                    pieces = self._exact_split().findall(chunk)
                    new, ids = set(pieces), repeat(None)
                learned = self._learn(new)
                ids = [known or learned[p] for p, known in zip(pieces, ids, strict=False)]
            out.append(b"".join(ids))
        return b"".join(out)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


_loaded: dict[str, BytePairs] = {}


def _byte_pairs(path: str) -> BytePairs:
    if path not in _loaded:
        _loaded[path] = BytePairs(path)
    return _loaded[path]


def token_ids(text: Column | str, ranks_path: str) -> Column:
    """Token ids (array of int) of a text column; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pairs = _byte_pairs(ranks_path)
        encoded = [pairs.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    return encode(text)


def decoded_bytes(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that an array of token ids stands for; null for a null array."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        pairs = _byte_pairs(ranks_path)
        flat, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
        spans = zip(rows.is_valid(), ends, ends[1:], strict=False)
        return pa.array((pairs.decode(flat[a:b].tolist()) if valid.as_py() else None for valid, a, b in spans), pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, token_ids) for every row of ``docs`` (doc_id, text).

    Null and empty texts have no tokens. Repeated rows and null ids come back
    as they are; other columns are ignored, and no rows give no rows.
    """
    return docs.select("doc_id", token_ids("text", ranks_path).alias("token_ids"))


def document_tokens(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(spark.read.parquet(f"{raw_dir}/documents.parquet"), ranks)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded_bytes("token_ids", ranks), 256).alias("decoded_sha256"),
    )
