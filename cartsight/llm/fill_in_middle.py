"""Fill-in-the-middle: documents rearranged so that a model learns to fill a gap.

A document is a piece table: descriptors (buffer, start, end) over its text and
the sentinels, which never change. Cutting splits descriptors, an arrangement
permutes them, and the inverse permutation restores the document from the
rearranged text. Digests are taken by streaming the descriptors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks in front of the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: Order of the pieces in the output. 0 to 2: prefix, middle, suffix; 3 to 5: the sentinels.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
#: Characters encoded at a time when a table is streamed.
STREAM_CHARS = 1 << 20

SCHEMA = (
    "n_chars long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
)


@dataclass(frozen=True)
class PieceTable:
    """A text as a sequence of (buffer, start, end)."""

    buffers: tuple[str, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, *buffers: str) -> PieceTable:
        return cls(buffers, tuple((i, 0, len(b)) for i, b in enumerate(buffers)))

    def cut(self, piece: int, *offsets: int) -> PieceTable:
        """Split one piece at rising offsets from its start."""
        buffer, start, end = self.pieces[piece]
        edges = [start, *(start + o for o in offsets), end]
        parts = tuple((buffer, a, b) for a, b in zip(edges, edges[1:], strict=False))
        return PieceTable(self.buffers, self.pieces[:piece] + parts + self.pieces[piece + 1 :])

    def arranged(self, order: Sequence[int]) -> PieceTable:
        return PieceTable(self.buffers, tuple(self.pieces[i] for i in order))

    def restored(self, order: Sequence[int]) -> PieceTable:
        """Undo ``arranged(order)``."""
        return self.arranged(sorted(range(len(order)), key=order.__getitem__))

    def first(self, n: int) -> PieceTable:
        return PieceTable(self.buffers, self.pieces[:n])

    def text(self) -> str:
        return "".join([self.buffers[b][start:end] for b, start, end in self.pieces])

    def stream(self) -> Iterator[bytes]:
        for buffer, start, end in self.pieces:
            for at in range(start, end, STREAM_CHARS):
                yield self.buffers[buffer][at : min(at + STREAM_CHARS, end)].encode()

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.stream():
            digest.update(part)
        return digest.hexdigest()


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four unsigned 32-bit numbers that depend on the seed and the id only (a null id counts as empty text)."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearranged(text: str, numbers: Sequence[int], percent: int, spm_percent: int) -> tuple[str, int, int, PieceTable]:
    """Form, end of the prefix, end of the middle, and the document in that form."""
    low, high = sorted(number % (len(text) + 1) for number in numbers[:2])
    if not text or any(s in text for s in SENTINELS) or numbers[2] % 100 >= percent:
        return "plain", low, high, PieceTable.of(text)
    form = "spm" if numbers[3] % 100 < spm_percent else "psm"
    return form, low, high, PieceTable.of(text, *SENTINELS).cut(0, low, high).arranged(ARRANGEMENTS[form])


def original(output: str, form: str) -> PieceTable:
    """The document behind a rearranged text."""
    table = PieceTable.of(output)
    if form == "plain":
        return table
    order = ARRANGEMENTS[form]
    edges = []
    for sentinel in (SENTINELS[i - 3] for i in order[::2]):
        start = output.index(sentinel, edges[-1] if edges else 0)
        edges += [start, start + len(sentinel)]
    return table.cut(0, *edges[1:]).restored(order).first(3)


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """Rearrange ``percent`` of ``docs`` (doc_id, text), ``spm_percent`` of those with the suffix first.

    Returns doc_id, n_chars, form (``psm``, ``spm`` or ``plain``), prefix_chars,
    middle_chars (both null if plain), output and output_sha256. Cuts fall
    between code points and depend on seed, id and length only. Null texts count
    as empty. Empty texts and those that hold a sentinel stay plain, so every
    output can be undone (``restored_text``). Repeated rows come out alike;
    other columns are ignored, and no rows give no rows.
    """

    @F.arrow_udf(SCHEMA)
    def rearrange(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for doc_id, value in zip(ids.to_pylist(), texts, strict=True):
            text = value.as_py() or ""
            form, low, high, table = rearranged(text, draws(seed, doc_id), percent, spm_percent)
            sizes = (None, None) if form == "plain" else (low, high - low)
            rows.append((len(text), form, *sizes, table.text(), table.sha256()))
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select("doc_id", rearrange("doc_id", "text").alias("filled")).select("doc_id", "filled.*")


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The original text of a rearranged one."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        rows = zip(outputs, forms, strict=True)
        return pa.array((original(o.as_py(), f.as_py()).text() for o, f in rows), pa.string())

    return restore(output, form)


def restored_digest(output: Column | str, form: Column | str) -> Column:
    """SHA-256 of the original text of a rearranged one, in hex."""

    @F.arrow_udf("string")
    def digest(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        rows = zip(outputs, forms, strict=True)
        return pa.array((original(o.as_py(), f.as_py()).sha256() for o, f in rows), pa.string())

    return digest(output, form)


def infilling_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How every document was cut, and digests of its rearranged and its restored text."""
    filled = fill_in_middle(spark.read.parquet(f"{raw_dir}/documents.parquet"))
    return filled.select(
        "doc_id",
        F.col("n_chars").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        restored_digest("output", "form").alias("restored_sha256"),
    )
