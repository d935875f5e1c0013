"""Packing: documents become fixed-length training sequences with next to no padding.

Every task packs the documents it reads, so nothing is shuffled. Documents
longer than a sequence give full sequences first. The remainders are packed by
minimum bin slack: a bitset subset-sum over the multiset of waiting lengths
finds the combination that fills a sequence closest to capacity, and the counts
per length are read back from the saved bitsets. Only when no combination is
exact is a document cut once more to fill the gap.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsight.llm.word_tokens import WordTokens

CAPACITY = 2048
END_OF_TEXT = 1
#: Remainders a task holds before it packs them; more gives fewer cuts and takes more memory.
WAITING = 4096

SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
)


def fill(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """Counts per length whose sum comes closest to ``capacity`` without exceeding it.

    ``lengths`` maps each length to how many there are. Bit s of a bitset says
    that sum s can be reached; the search stops once the capacity itself can.
    """
    reachable, steps = 1, []
    limit, full = (1 << (capacity + 1)) - 1, 1 << capacity
    for length in sorted(lengths, reverse=True):
        left, block = lengths[length], 1
        while left and length * block <= capacity:  # 1, 2, 4, ... copies cover every count
            block = min(block, left)
            steps.append((length, block, reachable))
            reachable |= (reachable << (length * block)) & limit
            left, block = left - block, block * 2
            if reachable & full:
                break
        if reachable & full:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, block, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + block
            total -= length * block
    return chosen


class _Packer:
    """One task's sequences; ``rows`` collects the finished pieces."""

    def __init__(self, task: int, capacity: int):
        self.capacity, self.next_id = capacity, task << 32
        self.rows: list[tuple] = []
        self.waiting: dict[int, list[tuple]] = {}
        self.n_waiting = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        total, size = len(ids) // 4, self.capacity
        whole = total // size * size
        for start in range(0, whole, size):
            self._emit([(doc_id, start, ids[4 * start : 4 * (start + size)], total)])
        if whole < total:
            self._wait((doc_id, whole, ids[4 * whole :], total))

    def _wait(self, piece: tuple) -> None:
        self.waiting.setdefault(len(piece[2]) // 4, []).append(piece)
        self.n_waiting += 1

    def _take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.n_waiting -= 1
        return piece

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, total, self.next_id, offset, ids))
            offset += length
        self.next_id += 1

    def _split(self, piece: tuple, length: int) -> tuple:
        """Its first ``length`` ids; the rest waits."""
        doc_id, start, ids, total = piece
        self._wait((doc_id, start + length, ids[4 * length :], total))
        return doc_id, start, ids[: 4 * length], total

    def pack(self, keep: int) -> None:
        """Make full sequences until at most ``keep`` pieces, or less than one sequence, wait."""
        tokens = sum(n * len(p) for n, p in self.waiting.items())
        while self.n_waiting > keep and tokens >= self.capacity:
            longest = max(self.waiting)
            pieces, gap = [self._take(longest)], self.capacity - longest
            chosen = fill({n: len(p) for n, p in self.waiting.items() if n <= gap}, gap)
            for length, count in chosen.items():
                pieces += [self._take(length) for _ in range(count)]
                gap -= length * count
            if gap:
                pieces.append(self._split(self._take(max(self.waiting)), gap))
            self._emit(pieces)
            tokens -= self.capacity

    def finish(self) -> None:
        """The last ids go into sequences of a power of two, which need no padding."""
        self.pack(0)
        tokens = sum(n * len(p) for n, p in self.waiting.items())
        while tokens:
            room = size = 1 << (tokens.bit_length() - 1)
            pieces = []
            while room:
                piece = self._take(max(self.waiting))
                length = len(piece[2]) // 4
                pieces.append(piece if length <= room else self._split(piece, room))
                room -= min(length, room)
            self._emit(pieces)
            tokens -= size


_encoders: dict[str, WordTokens] = {}


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT
) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) laid out in sequences of at most ``capacity`` tokens.

    A document is its text's ids and ``end_id``; a null or empty text is
    ``end_id`` alone. Each id lies in exactly one piece: ``start`` ids of the
    document come before it, and it stands at ``offset`` in its sequence.
    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers.
    Every sequence is full but for a task's last few, whose lengths are powers
    of two. Repeated rows are packed as often as they occur. No rows give no
    pieces; other columns are ignored. Sequence ids are unique, not gapless.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = WordTokens(tokenizer_path)
        encode = _encoders[tokenizer_path].encode
        packer = _Packer(TaskContext.get().partitionId(), capacity)

        def finished() -> Iterator[pa.RecordBatch]:
            rows, packer.rows = packer.rows, []
            if rows:
                columns = zip(*rows, strict=True)
                types = [pa.int64()] * 6 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"],
                )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc_id, encode(text.as_py()) + end)
                if packer.n_waiting >= WAITING:
                    packer.pack(WAITING // 2)
                if len(packer.rows) >= 2000:
                    yield from finished()
        packer.finish()
        yield from finished()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed training sequences."""
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
