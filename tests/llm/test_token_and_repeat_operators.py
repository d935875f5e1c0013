"""Byte-pair encoding, fill-in-the-middle and periodic runs on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from cartsight.llm import byte_pairs, fill_in_middle, repeats

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "Don't they're  I'LL 12 345,6 -- ÉTÉ straße 日本語。 👍🏽\r\n\r\n  x ",
    "separators\x1c\x1d \x85   and\x00 controls",
    "letters of newer alphabets \U00010d50\U00010d51 ՘x \U000323b0\U000323b0 and \U00011de0\U00011de1 numbers",
    "<P> is a sentinel",
    "almost <P <S <M >P>",
    "same words again and again " * 400,
    "twin row",
    "twin row",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7, "kept out") for i, t in enumerate(ODD_TEXTS)]
    rows += [(11, "twin row", 7, "kept out"), (None, "no id of its own", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs int, token_ids string").repartition(2)


@pytest.fixture(scope="module")
def real(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding(
        "own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={}
    )


def test_token_ids_equal_the_library_and_decode_to_the_text(docs, real, library):
    rows = docs.select("doc_id", "text").union(real.select("doc_id", "text"))
    encoded = rows.select("text", byte_pairs.token_ids("text", RANKS).alias("ids"))
    decoded = encoded.select("*", byte_pairs.decoded_bytes("ids", RANKS).alias("bytes")).collect()
    assert len(decoded) == rows.count()
    for row in decoded:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()


def test_merges_equal_the_library_on_random_bytes_and_long_words(library):
    rng = random.Random(5)
    ranks = byte_pairs.read_ranks(RANKS)
    for alphabet in ("ab", "etaoin", "мир日本é", "".join(map(chr, range(33, 600)))):
        for size in (1, 2, 3, 7, 31, 400):
            word = "".join(rng.choices(alphabet, k=size))
            pieces = regex.findall(byte_pairs.SPLIT, word)
            assert [i for p in pieces for i in byte_pairs.merge_pairs(p.encode(), ranks)] == library.encode_ordinary(word)
    long_word = "".join(rng.choices("etaoinshr", k=20_000))
    assert byte_pairs.merge_pairs(long_word.encode(), ranks) == library.encode_ordinary(long_word)


def test_long_texts_are_split_in_chunks_without_a_trace(monkeypatch, library):
    pairs = byte_pairs.BytePairs(RANKS)
    monkeypatch.setattr(byte_pairs, "CHUNK_CHARS", 5)
    monkeypatch.setattr(byte_pairs, "MAX_KNOWN", 3)
    text = "one  two,   three\n\n four's 55 " * 40 + "x" * 30 + "   "
    assert memoryview(pairs.encode(text)).cast("i").tolist() == library.encode_ordinary(text)


def test_encoding_no_documents_gives_none(docs):
    assert byte_pairs.encode_documents(docs.limit(0), RANKS).collect() == []
    assert byte_pairs.encode_documents(docs, RANKS).count() == docs.count()


def plain_filling(doc_id, text: str) -> tuple:
    """Form, cuts and output, by slices."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if text == "" or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return "plain", None, None, text
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_filled_documents_equal_slices_and_can_be_undone(docs, real):
    rows = docs.select("doc_id", "text").union(real.select("doc_id", "text"))
    given = sorted(((r.doc_id is None, r.doc_id or 0, r.text or "") for r in rows.collect()))
    filled = fill_in_middle.fill_in_middle(rows).select(
        "*",
        fill_in_middle.restored_text("output", "form").alias("text"),
        fill_in_middle.restored_digest("output", "form").alias("digest"),
    )
    found = sorted(filled.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0, r.text))
    assert [(r.doc_id is None, r.doc_id or 0, r.text) for r in found] == given
    for r in found:
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == plain_filling(r.doc_id, r.text)
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.digest == hashlib.sha256(r.text.encode()).hexdigest()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []


def test_piece_tables_stream_long_texts(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "STREAM_CHARS", 3)
    text = "é日本👍 abc " * 50
    form, _, _, table = fill_in_middle.rearranged(text, [7, 300, 0, 0], 90, 20)
    assert form == "spm" and b"".join(table.stream()).decode() == table.text()
    assert fill_in_middle.original(table.text(), form).text() == text


def plain_runs(words: list, min_words: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """For each period, the longest stretches in which words that far apart are equal."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(11)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "x " * 3000, "a b " * 500 + "a"]
    for _ in range(400):  # nested and neighbouring repetitions of few different words
        words = []
        while len(words) < rng.randint(1, 120):
            unit = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 9))
            words += unit * rng.randint(1, 7)
            if rng.random() < 0.3:
                words = words * rng.randint(1, 5)
        texts.append(rng.choice([" ", "\n", " \t"]).join(words[:600]))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in repeats.document_runs(rows).collect():
        words = (texts[row.doc_id] or "").split()
        expected = plain_runs(words)
        assert [(r.start, r.length, r.period) for r in row.runs] == expected, texts[row.doc_id]
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.n_words == len(words)


def test_runs_do_not_cross_batches_or_documents(docs, real, monkeypatch):
    rows = real.select("doc_id", "text").collect()
    texts = [(r.text or "").encode().split() for r in rows]
    together = repeats._documents_runs(texts, 6, 4)
    assert together == [repeats._documents_runs([t], 6, 4)[0] for t in texts]
    assert [plain_runs(t) for t in texts[:40] if len(t) < 2000] == [
        r for t, r in zip(texts[:40], together, strict=False) if len(t) < 2000
    ]


def test_run_digests_name_the_longest_run(docs, spark):
    found = {r.doc_id: r for r in repeats.run_digests(docs.where("doc_id < 11")).collect()}
    assert found[0].n_runs == 0 and found[0].start is None and found[0].exponent_milli is None
    assert found[0].runs_sha256 == found[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    run = found[9]
    assert (run.n_runs, run.start, run.length, run.period, run.exponent_milli) == (1, 0, 2000, 5, 400_000)
    assert run.runs_sha256 == hashlib.sha256(b"0,2000,5\n").hexdigest()
    assert repeats.run_digests(docs.limit(0)).collect() == []
    assert repeats.document_runs(docs).count() == docs.count()
    several = spark.createDataFrame([(1, "a " * 8 + "b " * 9 + "c " + "d " * 9)], "doc_id long, text string")
    assert repeats.run_digests(several).select("start", "length", F.col("n_runs")).first() == (8, 9, 3)
