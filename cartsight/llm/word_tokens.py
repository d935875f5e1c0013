"""Token ids of whole texts, word by word.

The tokenizers this module serves never merge across white space, so the ids
of a text are the ids of its words in order. A corpus repeats its words far
more often than it invents new ones: each word is encoded once per worker and
looked up afterwards, which gives the same ids at a fraction of the time.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

from tokenizers import Tokenizer

#: Words held per worker before the table starts afresh, to bound its memory.
MAX_WORDS = 1_000_000
#: Characters of text handled at a time, to bound the memory of very long texts.
CHUNK_CHARS = 1_000_000

LETTERS = "a-zß-öø-ÿ"
#: A word of lower-case letters, then ASCII punctuation (no apostrophe: it can start a contraction).
_WORD_THEN_MARKS = re.compile(rf"([{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")

_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100.
BYTE_LETTERS = {b: chr(b) for b in _SHOWN} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _SHOWN)
}


def _chunks(text: str) -> Iterator[str]:
    """The text in pieces that end before a space."""
    start = 0
    while len(text) - start > CHUNK_CHARS:
        cut = text.find(" ", start + CHUNK_CHARS)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class WordTokens:
    """Encodes texts with a lower-casing, byte-level tokenizer file that splits at white space."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {"": b""}

    def _encode_word(self, word: str) -> bytes:
        known = self._known
        parts = _WORD_THEN_MARKS.fullmatch(word)
        if parts is None:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        elif parts[2]:
            for part in parts.groups():
                if part not in known:
                    known[part] = self._encode_word(part)
            return known[parts[1]] + known[parts[2]]
        else:
            if not word.isascii():
                word = "".join([BYTE_LETTERS[b] for b in word.encode()])
            ids = [t.id for t in self._model.tokenize(word)]
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as unsigned 32-bit integers in the machine's (little-endian) order."""
        out = []
        for chunk in _chunks(text or ""):
            try:
                chunk.encode("latin-1")
                # No combining marks or context-dependent letters: lower-casing first changes nothing.
                chunk = chunk.lower()
            except UnicodeEncodeError:
                pass
            words = chunk.replace("\n", " ").split(" ")
            ids = list(map(self._known.get, words))
            if None in ids:
                if len(self._known) > MAX_WORDS:
                    self._known = {"": b""}
                known = self._known
                for word in words:
                    if word not in known:
                        known[word] = self._encode_word(word)
                ids = map(known.__getitem__, words)
            out.append(b"".join(ids))
        return b"".join(out)
