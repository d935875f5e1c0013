"""Chat formatting: records of many layouts become one template, with a loss mask.

A record's layout is recognised by a hash of its nested field paths, which
selects a declarative mapping to turns. The template marks where turns begin
and end. Control strings inside texts, its own and those of common chat
templates, are escaped, so no text can forge a turn, and reading back undoes it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|turn|>", "<|end|>"
#: Strings with a meaning in this or another chat template.
CONTROLS = (
    START,
    END,
    "<|im_start|>",
    "<|im_end|>",
    "<|startoftext|>",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
TRAINED_ROLE = "assistant"
#: Roles under other names.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: Field paths of each known layout, and its turns: (list of messages, role, text) with the role a field
#: of the message, or (None, role, texts) with the role as it is and fields that are joined by an empty line.
LAYOUTS = (
    (("role", "text"), ((".", "role", "text"),)),
    (("role", "content"), ((".", "role", "content"),)),
    (("messages[].content", "messages[].role"), (("messages", "role", "content"),)),
    (("conversations[].from", "conversations[].value"), (("conversations", "from", "value"),)),
    (
        ("conversations[].from", "conversations[].value", "system"),
        ((None, "system", ("system",)), ("conversations", "from", "value")),
    ),
    (("prompt", "response"), ((None, "user", ("prompt",)), (None, "assistant", ("response",)))),
    (("completion", "prompt"), ((None, "user", ("prompt",)), (None, "assistant", ("completion",)))),
    (("answer", "question"), ((None, "user", ("question",)), (None, "assistant", ("answer",)))),
    (("instruction", "output"), ((None, "user", ("instruction",)), (None, "assistant", ("output",)))),
    (
        ("input", "instruction", "output"),
        ((None, "user", ("instruction", "input")), (None, "assistant", ("output",))),
    ),
)

_CONTROL = "|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROLS)
_PLAIN = re.compile(_CONTROL)
_ESCAPED = re.compile(_CONTROL.replace("\\\\*", "\\\\+"))
_TURN = re.compile(f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every control string, after its first character."""
    return _PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all leaves; list items share one path. An empty list is a leaf."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


_MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS}


def turns_of(record: object) -> list[tuple[str, str]] | None:
    """(role, text) of each turn, or None if no mapping fits the record's layout."""
    mapping = _MAPPINGS.get(fingerprint(field_paths(record)))
    if mapping is None:
        return None
    turns = []
    for source, role, text in mapping:
        if source is None:
            parts = [str(record[field]) for field in text if record[field] not in (None, "")]
            if parts or role != "system":
                turns.append((role, "\n\n".join(parts)))
        else:
            for message in [record] if source == "." else record[source]:
                name = "" if message.get(role) is None else str(message[role])
                turns.append((ROLES.get(name, name), "" if message.get(text) is None else str(message[text])))
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn in the template, and where the text to learn from begins and ends in it (0, 0: none)."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    body = escape(text)
    mask = (len(head), len(head) + len(body)) if role == TRAINED_ROLE else (0, 0)
    return head + body + END + "\n", *mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn in a formatted text."""

    def role_of(text: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))

    return [(role_of(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(records: DataFrame) -> DataFrame:
    """Formatted turns of ``records`` (conv_id, turn, record: JSON text of any known layout).

    Returns conv_id, turn, place (of the turn in its record), formatted,
    loss_start, loss_end (code points; equal where nothing is learned) and
    known. The conversation is ``formatted`` joined in order of turn and place.
    Null texts and roles are empty. A record that is null, no JSON or of an
    unknown layout gives one row with an empty text and ``known`` false.
    Repeated rows stay; other columns are ignored.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "turn", "place", "formatted", "loss_start", "loss_end", "known"]
        for batch in batches:
            rows = []
            for conv_id, turn, record in zip(batch["conv_id"], batch["turn"], batch["record"], strict=True):
                try:
                    turns = turns_of(json.loads(record or "null"))
                except ValueError:
                    turns = None
                if turns is None:
                    rows.append((conv_id, turn, 0, "", 0, 0, False))
                else:
                    rows += [(conv_id, turn, i, *format_turn(*t), True) for i, t in enumerate(turns)]
            yield pd.DataFrame(rows, columns=columns)

    schema = "conv_id long, turn string, place int, formatted string, loss_start int, loss_end int, known boolean"
    keyed = records.select("conv_id", F.col("turn").cast("string"), "record")  # pandas has no nullable integers here
    return keyed.mapInPandas(run, schema).withColumn("turn", F.col("turn").cast("long"))


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read from the output of ``format_chats``.

    n_turns; turns_sha256 over role, line break, text, line break of every turn;
    loss_chars and loss_sha256 over the unescaped text under the loss mask; and
    formatted_chars. Turns are sorted and streamed, so a conversation of any
    length takes little memory. Rows of equal turn follow their content.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, n, turns, learned, loss, chars = None, 0, hashlib.sha256(), 0, hashlib.sha256(), 0
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.conv_id != now:
                    if now is not None:
                        done.append((now, n, turns.hexdigest(), learned, loss.hexdigest(), chars))
                    now, n, turns, learned, loss, chars = row.conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0
                for role, text in read_turns(row.formatted):
                    turns.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                    n += 1
                text = unescape(row.formatted[row.loss_start : row.loss_end])
                learned += len(text)
                loss.update(text.encode("utf-8", "replace"))
                chars += len(row.formatted)
            if done:
                yield pd.DataFrame(done, columns=columns)
        if now is not None:
            yield pd.DataFrame([(now, n, turns.hexdigest(), learned, loss.hexdigest(), chars)], columns=columns)

    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "place", "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInPandas(run, schema)
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text: a row per turn) and read the result back."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return read_back(format_chats(conversations.select("conv_id", "turn", record.alias("record"))))
