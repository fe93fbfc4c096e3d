"""Training text of conversations, rebuilt from their event log.

A chat service logs events, not messages: streamed deltas, edits and
regenerations.  The log is dealt by ranges of (conversation, message), sorted
by sequence and folded: a delta adds its text, an edit replaces the text so
far, a regeneration discards it.  Each final message is then rendered as

    ### role: text</turn>

and a newline; a conversation's training text is its messages in order.  A
backslash before each backslash and each control string inside a text keeps
texts from posing as markup, and comes off again on reading.  The loss mask
covers the text of assistant messages.

Defined cases: a null text adds nothing, a null role counts as empty, an
event of another kind changes no text; a message keeps the last role logged.
Events equal in sequence are taken in order of kind and text.  Conversations
of any length stream through: no task holds more than one message.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import ship_library

_CONTROL = re.compile(r"\\|###|</turn>")
_CONTROL_IN_ROLE = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:[^\\:]++|\\(?:\\|###|</turn>|:))*+): "
                   r"((?:[^\\<]++|\\(?:\\|###|</turn>)|<(?!/turn>))*+)</turn>\n")


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message as training text, and where its own (escaped) text starts and stops."""
    head = f"### {_CONTROL_IN_ROLE.sub(lambda m: chr(92) + m[0], role)}: "
    body = _CONTROL.sub(lambda m: chr(92) + m[0], text)
    return f"{head}{body}</turn>\n", len(head), len(head) + len(body)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each message in a training text; it must be nothing but messages."""
    turns, at = [], 0
    while at < len(formatted):
        m = _TURN.match(formatted, at)
        if not m:
            raise ValueError(f"no message starts at {at}")
        turns.append((unescape(m[1]), unescape(m[2])))
        at = m.end()
    return turns


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True)


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 256:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


_MESSAGES = pa.schema([("conv_id", pa.int64()), ("message", pa.int64()), ("formatted", pa.string()),
                       ("loss_start", pa.int64()), ("loss_stop", pa.int64())])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _fold(events: Iterator[tuple]) -> Iterator[tuple]:
    key, role, parts = None, "", []

    def message() -> tuple:
        formatted, start, stop = render(role, "".join(parts))
        mask = (start, stop) if role == "assistant" else (None, None)
        return (*key, formatted, *mask)

    for conv_id, number, event, own_role, text in events:
        if (conv_id, number) != key:
            if key:
                yield message()
            key, role, parts = (conv_id, number), "", []
        role = role if own_role is None else own_role
        if event in ("edit", "regenerate"):
            parts = []
        if event in ("edit", "delta") and text:
            parts.append(text)
    if key:
        yield message()


def format_conversations(events: DataFrame) -> DataFrame:
    """Messages as training text, from events (conv_id, message, seq, event, role, text).

    Returns (conv_id, message, formatted, loss_start, loss_stop): code points
    from ``loss_start`` up to ``loss_stop`` are trained on; null for none.
    """
    ship_library(events.sparkSession)
    return (events.repartitionByRange("conv_id", "message")
            .sortWithinPartitions("conv_id", "message", "seq", "event", "text")
            .select("conv_id", "message", "event", "role", "text")
            .mapInArrow(lambda batches: _batched(_fold(_rows(batches)), _MESSAGES),
                        "conv_id long, message long, formatted string, loss_start long, loss_stop long"))


def _digest(messages: Iterator[tuple]) -> Iterator[tuple]:
    key, started = None, False
    for conv_id, formatted, start, stop in messages:
        if conv_id != key or not started:
            if started:
                yield key, turns, all_turns.hexdigest(), loss, all_loss.hexdigest(), chars
            key, started, turns, loss, chars = conv_id, True, 0, 0, 0
            all_turns, all_loss = hashlib.sha256(), hashlib.sha256()
        for role, text in read_turns(formatted):
            all_turns.update(f"{role}\n{text}\n".encode())
            turns += 1
        if start is not None:
            trained = unescape(formatted[start:stop])
            all_loss.update(trained.encode())
            loss += len(trained)
        chars += len(formatted)
    if started:
        yield key, turns, all_turns.hexdigest(), loss, all_loss.hexdigest(), chars


def read_back(messages: DataFrame) -> DataFrame:
    """Per conversation, digests and counts of what its training text says when read again."""
    ship_library(messages.sparkSession)
    return (messages.repartition("conv_id").sortWithinPartitions("conv_id", "message")
            .select("conv_id", "formatted", "loss_start", "loss_stop")
            .mapInArrow(lambda batches: _batched(_digest(_rows(batches)), _DIGESTS),
                        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                        "formatted_chars long"))
