"""Rebuild conversations from an event log and format them for training.

A log row is one event of a conversation: ``delta`` adds streamed text to a
message, ``edit`` replaces its text, and ``regenerate`` discards its text so
that the deltas after it make a new one. Folding a conversation's events in
sequence gives its final messages, which are rendered with a turn template.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import SLICE_BYTES, map_slices

#: Opening and closing marks of a turn by role; other roles are named in their mark.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("[SYS]", "[/SYS]")}
OTHER = ("[ROLE={}]", "[/ROLE]")

_TAIL = r"\\*(?:/?INST\]|/?SYS\]|/?s>|ROLE=|/ROLE\])"
_ESCAPE = re.compile(rf"(?<=[\[<])(?={_TAIL})")
_UNESCAPE = re.compile(rf"(?<=[\[<])\\(?={_TAIL})")
_TURN = re.compile(
    r"(?:\[INST\] (?P<user>.*?) \[/INST\]|<s> (?P<assistant>.*?) </s>|\[SYS\] (?P<system>.*?) \[/SYS\]"
    r"|\[ROLE=(?P<role>[^\]]*)\] (?P<other>.*?) \[/ROLE\])",
    re.DOTALL,
)


def escape(text: str) -> str:
    """Put a backslash into every control string, so that it is ordinary text; all else stays."""
    return _ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


def fold(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Final (role, text) of every message, from (event, message, role, text) in sequence."""
    parts: dict = {}
    roles: dict = {}
    for event, message, role, text in events:
        if event in ("edit", "regenerate") or message not in parts:
            parts[message] = []
        if event != "regenerate":
            parts[message].append(text or "")
        if role is not None or message not in roles:
            roles[message] = role or ""
    order = sorted(parts, key=lambda m: (m is not None, m or 0))
    return [(roles[m], "".join(parts[m])) for m in order]


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The formatted conversation and the character spans that training learns from."""
    out, spans, at = [], [], 0
    for role, text in messages:
        opening, closing = MARKS.get(role) or (OTHER[0].format(quote(role, safe="")), OTHER[1])
        body = escape(text)
        if role == "assistant":
            start = at + len(opening) + 1
            spans.append({"start": start, "end": start + len(body)})
        out.append(f"{opening} {body} {closing}")
        at += len(out[-1])
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for m in _TURN.finditer(formatted):
        role = unquote(m["role"]) if m["role"] is not None else m.lastgroup
        turns.append((role, unescape(m[m.lastgroup])))
    return turns


def format_conversations(log: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation of a log: its key, ``formatted`` and ``loss_spans``.

    The log has the columns ``seq``, ``event``, ``message`` (the message's
    place in the conversation), ``role`` and ``text``; others are ignored. It
    is partitioned by conversation and sorted by ``seq`` (ties by the other
    columns), then folded as a stream, so a task holds one conversation at a
    time. Null texts are empty, a null role keeps the message's earlier one,
    rows with a null key form one conversation, and an empty log has none.
    """
    fields = ["seq", "message", "event", "role", "text"]
    rows = log.select(F.col(f"`{conversation}`").alias("key"), *fields)
    kind = rows.schema["key"].dataType.simpleString()
    ordered = rows.repartition("key").sortWithinPartitions("key", *fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, done, size = None, [], 0
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

        def conversations() -> Iterator[tuple]:
            nonlocal schema
            key, events = None, []
            for batch in batches:
                schema = schema or pa.schema([("key", batch.schema.field("key").type), ("formatted", pa.string()), ("loss_spans", spans)])
                columns = [batch.column(c).to_pylist() for c in ("key", "event", "message", "role", "text")]
                for new, *event in zip(*columns, strict=True):
                    if events and new != key:
                        yield key, *render(fold(events))
                        events = []
                    key = new
                    events.append(event)
            if events:
                yield key, *render(fold(events))

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in done], schema)

        for row in conversations():
            done.append(row)
            size += len(row[1])
            if size > SLICE_BYTES:
                yield out()
                done, size = [], 0
        if done:
            yield out()

    made = ordered.mapInArrow(run, f"key {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")
    return made.withColumnRenamed("key", conversation)


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text of each) and ``loss_text``, read from the formatted text and its spans.

    ``loss_text`` joins the unescaped text of all spans. A null text has no
    turns, and null spans cover nothing.
    """

    def read(rows: list[dict]) -> list[list]:
        turns = [[{"role": r, "text": t} for r, t in parse(x["formatted"] or "")] for x in rows]
        learnt = ["".join(unescape(x["formatted"][s["start"] : s["end"]]) for s in x["loss_spans"] or []) for x in rows]
        return [turns, learnt]

    return map_slices(
        formatted, F.struct("formatted", "loss_spans"),
        "turns array<struct<role: string, text: string>>, loss_text string", lambda: read,
    )
