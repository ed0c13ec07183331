"""Training texts from chat logs: events folded into final messages, rendered with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What an event does to its message's text: adds to it, replaces it, or discards it for a new attempt.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
TAUGHT = "assistant"  # the role whose texts a model learns to write
LONGEST = 1 << 20  # characters from which a conversation goes on in a further row
#: A turn is ``### role: text``, a line break, ``</turn>`` and another line break. In a text, one backslash goes before
#: each marker and the backslashes that it already has; a true marker never has one, as a space or line break precedes it.
MARKERS = re.compile(r"\\*(?:### |</turn>)")
ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")
TURN = re.compile(r"### ([^:]*): (.*?)\n</turn>\n", re.DOTALL)
ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}  # types that ids may have
PIECES = "conv_id {0}, turn {1}, message {2}, text string, loss array<struct<start:int,end:int>>"


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A rendered turn, and where its text starts and ends there."""
    head, body = f"### {quote(role, safe='')}: ", MARKERS.sub(lambda m: "\\" + m[0], text)
    return f"{head}{body}\n</turn>\n", len(head), len(head) + len(body)


def read_turns(rendered: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation."""
    for m in TURN.finditer(rendered):
        yield unquote(m[1]), unescape(m[2])


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def _rows(it: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in it:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of ``most`` rows, or fewer with about ``LONGEST`` characters of text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == most or chars >= LONGEST:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _messages(events: Iterator[tuple]) -> Iterator[tuple]:
    """Conversation, turn, message, role and final text of each message, from its events in order."""
    for place, of_message in groupby(events, itemgetter(0, 1, 2)):
        role, parts = "", []
        for *_, kind, speaker, text in of_message:
            role = role if speaker is None else speaker
            if kind != DELTA:
                parts.clear()
            if kind != REGENERATE and text:
                parts.append(text)
        yield *place, role, "".join(parts)


def render(events: DataFrame) -> DataFrame:
    """Rebuild conversations from their event logs and render them.

    ``events``: ``conv_id``, ``turn`` (orders messages), ``message`` (tells apart messages of the same turn, which follow each other in
    its order), ``seq`` (orders a message's events), ``kind`` (``delta``, ``edit`` or ``regenerate``), ``role`` and ``text``; other columns
    are ignored. Null texts count as empty. A message's role is the last one given, empty if none is. Null ids are ids like others; an event that is
    logged twice applies twice.

    Returns one row for each conversation, with the ``turn`` and ``message`` it begins with, its ``text`` and ``loss``: the places (code points,
    end exclusive) of the texts to learn. Events are dealt by ranges of messages and folded as they stream by, so a task holds one message and one row at a
    time. A conversation that is very long, or lies in two ranges, goes on in further rows, in the order of ``turn`` and ``message``.
    """

    def pieces(events: Iterator[tuple]) -> Iterator[tuple]:
        for _, messages in groupby(_messages(events), itemgetter(0)):
            first, texts, loss, at = (), [], [], 0
            for *place, role, text in messages:
                if at >= LONGEST:
                    yield *first, "".join(texts), loss
                    first, texts, loss, at = (), [], [], 0
                turn, start, end = render_turn(role, text)
                first = first or tuple(place)
                texts.append(turn)
                if role == TAUGHT:
                    loss.append({"start": at + start, "end": at + end})
                at += len(turn)
            yield *first, "".join(texts), loss

    place = ["conv_id", "turn", "message"]
    rows = events.select(*place, "kind", F.col("role").cast("string"), F.col("text").cast("string"), "seq")
    types = [rows.schema[c].dataType.simpleString() for c in place]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([*((c, ARROW[t]) for c, t in zip(place, types)), ("text", pa.string()), ("loss", spans)])
    dealt = rows.repartitionByRange(*place).sortWithinPartitions(*place, "seq").drop("seq")
    return dealt.mapInArrow(lambda it: _batches(pieces(_rows(it)), schema), PIECES.format(*types))


def read_back(rendered: DataFrame) -> DataFrame:
    """What rendered conversations hold, read from their texts: a record to compare with the logs.

    Per conversation: ``n_turns``; ``turns_sha256`` of role, line break, text and line break of each turn; ``loss_chars`` and ``loss_sha256`` of
    the texts to learn, one after the other; ``formatted_chars``. Rows stream by in order, however many a conversation has.
    """

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, pieces in groupby(rows, itemgetter(0)):
            turns, taught, n, learnt, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, loss in pieces:
                chars += len(text)
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n += 1
                for span in loss:
                    said = unescape(text[span["start"] : span["end"]])
                    taught.update(said.encode())
                    learnt += len(said)
            yield conv, n, turns.hexdigest(), learnt, taught.hexdigest(), chars

    key = rendered.schema["conv_id"].dataType.simpleString()
    names = {"conv_id": key, "n_turns": "bigint", "turns_sha256": "string", "loss_chars": "bigint", "loss_sha256": "string", "formatted_chars": "bigint"}
    schema = pa.schema([(name, ARROW[t]) for name, t in names.items()])
    dealt = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message").select("conv_id", "text", "loss")
    return dealt.mapInArrow(lambda it: _batches(digests(_rows(it)), schema), ", ".join(f"{name} {t}" for name, t in names.items()))
