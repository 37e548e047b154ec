r"""Rebuild conversations from event logs and render them as training text.

A log holds events of four kinds, ordered by sequence number inside each
conversation: ``message`` begins a message, ``delta`` appends streamed text to
the last one, ``edit`` replaces the text of message number ``target`` (from 0;
null: the last), and ``regenerate`` throws away the last message's text and
begins it anew. Events that find no message are ignored.

Rendering marks each turn and escapes what looks like a mark inside a text or
role with a backslash, so that ``parse`` gives back exactly what went in:

    <turn user>
    text
    </turn>

Null roles and texts are empty; events without a kind are messages. Events with
equal sequence numbers keep all their rows, ordered by kind, role and text, nulls
first. A null conversation id is a conversation of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whose texts a model is trained on.
LEARNED_ROLE = "assistant"
_MARK = re.compile(r"\\|<(?=/?turn)")
_ROLE_MARK = re.compile(r"[\\>]|<(?=/?turn)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>\n(.*?)\n</turn>\n", re.DOTALL)


def render(messages: list[list[str]]) -> tuple[str, list[dict[str, int]]]:
    """The conversation as one text, and the spans (code points) that count for the loss."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = "<turn " + _ROLE_MARK.sub(r"\\\g<0>", role) + ">\n", _MARK.sub(r"\\\g<0>", text)
        if role == LEARNED_ROLE:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += head, body, "\n</turn>\n"
        at += len(head) + len(body) + len("\n</turn>\n")
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(_ESCAPED.sub(r"\1", role), _ESCAPED.sub(r"\1", text)) for role, text in _TURN.findall(formatted)]


def fold(messages: list[list[str]], kind: str | None, role: str | None, text: str | None, target: int | None) -> None:
    """Apply one event to the messages so far."""
    if kind is None or kind == "message":
        messages.append([role or "", text or ""])
    elif kind == "edit":
        if messages and (target is None or 0 <= target < len(messages)):
            messages[-1 if target is None else target][1] = text or ""
    elif messages and kind == "regenerate":
        messages[-1][1] = text or ""
    elif messages and kind == "delta":
        messages[-1][1] += text or ""


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``n_messages`` and ``loss_spans``.

    ``events`` has conv_id, seq, kind, role, text and target; other columns are
    ignored. Events are sorted by Spark and folded as they stream by, so a task
    holds one conversation at a time.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def batch_of(done: list[tuple], conv_id: pa.DataType) -> pa.RecordBatch:
        ids, messages = [x[0] for x in done], [render(x[1]) for x in done]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, conv_id), pa.array([x[0] for x in messages]), pa.array([len(x[1]) for x in done], pa.int64()), pa.array([x[1] for x in messages], pa.list_(span))],
            ["conv_id", "formatted", "n_messages", "loss_spans"],
        )

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, messages, begun, kind = None, [], False, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv, *event in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if begun and conv != now:
                    done.append((now, messages))
                    messages = []
                now, begun = conv, True
                fold(messages, *event)
            if done:
                yield batch_of(done, kind)
        if begun:
            yield batch_of([(now, messages)], kind)

    kind = dict(events.dtypes)["conv_id"]
    ordered = events.select("conv_id", "seq", "kind", "role", "text", "target").repartition("conv_id").sortWithinPartitions("conv_id", "seq", "kind", "role", "text", "target")
    return ordered.drop("seq").mapInArrow(folded, f"conv_id {kind}, formatted string, n_messages long, loss_spans array<struct<start: long, end: long>>")


def training_digests(formatted: DataFrame) -> DataFrame:
    """What a trainer reads back from rendered conversations: turns, learned text and sizes, as counts and SHA-256 digests."""

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = parse(text)
                learned = "".join(_ESCAPED.sub(r"\1", text[x["start"] : x["end"]]) for x in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)] if out else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = dict(formatted.dtypes)["conv_id"]
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(read_back, schema)


def message_events(conversations: DataFrame) -> DataFrame:
    """A table of whole turns (conv_id, turn, role, text) as an event log."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text", F.lit(None).cast("int").alias("target"))
