"""Conversations rebuilt from event logs and rendered for training.

An event log holds what a chat service stored: whole messages, streamed pieces, edits and
regenerations. Events are gathered by conversation, sorted by sequence and folded into the final
messages, which a template then renders. The loss mask covers what the assistant said.

Strings that a chat template gives a meaning are escaped inside texts by an invisible character
after their first one. A string that has such characters already gets one more, so unescaping gives
every text back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
CONTROL_STRINGS = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
TRAINED_ROLE = "assistant"
_JOINER = "\u2060"
_CONTROL = re.compile("|".join(f"(?<={re.escape(c[0])}){_JOINER}*(?={re.escape(c[1:])})" for c in CONTROL_STRINGS))
_TURN = re.compile(f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)

EVENT_KINDS = ("message", "delta", "edit", "regenerate")


class Message(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    """The text without any control string."""
    if "<" not in text and "[" not in text:  # every control string starts with one of them
        return text
    return _CONTROL.sub(lambda found: found[0] + _JOINER, text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    if _JOINER not in text:
        return text
    return _CONTROL.sub(lambda found: found[0][1:], text)


def fold(events: Iterable[dict]) -> list[Message]:
    """Final messages after events in sequence.

    message: a message with its text; delta: text added to it (a first delta begins it); edit: its
    text replaced; regenerate: its text dropped, for deltas to come. Messages keep the order in
    which they began. Unknown kinds are an error.
    """
    roles: dict[int, str] = {}
    texts: dict[int, list[str]] = {}
    for event in events:
        key, text = event["message"], event["text"] or ""
        if event["kind"] not in EVENT_KINDS:
            raise ValueError(f"unknown kind of event: {event['kind']}")
        if event["role"] is not None or key not in roles:
            roles[key] = event["role"] or ""
        if event["kind"] == "delta":
            texts.setdefault(key, []).append(text)
        else:
            texts[key] = [] if event["kind"] == "regenerate" else [text]
    return [Message(roles[key], "".join(parts)) for key, parts in texts.items()]


def render(messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of characters under the loss mask."""
    parts, mask, at = [], [], 0
    for message in messages:
        head, text = f"{START}{quote(message.role)}\n", escape(message.text)
        if message.role == TRAINED_ROLE:
            mask.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END, "\n"]
        at += len(head) + len(text) + len(END) + 1
    return "".join(parts), mask


def parse(formatted: str) -> list[Message]:
    """The messages of a formatted conversation."""
    return [Message(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _render_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            one = batch.slice(i, 1)
            text, mask = render(fold(one.column("events")[0].as_py()))
            yield pa.RecordBatch.from_arrays(
                [one.column("conv_id"), pa.array([text]), pa.array([[a for a, _ in mask]], pa.list_(pa.int64())),
                 pa.array([[b for _, b in mask]], pa.list_(pa.int64()))],
                names=["conv_id", "formatted", "loss_starts", "loss_ends"])


def format_conversations(events: DataFrame) -> DataFrame:
    """Rendered conversations: conv_id, formatted, loss_starts, loss_ends (characters).

    ``events`` has conv_id, seq, message (number of the message within its conversation), kind,
    role and text. Null texts and roles are empty. Events at one seq are taken in the order of
    message, kind, role and text. Events without a conv_id form one conversation.
    """
    kind = dict(events.dtypes)["conv_id"]
    event = F.struct("seq", "message", "kind", "role", "text")
    logs = events.groupBy("conv_id").agg(F.array_sort(F.collect_list(event)).alias("events"))
    return logs.mapInArrow(_render_all, f"conv_id {kind}, formatted string, loss_starts array<long>, loss_ends array<long>")


def stored_turns(conversations: DataFrame) -> DataFrame:
    """Events of a table with one finished message in each row: conv_id, turn, role, text.

    Messages follow each other by turn, those without one last. Rows that repeat a turn are
    messages of their own, in the order of role and text.
    """
    rows = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text"))).alias("rows"))
    row = F.col("row")
    return (rows.select("conv_id", F.posexplode("rows").alias("seq", "row"))
            .select("conv_id", "seq", F.col("seq").alias("message"), F.lit("message").alias("kind"), row["role"].alias("role"), row["text"].alias("text")))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    for batch in batches:
        rows = []
        for row in batch.select(["formatted", "loss_starts", "loss_ends"]).to_pylist():
            text = row["formatted"]
            turns = parse(text)
            learnt = "".join(unescape(text[a:b]) for a, b in zip(row["loss_starts"], row["loss_ends"]))
            said = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
            rows.append((len(turns), sha256(said.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest(), len(text)))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *(pa.array(c, pa.string() if k in (1, 3) else pa.int64()) for k, c in enumerate(columns))],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation gives when it is read back: counts and digests."""
    kind = dict(conversations.dtypes)["conv_id"]
    return format_conversations(stored_turns(conversations)).mapInArrow(
        _digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
