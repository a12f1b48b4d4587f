"""Format conversations of typed content parts as training text with a loss mask.

A message holds text, image, audio and document parts.  A visitor flattens them
in order: text is escaped, an attachment becomes a numbered placeholder, and its
reference is recorded with the tokens that the placeholder will expand to.

The template marks turns with control strings::

    <|turn:ROLE|>CONTENT<|end|>

Within a role or a text, a backslash precedes every ``<``, ``|`` and backslash, so a
control string never arises from what somebody wrote, and :func:`read` restores the
conversation exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, ROLE_END, CLOSE = "<|turn:", "|>", "<|end|>"
TRAINED_ROLE = "assistant"

#: Tokens of an attachment: by image tile, second of audio, or document page.
IMAGE_TILE_PIXELS, TOKENS_PER_TILE = 448, 256
TOKENS_PER_SECOND, TOKENS_PER_PAGE = 25, 1024

PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED_TYPE = (
    "struct<text:string,loss_spans:array<struct<start:int,stop:int>>,"
    "attachments:array<struct<type:string,uri:string,turn:int,tokens:int>>,expanded_tokens:bigint>"
)

_SPECIAL = re.compile(r"[<\\|]")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<\|turn:((?:[^\\|]++|\\.)*+)\|>((?:[^<\\]++|\\.|<\|(?:image|audio|document):\d+\|>)*+)<\|end\|>", re.S)


def escape(text: str) -> str:
    """Write a text so that it contains no control string."""
    return _SPECIAL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


class Attachment(NamedTuple):
    """What a placeholder stands for."""

    type: str
    uri: str | None
    turn: int
    tokens: int


class PartVisitor:
    """Flattens content parts into text, and keeps a record of the attachments."""

    def __init__(self) -> None:
        self.attachments: list[Attachment] = []

    def visit(self, part: dict, turn: int) -> str:
        """The text of one part; a part of unknown type counts as its text."""
        visitor = getattr(self, f"visit_{part.get('type')}", self.visit_text)
        return visitor(part, turn)

    def visit_text(self, part: dict, turn: int) -> str:
        return escape(part.get("text") or "")

    def visit_image(self, part: dict, turn: int) -> str:
        tiles = ceil((part.get("width") or 1) / IMAGE_TILE_PIXELS) * ceil((part.get("height") or 1) / IMAGE_TILE_PIXELS)
        return self._attach(part, turn, tiles * TOKENS_PER_TILE)

    def visit_audio(self, part: dict, turn: int) -> str:
        return self._attach(part, turn, ceil((part.get("seconds") or 0) * TOKENS_PER_SECOND))

    def visit_document(self, part: dict, turn: int) -> str:
        return self._attach(part, turn, (part.get("pages") or 1) * TOKENS_PER_PAGE)

    def _attach(self, part: dict, turn: int, tokens: int) -> str:
        self.attachments.append(Attachment(part["type"], part.get("uri"), turn, tokens))
        return f"<|{part['type']}:{len(self.attachments) - 1}|>"


def format_messages(messages: list[dict]) -> dict:
    """Format messages with ``role`` and ``parts``, in the order given.

    The loss covers the content of the assistant's turns, not the marks around it.
    """
    visitor, pieces, spans, size = PartVisitor(), [], [], 0
    for turn, message in enumerate(messages):
        role = message["role"] or ""
        content = "".join(visitor.visit(part, turn) for part in message["parts"] or [] if part)
        start = size + len(OPEN) + len(escape(role)) + len(ROLE_END)
        pieces += [OPEN, escape(role), ROLE_END, content, CLOSE]
        if role == TRAINED_ROLE:
            spans.append({"start": start, "stop": start + len(content)})
        size = start + len(content) + len(CLOSE)
    return {
        "text": "".join(pieces),
        "loss_spans": spans,
        "attachments": [a._asdict() for a in visitor.attachments],
        "expanded_tokens": sum(a.tokens for a in visitor.attachments),
    }


def read(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation, placeholders as they are."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if found is None:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def format_conversations(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts"
) -> DataFrame:
    """One row per conversation: its id and ``formatted`` (:data:`FORMATTED_TYPE`).

    Messages are ordered by turn, those without a turn last; equal turns by role
    and content.  Null roles and parts are empty; rows without an id form one
    conversation, and repeated rows stay repeated.  A formatted conversation is
    one training example, so it has to fit in one row.
    """

    spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    attachment = pa.struct([("type", pa.string()), ("uri", pa.string()), ("turn", pa.int32()), ("tokens", pa.int32())])
    kind = pa.struct([("text", pa.string()), ("loss_spans", spans), ("attachments", pa.list_(attachment)), ("expanded_tokens", pa.int64())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted = pa.array((format_messages(value.as_py()) for value in batch.column(1)), kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), formatted], [conversation, "formatted"])

    message = F.struct(
        F.col(turn).isNull().alias("unplaced"), F.col(turn).alias("turn"), F.col(role).cast("string").alias("role"), F.col(parts).alias("parts")
    )
    grouped = messages.groupBy(F.col(conversation).alias(conversation)).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    # Not a function in a select: Spark would call that again for each field read from its result.
    schema = T.StructType([grouped.schema[conversation], *T.StructType.fromDDL(f"formatted {FORMATTED_TYPE}")])
    return grouped.mapInArrow(render, schema)


def text_part(text: str | Column) -> Column:
    """A text column as a list of one text part."""
    text = F.col(text) if isinstance(text, str) else text
    rest = [F.lit(None).cast(t).alias(n) for n, t in (f.split(":") for f in PART_TYPE[7:-1].split(",")[2:])]
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"), *rest))


def loss_text(text: str, spans: list[dict]) -> str:
    """The part of a formatted conversation under the loss mask, unescaped."""
    return unescape("".join(text[span["start"] : span["stop"]] for span in spans))
