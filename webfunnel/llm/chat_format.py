"""Conversations as training text with loss flags.

A declarative template says which marks surround a turn, which role may follow
which, and which roles are learned. A finite-state machine over the roles walks
each conversation in turn order and emits text segments, each with a flag that
says whether a model is trained on it. Marks that occur inside a message are
escaped, so the formatted text can always be read back.

Turns are ordered by number, null first, then by role and text. Null roles and
texts are empty. Conversations that break the turn order are formatted all the
same; their turns out of order have ``in_order`` false. Conversations are
streamed, so their length is not bounded by memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "conv_id long, segment long, text string, loss boolean, in_order boolean"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``begin``, role, ``header_end``, text, ``end``. The first two
    characters of ``begin`` and ``end`` must be the same, here ``<|``."""

    begin: str = "<|turn|>"
    header_end: str = "\n"
    end: str = "<|end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    #: Roles that may follow each role; the empty role is the start.
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def escape(self, text: str) -> str:
        """No mark occurs in the result: a backslash parts its first two characters."""
        first = self.begin[0]
        return text.replace("\\", "\\\\").replace(first, first + "\\")

    def unescape(self, text: str) -> str:
        first = self.begin[0]
        return text.replace(first + "\\", first).replace("\\\\", "\\")


def _by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _emit(columns: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of every conversation, numbered from 0; their texts in that
    order are the formatted conversation."""
    schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("text", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, number = None, "", 0
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for conversation, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation != current:
                    current, state, number = conversation, "", 0
                in_order = role in template.follows.get(state, ())
                state = role
                header = template.begin + template.escape(role) + template.header_end
                for piece, loss in ((header, False), (template.escape(text), role in template.learned), (template.end, False)):
                    for column, value in zip(out, (conversation, number, piece, loss, in_order)):
                        column.append(value)
                    number += 1
            yield _emit(out, schema)

    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return _by_conversation(rows, "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(emit, SEGMENTS)


def conversation_digests(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back: the turns found in the text alone,
    and the text under the loss flags, each as a SHA-256 digest."""
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
         ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())]
    )

    class Reader:
        def __init__(self, conversation: int):
            self.conversation, self.rest, self.turns, self.loss_chars, self.chars, self.in_order = conversation, "", 0, 0, 0, True
            self.all, self.loss = hashlib.sha256(), hashlib.sha256()

        def add(self, text: str, loss: bool, in_order: bool) -> None:
            self.chars += len(text)
            self.in_order &= in_order
            if loss:
                plain = template.unescape(text)
                self.loss_chars += len(plain)
                self.loss.update(plain.encode())
            self.rest += text
            while template.end in text and template.end in self.rest:
                turn, _, self.rest = self.rest.partition(template.end)
                role, _, message = turn.removeprefix(template.begin).partition(template.header_end)
                role = template.unescape(role)
                self.all.update(f"{role}\n{template.unescape(message)}\n".encode())
                self.turns += 1

        def row(self) -> tuple:
            return (self.conversation, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.in_order)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conversation, text, loss, in_order in zip(*(c.to_pylist() for c in batch.columns)):
                if reader is None or conversation != reader.conversation:
                    if reader:
                        done.append(reader.row())
                    reader = Reader(conversation)
                reader.add(text, loss, in_order)
            if done:
                yield _emit(list(zip(*done)), schema)
        if reader:
            yield _emit(list(zip(reader.row())), schema)

    return _by_conversation(segments, "segment").select("conv_id", "text", "loss", "in_order").mapInArrow(read, DIGESTS)
