"""Conversations as marked-up text for training, with a loss flag for each segment.

A declarative template says how a turn of each role opens and closes. A
finite-state machine walks over the roles of a conversation, checks their order
and emits text segments; only what the assistant says counts for the loss.
Control strings inside texts are escaped, and ``read_back`` restores them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Segments that a task sends on at once.
ROWS_PER_BATCH = 2000

SEGMENTS = "conv_id long, segment long, kind string, role string, text string, loss boolean, valid boolean"
SEGMENT_NAMES = [column.split()[0] for column in SEGMENTS.split(", ")]


@dataclass(frozen=True)
class Template:
    """How turns are marked, which roles may follow each other, and which ones are learned."""

    opening: dict[str, str] = field(default_factory=lambda: {"system": "<<SYS>> ", "user": "<s>[INST] ", "assistant": " "})
    closing: dict[str, str] = field(default_factory=lambda: {"system": " <</SYS>>\n", "user": " [/INST]", "assistant": " </s>\n"})
    #: Roles that have no marks of their own are named in these.
    other: tuple[str, str] = ("<<ROLE>> ", " <</ROLE>>\n")
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    last: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)
    #: Every control string starts with one of these; a text's own get the escape in front.
    control: str = "<["
    escape: str = "\\"

    def escaped(self, text: str) -> str:
        return re.sub(f"([{re.escape(self.control + self.escape)}])", lambda m: self.escape + m[1], text)

    def plain(self, text: str) -> str:
        return re.sub(f"{re.escape(self.escape)}(.)", r"\1", text, flags=re.DOTALL)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded length."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments of every conversation of ``turns (conv_id, turn, role, text)``, in order.

    A turn gives an ``open``, a ``text`` and a ``close`` segment, and a
    conversation ends with an empty ``end`` segment whose ``valid`` says whether
    its roles kept the template's order; on others ``valid`` tells this so far.
    Turns go by ``turn``, then role and text, nulls first. A null text or role is
    empty. Repeated rows are turns of their own. The segments of a conversation
    are neighbours in one partition; a task streams over them and never holds a
    whole conversation.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("segment", pa.int64()), ("kind", pa.string()), ("role", pa.string()), ("text", pa.string()), ("loss", pa.bool_()), ("valid", pa.bool_())]
    )

    def walk(rows: Iterator[tuple]) -> Iterator[tuple]:
        conv, state, valid, at = None, None, True, 0
        for conv_id, role, text in rows:
            if state is None or conv_id != conv:
                if state is not None:
                    yield conv, at, "end", "", "", False, valid and state in template.last
                conv, state, valid, at = conv_id, "", True, 0
            valid = valid and role in template.follows.get(state, ())
            opening, closing = template.opening.get(role), template.closing.get(role)
            if opening is None or closing is None:
                opening, closing = template.other[0] + template.escaped(role) + "\n", template.other[1]
            yield conv, at, "open", role, opening, False, valid
            yield conv, at + 1, "text", role, template.escaped(text), role in template.learned, valid
            yield conv, at + 2, "close", role, closing, False, valid
            state, at = role, at + 3
        if state is not None:
            yield conv, at, "end", "", "", False, valid and state in template.last

    ordered = turns.select(
        F.col("conv_id").cast("long"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(lambda batches: _batches(walk(_rows(batches)), schema), SEGMENTS)


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """A digest of each conversation, restored from the output of :func:`format_conversations`.

    ``turns_sha256`` covers role and unescaped text of every turn, each with a
    line feed after it; ``loss_sha256`` the unescaped text under the loss flag.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
    schema = pa.schema([(n, pa.string() if "sha" in n else pa.bool_() if n == "valid" else pa.int64()) for n in names])
    roles = {opening: role for role, opening in template.opening.items()}

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        n_turns, loss_chars, chars, role = 0, 0, 0, ""
        turns, loss = hashlib.sha256(), hashlib.sha256()
        for conv_id, kind, text, learned, valid in rows:
            chars += len(text)
            if kind == "open":
                role = roles[text] if text in roles else template.plain(text[len(template.other[0]) : -1])
            elif kind == "text":
                plain = template.plain(text)
                turns.update(f"{role}\n{plain}\n".encode())
                n_turns += 1
                if learned:
                    loss.update(plain.encode())
                    loss_chars += len(plain)
            elif kind == "end":
                yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, valid
                n_turns, loss_chars, chars = 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()

    read = segments.select("conv_id", "kind", "text", "loss", "valid")
    types = ", ".join(f"{n} {'string' if 'sha' in n else 'boolean' if n == 'valid' else 'long'}" for n in names)
    return read.mapInArrow(lambda batches: _batches(digest(_rows(batches)), schema), types)
