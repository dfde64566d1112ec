"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation has at most one system turn, in front, then pairs of a
user and an assistant turn. Rows of a conversation arrive in order, batch by
batch. For each turn that the conversation could stand at, a task keeps the cost
of the best way there and one byte for each row, from which the edits are read
at the end. These bytes and the rows themselves go to a temporary file if a
conversation is very long.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: Extra cost of a truncated turn that stays.
TRUNCATED = 5
#: Bytes of a conversation's trail, or of its waiting rows, held in memory.
HELD_BYTES = 32 << 20
#: Rows that a task sends on at once.
ROWS_PER_BATCH = 5000

#: Where a conversation can stand: nothing said yet, or after a turn of this role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SPOKEN = {USER: "user", ASSISTANT: "assistant"}
NEXT = (USER, USER, ASSISTANT, USER)
COMPLETE = (NOTHING, ASSISTANT)

EDITS = "place long, edit string, fault string, turn string, role_before string, role string, text string"


def _steps() -> dict[tuple[str, str | None], list[tuple[int, int, int, str]]]:
    """For a role's initial and a fault: ``(cost, from, to, edits)`` of every way to take such a row."""
    ways = {}
    for initial, fault in product("sua?", (None, "truncated", "blank", "duplicate")):
        best = {}
        for start, inserts in product(range(4), range(3)):
            at = start
            for _ in range(inserts):
                at = NEXT[at]
            stays = TRUNCATED if fault == "truncated" else 0
            options = [(DELETE, at, "D")]
            if fault in (None, "truncated"):
                options.append((REROLE + stays, NEXT[at], "R"))
                if initial == "s" and at == NOTHING:
                    options.append((KEEP + stays, SYSTEM, "K"))
                elif NEXT[at] in SPOKEN and initial == SPOKEN[NEXT[at]][0]:
                    options.append((KEEP + stays, NEXT[at], "K"))
            for cost, end, edit in options:
                way = (INSERT * inserts + cost, "I" * inserts + edit)
                best[start, end] = min(best.get((start, end), way), way)
        ways[initial, fault] = [(cost, start, end, edits) for (start, end), (cost, edits) in best.items()]
    return ways


_WAYS = _steps()
_EDITS = sorted({edits for ways in _WAYS.values() for *_, edits in ways})


class Trail:
    """The best way to each standing of one conversation, row by row.

    Ways of equal cost go by the letters of their edits. No such way is the
    start of another, as only an insertion adds letters without taking a row, so
    their order never changes later and a rank stands for all letters so far.
    """

    def __init__(self):
        self.best = {NOTHING: (0, 0)}
        self.rows = 0
        self.file = tempfile.SpooledTemporaryFile(HELD_BYTES)

    def take(self, role: str, fault: str | None) -> None:
        reached: dict[int, tuple] = {}
        for cost, start, end, edits in _WAYS[role[:1] if role[:1] in ("s", "u", "a") else "?", fault]:
            if start in self.best:
                so_far, rank = self.best[start]
                way = (so_far + cost, rank, edits, start)
                if end not in reached or way < reached[end]:
                    reached[end] = way
        ranks = {way: rank for rank, way in enumerate(sorted(reached, key=lambda end: reached[end][1:3]))}
        self.best = {end: (way[0], ranks[end]) for end, way in reached.items()}
        self.file.write(bytes(_EDITS.index(reached[end][2]) * 4 + reached[end][3] if end in reached else 0 for end in range(4)))
        self.rows += 1

    def edits(self) -> tuple[np.ndarray, str]:
        """For each row, which of ``_EDITS`` it gets; and the insertions at the end."""
        ends = []
        for start, (cost, rank) in self.best.items():
            at, inserts = start, 0
            while at not in COMPLETE:
                at, inserts = NEXT[at], inserts + 1
            ends.append((cost + INSERT * inserts, rank, "I" * inserts, start))
        _, _, last, at = min(ends)
        self.file.seek(0)
        if 4 * self.rows > HELD_BYTES:
            steps = np.memmap(self.file, np.uint8, "r+", shape=(self.rows, 4))
        else:
            steps = np.frombuffer(bytearray(self.file.read()), np.uint8).reshape(self.rows, 4)
        for row in range(self.rows - 1, -1, -1):
            step = int(steps[row, at])
            steps[row, 0], at = step >> 2, step & 3
        return steps[:, 0], last


class Waiting:
    """Rows of a conversation until its edits are known."""

    def __init__(self):
        self.file, self.lists = tempfile.SpooledTemporaryFile(HELD_BYTES), 0

    def add(self, rows: list[tuple]) -> None:
        pickle.dump(rows, self.file)
        self.lists += 1

    def __iter__(self) -> Iterator[tuple]:
        self.file.seek(0)
        for _ in range(self.lists):
            yield from pickle.load(self.file)


def _repaired(conv: str | None, rows: Iterator[tuple], trail: Trail) -> Iterator[tuple]:
    edits, last = trail.edits()
    at, place = NOTHING, 0
    for number, (turn, role, text, fault) in zip(edits, rows):
        for edit in _EDITS[number]:
            if edit == "I":
                at = NEXT[at]
                yield conv, place, edit, None, None, None, SPOKEN[at], ""
            elif edit == "D":
                yield conv, place, edit, fault, turn, role, None, text
            else:
                at = SYSTEM if edit == "K" and role[:1] == "s" else NEXT[at]
                yield conv, place, edit, fault, turn, role, role if edit == "K" else SPOKEN[at], text
            place += 1
    for _ in last:
        at = NEXT[at]
        yield conv, place, "I", None, None, None, SPOKEN[at], ""
        place += 1


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    conv, trail, waiting = None, None, None
    for batch in batches:
        names = batch["conv"].to_numpy(object)
        starts = np.flatnonzero(np.append(True, names[1:] != names[:-1])).tolist() if len(names) else []
        columns = [batch[c].tolist() for c in ("turn", "role", "text", "fault")]
        for start, stop in zip(starts, [*starts[1:], len(names)]):
            if trail is None or names[start] != conv:
                if trail is not None:
                    yield from _repaired(conv, waiting, trail)
                conv, trail, waiting = names[start], Trail(), Waiting()
            rows = list(zip(*(column[start:stop] for column in columns)))
            for _, role, _, fault in rows:
                trail.take(role, fault)
            waiting.add(rows)
    if trail is not None:
        yield from _repaired(conv, waiting, trail)


def _frames(rows: Iterator[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pd.DataFrame(held, columns=names, dtype=object)
            held = []
    yield pd.DataFrame(held, columns=names, dtype=object)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _edited(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    written = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r"))
    fault = (
        F.when(written == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    ordered = rows.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault") == "duplicate")
    # Ids travel as text, since pandas would turn whole numbers with nulls into fractions.
    ordered = ordered.select(F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("string").alias("turn"), "role", "text", "fault")
    schema = f"conv string, {EDITS}"
    return ordered.mapInPandas(lambda batches: _frames(_repair(batches), _names(schema)), schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that put each conversation of ``turns (conv_id, turn, role, text)`` in order.

    Per conversation the ``edit`` at each ``place``: ``K`` keeps a row, ``R``
    gives it another ``role``, ``D`` deletes it and ``I`` inserts an empty turn.
    Roles go by their first letter. ``fault`` is ``blank`` (no character but
    white space), ``duplicate`` (role and text of an earlier row) or
    ``truncated`` (the last one isn't ``.``, ``!`` or ``?``); the first two are
    always deleted. Of equally cheap edits, the first in alphabetical order are
    taken. ``role_before`` is the role as it was; rows with a null ``role`` are
    the deleted ones.

    Rows go by turn, nulls first, then role and text. A null role or text counts
    as a space. Rows without a conversation id form one conversation. Other
    columns are left out, and an empty table gives no rows.
    """
    kind = dict(turns.dtypes)["conv_id"]
    edited = _edited(turns)
    return edited.select(F.col("conv").cast(kind).alias("conv_id"), *(F.col(c) for c in edited.columns[1:])).withColumn("turn", F.col("turn").cast("long"))


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _reported(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """One row for each conversation; rows come in order."""
    conv, found = None, None

    def finished() -> tuple:
        gaps = int(found["turn"]) - found["first"] + 1 - found["turns"] if found["turn"] is not None else 0
        return (conv, gaps, *(found[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")), found["audit"].decode(), found["digest"].hexdigest())

    for batch in batches:
        for name, _, edit, fault, turn, before, role, text in zip(*(batch[c].tolist() for c in batch.columns)):
            if found is None or name != conv:
                if found is not None:
                    yield finished()
                conv = name
                found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns", "first"), 0)
                found |= {"turn": None, "before": None, "audit": bytearray(), "digest": hashlib.sha256(), "said": False}
            found["audit"] += edit.encode()
            found["cost"] += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if fault:
                found[fault] += 1
                found["cost"] += TRUNCATED if fault == "truncated" and edit != "D" else 0
            if edit != "I":
                found["illegal"] += found["before"] is not None and found["before"] + before[:1] not in ("su", "ua", "au")
                found["before"] = before[:1]
                if turn is not None and turn != found["turn"]:
                    found["first"] = int(turn) if found["turn"] is None else found["first"]
                    found["turn"], found["turns"] = turn, found["turns"] + 1
            if edit != "D":
                found["digest"].update(f"{chr(10) if found['said'] else ''}{role}:{text}".encode())
                found["said"] = True
    if found is not None:
        yield finished()


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, read from its edits as they are made.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faulty rows, ``illegal`` neighbours whose roles can't
    follow each other. ``cost`` and ``audit`` are those of the edits, and
    ``repaired_sha256`` covers ``role:text`` of the repaired turns, one a line.
    """
    kind = dict(turns.dtypes)["conv_id"]
    schema = f"conv string, {REPORT}"
    # Edits of a conversation reach the same task in order, as nothing stands between the two steps.
    report = _edited(turns).mapInPandas(lambda batches: _frames(_reported(batches), _names(schema)), schema)
    return report.select(F.col("conv").cast(kind).alias("conv_id"), *_names(REPORT))
