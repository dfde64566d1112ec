"""Pack token sequences of documents into training sequences of a fixed length.

Each partition packs its own pieces by best fit, longest first. Nearly full
sequences are final. The underfull rest of neighbouring partitions is merged
level by level, with whole sequences as the items of the next best fit.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medsupply.llm.storage import saved
from medsupply.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
#: Partitions or merged groups whose underfull sequences meet in one task.
FAN_IN = 32
#: Underfull sequences that a group hands on. Two sequences fit together only if one is half empty, and best fit leaves
#: at most one of those in a group. So ``FAN_IN`` groups need as many partners at most, and the emptiest serve best:
#: these few offer all merges that can still happen, and the others are final as they are.
HANDED_ON = 2 * FAN_IN

PIECE = "piece int, start long, length long, ids_crc32 long, ids binary, bin long, offset long, partition long"
PIECE_NAMES = [column.split()[0] for column in PIECE.split(", ")]


class BestFit:
    """Puts items where they leave the least room. Bins stay open for later calls."""

    def __init__(self, size: int):
        self.size, self.used = size, 0
        self.room: list[tuple[int, int]] = []

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bin and offset of each item; the longest are placed first."""
        bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for i in np.argsort(-lengths, kind="stable").tolist():
            need = int(lengths[i])
            at = bisect_left(self.room, (need, -1))
            if at < len(self.room):
                left, bins[i] = self.room.pop(at)
            else:
                left, bins[i], self.used = self.size, self.used, self.used + 1
            offsets[i] = self.size - left
            if left > need:
                insort(self.room, (left - need, int(bins[i])))
        return bins, offsets


def _packed_locally(docs: DataFrame, tokenizer: str, text_col: str, end_id: int, size: int, names_are_tokens: bool) -> DataFrame:
    names = docs.columns
    text_at = names.index(text_col)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        open_bins = BestFit(size)
        for batch in batches:
            rows, pieces = [], []
            for row, ids in enumerate(encoder(tokenizer, names_are_tokens).encode(batch.column(text_at))):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % size or size, total + 1, size)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * start : 4 * stop]
                    rows.append(row)
                    pieces.append((piece, start, stop - start, zlib.crc32(part), part))
            lengths = np.array([p[2] for p in pieces], np.int64)
            bins, offsets = open_bins.place(lengths)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array([p[k] for p in pieces], kind) for k, kind in enumerate(kinds)]
            columns += [pa.array((partition << 32) + bins), pa.array(offsets), pa.array(np.full(len(rows), partition, np.int64))]
            kept = [c for i, c in enumerate(batch.columns) if i != text_at]
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(rows, pa.int64())) for c in kept), *columns], [*(n for n in names if n != text_col), *PIECE_NAMES])

    schema = ", ".join([*(f"`{n}` {t}" for n, t in docs.dtypes if n != text_col), PIECE])
    return docs.mapInArrow(pack, schema)


def _merge_groups(bins: DataFrame, size: int) -> DataFrame:
    """One level of merging: ``group, length, members``, where members are bins with their shift."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        found, shift = BestFit(size).place(rows["length"].to_numpy())
        merged: dict[int, list] = {}
        for i in np.lexsort((shift, found)).tolist():
            members = merged.setdefault(int(found[i]), [0, []])
            members[0] += int(rows["length"].iat[i])
            members[1] += [{"bin": m["bin"], "shift": m["shift"] + int(shift[i])} for m in rows["members"].iat[i]]
        out = pd.DataFrame([(rows["group"].iat[0], n, m) for n, m in merged.values()], columns=["group", "length", "members"])
        out = out.sort_values("length", kind="stable")
        out["open"] = np.arange(len(out)) < HANDED_ON
        return out

    return bins.groupBy("group").applyInPandas(merge, "group long, length long, members array<struct<bin:long,shift:long>>, open boolean")


def pack_documents(
    docs: DataFrame, tokenizer: str, *, text_col: str = "text", end_id: int = 0, sequence_tokens: int = SEQUENCE_TOKENS, names_are_tokens: bool = False
) -> DataFrame:
    """The tokens of every row of ``docs`` as pieces placed in sequences.

    A row's tokens are those of its text, then ``end_id``. If they are longer
    than a sequence they are cut into full ones, and the first piece takes the
    remainder. Returns the columns of ``docs`` but the text, then per piece
    ``piece`` (from 0), ``start`` (the row's tokens before it), ``length``,
    ``ids_crc32`` and ``ids`` (little-endian unsigned 32-bit), ``sequence_id``
    and ``offset`` in the sequence, without gaps. A null or empty text is one
    piece that holds only the end. Repeated rows are packed each for itself.
    Input columns named like an output column are dropped. ``names_are_tokens``
    turns names of control tokens in a text into those tokens.
    """
    outputs = {*PIECE_NAMES, "sequence_id"}
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c == text_col or c.lower() not in outputs))
    pieces = saved(_packed_locally(docs, tokenizer, text_col, end_id, sequence_tokens, names_are_tokens), "pieces")

    emptiest = Window.partitionBy("partition").orderBy("length", "bin")
    level = (
        pieces.groupBy("partition", "bin").agg(F.sum("length").alias("length"))
        .where(F.col("length") < sequence_tokens)
        .withColumn("rank", F.row_number().over(emptiest)).where(F.col("rank") <= HANDED_ON)
        .select(F.col("partition").alias("group"), "length", F.array(F.struct("bin", F.lit(0).cast("long").alias("shift"))).alias("members"))
    )
    groups = (pieces.agg(F.max("partition")).first()[0] or 0) + 1
    merged = []
    while groups > 1 or not merged:
        groups = -(-groups // FAN_IN)
        merged.append(saved(_merge_groups(level.withColumn("group", F.floor(F.col("group") / FAN_IN)), sequence_tokens), "merged"))
        level = merged[-1].where("open").drop("open")
    # A sequence that was merged again appears at each level; its last place is the one with the most members.
    moves = reduce(DataFrame.unionByName, merged).where(F.size("members") > 1)
    moves = moves.select(F.col("members")[0]["bin"].alias("target"), F.size("members").alias("n"), F.explode("members").alias("member"))
    moves = saved(moves.groupBy(F.col("member.bin").alias("bin")).agg(F.max_by(F.struct("target", "member.shift"), "n").alias("to")), "moves")
    kept = [c for c in pieces.columns if c not in ("bin", "offset", "partition")]
    return pieces.join(moves, "bin", "left").select(
        *(F.col(f"`{c}`") for c in kept),
        F.coalesce("to.target", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("to.shift", F.lit(0))).alias("offset"),
    )
