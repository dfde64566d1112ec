"""Delimited text files of any size, parsed by many tasks at once.

A quoted cell may hold line breaks, so a task that starts in the middle of a
file can't tell a record's end by its line break alone. Files are therefore cut
into pieces. A first pass finds in each piece the first and last line break that
would end a record, for a piece that starts outside quotes and for one that
starts inside. Counting quotes over the pieces tells which of the two holds.
What lies between these ends are whole records; the parts that cross a cut are
put together, and the first of them holds the header.

Cells with quotes are expected to be quoted themselves, with quotes doubled.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Candidate delimiters; a header without a most frequent one is split at commas.
DELIMITERS = (",", ";", "\t", "|")
#: Cells that stand for no value.
NULL_WORDS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "")
#: Bytes of a file that a task parses at once.
PIECE_BYTES = 8 << 20
#: Rows that a task hands on at once.
BATCH_ROWS = 20_000

# The first line; line breaks inside quotes don't end it.
_HEADER = re.compile(r'(?:[^"\r\n]|"[^"]*")*')
_CELL_LIMIT = 1 << 30
_LINE_FEED, _QUOTE = b"\n\""


def delimiter_of(text: str) -> str:
    """The delimiter found most often in the first line outside quotes; a comma if none leads."""
    line = re.sub(r'"[^"]*"', "", _HEADER.match(text).group())
    counts = {d: line.count(d) for d in DELIMITERS}
    leading = [d for d in DELIMITERS if counts[d] == max(counts.values())]
    return leading[0] if len(leading) == 1 else ","


def stored_pieces(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``file_id, place, piece`` of files held in a table, one per row in the binary column ``content``."""
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("content") - 1, F.lit(0)), F.lit(piece_bytes))
    pieces = F.transform(starts, lambda at: F.struct(at.cast("long").alias("place"), F.substring("content", at + 1, F.lit(piece_bytes)).alias("piece")))
    return files.where("content IS NOT NULL").select("file_id", F.explode(pieces).alias("cut")).select("file_id", "cut.place", "cut.piece")


def folder_pieces(spark: SparkSession, path: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``file_id, place, piece`` of the files in a folder or matching a pattern, read in Spark's file splits.

    ``file_id`` is a hash of the whole path, so files of one name in different
    folders stay apart; :func:`folder_files` lists them under the same ids. Lock
    files, whose names start with ``~$``, are left out.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, at, place, lines, size = None, 0, 0, [], 0

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"file_id": pa.array([split[0]], pa.int64()), "place": pa.array([place], pa.int64()), "piece": [b"\n".join([*lines, b""])]})

        for batch in batches:
            for file_id, start, line in zip(*(column.to_pylist() for column in batch.columns)):
                if split != (file_id, start) or size >= piece_bytes:
                    if lines:
                        yield piece()
                    # A line starts at or after the place counted here, so pieces keep their order across splits.
                    at = start if split != (file_id, start) else at
                    split, place, lines, size = (file_id, start), at, [], 0
                lines.append(line)
                at, size = at + len(line) + 1, size + len(line) + 1
        if lines:
            yield piece()

    text = spark.read.option("lineSep", "\n").text(path).where(~F.col("_metadata.file_name").startswith("~$"))
    lines = text.select(F.xxhash64("_metadata.file_path").alias("file_id"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary"))
    return lines.mapInArrow(join, "file_id long, place long, piece binary")


def folder_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_id, file_name, file_path, delivered_at`` of the same files, empty ones included."""
    # The contents stay unread, as no column needs them.
    found = spark.read.format("binaryFile").load(path).select("path", F.xxhash64("_metadata.file_path").alias("file_id"), "modificationTime")
    name = F.element_at(F.split("path", "/"), -1)
    return found.where(~name.startswith("~$")).select("file_id", name.alias("file_name"), F.col("path").alias("file_path"), F.col("modificationTime").alias("delivered_at"))


def _record_ends(pieces: DataFrame) -> DataFrame:
    """Per piece: whether its quotes are odd in number, and the first and last record end for either start."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for piece in batch.column(2):
                data = np.frombuffer(piece.as_py() or b"", np.uint8)
                quotes, breaks = np.flatnonzero(data == _QUOTE), np.flatnonzero(data == _LINE_FEED)
                quoted = np.searchsorted(quotes, breaks) % 2
                ends = [breaks[quoted == inside] + 1 for inside in (0, 1)]
                found.append((len(quotes) % 2, *(int(x) for own in ends for x in ((own[0], own[-1]) if len(own) else (-1, -1)))))
            columns = [pa.array(column, pa.int64()) for column in (zip(*found) if found else [[]] * 5)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["file_id", "place", "odd", "first_out", "last_out", "first_in", "last_in"])

    return pieces.mapInArrow(find, "file_id long, place long, odd long, first_out long, last_out long, first_in long, last_in long")


def whole_records(pieces: DataFrame) -> DataFrame:
    """``file_id, is_first, records``: the same files cut between records only.

    ``is_first`` marks the part of a file that starts with its header. Parts of
    one file lie in many partitions. ``pieces`` is read twice.
    """
    before = Window.partitionBy("file_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1
    ends = _record_ends(pieces).withColumn("inside", inside)
    ends = ends.select(
        "file_id", "place", F.when(F.col("inside"), F.col("first_in")).otherwise(F.col("first_out")).alias("first"), F.when(F.col("inside"), F.col("last_in")).otherwise(F.col("last_out")).alias("last")
    )
    # Cuts between which no record ends belong to the same one.
    ends = ends.withColumn("ended", F.coalesce(F.count_if(F.col("first") >= 0).over(before), F.lit(0)))
    cut = pieces.repartition("file_id", "place").join(ends, ["file_id", "place"])
    part = lambda start, stop: F.substring("piece", start + 1, stop - start)
    first, last, size = F.col("first").cast("int"), F.col("last").cast("int"), F.octet_length("piece")
    own = lambda ended, at, data: F.struct(ended.cast("long").alias("ended"), at.alias("at"), data.alias("data"))
    crossing = F.when(first < 0, F.array(own(F.col("ended"), F.col("place"), F.col("piece")))).otherwise(
        F.array(own(F.col("ended"), F.col("place"), part(F.lit(0), first)), own(F.col("ended") + 1, F.col("place") + last, part(last, size)))
    )
    joined = (
        cut.select("file_id", F.explode(crossing).alias("part")).groupBy("file_id", "part.ended")
        .agg(F.array_sort(F.collect_list(F.struct("part.at", "part.data"))).alias("parts"))
        .select("file_id", (F.col("ended") == 0).alias("is_first"), F.aggregate("parts", F.lit(b""), lambda done, one: F.concat(done, one["data"])).alias("records"))
    )
    between = cut.where("last > first").select("file_id", F.lit(False).alias("is_first"), part(first, last).alias("records"))
    return between.unionByName(joined).where((F.octet_length("records") > 0) | F.col("is_first"))


def _parsed(data: bytes | None, delimiter: str | None = None) -> Iterator[list[str]]:
    text = (data or b"").decode("utf-8-sig", errors="replace")
    csv.field_size_limit(_CELL_LIMIT)
    return csv.reader(io.StringIO(text, newline=""), delimiter=delimiter or delimiter_of(text))


def headers(records: DataFrame) -> DataFrame:
    """``file_id, delimiter, header`` of every file of :func:`whole_records`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = [one.as_py() or b"" for one in batch.column(1)]
            found = [[name.strip() for name in next(_parsed(first), [])] for first in firsts]
            delimiters = [delimiter_of(first.decode("utf-8-sig", errors="replace")) for first in firsts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(delimiters, pa.string()), pa.array(found, pa.list_(pa.string()))], ["file_id", "delimiter", "header"])

    return records.where("is_first").select("file_id", "records").mapInArrow(read, "file_id long, delimiter string, header array<string>")


def cells(records: DataFrame, heads: DataFrame, null_words: Sequence[str] = NULL_WORDS) -> DataFrame:
    """``file_id, cells``: every row of the files as text, without headers and lines that have no cell.

    ``heads`` comes from :func:`headers`; files that it lacks are left out.
    Cells that read like one of ``null_words`` are null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, is_first, data, delimiter in zip(*batch.columns):
                found = _parsed(data.as_py(), delimiter.as_py())
                if is_first.as_py():
                    next(found, None)
                yield from _batches(file_id.as_py(), found)

    def _batches(file_id: int, found: Iterator[list[str]]) -> Iterator[pa.RecordBatch]:
        rows: list[list[str | None]] = []
        for record in found:
            if record:
                rows.append([None if cell in null_words else cell for cell in record])
            if len(rows) == BATCH_ROWS:
                yield _batch(file_id, rows)
                rows = []
        if rows:
            yield _batch(file_id, rows)

    def _batch(file_id: int, rows: list[list[str | None]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([file_id] * len(rows), pa.int64()), pa.array(rows, pa.list_(pa.string()))], ["file_id", "cells"])

    known = records.join(heads.select("file_id", "delimiter"), "file_id").select("file_id", "is_first", "records", "delimiter")
    return known.mapInArrow(read, "file_id long, cells array<string>")


def named_rows(rows: DataFrame, heads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``file_id`` and ``columns`` of :func:`cells`, found by name in each file's header; null where a file lacks them."""

    # Places are looked up once per file, before the join, not once per row.
    places = heads.select("file_id", *((F.array_position("header", c).cast("int") - 1).alias(f"_at_{i}") for i, c in enumerate(columns)))
    return rows.join(places, "file_id").select("file_id", *(F.get("cells", F.col(f"_at_{i}")).alias(c) for i, c in enumerate(columns)))
