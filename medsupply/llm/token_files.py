"""Token ids in compressed files from which single documents can be read.

A file holds documents in order of their ids. Its ids, as little-endian
unsigned 32-bit integers, lie in independent Zstandard frames of whole
documents. An index of the documents follows in a skippable frame, then a seek
table in the format of seekable Zstandard files: compressed size, plain size and
checksum (low half of XXH64 of the plain bytes) of every frame. Ordinary
Zstandard tools can unpack such a file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medsupply.llm.storage import new_folder, saved
from medsupply.llm.tokens import encoder

#: Plain bytes after which a frame ends; a longer document is a frame of its own.
FRAME_BYTES = 1 << 18

_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_DOCUMENT = np.dtype([("id", "<i8"), ("named", "<u4"), ("tokens", "<u4")])


class Writer:
    """Appends documents to an open file."""

    def __init__(self, out):
        self.out, self.pack = out, zstandard.ZstdCompressor(level=3)
        self.held, self.size, self.frames, self.documents = [], 0, [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        if self.size and self.size + len(ids) > FRAME_BYTES:
            self._end_frame()
        self.held.append(ids)
        self.size += len(ids)
        self.documents.append((doc_id or 0, doc_id is not None, len(ids) // 4))

    def _end_frame(self) -> None:
        plain = b"".join(self.held)
        packed = self.pack.compress(plain)
        self.out.write(packed)
        self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._end_frame()
        index = np.array(self.documents, _DOCUMENT).tobytes()
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0x80, _SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", _INDEX_MAGIC, len(index)) + index)
        self.out.write(struct.pack("<II", _TABLE_MAGIC, len(table)) + table)


class Reader:
    """Reads documents of a file that can be searched; only frames that are asked for are unpacked."""

    def __init__(self, file):
        self.file = file
        size = file.seek(0, 2)
        file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("not a seekable token file")
        file.seek(size - 9 - 12 * count)
        self.frames = np.frombuffer(file.read(12 * count), "<u4").reshape(count, 3).astype(np.int64)
        index = int(self.frames[:, 0].sum())
        file.seek(index + 4)
        self.documents = np.frombuffer(file.read(struct.unpack("<I", file.read(4))[0]), _DOCUMENT)
        self.starts = np.concatenate([[0], np.cumsum(self.documents["tokens"].astype(np.int64))]) * 4
        self.packed_at, self.plain_at = (np.concatenate([[0], np.cumsum(self.frames[:, k])]) for k in (0, 1))
        self.last, self.plain = -1, b""

    def ids(self, document: int) -> bytes:
        """The ids of the file's ``document``-th document; frames hold whole documents."""
        start, stop = self.starts[document : document + 2]
        if start == stop:
            return b""
        frame = int(np.searchsorted(self.plain_at, start, side="right")) - 1
        if frame != self.last:
            self.file.seek(int(self.packed_at[frame]))
            self.plain = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.frames[frame, 0])))
            if xxhash.xxh64_intdigest(self.plain) & 0xFFFFFFFF != self.frames[frame, 2]:
                raise ValueError(f"frame {frame} is damaged")
            self.last = frame
        return self.plain[start - self.plain_at[frame] : stop - self.plain_at[frame]]


def write_token_files(
    docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1, folder: str | None = None, names_are_tokens: bool = False
) -> DataFrame:
    """Encode ``docs``, write them in order of their ids, and list the files.

    Returns ``file, place, tokens``; ``place`` orders the files. A null or
    empty text holds only ``end_id``. Rows without an id come first; rows of
    one id are ordered by text. A task that is repeated writes a file of its
    own, and only files in the list count. ``folder`` is by default a new one in
    the shared folder; it must be a file system that Arrow can write to.
    ``names_are_tokens`` turns names of control tokens in a text into those tokens.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root)
        name, tokens = f"{root}/{uuid.uuid4().hex}.zst", 0
        with store.open_output_stream(name, compression=None) as out:
            writer = Writer(out)
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer, names_are_tokens).encode(batch.column(1))):
                    writer.add(doc_id, ids + end)
                    tokens += len(ids) // 4 + 1
            writer.close()
        yield pa.RecordBatch.from_pydict({"file": [name], "place": pa.array([TaskContext.get().partitionId()], pa.int64()), "tokens": pa.array([tokens], pa.int64())})

    ordered = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    ordered = ordered.repartitionByRange("id", "text").sortWithinPartitions("id", "text")
    return saved(ordered.mapInArrow(write, "file string, place long, tokens long"), "token-files").withColumn("folder", F.lit(folder))


def read_token_files(files: DataFrame) -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` of every document in listed files; ``start`` counts the ids before it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, folder, before in zip(*(c.to_pylist() for c in batch.columns)):
                store, _ = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
                with store.open_input_file(name) as file:
                    reader = Reader(file)
                    documents = reader.documents
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(documents["id"], mask=documents["named"] == 0),
                            pa.array(before + reader.starts[:-1] // 4),
                            pa.array(documents["tokens"].astype(np.int64)),
                            pa.array([zlib.crc32(reader.ids(i)) for i in range(len(documents))], pa.int64()),
                        ],
                        ["id", "start", "n_tokens", "ids_crc32"],
                    )

    # One row for each file.
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("file", "folder", before.alias("before"))
    return placed.repartition(max(placed.sparkSession.sparkContext.defaultParallelism, int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))), F.col("file")).mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")
