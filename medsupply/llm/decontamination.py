"""Find passages of benchmark items inside documents.

An item matches where a window of its consecutive words stands in a document.
The search is a prefix-filtered containment join: the word pairs of every
window are ordered by how rare they are in the documents, and since a document
that holds the window holds all of its pairs, looking up the rarest one finds
every match. Its offset and the ends of the text then bound where the window
can lie, and all words of the window are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsupply.llm.storage import saved
from medsupply.llm.words import PLAIN, blocks, shingle_hashes, word_hashes

WINDOW_WORDS = 10
#: Item windows searched for in one pass over the documents; bounds what a task holds (about 100 bytes each).
WINDOWS_PER_PASS = 500_000

Item = tuple[str, np.ndarray]


@dataclass
class Windows:
    """Item windows of one length, sorted by the key that they are looked up by."""

    words: np.ndarray
    item: np.ndarray
    key: np.ndarray
    offset: np.ndarray


def _keys(words: np.ndarray, window: int) -> np.ndarray:
    """The keys along a text: word pairs, or words for windows of one word."""
    return shingle_hashes(words, min(window, 2))


def _passes(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[list[Item]]:
    """Items with words, a bounded number of windows at a time."""
    items, held = [], 0
    for name, text in benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col).toLocalIterator():
        words = word_hashes(pa.array([text], pa.string()), PLAIN).hashes
        if len(words):
            items.append((name, words))
            held += max(1, len(words) - size + 1)
        if held >= WINDOWS_PER_PASS:
            yield items
            items, held = [], 0
    if items:
        yield items


def _key_counts(docs: DataFrame, text_col: str, keys: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``keys`` stands in the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, texts in blocks(batch.column(0)):
                words = word_hashes(texts, PLAIN).hashes
                for window in (1, 2):
                    found = _keys(words, window)
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    total += np.bincount(at[known[at] == found], minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["key", "n"])

    counts = np.zeros(len(keys), np.int64)
    sums = docs.select(text_col).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    for key, n in sums.toLocalIterator():  # one row at most for each key of this pass
        counts[key] = n
    return counts


def _index(docs: DataFrame, text_col: str, items: list[Item], size: int) -> list[Windows]:
    """The windows of ``items`` by length, each filed under its rarest key."""
    parts = defaultdict(list)
    for at, (_, words) in enumerate(items):
        windows = np.unique(np.lib.stride_tricks.sliding_window_view(words, min(size, len(words))), axis=0)
        parts[windows.shape[1]].append((windows, np.full(len(windows), at)))
    by_length = {n: tuple(map(np.concatenate, zip(*found))) for n, found in parts.items()}
    keys = {n: np.stack([_keys(w, n) for w in windows]) for n, (windows, _) in by_length.items()}
    known = np.unique(np.concatenate([k.ravel() for k in keys.values()]))
    # Ties go by the hash, so that all windows follow one order.
    rank = np.lexsort((known, _key_counts(docs, text_col, known))).argsort()
    index = []
    for n, (windows, item) in by_length.items():
        offset = rank[np.searchsorted(known, keys[n])].argmin(axis=1)
        key = keys[n][np.arange(len(windows)), offset]
        order = np.argsort(key)
        index.append(Windows(windows[order], item[order], key[order], offset[order]))
    return index


def _matches(words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Starts and items of all windows that stand in a sequence of words."""
    n = windows.words.shape[1]
    if len(words) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = _keys(words, n)
    low = np.searchsorted(windows.key, keys)
    at = np.flatnonzero(windows.key[np.minimum(low, len(windows.key) - 1)] == keys)
    low = low[at]
    many = np.searchsorted(windows.key, keys[at], side="right") - low
    which = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    start = np.repeat(at, many) - windows.offset[which]
    fits = (start >= 0) & (start + n <= len(words))
    start, which = start[fits], which[fits]
    for k in range(n):
        same = words[start + k] == windows.words[which, k]
        start, which = start[same], which[same]
    return start, windows.item[which]


def _search(docs: DataFrame, text_col: str, index: list[Windows], names: list[str]) -> DataFrame:
    """Add the hit words and the items of one pass to what earlier passes have found."""
    shared = docs.sparkSession.sparkContext.broadcast((index, names))
    columns = docs.columns
    text_at, hits_at, items_at, n_at = map(columns.index, (text_col, "_hits", "_items", "_n_words"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, names = shared.value
        for batch in batches:
            hits, items, n_words = defaultdict(set), defaultdict(set), np.zeros(batch.num_rows, np.int64)
            for first, texts in blocks(batch.column(text_at)):
                words = word_hashes(texts, PLAIN)
                n_words[first : first + len(texts)] = np.diff(words.first)
                text_of = first + np.repeat(np.arange(len(texts)), np.diff(words.first))
                for windows in index:
                    n = windows.words.shape[1]
                    start, item = _matches(words.hashes, windows)
                    within = text_of[start] == text_of[start + n - 1]
                    for text, at, k in zip(text_of[start[within]].tolist(), start[within].tolist(), item[within].tolist()):
                        hits[text].update(range(at - words.first[text - first], at - words.first[text - first] + n))
                        items[text].add(names[k])
            arrays = list(batch.columns)
            for at, found, kind in ((hits_at, hits, pa.int64()), (items_at, items, pa.string())):
                known = batch.column(at).to_pylist()
                for text, more in found.items():
                    known[text] = sorted(more.union(known[text]))
                arrays[at] = pa.array(known, pa.list_(kind))
            arrays[n_at] = pa.array(n_words)
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return docs.mapInArrow(search, docs.schema)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Every row of ``docs`` with what it shares with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside any matching window), ``items``
    (sorted distinct ids, as text, of items with a matching window) and
    ``contaminated`` (``n_hit > 0``); columns of these names are replaced.
    Items shorter than a window match as a whole. A null or empty text has no
    words and no hits; items without words match nothing; repeated rows are
    judged each for itself; an item without an id counts under the empty name.
    The benchmark is searched for in passes of bounded size, so it may be of
    any length.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items", "contaminated")]
    # Under their places, input columns can't clash with those of the search.
    found_text = f"_{kept.index(text_col)}"
    found = docs.select(
        *(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)),
        F.lit(None).cast("long").alias("_n_words"),
        F.array().cast("array<long>").alias("_hits"),
        F.array().cast("array<string>").alias("_items"),
    )
    passes = 0
    for items in _passes(benchmark, item_id_col, item_text_col, window_words):
        found = saved(found, "decontamination") if passes else found
        found = _search(found, found_text, _index(docs, text_col, items, window_words), [name for name, _ in items])
        passes += 1
    if not passes:
        found = _search(found, found_text, [], [])
    return found.select(
        *(F.col(f"_{i}").alias(c) for i, c in enumerate(kept)),
        F.col("_n_words").alias("n_words"),
        F.size("_hits").cast("long").alias("n_hit"),
        F.col("_items").alias("items"),
        (F.size("_hits") > 0).alias("contaminated"),
    )
