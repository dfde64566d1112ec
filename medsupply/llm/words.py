"""Word hashes of text columns, computed for whole Arrow batches with NumPy.

Words are runs of word bytes in the UTF-8 text with A-Z lower-cased. Every byte
of a character outside ASCII is a word byte, so working on bytes gives the same
words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; a longer single text is a block of its own.
BLOCK_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

#: Words are separated by ASCII white space only.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Words consist of digits, letters and characters outside ASCII.
PLAIN = np.zeros(256, dtype=bool)
PLAIN[48:58] = PLAIN[65:91] = PLAIN[97:123] = PLAIN[128:] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)[_FOLD]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Hashes of the words of several texts; text ``i`` owns ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of ``texts`` of at most ``size`` bytes, or one text, each with its first position."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield start, texts.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash every word of ``texts``; a null text has no words."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    if not size:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    new_text = np.zeros(size + 1, dtype=bool)
    new_text[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | new_text[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | new_text[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers_of(_BASE, size), out=sums[1:])
    hashes = mixed((sums[ends + 1] - sums[starts]) * _powers_of(_INVERSE, size)[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, in order; of the whole sequence if it is shorter."""
    n = min(n, len(words))
    if not n:
        return words
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        runs = mixed(runs * np.uint64(0xD6E8FEB86659FD93) + words[k : len(words) - n + 1 + k])
    return runs
