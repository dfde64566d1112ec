"""Token ids of text columns, by the public ``tokenizers`` library.

Both kinds of vocabulary file used here cut a text at spaces before they merge
anything, so the ids of a text are those of its space-separated parts, one
after another. Parts recur, and each task encodes a part once.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from medsupply.llm.words import blocks

#: Parts that a task remembers before it starts afresh, which bounds its memory to some 160 MB.
REMEMBERED = 800_000
#: New parts that are encoded as one text, which costs less than a text for each.
PARTS_PER_TEXT = 1000
#: A control character that stands between such parts if the vocabulary drops spaces.
MARK = "\x01"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    Names of control tokens in a text are ordinary text, or the control tokens
    themselves if ``names_are_tokens``, as the library has it by default.
    """

    def __init__(self, path: str, names_are_tokens: bool = False):
        # Spark's tasks already use every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not names_are_tokens
        self.names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()] if names_are_tokens else []
        self.known: dict[str, bytes | None] = {}
        # The sign by which the vocabulary writes a space, if it does, and the tokens that begin with it.
        first = self.tokenizer.encode(" a", add_special_tokens=False).tokens[0]
        self.space = first[0] if first[0] != "a" else None
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(1 + max(vocabulary.values()), bool)
        self.spaced[[at for token, at in vocabulary.items() if self.space and token[0] == self.space]] = True
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of each part with the space before it; None if more white space is next to a cut."""
        alone = [part for part in parts if part and not part[0].isspace() and not part[-1].isspace()]
        self.known.update(dict.fromkeys(parts))
        if self.space or len(self.mark) == 1:
            alone = [part for i in range(0, len(alone), PARTS_PER_TEXT) for part in self._learn_together(alone[i : i + PARTS_PER_TEXT])]
        for part, found in zip(alone, self.tokenizer.encode_batch_fast([" " + part for part in alone], add_special_tokens=False)):
            self.known[part] = _packed(found.ids)

    def _learn_together(self, parts: list[str]) -> list[str]:
        """Remember parts by one call, and return them if their ids can't be told apart."""
        between = " " if self.space else f" {MARK} "
        ids = np.array(self.tokenizer.encode_batch_fast([" " + between.join(parts)], add_special_tokens=False)[0].ids, "<u4")
        if self.space:
            starts = np.flatnonzero(self.spaced[ids])
            ends = np.append(starts[1:], len(ids))
        else:
            marks = np.flatnonzero(ids == self.mark[0])
            starts, ends = np.append(0, marks + 1), np.append(marks, len(ids))
        # A control token may take a space with it, and a part may hold the sign for a space or the mark.
        if len(starts) != len(parts) or any((self.space or MARK) in part for part in parts):
            return parts
        packed = ids.tobytes()
        self.known.update((part, packed[start:end]) for part, start, end in zip(parts, (4 * starts).tolist(), (4 * ends).tolist()))
        return []

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        encoded = []
        for _, block in blocks(texts):
            parts = [text.split(" ") if text else [] for text in block.to_pylist()]
            self._learn(set().union(*(own[1:] for own in parts)).difference(self.known))
            starts = self.tokenizer.encode_batch_fast([own[0] if own else "" for own in parts], add_special_tokens=False)
            for own, start, text in zip(parts, starts, block.to_pylist()):
                if text and any(name in text for name in self.names):
                    encoded.append(_packed(self.tokenizer.encode(text, add_special_tokens=False).ids))
                    continue
                try:
                    encoded.append(_packed(start.ids) + b"".join(map(self.known.__getitem__, own[1:])))
                except TypeError:  # some part can't be told from its neighbours
                    encoded.append(_packed(self.tokenizer.encode(" ".join(own), add_special_tokens=False).ids))
        return encoded


@lru_cache(maxsize=2)
def encoder(path: str, names_are_tokens: bool = False) -> Encoder:
    """One encoder for each Python worker and vocabulary file."""
    return Encoder(path, names_are_tokens)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
