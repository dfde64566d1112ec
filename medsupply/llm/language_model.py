"""Log-probabilities of texts under a two-word language model of the corpus.

The model is an automaton. Its states are the last word read, and an arc leaves
a state for every word that followed it in training. Where there is no arc, the
failure arc leads to the empty state, which knows every word, at a price that
depends on the state. One pass over a text adds up the weights of its arcs.

The counts behind a model grow with the corpus, so no task holds all of them.
Texts are dealt into blocks of bounded size. Each block sends its distinct words
and word pairs to the slices of the hash range, gets back how often the corpus
has them, and builds the part of the automaton that its own texts can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medsupply.llm.words import SPACED, blocks, mixed, word_hashes

#: Bytes of text in a block on average. A task holds one block with its hashes, about ten times as much.
TEXT_BYTES = 16 << 20
#: How many words' worth of evidence the empty state carries in every other one.
PRIOR_WORDS = 20.0
#: What is added to every count of a single word, unknown ones included.
SMOOTHING = 0.5

#: Stand for the end of a text, and for the state before its first word.
_END, _START = np.uint64(0x3C6EF372FE94F82B), np.uint64(0xA54FF53A5F1D36F1)


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(0xD6E8FEB86659FD93) + words)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and ends of all texts in order, the word before each, and where each text starts."""
    found, first, done = [], [np.zeros(1, np.int64)], 0
    for _, block in blocks(texts):
        words = word_hashes(block, SPACED)
        found.append(np.insert(words.hashes, words.first[1:], _END))
        first.append(done + words.first[1:] + np.arange(1, len(words.first)))
        done = int(first[-1][-1])
    tokens, first = np.concatenate([np.zeros(0, np.uint64), *found]), np.concatenate(first)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = _START
    return tokens, before, first


class BackoffAutomaton:
    """Weights of the arcs between known words, from corpus counts of words and pairs.

    ``words`` and ``pairs`` are sorted hashes with their counts; ``tokens`` and
    ``distinct`` count the training tokens and how many of them differ, and
    ``texts`` the training texts.
    """

    def __init__(self, words: np.ndarray, word_counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, *, tokens: int, distinct: int, texts: int):
        self.words, self.word_counts = words, word_counts
        self.pairs, self.pair_counts = pairs, pair_counts
        self.total, self.texts = tokens + SMOOTHING * (distinct + 1), texts

    def _counts(self, known: np.ndarray, counts: np.ndarray, sought: np.ndarray) -> np.ndarray:
        if not len(known):
            return np.zeros(len(sought), np.int64)
        at = np.minimum(np.searchsorted(known, sought), len(known) - 1)
        return np.where(known[at] == sought, counts[at], 0)

    def walk(self, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count, weight from the empty state, and weight from the state reached, for each token in order.

        The state is the word before, so the steps need not wait for each other.
        """
        seen = self._counts(self.words, self.word_counts, tokens)
        single = (seen + SMOOTHING) / self.total
        state = np.where(before == _START, self.texts, self._counts(self.words, self.word_counts, before))
        arc = self._counts(self.pairs, self.pair_counts, _pairs(before, tokens))
        failure = PRIOR_WORDS / (state + PRIOR_WORDS)
        return seen, np.log10(single), np.log10(arc / (state + PRIOR_WORDS) + failure * single)


def _sliced(grams: np.ndarray, slices: int) -> list[np.ndarray]:
    """Sorted hashes cut at equal steps of the hash range."""
    edges = (np.arange(1, slices, dtype=np.float64) * (2.0**64 / slices)).astype(np.uint64)
    return np.split(grams, np.searchsorted(grams, edges))


def _summed(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)


def _grams_of(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    texts = pc.fill_null(block["text"], "").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    tokens, before, first = _tokens(texts)
    learned = np.repeat(block["learned"].to_numpy(zero_copy_only=False).astype(np.int64), np.diff(first)) if len(texts) else np.zeros(0, np.int64)
    return tokens, before, first, [_summed([(grams, learned)]) for grams in (tokens, _pairs(before, tokens))]


def score_texts(docs: DataFrame, learned: Column, *, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = TEXT_BYTES) -> DataFrame:
    """Score every row of ``docs`` by a model of those for which ``learned`` holds.

    Returns ``<id_col>, learned, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are words between ASCII white space, with A-Z lower-cased,
    and one end; ``n_known`` are those that occur in training, ``train_tokens``
    all that do. ``base_score`` and ``score`` are log10 probabilities of the
    text: by the smoothed shares of single words, and by the model, which mixes
    them with what followed the word before. A null or empty text is an end
    alone. Rows without an id are scored too, and repeated rows count each. If
    ``learned`` is null or never holds, nothing is learned from the row.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text)), F.count("*")).first()
    n_blocks = max(1, -(-(size[0] or 0) // block_bytes), -(-size[1] // (block_bytes // 16)))
    kind = dict(docs.dtypes)[id_col]
    dealt = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"), text.alias("text"),
        # Depends on the row alone, so that a repeated task deals the same block.
        F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.octet_length(text), F.substring(text, 1, 64)), F.lit(n_blocks)).alias("block"),
    )

    def ask(block: pa.Table) -> pa.Table:
        rows = []
        texts = int(pc.sum(block["learned"]).as_py() or 0)
        for length, (grams, counts) in enumerate(_grams_of(block)[3], 1):
            done = 0
            for part, own in enumerate(_sliced(grams, n_blocks)):
                rows.append((block["block"][0].as_py(), length, part, own.tobytes(), counts[done : done + len(own)].astype(np.int32).tobytes(), texts if part == 0 else 0))
                done += len(own)
        return pa.table(list(map(list, zip(*rows))), names=["block", "length", "part", "grams", "counts", "texts"])

    def answer(part: pa.Table) -> pa.Table:
        asked = [np.frombuffer(own, np.uint64) for own in part["grams"].to_pylist()]
        grams, counts = _summed([(g, np.frombuffer(c, np.int32)) for g, c in zip(asked, part["counts"].to_pylist())])
        counts_of = [counts[np.searchsorted(grams, own)].tobytes() for own in asked]
        n = part.num_rows
        whole = [[int(x)] * n for x in (counts.sum(), (counts > 0).sum(), pc.sum(part["texts"]).as_py())]
        return pa.table([part["block"], part["length"], part["part"], counts_of, *whole], names=["block", "length", "part", "counts", "tokens", "distinct", "texts"])

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, before, first, own = _grams_of(block)
        answers = answers.sort_by([("length", "ascending"), ("part", "ascending")])
        of = [answers.filter(pc.equal(answers["length"], length)) for length in (1, 2)]
        counts = [np.frombuffer(b"".join(a["counts"].to_pylist()), np.int64) for a in of]
        whole = {name: pc.sum(of[0][name]).as_py() for name in ("tokens", "distinct", "texts")}
        model = BackoffAutomaton(own[0][0], counts[0], own[1][0], counts[1], **whole)
        seen, single, mixture = model.walk(tokens, before)
        sums = [np.add.reduceat(x, first[:-1]) for x in ((seen > 0).astype(np.int64), single, mixture)]
        return pa.table(
            [block["id"], block["learned"], np.diff(first), sums[0], np.full(len(first) - 1, whole["tokens"]), *sums[1:]],
            names=["id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    questions = dealt.groupBy("block").applyInArrow(ask, "block long, length long, part long, grams binary, counts binary, texts long")
    answers = questions.groupBy("length", "part").applyInArrow(answer, "block long, length long, part long, counts binary, tokens long, distinct long, texts long")
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_col)
