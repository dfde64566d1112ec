"""Toxicity of texts by a string-kernel support vector machine.

The kernel compares words by the subsequences of ``LETTERS`` letters that they
share. A gap between the letters lowers the weight, so insults with inserted,
missing or changed letters, and their compounds, stay close to those seen in
training. The machine works in the space spanned by a few landmark words
(Nyström's method). A text is a bag of words and as toxic as its worst one, so
labels of whole texts are enough to train on.

Since the trained function is linear in the subsequences, it folds into one
weight for each, and scoring a text takes a few array operations per letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsupply.llm.words import SPACED, blocks

LETTERS = 4
MOST_GAPS = 2
GAP_WEIGHT = 0.4
LANDMARKS = 384
#: Labelled texts of each class that are brought to the driver for training.
TRAINING_TEXTS = 3000
ROUNDS = 4
#: Bytes of text scored at once. Working on them takes some hundred times as much memory.
SCORED_BYTES = 1 << 18
#: Words turned into dense rows at once while training.
ROWS_AT_ONCE = 100

_BUCKETS = 1 << 18
_SHAPES = [(0, *rest) for rest in combinations(range(1, LETTERS + MOST_GAPS), LETTERS - 1)]
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True


@dataclass
class Model:
    """Weights of hashed subsequences, and the line that turns the worst word's margin into a probability."""

    weights: np.ndarray
    slope: float
    middle: float


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts, the word of each letter, and the text of each word.

    White space ends a word, other characters are passed over, and letters that
    stand alone one after another form one word.
    """
    raw = [(t or "").encode() for t in texts.to_pylist()]
    data = _FOLD[np.frombuffer(b" ".join(raw) + b" ", np.uint8)]
    text_of = np.repeat(np.arange(len(raw)), [len(r) + 1 for r in raw])
    letter = _LETTER[data]
    part = np.cumsum(~SPACED[data])[letter]
    letters, text_of = data[letter], text_of[letter]
    if not len(letters):
        return letters, part, text_of
    first = np.flatnonzero(np.diff(part, prepend=-1))
    alone = np.diff(first, append=len(part)) == 1
    joined = np.zeros(len(first), dtype=bool)
    joined[1:] = alone[1:] & alone[:-1] & (text_of[first[1:]] == text_of[first[:-1]])
    word_of = np.repeat(np.cumsum(~joined) - 1, np.diff(first, append=len(part)))
    return letters, word_of, text_of[first[~joined]]


def _subsequences(letters: np.ndarray, word_of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each shape of gaps: the words and hashed subsequences, and their weight."""
    codes = letters.astype(np.uint32)
    for shape in _SHAPES:
        n = len(codes) - shape[-1]
        if n > 0:
            found = np.zeros(n, np.uint32)
            for at in shape:
                found = found * np.uint32(0x01000193) + codes[at : at + n] * np.uint32(0x9E3779B1)
            inside = word_of[:n] == word_of[shape[-1] :]
            found = (found ^ (found >> np.uint32(15))) % np.uint32(_BUCKETS)
            yield word_of[:n][inside], found[inside], GAP_WEIGHT ** (shape[-1] + 1 - LETTERS)


def _worst(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The largest margin of each text's words; 0 if it has none that is long enough."""
    letters, word_of, text_of = _letters(texts)
    total, norm = np.zeros(len(text_of)), np.zeros(len(text_of))
    for word, found, weight in _subsequences(letters, word_of):
        total += weight * np.bincount(word, weights[found], len(text_of))
        norm += weight**2 * np.bincount(word, minlength=len(text_of))
    worst = np.zeros(len(texts))
    np.maximum.at(worst, text_of, total / np.sqrt(np.maximum(norm, 1e-9)))
    return worst


def _vectors(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised kernel features of single words as (word, subsequence, weight) triples."""
    letters, word_of, text_of = _letters(pa.array(words))
    parts = [(text_of[w], f, np.full(len(f), g)) for w, f, g in _subsequences(letters, word_of)]
    word, found, weight = map(np.concatenate, zip(*parts))
    norm = np.sqrt(np.bincount(word, weight**2, len(words)))
    return word, found, weight / norm[word]


def _support_vector_machine(x: np.ndarray, y: np.ndarray, penalty: float = 10.0) -> np.ndarray:
    """Weights and intercept that minimise the squared hinge loss, by Newton steps; classes count alike."""
    x = np.column_stack([x, np.ones(len(x))])
    cost = penalty * len(y) / 2 * np.where(y > 0, 1 / (y > 0).sum(), 1 / (y < 0).sum())
    w = np.zeros(x.shape[1])
    for _ in range(20):
        active = y * (x @ w) < 1
        xa = x[active] * cost[active, None]
        w = np.linalg.solve(np.eye(len(w)) + xa.T @ x[active], xa.T @ y[active])
    return w


def _word_bags(texts: list[str | None]) -> tuple[list[str], list[np.ndarray]]:
    """All distinct words of ``LETTERS`` letters or more, sorted, and for each text the places of its own among them."""
    seen: dict[str, int] = {}
    bags = [np.array([seen.setdefault(w, len(seen)) for w in {*(t or "").lower().split()}], np.int32) for t in texts]
    words = sorted(w for w in seen if sum(c.isalpha() for c in w) >= LETTERS)
    place = np.full(len(seen), -1, np.int32)
    place[[seen[w] for w in words]] = np.arange(len(words))
    return words, [np.sort(at[at >= 0]) for at in (place[b] for b in bags)]


def _landmarks(bags: list[np.ndarray], y: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Words that tell toxic texts most, then the most usual ones; and how much each word tells."""
    toxic, clean = (np.bincount(np.concatenate([b for b, kind in zip(bags, y > 0) if kind == wanted]), minlength=n_words) for wanted in (True, False))
    share = (y < 0).sum() / (y > 0).sum()
    again = np.flatnonzero(toxic > 1)
    odds = np.zeros(n_words)
    odds[again] = toxic[again] * np.log(toxic[again] * share / (clean[again] + 0.5))
    telling = again[np.argsort(-odds[again], kind="stable")][: LANDMARKS * 3 // 4]
    usual = np.argsort(-clean, kind="stable")[: min(LANDMARKS - len(telling), np.count_nonzero(clean))]
    return np.concatenate([telling, usual[~np.isin(usual, telling)]]), odds


def train(texts: list[str | None], toxic: list[bool], share: float = 0.1) -> Model:
    """Fit the machine to labelled texts of a corpus in which ``share`` of the texts are toxic.

    Without texts of both classes, or without words that tell them apart,
    every text scores below one half.
    """
    y = np.where(toxic, 1.0, -1.0)
    words, bags = _word_bags(texts)
    y, bags = y[[len(b) > 0 for b in bags]], [b for b in bags if len(b)]
    if not (y > 0).any() or not (y < 0).any():
        return Model(np.zeros(_BUCKETS), 1.0, 1.0)
    landmarks, odds = _landmarks(bags, y, len(words))

    word, found, weight = _vectors([words[i] for i in landmarks])
    known, at = np.unique(found, return_inverse=True)
    basis = np.zeros((len(landmarks), len(known)))
    np.add.at(basis, (word, at), weight)
    values, axes = np.linalg.eigh(basis @ basis.T)
    keep = values > 1e-6 * values.max()
    to_features = basis.T @ (axes[:, keep] / np.sqrt(values[keep]))

    def features(chosen: list[int]) -> np.ndarray:
        parts = []
        for first in range(0, len(chosen), ROWS_AT_ONCE):
            some = [words[i] for i in chosen[first : first + ROWS_AT_ONCE]]
            word, found, weight = _vectors(some)
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            hit = known[at] == found
            shared = np.zeros((len(some), len(known)))
            np.add.at(shared, (word[hit], at[hit]), weight[hit])
            parts.append(shared @ to_features)
        return np.concatenate(parts)

    # A text's worst word stands for it: at first by its odds, then by the machine trained so far.
    # Clean texts keep teaching all words that have ever been their worst.
    # A word has the same margin in every text, so each is scored once.
    every_word, weights, margins = pa.array(words), np.zeros(_BUCKETS), odds
    clean: set[int] = set()
    for _ in range(ROUNDS):
        worst = [int(b[np.argmax(margins[b])]) for b in bags]
        clean |= {w for w, label in zip(worst, y) if label < 0}
        insults = [w for w, label in zip(worst, y) if label > 0 and w not in clean]
        if not insults:
            return Model(np.zeros(_BUCKETS), 1.0, 1.0)
        chosen = insults + sorted(clean)
        solved = _support_vector_machine(features(chosen), np.repeat([1.0, -1.0], [len(insults), len(clean)]))
        weights[known] = to_features @ solved[:-1]
        margins = np.concatenate([_worst(some, weights) for _, some in blocks(every_word, SCORED_BYTES)])

    # The boundary makes the fewest errors in a corpus of this share.
    scores = np.array([margins[b].max() for b in bags])
    order = np.argsort(scores)
    missed = np.cumsum(y[order] > 0) / (y > 0).sum() * share
    alarms = 1 - np.cumsum(y[order] < 0) / (y < 0).sum()
    best = int(np.argmin(missed + alarms * (1 - share)))
    middle = (scores[order[best]] + scores[order[min(best + 1, len(order) - 1)]]) / 2
    return Model(weights, 4.0 / max(scores.std(), 1e-6), middle)


def train_on(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit the machine to texts of ``docs`` that ``labels`` marks with 1 (toxic) or 0.

    At most ``TRAINING_TEXTS`` of each class are drawn, by the hash of their ids.
    """
    labels = labels.select(F.col(id_col).alias("_id"), (F.col(label_col) == 1).alias("_toxic")).dropna()
    counts = {row["_toxic"]: row["count"] for row in labels.groupBy("_toxic").count().collect()}
    toxic, clean = (labels.where(F.col("_toxic") == kind).orderBy(F.xxhash64("_id")).limit(TRAINING_TEXTS) for kind in (True, False))
    docs = docs.select(F.col(f"`{id_col}`").alias("_doc"), F.col(f"`{text_col}`").alias("text"))
    drawn = docs.join(F.broadcast(toxic.unionByName(clean)), F.col("_doc") == F.col("_id"))
    rows = drawn.orderBy("_id", "text").select("text", "_toxic").collect()
    share = counts.get(True, 0) / max(sum(counts.values()), 1)
    return train([r["text"] for r in rows], [r["_toxic"] for r in rows], share or 0.1)


def with_toxicity(docs: DataFrame, model: Model, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; a half or more means toxic.

    Only the text counts. A null or empty text, or one without a word of
    ``LETTERS`` letters, has the score of a harmless word. An input column
    named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")
    names, text_at = docs.columns, docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, texts in blocks(batch.column(text_at), SCORED_BYTES):
                margins = _worst(texts, model.weights)
                scores = 1 / (1 + np.exp(np.clip(model.slope * (model.middle - margins), -500, 500)))
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(texts)).columns, pa.array(scores)], [*names, "toxicity"])

    return docs.mapInArrow(score, ", ".join([*(f"`{n}` {t}" for n, t in docs.dtypes), "toxicity double"]))
