"""Licence texts and mentions inside documents, whole or in parts.

A generalised suffix automaton holds all runs of words of the licence
templates. Streaming a document through it gives, at every word, the longest
run that ends there and stands in some template. Long runs that follow each
other in one template are chained into a covered span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsupply.llm.words import PLAIN, blocks, shingle_hashes, word_hashes

#: Phrases that name a licence wherever they stand, and the label that they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Openings of public licence texts and notices.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License. To view a copy of this license, "
    "visit http://creativecommons.org/licenses/by/4.0/",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
    "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}

#: Words of a run that counts as evidence of a template.
LONG_RUN = 5
#: Words of a document between two runs of one span.
MOST_BETWEEN = 12
#: Share of a template that a span has to cover for its label.
LEAST_COVERED = 0.5

RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


@dataclass
class State:
    """Runs of words that end at the same places of the templates."""

    length: int
    link: int = -1
    following: dict[int, int] = field(default_factory=dict)
    #: Template and word after the run, for every place where it ends.
    ends: set[tuple[int, int]] = field(default_factory=set)


def suffix_automaton(texts: list[list[int]]) -> list[State]:
    """The smallest automaton that accepts every run of words of ``texts``."""
    states = [State(0)]
    for number, words in enumerate(texts):
        last = 0
        for at, word in enumerate(words, 1):
            known = states[last].following.get(word)
            if known is not None and states[known].length == states[last].length + 1:
                last = known
            else:
                new = None
                if known is None:
                    new = len(states)
                    states.append(State(states[last].length + 1, 0))
                    before = last
                    while before >= 0 and word not in states[before].following:
                        states[before].following[word] = new
                        before = states[before].link
                else:
                    before = last
                if before >= 0:
                    target = states[before].following[word]
                    if states[target].length > states[before].length + 1:
                        # Shorter runs of this state end at more places from now on, so they get a state of their own.
                        split = len(states)
                        states.append(State(states[before].length + 1, states[target].link, dict(states[target].following), set()))
                        states[target].link = split
                        while before >= 0 and states[before].following.get(word) == target:
                            states[before].following[word] = split
                            before = states[before].link
                        target = split
                    if new is not None:
                        states[new].link = target
                last = target if new is None else new
            states[last].ends.add((number, at))
    for state in sorted(states[1:], key=lambda s: -s.length):
        states[state.link].ends |= state.ends
    states[0].ends.clear()
    return states


@dataclass
class Scanner:
    """The automaton of all phrases and templates, with what marks a run that is worth a look."""

    labels: list[str]
    lengths: list[int]
    n_phrases: int
    states: list[State]
    pairs: np.ndarray
    phrase_pairs: set[int]

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrases as (start, phrase), and longest runs as (start, length, state)."""
        phrases, runs, state, length = [], [], 0, 0
        for at, word in enumerate(words):
            before = (at - length, length, state)
            while state and word not in self.states[state].following:
                state = self.states[state].link
                length = self.states[state].length
            state = self.states[state].following.get(word, 0)
            length = length + 1 if state else 0
            if length <= before[1] and before[1] >= LONG_RUN:
                runs.append(before)
            for template, end in self.states[state].ends:
                if template < self.n_phrases and end == self.lengths[template] <= length:
                    phrases.append((at + 1 - end, template))
            # A longer run may still end with a phrase of its own state's suffixes.
            up = self.states[state].link
            while up > 0:
                for template, end in self.states[up].ends - self.states[state].ends:
                    if template < self.n_phrases and end == self.lengths[template] <= self.states[up].length:
                        phrases.append((at + 1 - end, template))
                up = self.states[up].link
        if length >= LONG_RUN:
            runs.append((len(words) - length, length, state))
        return sorted(set(phrases)), runs

    def covered(self, runs: list[tuple[int, int, int]]) -> dict[int, float]:
        """The largest share of each template that a chain of ``runs`` covers."""
        open_spans: dict[int, tuple[int, int, int]] = {}
        best: dict[int, float] = {}
        for start, length, state in runs:
            for template, end in sorted(self.states[state].ends):
                text_end, template_end, words = open_spans.get(template, (-MOST_BETWEEN - 1, 0, 0))
                if start - text_end > MOST_BETWEEN or end <= template_end:
                    template_end, words = 0, 0
                words += min(length, end - template_end)
                open_spans[template] = (start + length, end, words)
                best[template] = max(best.get(template, 0.0), words / self.lengths[template])
        return best


@lru_cache(maxsize=1)
def scanner() -> Scanner:
    """Built once for each Python worker."""
    names = [*PHRASES.values(), *TEMPLATES]
    texts = [word_hashes(pa.array([t]), PLAIN).hashes for t in (*PHRASES, *TEMPLATES.values())]
    pairs = [shingle_hashes(t, 2) for t in texts]
    phrase_pairs = {int(p[0]) for t, p in zip(texts[: len(PHRASES)], pairs) if len(t) == 2}
    return Scanner(names, [len(t) for t in texts], len(PHRASES), suffix_automaton([t.tolist() for t in texts]), np.unique(np.concatenate(pairs)), phrase_pairs)


def _findings(words: np.ndarray, text_of: np.ndarray) -> dict[int, tuple[list, list]]:
    """Phrases and runs of each text. Only words in pairs that some template holds go through the automaton."""
    known = scanner()
    found: dict[int, tuple[list, list]] = {}
    if len(words) < 2:
        return found
    pairs = shingle_hashes(words, 2)
    at = np.minimum(np.searchsorted(known.pairs, pairs), len(known.pairs) - 1)
    likely = np.flatnonzero((known.pairs[at] == pairs) & (text_of[1:] == text_of[:-1]))
    starts = likely[np.diff(likely, prepend=-2) > 1]
    stops = likely[np.diff(likely, append=len(words) + 1) > 1] + 2
    # Two neighbours can belong to different texts, but a run of pairs never crosses from one to the next.
    for start, stop in zip(starts.tolist(), stops.tolist()):
        if stop - start > 2 or int(pairs[start]) in known.phrase_pairs:
            phrases, runs = known.scan(words[start:stop].tolist())
            if phrases or runs:
                own = found.setdefault(int(text_of[start]), ([], []))
                own[0].extend((start + s, p) for s, p in phrases)
                own[1].extend((start + s, n, state) for s, n, state in runs)
    return found


def find_licences(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with the licences that each row names or holds.

    Words are runs of digits, letters and characters outside ASCII, with A-Z
    lower-cased. ``n_base`` counts the places of ``PHRASES``; ``first_word`` and
    ``last_word`` are the first and last of them, by words from 0, or null.
    ``base_labels`` are theirs; ``labels`` also has those of templates of which
    a span covers enough. Both are distinct, sorted and joined by commas.
    ``score`` is 1 with a phrase, else the largest covered share. A null or
    empty text has no words and no labels. Input columns named like a result
    are dropped.
    """
    results = [column.split()[0] for column in RESULT.split(", ")]
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c == text_col or c.lower() not in results))
    kept, text_at = [c for c in docs.columns if c != text_col], docs.columns.index(text_col)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = scanner()
        for batch in batches:
            rows = []
            for _, texts in blocks(batch.column(text_at)):
                words = word_hashes(texts, PLAIN)
                counts = np.diff(words.first)
                found = _findings(words.hashes, np.repeat(np.arange(len(texts)), counts))
                for i, n in enumerate(counts.tolist()):
                    phrases, runs = found.get(i, ((), ()))
                    covered = known.covered(runs) if runs else {}
                    base = {known.labels[p] for _, p in phrases}
                    more = {known.labels[t] for t, share in covered.items() if t >= known.n_phrases and share >= LEAST_COVERED}
                    places = [s - int(words.first[i]) for s, _ in phrases]
                    score = 1.0 if base else min(1.0, max(covered.values(), default=0.0))
                    rows.append((n, len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | more)), score))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*(c for i, c in enumerate(batch.columns) if i != text_at), *columns], [*kept, *results])

    return docs.mapInArrow(find, ", ".join([*(f"`{n}` {t}" for n, t in docs.dtypes if n != text_col), RESULT]))
