"""The filter audit against applying every order of the filters to the rows one by one."""

import re
from itertools import permutations

from medsupply.llm.filter_audit import failure_counts, order_effects

WORDS = " ".join(f"w{i}" for i in range(120))
DOCS = [
    (1, "en", WORDS), (2, "en", WORDS), (3, "fr", WORDS), (4, None, None), (5, "en", ""), (6, "en", "A " * 130), (7, "fr", "tag#1 " + WORDS),
    (8, "fr", WORDS.upper()), (9, "en", "Été \x0b\x1f " * 60), (10, "fr", "AB$ x"), (11, "en", "AB$ x"), (12, "en", WORDS + " "),
]
LABELS = [(1, 1, 0), (2, 1, 1), (6, 0, 1), (10, 1, None), (99, 1, 1), (None, 1, 1)]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def expected():
    fails = {}
    for doc, _, text in DOCS:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails[doc] = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": any(other < doc and (t or "") == text for other, _, t in DOCS),
        }
    good, toxic = {d for d, q, _ in LABELS if q == 1}, {d for d, _, t in LABELS if t == 1}
    rows, removals = {}, {}
    for part in {lang or "" for _, lang, _ in DOCS}:
        for order in permutations("ABCDE"):
            left = {doc for doc, lang, _ in DOCS if (lang or "") == part}
            everyone = set(left)
            for step, name in enumerate(order, 1):
                failing = {doc for doc in everyone if fails[doc][name]}
                gone = failing & left
                left -= gone
                alone = sum(sum(fails[doc].values()) == 1 for doc in failing)
                rows[part, "".join(order), step] = [len(left), len(gone), len(failing - gone), alone, len(gone & good), len(gone & toxic)]
                removals[part, name] = removals.get((part, name), 0) + len(gone)
    return {key: (*row, removals[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_every_order_matches_filtering_step_by_step(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, lang string, text string").selectExpr("*", "1 AS fails", "2 AS `a.b`", "3 AS hash", "4 AS PART")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = order_effects(failure_counts(docs, labels)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in COUNTS) for r in got} == expected()
    assert len(got) == 3 * 120 * 5


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "en", "x"), (1, "en", "x"), (None, "en", "x"), (None, "en", "x"), (2, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    counts = failure_counts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert {r["fails"]: r["n"] for r in counts.collect()} == {"A": 3, "AE": 1}
    assert order_effects(failure_counts(docs.limit(0), docs.selectExpr("doc_id", "1 AS quality", "1 AS toxic"))).count() == 0
