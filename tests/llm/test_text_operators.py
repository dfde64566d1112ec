"""Scans of single texts against plain Python versions, on small rows that each test builds."""

import re
import tracemalloc
from itertools import chain

import pytest

from medsupply.llm.decontamination import find_benchmark_passages
from medsupply.llm.licences import PHRASES, TEMPLATES, find_licences, suffix_automaton
from medsupply.llm.quality_rules import judged, measured
from medsupply.llm.toxicity import train, with_toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}

ODD_TEXTS = [None, "", " \n\t ", "one", "É é", "a\x00b", "word " * 30_000, "same text", "same text"]


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def rows(spark, texts):
    return spark.createDataFrame([(i, t, f"host{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, source string")


def test_benchmark_passages_match_plain_search(spark):
    passage = "The quick brown fox jumps over the lazy dog and then sleeps until noon"
    items = [(1, passage), (2, "short ITEM"), (3, None), (4, "..."), (None, "lone"), (1, passage)]
    texts = [*ODD_TEXTS, f"x {passage.upper()}!", " ".join(passage.split()[2:13]), " ".join(passage.split()[:9]), "a short, item. lone", f"{passage} {passage}"]
    windows = {}
    for name, text in items:
        found = words_of(text)
        size = min(10, len(found))
        for k in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[k : k + size]), set()).add("" if name is None else str(name))
    got = find_benchmark_passages(rows(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    for row in got.collect():
        own, hit, names = words_of(row["text"]), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= ids
        assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (len(own), len(hit), sorted(names), bool(hit))


def test_benchmark_passages_with_an_empty_benchmark_and_no_documents(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert not find_benchmark_passages(rows(spark, ["a b"]), nothing).first()["contaminated"]
    assert find_benchmark_passages(rows(spark, []), nothing).count() == 0


def test_suffix_automaton_knows_every_run_and_where_it_ends():
    texts = [[0, 1, 0, 0, 1], [1, 0, 0], [2, 0, 1, 0, 1]]
    states = suffix_automaton(texts)
    for words in texts:
        for start in range(len(words)):
            for stop in range(start + 1, len(words) + 1):
                run, state = words[start:stop], 0
                for word in run:
                    state = states[state].following[word]
                ends = {(n, k + len(run)) for n, t in enumerate(texts) for k in range(len(t)) if t[k : k + len(run)] == run}
                assert states[state].ends == ends


def test_licences(spark):
    texts = [*ODD_TEXTS, "Under the MIT License, or CC-BY; mit license", TEMPLATES["bsd"], " ".join(TEMPLATES["mit"].split()[10:45]), "the license of the software"]
    for row in find_licences(rows(spark, texts)).collect():
        own = words_of(texts[row["doc_id"]])
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()]
        assert (row["n_words"], row["n_base"]) == (len(own), len(places))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
    labels = [r["labels"] for r in find_licences(rows(spark, texts)).orderBy("doc_id").collect()]
    assert labels[-4:] == ["cc-by,mit", "bsd", "mit", ""]


def test_quality_measures_and_verdicts(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [*ODD_TEXTS, good, "x y z\nx y z\n\n" + good, "a b c d a b c " + good, " ".join(f"w{i}##" for i in range(80))]
    got = {r["doc_id"]: r for r in judged(measured(rows(spark, texts).selectExpr("*", "doc_id AS n_words"))).collect()}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[k : k + 3]) for k in range(len(own) - 2)]
        counts = {w: windows.count(w) if len(windows) < 1000 else 2 for w in set(windows)}
        repeated = set(chain.from_iterable(range(k, k + 3) for k, w in enumerate(windows) if counts[w] > 1))
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\x0b\f\r")]
        want = (len(own), sum(map(len, own)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want
        assert row["base_failed"] == (len(own) < 50 or 2 * len(repeated) > len(own))
    assert [got[len(texts) - k]["kept"] for k in (4, 3, 2, 1)] == [True, False, True, False]


def test_a_host_of_failures_is_rejected_and_a_small_one_is_not(spark):
    good = " ".join(f"word{i}" for i in range(60))
    hosts = [("bad", "x")] * 99 + [("bad", good)] + [("fine", good)] * 99 + [(None, good)]
    docs = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(hosts)], "doc_id long, source string, text string")
    kept = [r["source"] for r in judged(measured(docs)).where("kept").collect()]
    assert kept.count("fine") == 99 and kept.count(None) == 1 and "bad" not in kept


def test_toxicity_knows_insults_with_gaps_and_inserted_characters(spark):
    # Invented insults in invented sentences.
    clean = [f"the {a} walks to {b} and reads a letter" for a in ("farmer", "painter", "teacher", "sailor") for b in ("market", "harbour", "village", "garden")]
    toxic = [f"{text} you {insult}" for text in clean for insult in ("grumblewort", "snotfeather")]
    model = train(clean * 2 + toxic, [False] * 32 + [True] * 32)
    unseen = ["a baker reads to the farmer", "what a GRUMBLEWORT", "you grumble-wort", "you s n o t f e a t h e r", "such snottfeather", None, "", "!?"]
    got = with_toxicity(rows(spark, unseen), model).orderBy("doc_id").collect()
    assert [r["toxicity"] >= 0.5 for r in got] == [False, True, True, True, True, False, False, False]
    assert not train([], []).weights.any() and not train(["a"], [True]).weights.any()


def test_training_on_toxicity_holds_each_word_once():
    # Invented words, of which every text has nearly all.
    usual = " ".join(f"usual{chr(97 + i % 26)}{i}" for i in range(1000))
    toxic = [i % 4 == 0 for i in range(1000)]
    texts = [f"{usual} {'grumblewort' if insulting else 'farmer'}" for insulting in toxic]
    tracemalloc.start()
    try:
        assert train(texts, toxic).weights.any()
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("operator", [find_licences, measured])
def test_empty_tables_stay_empty(spark, operator):
    assert operator(rows(spark, [])).count() == 0
