"""The language model against plain counting, on small rows, and its gain over single words."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from medsupply.llm.language_model import PRIOR_WORDS, score_texts

TEXTS = [None, "", " \t", "The cat sat", "the CAT sat on the mat", "a\x0bb\x1fc É é", "unseen words here", "the cat " * 4000, "sat", "sat"]


def tokens_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in re.findall("[^\x20\x09-\x0d]+", text or "")] + [None]


def expected(rows):
    singles, pairs, states = Counter(), Counter(), Counter()
    for _, text, learned in rows:
        if learned:
            tokens = tokens_of(text)
            singles.update(tokens)
            pairs.update(zip(["", *tokens], tokens))
            states.update(["", *tokens[:-1]])
    n = sum(singles.values())
    single = lambda token: (singles[token] + 0.5) / (n + 0.5 * (len(singles) + 1))
    for doc, text, _ in rows:
        tokens = tokens_of(text)
        mixture = sum(math.log10((pairs[h, t] + PRIOR_WORDS * single(t)) / (states[h] + PRIOR_WORDS)) for h, t in zip(["", *tokens], tokens))
        yield doc, (len(tokens), sum(t in singles for t in tokens), n, sum(math.log10(single(t)) for t in tokens), mixture)


@pytest.mark.parametrize("block_bytes", [64, 16 << 20])
def test_scores_match_counting(spark, block_bytes):
    rows = [(i if i else None, text, i != 6) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean").selectExpr("*", "1 AS block", "2 AS `a.b`", "3 AS ID")
    got = {r["doc_id"]: tuple(r)[2:] for r in score_texts(docs, F.col("good"), block_bytes=block_bytes).collect()}
    assert len(got) == len(rows)
    for doc, values in expected(rows):
        assert got[doc] == pytest.approx(values)


def test_word_order_counts_on_unseen_texts(spark):
    draw, names = random.Random(5), [f"n{i}" for i in range(40)]
    sentence = lambda: " ".join(f"{draw.choice(names)} eats bread and {draw.choice(names)} drinks tea" for _ in range(5))
    docs = spark.createDataFrame([(i, sentence()) for i in range(200)], "doc_id long, text string")
    unseen = score_texts(docs, F.col("doc_id") % 5 != 0).where("NOT learned").agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > 0.6 * unseen[1]


def test_nothing_to_score_or_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    row = score_texts(docs, F.lit(None).cast("boolean")).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert row["score"] == pytest.approx(0)
