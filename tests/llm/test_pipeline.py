"""The corpus pipeline and the verdicts on hosts, on small rows that each test builds."""

import random

import pytest

import corpus_pipeline
from medsupply.llm.decontamination import find_benchmark_passages
from medsupply.llm.quality_rules import judged, measured, prior_weight
from medsupply.llm.storage import saved


def prose(draw, words=90):
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(words))


def test_stages_drop_what_they_should_and_keep_further_columns(spark, tmp_path):
    draw = random.Random(5)
    texts = [prose(draw) for _ in range(40)]
    passage = prose(draw, 12)
    texts += [texts[0], texts[1] + " tail", f"{prose(draw)} {passage} {prose(draw)}", "too short", "", None]
    # An invented insult marks the toxic texts of this test.
    texts += [f"{prose(draw)} grumblefink {prose(draw)}" for _ in range(12)]
    names = "doc_id long, source string, text string, _id long, N_HIT string, kept string, `a.b` string, _host int"
    docs = spark.createDataFrame([(i, f"s{i % 3}" if i % 7 else None, t, i, None, "x", f"b{i}", i) for i, t in enumerate(texts)], names)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 46)) for i in range(57)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", passage), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, str(tmp_path)), name)
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == ["doc_id", "source", "text", "_id", "N_HIT", "kept", "a.b", "_host"]
            assert all(r["a.b"] == f"b{r['doc_id']}" and r["_id"] == r["doc_id"] for r in docs.collect())
    assert left["toxicity"] == set(range(46))
    assert left["quality"] == set(range(43))
    assert left["near_duplicates"] == set(range(40)) | {42}
    assert left["decontamination"] == left["packing"] == set(range(40))


def test_operators_keep_columns_named_like_their_own_steps(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5, 6, 7)], "doc_id long, text string, source string, _words int, _hits int, N_HIT int")
    row = judged(measured(docs)).first()
    assert (row["_words"], row["_hits"], row["n_words"], row["kept"]) == (5, 6, 2, False)
    row = find_benchmark_passages(docs, spark.createDataFrame([("q", "a b")], "item_id string, text string")).first()
    assert (row["_words"], row["_hits"], row["n_hit"], row["items"]) == (5, 6, 2, ["q"])


def test_one_bad_host_among_twenty_is_rejected(spark):
    draw = random.Random(9)
    bad = lambda host, i: i < (18 if host == 0 else host % 3)
    rows = [(f"h{host}", "short" if bad(host, i) else prose(draw, 60)) for host in range(20) for i in range(20)]
    got = judged(saved(measured(spark.createDataFrame([*rows, (None, prose(draw, 60))], "source string, text string")), "quality")).collect()

    sizes = [(20, sum(bad(host, i) for i in range(20))) for host in range(20)] + [(1, 0)]
    mean = sum(b for _, b in sizes) / sum(n for n, _ in sizes)
    spread = sum((b / n - mean) ** 2 for n, b in sizes) / len(sizes)
    weight = prior_weight(mean, spread, sum(1 / n for n, _ in sizes) / len(sizes))
    for row in got:
        n, b = sizes[-1 if row["source"] is None else int(row["source"][1:])]
        assert row["host_failure_rate"] == pytest.approx((b + weight * mean) / (n + weight))
        assert row["kept"] == (row["source"] != "h0" and row["n_words"] == 60)


def test_prior_weight_leaves_out_chance():
    # Hosts of 10 documents whose true rates have a correlation of 1 / (19 + 1).
    assert prior_weight(0.5, 0.25 * (0.1 + 0.9 * 0.05), 0.1) == pytest.approx(19)
    assert prior_weight(0.5, 0.25 * 0.1, 0.1) == 1e6
    assert prior_weight(0.0, 0.0, None) == 1e6
