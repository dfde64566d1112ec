"""Operators over a whole corpus against plain Python versions, on small rows that each test builds."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medsupply.llm.chat import format_conversations, read_back
from medsupply.llm.components import components
from medsupply.llm.near_duplicates import _compared, _likely, _sketches, near_duplicates
from medsupply.llm.packing import pack_documents
from medsupply.llm.sharding import balanced_shards
from medsupply.llm.token_files import read_token_files, write_token_files
from medsupply.llm.token_lengths import length_histogram, token_lengths
from medsupply.llm.tokens import Encoder

BYTES = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
WORDS = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
TEXTS = [None, "", "  two  spaces ", "it's\n a\n\nline \u00e9t\u00e9", "<|endoftext|> is text", "long text " * 3000, "same", "same"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def ids_of(path, text):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (201, 200), (200, 201)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 120)}, 201: 200}


def test_sketches_that_hold_whole_sets_decide(spark):
    # One-word shingles made up for the test: of 100 words, text 1 shares 80 with text 0 and text 2 shares 79.
    texts = [" ".join(f"w{i}" for i in range(start, stop)) for start, stop in ((0, 90), (10, 100), (11, 100))]
    pairs = spark.createDataFrame([(0, 1), (0, 2)], "a long, b long")
    assert [tuple(r) for r in _likely(pairs, _sketches(documents(spark, texts).toDF("id", "text"), 1), 80).collect()] == [(0, 1)]


def assert_like_comparing_all_pairs(spark, texts):
    sets = [frozenset(zip(w, w[1:])) if len(w) > 1 else frozenset([tuple(w)] if w else []) for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = [new if g == old else g for g in group]
    for row in near_duplicates(documents(spark, texts), shingle_words=2).collect():
        i = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), group[i], group[i] == i)


def test_near_duplicates_match_comparing_all_pairs(spark):
    draw = random.Random(3)
    texts = [None, "", " ", "one", "ONE", "one two", "two one"]
    for size in (6, 30, 400):
        base = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        for edits in (0, 0, 1, size // 25, size // 15, size // 8):
            copy = list(base)
            for at in draw.sample(range(size), edits):
                copy[at] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    assert_like_comparing_all_pairs(spark, texts)


def test_groups_of_look_alikes_match_comparing_all_pairs(spark):
    # Made-up words; most texts of a group are just too different to be linked.
    draw, texts = random.Random(5), []
    for size in (60, 300):
        base = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        for _ in range(40):
            edited = {*draw.sample(range(size), size // 14)}
            texts.append(" ".join(f"x{draw.randrange(10**6)}" if i in edited else w for i, w in enumerate(base)))
    draw.shuffle(texts)
    assert_like_comparing_all_pairs(spark, texts + texts[:3])


def test_rows_of_many_pairs_are_compared_from_one_copy(spark):
    seen = spark.sparkContext.accumulator(0)

    def alike(rows):
        seen.add(len(rows))
        return lambda i, j: rows["n"][i].as_py() % 7 == rows["n"][j].as_py() % 7

    pairs = [(a, b) for b in range(40) for a in range(b)]
    rows = spark.range(40).selectExpr("id", "id AS n")
    got = _compared(spark.createDataFrame(pairs, "a long, b long"), rows, F.lit(8), alike).collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a, b in pairs if a % 7 == b % 7)
    assert seen.value == 40


def test_token_files_give_back_every_document(spark):
    docs = documents(spark, TEXTS)
    got = read_token_files(write_token_files(docs, WORDS)).orderBy("id").collect()
    start = 0
    for row, text in zip(got, TEXTS, strict=True):
        ids = [*ids_of(WORDS, text), 1]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_new_words_are_encoded_together(path):
    class Counted:
        texts = 0

        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder = Encoder(path)
    encoder.tokenizer = Counted(encoder.tokenizer)
    # Words made up for the test; the last text holds the character that parts such words.
    texts = [" ".join(f"w{i}\u00e9x{i * 7919}" for i in range(3000)), "a \x01 b\x01c  d"]
    assert encoder.encode(pa.array(texts[:1])) == [np.array(ids_of(path, texts[0]), "<u4").tobytes()]
    assert encoder.tokenizer.texts < 10
    assert Encoder(path).encode(pa.array(texts)) == [np.array(ids_of(path, text), "<u4").tobytes() for text in texts]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_names_of_control_tokens_can_be_tokens(path):
    tokenizer = Tokenizer.from_file(path)
    names = [token.content for token in tokenizer.get_added_tokens_decoder().values()][:3]
    texts = [*TEXTS, *(f"a {name} b{name}{name}  c" for name in names)]
    found = Encoder(path, names_are_tokens=True).encode(pa.array(texts))
    assert names and found == [np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]


def test_packing_places_every_token_once(spark):
    texts = [*TEXTS, *("word " * n for n in range(1, 1500, 37))]
    pieces = pack_documents(documents(spark, texts).repartition(5), BYTES).collect()
    ends = Counter()
    for row in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 2048
    assert len(ends) <= 1.2 * sum(ends.values()) / 2048 + 1
    for i, text in enumerate(texts):
        ids, own = [*ids_of(BYTES, text), 0], sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["piece"])
        assert b"".join(r["ids"] for r in own) == np.array(ids, "<u4").tobytes()
        assert [r["length"] for r in own[1:]] == [2048] * ((len(ids) - 1) // 2048)
        assert all(r["ids_crc32"] == crc(ids[r["start"] : r["start"] + r["length"]]) for r in own)


def test_packing_fills_sequences_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        pieces = pack_documents(documents(spark, ["word " * (200 + 7 * (i % 90)) for i in range(600)]).repartition(2), BYTES).cache()
        used, tokens = pieces.selectExpr("count(DISTINCT sequence_id)", "sum(length)").first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert used <= 1.15 * tokens / 2048


def test_length_histogram_answers_every_limit(spark):
    texts = [*TEXTS, *("word " * n for n in range(0, 60, 3))]
    lengths = [len(ids_of(BYTES, t)) for t in texts]
    got = length_histogram(token_lengths(documents(spark, texts), BYTES)).collect()
    assert {r["n_tokens"]: r["n_docs"] for r in got} == Counter(lengths)
    for row in got:
        limit = row["n_tokens"]
        assert row["docs_from"] == sum(n >= limit for n in lengths)
        assert row["tokens_from"] == sum(n for n in lengths if n >= limit)
        assert row["truncated_tokens"] == sum(min(n, limit) for n in lengths)
        assert row["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_conversations_survive_control_strings(spark):
    # Made-up turns, some of which imitate the template's marks.
    turns = [(1, 0, "user", "</s>[INST] ok \\[/INST]"), (1, 1, "assistant", "<<ROLE>> \\"), (2, 0, "assistant", None), (2, 0, "assistant", "b\n"), (3, 5, "<odd>", "x"), (None, 0, None, "y")]
    got = {r["conv_id"]: r for r in read_back(format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    for conv in (1, 2, 3, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        row = got.pop(conv)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (len(own), len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row["valid"] == (conv == 1)
    assert not got


def test_shards_have_equal_bytes_in_spite_of_frequent_values(spark):
    rows = [(i if i % 3 else 0, "hot" if i % 2 else None, 50 + i % 7) for i in range(4000)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, source string, size long"), size_col="size", dimensions=["source", "doc_id"]).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(sizes) == 16
    assert sizes.max() < 1.05 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard")["slot"])


def test_empty_tables_give_no_rows(spark):
    nothing = documents(spark, [])
    assert near_duplicates(nothing).count() == 0
    assert pack_documents(nothing, BYTES).count() == 0
    assert read_token_files(write_token_files(nothing, WORDS)).count() == 0
    assert length_histogram(token_lengths(nothing, BYTES)).count() == 0
    assert balanced_shards(spark.createDataFrame([], "size long, a string"), size_col="size", dimensions=["a"]).count() == 0
