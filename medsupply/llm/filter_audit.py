"""How document filters overlap, and what each order of applying them would cost.

What a filter removes depends on what earlier filters have already removed. All
of that follows from how many documents fail each combination of filters. The
corpus is read for those counts only, and every order is worked out from them.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsupply.llm.storage import saved

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"
#: Texts that may have a copy are found by so many values of their hash; at most so many rows are broadcast.
HASH_BUCKETS = 1 << 20


def own_failures(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id, part, fails, hash``: the letters of the filters that each text fails by itself, and the hash of the text.

    A fails with fewer than 100 words, B if less than 80 percent of them are
    distinct, C if more than a tenth of the characters are capitals A-Z, and D
    with any of ``#$%&*|``. Words are separated by ASCII white space. A null
    text or part is empty.
    """
    text, part = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (text_col, part_col))
    # Words are named first, so that Spark splits a text once.
    split = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        part.alias("part"),
        text.alias("text"),
        F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda word: word != "").alias("words"),
    )
    n = F.size("words")
    failed = {
        "A": n < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT_PERCENT * n,
        "C": 100 * F.char_length(F.regexp_replace("text", "[^A-Z]+", "")) > MOST_CAPITALS_PERCENT * F.char_length("text"),
        "D": F.col("text").rlike(SYMBOLS),
    }
    fails = F.concat(*(F.when(condition, name).otherwise("") for name, condition in failed.items()))
    return split.select("id", "part", fails.alias("fails"), F.xxhash64("text").alias("hash"))


def later_copies(docs: DataFrame, hashes: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` of every document whose text is also that of a smaller id.

    ``hashes`` holds ``id, hash`` of the same documents. Only texts whose hash
    recurs are shuffled. The smallest id of each text is found before the join,
    so that a large group of copies meets a single row.
    """
    bucket = F.pmod("hash", F.lit(HASH_BUCKETS))
    recurring = hashes.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("hash"))
    texts = texts.withColumn("bucket", bucket).join(F.broadcast(recurring.select(bucket.alias("bucket")).distinct()), "bucket", "left_semi")
    # Written, so that adaptive execution can split a group of copies in the join.
    firsts = saved(texts.groupBy("hash", "text").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"), "first-texts")
    one, two = texts.alias("one"), firsts.alias("two")
    same = (F.col("one.hash") == F.col("two.hash")) & (F.col("one.text") == F.col("two.text")) & (F.col("one.id") > F.col("two.first"))
    return one.join(two, same, "left_semi").select("id").distinct()


def failure_counts(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """``part, fails, n, good, toxic``: documents by the combination of filters that they fail.

    E fails a text that a smaller id has too. ``labels (doc_id, quality,
    toxic)`` may cover some documents only. Rows of one id are one document,
    which fails what any of them fails. Rows without an id count each; they
    have no labels and never fail E.
    """
    own = saved(own_failures(docs, **columns), "failures")
    others = {k: v for k, v in columns.items() if k != "part_col"}
    zero = F.lit(False)
    known = own.where("id IS NOT NULL").select("id", "part", "fails", zero.alias("good"), zero.alias("toxic"))
    copies = later_copies(docs, own, **others).select("id", F.lit(None).cast("string").alias("part"), F.lit("E").alias("fails"), zero.alias("good"), zero.alias("toxic"))
    labelled = labels.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("id"), F.lit(None).cast("string").alias("part"), F.lit("").alias("fails"),
        F.coalesce(F.col("quality") == 1, zero).alias("good"), F.coalesce(F.col("toxic") == 1, zero).alias("toxic"),
    )
    letters = (F.max(F.when(F.contains("fails", F.lit(name)), name).otherwise("")) for name in FILTERS)
    each = (
        known.unionByName(copies).unionByName(labelled).groupBy("id")
        .agg(F.min("part").alias("part"), F.concat(*letters).alias("fails"), F.max("good").alias("good"), F.max("toxic").alias("toxic"))
        .where("part IS NOT NULL").drop("id")
    )
    each = each.unionByName(own.where("id IS NULL").select("part", "fails", zero.alias("good"), zero.alias("toxic")))
    return each.groupBy("part", "fails").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def order_effects(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, per part.

    ``counts`` comes from :func:`failure_counts`. Per ``part, filter_order,
    step``: documents ``kept`` after the step and ``removed`` in it, those that
    fail its filter but were removed before (``redundant``) or fail no other
    (``unique_fails``), good and toxic documents among the removed, and
    ``shapley``, what the filter removes summed over all orders. Steps that
    remove nothing have rows too; an empty corpus has none.
    """
    orders = F.explode(F.lit(["".join(order) for order in permutations(FILTERS)])).alias("filter_order")
    steps = counts.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    steps = steps.select(
        "*",
        F.contains("fails", F.substring("filter_order", F.col("step"), F.lit(1))).alias("fails_it"),
        (F.call_function("translate", F.col("fails"), F.substring("filter_order", F.lit(1), F.col("step") - 1), F.lit("")) != F.col("fails")).alias("gone"),
    )
    total = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0))
    here, fails_it, gone = F.col("fails_it") & ~F.col("gone"), F.col("fails_it"), F.col("gone")
    # A filter comes first among those that a document fails in an equal share of all orders.
    share = F.when(fails_it, (F.col("n") * factorial(len(FILTERS)) / F.length("fails")).cast("long")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails_it & ~gone).alias("kept"),
        total(here).alias("removed"),
        total(fails_it & gone).alias("redundant"),
        total(fails_it & (F.length("fails") == 1)).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
        F.sum(share).alias("shapley"),
    )
