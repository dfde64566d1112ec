"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is the smallest
``SKETCH_SIZE`` hashes of its set. Sketches of two documents together hold the
sketch of their union, so the share of its values that both retain estimates
their Jaccard similarity. Inverted lists of retained values propose pairs, the
estimate drops most of the wrong ones, and the full shingle sets decide.

A table of fixed size tells roughly which values are common. Each document puts
those last and picks the few values that it needs before any is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medsupply.llm.components import components
from medsupply.llm.storage import saved
from medsupply.llm.words import SPACED, blocks, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
SKETCH_SIZE = 256
#: Of the union's 256 smallest hashes, documents of similarity 0.8 share 205 on average, with a standard deviation
#: of 6.4 at most. Fewer than this number are 4.7 deviations away: one pair in a million at the threshold itself,
#: and practically none above it.
LEAST_SHARED = 175
#: So many standard deviations below its mean, a similar pair's share is found once in a million times.
DEVIATIONS = 4.75
#: Values are counted by so many remainders. The counts only order values, so sharing one costs time but no pair.
COUNTERS = 1 << 20
#: Chance that a similar pair shares none of the values by which its documents are looked up.
MISSED = 1e-11
#: Bits of a signature, each from the smallest hash among its share of all. Texts of similarity 0.8 differ in 13 on
#: average, with a standard deviation of 3.4; unrelated ones in 64. As for sketches, more than this are 4.7 deviations away.
SIGNATURE_BITS = 128
MOST_DIFFERENT = 29
#: Bits of an id's hash by which documents that no pair needs are passed over; at most so many rows are broadcast.
ID_BUCKETS = 1 << 20
#: Bytes of sketches or texts that one side of a cell of pairs holds on average.
CELL_BYTES = 1 << 22


def _shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    return np.unique(shingle_hashes(words, n) >> np.uint64(1)).astype(np.int64)


def _signature(found: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers; ``found`` is sorted, and the smallest hash of a bit is written last."""
    bits = np.zeros(SIGNATURE_BITS, np.uint8)
    bits[found[::-1] % SIGNATURE_BITS] = (found[::-1] >> 30) & 1
    return np.packbits(bits).view(np.int64)


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """For ``id, text``: the set's size, two fingerprints that stand for the whole set, its signature and its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Sketches are as large as texts, so those of a few texts at a time go back.
            for start, texts in blocks(batch.column(1)):
                rows, words = [], word_hashes(texts, SPACED)
                for i in range(len(texts)):
                    found = _shingle_set(words.of(i), shingle_words)
                    # Sums of two unrelated functions of the hashes; both wrap around at 64 bits.
                    prints = (found.sum(), (found * (found >> 7)).sum()) if len(found) else (0, 0)
                    rows.append((len(found), *prints, *_signature(found), found[:SKETCH_SIZE]))
                *numbers, kept = zip(*rows)
                ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
                values = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept)))
                ids = batch.column(0).slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in numbers), values], ["id", "n", "print1", "print2", "sign1", "sign2", "sketch"])

    return docs.mapInArrow(sketch, "id long, n long, print1 long, print2 long, sign1 long, sign2 long, sketch array<long>")


def _rough_counts(sketches: DataFrame) -> np.ndarray:
    """How many retained values share each remainder by ``COUNTERS``."""
    values = sketches.select(F.explode("sketch").alias("value"))
    rows = values.groupBy((F.col("value") % COUNTERS).cast("int").alias("at")).agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows["at"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _similar_sizes(one: Column, two: Column, percent: int) -> Column:
    return F.greatest(one, two) * percent <= F.least(one, two) * 100


def _can_share(n_a: Column, left_a: Column, n_b: Column, left_b: Column, percent: int) -> Column:
    """Whether two sets can still be similar if a value is the first that they share.

    ``left`` counts the values from that one on. It bounds what they share, if
    the sketches hold the whole sets.
    """
    cut_short = F.greatest(n_a, n_b) > SKETCH_SIZE
    return cut_short | (F.least(left_a, left_b) * (100 + percent) >= (n_a + n_b) * percent)


def _inverted_lists(sketches: DataFrame, classes: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """``value, id, n, left, before1, before2, sign1, sign2``: retained values with the documents that have to be looked up by them.

    ``before1`` and ``before2`` are the last two values before it by which the document is looked up too.

    Two similar documents share at least ``need`` retained values. If both
    leave out the same-ordered last ``need - 1`` of their values, a shared one
    remains. Far fewer are enough for most: hashes order the values at random, so
    each is shared with a chance that the similarity bounds from below. Common
    values, such as those of frequent phrases, come last and may be the very
    ones that are shared, so a document with many of them is looked up by more.
    """
    # Chance puts no counter so far above the mean.
    common = counts.mean() + 6 * counts.mean() ** 0.5 + 64
    shared = sketches.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for n, sketch in zip(batch.column(1).to_pylist(), batch.column(4)):
                values = sketch.values.to_numpy()
                whole = -(-n * percent // 100)
                # A set that no partner's sketch can cut short shares the exact bound, others the likely one.
                need = whole if n * 100 <= SKETCH_SIZE * percent else min(whole, LEAST_SHARED)
                known = shared.value[values % COUNTERS]
                known[known <= common] = 0
                # The most that can be unshared among the values that aren't common.
                apart = (1 - percent / 100) * len(values) / max(np.count_nonzero(known == 0), 1)
                enough = np.ceil(np.log(MISSED) / np.log(apart)) if apart < 1 else np.inf
                found.append(values[np.lexsort((values, known))][: int(min(len(values) - need + 1, enough))])
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            kept = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array([len(x) for x in batch.column(4)], pa.int64()), kept], ["id", "n", "print1", "print2", "size", "kept"])

    # One set of values for each shingle set, so that copies make no lists. Only the few that are kept are shuffled for that.
    chosen = sketches.where("n > 0 AND id IS NOT NULL").select("id", "n", "print1", "print2", "sketch")
    chosen = chosen.mapInArrow(rarest, "id long, n long, print1 long, print2 long, size long, kept array<long>")
    own = chosen.groupBy("n", "print1", "print2").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("kept").alias("kept"))
    postings = own.select("id", "n", "size", "kept", F.posexplode("kept").alias("place", "value"))
    earlier = (F.when(F.col("place") >= k, F.get("kept", F.col("place") - k)).alias(f"before{k}") for k in (1, 2))
    postings = saved(postings.select("value", "id", "n", (F.col("size") - F.col("place")).alias("left"), *earlier), "postings")
    recurring = postings.groupBy("value").agg(F.count("*").alias("df")).where("df > 1").select("value")
    return postings.join(recurring, "value").join(classes.select("id", "sign1", "sign2"), "id").select("value", "id", "n", "left", "before1", "before2", "sign1", "sign2")


def _differing(one: str, two: str, every: str = "all", some: str = "any") -> Column:
    """Signature bits in which every member of one group differs from every member of another.

    ``all`` has the bits that all members of a group set, ``any`` those that some member sets.
    For a single document ``one``, ``every`` and ``some`` both name its signature.
    """
    parts = (f"bit_count(({one}.{every}{k} & ~{two}.any{k}) | ({two}.all{k} & ~{one}.{some}{k}))" for k in (1, 2))
    return F.expr(" + ".join(parts))


def _found_before(one: str, two: str) -> Column:
    """Whether both are in the list of an earlier value too."""
    return F.expr(" OR ".join(f"coalesce({one}.before{k} IN ({two}.before1, {two}.before2), false)" for k in (1, 2)))


def _first_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """The smallest member of every list with each of the others."""
    hubs = lists.groupBy("value").agg(F.min(F.struct("id", "n", "left", "sign1", "sign2")).alias("hub"))
    return (
        lists.join(hubs, "value")
        .where(
            (F.col("id") > F.col("hub.id"))
            & _similar_sizes(F.col("n"), F.col("hub.n"), percent)
            & _can_share(F.col("n"), F.col("left"), F.col("hub.n"), F.col("hub.left"), percent)
            & F.expr(f"bit_count(sign1 ^ hub.sign1) + bit_count(sign2 ^ hub.sign2) <= {MOST_DIFFERENT}")
        )
        .select(F.col("hub.id").alias("a"), F.col("id").alias("b"))
        .distinct()
    )


def _open_pairs(lists: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of a list whose members are not connected yet.

    Lists are compared by component first, so that a large group of copies
    that is already connected makes no pairs. All documents order their values
    alike, so a pair that shares an earlier value has been found by that one.
    """
    labelled = lists.join(labels, lists["id"] == labels["node"], "left").select("value", "id", "n", "left", "before1", "before2", "sign1", "sign2", F.coalesce("component", "id").alias("component"))
    mixed = labelled.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    labelled = labelled.join(mixed.select("value"), "value")
    groups = labelled.groupBy("value", "component").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("left").alias("left"),
        *(f(f"sign{k}").alias(f"{name}{k}") for k in (1, 2) for name, f in (("all", F.bit_and), ("any", F.bit_or))),
        # Only a value that all members have tells that all their pairs were found.
        *(F.when((F.min(c) == F.max(c)) & (F.count(c) == F.count("*")), F.min(c)).alias(c) for c in ("before1", "before2")),
    )
    one, two = groups.alias("one"), groups.alias("two")
    # No two members can share more than the most favourable sizes and places of their components allow.
    cut_short = F.greatest("one.most", "two.most") > SKETCH_SIZE
    can_share = cut_short | (F.least("one.left", "two.left") * (100 + percent) >= (F.col("one.least") + F.col("two.least")) * percent)
    facing = one.join(
        two,
        (F.col("one.value") == F.col("two.value"))
        & (F.col("one.component") < F.col("two.component"))
        & (F.col("one.least") * percent <= F.col("two.most") * 100)
        & (F.col("two.least") * percent <= F.col("one.most") * 100)
        & can_share
        & (_differing("one", "two") <= MOST_DIFFERENT)
        & ~_found_before("one", "two"),
    )
    facing = facing.select("one.value", F.col("one.component").alias("component"), F.col("two.component").alias("other"), F.struct("two.*").alias("two"))
    member = F.struct("id", "n", "left", "before1", "before2", "sign1", "sign2")
    left = labelled.select(F.col("value").alias("_value"), F.col("component").alias("_component"), member.alias("a"))
    right = labelled.select("value", F.col("component").alias("other"), member.alias("b"))
    # Most members of a large component are unlike the other one, so they are left out before its members join.
    of_one = (F.col("value") == F.col("_value")) & (F.col("component") == F.col("_component"))
    unlike = (_differing("a", "two", "sign", "sign") > MOST_DIFFERENT) | _found_before("a", "two")
    return (
        facing.join(left, of_one & ~unlike).select("value", "other", "a")
        .join(right, ["value", "other"])
        .where(
            _similar_sizes(F.col("a.n"), F.col("b.n"), percent)
            & _can_share(F.col("a.n"), F.col("a.left"), F.col("b.n"), F.col("b.left"), percent)
            & F.expr(f"bit_count(a.sign1 ^ b.sign1) + bit_count(a.sign2 ^ b.sign2) <= {MOST_DIFFERENT}")
            & ~_found_before("a", "b")
        )
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
        .distinct()
    )


def _needed(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows that may belong to a pair, told by a bounded number of remainders of their ids."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(bucket.alias("bucket")).distinct()
    return rows.withColumn("bucket", bucket).join(F.broadcast(ids), "bucket", "left_semi").drop("bucket")


def _compared(pairs: DataFrame, rows: DataFrame, size: Column, alike: Callable[[pa.Table], Callable[[int, int], bool]]) -> DataFrame:
    """Pairs ``a, b`` that are alike by their ``rows``, which have an ``id`` and ``size`` bytes.

    Ids are dealt into buckets, and a cell has all pairs between two of them. A
    row is shuffled once for each cell that needs it and not for each pair, so
    a large group whose members all resemble each other moves little. ``alike``
    gets the rows of a cell and returns a test of two row numbers.
    """
    rows = _needed(rows, pairs)
    buckets = int((rows.agg(F.sum(size)).first()[0] or 0) // CELL_BYTES) + 1
    dealt = pairs.select("a", "b", *(F.pmod(F.xxhash64(c), F.lit(buckets)).alias(f"bucket_{c}") for c in ("a", "b")))
    wanted = dealt.select(F.col("bucket_a").alias("one"), F.col("bucket_b").alias("two"), F.explode(F.array("a", "b")).alias("id"))
    held = wanted.distinct().join(rows, "id")

    def compare(pairs: pa.Table, rows: pa.Table) -> pa.Table:
        similar, at = alike(rows), defaultdict(list)
        for i, row_id in enumerate(rows["id"].to_pylist()):
            at[row_id].append(i)
        found = [any(similar(i, j) for i in at[a] for j in at[b]) for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())]
        return pairs.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return dealt.groupBy("bucket_a", "bucket_b").cogroup(held.groupBy("one", "two")).applyInArrow(compare, "a long, b long")


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches don't rule out that they are similar.

    The smallest hashes are a sample of the union. The larger its part of the
    union, the less chance has a say; sketches that hold the whole sets decide.
    """
    share = percent / 100

    def alike(rows: pa.Table) -> Callable[[int, int], bool]:
        sizes, kept = rows["n"].to_pylist(), [x.values.to_numpy() for x in rows["sketch"]]

        def similar(i: int, j: int) -> bool:
            both = np.sort(np.concatenate([kept[i], kept[j]]))
            again = both[1:] == both[:-1]
            union = len(both) - np.count_nonzero(again)
            drawn = min(union, SKETCH_SIZE)
            # A value that comes twice has as many different ones before it as its place less the repeats so far.
            twice = np.flatnonzero(again)
            shared = np.count_nonzero(twice - np.arange(len(twice)) < drawn)
            # Similar sets have no larger union than this.
            whole = (sizes[i] + sizes[j]) / (1 + share)
            spread = (drawn * share * (1 - share) * max(whole - drawn, 0) / max(whole - 1, 1)) ** 0.5
            return bool(shared + 1e-6 >= drawn * share - DEVIATIONS * spread)

        return similar

    return _compared(pairs, sketches.select("id", "n", "sketch"), F.least("n", F.lit(SKETCH_SIZE)) * 8, alike)


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def alike(rows: pa.Table) -> Callable[[int, int], bool]:
        sets = [_shingle_set(word_hashes(text, SPACED).hashes, shingle_words) for text in (rows["text"].slice(i, 1).combine_chunks() for i in range(len(rows)))]

        def similar(i: int, j: int) -> bool:
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            return 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both)

        return similar

    return _compared(pairs, docs, F.octet_length("text"), alike)


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``<id_col>, n_shingles, component_id, kept`` for every row of ``docs``.

    Words are separated by ASCII white space, with A-Z lower-cased. Texts are
    linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of ``percent`` or more; a shorter text is one shingle.
    ``component_id`` is the smallest id that a row's links lead to, and
    ``kept`` marks the row that goes by it.

    Texts without words, or null, are linked with nothing. Equal sets are one
    node of the graph, so copies make no pairs. Repeated rows of one id get
    equal results. A row without an id takes the component of its copies; if
    none has an id, its ``component_id`` is null and it is kept.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    known = docs.where(F.col("id").isNotNull())
    sketches = saved(_sketches(docs, shingle_words), "sketches")
    whole = ["n", "print1", "print2"]
    signs = (F.first(c).alias(c) for c in ("sign1", "sign2"))
    classes = saved(sketches.where("n > 0 AND id IS NOT NULL").groupBy(*whole).agg(F.min("id").alias("id"), *signs), "classes")
    lists = saved(_inverted_lists(sketches, classes, _rough_counts(sketches), percent), "lists")

    likely = saved(_likely(saved(_first_pairs(lists, percent), "first-pairs"), sketches, percent), "likely")
    links = saved(_confirmed(likely, known, shingle_words, percent), "pairs")
    labels = components(links)
    likely = saved(_likely(saved(_open_pairs(lists, labels, percent), "open-pairs"), sketches, percent), "likely")
    if not likely.isEmpty():
        found = labels.select(F.col("component").alias("a"), F.col("node").alias("b"))
        labels = components(found.unionByName(_confirmed(likely, known, shingle_words, percent)))

    of_class = classes.join(labels, classes["id"] == labels["node"], "left").select(*whole, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return sketches.select("id", *whole).join(of_class, whole, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
