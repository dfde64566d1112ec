"""Quality rules for documents, with verdicts on the hosts that they come from.

All measures are column expressions. A host's failure rate is shrunk towards
the rate of all hosts by a beta prior, so that a host with few documents isn't
judged on chance. The prior is fitted to the spread of the hosts' rates beyond
what chance alone would give. A host is then judged against the usual host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsupply.llm.storage import saved

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Symbols to words, and repeated lines to lines, above which a text is junk.
MOST_SYMBOLS = 0.1
MOST_REPEATED_LINES = 0.3
#: A host is rejected as a whole if its shrunk failure rate is above this, and above so many times the median host's.
MOST_HOST_FAILURES = 0.5
TIMES_MEDIAN = 3

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def measured(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures that the rules look at; input columns of their names are replaced.

    Words are separated by ASCII white space. ``word_chars`` counts characters
    in words, ``n_symbols`` those of ``#*$%&|<>``, ``n_lines`` lines with a
    word, ``n_dup_lines`` those that equal an earlier one, and
    ``n_repeat_words`` words inside three-word windows that the text holds
    twice or more. A null text has zero of everything.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    has_word = lambda part: F.translate(part, SPACE, "") != ""
    names = [c for c in docs.columns if c.lower() not in MEASURES]
    # Under their places, input columns can't clash with those of the steps.
    kept = [f"_{i}" for i in range(len(names))]
    own = [F.col(f"`{c}`").alias(k) for k, c in zip(kept, names)]
    # Each step names what the next one uses more than once, so that Spark computes it once.
    steps = docs.select(
        *own,
        F.char_length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), has_word).alias("_lines"),
        F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda word: word != "").alias("_words"),
    )
    last = F.size("_words") - 3
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    own = [*map(F.col, kept), F.col("word_chars"), F.col("n_symbols")]
    steps = steps.select(
        *own,
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>")).alias("_windows"),
    )
    own += [F.col("n_words"), F.col("n_lines"), F.col("n_dup_lines")]
    # Sorting brings equal windows together; each keeps the place where it stands.
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    steps = steps.select(*own, F.when(repeats, placed).alias("_placed"))
    again = F.filter("_placed", lambda w, k: (w["h"] == F.get("_placed", k - 1)["h"]) | (w["h"] == F.get("_placed", k + 1)["h"]))
    inside = F.array_distinct(F.flatten(F.transform(again, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    own[: len(kept)] = [F.col(k).alias(c) for k, c in zip(kept, names)]
    return steps.select(*own, F.when(F.col("_placed").isNull(), 0).otherwise(F.size(inside)).cast("long").alias("n_repeat_words"))


def judged(docs: DataFrame, *, host_col: str = "source") -> DataFrame:
    """Measured documents with ``base_failed``, ``host_failure_rate`` and ``kept``.

    ``docs`` comes from :func:`measured` and is read twice, so write it first.
    A document is kept if it has enough words, few of them in repeated windows,
    few symbols and few repeated lines, and if its host isn't rejected. That
    takes a host where most documents fail, and many more than at the median
    host. Input columns named like an output column are replaced. Documents without a host form one host. Repeated rows count each.
    """
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    junk = (F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words")) | (F.col("n_dup_lines") > MOST_REPEATED_LINES * F.col("n_lines"))
    names = [c for c in docs.columns if c.lower() not in ("base_failed", "host_failure_rate", "kept")]
    failed = base_failed | junk

    hosts = saved(docs.groupBy(F.col(f"`{host_col}`").alias("host")).agg(F.count("*").alias("n"), F.count_if(failed).alias("bad")), "hosts")
    mean = hosts.agg(F.sum("bad") / F.sum("n")).first()[0] or 0.0
    rate = F.col("bad") / F.col("n")
    spread, chance = hosts.agg(F.avg((rate - mean) ** 2), F.avg(1 / F.col("n"))).first()
    weight = prior_weight(mean, spread, chance)
    hosts = hosts.select("host", ((F.col("bad") + weight * mean) / (F.col("n") + weight)).alias("rate"))
    median = hosts.agg(F.percentile_approx("rate", 0.5)).first()[0] or 0.0
    bad_host = (F.col("host.rate") > MOST_HOST_FAILURES) & (F.col("host.rate") > TIMES_MEDIAN * median)

    docs = docs.select(*(F.col(f"`{c}`") for c in names), base_failed.alias("base_failed"), failed.alias("kept")).alias("doc")
    return docs.join(hosts.alias("host"), F.col(f"doc.`{host_col}`").eqNullSafe(F.col("host.host")), "left").select(
        *(F.col(f"doc.`{c}`") for c in names), "doc.base_failed", F.col("host.rate").alias("host_failure_rate"), (~F.col("doc.kept") & ~bad_host).alias("kept")
    )


def prior_weight(mean: float, spread: float | None, chance: float | None) -> float:
    """How many documents the beta prior counts for.

    ``spread`` is the mean squared distance of the hosts' rates from ``mean``,
    and ``chance`` the mean of 1 / documents. Chance alone gives a host's rate
    the variance ``mean * (1 - mean) / documents``; only the rest tells hosts apart.
    """
    if not spread or chance >= 1:
        return 1e6
    alike = (spread / (mean * (1 - mean)) - chance) / (1 - chance)
    return min(max(1 / alike - 1, 1.0), 1e6) if alike > 0 else 1e6
