"""Exact histogram of encoded document lengths, with what every context limit would keep."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medsupply.llm.storage import saved
from medsupply.llm.tokens import encoder

#: Lengths whose suffix sums are taken together; sums over whole ranges complete them.
RANGE = 1024


def token_lengths(docs: DataFrame, tokenizer: str, *, text_col: str = "text") -> DataFrame:
    """``n_tokens`` for every row of ``docs``; 0 for a null or empty text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(ids) // 4 for ids in encoder(tokenizer).encode(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs in ``lengths (n_tokens)``.

    ``n_docs`` documents have it. ``docs_from`` and ``tokens_from`` are the
    documents of at least this length and their tokens. ``truncated_tokens`` is
    what the corpus keeps if documents are cut at this length, and ``quantile``
    the share of documents that are no longer. An empty table gives no rows.
    """
    # Written first, since it is read twice and texts shouldn't be encoded again for that.
    counts = saved(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "length-counts").withColumn("range", F.floor(F.col("n_tokens") / RANGE))
    sums = counts.groupBy("range").agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    # As many rows as the longest document has ranges, whatever the number of documents.
    longer = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sums = sums.select(
        "range",
        F.coalesce(F.sum("docs").over(longer), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("tokens").over(longer), F.lit(0)).alias("tokens_after"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("all_tokens"),
    )
    own = Window.partitionBy("range").orderBy(F.desc("n_tokens"))
    docs_from = F.col("docs_after") + F.sum("n_docs").over(own)
    tokens_from = F.col("tokens_after") + F.sum(F.col("n_docs") * F.col("n_tokens")).over(own)
    return (
        counts.join(sums, "range")
        .withColumns({"docs_from": docs_from, "tokens_from": tokens_from})
        .select(
            "n_tokens", "n_docs", "docs_from", "tokens_from",
            (F.col("all_tokens") - F.col("tokens_from") + F.col("docs_from") * F.col("n_tokens")).alias("truncated_tokens"),
            ((F.col("all_docs") - F.col("docs_from") + F.col("n_docs")) / F.col("all_docs")).alias("quantile"),
        )
    )
