"""Feed files that arrive as raw delimited text, in a table or in a folder.

Every file has its own delimiter, header and column order. Cells go by header
name once a file is parsed, which makes the result independent of its form.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medsupply.sources import delimited
from medsupply.sources.delimited import NULL_WORDS
from medsupply.sources.feeds import MEASURES, FeedSpec, conform


def delivery_headers(files: DataFrame, records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns of ``files`` but the content, with ``delimiter, header, readable`` of each file.

    ``records`` comes from :func:`medsupply.sources.delimited.whole_records`. A
    file is unreadable if its header names none of ``columns``, as when it is
    empty or holds something else; its header is then an empty list.
    """
    found = files.drop("content").join(delimited.headers(records), "file_id", "left")
    readable = F.coalesce(F.arrays_overlap("header", F.array(*map(F.lit, columns))), F.lit(False))
    return found.withColumn("readable", readable).withColumn("header", F.when(F.col("readable"), F.col("header")).otherwise(F.array().cast("array<string>")))


def delivered_rows(headers: DataFrame, records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of all readable files as text: ``file_id`` and ``columns``, null where a file has no such column or no value.

    Lines without any cell are skipped, and cells that a short line lacks are null.
    """
    headers = headers.where("readable")
    return delimited.named_rows(delimited.cells(records, headers), headers, columns)


def delivery_report(headers: DataFrame, sent: DataFrame, held: DataFrame, held_files: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per file of a feed: whether it was readable, columns added or dropped, and rows and measure totals, sent and held.

    ``held_files`` has the headers of the files that the held rows came from.
    """
    interim = F.array(*[F.lit(c) for c in spec.interim_columns])

    def totals(rows: DataFrame, files: DataFrame, name: str) -> DataFrame:
        sums = [F.sum(m).alias(f"{name}_{m}") for m in MEASURES]
        return conform(rows, files, spec, keep=["file_id"]).groupBy("file_id").agg(F.count("*").alias(f"{name}_rows"), *sums)

    files = headers.where(F.col("feed") == spec.name)
    held = held.join(files.select("file_id"), "file_id", "left_semi")
    return (
        files.select(
            "file_id", "feed", "file_name", "readable",
            F.array_except(interim, "header").alias("columns_added"), F.array_except("header", interim).alias("columns_dropped"),
        )
        .join(totals(sent, headers, "sent"), "file_id", "left")
        .join(totals(held, held_files, "held"), "file_id", "left")
        .fillna(0, ["sent_rows", "held_rows"])
    )


def redelivery_differences(headers: DataFrame, sent: DataFrame, held: DataFrame) -> DataFrame:
    """``file_id, sent_rows, held_rows, only_sent, only_held`` for files with rows on either side.

    Rows are equal if all columns that both the file's header and the held table
    have agree; each row is paired with one equal row at most. Equal rows are
    counted before they are compared, so repeats cost nothing.
    """
    columns = [c for c in held.columns if c != "file_id"]
    # Headers are searched once per file, before the join, not once per row.
    shared = headers.select("file_id", *(F.array_contains("header", c).alias(f"_has_{i}") for i, c in enumerate(columns)))

    def comparable(i: int, c: str) -> Column:
        return F.when(F.col(f"_has_{i}") & ~F.col(c).isin(*NULL_WORDS), F.col(c)).alias(c)

    def counted(rows: DataFrame, is_sent: int) -> DataFrame:
        rows = rows.join(shared, "file_id")
        return rows.select("file_id", *(comparable(*c) for c in enumerate(columns)), F.lit(is_sent).alias("sent"), F.lit(1 - is_sent).alias("held"))

    equal = counted(sent, 1).unionByName(counted(held, 0)).groupBy("file_id", *columns).agg(F.sum("sent").alias("sent"), F.sum("held").alias("held"))
    surplus = F.col("sent") - F.col("held")
    return equal.groupBy("file_id").agg(
        F.sum("sent").alias("sent_rows"),
        F.sum("held").alias("held_rows"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("only_sent"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("only_held"),
    )


def stacked(parts: Sequence[DataFrame]) -> DataFrame:
    """Tables of several feeds under each other, by column name."""
    return reduce(lambda one, two: one.unionByName(two, allowMissingColumns=True), parts)
