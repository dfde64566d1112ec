"""The file catalog: periods, header audits, column resolution and release order.

All of these work on one row per delivered file (or per lookup release), so
they are small; only the row counts of the audit touch the feed tables, and
those read the ``file_id`` column alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medsupply.functions import compact_form, lower_form, upper_form
from medsupply.sources.feeds import FEEDS, aliases_of

# First yyyyMM in a file name: four digits, then a month 01 to 12.
PERIOD_IN_NAME = r"([0-9]{4}(0[1-9]|1[0-2]))"
# Release date in a lookup file name: '20' and six more digits.
DATE_IN_NAME = r"(20[0-9]{6})"
NO_PERIOD = "000000"
NO_DATE = "00000000"


def period_of(file_name: Column) -> Column:
    """The first ``yyyyMM`` in a file name, or null."""
    p = F.regexp_extract(file_name, PERIOD_IN_NAME, 1)
    return F.when(p != "", p)


def date_key_of(file_name: Column) -> Column:
    """The first ``20dddddd`` date in a release name, ``00000000`` if none."""
    d = F.regexp_extract(file_name, DATE_IN_NAME, 1)
    return F.when(d != "", d).otherwise(F.lit(NO_DATE))


def file_period_range(files: DataFrame) -> DataFrame:
    """Per feed: smallest and largest file period; ``000000`` when no name has one."""
    per = files.select("feed", period_of(F.col("file_name")).alias("p"))
    return per.groupBy("feed").agg(
        F.coalesce(F.min("p"), F.lit(NO_PERIOD)).alias("period_lo"),
        F.coalesce(F.max("p"), F.lit(NO_PERIOD)).alias("period_hi"),
    )


def file_row_counts(feed_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows carried per (feed, file_id), repeats counted; reads ``file_id`` only."""
    parts = [
        df.select("file_id").groupBy("file_id").count().withColumn("feed", F.lit(feed))
        for feed, df in feed_tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("count", "raw_row_count")


def _interim_array(feed: Column) -> Column:
    """The interim column list of the row's feed, as an array."""
    expr = None
    for name, spec in FEEDS.items():
        arr = F.array(*[F.lit(c) for c in spec.interim_columns])
        expr = F.when(feed == name, arr) if expr is None else expr.when(feed == name, arr)
    return expr


def file_header_audit(files: DataFrame, feed_tables: dict[str, DataFrame]) -> DataFrame:
    """Per file: rows carried, header, and interim columns added or dropped.

    Names are compared exactly, before any renaming, so a renamed column is
    both added (its interim name) and dropped (its header name).
    """
    counts = file_row_counts(feed_tables)
    interim = _interim_array(F.col("feed"))
    header = F.col("header")
    return (
        files.join(counts, ["feed", "file_id"], "left")
        .select(
            "file_id",
            "feed",
            "file_name",
            F.coalesce(F.col("raw_row_count"), F.lit(0)).cast("bigint").alias("raw_row_count"),
            header.alias("present_columns"),
            F.filter(interim, lambda c: ~F.array_contains(header, c)).alias("columns_added"),
            F.filter(header, lambda c: ~F.array_contains(interim, c)).alias("columns_dropped"),
        )
    )


def resolve_feed_columns(files: DataFrame) -> DataFrame:
    """Per file and interim column: the header column that supplies it, by alias."""
    parts = []
    for name, spec in FEEDS.items():
        entries = []
        for c in spec.interim_columns:
            src = F.coalesce(*[F.when(F.array_contains("header", a), F.lit(a)) for a in aliases_of(c)])
            entries.append(F.struct(F.lit(c).alias("interim_column"), src.alias("source_column")))
        parts.append(
            files.filter(F.col("feed") == name).select("file_id", F.inline(F.array(*entries)))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def header_normal_forms(files: DataFrame) -> DataFrame:
    """Every distinct header name in the three normal forms the lookups use."""
    names = files.select(F.explode("header").alias("name")).where(F.col("name").isNotNull()).distinct()
    return names.select(
        "name",
        upper_form("name").alias("upper_form"),
        lower_form("name").alias("lower_form"),
        compact_form("name").alias("compact_form"),
    )


def release_order(releases: DataFrame) -> DataFrame:
    """Crosswalk releases ranked newest first, by name date and by modification time.

    One row per release file; the ranking windows run over that short list.
    """
    per = releases.groupBy("release_file").agg(F.max("modified_at").alias("modified_at"))
    per = per.withColumn("date_key", date_key_of(F.col("release_file")))
    by_name = Window.orderBy(F.col("date_key").desc(), F.col("release_file"))
    by_mtime = Window.orderBy(F.col("modified_at").desc_nulls_last(), F.col("release_file"))
    return per.select(
        "release_file",
        "date_key",
        "modified_at",
        F.row_number().over(by_name).cast("int").alias("rank_by_name"),
        F.row_number().over(by_mtime).cast("int").alias("rank_by_mtime"),
    )
