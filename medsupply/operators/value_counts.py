"""Quality checks read from one table of value counts.

``value_counts`` reads the curated facts once and counts how often each column
has each value, all columns stacked. Most checks are questions about these
counts, so a report with many checks needn't read the facts for each. Every
function returns what its namesake in :mod:`medsupply.operators.quality` does.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medsupply.functions import is_missing_text, pct
from medsupply.operators.quality import ALLOWED_VALUES, TABLE_COLUMNS, profile
from medsupply.sources.feeds import FACT_MEASURES

#: Stand for conditions on whole rows, which are counted like columns.
NEGATIVE, BELOW = "any measure < 0", "TOTAL_QUANTITY < QUANTITY"


def value_counts(curated: DataFrame, columns: Sequence[str] = TABLE_COLUMNS, measures: Sequence[str] = FACT_MEASURES) -> DataFrame:
    """``dataset, column, value, n``: how many rows have each value, as text."""
    negative = reduce(Column.__or__, (F.coalesce(F.col(m) < 0, F.lit(False)) for m in measures))
    values = {c: F.col(c) for c in columns} | {NEGATIVE: negative, BELOW: F.coalesce(F.expr(BELOW), F.lit(False))}
    stacked = F.array(*(F.struct(F.lit(name).alias("column"), value.cast("string").alias("value")) for name, value in values.items()))
    return curated.select("dataset", F.inline(stacked)).groupBy("dataset", "column", "value").agg(F.count("*").alias("n"))


def _columns(counts: DataFrame) -> DataFrame:
    """Per table and column: rows, missing and distinct values."""
    return counts.where(~F.col("column").isin(NEGATIVE, BELOW)).groupBy("dataset", "column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(is_missing_text("value"), F.col("n")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
    )


def table_summary(counts: DataFrame) -> DataFrame:
    return _columns(counts).groupBy("dataset").agg(
        F.max("rows").alias("rows"), F.count("*").cast("int").alias("columns"), F.count_if(F.col("missing") > 0).cast("int").alias("columns_with_missing")
    )


def missingness(counts: DataFrame) -> DataFrame:
    return _columns(counts).where("missing > 0").select("dataset", "column", "missing", pct(F.col("missing"), F.col("rows"), 2).alias("pct"))


def cardinality(counts: DataFrame) -> DataFrame:
    return _columns(counts).select("dataset", "column", "distinct_values", (F.col("distinct_values") <= 1).alias("constant"))


def sign_check(counts: DataFrame, measures: Sequence[str] = FACT_MEASURES) -> DataFrame:
    number = F.col("value").cast("decimal(38,6)")
    rows = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return counts.where(F.col("column").isin(*measures)).groupBy("dataset", F.col("column").alias("measure")).agg(
        rows(number < 0).alias("negative"), rows(number == 0).alias("zero"), rows(number.isNull()).alias("nulls")
    )


def domain_check(counts: DataFrame, allowed: dict[str, Sequence[str]] = ALLOWED_VALUES) -> DataFrame:
    unknown = ~reduce(Column.__or__, ((F.col("column") == c) & F.col("value").isin(*values) for c, values in allowed.items()))
    return counts.where(F.col("column").isin(*allowed) & F.col("value").isNotNull()).groupBy("dataset", "column").agg(
        F.count("*").alias("distinct_values"),
        F.array_sort(F.collect_list(F.when(unknown, F.col("value")))).alias("unknown_values"),
        F.sum(F.when(unknown, F.col("n")).otherwise(0)).alias("unknown_rows"),
    )


def coherence_check(counts: DataFrame) -> DataFrame:
    rows = lambda name, value=None: F.sum(F.when((F.col("column") == name) & (F.lit(True) if value is None else F.col("value") == value), F.col("n")).otherwise(0))
    found = counts.groupBy("dataset").agg(rows(NEGATIVE).alias("rows"), rows(NEGATIVE, "true").alias("negative_rows"), rows(BELOW, "true").alias("below_quantity"))
    return found.withColumn("below_pct", pct(F.col("below_quantity"), F.col("rows"), 4))


def numeric_profile(counts: DataFrame, measures: Sequence[str] = FACT_MEASURES) -> DataFrame:
    values = counts.where(F.col("column").isin(*measures) & F.col("value").isNotNull())
    return profile(values.select("dataset", F.col("column").alias("measure"), F.col("value").cast("double").alias("v"), "n"))
