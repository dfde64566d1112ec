"""Harmonising feeds to the common fact shape, and building the product dimension.

Facts are joined to lookups that hold one row per key, so a join never
multiplies fact rows. Each split returns mapped rows and a quarantine of the
rows that could not be placed, in their input schema, so mapped plus
quarantined always adds up to the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medsupply.functions import MEASURE_TYPE, clean_code, pad_code, strip_ws
from medsupply.operators.lookups import HIERARCHY_COLUMNS
from medsupply.sources.feeds import FACT_MEASURES

# Keys of the harmonised fact, common to all feeds.
FACT_KEYS = ("YEAR_MONTH", "REGION_NAME", "REGION_CODE", "ICB_NAME", "ICB_CODE", "VMP_AMP", "VMP_AMP_TYPE")
FACT_COLUMNS = FACT_KEYS + FACT_MEASURES

DIMENSION_COLUMNS = ("VMP_AMP", "VMP_AMP_TYPE", "BNFCode") + HIERARCHY_COLUMNS + ("BNF_PRESENTATION_CODE",)


def require_columns(df: DataFrame, required: Sequence[str], what: str) -> None:
    """Fail early, before a final selection, when expected columns are absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required columns {missing}")


def reaggregate(df: DataFrame) -> DataFrame:
    """Sum the five fact measures by the seven fact keys (null keys group together).

    Rows are shuffled once, in ranges of months, so that each task holds few months.
    """
    return df.repartitionByRange("YEAR_MONTH", "VMP_AMP", "ICB_CODE").groupBy(*FACT_KEYS).agg(*[F.sum(m).cast(MEASURE_TYPE).alias(m) for m in FACT_MEASURES])


def mark_merged(resolved: DataFrame, interim: DataFrame) -> DataFrame:
    """The crosswalk rows that ``interim`` uses, with ``merged``: whether several of its codes lead to the same product.

    Codes count as they are written in ``interim``, since it has a row for each spelling.
    """
    used = interim.select("BNF_CODE").distinct().groupBy(clean_code("BNF_CODE").alias("BNF_CODE")).agg(F.count(F.lit(1)).alias("_n"))
    rows = resolved.select("BNF_CODE", "VMP_AMP", "VMP_AMP_TYPE").join(used, "BNF_CODE")
    return rows.withColumn("merged", F.sum("_n").over(Window.partitionBy("VMP_AMP", "VMP_AMP_TYPE")) > 1).drop("_n")


def translate_codes(interim: DataFrame, resolved: DataFrame) -> DataFrame:
    """Attach product code, level and ``merged``, if known, to interim rows by trimmed presentation code.

    ``resolved`` has one row per cleaned presentation code; rows without a
    match keep null ``VMP_AMP``. Codes compare after trimming and dropping one
    trailing ``.0``.
    """
    facts = interim.withColumn("BNF_CODE", strip_ws("BNF_CODE")).withColumn("_key", clean_code("BNF_CODE"))
    lookup = resolved.withColumnRenamed("BNF_CODE", "_key").drop("release_file")
    return facts.join(lookup, "_key", "left").drop("_key")


def split_mapped(translated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Harmonised rows (re-summed without the presentation code) and the quarantine.

    The interim rows of a product with a single presentation code are sums by
    the fact keys already, so only ``merged`` products are shuffled.
    """
    mapped = translated.where(F.col("VMP_AMP").isNotNull())
    single = mapped.where(~F.col("merged")).select(*FACT_COLUMNS)
    quarantine = translated.where(F.col("VMP_AMP").isNull()).drop("VMP_AMP", "VMP_AMP_TYPE", "merged")
    return single.unionByName(reaggregate(mapped.where("merged"))), quarantine


def place_trusts(interim: DataFrame, boards: DataFrame, geography: DataFrame) -> DataFrame:
    """Attach board, board name and region to hospital rows; ``_found`` marks known trusts."""
    b = boards.select(F.col("ORGANISATION_CODE").alias("ODSCode"), "board", F.lit(True).alias("_found"))
    placed = interim.join(b, "ODSCode", "left")
    return placed.join(geography, placed["board"] == geography["ICB_CODE"], "left").drop("ICB_CODE")


def split_hospital(placed: DataFrame, interim_columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Hospital rows in the common fact shape, and the quarantine of unknown trusts."""
    known = placed.where(F.col("_found").isNotNull())
    shaped = known.select(
        "YEAR_MONTH",
        "REGION_NAME",
        "REGION_CODE",
        "ICB_NAME",
        F.col("board").alias("ICB_CODE"),
        strip_ws("VMP_Code").alias("VMP_AMP"),
        F.lit("VMP").alias("VMP_AMP_TYPE"),
        *FACT_MEASURES,
    )
    require_columns(shaped, FACT_COLUMNS, "hospital facts")
    quarantine = placed.where(F.col("_found").isNull()).select(*interim_columns)
    return reaggregate(shaped).select(*FACT_COLUMNS), quarantine


def product_codes(harmonised: Sequence[DataFrame]) -> DataFrame:
    """Distinct (cleaned product code, level) pairs used by the harmonised feeds."""
    parts = [h.select(clean_code("VMP_AMP").alias("VMP_AMP"), "VMP_AMP_TYPE") for h in harmonised]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("VMP_AMP").isNotNull()).distinct()


def place_products(codes: DataFrame, presentations: DataFrame, details: DataFrame) -> DataFrame:
    """Codes with their presentation code and hierarchy; ``_placed`` marks complete rows."""
    with_bnf = codes.join(presentations, "VMP_AMP", "left").withColumn("_padded", pad_code("BNFCode"))
    d = details.withColumnRenamed("BNF_PRESENTATION_CODE", "_padded").withColumn("_hier", F.lit(True))
    joined = with_bnf.join(d, "_padded", "left")
    placed = F.col("BNFCode").isNotNull() & F.col("_hier").isNotNull()
    return joined.withColumn("_placed", placed).withColumn("BNF_PRESENTATION_CODE", F.col("_padded"))


def dimension_rows(placed: DataFrame) -> DataFrame:
    return placed.where("_placed").select(*DIMENSION_COLUMNS)


def missing_rows(placed: DataFrame) -> DataFrame:
    return placed.where(~F.col("_placed")).select("VMP_AMP", "VMP_AMP_TYPE")


def unmapped_impact(harmonised: dict[str, DataFrame], missing: DataFrame) -> DataFrame:
    """Per feed: rows and distinct (code, level) pairs that dropping the missing codes would remove."""
    miss = missing.select("VMP_AMP", "VMP_AMP_TYPE", F.lit(True).alias("_missing"))
    parts = []
    for name, df in harmonised.items():
        facts = df.select(strip_ws("VMP_AMP").alias("VMP_AMP"), "VMP_AMP_TYPE")
        j = facts.join(miss, ["VMP_AMP", "VMP_AMP_TYPE"], "left")
        hit = F.col("_missing").isNotNull()
        parts.append(
            j.agg(
                F.count_distinct(F.when(hit, F.struct("VMP_AMP", "VMP_AMP_TYPE"))).alias("missing_codes"),
                F.count_if(hit).alias("fact_rows"),
                F.count(F.lit(1)).alias("total_rows"),
            ).select(F.lit(name).alias("dataset"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_summary(quarantines: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Per feed and month: quarantined rows, distinct unplaced keys, and their NIC and cost."""
    parts = []
    for name, df in quarantines.items():
        parts.append(
            df.groupBy("YEAR_MONTH").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(keys[name]).alias("unplaced_keys"),
                F.sum("NIC").cast(MEASURE_TYPE).alias("NIC"),
                F.sum("ACTUAL_COST").cast(MEASURE_TYPE).alias("ACTUAL_COST"),
            ).select(F.lit(name).alias("dataset"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
