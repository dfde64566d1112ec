"""Versioned lookups: resolving codes through dated releases and registers.

Each lookup collapses to one row per key with a grouped ``min_by``/``max_by``
over an explicit order, which Spark computes as a partial aggregate, so no
release or register is ever scanned once per key and no "first" depends on
file order. The results are product- or organisation-sized, far smaller than
the facts that join to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medsupply.functions import clean_code, norm_level, pad_code, strip_ws
from medsupply.sources.catalog import date_key_of, period_of

# Levels that compete for a presentation code, the generic (VMP) first.
MAPPED_LEVELS = ("VMP", "AMP")

# Trust registers in order of authority: the main register decides, the extra
# register only fills codes the main one lacks.
TRUST_REGISTERS = ("trust_register_main.csv", "trust_register_extra.csv")

# Hierarchy columns of the presentation details, names then codes per level.
HIERARCHY_COLUMNS = (
    "BNF_CHAPTER",
    "BNF_CHAPTER_CODE",
    "BNF_SECTION",
    "BNF_SECTION_CODE",
    "BNF_PARAGRAPH",
    "BNF_PARAGRAPH_CODE",
    "BNF_SUBPARAGRAPH",
    "BNF_SUBPARAGRAPH_CODE",
    "BNF_CHEMICAL_SUBSTANCE",
    "BNF_CHEMICAL_SUBSTANCE_CODE",
    "BNF_PRESENTATION",
)


def newest_first(release_file: Column) -> Column:
    """Sort key putting the newest release first: dated by name, undated last, then name."""
    return F.struct((-date_key_of(release_file).cast("long")).alias("age"), release_file.alias("name"))


def crosswalk_winners(releases: DataFrame) -> DataFrame:
    """Per release and cleaned presentation code: the winning product row.

    Only VMP and AMP rows compete; a VMP row beats any AMP row, then the
    smallest cleaned product code as text wins, nulls last. A winner may have
    a null code, in which case that release does not map the presentation.
    """
    cand = releases.select(
        "release_file",
        clean_code("bnf_code").alias("BNF_CODE"),
        norm_level("level").alias("level"),
        clean_code("snomed_code").alias("code"),
    ).where(F.col("BNF_CODE").isNotNull() & F.col("level").isin(*MAPPED_LEVELS))
    order = F.struct((F.col("level") != "VMP").alias("not_vmp"), F.col("code").isNull().alias("no_code"), F.col("code"))
    win = cand.groupBy("release_file", "BNF_CODE").agg(F.min_by(F.struct("code", "level"), order).alias("w"))
    return win.select(
        "release_file",
        "BNF_CODE",
        F.col("w.code").alias("VMP_AMP"),
        F.col("w.level").alias("VMP_AMP_TYPE"),
    )


def resolve_crosswalk(releases: DataFrame) -> DataFrame:
    """One row per presentation code: product code and level from the newest release mapping it.

    A newer AMP winner beats an older VMP winner; releases whose winner has no
    code are skipped for that presentation.
    """
    win = crosswalk_winners(releases).where(F.col("VMP_AMP").isNotNull())
    best = win.groupBy("BNF_CODE").agg(
        F.min_by(F.struct("VMP_AMP", "VMP_AMP_TYPE", "release_file"), newest_first(F.col("release_file"))).alias("b")
    )
    return best.select("BNF_CODE", "b.VMP_AMP", "b.VMP_AMP_TYPE", "b.release_file")


def trust_boards(trusts: DataFrame, registers: Sequence[str] = TRUST_REGISTERS) -> DataFrame:
    """One row per organisation code: its board from the first register listing it.

    Within a register the first row by ``row_pos`` decides. A blank board
    counts as found. Registers not named in ``registers`` rank after them, by name.
    """
    rank = F.lit(len(registers))
    for i, name in reversed(list(enumerate(registers))):
        rank = F.when(F.col("source_file") == name, F.lit(i)).otherwise(rank)
    order = F.struct(rank.alias("r"), F.col("source_file"), F.col("row_pos"))
    return trusts.groupBy("ORGANISATION_CODE").agg(
        F.min_by(F.col("HIGH_LEVEL_HEALTH_GEOGRAPHY"), order).alias("board")
    )


def board_geography(primary: DataFrame) -> DataFrame:
    """Board name and region per board code, taken from harmonised prescribing rows."""
    return primary.groupBy("ICB_CODE").agg(
        F.max("ICB_NAME").alias("ICB_NAME"),
        F.max("REGION_NAME").alias("REGION_NAME"),
        F.max("REGION_CODE").alias("REGION_CODE"),
    )


def product_presentations(releases: DataFrame) -> DataFrame:
    """Product code → presentation code, from the newest release listing the pair.

    Any level counts; within a release the smallest ``row_pos`` wins.
    """
    rows = releases.select(
        clean_code("snomed_code").alias("VMP_AMP"),
        clean_code("bnf_code").alias("bnf"),
        F.col("release_file"),
        F.col("row_pos"),
    ).where(F.col("VMP_AMP").isNotNull() & F.col("bnf").isNotNull())
    order = F.struct(newest_first(F.col("release_file")).alias("rel"), F.col("row_pos"))
    return rows.groupBy("VMP_AMP").agg(F.min_by("bnf", order).alias("BNFCode"))


def newest_details_rows(details: DataFrame) -> DataFrame:
    """All rows of the newest details file, by the period in its name."""
    files = details.select("source_file").distinct()
    newest = files.agg(
        F.max_by("source_file", F.struct(period_of(F.col("source_file")).alias("p"), F.col("source_file"))).alias(
            "source_file"
        )
    )
    return details.join(F.broadcast(newest), "source_file", "left_semi")


def newest_details(details: DataFrame) -> DataFrame:
    """Hierarchy rows of the newest details file only, first row per padded presentation code."""
    rows = newest_details_rows(details).withColumn("PADDED", pad_code("BNF_PRESENTATION_CODE"))
    first = rows.groupBy("PADDED").agg(F.min_by(F.struct(*HIERARCHY_COLUMNS), F.col("row_pos")).alias("h"))
    return first.select(F.col("PADDED").alias("BNF_PRESENTATION_CODE"), "h.*")


def successor_map(successors: DataFrame) -> DataFrame:
    """Superseded code → replacement; the latest row (largest ``row_pos``) with a non-blank target wins."""
    rows = successors.select(
        strip_ws("VMPPrev").alias("old_code"), strip_ws("VMPNew").alias("new_code"), "row_pos"
    ).where(F.col("new_code").isNotNull() & (F.col("new_code") != ""))
    return rows.groupBy("old_code").agg(F.max_by("new_code", "row_pos").alias("new_code"))


def concession_pairs(concessions: DataFrame) -> DataFrame:
    """Distinct (month, product) pairs under a price concession, trimmed."""
    return (
        concessions.select(strip_ws("YearMonth").alias("c_month"), strip_ws("VMP").alias("c_code"))
        .distinct()
        .withColumn("in_shortage", F.lit(1))
    )
