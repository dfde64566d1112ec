"""Curating harmonised facts into the clean fact table.

The steps, in order: drop hospital rows whose product cannot be placed,
replace superseded short codes, keep generic (VMP) products, flag months in
shortage and purge products with no drug chapter. Rather than filtering step
by step, every row is first annotated with the outcome of each step in one
pass of lookup joins; the clean table and the per-step counts are then both
read from that annotated frame, so counting costs one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsupply.functions import norm_level, strip_ws
from medsupply.operators.harmonise import FACT_COLUMNS

CURATED_COLUMNS = ("dataset",) + FACT_COLUMNS + ("GenericShortage",)

# Codes shorter than this are old-style codes that may have a replacement.
SHORT_CODE_LENGTH = 11


def stack_feeds(harmonised: dict[str, DataFrame]) -> DataFrame:
    """The harmonised feeds as one frame with a ``dataset`` column (duplicates kept)."""
    parts = [df.select(F.lit(name).alias("dataset"), *FACT_COLUMNS) for name, df in harmonised.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def annotate(
    facts: DataFrame,
    missing_codes: DataFrame,
    successors: DataFrame,
    concessions: DataFrame,
    unclassified: DataFrame,
    exclude_feed: str = "SCMD",
) -> DataFrame:
    """Annotate stacked facts with each curation step's outcome.

    ``missing_codes`` (codes without a hierarchy), ``successors``
    (``old_code`` → ``new_code``), ``concessions`` (``c_month``, ``c_code``)
    and ``unclassified`` (codes with a null chapter) each hold one row per key.
    """
    miss = missing_codes.select(F.col("VMP_AMP").alias("_m_code")).distinct().withColumn("_missing", F.lit(True))
    f = facts.join(miss, facts["VMP_AMP"] == miss["_m_code"], "left").drop("_m_code")
    f = f.withColumn("_excluded", (F.col("dataset") == exclude_feed) & F.col("_missing").isNotNull()).drop("_missing")

    f = f.withColumn("_code", strip_ws("VMP_AMP"))
    f = f.join(successors, f["_code"] == successors["old_code"], "left").drop("old_code")
    short = F.length("_code") < SHORT_CODE_LENGTH
    f = f.withColumn("_candidate", short)
    f = f.withColumn("_remapped", short & F.col("new_code").isNotNull())
    f = f.withColumn("VMP_AMP", F.when(F.col("_remapped"), F.col("new_code")).otherwise(F.col("_code")))
    f = f.drop("_code", "new_code")

    f = f.withColumn("_vmp", F.coalesce(norm_level("VMP_AMP_TYPE") == "VMP", F.lit(False)))

    f = f.join(
        concessions,
        (strip_ws(f["YEAR_MONTH"]) == concessions["c_month"]) & (f["VMP_AMP"] == concessions["c_code"]),
        "left",
    )
    f = f.withColumn("GenericShortage", F.coalesce(F.col("in_shortage"), F.lit(0)).cast("int"))
    f = f.drop("c_month", "c_code", "in_shortage")

    unc = unclassified.select(F.col("VMP_AMP").alias("_u_code")).distinct().withColumn("_unclassified", F.lit(True))
    f = f.join(unc, f["VMP_AMP"] == unc["_u_code"], "left").drop("_u_code")
    f = f.withColumn("_purged", F.col("_unclassified").isNotNull()).drop("_unclassified")
    return f.withColumn("_kept", ~F.col("_excluded") & F.col("_vmp") & ~F.col("_purged"))


def curated_rows(annotated: DataFrame) -> DataFrame:
    return annotated.where("_kept").select(*CURATED_COLUMNS)


def step_counts(annotated: DataFrame, datasets: tuple[str, ...] = ("EPD", "PCA", "SCMD")) -> DataFrame:
    """Rows in, out and affected per dataset and curation step, from one aggregation."""
    after_exclude = ~F.col("_excluded")
    after_keep = after_exclude & F.col("_vmp")
    agg = annotated.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n0"),
        F.count_if(F.col("_excluded")).alias("excluded"),
        F.count_if(after_exclude & F.col("_remapped")).alias("remapped"),
        F.count_if(after_exclude & F.col("_candidate")).alias("candidates"),
        F.count_if(after_exclude & ~F.col("_vmp")).alias("not_vmp"),
        F.count_if(after_keep & (F.col("GenericShortage") == 1)).alias("flagged"),
        F.count_if(after_keep & F.col("_purged")).alias("purged"),
    )
    all_ds = annotated.sparkSession.createDataFrame([(d,) for d in datasets], "dataset string")
    a = all_ds.join(agg, "dataset", "left").fillna(0)
    n1 = F.col("n0") - F.col("excluded")
    n2 = n1 - F.col("not_vmp")
    n3 = n2 - F.col("purged")
    null = F.lit(None).cast("bigint")

    def step(name, rows_in, rows_out, affected, candidates):
        return F.struct(
            F.lit(name).alias("step"),
            rows_in.cast("bigint").alias("rows_in"),
            rows_out.cast("bigint").alias("rows_out"),
            affected.cast("bigint").alias("affected"),
            candidates.cast("bigint").alias("candidates"),
        )

    rows = F.array(
        step("exclude", F.col("n0"), n1, F.col("excluded"), null),
        step("remap", n1, n1, F.col("remapped"), F.col("candidates")),
        step("keep_vmp", n1, n2, F.col("not_vmp"), null),
        step("flag", n2, n2, F.col("flagged"), null),
        step("purge", n2, n3, F.col("purged"), null),
    )
    out = a.select("dataset", F.inline(rows))
    return out.select(
        "dataset",
        "step",
        F.col("rows_in").cast("bigint"),
        F.col("rows_out").cast("bigint"),
        F.col("affected").cast("bigint"),
        F.col("candidates").cast("bigint"),
    )
