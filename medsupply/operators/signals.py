"""Early signals of supply trouble: few suppliers, unusual demand, and how long shortages last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medsupply.functions import MEASURE_TYPE, parse_measure, parse_month, strip_ws

#: Months that make up the usual level of demand.
USUAL_MONTHS = 12


def supplier_dependence(dispensing: DataFrame) -> DataFrame:
    """Per substance and month: number of suppliers, the largest one's share of items, and their concentration.

    Concentration is the sum of squared shares: 1 for a single supplier, and
    1 / suppliers if all supply alike. Suppliers whose items sum to nothing or
    less, after returns, don't count.
    """
    sold = (
        dispensing.select(
            strip_ws("BNF_CHEMICAL_SUBSTANCE_CODE").alias("substance_code"), "YEAR_MONTH",
            F.upper(strip_ws("SUPPLIER_NAME")).alias("supplier"), parse_measure("ITEMS").alias("items"),
        )
        .where("substance_code != '' AND supplier != ''")
        .groupBy("substance_code", "YEAR_MONTH", "supplier")
        .agg(F.sum("items").alias("exact"))
        .where("exact > 0")
        .withColumn("items", F.col("exact").cast("double"))
    )
    concentration = F.sum(F.col("items") * F.col("items")) / (F.sum("items") * F.sum("items"))
    return sold.groupBy("substance_code", "YEAR_MONTH").agg(
        F.count("*").alias("suppliers"),
        F.min_by("supplier", F.struct(-F.col("exact"), F.col("supplier"))).alias("top_supplier"),
        (F.max("items") / F.sum("items")).alias("top_share"),
        # Rounding must not lead out of the possible range.
        F.least(F.lit(1.0), F.greatest(1 / F.count("*"), concentration)).alias("concentration"),
    )


def regional_demand_surges(curated: DataFrame, usual_months: int = USUAL_MONTHS) -> DataFrame:
    """Per prescribed product, region and month: how far items depart from the months before, in standard deviations.

    Months without rows count 0. The first ``usual_months`` months of all facts
    have no row, and ``surge`` is null after months that were all equal.
    """
    facts = curated.where("dataset = 'EPD' AND VMP_AMP IS NOT NULL").select("VMP_AMP", "REGION_CODE", parse_month("YEAR_MONTH").alias("month"), "ITEMS")
    monthly = facts.where("month IS NOT NULL").groupBy("VMP_AMP", "REGION_CODE", "month").agg(F.sum("ITEMS").cast(MEASURE_TYPE).alias("items"))
    first, last = (F.lit(day).cast("date") for day in facts.agg(F.min("month"), F.max("month")).first())
    # A series has at most one entry for each month, so it fits one row.
    series = monthly.groupBy("VMP_AMP", "REGION_CODE").agg(F.map_from_entries(F.collect_list(F.struct("month", "items"))).alias("known"))
    filled = series.select("VMP_AMP", "REGION_CODE", "known", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    filled = filled.select("VMP_AMP", "REGION_CODE", "month", F.coalesce(F.col("known")[F.col("month")], F.lit(0)).cast(MEASURE_TYPE).alias("items"))
    before = Window.partitionBy("VMP_AMP", "REGION_CODE").orderBy("month").rowsBetween(-usual_months, -1)
    number = F.col("items").cast("double")
    spread = F.when(F.min("items").over(before) < F.max("items").over(before), F.stddev_samp(number).over(before))
    return (
        filled.withColumns({"usual": F.avg(number).over(before), "spread": spread})
        .where(F.col("month") >= F.add_months(first, usual_months))
        .select("VMP_AMP", "REGION_CODE", "month", "items", "usual", ((number - F.col("usual")) / F.col("spread")).alias("surge"))
    )


def shortage_episodes(concessions: DataFrame) -> DataFrame:
    """``VMP_AMP, first_month, last_month, months, is_open``: unbroken runs of months in which a product is listed.

    A run that reaches the latest month listed for any product is open, as its
    end isn't known.
    """
    listed = concessions.select(strip_ws("VMP").alias("VMP_AMP"), parse_month("YearMonth").alias("month")).where("VMP_AMP != '' AND month IS NOT NULL").distinct()
    latest = F.lit(listed.agg(F.max("month")).first()[0]).cast("date")
    place = F.row_number().over(Window.partitionBy("VMP_AMP").orderBy("month"))
    runs = listed.withColumn("run", F.add_months("month", -place))
    return (
        runs.groupBy("VMP_AMP", "run")
        .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").cast("int").alias("months"))
        .select("VMP_AMP", "first_month", "last_month", "months", (F.col("last_month") == latest).alias("is_open"))
    )


def shortage_durations(episodes: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per drug chapter and duration in months: the chance that a shortage outlasts it.

    Open episodes count as long as they were watched, and never as ended
    (the Kaplan-Meier estimate). Products without a chapter share a null one.
    """
    chapters = dimension.where("VMP_AMP_TYPE = 'VMP'").select("VMP_AMP", "BNF_CHAPTER")
    watched = episodes.join(chapters, "VMP_AMP", "left").groupBy("BNF_CHAPTER", "months", "is_open").agg(F.count("*").alias("episodes"))
    ended = F.when((F.col("duration") == F.col("months")) & ~F.col("is_open"), F.col("episodes")).otherwise(0)
    reached = watched.withColumn("duration", F.explode(F.sequence(F.lit(1), "months")))
    table = reached.groupBy("BNF_CHAPTER", "duration").agg(F.sum("episodes").alias("at_risk"), F.sum(ended).alias("ended"))
    up_to = Window.partitionBy("BNF_CHAPTER").orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    return table.withColumn("still_short", F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to))
