"""How lookups and costs changed from delivery to delivery."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medsupply.functions import MEASURE_TYPE, parse_measure
from medsupply.operators.lookups import crosswalk_winners
from medsupply.sources.catalog import date_key_of

#: The raw column that holds the cost of a feed's rows.
COST_COLUMNS = {"EPD": "ACTUAL_COST", "PCA": "NIC", "SCMD": "INDICATIVE_COST"}


def crosswalk_history(releases: DataFrame) -> DataFrame:
    """Per presentation code: every unbroken run of releases that gave it the same product code and level.

    A release in which the code has another winner, or none, ends the run.
    """
    files = releases.select("release_file").distinct()
    # One row per release file; undated ones are the oldest.
    oldest_first = Window.orderBy(date_key_of(F.col("release_file")), F.col("release_file").desc())
    placed = files.select("release_file", F.row_number().over(oldest_first).alias("place"), F.count("*").over(Window.partitionBy()).alias("newest"))
    product = ["BNF_CODE", "VMP_AMP", "VMP_AMP_TYPE"]
    # Places and row numbers rise together as long as no release is missing.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*product).orderBy("place"))
    winners = crosswalk_winners(releases).where(F.col("VMP_AMP").isNotNull()).join(placed, "release_file").withColumn("run", run)
    return (
        winners.groupBy(*product, "run")
        .agg(
            F.min_by("release_file", "place").alias("first_release"),
            F.max_by("release_file", "place").alias("last_release"),
            F.count("*").alias("releases"),
            (F.max("place") == F.max("newest")).alias("is_current"),
        )
        .select("BNF_CODE", "first_release", "last_release", "VMP_AMP", "VMP_AMP_TYPE", "releases", "is_current")
    )


def revision_history(files: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed, month and delivered file: the cost it added, and how much of the month's cost was known by then.

    ``feeds`` holds the raw rows by feed name. Rows whose file isn't in
    ``files`` are left out. Returns are negative, so the known share may pass 1.
    """
    added = None
    for feed, rows in feeds.items():
        cost = F.sum(parse_measure(COST_COLUMNS[feed])).cast(MEASURE_TYPE)
        part = rows.groupBy(F.lit(feed).alias("feed"), "YEAR_MONTH", "file_id").agg(F.count("*").alias("rows_added"), cost.alias("cost_added"))
        added = part if added is None else added.unionByName(part)
    month = Window.partitionBy("feed", "YEAR_MONTH")
    so_far = F.sum("cost_added").over(month.orderBy("delivered_at", "file_id").rowsBetween(Window.unboundedPreceding, 0))
    return (
        added.join(files.select("file_id", "delivered_at"), "file_id")
        .withColumns({"cost_so_far": so_far.cast(MEASURE_TYPE), "total": F.sum("cost_added").over(month)})
        .select(
            "feed", "YEAR_MONTH", "file_id", "delivered_at", "rows_added", "cost_added", "cost_so_far",
            F.try_divide(F.col("cost_so_far").cast("double"), F.col("total").cast("double")).alias("share_known"),
        )
    )
