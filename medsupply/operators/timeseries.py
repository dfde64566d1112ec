"""Per-product monthly series and the window statistics built on them.

A series is one (dataset, product) pair; every window here is partitioned by
the series key and ordered by month, so one job covers every product at once
and each series is handled inside one task. A series is bounded by the number
of months, however large the feeds grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medsupply.functions import parse_month

SERIES_KEYS = ("dataset", "VMP_AMP")

# Cost measure of each feed's product series.
COST_MEASURE = {"EPD": "ACTUAL_COST", "SCMD": "ACTUAL_COST", "PCA": "NIC"}


def product_series(curated: DataFrame) -> DataFrame:
    """One point per (dataset, product, month): the exact cost sum, as a double."""
    cost = None
    for ds, m in COST_MEASURE.items():
        cost = F.when(F.col("dataset") == ds, F.col(m)) if cost is None else cost.when(F.col("dataset") == ds, F.col(m))
    pts = (
        curated.where(F.col("VMP_AMP").isNotNull())
        .withColumn("month", parse_month("YEAR_MONTH"))
        .where(F.col("month").isNotNull())
        .groupBy(*SERIES_KEYS, "month")
        .agg(F.sum(cost).alias("total"))
    )
    return pts.select(*SERIES_KEYS, "month", F.col("total").cast("double").alias("value"))


def _ordered(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("month")


def rolling_stats(series: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 3) -> DataFrame:
    """Trailing n-point mean and sample standard deviation; null until the window is full."""
    w = _ordered(keys).rowsBetween(1 - n, 0)
    full = F.count(F.lit(1)).over(w) == n
    return series.select(
        *keys,
        "month",
        "value",
        F.when(full, F.avg("value").over(w)).alias("rolling_mean"),
        F.when(full, F.stddev_samp("value").over(w)).alias("rolling_std"),
    )


def monthly_differences(series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Value minus the previous point of the same series; the first point has no row."""
    w = _ordered(keys)
    d = series.select(*keys, "month", "value", F.row_number().over(w).alias("_i"), (F.col("value") - F.lag("value").over(w)).alias("diff"))
    return d.where(F.col("_i") > 1).drop("_i")


def complete_months(series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every month from a series' first to last point, gaps carrying the last value forward.

    Each point expands into itself plus the missing months up to the next
    point, so filling needs one window pass and no join.
    """
    pts = series.where(F.col("value").isNotNull())
    w = _ordered(keys)
    nxt = F.lead("month").over(w)
    spans = pts.select(
        *keys,
        F.col("month").alias("_start"),
        "value",
        F.coalesce(F.add_months(nxt, -1), F.col("month")).alias("_end"),
    )
    out = spans.select(
        *keys, F.explode(F.sequence("_start", "_end", F.expr("interval 1 month"))).alias("month"), "_start", "value"
    )
    return out.select(*keys, "month", "value", (F.col("month") != F.col("_start")).alias("filled"))


def decompose(filled: DataFrame, keys: Sequence[str] = SERIES_KEYS, period: int = 12) -> DataFrame:
    """Additive classical decomposition into trend, seasonal and residual parts.

    The trend is the centred ``period + 1``-point moving average with half
    weight on the two end points; its first and last ``period / 2`` values
    are extrapolated along least-squares lines through the nearest ``period``
    defined trend values. The seasonal part is the mean detrended value per
    phase, centred on zero. Series shorter than two periods give no rows.
    """
    h = period // 2
    w_all = Window.partitionBy(*keys)
    w = _ordered(keys)
    df = filled.select(*keys, "month", "value").withColumn("_t", F.row_number().over(w) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(w_all)
    )
    df = df.where(F.col("_n") >= 2 * period)
    t, n = F.col("_t"), F.col("_n")
    window_sum = F.sum("value").over(w.rowsBetween(-h, h))
    ends = F.lag("value", h).over(w) + F.lead("value", h).over(w)
    df = df.withColumn("_mid", F.when((t >= h) & (t <= n - h - 1), (window_sum - 0.5 * ends) / period))
    left = (t >= h) & (t <= h + period - 1)
    right = (t >= n - h - period) & (t <= n - h - 1)
    df = (
        df.withColumn("_ls", F.regr_slope(F.when(left, F.col("_mid")), F.when(left, t)).over(w_all))
        .withColumn("_li", F.regr_intercept(F.when(left, F.col("_mid")), F.when(left, t)).over(w_all))
        .withColumn("_rs", F.regr_slope(F.when(right, F.col("_mid")), F.when(right, t)).over(w_all))
        .withColumn("_ri", F.regr_intercept(F.when(right, F.col("_mid")), F.when(right, t)).over(w_all))
    )
    trend = (
        F.when(t < h, F.col("_li") + F.col("_ls") * t)
        .when(t > n - h - 1, F.col("_ri") + F.col("_rs") * t)
        .otherwise(F.col("_mid"))
    )
    df = df.withColumn("trend", trend).withColumn("_phase", t % period)
    w_phase = Window.partitionBy(*keys, "_phase")
    df = df.withColumn("_pm", F.avg(F.col("value") - F.col("trend")).over(w_phase)).withColumn(
        "_pc", F.count(F.lit(1)).over(w_phase)
    )
    # Mean of the per-phase means: each row contributes its phase mean / phase size.
    centre = F.sum(F.col("_pm") / F.col("_pc")).over(w_all) / period
    df = df.withColumn("seasonal", F.col("_pm") - centre)
    return df.select(
        *keys, "month", "value", "trend", "seasonal", (F.col("value") - F.col("trend") - F.col("seasonal")).alias("residual")
    )
