"""Forecasting monthly series with tree ensembles.

Features are built with windows partitioned by series and ordered by month,
so features at month t only see values up to t and each row is labelled with
the next month's value. Models are Spark MLlib random forests and
gradient-boosted trees; blends, scores and bounds are DataFrame arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LAGS = (1, 2, 3, 6, 12)
RATIO_WINDOWS = (3, 6, 12)
MOMENTUM = (3, 6)
VALIDATION_MONTHS = 6

# The 31 numeric features, in output order, then the two integer calendar ones.
DOUBLE_FEATURES = (
    [f"value_lag_{k}" for k in LAGS]
    + [f"value_diff_lag_{k}" for k in LAGS]
    + [f"value_pct_change_lag_{k}" for k in LAGS]
    + ["value_mean_3", "value_max_3", "value_median_3", "value_q25_3", "value_q75_3"]
    + [f"value_vs_min_{k}" for k in RATIO_WINDOWS]
    + [f"value_vs_mean_{k}" for k in RATIO_WINDOWS]
    + ["trend_slope_6", "momentum_3", "momentum_6", "acceleration", "quarter_cos"]
)
INT_FEATURES = ("quarter", "quarter_cat")

# Published settings of the national models, mapped to MLlib parameters.
FOREST_SETTINGS = {
    "EPD_ActualCost": {"numTrees": 600, "maxDepth": 5, "featureSubsetStrategy": "0.7", "bootstrap": True},
    "PCA_NIC": {
        "numTrees": 1000,
        "maxDepth": 23,
        "minInstancesPerNode": 2,
        "featureSubsetStrategy": "0.3",
        "bootstrap": False,
    },
}
BOOSTING_SETTINGS = {
    "EPD_ActualCost": {"maxIter": 450, "maxDepth": 8, "stepSize": 0.2914, "subsamplingRate": 0.958},
    "PCA_NIC": {"maxIter": 250, "maxDepth": 6, "stepSize": 0.0314, "subsamplingRate": 0.881},
}


def series_features(series: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Lag, window, trend and calendar features of complete monthly series, with next-month labels.

    ``series`` holds (keys…, month, value) with one row per month and no gaps.
    Windows end at and include the row's month; missing history gives null.
    Columns named in ``carry`` are passed through unchanged.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("month")
    v = F.col("value")

    def frame(k: int) -> Window:
        return w.rowsBetween(1 - k, 0)

    def full(k: int) -> Column:
        return F.count(F.lit(1)).over(frame(k)) == k

    lag = {k: F.lag("value", k).over(w) for k in LAGS}
    cols: list[Column] = [F.lead("value", 1).over(w).alias("label")]
    cols += [lag[k].alias(f"value_lag_{k}") for k in LAGS]
    cols += [(v - lag[k]).alias(f"value_diff_lag_{k}") for k in LAGS]
    cols += [(F.try_divide(v, lag[k]) - 1).alias(f"value_pct_change_lag_{k}") for k in LAGS]
    lo, hi, total = F.min("value").over(frame(3)), F.max("value").over(frame(3)), F.sum("value").over(frame(3))
    mid = total - lo - hi
    cols += [
        F.when(full(3), total / 3).alias("value_mean_3"),
        F.when(full(3), hi).alias("value_max_3"),
        F.when(full(3), mid).alias("value_median_3"),
        F.when(full(3), (lo + mid) / 2).alias("value_q25_3"),
        F.when(full(3), (mid + hi) / 2).alias("value_q75_3"),
    ]
    cols += [F.when(full(k), F.try_divide(v, F.min("value").over(frame(k)))).alias(f"value_vs_min_{k}") for k in RATIO_WINDOWS]
    cols += [F.when(full(k), F.try_divide(v, F.avg("value").over(frame(k)))).alias(f"value_vs_mean_{k}") for k in RATIO_WINDOWS]
    cols += [
        F.when(full(6), F.regr_slope("value", "_idx").over(frame(6))).alias("trend_slope_6"),
        *[((v - lag[k]) / k).alias(f"momentum_{k}") for k in MOMENTUM],
        (v - 2 * lag[1] + lag[2]).alias("acceleration"),
        F.cos(2 * math.pi * F.quarter("month") / 4).alias("quarter_cos"),
        F.quarter("month").alias("quarter"),
        (F.quarter("month") - 1).alias("quarter_cat"),
    ]
    base = series.select(*keys, "month", v.cast("double").alias("value"), *carry).withColumn(
        "_idx", F.row_number().over(w).cast("double")
    )
    return base.select(*keys, "month", "value", *cols, *carry)


def split_months(features: DataFrame, keys: Sequence[str], n_validation: int = VALIDATION_MONTHS) -> DataFrame:
    """Labelled rows with ``is_validation`` set on each series' last n labelled months."""
    labelled = features.where(F.col("label").isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col("month").desc())
    return labelled.withColumn("is_validation", F.row_number().over(w) <= n_validation)


def select_features(split: DataFrame, keys: Sequence[str], k: int = 25, min_rows: int = 3) -> DataFrame:
    """Per series, the k features most correlated (absolute Pearson) with the label on training rows."""
    train = split.where(~F.col("is_validation"))
    stacked = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in DOUBLE_FEATURES])
    long = train.select(*keys, "label", F.inline(stacked)).where(F.col("x").isNotNull() & F.col("label").isNotNull())
    stats = long.groupBy(*keys, "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp("x", "label"), F.stddev_samp("x") * F.stddev_samp("label")).alias("r"),
    )
    scored = stats.select(*keys, "feature", F.when(F.col("n") >= min_rows, F.abs("r")).alias("abs_corr"))
    all_feats = split.select(*keys).distinct().select(*keys, F.explode(F.array(*[F.lit(f) for f in DOUBLE_FEATURES])).alias("feature"))
    scored = all_feats.join(scored, [*keys, "feature"], "left")
    w = Window.partitionBy(*keys).orderBy(F.col("abs_corr").desc_nulls_last(), F.col("feature"))
    ranked = scored.select(*keys, F.row_number().over(w).cast("int").alias("rank"), "feature", "abs_corr")
    return ranked.where(F.col("rank") <= k)


def assemble(df: DataFrame, features: Sequence[str], fill: float = 0.0) -> DataFrame:
    """Feature vector of the chosen columns; missing history is filled with ``fill``."""
    filled = df.fillna(fill, subset=list(features))
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(filled)


def _training_set(train: DataFrame, features: Sequence[str], partitions: int | None, others: Sequence[str] = ()) -> DataFrame:
    data = assemble(train, features).select("features", "label", *others)
    if partitions is not None:
        data = data.coalesce(partitions)
    return data.persist(StorageLevel.MEMORY_AND_DISK)


def fit_forest(train: DataFrame, features: Sequence[str], settings: dict, seed: int = 42, partitions: int | None = None):
    """Random forest on ``train``; ``partitions`` narrows a small training set before fitting."""
    data = _training_set(train, features, partitions)
    try:
        return RandomForestRegressor(featuresCol="features", labelCol="label", seed=seed, **settings).fit(data)
    finally:
        data.unpersist()


def fit_boosting(
    train: DataFrame, features: Sequence[str], settings: dict, seed: int = 42, partitions: int | None = None, stop_col: str | None = None
):
    """Gradient-boosted trees with squared loss; one small Spark job chain per boosting round.

    Rows for which ``stop_col`` holds are not learned from. Boosting ends when
    the error on them no longer falls.
    """
    data = _training_set(train, features, partitions, [stop_col] if stop_col else [])
    try:
        model = GBTRegressor(featuresCol="features", labelCol="label", lossType="squared", seed=seed, **settings)
        return (model.setValidationIndicatorCol(stop_col) if stop_col else model).fit(data)
    finally:
        data.unpersist()


def rolling_origins(split: DataFrame, keys: Sequence[str], origins: int = 3, months: int = 2) -> DataFrame:
    """Labelled rows once for each origin, with ``part``: ``fit``, then ``stop``, then ``test``.

    The test months of the origins lie side by side at the end of each series,
    ``months`` each. The months before them decide when boosting stops, and all
    earlier ones are learned from; later months are left out.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("month").desc())) - 1
    rows = split.where(F.col("label").isNotNull()).withColumn("_before_end", position)
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(origins - 1))).alias("origin"))
    block = F.floor(F.col("_before_end") / months) - F.col("origin")
    return rows.where(block >= 0).withColumn("part", F.when(block == 0, "test").when(block == 1, "stop").otherwise("fit")).drop("_before_end")


def predict(model, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return model.transform(assemble(rows, features)).drop("features")


def importances(model, features: Sequence[str], folder: str) -> list[tuple[str, float]]:
    """(feature, share) pairs: how much of all impurity reduction in the trees is due to each feature.

    The reduction of a split is its gain times the weight of its rows, summed
    over all trees. MLlib's own figures for forests give every tree the same
    say instead. The model is saved to ``folder``, which must not exist yet, as
    its table of nodes has the gains.
    """
    model.write().save(folder)
    nodes = SparkSession.active().read.parquet(f"{folder}/data").select("nodeData.*").where("leftChild >= 0")
    sums = nodes.groupBy(F.col("split.featureIndex").alias("at")).agg(F.sum(F.col("gain") * F.col("impurityStats")[0]).alias("reduction"))
    found = {r["at"]: r["reduction"] for r in sums.collect()}
    total = sum(found.values())
    return [(f, found.get(i, 0.0) / total if total else 0.0) for i, f in enumerate(features)]


def blend(predictions: DataFrame, scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Plain and inverse-MAE weighted blends of member predictions.

    ``predictions`` holds (keys…, month, model, actual, predicted) and
    ``scores`` (keys…, model, mae). A member with MAE 0 takes all the weight.
    """
    keys = list(keys)
    j = predictions.join(scores.select(*keys, "model", "mae"), [*keys, "model"])
    zero_mae = F.max((F.col("mae") == 0).cast("int")).over(Window.partitionBy(*keys, "month"))
    weight = F.when(zero_mae == 1, (F.col("mae") == 0).cast("double")).otherwise(F.try_divide(F.lit(1.0), F.col("mae")))
    j = j.withColumn("w", weight)
    g = j.groupBy(*keys, "month").agg(
        F.first("actual").alias("actual"),
        F.avg("predicted").alias("mean"),
        F.try_divide(F.sum(F.col("w") * F.col("predicted")), F.sum("w")).alias("weighted"),
    )
    return g.select(
        *keys,
        "month",
        F.inline(
            F.array(
                F.struct(F.lit("mean").alias("blend"), F.col("actual"), F.col("mean").alias("predicted")),
                F.struct(F.lit("weighted").alias("blend"), F.col("actual"), F.col("weighted").alias("predicted")),
            )
        ),
    )


def score(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """MAE, RMSE and MAPE (percent, over non-zero actuals) per series and model."""
    err = F.col("actual") - F.col("predicted")
    return predictions.groupBy(*keys, "model").agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))) * 100).alias("mape"),
    )

