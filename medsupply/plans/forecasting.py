"""Forecasting plans: national series models and the pooled product panel.

A :class:`ForecastLab` belongs to one warehouse and memoises what several
queries share: the national series and their features, the selected
features, the fitted models and their validation predictions. The national
series are two (prescribing cost and dispensing NIC), so one MLlib model is
fitted per series; the product panel fits one pooled model over every
product series at once.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medsupply.operators import analytics, forecast, timeseries
from medsupply.plans.warehouse import Warehouse

# National series: name → (dataset, measure of its monthly total).
NATIONAL_SERIES = {"EPD_ActualCost": ("EPD", "ACTUAL_COST"), "PCA_NIC": ("PCA", "NIC")}
MEMBER_NAMES = {"forest": "RandomForest", "boosting": "GradientBoosting"}
BLEND_NAMES = {"mean": "TreeEnsemble", "weighted": "WeightedTreeEnsemble"}
IMPORTANCE_NAMES = {"forest": "RF", "boosting": "GB"}
HORIZON = 4
Z_95 = 1.96
PANEL_MIN_MONTHS = 24
PANEL_FOREST = {"numTrees": 100, "maxDepth": 8, "featureSubsetStrategy": "onethird"}
SEED = 42
PREDICTION_SCHEMA = "series string, month date, actual double, predicted double"
PANEL_SCHEMA = "dataset string, VMP_AMP string, month date, predicted double, val_mae double"
# Model fits run concurrently, each a chain of small jobs.
FIT_THREADS = 4

# Candidate settings searched per model family when tuning.
TUNING_GRID = {
    "forest": [{"numTrees": 100, "maxDepth": d, "featureSubsetStrategy": f} for d in (3, 8) for f in ("onethird", "all")],
    # Boosting ends by itself when it no longer helps.
    "boosting": [{"maxIter": 40, "maxDepth": d, "stepSize": s} for d in (2, 4) for s in (0.1, 0.3)],
}


class ForecastLab:
    """Shared forecasting state for one warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.w = warehouse
        self._cache: dict[str, object] = {}

    def _memo(self, key: str, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # -- national series ---------------------------------------------------------------

    def national_series(self) -> DataFrame:
        """Monthly national totals of each series, gaps carried forward, as doubles."""

        def build() -> DataFrame:
            totals = analytics.monthly_totals(self.w.curated()).where(F.col("month").isNotNull())
            parts = [
                totals.where(F.col("dataset") == ds).select(
                    F.lit(name).alias("series"), "month", F.col(measure).cast("double").alias("value")
                )
                for name, (ds, measure) in NATIONAL_SERIES.items()
            ]
            s = parts[0].unionByName(parts[1])
            done = timeseries.complete_months(s, ["series"]).select("series", "month", "value")
            return done.persist(StorageLevel.MEMORY_AND_DISK)

        return self._memo("series", build)

    def features(self) -> DataFrame:
        return self._memo(
            "features",
            lambda: forecast.series_features(self.national_series(), ["series"]).persist(StorageLevel.MEMORY_AND_DISK),
        )

    def split(self) -> DataFrame:
        return self._memo(
            "split", lambda: forecast.split_months(self.features(), ["series"]).persist(StorageLevel.MEMORY_AND_DISK)
        )

    def selection(self) -> DataFrame:
        return self._memo(
            "selection", lambda: forecast.select_features(self.split(), ["series"]).persist(StorageLevel.MEMORY_AND_DISK)
        )

    def chosen(self) -> dict[str, list[str]]:
        """Selected feature names per series (25 names each: a model parameter, not data)."""

        def build() -> dict[str, list[str]]:
            rows = self.selection().orderBy("series", "rank").collect()
            out: dict[str, list[str]] = {}
            for r in rows:
                out.setdefault(r["series"], []).append(r["feature"])
            return out

        return self._memo("chosen", build)

    def _rows(self, series: str, validation: bool | None) -> DataFrame:
        df = self.split().where(F.col("series") == series)
        if validation is not None:
            df = df.where(F.col("is_validation") == validation)
        return df

    def _fit(self, family: str, scope: str, series: str):
        settings = forecast.FOREST_SETTINGS if family == "forest" else forecast.BOOSTING_SETTINGS
        fit = forecast.fit_forest if family == "forest" else forecast.fit_boosting
        rows = self._rows(series, False if scope == "train" else None)
        if rows.isEmpty():
            return None
        # A national series has one row per month: one partition holds it.
        return fit(rows, self.chosen()[series], settings[series], SEED, partitions=1)

    def fit_models(self, wanted: list[tuple[str, str]]) -> None:
        """Fit every missing (family, scope) model set at once.

        Each fit is a chain of small Spark jobs, so independent fits run
        concurrently from a thread pool and overlap on the cluster.
        """
        missing = [(f, s) for f, s in wanted if f"models/{f}/{s}" not in self._cache]
        tasks = [(f, s, series) for f, s in missing for series in self.chosen()]
        if not tasks:
            return
        with ThreadPoolExecutor(max_workers=min(len(tasks), FIT_THREADS)) as pool:
            fitted = list(pool.map(lambda t: self._fit(*t), tasks))
        for f, s in missing:
            self._cache.setdefault(f"models/{f}/{s}", {})
        for (f, s, series), model in zip(tasks, fitted):
            if model is not None:
                self._cache[f"models/{f}/{s}"][series] = model

    def models(self, family: str, scope: str = "train") -> dict:
        """Fitted models per series; ``scope`` 'train' uses training rows, 'all' every labelled row."""
        self.fit_models([(family, scope)])
        return self._cache[f"models/{family}/{scope}"]

    def validation_predictions(self, family: str) -> DataFrame:
        """(series, month, actual, predicted) on validation months for one model family."""

        def build() -> DataFrame:
            parts = []
            for series, model in self.models(family).items():
                pred = forecast.predict(model, self._rows(series, True), self.chosen()[series])
                parts.append(pred.select("series", "month", F.col("label").alias("actual"), F.col("prediction").alias("predicted")))
            out = self.w.spark.createDataFrame([], PREDICTION_SCHEMA)
            for p in parts:
                out = out.unionByName(p)
            return out.persist(StorageLevel.MEMORY_AND_DISK)

        return self._memo(f"pred/{family}", build)

    def members(self) -> DataFrame:
        self.fit_models([(family, "train") for family in MEMBER_NAMES])
        parts = [
            self.validation_predictions(f).withColumn("model", F.lit(name)) for f, name in MEMBER_NAMES.items()
        ]
        return parts[0].unionByName(parts[1])

    def blends(self) -> DataFrame:
        members = self.members()
        return forecast.blend(members, forecast.score(members, ["series"]), ["series"])

    def scores(self) -> DataFrame:
        blended = self.blends().select(
            "series", "month", F.when(F.col("blend") == "mean", BLEND_NAMES["mean"]).otherwise(BLEND_NAMES["weighted"]).alias("model"), "actual", "predicted"
        )
        return forecast.score(self.members().unionByName(blended), ["series"])

    def importances(self) -> DataFrame:
        self.fit_models([(family, "train") for family in IMPORTANCE_NAMES])
        rows = []
        for family, name in IMPORTANCE_NAMES.items():
            for series, model in self.models(family).items():
                folder = self.w.path(f"models/{family}/{series}-{uuid.uuid4().hex}")
                for feature, value in forecast.importances(model, self.chosen()[series], folder):
                    rows.append((series, name, feature, value))
        return self.w.spark.createDataFrame(rows, "series string, model string, feature string, importance double")

    def horizon(self, steps: int = HORIZON) -> DataFrame:
        """Future months predicted step by step, each prediction feeding the next month's features."""
        self.fit_models([("boosting", "all"), ("boosting", "train")])
        models = self.models("boosting", "all")
        resid = self.validation_predictions("boosting").groupBy("series").agg(
            F.stddev_samp(F.col("actual") - F.col("predicted")).alias("prediction_std")
        )
        history = self.national_series()
        future = []
        for _ in range(steps):
            feats = forecast.series_features(history, ["series"])
            last = feats.withColumn("_last", F.max("month").over(Window.partitionBy("series"))).where(
                F.col("month") == F.col("_last")
            )
            step = []
            for series, model in models.items():
                pred = forecast.predict(model, last.where(F.col("series") == series), self.chosen()[series])
                step.append(pred.select("series", F.add_months("month", 1).alias("month"), F.col("prediction").alias("value")))
            new = self.w.spark.createDataFrame([], "series string, month date, value double")
            for part in step:
                new = new.unionByName(part)
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
            future.append(new)
            history = history.unionByName(new)
        out = future[0]
        for f in future[1:]:
            out = out.unionByName(f)
        j = out.join(resid, "series", "left")
        return j.select(
            "series",
            F.col("month").alias("date"),
            F.date_format("month", "yyyy-MM").alias("year_month"),
            F.col("value").alias("predicted_value"),
            (F.col("value") - Z_95 * F.col("prediction_std")).alias("prediction_lower"),
            (F.col("value") + Z_95 * F.col("prediction_std")).alias("prediction_upper"),
            "prediction_std",
        )

    def tuning(self, grid: dict[str, list[dict]] = TUNING_GRID) -> DataFrame:
        """Error of every candidate setting per series and family, best first.

        Each candidate is fitted anew at several origins and judged on the months
        that follow them. ``val_mae`` is the mean of these errors and ``trees``
        that of the trees kept. Features were chosen on earlier months only.
        """
        chosen = self.chosen()
        rolled = forecast.rolling_origins(self.split(), ["series"]).persist(StorageLevel.MEMORY_AND_DISK)
        origins = [tuple(r) for r in rolled.where("part = 'fit'").select("series", "origin").distinct().collect()]
        candidates = [(series, origin, family, settings) for series, origin in sorted(origins) for family, own in grid.items() for settings in own]

        def evaluate(candidate):
            series, origin, family, settings = candidate
            rows = rolled.where((F.col("series") == series) & (F.col("origin") == origin))
            train = rows.where("part != 'test'").withColumn("stops", F.col("part") == "stop")
            if family == "forest":
                model = forecast.fit_forest(train, chosen[series], settings, SEED, partitions=1)
            else:
                model = forecast.fit_boosting(train, chosen[series], settings, SEED, partitions=1, stop_col="stops")
            tested = forecast.predict(model, rows.where("part = 'test'"), chosen[series])
            mae = tested.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
            return (series, family, str(sorted(settings.items())), origin, mae, model.getNumTrees)

        try:
            with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
                found = list(pool.map(evaluate, candidates))
        finally:
            rolled.unpersist()
        errors = self.w.spark.createDataFrame(found, "series string, family string, settings string, origin int, mae double, trees int")
        df = errors.groupBy("series", "family", "settings").agg(
            F.avg("mae").alias("val_mae"), F.count("mae").cast("int").alias("origins"), F.avg("trees").alias("trees")
        )
        w = Window.partitionBy("series", "family").orderBy(F.col("val_mae").asc_nulls_last(), "settings")
        ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
        return ranked.withColumn("best", F.col("rank") == 1)

    # -- product panel -----------------------------------------------------------------

    def panel(self) -> DataFrame:
        """Next-month cost forecast for every product series with a pooled forest."""
        keys = list(timeseries.SERIES_KEYS)
        series = timeseries.complete_months(timeseries.product_series(self.w.curated()))
        w_all = Window.partitionBy(*keys)
        w_desc = Window.partitionBy(*keys).orderBy(F.col("month").desc())
        s = series.withColumn("_n", F.count(F.lit(1)).over(w_all)).where(F.col("_n") >= PANEL_MIN_MONTHS)
        # Position from the end: 1 is the last (unlabelled) month, 2..7 validate, the rest train.
        s = s.withColumn("_pos", F.row_number().over(w_desc))
        train_month = F.col("_pos") > forecast.VALIDATION_MONTHS + 1
        s = s.withColumn("_scale", F.avg(F.when(train_month, F.col("value"))).over(w_all))
        s = s.where(F.col("_scale").isNotNull() & (F.col("_scale") != 0))
        scaled = s.select(*keys, "month", (F.col("value") / F.col("_scale")).alias("value"), "_scale", "_pos")
        feats = forecast.series_features(scaled, keys, carry=["_scale", "_pos"])
        feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
        names = forecast.DOUBLE_FEATURES + list(forecast.INT_FEATURES)
        train = feats.where(F.col("_pos") > forecast.VALIDATION_MONTHS + 1)
        if train.isEmpty():
            return self.w.spark.createDataFrame([], PANEL_SCHEMA)
        model = RandomForestRegressor(featuresCol="features", labelCol="label", seed=SEED, **PANEL_FOREST).fit(
            forecast.assemble(train, names)
        )
        valid = forecast.predict(model, feats.where((F.col("_pos") >= 2) & (F.col("_pos") <= forecast.VALIDATION_MONTHS + 1)), names)
        val_mae = valid.groupBy(*keys).agg(F.avg(F.abs((F.col("label") - F.col("prediction")) * F.col("_scale"))).alias("val_mae"))
        nxt = forecast.predict(model, feats.where(F.col("_pos") == 1), names).select(
            *keys, F.add_months("month", 1).alias("month"), (F.col("prediction") * F.col("_scale")).alias("predicted")
        )
        return nxt.join(val_mae, keys, "left").select(*keys, "month", "predicted", "val_mae")


_LABS: dict[int, ForecastLab] = {}


def lab(warehouse: Warehouse) -> ForecastLab:
    key = id(warehouse)
    if key not in _LABS:
        _LABS[key] = ForecastLab(warehouse)
    return _LABS[key]
