"""Forecast features, blends and scores on series built here."""

import datetime as dt
import tempfile
from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from medsupply.operators import forecast
from medsupply.plans.forecasting import ForecastLab


def _national(spark, values, name="S"):
    months = [dt.date(2020 + (i // 12), i % 12 + 1, 1) for i in range(len(values))]
    return spark.createDataFrame([(name, m, float(v)) for m, v in zip(months, values)], "series string, month date, value double")


def test_features_never_see_later_values(spark):
    base = list(np.linspace(100, 200, 30))
    changed = base[:20] + [v * 3 for v in base[20:]]
    a = forecast.series_features(_national(spark, base), ["series"]).where(F.col("month") < dt.date(2021, 8, 1))
    b = forecast.series_features(_national(spark, changed), ["series"]).where(F.col("month") < dt.date(2021, 8, 1))
    cols = [c for c in a.columns if c != "label"]
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))


def test_feature_values(spark):
    f = forecast.series_features(_national(spark, [1, 2, 4, 9, 16, 25, 36]), ["series"]).orderBy("month").collect()
    r = f[6]
    assert r["label"] is None and f[5]["label"] == 36
    assert r["value_lag_1"] == 25 and r["value_diff_lag_2"] == 20 and r["value_pct_change_lag_1"] == pytest.approx(36 / 25 - 1)
    assert r["value_median_3"] == 25 and r["value_q25_3"] == 20.5 and r["value_q75_3"] == 30.5
    assert r["trend_slope_6"] == pytest.approx(np.polyfit(range(6), [2, 4, 9, 16, 25, 36], 1)[0])
    assert r["acceleration"] == 36 - 50 + 16 and r["momentum_3"] == (36 - 9) / 3
    assert r["quarter"] == 3 and r["quarter_cat"] == 2
    assert f[1]["value_mean_3"] is None and f[2]["value_vs_min_3"] == 4.0


def test_selection_keeps_25_ranked_features(spark):
    rng = np.random.default_rng(5)
    s = _national(spark, 1000 + np.cumsum(rng.normal(10, 5, 36)))
    split = forecast.split_months(forecast.series_features(s, ["series"]), ["series"])
    assert split.where("is_validation").count() == 6
    sel = forecast.select_features(split, ["series"]).orderBy("rank").collect()
    assert [r["rank"] for r in sel] == list(range(1, 26))
    scores = [r["abs_corr"] for r in sel if r["abs_corr"] is not None]
    assert scores == sorted(scores, reverse=True)


def test_blend_example(spark):
    maes = {"a": 31766507.647, "b": 35353441.610, "c": 30804665.621}
    actual = 400_000_000.0
    preds = spark.createDataFrame([("S", dt.date(2024, 1, 1), m, actual, actual + e) for m, e in maes.items()], "series string, month date, model string, actual double, predicted double")
    scores = forecast.score(preds, ["series"])
    blended = {r["blend"]: r for r in forecast.blend(preds, scores, ["series"]).collect()}
    assert blended["mean"]["predicted"] - actual == pytest.approx(32641538.29, abs=0.01)
    assert blended["weighted"]["predicted"] - actual == pytest.approx(32528047.25, abs=0.01)


def test_zero_error_member_takes_all_weight(spark):
    preds = spark.createDataFrame([("S", dt.date(2024, 1, 1), "a", 10.0, 10.0), ("S", dt.date(2024, 1, 1), "b", 10.0, 14.0)], "series string, month date, model string, actual double, predicted double")
    blended = {r["blend"]: r["predicted"] for r in forecast.blend(preds, forecast.score(preds, ["series"]), ["series"]).collect()}
    assert blended == {"mean": 12.0, "weighted": 10.0}


def test_scores(spark):
    preds = spark.createDataFrame([("S", "m", 10.0, 12.0), ("S", "m", 0.0, 1.0), ("S", "m", -5.0, -5.0)], "series string, model string, actual double, predicted double")
    r = forecast.score(preds, ["series"]).collect()[0]
    assert r["mae"] == pytest.approx(1.0) and r["rmse"] == pytest.approx(np.sqrt(5 / 3)) and r["mape"] == pytest.approx(10.0)


def test_forest_predicts_within_training_labels(spark):
    rng = np.random.default_rng(9)
    s = _national(spark, 500 + np.cumsum(rng.normal(5, 10, 36)))
    split = forecast.split_months(forecast.series_features(s, ["series"]), ["series"])
    feats = forecast.DOUBLE_FEATURES[:25]
    train = split.where(~F.col("is_validation"))
    model = forecast.fit_forest(train, feats, {"numTrees": 20, "maxDepth": 3}, 1, partitions=1)
    pred = forecast.predict(model, split.where("is_validation"), feats).collect()
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    assert all(lo <= p["prediction"] <= hi for p in pred)
    again = forecast.predict(forecast.fit_forest(train, feats, {"numTrees": 20, "maxDepth": 3}, 1, partitions=1), split.where("is_validation"), feats).collect()
    assert [p["prediction"] for p in pred] == [p["prediction"] for p in again]


def test_boosting_beats_the_mean_on_training_rows_and_importances_sum_to_one(spark):
    rng = np.random.default_rng(4)
    s = _national(spark, 800 + np.cumsum(rng.normal(8, 20, 36)))
    split = forecast.split_months(forecast.series_features(s, ["series"]), ["series"])
    feats = forecast.DOUBLE_FEATURES[:25]
    train = split.where(~F.col("is_validation"))
    model = forecast.fit_boosting(train, feats, {"maxIter": 15, "maxDepth": 3, "stepSize": 0.3, "subsamplingRate": 0.9}, 3, partitions=1)
    pred = forecast.predict(model, train, feats)
    mean = train.agg(F.avg("label")).first()[0]
    mae_model = pred.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    mae_mean = train.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).first()[0]
    assert mae_model < mae_mean
    assert all(np.isfinite(r["prediction"]) for r in forecast.predict(model, split.where("is_validation"), feats).collect())
    imp = forecast.importances(model, feats, tempfile.mkdtemp() + "/model")
    # For boosted trees MLlib sums the same reductions itself.
    assert [v for _, v in imp] == pytest.approx(model.featureImportances.toArray().tolist())
    assert abs(sum(v for _, v in imp) - 1) < 1e-9 and min(v for _, v in imp) >= 0


def test_selection_correlations_equal_numpy(spark):
    rng = np.random.default_rng(12)
    s = _national(spark, 1000 + np.cumsum(rng.normal(3, 40, 36)))
    split = forecast.split_months(forecast.series_features(s, ["series"]), ["series"])
    train = split.where(~F.col("is_validation")).toPandas()
    got = {r["feature"]: r["abs_corr"] for r in forecast.select_features(split, ["series"]).collect()}
    for feature, value in got.items():
        both = train[[feature, "label"]].dropna()
        if len(both) < 3 or both[feature].std() == 0:
            assert value is None
        else:
            assert value == pytest.approx(abs(np.corrcoef(both[feature], both["label"])[0, 1]), rel=1e-9)


def test_importance_of_a_tree_worked_out_by_hand(spark):
    # Labels 0, 2, 10, 12: splitting by a lowers the variance from 26 to 1 for four rows, splitting by b from 1 to 0 for two rows twice.
    rows = spark.createDataFrame([(a, b, 0.0, 10.0 * a + 2 * b) for a in (0.0, 1.0) for b in (0.0, 1.0)], "a double, b double, c double, label double")
    model = forecast.fit_forest(rows, ["a", "b", "c"], {"numTrees": 1, "maxDepth": 2, "bootstrap": False, "featureSubsetStrategy": "all"}, 1)
    assert forecast.importances(model, ["a", "b", "c"], tempfile.mkdtemp() + "/model") == [("a", pytest.approx(100 / 104)), ("b", pytest.approx(4 / 104)), ("c", 0.0)]


@pytest.fixture(scope="module")
def lab(spark):
    """Forecasts of one made-up series."""
    found = ForecastLab(SimpleNamespace(spark=spark, path=lambda name: f"{tempfile.mkdtemp()}/{name}"))
    noise = np.random.default_rng(3).normal(0, 4, 34)
    found._cache["series"] = _national(spark, [1000 + 10 * i + e for i, e in enumerate(noise)], "EPD_ActualCost").cache()
    return found


def test_origins_never_learn_from_later_months(spark, lab):
    rows = forecast.rolling_origins(lab.split(), ["series"]).groupBy("origin", "part").agg(F.min("month").alias("first"), F.max("month").alias("last"), F.count("*").alias("n")).collect()
    found = {(r["origin"], r["part"]): r for r in rows}
    for origin in range(3):
        fit, stop, test = (found[origin, part] for part in ("fit", "stop", "test"))
        assert fit["last"] < stop["first"] <= stop["last"] < test["first"] and (stop["n"], test["n"]) == (2, 2)
    assert found[1, "test"]["last"] < found[0, "test"]["first"]


def test_tuning_picks_the_lowest_error_over_all_origins(lab):
    grid = {"forest": [{"numTrees": 5, "maxDepth": d} for d in (1, 4)], "boosting": [{"maxIter": 12, "maxDepth": 2, "stepSize": s} for s in (0.001, 0.5)]}
    rows = lab.tuning(grid).collect()
    assert len(rows) == 4 and all(r["origins"] == 3 for r in rows)
    for family in grid:
        own = [r for r in rows if r["family"] == family]
        assert [r["val_mae"] for r in own if r["best"]] == [min(r["val_mae"] for r in own)]


def test_horizon_has_the_next_four_months_with_their_bounds(lab, monkeypatch):
    monkeypatch.setitem(forecast.BOOSTING_SETTINGS, "EPD_ActualCost", {"maxIter": 5, "maxDepth": 2, "stepSize": 0.3})
    rows = lab.horizon().orderBy("date").collect()
    assert [r["year_month"] for r in rows] == ["2022-11", "2022-12", "2023-01", "2023-02"]
    errors = [r["actual"] - r["predicted"] for r in lab.validation_predictions("boosting").collect()]
    for row in rows:
        assert row["prediction_std"] == pytest.approx(np.std(errors, ddof=1))
        assert row["prediction_upper"] - row["predicted_value"] == pytest.approx(1.96 * row["prediction_std"])
        assert row["predicted_value"] - row["prediction_lower"] == pytest.approx(1.96 * row["prediction_std"])


@pytest.mark.parametrize("query", ["members", "importances"])
def test_models_of_all_families_are_fitted_at_once(spark, query):
    lab, together = ForecastLab(SimpleNamespace(spark=spark)), Barrier(4)
    lab._cache["chosen"] = {"one": [], "two": []}
    # A fit that waits for the three others fails if they only start after it.
    lab._fit = lambda family, scope, series: [together.wait(20)] and None
    assert getattr(lab, query)().count() == 0
