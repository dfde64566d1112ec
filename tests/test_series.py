"""Series windows, decomposition and stationarity tests against direct calculations."""

import datetime as dt
import math

import numpy as np
import pytest

from medsupply.operators import stationarity, timeseries


def _series(spark, values, key="A", start=(2020, 1)):
    rows = []
    y, m = start
    for v in values:
        rows.append(("EPD", key, dt.date(y, m, 1), None if v is None else float(v)))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return spark.createDataFrame(rows, "dataset string, VMP_AMP string, month date, value double")


def test_rolling_mean_and_sample_std(spark):
    out = timeseries.rolling_stats(_series(spark, [1, 2, 4, 9])).orderBy("month").collect()
    assert [r["rolling_mean"] for r in out[:2]] == [None, None]
    assert out[2]["rolling_mean"] == pytest.approx(7 / 3) and out[3]["rolling_mean"] == pytest.approx(5)
    assert out[2]["rolling_std"] == pytest.approx(1.5275, abs=1e-4) and out[3]["rolling_std"] == pytest.approx(3.6056, abs=1e-4)


def test_differences_drop_first_point(spark):
    out = timeseries.monthly_differences(_series(spark, [1, 2, 4, 9])).orderBy("month").collect()
    assert [r["diff"] for r in out] == [1, 2, 5]


def test_complete_months_carries_forward(spark):
    s = spark.createDataFrame([("EPD", "A", dt.date(2020, 1, 1), 10.0), ("EPD", "A", dt.date(2020, 3, 1), 30.0)], "dataset string, VMP_AMP string, month date, value double")
    out = timeseries.complete_months(s).orderBy("month").collect()
    assert [(r["month"].month, r["value"], r["filled"]) for r in out] == [(1, 10.0, False), (2, 10.0, True), (3, 30.0, False)]


def _classical(y, period=12):
    """Independent classical decomposition with the same end-point rule."""
    n, h = len(y), period // 2
    trend = np.full(n, np.nan)
    for t in range(h, n - h):
        w = y[t - h : t + h + 1]
        trend[t] = (w.sum() - 0.5 * (w[0] + w[-1])) / period
    left = np.arange(h, h + period)
    right = np.arange(n - h - period, n - h)
    bl = np.polyfit(left, trend[left], 1)
    br = np.polyfit(right, trend[right], 1)
    trend[:h] = np.polyval(bl, np.arange(h))
    trend[n - h :] = np.polyval(br, np.arange(n - h, n))
    detr = y - trend
    means = np.array([detr[i::period].mean() for i in range(period)])
    seasonal = (means - means.mean())[np.arange(n) % period]
    return trend, seasonal


def test_decomposition_matches_direct_calculation_and_adds_up(spark):
    rng = np.random.default_rng(3)
    y = 100 + np.arange(30) * 2 + 10 * np.sin(np.arange(30) * 2 * np.pi / 12) + rng.normal(0, 1, 30)
    out = timeseries.decompose(_series(spark, y)).orderBy("month").collect()
    trend, seasonal = _classical(y)
    assert np.allclose([r["trend"] for r in out], trend)
    assert np.allclose([r["seasonal"] for r in out], seasonal)
    assert all(math.isclose(r["trend"] + r["seasonal"] + r["residual"], r["value"], abs_tol=1e-9) for r in out)


def test_decomposition_needs_two_periods(spark):
    assert timeseries.decompose(_series(spark, range(23))).count() == 0


def test_adf_p_value_anchor():
    assert stationarity.adf_p_value(-2.86) == pytest.approx(0.05, abs=2e-3)
    assert stationarity.adf_p_value(-20) == 0.0 and stationarity.adf_p_value(3) == 1.0


def test_kpss_p_value_interpolation_and_clamp():
    assert stationarity.kpss_p_value(0.463) == pytest.approx(0.05)
    assert stationarity.kpss_p_value(0.405) == pytest.approx(0.075)
    assert stationarity.kpss_p_value(0.1) == 0.10 and stationarity.kpss_p_value(2.0) == 0.01


def test_adf_statistic_zero_lags_equals_direct_regression():
    rng = np.random.default_rng(7)
    y = np.cumsum(rng.normal(size=40))
    dy = np.diff(y)
    x = np.column_stack([np.ones(len(dy)), y[:-1]])
    beta, *_ = np.linalg.lstsq(x, dy, rcond=None)
    resid = dy - x @ beta
    se = math.sqrt(resid @ resid / (len(dy) - 2) * np.linalg.inv(x.T @ x)[1, 1])
    target, design = stationarity._adf_design(y, 0, 1)
    b, ssr, inv = stationarity._ols(target, design)
    assert b[1] / math.sqrt(ssr / (len(target) - 2) * inv[1, 1]) == pytest.approx(beta[1] / se)


def test_adf_chosen_lags_refit_equals_direct_regression():
    rng = np.random.default_rng(2)
    y = np.cumsum(rng.normal(size=60))
    res = stationarity.adf_test(y)
    p = res["lags"]
    dy = np.diff(y)
    rows = range(p + 1, len(y))
    x = np.column_stack([np.ones(len(rows)), [y[t - 1] for t in rows]] + [[dy[t - 1 - j] for t in rows] for j in range(1, p + 1)])
    target = np.array([dy[t - 1] for t in rows])
    beta, *_ = np.linalg.lstsq(x, target, rcond=None)
    resid = target - x @ beta
    se = math.sqrt(resid @ resid / (len(target) - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1])
    assert res["adf_stat"] == pytest.approx(beta[1] / se)


def test_stationarity_verdicts_and_statuses(spark):
    rng = np.random.default_rng(11)
    noise = rng.normal(size=120)
    walk = np.cumsum(rng.normal(size=120)) * 5 + np.arange(120) * 3
    s = _series(spark, noise, "noise").unionByName(_series(spark, walk, "walk")).unionByName(_series(spark, [5, 5, 5, 5, 5], "flat")).unionByName(_series(spark, [1, 2], "short"))
    adf = {r["VMP_AMP"]: r for r in stationarity.adf_stationarity(s).collect()}
    kpss = {r["VMP_AMP"]: r for r in stationarity.kpss_stationarity(s).collect()}
    assert adf["noise"]["stationary"] and not adf["walk"]["stationary"]
    assert kpss["walk"]["non_stationary"] and not kpss["noise"]["non_stationary"]
    assert adf["flat"]["status"] == "constant" and kpss["flat"]["status"] == "constant"
    assert adf["short"]["status"] == "too_short" and kpss["short"]["status"] == "too_short"
    direct = stationarity.kpss_test(noise)
    assert kpss["noise"]["kpss_stat"] == pytest.approx(direct["kpss_stat"]) and kpss["noise"]["lags"] == direct["lags"]


def test_lag_choice_by_one_decomposition_equals_fitting_each_candidate():
    rng = np.random.default_rng(21)
    for n in (8, 12, 20, 36, 60):
        for _ in range(20):
            y = np.cumsum(rng.normal(size=n)) + rng.normal(size=n) * rng.uniform(0, 3)
            maxlag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
            assert stationarity._aic_lags(y, maxlag) == stationarity._aic_lags_by_loop(y, maxlag)


def test_kpss_uses_all_lags_when_the_autocovariance_sum_vanishes():
    # For 0, 1, -1, 0 the autocovariance sum over the bandwidth window is exactly 0.
    y = np.array([0.0, 1.0, -1.0, 0.0])
    res = stationarity.kpss_test(y)
    assert res["status"] == "ok" and res["lags"] == len(y) - 1 and math.isfinite(res["kpss_stat"])


def test_adf_does_not_depend_on_the_unit_or_level():
    rng = np.random.default_rng(5)
    for n in (12, 24, 36):
        y = 300_000 + np.cumsum(rng.normal(size=n)) * 20_000
        one = stationarity.adf_test(y)
        for other in (stationarity.adf_test(y * 10_000), stationarity.adf_test(y / 1000 + 7)):
            assert (other["lags"], other["stationary"]) == (one["lags"], one["stationary"])
            assert other["adf_stat"] == pytest.approx(one["adf_stat"], rel=1e-6)
