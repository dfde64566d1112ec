"""Unit-root (ADF) and level-stationarity (KPSS) tests for every series at once.

Spark hash-partitions the points by series key and sorts each partition by
key and month; one ``mapInPandas`` call per partition then walks the
contiguous series in Arrow batches, holding back only the series that runs
past the end of a batch. A series is a few dozen months, so a task holds one
batch plus one series, and Python is entered once per partition rather than
once per series. The per-series arithmetic is a small least-squares fit in
NumPy; the distribution of the work is Spark's.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Interpolation table of KPSS level-test critical values: (statistic, p-value).
KPSS_CRITICAL = ((0.347, 0.10), (0.463, 0.05), (0.574, 0.025), (0.739, 0.01))

# MacKinnon (1994) approximation of the ADF (constant only) p-value:
# polynomial coefficients below and above the switch point, and the bounds
# beyond which the p-value is 0 or 1.
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_SWITCH = -1.61
ADF_TAU_MIN = -18.83
ADF_TAU_MAX = 2.74


def _phi(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_p_value(tau: float) -> float:
    if tau < ADF_TAU_MIN:
        return 0.0
    if tau > ADF_TAU_MAX:
        return 1.0
    coef = ADF_SMALL_P if tau <= ADF_SWITCH else ADF_LARGE_P
    return _phi(sum(c * tau**k for k, c in enumerate(coef)))


def _ols(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Coefficients, residual sum of squares and (XᵀX)⁻¹."""
    inverse = np.linalg.pinv(x)
    beta = inverse @ y
    resid = y - x @ beta
    return beta, float(resid @ resid), inverse @ inverse.T


def _adf_design(y: np.ndarray, lags: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows t = start..n-1: Δy_t on [1, y_(t-1), Δy_(t-1) … Δy_(t-lags)]."""
    n = len(y)
    dy = np.diff(y)  # dy[t-1] = y_t - y_(t-1)
    target = dy[start - 1 : n - 1]
    cols = [np.ones(n - start), y[start - 1 : n - 1]]
    for j in range(1, lags + 1):
        cols.append(dy[start - 1 - j : n - 1 - j])
    return target, np.column_stack(cols)


def _aic(ssr: float, nobs: int, k: int) -> float:
    llf = -nobs / 2 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1) if ssr > 0 else math.inf
    return -2 * llf + 2 * k


def _aic_lags_by_loop(y: np.ndarray, maxlag: int) -> int:
    """Lag count with the lowest AIC, fitting each candidate on the common sample."""
    best, best_aic = 0, math.inf
    for p in range(maxlag + 1):
        target, x = _adf_design(y, p, maxlag + 1)
        _, ssr, _ = _ols(target, x)
        aic = _aic(ssr, len(target), x.shape[1])
        if aic < best_aic:
            best, best_aic = p, aic
    return best


def _aic_lags(y: np.ndarray, maxlag: int) -> int:
    """Lag count with the lowest AIC, from one QR decomposition of the widest design.

    The candidate models are prefixes of the widest design's columns, so the
    residual sum of squares of every candidate follows from the rotated
    target: SSR(k columns) = |y|² − Σ_{i<k} (Qᵀy)_i². A rank-deficient design
    falls back to fitting each candidate.
    """
    target, x = _adf_design(y, maxlag, maxlag + 1)
    nobs = len(target)
    if nobs < x.shape[1]:
        return _aic_lags_by_loop(y, maxlag)
    q, r = np.linalg.qr(x)
    diag = np.abs(np.diag(r))
    if diag.min() <= 1e-10 * max(diag.max(), 1.0):
        return _aic_lags_by_loop(y, maxlag)
    z = q.T @ target
    total = float(target @ target)
    best, best_aic = 0, math.inf
    for p in range(maxlag + 1):
        k = 2 + p
        ssr = max(total - float(z[:k] @ z[:k]), 0.0)
        aic = _aic(ssr, nobs, k)
        if aic < best_aic:
            best, best_aic = p, aic
    return best


def adf_test(values: np.ndarray) -> dict:
    """Augmented Dickey-Fuller test with a constant and the lag count chosen by AIC."""
    y = np.asarray(values, dtype=float)
    n = len(y)
    out = {"n": n, "lags": None, "adf_stat": None, "p_value": None, "stationary": None}
    maxlag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    if maxlag < 0:
        return {**out, "status": "too_short"}
    if np.ptp(y) == 0:
        return {**out, "status": "constant"}
    # The test doesn't depend on the unit or level of the series, but its arithmetic would.
    y = (y - y.mean()) / y.std()
    best = _aic_lags(y, maxlag)
    target, x = _adf_design(y, best, best + 1)
    beta, ssr, xtx_inv = _ols(target, x)
    dof = len(target) - x.shape[1]
    se = math.sqrt(ssr / dof * xtx_inv[1, 1]) if dof > 0 and ssr > 0 else 0.0
    if se == 0:
        return {**out, "status": "constant"}
    tau = float(beta[1] / se)
    p = adf_p_value(tau)
    return {"n": n, "lags": best, "adf_stat": tau, "p_value": p, "stationary": p < 0.05, "status": "ok"}


def kpss_p_value(stat: float) -> float:
    xs = [s for s, _ in KPSS_CRITICAL]
    ps = [p for _, p in KPSS_CRITICAL]
    return float(np.interp(stat, xs, ps))


def kpss_test(values: np.ndarray) -> dict:
    """KPSS level-stationarity test with the automatic bandwidth of Hobijn et al."""
    y = np.asarray(values, dtype=float)
    n = len(y)
    out = {"n": n, "lags": None, "kpss_stat": None, "p_value": None, "non_stationary": None}
    if n < 3:
        return {**out, "status": "too_short"}
    if np.ptp(y) == 0:
        return {**out, "status": "constant"}
    e = y - y.mean()
    g = np.array([float(e[i:] @ e[: n - i]) / n for i in range(n)])
    m = int(math.floor(n ** (2.0 / 9.0)))
    s0 = g[0] + 2 * g[1 : m + 1].sum()
    s1 = 2 * sum(i * g[i] for i in range(1, m + 1))
    ratio = abs(s1 / s0) if s0 != 0 else math.inf
    # The bandwidth grows without bound as the autocovariance sum vanishes, so all lags are used then.
    lags = min(n - 1, int(math.floor(1.1447 * ratio ** (2.0 / 3.0) * n ** (1.0 / 3.0)))) if math.isfinite(ratio) else n - 1
    sigma2 = g[0] + 2 * sum((1 - i / (lags + 1)) * g[i] for i in range(1, lags + 1))
    stat = float((np.cumsum(e) ** 2).sum() / (n**2 * sigma2))
    p = kpss_p_value(stat)
    return {"n": n, "lags": lags, "kpss_stat": stat, "p_value": p, "non_stationary": p < 0.05, "status": "ok"}


ADF_SCHEMA = "n int, lags int, adf_stat double, p_value double, stationary boolean, status string"
KPSS_SCHEMA = "n int, lags int, kpss_stat double, p_value double, non_stationary boolean, status string"


def _per_series(series: DataFrame, keys: Sequence[str], test, schema: str) -> DataFrame:
    keys = list(keys)
    key_schema = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in keys)
    out_schema = f"{key_schema}, {schema}"
    out_cols = keys + [f.strip().split(" ")[0] for f in schema.split(",")]

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for key, g in pdf.groupby(keys, sort=False, dropna=False):
            key = key if isinstance(key, tuple) else (key,)
            rows.append({**dict(zip(keys, key)), **test(g["value"].dropna().to_numpy())})
        return pd.DataFrame(rows, columns=out_cols)

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf[keys].iloc[-1]
            tail = (pdf[keys] == last).all(axis=1)
            done, carry = pdf[~tail], pdf[tail]
            if len(done):
                yield finish(done)
        if carry is not None and len(carry):
            yield finish(carry)

    points = series.select(*keys, "month", "value").repartition(*keys).sortWithinPartitions(*keys, "month")
    return points.mapInPandas(run, out_schema)


def adf_stationarity(series: DataFrame, keys: Sequence[str] = ("dataset", "VMP_AMP")) -> DataFrame:
    """ADF statistic, p-value and verdict for every series."""
    return _per_series(series, keys, adf_test, ADF_SCHEMA)


def kpss_stationarity(series: DataFrame, keys: Sequence[str] = ("dataset", "VMP_AMP")) -> DataFrame:
    """KPSS statistic, p-value and verdict for every series."""
    return _per_series(series, keys, kpss_test, KPSS_SCHEMA)
