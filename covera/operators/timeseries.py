"""Many monthly series at once, as a long ``(key, month, value)`` table.

Window statistics, decomposition and autocorrelation are DataFrame window
and join operations.  Model fits that need small least-squares solves (ADF,
PACF, AR, ARIMA by conditional sum of squares) run per series inside
``groupBy(key).applyInPandas``: Spark distributes the series over tasks and
each task solves a few tiny systems with NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_months(sums: DataFrame, key: str, month: str, value: str) -> DataFrame:
    """Complete each series with 0 for months without a value."""
    span = sums.groupBy(key).agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    grid = span.select(key, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(month))
    return (grid.join(sums, [key, month], "left")
            .select(key, month, F.coalesce(F.col(value), F.lit(0.0)).alias(value)))


def window_views(series: DataFrame, key: str, month: str, value: str, n: int = 12,
                 halflife: float = 6.0) -> DataFrame:
    """Rolling mean and sample std, EWM (adjust=True), first difference, cumsum."""
    w = Window.partitionBy(key).orderBy(month)
    roll = w.rowsBetween(1 - n, 0)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    x = series.withColumn("_i", F.row_number().over(w) - 1)
    weight = F.pow(F.lit(2.0), F.col("_i") / halflife)
    return x.select(
        key, month, value,
        F.when(F.count(value).over(roll) >= n, F.avg(value).over(roll)).alias("roll_mean"),
        F.when(F.count(value).over(roll) >= n, F.stddev_samp(value).over(roll)).alias("roll_std"),
        (F.sum(F.col(value) * weight).over(upto) / F.sum(weight).over(upto)).alias("ewm"),
        (F.col(value) - F.lag(value, 1).over(w)).alias("diff1"),
        F.sum(value).over(upto).alias("cum"))


def decompose(series: DataFrame, key: str, month: str, value: str, period: int = 12) -> DataFrame:
    """Additive decomposition: centred 2x``period`` trend, centred seasonal means."""
    half = period // 2
    w = Window.partitionBy(key).orderBy(month)
    x = series.withColumn("_i", F.row_number().over(w))
    x = x.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    inner = F.sum(value).over(w.rowsBetween(-half + 1, half - 1))
    ends = F.lag(value, half).over(w) + F.lead(value, half).over(w)
    trend = F.when((F.col("_i") > half) & (F.col("_i") <= F.col("_n") - half),
                   (inner + 0.5 * ends) / period)
    x = x.withColumn("trend", trend).withColumn("_pos", F.month(month))
    means = (x.where(F.col("trend").isNotNull())
             .groupBy(key, "_pos").agg(F.avg(F.col(value) - F.col("trend")).alias("_sm")))
    means = means.withColumn("_c", F.avg("_sm").over(Window.partitionBy(key)))
    means = means.select(key, "_pos", (F.col("_sm") - F.col("_c")).alias("seasonal"))
    out = x.join(means, [key, "_pos"], "left")
    return out.select(key, month, "trend", "seasonal",
                      (F.col(value) - F.col("trend") - F.col("seasonal")).alias("residual"))


def acf(series: DataFrame, key: str, month: str, value: str, nlags: int = 20) -> DataFrame:
    """Autocorrelation about the series mean for lags ``0..min(nlags, n-1)``."""
    w = Window.partitionBy(key).orderBy(month)
    x = series.withColumn("_t", F.row_number().over(w))
    stats = x.groupBy(key).agg(F.avg(value).alias("_m"), F.count(F.lit(1)).alias("_n"))
    x = x.join(stats, key).withColumn("_d", F.col(value) - F.col("_m"))
    den = x.groupBy(key).agg(F.sum(F.col("_d") * F.col("_d")).alias("_den"))
    lags = x.select(key, "_t", "_d", "_n", F.explode(F.sequence(F.lit(0), F.lit(nlags))).alias("lag"))
    lags = lags.where(F.col("lag") <= F.col("_n") - 1)
    other = x.select(key, F.col("_t").alias("_t2"), F.col("_d").alias("_d2"))
    pairs = lags.join(other, [lags[key] == other[key], other["_t2"] == lags["_t"] - lags["lag"]], "left")
    num = pairs.groupBy(lags[key], "lag").agg(F.sum(F.col("_d") * F.col("_d2")).alias("_num"))
    return (num.join(den, key)
            .select(key, F.col("lag").cast("int"),
                    F.when(F.col("_den") > 0, F.coalesce("_num", F.lit(0.0)) / F.col("_den")).alias("acf")))


# --------------------------------------------------------------------------
# per-series NumPy fits (run inside applyInPandas)
# --------------------------------------------------------------------------

def ols(y: np.ndarray, X: np.ndarray):
    """Least squares: (coef, rss, se) or None when singular.

    Columns are scaled to unit length first, so neither the rank nor the
    solution depends on the unit in which the series is measured.
    """
    if X.shape[0] <= X.shape[1]:
        return None
    length = np.linalg.norm(X, axis=0)
    if not length.all():
        return None
    u, s, vt = np.linalg.svd(X / length, full_matrices=False)
    if s[-1] <= s[0] * max(X.shape) * np.finfo(float).eps:
        return None
    coef = vt.T @ (u.T @ y / s) / length
    resid = y - X @ coef
    rss = float(resid @ resid)
    dof = X.shape[0] - X.shape[1]
    return coef, rss, np.sqrt(rss / dof * ((vt.T / s) ** 2).sum(axis=1)) / length


def _norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_pvalue(t: float) -> float:
    """Approximate p-value of the constant-only Dickey-Fuller statistic."""
    if t < -18.83:
        return 0.0
    if t > 2.74:
        return 1.0
    if t <= -1.61:
        return _norm_cdf(2.1659 + 1.4412 * t + 0.038269 * t * t)
    return _norm_cdf(1.7339 + 0.93202 * t - 0.12745 * t * t - 0.010368 * t ** 3)


def _adf_design(y: np.ndarray, p: int, start: int):
    """Rows t = start..n-2 of dy_t on [1, y_t, dy_{t-1}..dy_{t-p}]."""
    dy = np.diff(y)
    rows = range(start, len(dy))
    X = np.array([[1.0, y[t]] + [dy[t - j] for j in range(1, p + 1)] for t in rows])
    return dy[start:], X


def adf(y: Sequence[float]) -> dict:
    """ADF with constant; lag order by AIC on a common sample, then refit."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    failed = {"stat": None, "p_value": None, "lags": None, "n_obs": None, "status": "failed"}
    maxlag = int(math.ceil(12 * (n / 100.0) ** 0.25))
    if maxlag >= n - 1:  # no row has all these lags
        return failed
    best = None
    for p in range(maxlag + 1):
        target, X = _adf_design(y, p, maxlag)
        fit = ols(target, X)
        if fit is None:
            continue
        m = len(target)
        llf = -m / 2.0 * (math.log(2 * math.pi) + math.log(max(fit[1], 1e-300) / m) + 1)
        aic = -2 * llf + 2 * X.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return failed
    p = best[1]
    target, X = _adf_design(y, p, p)
    fit = ols(target, X)
    if fit is None or fit[2][1] == 0:
        return failed
    stat = float(fit[0][1] / fit[2][1])
    return {"stat": stat, "p_value": adf_pvalue(stat), "lags": p, "n_obs": len(target), "status": "ok"}


def pacf(y: Sequence[float], nlags: int = 20) -> list[tuple[int, float | None]]:
    y = np.asarray(y, dtype=float)
    n = len(y)
    out = []
    for k in range(1, min(nlags, n // 2 - 1) + 1):
        target = y[k:]
        X = np.column_stack([np.ones(n - k)] + [y[k - j:n - j] for j in range(1, k + 1)])
        fit = ols(target, X)
        out.append((k, float(fit[0][-1]) if fit is not None else None))
    return out


def ar_forecast(train: np.ndarray, p: int, steps: int):
    n = len(train)
    X = np.column_stack([np.ones(n - p)] + [train[p - j:n - j] for j in range(1, p + 1)])
    fit = ols(train[p:], X)
    if fit is None:
        return None
    coef = fit[0]
    hist = list(train)
    out = []
    for _ in range(steps):
        nxt = coef[0] + sum(coef[j] * hist[-j] for j in range(1, p + 1))
        out.append(float(nxt))
        hist.append(nxt)
    return out


def css_residuals(y: np.ndarray, c: float, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Conditional residuals of an ARMA with constant, pre-sample shocks 0."""
    p, q = len(ar), len(ma)
    e = np.zeros(len(y))
    for t in range(p, len(y)):
        v = y[t] - c
        for i in range(p):
            v -= ar[i] * y[t - 1 - i]
        for j in range(q):
            if t - 1 - j >= p:
                v -= ma[j] * e[t - 1 - j]
        e[t] = v
    return e[p:]


def arma_css(y: np.ndarray, p: int, q: int, iters: int = 50):
    """Fit ARMA(p, q) with constant by conditional least squares.

    Starts from an OLS (Hannan-Rissanen style) estimate and refines with
    damped Gauss-Newton on the conditional residuals.  Returns
    ``(params, rss, n)`` or None.
    """
    n = len(y)
    if n - p <= p + q + 2:
        return None
    X = np.column_stack([np.ones(n - p)] + [y[p - j:n - j] for j in range(1, p + 1)]) if p else \
        np.ones((n, 1))
    fit = ols(y[p:], X)
    if fit is None:
        return None
    theta = np.concatenate([fit[0], np.zeros(q)])

    def resid(th):
        return css_residuals(y, th[0], th[1:1 + p], th[1 + p:])

    r = resid(theta)
    rss = float(r @ r)
    if q:
        lam = 1e-3
        for _ in range(iters):
            J = np.empty((len(r), len(theta)))
            for k in range(len(theta)):
                h = 1e-6 * max(1.0, abs(theta[k]))
                t2 = theta.copy()
                t2[k] += h
                J[:, k] = (resid(t2) - r) / h
            A = J.T @ J + lam * np.eye(len(theta))
            try:
                step = np.linalg.solve(A, -J.T @ r)
            except np.linalg.LinAlgError:
                break
            cand = theta + step
            rc = resid(cand)
            rss_c = float(rc @ rc)
            if np.isfinite(rss_c) and rss_c < rss:
                improvement = rss - rss_c
                theta, r, rss, lam = cand, rc, rss_c, lam / 3
                if improvement < 1e-12 * max(rss, 1e-12):
                    break
            else:
                lam *= 10
                if lam > 1e8:
                    break
    if not np.isfinite(rss):
        return None
    return theta, rss, len(r)
