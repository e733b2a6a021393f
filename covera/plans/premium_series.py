"""Monthly premium series per product: views, decomposition, stationarity
tests, autocorrelations, AR and ARIMA fits and forecasts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.operators import timeseries as ts
from covera.plans.ingest import premium_ledger
from covera.plans.marts import Book

KEY, MONTH, VALUE = "product", "month", "value"


def monthly_premiums(book: Book) -> DataFrame:
    """Premium collected per product and month; missing months are 0."""
    ledger = premium_ledger(book.raw("payments"))
    products = book.current().groupBy("policy_id").agg(F.min("product").alias("product"))
    rows = ledger.join(products, "policy_id")
    sums = (rows.groupBy("product", F.trunc("effective", "month").alias("month"))
            .agg(F.sum(F.col("amount").cast("double")).alias("value")))
    return ts.fill_months(sums, KEY, MONTH, VALUE)


def monthly_premium_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ts.window_views(monthly_premiums(Book(spark, base_dir)), KEY, MONTH, VALUE)


def decompose_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ts.decompose(monthly_premiums(Book(spark, base_dir)), KEY, MONTH, VALUE)


def acf_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ts.acf(monthly_premiums(Book(spark, base_dir)), KEY, MONTH, VALUE)


def _empty(*cols: str) -> pd.DataFrame:
    return pd.DataFrame({c: pd.Series([], dtype=object) for c in cols})


def _per_series(series: DataFrame, fn, schema: str) -> DataFrame:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(MONTH)
        return fn(pdf[KEY].iloc[0], pdf[MONTH].tolist(), pdf[VALUE].to_numpy(dtype=float))
    return series.groupBy(KEY).applyInPandas(run, schema)


def adf_test_job(spark: SparkSession, base_dir: str) -> DataFrame:
    def fit(key, months, y):
        r = ts.adf(y)
        return pd.DataFrame([{KEY: key, "stat": r["stat"], "p_value": r["p_value"], "lags": r["lags"],
                              "n_obs": r["n_obs"], "crit_1": -3.430, "crit_5": -2.862,
                              "crit_10": -2.567, "status": r["status"]}])
    schema = ("product string, stat double, p_value double, lags int, n_obs int, crit_1 double, "
              "crit_5 double, crit_10 double, status string")
    return _per_series(monthly_premiums(Book(spark, base_dir)), fit, schema)


def pacf_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    def fit(key, months, y):
        rows = ts.pacf(y, 20)
        return pd.DataFrame({KEY: [key] * len(rows), "lag": [k for k, _ in rows],
                             "pacf": [v for _, v in rows]}).astype({"lag": "int32"})
    return _per_series(monthly_premiums(Book(spark, base_dir)), fit,
                       "product string, lag int, pacf double")


def autoreg_forecast_job(spark: SparkSession, base_dir: str, horizon: int = 6, p: int = 2
                         ) -> DataFrame:
    def fit(key, months, y):
        train, test = y[:-horizon], y[-horizon:]
        empty = _empty(KEY, MONTH, "actual", "forecast")
        if len(y) <= horizon or len(train) < 10:
            return empty
        fc = ts.ar_forecast(train, p, horizon)
        if fc is None:
            return empty
        return pd.DataFrame({KEY: key, MONTH: months[-horizon:], "actual": test, "forecast": fc})
    return _per_series(monthly_premiums(Book(spark, base_dir)), fit,
                       "product string, month date, actual double, forecast double")


def _arima_210(y):
    """ARIMA(2,1,0) with constant on log values by conditional least squares."""
    if len(y) == 0 or np.any(y <= 0):
        return None
    d = np.diff(np.log(y))
    res = ts.arma_css(d, 2, 0)
    if res is None:
        return None
    theta, rss, n = res
    return theta, rss, n, np.log(y)


def arima_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    def fit(key, months, y):
        r = _arima_210(y)
        if r is None:
            return pd.DataFrame([{KEY: key, "const": None, "ar1": None, "ar2": None, "sigma2": None,
                                  "rss": None, "aic": None, "status": "failed"}])
        theta, rss, n, _ = r
        aic = n * math.log(rss / n) + 2 * (len(theta) + 1) if rss > 0 else None
        return pd.DataFrame([{KEY: key, "const": theta[0], "ar1": theta[1], "ar2": theta[2],
                              "sigma2": rss / n, "rss": rss, "aic": aic, "status": "ok"}])
    schema = ("product string, const double, ar1 double, ar2 double, sigma2 double, rss double, "
              "aic double, status string")
    return _per_series(monthly_premiums(Book(spark, base_dir)), fit, schema)


def arima_forecast_job(spark: SparkSession, base_dir: str, horizon: int = 12) -> DataFrame:
    def fit(key, months, y):
        r = _arima_210(y)
        if r is None:
            return _empty(KEY, MONTH, "forecast")
        theta, _, _, x = r
        d = list(np.diff(x))
        level = x[-1]
        out_m, out_v = [], []
        last = pd.Timestamp(months[-1])
        for h in range(1, horizon + 1):
            nxt = theta[0] + theta[1] * d[-1] + theta[2] * d[-2]
            d.append(nxt)
            level += nxt
            out_m.append((last + pd.DateOffset(months=h)).date())
            out_v.append(float(np.exp(level)))
        return pd.DataFrame({KEY: key, MONTH: out_m, "forecast": out_v})
    return _per_series(monthly_premiums(Book(spark, base_dir)), fit,
                       "product string, month date, forecast double")


def arima_order_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest-AIC (p, d, q) in 0..2 per log series; failed fits are skipped."""
    def fit(key, months, y):
        rows = []
        if len(y) and np.all(y > 0):
            x = np.log(y)
            for d in range(3):
                z = np.diff(x, n=d) if d else x
                for p in range(3):
                    for q in range(3):
                        res = ts.arma_css(z, p, q)
                        if res is None or res[1] <= 0:
                            continue
                        theta, rss, n = res
                        aic = n * math.log(rss / n) + 2 * (len(theta) + 1)
                        rows.append((aic, p, d, q, rss))
        if not rows:
            return pd.DataFrame([{KEY: key, "p": None, "d": None, "q": None, "aic": None,
                                  "rss": None, "n_models": 0}])
        rows.sort()
        aic, p, d, q, rss = rows[0]
        return pd.DataFrame([{KEY: key, "p": p, "d": d, "q": q, "aic": aic, "rss": rss,
                              "n_models": len(rows)}])
    return _per_series(monthly_premiums(Book(spark, base_dir)), fit,
                       "product string, p int, d int, q int, aic double, rss double, n_models int")
