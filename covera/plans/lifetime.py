"""Churn survival model, lifetime value and customer segments."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.functions.keys import key_upper
from covera.operators import survival
from covera.operators.relational import band, global_rank, large
from covera.operators.sizing import broadcast_if_small
from covera.plans.marts import Book, churn_mart, net_profit

BAND_COLUMNS = ["entry_age_band", "amount_band"]
# Yearly discount rates for years 1..5 of the lifetime value.
DISCOUNT = [0.12, 0.11, 0.10, 0.09, 0.08]


def cox_design(mart: DataFrame):
    """0/1 covariates: band levels (first level dropped) and female sex."""
    cols, exprs = [], {}
    for c in BAND_COLUMNS:
        levels = sorted(r[0] for r in mart.select(c).where(F.col(c).isNotNull()).distinct().collect())
        for v in levels[1:]:
            name = f"{c}_{v}"
            cols.append(name)
            exprs[name] = F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0)
    cols.append("sex_F")
    exprs["sex_F"] = F.when(F.col("sex").isin("F"), 1.0).otherwise(0.0)
    return cols, exprs


def fit_churn_cox(book: Book, mart: DataFrame | None = None) -> dict:
    """Cox fit on churn-mart rows with both bands known.

    With a band level that has no churn events the partial likelihood has no
    finite maximum; that coefficient then grows until the likelihood stops
    improving, and its standard error is very large.
    """
    mart = mart if mart is not None else churn_mart(book).cache()
    mart = mart.where(F.col("entry_age_band").isNotNull() & F.col("amount_band").isNotNull())
    cols, exprs = cox_design(mart)
    x = mart.withColumns(exprs).select("client_id", "elapsed_days", "churn", *cols).cache()
    fit = survival.cox_fit(x, "elapsed_days", "churn", cols)
    fit["design"] = exprs
    fit["rows"] = x
    return fit


def churn_cox_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    fit = fit_churn_cox(Book(spark, base_dir))
    risk = sum((F.lit(float(b)) * F.col(c) for c, b in zip(fit["cols"], fit["beta"])), F.lit(0.0))
    scored = fit["rows"].withColumn("_risk", F.round(risk, 12))
    c_index = survival.concordance(scored, "elapsed_days", "churn", "_risk")
    rows = [(c, float(b), float(math.exp(b)), float(s), float(b / s) if s > 0 else None)
            for c, b, s in zip(fit["cols"], fit["beta"], fit["se"])]
    rows.append(("_concordance", c_index, None, None, None))
    return spark.createDataFrame(rows, "covariate string, coef double, hazard_ratio double, se double, z double")


def cox_assumption_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schoenfeld residuals against the rank of event time, per covariate.

    For each event the residual is its covariate minus the risk-weighted
    covariate mean of its risk set; the statistic is ``n r^2`` (``r`` the
    correlation of residual and time rank, ``n`` events), compared with a
    chi-square with one degree of freedom.
    """
    fit = fit_churn_cox(Book(spark, base_dir))
    cols, beta = fit["cols"], fit["beta"]
    x = fit["rows"]
    w = F.exp(sum((F.lit(float(b)) * F.col(c) for c, b in zip(cols, beta)), F.lit(0.0)))
    per_t = x.groupBy("elapsed_days").agg(F.sum(w).alias("_s0"),
                                          *[F.sum(F.col(c) * w).alias(f"_s1_{c}") for c in cols])
    from pyspark.sql import Window
    suffix = Window.orderBy(F.desc("elapsed_days")).rowsBetween(Window.unboundedPreceding, 0)
    risk = per_t.select("elapsed_days", F.sum("_s0").over(suffix).alias("_r0"),
                        *[F.sum(f"_s1_{c}").over(suffix).alias(f"_r1_{c}") for c in cols])
    events = x.where(F.col("churn") == 1).join(broadcast_if_small(risk, 1_000_000), "elapsed_days")
    ranks = (events.select("elapsed_days").distinct()
             .withColumn("_rank", F.dense_rank().over(Window.orderBy("elapsed_days"))))
    events = events.join(F.broadcast(ranks), "elapsed_days")
    parts = []
    for c in cols:
        resid = F.col(c) - F.col(f"_r1_{c}") / F.col("_r0")
        parts.append(events.agg(F.lit(c).alias("covariate"),
                                F.corr(resid, F.col("_rank").cast("double")).alias("r"),
                                F.count(F.lit(1)).alias("n_events")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("test_statistic", F.col("n_events") * F.col("r") * F.col("r"))
    # Chi-square(1) upper tail: P(X > s) = 2 (1 - Phi(sqrt(s))).
    return out.select("covariate", "r", "n_events", "test_statistic",
                      chi2_1_tail(F.col("test_statistic")).alias("p_value"))


def chi2_1_tail(s):
    """Upper tail of a chi-square with one degree of freedom, via erfc."""
    z = F.sqrt(s / 2.0)
    # Abramowitz-Stegun 7.1.26 rational approximation of erfc (|error| < 1.5e-7).
    t = 1.0 / (1.0 + 0.3275911 * z)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027
                                                                          + t * 1.061405429))))
    return poly * F.exp(-z * z)


def lifetime_value(book: Book) -> DataFrame:
    all_rows = churn_mart(book).cache()
    fit = fit_churn_cox(book, all_rows)
    spark = book.spark
    cols, beta = fit["cols"], fit["beta"]
    base = survival.breslow_baseline(fit["rows"], "elapsed_days", "churn", cols, beta)
    mart = all_rows.where(F.col("churn") == 0)
    profit = net_profit(book).select("client_id", F.col("net_profit").cast("double").alias("net_profit"))
    x = mart.withColumns(fit["design"]).join(large(profit), "client_id")
    risk = F.exp(sum((F.lit(float(b)) * F.col(c) for c, b in zip(cols, beta)), F.lit(0.0)))
    x = x.withColumn("_r", risk)
    # Step function H0 on every whole day up to the last event time; later
    # days use the last value.  The table is bounded by the day range.
    last_t = int(base[-1][0]) if base else 0
    days, values, k = [], [], 0
    h = 0.0
    for day in range(0, last_t + 1):
        while k < len(base) and base[k][0] <= day:
            h = base[k][1]
            k += 1
        days.append(day)
        values.append(h)
    h0 = spark.createDataFrame(list(zip(days, values)), "day int, h0 double")
    h0 = broadcast_if_small(h0, 200_000)

    def at(expr, name):
        day = F.least(F.greatest(expr, F.lit(0)), F.lit(last_t))
        return x.select("client_id", day.alias("day")).join(h0, "day").select(
            "client_id", F.col("h0").alias(name))

    y = x.join(large(at(F.col("elapsed_days"), "_hs")), "client_id")
    for k in range(1, 6):
        y = y.join(large(at(F.col("elapsed_days") + 365 * k, f"_h{k}")), "client_id")
    s = {k: F.exp(-(F.col(f"_h{k}") - F.col("_hs")) * F.col("_r")) for k in range(1, 6)}
    ltv = sum((F.col("net_profit") * s[k] / (1 + DISCOUNT[k - 1]) ** k for k in range(1, 6)), F.lit(0.0))
    y = y.select("client_id", "net_profit", s[1].alias("s1"), s[5].alias("s5"), ltv.alias("ltv"))
    ranked = global_rank(y, "ltv", "_rk", method="max")
    n = y.agg(F.count(F.lit(1)).alias("_n"))
    ranked = ranked.crossJoin(F.broadcast(n))
    p = 100.0 * F.col("_rk") / F.col("_n")
    return ranked.select("client_id", "net_profit", "s1", "s5", "ltv",
                         F.when(p < 30, "low").when(p < 60, "medium").when(p.isNotNull(), "high")
                         .alias("value_band"))


def lifetime_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifetime_value(Book(spark, base_dir))


# City tiers by town population, and population classes.
CITY_TIER_EDGES = [5_000, 10_000, 20_000, 50_000, 100_000]
CITY_TIERS = ["tier 6", "tier 5", "tier 4", "tier 3", "tier 2", "tier 1"]
POPULATION_EDGES = [10_000, 100_000, 1_000_000]
POPULATION_CLASSES = ["village", "town", "city", "metro"]


def customer_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value band, propensity band, city tier and population class per client."""
    from covera.plans.scoring import propensity_model_job
    book = Book(spark, base_dir)
    ltv = lifetime_value(book).select("client_id", "ltv", "value_band")
    prop = propensity_model_job(spark, base_dir).select("client_id", "p_buy")
    clients = book.clients().select("client_id", "region")
    places = broadcast_if_small(book.raw("places").select(key_upper("place").alias("_place"),
                                                           "population"), 1_000_000)
    geo = clients.join(places, F.upper(F.trim(clients["region"])) == places["_place"], "left")
    out = ltv.join(large(geo), "client_id", "left").join(large(prop), "client_id", "left")
    pop = F.col("population")
    tier = band(pop, CITY_TIER_EDGES, CITY_TIERS, closed="left")
    cls = band(pop, POPULATION_EDGES, POPULATION_CLASSES, closed="left")
    propensity = F.when(F.col("p_buy") >= 0.5, "likely").when(F.col("p_buy").isNotNull(), "unlikely")
    return out.select("client_id", "value_band", "ltv", "p_buy", propensity.alias("propensity_band"),
                      "region", "population", tier.alias("city_tier"), cls.alias("population_class"),
                      F.concat_ws("/", F.col("value_band"), F.coalesce(propensity, F.lit("unscored")),
                                  F.coalesce(tier, F.lit("unknown"))).alias("segment"))
