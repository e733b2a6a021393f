"""Small hand-made cases with known answers for the column operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from covera.functions.dates import completed_years, int_to_date, month_boundaries
from covera.operators import encode, evaluate, profile, text
from covera.operators.recommend import recommend
from covera.operators.relational import global_rank
from covera.operators.timeseries import window_views


def test_int_dates_and_age(spark):
    df = spark.createDataFrame([(20000301, 20200229), (0, 20200101), (99999999, 20200101),
                                (20230230, 20200101)], "b long, a long")
    rows = df.select(int_to_date("b").alias("d"), completed_years(F.col("b"), 20200229).alias("age")
                     ).collect()
    assert rows[0]["age"] == 19
    assert [r["d"] for r in rows[1:]] == [None, None, None]


def test_month_boundaries(spark):
    df = spark.createDataFrame([("2020-01-31", "2020-02-01")], "a string, b string")
    r = df.select(month_boundaries(F.to_date("a"), F.to_date("b")).alias("m")).collect()[0]
    assert r["m"] == 1


def test_percent_ranks_with_ties(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0), (5, None)], "id int, v double")
    low = {r["id"]: r["r"] for r in global_rank(df, "v", "r", buckets=2).collect()}
    high = {r["id"]: r["r"] for r in global_rank(df, "v", "r", buckets=2, method="max").collect()}
    n = 4
    assert [100 * (low[i] - 1) / (n - 1) for i in (1, 2, 3, 4)] == pytest.approx([0, 33.333, 33.333, 100], abs=1e-3)
    assert [100 * high[i] / n for i in (1, 2, 3, 4)] == pytest.approx([25, 75, 75, 100])
    assert low[5] is None


def test_ewm_halflife_one(spark):
    import datetime
    rows = [("s", datetime.date(2020, m, 1), float(v)) for m, v in zip((1, 2, 3), (1, 2, 3))]
    df = spark.createDataFrame(rows, "k string, month date, value double")
    out = window_views(df, "k", "month", "value", n=2, halflife=1.0).orderBy("month").collect()
    assert [r["ewm"] for r in out] == pytest.approx([1.0, 1.6667, 2.4286], abs=1e-4)
    assert [r["cum"] for r in out] == [1.0, 3.0, 6.0]


def test_backward_difference_three_levels():
    rows = dict(encode.backward_difference_table(None, ["a", "b", "c"]))
    assert rows["a"] == pytest.approx([-2 / 3, -1 / 3])
    assert rows["b"] == pytest.approx([1 / 3, -1 / 3])
    assert rows["c"] == pytest.approx([1 / 3, 2 / 3])


def test_standard_scaling_population_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    stats = profile.moments(df, ["x"])
    out = [r[0] for r in df.crossJoin(stats).select(encode.standard("x")).collect()]
    assert out == pytest.approx([-1.2247, 0.0, 1.2247], abs=1e-4)


def test_auc_with_tied_scores(spark):
    df = spark.createDataFrame([(0, 0.2), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, p double")
    assert evaluate.auc_value(df, "y", "p").collect()[0]["auc"] == pytest.approx(0.875)
    curve = evaluate.roc(df, "y", "p").collect()
    assert all(r["auc"] == pytest.approx(0.875) for r in curve)
    assert len(curve) == 4


def test_sentiment_classes(spark):
    df = spark.createDataFrame([(-0.01,), (0.0,), (0.4,), (0.41,)], "c double")
    assert [r[0] for r in df.select(text.sentiment_class("c")).collect()] == [1, 2, 2, 3]


def test_cross_sell_two_users(spark):
    holdings = spark.createDataFrame([("u1", "A"), ("u1", "B"), ("u2", "A")], "u string, i string")
    out = {(r["u"], r["item"]): r["score"] for r in recommend(holdings, "u", "i", 3).collect()}
    assert out == {("u2", "B"): pytest.approx(0.3660, abs=1e-4)}


def test_clean_text_rules(spark):
    # Made-up post text for the test.
    df = spark.createDataFrame([("RT @agent_1: Very GOOD service!! see https://x.io/a ok",),
                                ("RTX is not a retweet",), ("Ça va",)], "t string")
    out = [r[0] for r in df.select(text.clean_text("t")).collect()]
    assert out == ["very good service see", "rtx not retweet", ""]


def test_polarity_negation_and_but(spark):
    df = spark.createDataFrame([(["not", "good"],), (["good", "but", "bad"],), (["plain"],)], "w array<string>")
    lex = {"good": 1.9, "bad": -2.5}
    out = text.with_polarity(df, "w", lex, ["not"], ["very"]).collect()
    s = -0.74 * 1.9
    assert out[0]["compound"] == pytest.approx(s / math.sqrt(s * s + 15))
    s2 = 0.5 * 1.9 + 1.5 * -2.5
    assert out[1]["compound"] == pytest.approx(s2 / math.sqrt(s2 * s2 + 15))
    assert out[2]["compound"] == 0.0 and out[2]["neu"] == 1.0


def test_exact_quantiles_match_interpolation(spark):
    import numpy as np
    vals = [float(v) for v in [5, 1, 3, 3, 9, 7, 2, 2, 2, 10]]
    df = spark.createDataFrame([("g", v) for v in vals] + [("h", 4.0), (None, 1.0), (None, 3.0)],
                               "k string, v double")
    q = {r["k"]: r for r in profile.quantiles(df, "v", [0.1, 0.5, 0.99], by=["k"], names=["a", "b", "c"]).collect()}
    assert [q["g"]["a"], q["g"]["b"], q["g"]["c"]] == pytest.approx(list(np.quantile(vals, [0.1, 0.5, 0.99])))
    assert q["h"]["b"] == 4.0
    assert q[None]["b"] == 2.0


def test_small_helpers(spark):
    from covera.operators import relational as rel
    df = spark.createDataFrame([("20-40", 1, None), ("x", 2, "a"), ("5 - 7", 3, "b")],
                               "r string, n int, s string")
    out = [tuple(r[0]) for r in df.select(rel.parse_range("r")).collect()]
    assert out[0] == (20.0, 40.0, 30.0) and out[1] == (None, None, None) and out[2] == (5.0, 7.0, 6.0)
    assert rel.columns_by_type(df, "numeric") == ["n"]
    assert rel.columns_by_type(df, "categorical") == ["r", "s"]
    assert rel.drop_nulls(df).count() == 2
    assert [r["n"] for r in rel.head(df, 2, ["n"], last=True).collect()] == [3, 2]
    ids = spark.range(1000).withColumnRenamed("id", "k")
    a = {r["k"] for r in rel.hash_sample(ids, "k", 0.3).collect()}
    assert a == {r["k"] for r in rel.hash_sample(ids.repartition(7), "k", 0.3).collect()}
    assert 200 < len(a) < 400
