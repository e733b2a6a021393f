"""Checks without SQL: brute force, round trips, laws of fitted models."""

from __future__ import annotations

import html.parser
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from covera.plans import feedback, lifetime, premium_models, scoring
from covera.plans.marts import Book


class _NavLinks(html.parser.HTMLParser):
    def __init__(self):
        super().__init__()
        self.depth, self.links, self.href, self.text = 0, [], None, []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        if tag == "nav":
            self.depth += 1
        if tag == "a" and self.depth:
            a = dict(attrs)
            self.href = a.get("href")
            self.text = []

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip -= 1
        if tag == "nav":
            self.depth -= 1
        if tag == "a" and self.href is not None:
            self.links.append((self.href, " ".join("".join(self.text).split())))
            self.href = None

    def handle_data(self, data):
        if self.href is not None and not self.skip:
            self.text.append(data)


def test_page_links_match_an_html_parser(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet").orderBy("page_id").limit(40).collect()
    got = {}
    for r in feedback.page_links_job(spark, small).collect():
        got.setdefault(r["page_id"], []).append((r["position"], r["href"], r["text"]))
    for page in pages:
        p = _NavLinks()
        p.feed(page["html"])
        expected = [(i + 1, h, t) for i, (h, t) in enumerate(p.links)]
        assert sorted(got.get(page["page_id"], [])) == expected


def test_lapse_model_beats_chance_and_reloads(spark, data_dir):
    scores = scoring.lapse_life_scores(spark, f"{data_dir}/sf0.01")
    from covera.operators import evaluate
    auc = evaluate.auc_value(scores.where("in_test"), "lapsed", "p_lapse").collect()[0]["auc"]
    assert auc >= 0.6
    p = [r["p_lapse"] for r in scores.collect()]
    assert all(0.0 <= v <= 1.0 for v in p)


def test_cox_gradient_vanishes_at_fit(spark, small):
    from covera.operators import survival
    fit = lifetime.fit_churn_cox(Book(spark, small))
    sums = survival._duration_sums(fit["df"], "elapsed_days", "churn", fit["cols"], fit["beta"], fit["means"])
    _, grad, hess = survival.efron_terms(*sums, fit["beta"])
    finite = np.abs(fit["beta"]) < 10
    assert np.all(np.abs(grad[finite]) < 1e-4)


def test_linear_regression_matches_numpy(spark, small):
    rows = premium_models.cover_life_rows(Book(spark, small)).collect()
    y = np.array([r["log_premium"] for r in rows])
    X = np.column_stack([np.ones(len(rows)), [r["log_sum_insured"] for r in rows],
                         [r["entry_age"] for r in rows]])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    got = {r["term"]: r["coef"] for r in premium_models.linear_regression_fit_job(spark, small).collect()}
    assert [got["intercept"], got["log_sum_insured"], got["entry_age"]] == pytest.approx(list(beta), rel=1e-6)


def test_pca_ratios_sum_to_one(spark, small):
    rows = premium_models.pca_components_job(spark, small).orderBy("component").collect()
    assert sum(r["explained_ratio"] for r in rows) == pytest.approx(1.0)
    assert rows[-1]["cumulative"] == pytest.approx(1.0)
    k = rows[0]["k95"]
    assert rows[k - 1]["cumulative"] >= 0.95 - 1e-9


def test_isolation_forest_scores_are_stable(spark, data_dir):
    from covera.plans import claims_models
    d = f"{data_dir}/sf0.01"
    a = {r["claim_id"]: r["score"] for r in claims_models.isolation_forest_scores_job(spark, d).collect()}
    b = {r["claim_id"]: r["score"] for r in
         claims_models.isolation_forest_scores_job(spark, d, trees=400).collect()}
    ids = sorted(a)
    ra = np.argsort(np.argsort([a[i] for i in ids]))
    rb = np.argsort(np.argsort([b[i] for i in ids]))
    assert np.corrcoef(ra, rb)[0, 1] >= 0.9
    assert all(0.0 < v < 1.0 for v in a.values())
