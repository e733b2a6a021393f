"""Clusters on mixed features, against prototypes computed from their members."""

from __future__ import annotations

import numpy as np
import pytest

from covera.plans import segmentation
from covera.plans.marts import Book, churn_mart


def test_every_client_is_in_the_cluster_of_its_cheapest_prototype(spark, small):
    rows = segmentation.kprototypes_segments_job(spark, small).toPandas()
    mart = churn_mart(Book(spark, small)).select(
        "client_id", *segmentation.PROTO_NUMBERS, *segmentation.PROTO_CATEGORIES).toPandas()
    x = rows.merge(mart, on="client_id")
    assert len(x) == len(rows) == len(mart)
    numbers = x[segmentation.PROTO_NUMBERS].astype(float).to_numpy()
    numbers = (numbers - numbers.mean(axis=0)) / numbers.std(axis=0)
    levels = x[segmentation.PROTO_CATEGORIES].fillna("<null>")
    costs = np.full((len(x), 4), np.inf)
    for c in x["cluster"].unique():
        own = (x["cluster"] == c).to_numpy()
        modes = [levels.loc[own, name].value_counts().sort_index().idxmax() for name in levels]
        costs[:, c] = ((numbers - numbers[own].mean(axis=0)) ** 2).sum(axis=1) + 0.5 * (levels != modes).sum(axis=1)
    assert x["cost"].to_numpy() == pytest.approx(costs.min(axis=1), abs=1e-6)
    assert x["cost"].to_numpy() == pytest.approx(costs[np.arange(len(x)), x["cluster"]], abs=1e-6)
