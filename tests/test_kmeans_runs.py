"""Many k-means runs in shared passes, on points whose clusters are known."""

from __future__ import annotations

import numpy as np
import pytest

from covera.operators import cluster
from tests.tasks import counted_tasks


def test_kmeans_runs_share_their_passes(spark):
    rng = np.random.default_rng(3)
    middles = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    points = np.vstack([m + rng.normal(scale=0.1, size=(50, 2)) for m in middles])
    rows = spark.createDataFrame(points.tolist(), "a double, b double").cache()
    runs = [(k, seed) for k in (1, 3) for seed in range(10)]
    found, tasks = counted_tasks(spark, "clusters", lambda: cluster.kmeans_runs(rows, ["a", "b"], runs))
    assert found[0][0] == pytest.approx(((points - points.mean(0)) ** 2).sum())
    own = sum(((p - p.mean(0)) ** 2).sum() for p in np.split(points, 3))
    best, centres = min(found[10:], key=lambda run: run[0])
    assert best == pytest.approx(own)
    assert centres[np.lexsort((centres[:, 1], centres[:, 0].round()))] == pytest.approx(middles[[0, 2, 1]], abs=0.1)
    assert tasks < 400


def test_fewer_distinct_points_than_centres(spark):
    rows = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "a double")
    (cost, centres), = cluster.kmeans_runs(rows, ["a"], [(5, 0)])
    assert cost == 0 and sorted(centres.ravel()) == [1.0, 2.0]
    assert cluster.kmeans_runs(rows.where("a > 9"), ["a"], [(2, 0)])[0][0] == 0
