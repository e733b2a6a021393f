"""Logistic fits: the exact minimum, and few tasks for rows that lie scattered."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from covera.operators import logistic
from covera.plans import scoring
from tests.tasks import counted_tasks


def test_one_logistic_fit_is_the_minimum_of_its_loss(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    y = (x @ [1.0, -2.0, 0.0] + rng.normal(size=300) > 0.3).astype(float)
    rows = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"]).cache()
    w = logistic.fit_one(rows, 2.0)
    z = np.column_stack([np.ones(300), x])
    slope = z.T @ (1 / (1 + np.exp(-z @ w)) - y) + np.append(0, w[1:]) / 2.0
    assert slope == pytest.approx(np.zeros(4), abs=1e-3)
    assert logistic.fit_one(rows, 2.0, w) == pytest.approx(w, abs=1e-5)


def test_tuning_packs_scattered_rows(spark, tmp_path):
    rows = [(str(i), float(i % 7), "ab"[i % 2], int(i % 7 + i % 3 > 4)) for i in range(300)]
    scattered = spark.createDataFrame(rows, "id string, amount double, kind string, label int").repartition(40)
    model, tasks = counted_tasks(spark, "tuning", lambda: scoring.tuned_classifier(
        scattered, "id", "label", ["kind"], ["amount"], str(tmp_path / "model")))
    assert model.transform(scattered).count() == 300
    assert tasks < 2000  # nine fits and a last one, each of up to 50 passes over the rows
