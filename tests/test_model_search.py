"""Batched logistic fits and grouped AUC against plain computations on small rows."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from covera.operators import evaluate, logistic


def _pair_auc(labels, scores):
    """Share of (positive, negative) pairs in the right order; ties count one half."""
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    return sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=120), rng.integers(0, 2, 120), np.zeros(120)])  # one constant column
    y = (rng.random(120) < 1 / (1 + np.exp(-x[:, 0]))).astype(float)
    data = [(Vectors.dense(a.tolist()), float(b), i % 3) for i, (a, b) in enumerate(zip(x, y))]
    return x, y, spark.createDataFrame(data, ["features", "label", "fold_0"]).cache()


def test_batched_fits_equal_single_fits(rows):
    _, _, df = rows
    fits = [logistic.Fit(1.0, "fold_0", -1), logistic.Fit(0.1, "fold_0", 2)]
    weights = logistic.fit_all(df, fits)
    for fit, w in zip(fits, weights):
        used = df.where(df.fold_0 != fit.fold)
        one = LogisticRegression(regParam=1 / (fit.c * used.count()), standardization=False, tol=1e-12,
                                 maxIter=500).fit(used)
        assert np.allclose(w, [one.intercept, *one.coefficients], atol=1e-5)


def test_held_out_auc_uses_only_the_fold_left_out(rows):
    x, y, df = rows
    fits = [logistic.Fit(1.0, "fold_0", f) for f in range(3)]
    weights = logistic.fit_all(df, fits)
    for f, auc in enumerate(logistic.held_out_aucs(df, fits)):
        at = np.arange(len(y)) % 3 == f
        assert auc == pytest.approx(_pair_auc(y[at], weights[f][0] + x[at] @ weights[f][1:]))


def test_grouped_auc_with_ties_and_a_group_of_one_class(spark):
    rng = np.random.default_rng(1)
    data = [(g, int(rng.integers(0, 2)), float(rng.integers(0, 9))) for g in (0, 1) for _ in range(60)]
    data += [(2, 1, 0.5), (2, 1, 0.7)]
    found = dict(map(tuple, evaluate.grouped_auc(spark.createDataFrame(data, ["g", "y", "s"]), "g", "y", "s").collect()))
    for g in (0, 1):
        assert found[g] == pytest.approx(_pair_auc(*zip(*[(y, s) for gg, y, s in data if gg == g])))
    assert found[2] is None
