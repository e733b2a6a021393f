"""Balanced training tables: scaling, class sizes and synthetic rows checked against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from covera.plans import features
from covera.plans.balance import balance_lapse_training_job, balanced, scaled_features


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_lapse_training_table(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = balance_lapse_training_job(spark, path).collect()
    split = {r.policy_id: r.plain_test for r in features.holdout_split_job(spark, path).collect()}
    real = {r.policy_id: r for r in rows if r.neighbour_id is None}
    assert set(real) == {p for p, test in split.items() if not test}
    sizes = [sum(r.lapsed == c for r in rows) for c in (0, 1)]
    assert sizes[0] == sizes[1]
    x = np.array([r.features for r in real.values()])
    assert x.min() == 0 and x.max() == 1 and all(set(c) == {0} or (c.min(), c.max()) == (0, 1) for c in x.T)
    made = [r for r in rows if r.neighbour_id is not None]
    assert made
    for r in made:
        base, near = real[r.policy_id], real[r.neighbour_id]
        assert base.lapsed == near.lapsed == r.lapsed and r.policy_id != r.neighbour_id and 0 <= r.share <= 1
        a, b = np.array(base.features), np.array(near.features)
        assert np.allclose(r.features, a + r.share * (b - a))
        closer = sum(np.linalg.norm(a - o.features) < np.linalg.norm(a - b) - 1e-9
                     for o in real.values() if o.lapsed == r.lapsed and o.policy_id != r.policy_id)
        assert closer < 5


def test_missing_values_and_target_ratio(spark):
    rows = [("a", 1, 10.0, "x"), ("b", 1, None, None), ("c", 0, 20.0, "y"), ("d", 0, 30.0, "y"), ("e", 0, 30.0, "x"),
            ("f", 0, 30.0, "x")]
    df = scaled_features(spark.createDataFrame(rows, "id string, label int, n double, c string"), ["n"], ["c"])
    assert {r.id: r.features for r in df.collect()}["b"] == [1.0, 0.0, 0.0]
    assert [balanced(df, "id", "label", ratio).count() for ratio in (0.5, 0.75, 1.0, 2.0)] == [6, 7, 8, 12]
    assert balanced(df.where("id <> 'a'"), "id", "label").count() == 5
    assert balanced(df.limit(0), "id", "label").count() == 0
