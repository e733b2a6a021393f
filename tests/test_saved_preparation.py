"""The preparation saved with a model treats new rows like the fitted ones."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel

from covera.plans.features import fitted_preprocessing, preprocess


def test_saved_stage_equals_preprocessing(spark, tmp_path):
    rows = [("a", 1.0, 5, "x"), ("b", None, 5, "it's"), ("c", 4.0, 5, None), ("d", 10.0, 5, "x")]
    schema = "id string, n double, same int, kind string"
    train = spark.createDataFrame(rows, schema)
    stage, names = fitted_preprocessing(train, ["n", "same"], ["kind"])
    PipelineModel(stages=[stage]).write().overwrite().save(str(tmp_path / "model"))
    new = spark.createDataFrame([*rows, ("e", None, 7, "unseen")], schema)
    found = {r.id: [r[c] for c in names] for r in PipelineModel.load(str(tmp_path / "model")).transform(new).collect()}
    want: dict = {}
    for r in preprocess(new, "id", ["n", "same"], ["kind"], fit_on=train).collect():
        want.setdefault(r.id, []).append(r.value)
    assert found == {i: pytest.approx(v) for i, v in want.items()}
    assert found["e"][2:] == [0.0, 0.0, 0.0]
