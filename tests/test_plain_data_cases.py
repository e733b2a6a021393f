"""Small made-up inputs on which results once went missing or a job stopped."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from covera.operators import text, timeseries


def test_unit_of_amounts_does_not_change_the_unit_root_test():
    y = np.cumsum(np.random.default_rng(5).normal(size=90)) + 50
    small, large = timeseries.adf(y), timeseries.adf(y * 1e6)
    assert small["lags"] == large["lags"] and small["status"] == large["status"] != "failed"
    assert large["stat"] == pytest.approx(small["stat"], rel=1e-6)


def test_regression_refuses_a_repeated_column():
    x = np.arange(10.0)
    assert timeseries.ols(x, np.column_stack((x, 3 * x))) is None


def test_texts_without_a_neutral_word_have_none(spark):
    rows = spark.createDataFrame([([],), (["good"],)], "t array<string>")
    found = [r.p for r in rows.select(text.polar_words("t", {"good": 1.0}).alias("p")).collect()]
    assert [f.neutral for f in found] == [None, None] and found[1].most_positive == "good"


def test_a_link_that_holds_a_handle_goes_whole(spark):
    rows = spark.createDataFrame([("see https://example.com/@jane/article now",)], "t string")
    assert rows.select(text.clean_text(F.col("t"))).first()[0] == "see now"
