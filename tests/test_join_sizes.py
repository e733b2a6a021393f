"""Joins by policy, client or feedback item keep no copy of a whole table on the driver and each executor."""

import os

import pytest

from covera.plans import marts, segmentation


@pytest.mark.parametrize("mart", [marts.lapse_life_mart, marts.lapse_general_mart, marts.propensity_mart,
                                  marts.churn_mart, marts.net_profit, segmentation.reviewer_features])
def test_tables_with_a_row_per_key_are_shuffled(spark, mart):
    book = marts.Book(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = mart(book)._jdf.queryExecution().executedPlan().toString()
    keyed = [line for line in plan.splitlines() if "BroadcastHashJoin [" in line and "_id" in line.split("BroadcastHashJoin")[1]]
    assert "SortMergeJoin" in plan and not keyed
