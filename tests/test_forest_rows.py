"""Packed rows keep to the number of partitions that a fit can use."""

from covera.operators import models


def test_packed_rows_keep_to_the_most_partitions(spark):
    rows = spark.range(0, 1000, 1, 10)
    assert models.packed(rows, 100, most=3).rdd.getNumPartitions() == 3
    assert models.packed(rows, 100).rdd.getNumPartitions() == 10
