"""Access to the raw extracts stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``.

    Column pruning and filters written later in the plan reach the Parquet
    scan, so callers do not pre-select columns.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
