"""Versioned Parquet tables for upserts without a table format.

Each write goes to a new ``v=<n>`` folder under the table path; readers take
the highest complete version.  Reading one version while writing the next
avoids overwriting a table that the same plan is reading from.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path}/v={versions[-1]}")


def write_version(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version and return it read back."""
    versions = _versions(spark, path)
    nxt = versions[-1] + 1 if versions else 1
    target = os.path.join(path, f"v={nxt}") if "://" not in path else f"{path}/v={nxt}"
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def merge_by_key(existing: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: rows of ``updates`` replace or add keys; no key is deleted."""
    kept = existing.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates)
