"""Reproducible splits, folds and resampling.

Randomness comes from ``md5(seed || ':' || id)``, so assignments depend only
on ids and seeds, never on partitioning or row order.  Ranks by hash inside a
class are computed in hash-prefix buckets (the hash is uniform, so the buckets
are balanced) plus small per-bucket offsets: no single task ever holds a whole
class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covera.functions.keys import hash_value


def hash_rank(df: DataFrame, by: Sequence[str], h: str, tie: str, name: str = "_rank",
              bits: int = 12) -> DataFrame:
    """0-based rank of rows within ``by`` ordered by ``(h, tie)``.

    ``h`` is a 32-bit unsigned hash; its top ``bits`` bits form the bucket.
    """
    b = F.shiftright(F.col(h), 32 - bits)
    x = df.withColumn("_hb", b)
    sizes = x.groupBy(*by, "_hb").agg(F.count(F.lit(1)).alias("_sz"))
    w = Window.partitionBy(*by).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_sz").over(w), F.lit(0))).drop("_sz")
    inner = Window.partitionBy(*by, "_hb").orderBy(h, tie)
    x = x.withColumn("_in", F.row_number().over(inner) - 1)
    return (x.join(offsets, [*by, "_hb"]).withColumn(name, F.col("_off") + F.col("_in"))
            .drop("_hb", "_off", "_in"))


def holdout(df: DataFrame, id_col: str, label: str, test_size: float = 0.3, seed=42
            ) -> DataFrame:
    """``plain_test`` by hash threshold; ``strat_test`` by exact per-class count."""
    x = df.withColumn("_h", hash_value(F.col(id_col), seed))
    x = hash_rank(x, [label], "_h", id_col)
    n = x.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    x = x.join(n, label)
    return x.select("*", (F.col("_h") / F.lit(float(2 ** 32)) < test_size).alias("plain_test"),
                    (F.col("_rank") < F.round(F.col("_nc") * test_size)).alias("strat_test")
                    ).drop("_h", "_rank", "_nc")


def folds(df: DataFrame, id_col: str, label: str, k: int = 10, repeats: Sequence[int] = (0,)
          ) -> DataFrame:
    """One row per (id, repeat): plain fold ``h mod k`` and stratified fold."""
    x = df.select(id_col, label, F.explode(F.array(*[F.lit(r) for r in repeats])).alias("repeat"))
    x = x.withColumn("_h", hash_value(F.col(id_col), F.col("repeat").cast("string")))
    x = hash_rank(x, ["repeat", label], "_h", id_col)
    return x.select(id_col, "repeat", label, (F.col("_h") % k).cast("int").alias("fold"),
                    (F.col("_rank") % k).cast("int").alias("strat_fold"))


def class_sizes(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))


def rebalance_copies(df: DataFrame, id_col: str, label: str, seed=42,
                     minority=None, n_min: int | None = None, n_maj: int | None = None
                     ) -> DataFrame:
    """Copies per row for random over- and undersampling to ratio 1.

    Returns ``(method, id, copies)``: oversampling repeats each minority row
    ``floor(M/m)`` times, one more for the ``M mod m`` rows with the smallest
    hash; undersampling keeps the ``m`` majority rows with the smallest hash.
    """
    x = df.withColumn("_md5", F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))))
    x = x.withColumn("_h", hash_value(F.col(id_col), seed))
    x = hash_rank(x, [label], "_h", "_md5")
    is_min = F.col(label) == F.lit(minority)
    over = F.when(is_min, F.lit(n_maj // n_min) + F.when(F.col("_rank") < (n_maj % n_min), 1)
                  .otherwise(0)).otherwise(1) if n_min else F.lit(1)
    under = F.when(is_min, 1).otherwise(F.when(F.col("_rank") < n_min, 1).otherwise(0))
    return x.select(F.explode(F.array(
        F.struct(F.lit("oversample").alias("method"), F.col(id_col).alias(id_col),
                 over.cast("int").alias("copies")),
        F.struct(F.lit("undersample").alias("method"), F.col(id_col).alias(id_col),
                 under.cast("int").alias("copies")))).alias("r")).select("r.*")


def expand_copies(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times."""
    return (df.where(F.col(copies) > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies))))
            .drop("_copy"))
