"""Model building blocks on ``pyspark.ml``.

Tabular pipelines index and one-hot encode categories (unseen and null
levels get their own slot), impute and scale numbers, and feed a classifier
or regressor.  Every fitted statistic comes from the rows passed to ``fit``,
so splitting first keeps test rows out of all encoders and scalers.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (Imputer, MinMaxScaler, OneHotEncoder, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covera.functions.keys import hash_value, unit_hash
from covera.session import shared_root


def tabular_stages(categories: Sequence[str], numbers: Sequence[str], scaler: str = "minmax",
                   out: str = "features") -> list:
    stages = []
    cat_vecs = []
    for c in categories:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        cat_vecs.append(f"{c}__vec")
    if categories:
        stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in categories], outputCols=cat_vecs,
                                    dropLast=False, handleInvalid="keep"))
    num_vec = []
    if numbers:
        stages.append(Imputer(inputCols=list(numbers), outputCols=[f"{c}__imp" for c in numbers],
                              strategy="mean"))
        stages.append(VectorAssembler(inputCols=[f"{c}__imp" for c in numbers], outputCol="_num_raw",
                                      handleInvalid="keep"))
        if scaler == "minmax":
            stages.append(MinMaxScaler(inputCol="_num_raw", outputCol="_num"))
        else:
            stages.append(StandardScaler(inputCol="_num_raw", outputCol="_num", withMean=True,
                                         withStd=True))
        num_vec = ["_num"]
    stages.append(VectorAssembler(inputCols=cat_vecs + num_vec, outputCol=out))
    return stages


def with_split(df: DataFrame, id_col: str, test_size: float = 0.3, seed=42) -> DataFrame:
    """``in_test`` by the unit hash of the id (fixed before any fitting)."""
    return df.withColumn("in_test", unit_hash(F.col(id_col).cast("string"), seed) < test_size)


def with_folds(df: DataFrame, id_col: str, k: int, seed=0, name: str = "fold") -> DataFrame:
    return df.withColumn(name, (hash_value(F.col(id_col).cast("string"), seed) % k).cast("int"))


def balanced_weights(df: DataFrame, label: str, name: str = "weight") -> DataFrame:
    """``n / (K n_c)`` per row, computed on the rows given (training rows)."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    tot = sizes.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = sizes.crossJoin(tot).select(label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias(name))
    return df.join(F.broadcast(w), label)


def positive_probability(df: DataFrame, col: str = "probability", name: str = "p") -> DataFrame:
    return df.withColumn(name, vector_to_array(F.col(col))[1])


def fit_timed(estimator, df: DataFrame):
    t0 = time.time()
    model = estimator.fit(df)
    return model, time.time() - t0


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def packed(df: DataFrame, rows_per_partition: int = 50_000, most: int | None = None) -> DataFrame:
    """Cached copy of ``df`` in as many partitions as its rows need, but not more than ``most``.

    Iterative fits start one task per partition and step; on a table that a
    shuffle left in many small partitions the scheduling outweighs the work.
    The copy is checkpointed, so that no fit plans the whole lineage again.
    """
    shared_root(df.sparkSession)
    wide = df.cache()
    parts = max(1, -(-wide.count() // rows_per_partition))
    out = wide.coalesce(min(parts, most or parts)).checkpoint().cache()
    out.count()
    wide.unpersist()
    return out


def pipeline(stages) -> Pipeline:
    return Pipeline(stages=list(stages))


def coefficient_names(categories_levels: dict[str, list], numbers: Sequence[str]) -> list[str]:
    names = []
    for c, levels in categories_levels.items():
        names += [f"{c}_{v}" for v in levels] + [f"{c}__other"]
    return names + list(numbers)
