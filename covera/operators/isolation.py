"""Isolation forest: trees grown per group, scoring per Arrow batch.

The trees' samples come from one pool, drawn by hash and a few times as large
as all samples together; a smaller table is the pool itself.  Each tree then
takes the pool rows with the smallest hashes of its own.  Trees are
grown in ``applyInPandas`` (one group per tree), collected (trees x at most
``2^(depth+1)`` nodes, bounded) and broadcast; every row is then scored in
``mapInPandas`` with NumPy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n."""
    if n <= 1:
        return 0.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Nodes as rows ``(feature, threshold, left, right, size)``; leaves have feature -1."""
    nodes = []

    def build(idx, depth):
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(idx)])
        if depth >= max_depth or len(idx) <= 1:
            return me
        sub = x[idx]
        spans = sub.max(axis=0) - sub.min(axis=0)
        choices = np.nonzero(spans > 0)[0]
        if len(choices) == 0:
            return me
        f = int(rng.choice(choices))
        t = float(rng.uniform(sub[:, f].min(), sub[:, f].max()))
        left, right = idx[sub[:, f] < t], idx[sub[:, f] >= t]
        nodes[me][0], nodes[me][1] = f, t
        nodes[me][2] = build(left, depth + 1)
        nodes[me][3] = build(right, depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return nodes


def fit_trees(df: DataFrame, id_col: str, cols, trees: int = 100, sample: int = 100,
              max_depth: int | None = None, seed: int = 42) -> list:
    max_depth = max_depth if max_depth is not None else int(math.ceil(math.log2(sample)))
    n = df.count()
    drawn = F.abs(F.xxhash64(F.col(id_col).cast("string"), F.lit("pool"), F.lit(seed))) / F.lit(float(2 ** 63))
    pool = df.where(drawn < 4.0 * trees * sample / max(n, 1))
    keep = 3.0 * sample / max(min(n, 4 * trees * sample), 1)
    tid = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    x = pool.select(id_col, *cols, tid)
    h = F.abs(F.xxhash64(F.col(id_col).cast("string"), F.col("tree"), F.lit(seed))) / F.lit(float(2 ** 63))
    x = x.withColumn("_h", h).where(F.col("_h") < keep)
    w = Window.partitionBy("tree").orderBy("_h")
    x = x.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        nodes = _grow(pdf[list(cols)].to_numpy(dtype=float), np.random.default_rng(seed * 1000 + t),
                      max_depth)
        return pd.DataFrame({"tree": [t], "nodes": [[list(map(float, nd)) for nd in nodes]]})

    schema = "tree int, nodes array<array<double>>"
    rows = x.groupBy("tree").applyInPandas(grow, schema).collect()
    return [np.array(r["nodes"]) for r in sorted(rows, key=lambda r: r["tree"])]


def path_lengths(forest: list, x: np.ndarray) -> np.ndarray:
    total = np.zeros(len(x))
    for nodes in forest:
        pos = np.zeros(len(x), dtype=int)
        depth = np.zeros(len(x))
        active = np.ones(len(x), dtype=bool)
        while active.any():
            feat = nodes[pos, 0].astype(int)
            leaf = feat < 0
            done = active & leaf
            if done.any():
                total[done] += depth[done] + np.array([c_factor(s) for s in nodes[pos[done], 4]])
            active &= ~leaf
            if not active.any():
                break
            ai = np.nonzero(active)[0]
            go_left = x[ai, feat[ai]] < nodes[pos[ai], 1]
            pos[ai] = np.where(go_left, nodes[pos[ai], 2], nodes[pos[ai], 3]).astype(int)
            depth[ai] += 1
    return total / len(forest)


def score(df: DataFrame, id_col: str, cols, forest: list, sample: int = 100) -> DataFrame:
    """``score = 2^(-E[h] / c(sample))`` per row."""
    bforest = df.sparkSession.sparkContext.broadcast(forest)
    cn = c_factor(sample)
    schema = T.StructType([df.schema[id_col], T.StructField("score", T.DoubleType())])

    def run(batches):
        trees = bforest.value
        for pdf in batches:
            h = path_lengths(trees, pdf[list(cols)].to_numpy(dtype=float))
            yield pd.DataFrame({id_col: pdf[id_col], "score": np.power(2.0, -h / cn)})

    return df.select(id_col, *cols).mapInPandas(run, schema)
