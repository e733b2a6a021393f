"""Clustering: many k-means runs at once, Ward merging of micro-clusters."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(df)


def best_kmeans(df: DataFrame, k: int, seeds: Sequence[int], max_iter: int = 100):
    """Fit k-means from several seeds (k-means||) and keep the lowest inertia."""
    def fit(seed):
        m = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features").fit(df)
        return m.summary.trainingCost, m

    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(fit, seeds))
    return min(results, key=lambda r: r[0])


#: Rows from which the centres of a k-means run start.
START_ROWS = 10_000


def _spread_points(points: np.ndarray, k: int, rng: np.random.Generator, trials: int = 4) -> np.ndarray:
    """k-means++: each further point is drawn by its squared distance to those before, the best of some trials."""
    chosen = points[rng.integers(len(points))][None]
    nearest = ((points - chosen) ** 2).sum(1)
    while len(chosen) < k and nearest.sum() > 0:
        drawn = points[rng.choice(len(points), trials, p=nearest / nearest.sum())]
        left = np.minimum(nearest, ((points[None] - drawn[:, None]) ** 2).sum(2))
        best = left.sum(1).argmin()
        chosen, nearest = np.vstack([chosen, drawn[best]]), left[best]
    return chosen


def kmeans_runs(rows: DataFrame, cols: Sequence[str], runs: Sequence[tuple[int, int]], max_iter: int = 100,
                tol: float = 1e-6) -> list[tuple[float, np.ndarray]]:
    """Inertia and centres of a k-means run per ``(k, seed)``, in one pass over the rows per step for all of them.

    ``rows`` is read once a step; cache it.  Centres start among about
    ``START_ROWS`` rows drawn by a hash, and every step goes over all rows.  A
    run ends when none of its centres moves further than ``tol``.
    """
    x = rows.select(*[F.col(c).cast("double").alias(c) for c in cols])
    n = x.count()
    if not n:
        return [(0.0, np.zeros((0, len(cols)))) for _ in runs]
    drawn = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 30)) < (1 << 30) * min(1.0, START_ROWS / n)
    pool = (x.where(drawn) if n > START_ROWS else x).toPandas().to_numpy(float)
    pool = pool[np.lexsort(pool.T)]
    centres = [_spread_points(pool, k, np.random.default_rng(seed)) for k, seed in runs]
    costs = np.zeros(len(runs))
    live = list(range(len(runs)))
    for _ in range(max_iter):
        tried = [centres[r] for r in live]
        ends = np.cumsum([len(c) for c in tried])
        every = np.vstack(tried)

        def sums(batches):
            """Per centre its number of rows, their sum and their squared distances to it."""
            total = np.zeros((len(every), len(cols) + 2))
            for batch in batches:
                for at in range(0, len(batch), 4096):
                    p = batch.iloc[at:at + 4096].to_numpy(float)
                    away = sum((p[:, j, None] - every[:, j]) ** 2 for j in range(len(cols)))
                    for first, end in zip([0, *ends], ends):
                        own = away[:, first:end].argmin(1)
                        parts = [None, *p.T, away[np.arange(len(p)), first + own]]
                        total[first:end] += np.column_stack([np.bincount(own, w, end - first) for w in parts])
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

        found = np.zeros(len(every) * (len(cols) + 2))
        for r in x.mapInPandas(sums, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
            found[r["at"]] = r["value"]
        found = found.reshape(len(every), -1)
        moving = []
        for r, own in zip(live, np.split(found, ends[:-1])):
            costs[r] = own[:, -1].sum()
            new = np.where(own[:, :1] > 0, own[:, 1:-1] / np.maximum(own[:, :1], 1), centres[r])
            if ((new - centres[r]) ** 2).sum(1).max() > tol ** 2:
                centres[r] = new
                moving.append(r)
        live = moving
        if not live:
            break
    return list(zip(costs.tolist(), centres))


def nearest_centre(cols: Sequence[str], centres: np.ndarray):
    """Columns ``cluster`` (index of the nearest centre) and ``distance2``."""
    d2 = [sum(((F.col(c) - float(ctr[j])) ** 2 for j, c in enumerate(cols)), F.lit(0.0))
          for ctr in centres]
    best = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(d2)]))
    return best["i"].alias("cluster"), best["d"].alias("distance2")


def ward_merge(centres: np.ndarray, weights: np.ndarray, k: int):
    """Agglomerate weighted centroids with Ward's criterion down to ``k`` groups.

    Merge cost ``sqrt(2 na nb / (na + nb)) |ca - cb|``; returns the group of
    each input centroid and the merge table.
    """
    groups = {i: [i] for i in range(len(centres))}
    cen = {i: centres[i].astype(float) for i in range(len(centres))}
    wt = {i: float(weights[i]) for i in range(len(centres))}
    merges, nxt = [], len(centres)
    while len(groups) > k:
        keys = list(groups)
        best = None
        for a_i, a in enumerate(keys):
            for b in keys[a_i + 1:]:
                h = np.sqrt(2 * wt[a] * wt[b] / (wt[a] + wt[b])) * np.linalg.norm(cen[a] - cen[b])
                if best is None or h < best[0]:
                    best = (h, a, b)
        h, a, b = best
        w = wt[a] + wt[b]
        cen[nxt] = (cen[a] * wt[a] + cen[b] * wt[b]) / w
        wt[nxt] = w
        groups[nxt] = groups.pop(a) + groups.pop(b)
        merges.append((a, b, float(h), len(groups[nxt])))
        nxt += 1
    label = {}
    for g, (key, members) in enumerate(sorted(groups.items())):
        for m in members:
            label[m] = g
    return label, merges
