"""Many L2 logistic regressions in one pass over the rows per Newton step.

A search over penalties and folds fits the same rows hundreds of times.  Here
every partition adds up the loss, gradient and Hessian of all fits at once and
Spark sums them per fit, so the table is read once per step however many fits
there are.  The driver holds one small matrix per fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covera.operators import evaluate

_SUMS = "block int, sums binary"
_BLOCK = 64  # fits whose sums travel in one row
_CHUNK = 4096  # rows whose outer products are held at a time


class Fit(NamedTuple):
    """Minimise sum of log losses + |w|^2 / (2c) over rows whose ``fold_column`` is not ``fold``."""
    c: float
    fold_column: str
    fold: int


def _arrays(batch: pd.DataFrame, fits: Sequence[Fit], columns: list[str]):
    """Features with a leading 1, labels, and which fits leave a row out (rows x fits)."""
    x = np.column_stack([np.ones(len(batch)), np.stack(batch["x"].to_numpy())])
    folds = batch[columns].to_numpy()[:, [columns.index(f.fold_column) for f in fits]]
    return x, batch["y"].to_numpy(float), folds == np.array([f.fold for f in fits])


def _plain(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(vector_to_array("features").alias("x"), F.col("label").alias("y"), *columns)


def _sums(rows: DataFrame, fits: Sequence[Fit], columns: list[str], w: np.ndarray):
    """Loss, gradient and Hessian of each fit at its weights, without the penalty."""
    p = w.shape[1]

    def partial(batches):
        total = np.zeros((len(fits), 1 + p + p * p))
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                x, y, out = _arrays(batch.iloc[at:at + _CHUNK], fits, columns)
                z = x @ w.T
                mu = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
                used = ~out
                total[:, 0] += ((np.logaddexp(0, z) - y[:, None] * z) * used).sum(0)
                total[:, 1:1 + p] += ((mu - y[:, None]) * used).T @ x
                total[:, 1 + p:] += (mu * (1 - mu) * used).T @ (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
        blocks = range(0, len(fits), _BLOCK)
        yield pd.DataFrame({"block": blocks, "sums": [total[at:at + _BLOCK].tobytes() for at in blocks]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(v) for v in group["sums"]], axis=0)
        return pd.DataFrame({"block": group["block"].iloc[:1], "sums": [total.tobytes()]})

    found = np.zeros((len(fits), 1 + p + p * p))
    for r in rows.mapInPandas(partial, _SUMS).groupBy("block").applyInPandas(add, _SUMS).collect():
        at = r["block"]
        found[at:at + _BLOCK] = np.frombuffer(r["sums"]).reshape(-1, found.shape[1])
    return found[:, 0], found[:, 1:1 + p], found[:, 1 + p:].reshape(-1, p, p)


def fit_all(rows: DataFrame, fits: Sequence[Fit], tol: float = 1e-10, steps: int = 200,
            start: np.ndarray | None = None) -> np.ndarray:
    """Weights (fits x (1 + features), intercept first) by Newton steps that are halved while the loss rises.

    ``rows`` has a vector column ``features``, a 0/1 column ``label`` and the
    fold columns; cache it.  Ends when no fit gains more than ``tol`` of its loss.
    Weights near the result, given as ``start``, save steps.
    """
    columns = sorted({f.fold_column for f in fits})
    plain = _plain(rows, columns)
    first = plain.select(F.size("x")).first()
    if first is None:
        return np.zeros((len(fits), 1))
    p = first[0] + 1
    ridge = np.repeat(1 / np.array([[f.c] for f in fits]), p, axis=1)
    ridge[:, 0] = 0
    w, move = np.zeros((len(fits), p)) if start is None else start.copy(), np.zeros((len(fits), p))
    best = np.full(len(fits), np.inf)
    live = np.ones(len(fits), bool)
    for _ in range(steps):
        at = np.flatnonzero(live)
        tried = w[at] + move[at]
        loss, slope, curve = _sums(plain, [fits[i] for i in at], columns, tried)
        loss = loss + (ridge[at] * tried ** 2).sum(1) / 2
        better = loss <= best[at]
        gain = best[at] - loss
        up = at[better]
        w[up], best[up] = tried[better], loss[better]
        slope = slope + ridge[at] * tried
        curve = curve + np.eye(p) * (ridge[at] + 1e-12)[:, :, None]
        move[up] = -np.linalg.solve(curve[better], slope[better][:, :, None])[:, :, 0]
        move[at[~better]] /= 2
        live[at] = np.abs(gain) > tol * (1 + np.abs(loss))
        if not live.any():
            break
    return w


def fit_one(rows: DataFrame, c: float, start: np.ndarray | None = None) -> np.ndarray:
    """Weights of one fit on all ``rows`` (features, label), intercept first."""
    return fit_all(rows.withColumn("_fold", F.lit(0)), [Fit(c, "_fold", -1)],
                   start=None if start is None else start[None])[0]


def held_out_aucs(rows: DataFrame, fits: Sequence[Fit]) -> list[float | None]:
    """AUC of each fit on the fold that it left out; null if the fold lacks a class."""
    columns = sorted({f.fold_column for f in fits})
    w = fit_all(rows, fits)

    def score(batches):
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                x, y, out = _arrays(batch.iloc[at:at + _CHUNK], fits, columns)
                row, fit = np.nonzero(out)
                yield pd.DataFrame({"fit": fit.astype(np.int32), "y": y[row], "score": (x @ w.T)[row, fit]})

    scored = _plain(rows, columns).mapInPandas(score, "fit int, y double, score double")
    found = {r["fit"]: r["auc"] for r in evaluate.grouped_auc(scored, "fit", "y", "score").collect()}
    return [found.get(i) for i in range(len(fits))]
