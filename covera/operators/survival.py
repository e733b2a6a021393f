"""Cox proportional hazards with Efron ties, fitted by Newton steps.

Each step is one distributed aggregation: rows are grouped by duration and
the sums of ``exp(xb)``, ``x exp(xb)`` and ``x x' exp(xb)`` are returned for
all rows and for events.  The driver holds only these per-duration sums
(bounded by the number of distinct durations times covariates squared),
forms risk sets by suffix sums and solves a small Newton system.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _xb(cols: Sequence[str], beta: np.ndarray, means: np.ndarray):
    expr = F.lit(0.0)
    for c, b, m in zip(cols, beta, means):
        expr = expr + F.lit(float(b)) * (F.col(c) - F.lit(float(m)))
    return expr


def _duration_sums(df: DataFrame, duration: str, event: str, cols: Sequence[str],
                   beta: np.ndarray, means: np.ndarray):
    """Per-duration sums for all rows and for events (one aggregation job)."""
    p = len(cols)
    xc = [f"(`{c}` - ({float(m)!r}))" for c, m in zip(cols, means)]
    xb = " + ".join(f"({float(b)!r}) * {x}" for b, x in zip(beta, xc)) or "0.0"
    ev = f"`{event}` = 1"
    x = df.selectExpr(f"`{duration}` AS t", f"{ev} AS ev", f"exp({xb}) AS w",
                      *[f"{x} AS c{i}" for i, x in enumerate(xc)])
    aggs = ["sum(w) AS s0", "sum(IF(ev, w, 0D)) AS e0", "count_if(ev) AS d"]
    aggs += [f"sum(c{i} * w) AS s1_{i}" for i in range(p)]
    aggs += [f"sum(IF(ev, c{i} * w, 0D)) AS e1_{i}" for i in range(p)]
    aggs += [f"sum(IF(ev, c{i}, 0D)) AS x_{i}" for i in range(p)]
    aggs += [f"sum(c{i} * c{j} * w) AS s2_{i}_{j}" for i in range(p) for j in range(i, p)]
    aggs += [f"sum(IF(ev, c{i} * c{j} * w, 0D)) AS e2_{i}_{j}" for i in range(p) for j in range(i, p)]
    rows = x.groupBy("t").agg(*[F.expr(a) for a in aggs]).orderBy("t").collect()
    t = np.array([float(r["t"]) for r in rows])
    s0 = np.array([r["s0"] for r in rows])
    e0 = np.array([r["e0"] for r in rows])
    d = np.array([r["d"] for r in rows], dtype=float)
    s1 = np.array([[r[f"s1_{i}"] for i in range(p)] for r in rows]).reshape(len(rows), p)
    e1 = np.array([[r[f"e1_{i}"] for i in range(p)] for r in rows]).reshape(len(rows), p)
    xs = np.array([[r[f"x_{i}"] for i in range(p)] for r in rows]).reshape(len(rows), p)
    s2 = np.zeros((len(rows), p, p))
    e2 = np.zeros((len(rows), p, p))
    for k, r in enumerate(rows):
        for i in range(p):
            for j in range(i, p):
                s2[k, i, j] = s2[k, j, i] = r[f"s2_{i}_{j}"]
                e2[k, i, j] = e2[k, j, i] = r[f"e2_{i}_{j}"]
    return t, s0, e0, d, s1, e1, xs, s2, e2


def _suffix(a: np.ndarray) -> np.ndarray:
    return np.cumsum(a[::-1], axis=0)[::-1]


def tie_sums(a: float, n: int, head: int = 64) -> tuple[float, float, float]:
    """Sums of ``log x``, ``1 / x`` and ``1 / x**2`` over ``x = a, a - 1, ..., a - n + 1``, all positive.

    The smallest ``head`` terms are added one by one, the rest by the
    Euler-Maclaurin formula, so a tie of a billion events costs as much as one
    of a hundred.
    """
    low = a - n + 1 + np.arange(min(n, head))
    sums = np.array([np.log(low).sum(), (1 / low).sum(), (1 / low ** 2).sum()])
    if n > head:
        x, y, m = a - n + 1 + head, a, n - head - 1  # the rest runs from x up to y
        growth = math.log1p(m / x)
        sums += (m * math.log(y) + x * growth - m, growth, m / (x * y))
        sums += ((math.log(x) + math.log(y)) / 2, (1 / x + 1 / y) / 2, (1 / x ** 2 + 1 / y ** 2) / 2)
        sums += np.array([1 / y - 1 / x, 1 / x ** 2 - 1 / y ** 2, 2 / x ** 3 - 2 / y ** 3]) / 12
        sums -= np.array([2 / y ** 3 - 2 / x ** 3, 6 / x ** 4 - 6 / y ** 4, 24 / x ** 5 - 24 / y ** 5]) / 720
    return tuple(sums.tolist())


def efron_terms(t, s0, e0, d, s1, e1, xs, s2, e2, beta_c):
    """Log partial likelihood, gradient and Hessian (Efron), centred covariates.

    The l-th of d tied events faces the risk ``r0 - l / d * e0``, which is
    ``e0 / d`` times ``a - l`` with ``a = d * r0 / e0``; every sum over a tie
    follows from the three of ``tie_sums``.
    """
    r0, r1, r2 = _suffix(s0), _suffix(s1), _suffix(s2)
    p = s1.shape[1]
    ll, grad, hess = 0.0, np.zeros(p), np.zeros((p, p))
    for k in np.nonzero(d > 0)[0]:
        n, unit = int(d[k]), e0[k] / d[k]
        logs, inverse, squares = tie_sums(max(r0[k] / unit, d[k]), n)
        inverse, squares = inverse / unit, squares / unit ** 2
        mean, mean2 = e1[k] / e0[k], e2[k] / e0[k]  # of the events themselves
        rest, rest2 = r1[k] - mean * r0[k], r2[k] - mean2 * r0[k]
        cross = np.outer(mean, rest)
        ll += float(xs[k] @ beta_c) - logs - n * math.log(unit)
        grad += xs[k] - n * mean - inverse * rest
        hess -= (n * mean2 + inverse * rest2 - n * np.outer(mean, mean) - inverse * (cross + cross.T)
                 - squares * np.outer(rest, rest))
    return ll, grad, hess


def cox_fit(df: DataFrame, duration: str, event: str, cols: Sequence[str], max_iter: int = 30,
            tol: float = 1e-11) -> dict:
    """Newton-Raphson with step halving on the Efron partial likelihood."""
    df = df.select(duration, event, *[F.col(c).cast("double").alias(c) for c in cols]).cache()
    means = np.array(df.agg(*[F.avg(c).alias(c) for c in cols]).collect()[0], dtype=float)
    p = len(cols)
    beta = np.zeros(p)
    sums = _duration_sums(df, duration, event, cols, beta, means)
    ll, grad, hess = efron_terms(*sums, beta)
    for _ in range(max_iter):
        try:
            step = np.linalg.solve(-hess, grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(-hess, grad, rcond=None)[0]
        scale = 1.0
        while True:
            cand = beta + scale * step
            sums_c = _duration_sums(df, duration, event, cols, cand, means)
            ll_c, grad_c, hess_c = efron_terms(*sums_c, cand)
            if ll_c >= ll - 1e-12 or scale < 1e-6:
                break
            scale /= 2
        improvement = ll_c - ll
        beta, ll, grad, hess, sums = cand, ll_c, grad_c, hess_c, sums_c
        if abs(improvement) < tol * max(1.0, abs(ll)) or np.max(np.abs(scale * step)) < 1e-9:
            break
    info = -hess
    try:
        cov = np.linalg.inv(info)
        se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    except np.linalg.LinAlgError:
        se = np.full(p, np.nan)
    return {"cols": list(cols), "beta": beta, "se": se, "means": means, "loglik": ll, "df": df}


def breslow_baseline(df: DataFrame, duration: str, event: str, cols: Sequence[str],
                     beta: np.ndarray) -> list[tuple[float, float]]:
    """``(time, H0)`` at event times, for the uncentred risk ``exp(x'beta)``."""
    w = F.exp(_xb(cols, beta, np.zeros(len(cols))))
    rows = (df.groupBy(duration).agg(F.sum(w).alias("s0"), F.count_if(F.col(event) == 1).alias("d"))
            .orderBy(duration).collect())
    s0 = np.array([r["s0"] for r in rows])
    risk = _suffix(s0)
    out, h = [], 0.0
    for k, r in enumerate(rows):
        if r["d"] > 0:
            h += r["d"] / risk[k]
            out.append((float(r[duration]), float(h)))
    return out


def concordance(df: DataFrame, duration: str, event: str, risk: str) -> float | None:
    """Harrell's C from per-(duration, risk) counts.

    A pair is comparable when the shorter duration ends in an event; it is
    concordant when that row has the higher risk, half when risks tie.
    Counts are aggregated first, so the driver sees distinct
    (duration, risk) pairs only.
    """
    rows = (df.groupBy(duration, risk).agg(F.count(F.lit(1)).alias("n"),
                                           F.count_if(F.col(event) == 1).alias("e"))
            .orderBy(duration).collect())
    if not rows:
        return None
    risks = sorted({r[risk] for r in rows})
    index = {v: i for i, v in enumerate(risks)}
    times = sorted({r[duration] for r in rows})
    tindex = {v: i for i, v in enumerate(times)}
    n = np.zeros((len(times), len(risks)))
    e = np.zeros((len(times), len(risks)))
    for r in rows:
        n[tindex[r[duration]], index[r[risk]]] += r["n"]
        e[tindex[r[duration]], index[r[risk]]] += r["e"]
    later = np.cumsum(n[::-1], axis=0)[::-1]
    later = np.vstack([later[1:], np.zeros((1, len(risks)))])
    below = np.hstack([np.zeros((len(times), 1)), np.cumsum(later, axis=1)[:, :-1]])
    conc = float(np.sum(e * below))
    ties = float(np.sum(e * later))
    total = float(np.sum(e * later.sum(axis=1, keepdims=True)))
    if total == 0:
        return None
    return (conc + 0.5 * ties) / total
