"""Sums over tied events in closed form, against sums term by term."""

from __future__ import annotations

import math

import numpy as np
import pytest

from covera.operators.survival import efron_terms, tie_sums


@pytest.mark.parametrize("a, n", [(1.0, 1), (7.5, 3), (64.0, 64), (65.0, 65), (100.0, 100), (1e9, 2), (5e6 + 0.25, 200_000)])
def test_tie_sums_equal_plain_sums(a, n):
    x = [a - i for i in range(n)]
    plain = math.fsum(map(math.log, x)), math.fsum(1 / v for v in x), math.fsum(1 / v ** 2 for v in x)
    assert tie_sums(a, n) == pytest.approx(plain, rel=1e-12)


def test_likelihood_with_large_ties_equals_the_plain_definition():
    rng = np.random.default_rng(3)
    n, p = 600, 2
    time, event, x = rng.integers(1, 4, n), rng.random(n) < 0.7, rng.normal(size=(n, p))
    beta = np.array([0.4, -0.2])
    w = np.exp(x @ beta)
    ll, grad, hess = 0.0, np.zeros(p), np.zeros((p, p))
    sums = []
    for t in (1, 2, 3):
        now, dead, risk = time == t, (time == t) & event, time >= t
        outer = [np.einsum("i,ij,ik->jk", w[m], x[m], x[m]) for m in (now, dead, risk)]
        sums.append((t, w[now].sum(), w[dead].sum(), dead.sum(), w[now] @ x[now], w[dead] @ x[dead], x[dead].sum(0),
                     outer[0], outer[1]))
        ll += (x[dead] @ beta).sum()
        grad += x[dead].sum(0)
        for i in range(dead.sum()):
            f = i / dead.sum()
            den = w[risk].sum() - f * w[dead].sum()
            mean = (w[risk] @ x[risk] - f * (w[dead] @ x[dead])) / den
            ll -= math.log(den)
            grad -= mean
            hess -= (outer[2] - f * outer[1]) / den - np.outer(mean, mean)
    got = efron_terms(*[np.array(c, float) for c in zip(*sums)], beta)
    assert got[0] == pytest.approx(ll, rel=1e-12)
    assert got[1] == pytest.approx(grad, rel=1e-9, abs=1e-9)
    assert got[2] == pytest.approx(hess, rel=1e-9)
