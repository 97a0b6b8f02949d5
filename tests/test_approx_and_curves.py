"""Approximate summaries stay inside their error bounds; LOESS matches a NumPy brute force."""

import math
import os

import numpy as np

from starcast.operators.approx import approx_quantiles, frequent_keys
from starcast.operators.distributions import local_quadratic


def test_frequent_keys_bounds(spark):
    rng = np.random.default_rng(3)
    keys = [f"k{int(v)}" for v in rng.zipf(1.3, 30000) if v < 5000] + [None] * 40
    df = spark.createDataFrame([(k,) for k in keys], "app string").repartition(4)
    n = len(keys)
    phi = 0.001
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    got = {r.app: r.estimate for r in frequent_keys(df, "app", phi).collect()}
    for k, c in exact.items():
        if c >= phi * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.9 * phi * n
        assert abs(est - exact[k]) <= 0.1 * phi * n


def test_approx_quantiles_rank_error(spark):
    values = [float(v) for v in np.random.default_rng(5).normal(4, 0.4, 5000).round(1)]
    df = spark.createDataFrame([(v,) for v in values], "rating double")
    arr = np.array(values)
    n = len(arr)
    for r in approx_quantiles(df, "rating").collect():
        below, at_or_below = (arr < r.value).sum(), (arr <= r.value).sum()
        assert below <= (r.p + 0.01) * n and at_or_below >= (r.p - 0.01) * n
        if r.p in (0.0, 1.0):
            assert r.value == (arr.min() if r.p == 0 else arr.max())


def _brute_loess(x, y, w, x0, span=0.75):
    order = np.argsort(np.abs(x - x0), kind="stable")
    q = max(1, int(span * w.sum()))
    cum = np.cumsum(w[order])
    h = np.abs(x - x0)[order][np.searchsorted(cum, q)]
    u = np.abs(x - x0) / h if h > 0 else np.full_like(x, np.inf)
    wt = np.where(u < 1, (1 - u**3) ** 3, 0.0) * w
    if (np.unique(x[wt > 0]).size) < 3:
        return None
    X = np.vstack([np.ones_like(x), x - x0, (x - x0) ** 2]).T
    beta = np.linalg.lstsq(X * np.sqrt(wt)[:, None], y * np.sqrt(wt), rcond=None)[0]
    return beta[0]


def test_loess_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    x = np.sort(rng.choice(np.arange(1, 400), 40, replace=False)).astype(float)
    y = np.sin(x / 60) * 10 + rng.normal(0, 0.5, x.size)
    w = rng.integers(1, 4, x.size).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x, y, w)], "x double, y double, w double")
    for weight in (None, "w"):
        ww = w if weight else np.ones_like(w)
        rows = local_quadratic(df, "x", "y", weight=weight).collect()
        assert len(rows) == 80
        for r in rows:
            want = _brute_loess(x, y, ww, r.x0)
            if want is None:
                assert r.fit is None
            else:
                assert math.isclose(r.fit, want, rel_tol=1e-6, abs_tol=1e-6)


def test_loess_degenerate_inputs(spark):
    one = spark.createDataFrame([(5.0, 2.0), (5.0, 3.0)], "x double, y double")
    rows = local_quadratic(one, "x", "y").collect()
    assert [(r["index"], r["x0"], r["fit"]) for r in rows] == [(1, 5.0, None)]
    two = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0)], "x double, y double")
    rows = local_quadratic(two, "x", "y").collect()
    assert len(rows) == 80 and all(r.fit is None for r in rows)
    empty = spark.createDataFrame([], "x double, y double")
    assert local_quadratic(empty, "x", "y").count() == 0
