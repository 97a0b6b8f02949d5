"""Exact quantiles, the spline band and release ratings against NumPy and plain Python."""

import datetime
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from starcast.operators.quantiles import exact_quantiles
from starcast.operators.releases import release_ratings
from starcast.operators.splines import NaturalSpline, smooth_band
from starcast.plans import catalog_queries
from starcast.plans.study import CatalogStudy
from starcast.sources.listings import read_table
from tests.listings import listing_rows


@pytest.mark.parametrize("values", [[4.5], [1.0, 2.0], [3.0] * 50 + [4.0], [x**9 / 7 - 5 for x in range(997)] + [0.25] * 300, [2.0**k for k in range(-300, 300)]])
@pytest.mark.parametrize("max_values", [10_000, 0])
def test_quantiles_equal_numpy(spark, values, max_values):
    rows = [(v,) for v in values] + [(None,), (float("nan"),)]
    wanted = [0.0, 0.25, 0.31, 0.5, 0.75, 1.0]
    got = exact_quantiles(spark.createDataFrame(rows, "v double").repartition(3), "v", wanted, max_values=max_values)
    np.testing.assert_allclose(got, np.quantile(np.array(values), wanted), rtol=1e-12)


def test_no_values_have_no_quantiles(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "v double"), "v", [0.5]) == []


def plain_band(x, y):
    """The same curve from NumPy, with a basis found by solving for each knot's unit vector."""
    low, span = x.min(), x.max() - x.min()
    u = (x - low) / span
    knots = np.quantile(np.unique(u), np.arange(10) / 9)
    h = np.diff(knots)
    bend, band = np.zeros((8, 10)), np.zeros((8, 8))
    for i in range(8):
        bend[i, i : i + 3] = 1 / h[i], -1 / h[i] - 1 / h[i + 1], 1 / h[i + 1]
        band[i, i] = (h[i] + h[i + 1]) / 3
        if i < 7:
            band[i, i + 1] = band[i + 1, i] = h[i + 1] / 6
    second = np.vstack([np.zeros(10), np.linalg.solve(band, bend), np.zeros(10)])
    penalty = bend.T @ second[1:-1]

    def basis(v):
        i = np.clip(np.searchsorted(knots, v, "right") - 1, 0, 8)
        a, b = (v - knots[i])[:, None], (knots[i + 1] - v)[:, None]
        w = h[i][:, None]
        return (b * np.eye(10)[i] + a * np.eye(10)[i + 1]) / w - a * b / 6 * ((1 + a / w) * second[i + 1] + (1 + b / w) * second[i])

    rows, n = basis(u), len(u)
    gram, best = rows.T @ rows, None
    for k in range(41):
        inverse = np.linalg.inv(gram + n * 10 ** (-k / 2) * penalty)
        c = inverse @ rows.T @ y
        free = n - np.trace(inverse @ gram)
        v = ((y - rows @ c) ** 2).sum() / free
        if best is None or v / free < best[0]:
            best = v / free, c, inverse, v
    _, c, inverse, v = best
    x0 = np.linspace(0, 1, 80)
    at = basis(x0)
    half = 1.96 * np.sqrt(v * np.einsum("ij,jk,ik->i", at, inverse, at))
    return np.column_stack([low + x0 * span, at @ c, at @ c - half, at @ c + half])


def test_band_equals_numpy(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.uniform(0, 500, 400))
    y = np.round(1000 * np.sin(x / 80) + rng.normal(size=400) * 200)
    rows = [(int(a), int(b)) for a, b in zip(x, y)] + [(None, 5), (7, None)]
    got = smooth_band(spark.createDataFrame(rows, "reviews long, installs long"), "reviews", "installs").orderBy("index").collect()
    assert [r["index"] for r in got] == list(range(1, 81))
    np.testing.assert_allclose([r[1:] for r in got], plain_band(x, y), rtol=1e-6, atol=1e-6)
    assert smooth_band(spark.createDataFrame(rows[:3] * 20, "reviews long, installs long"), "reviews", "installs").collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_band_of_the_catalog(spark, data_root, folder):
    got = catalog_queries.reviews_installs_band(spark, os.path.join(data_root, folder)).collect()
    assert len(got) == 80 and all(r.lower <= r.fit <= r.upper for r in got)


def test_spline_pieces_join_smoothly():
    from decimal import Decimal

    spline = NaturalSpline([Decimal(k * k) for k in range(10)])
    for i in range(8):
        for a, b in zip(spline.piece(i), spline.piece(i + 1)):
            w, v = spline.widths[i], spline.widths[i + 1]
            assert abs(sum(a) - b[0]) < 1e-20
            assert abs((a[1] + 2 * a[2] + 3 * a[3]) / w - b[1] / v) < 1e-20
            assert abs((2 * a[2] + 6 * a[3]) / w**2 - 2 * b[2] / v**2) < 1e-20


def plain_releases(reviews, listings):
    by_app, ratings = defaultdict(list), defaultdict(list)
    for r in {r.row_id: r for r in listings}.values():
        bad = "NaN" in (r.type or "") or (r.installs or "0")[:1].isalpha() and (r.installs or "0")[:1].isascii() or (r.installs or "").startswith(",")
        if not bad and r.app is not None and r.current_ver not in (None, "Varies with device"):
            by_app[r.app].append((r.scraped_at, r.row_id, r.current_ver))
    for r in {r.review_id: r for r in reviews}.values():
        if r.stars not in (1, 2, 3, 4, 5):
            continue
        current = None
        for at, _, version in sorted(by_app.get(r.app, [])):
            if at > r.reviewed_at:
                break
            if current is None or current[1] != version:
                current = at, version
        if current:
            ratings[r.app, *current].append(r.stars)
    out, before = {}, {}
    for (app, at, version), stars in sorted(ratings.items()):
        mean = sum(stars) / len(stars)
        out[app, at] = version, len(stars), mean, None if app not in before else mean - before[app]
        before[app] = mean
    return out


def same_releases(got, want):
    found = {(r.app, r.released_at): (r.version, r.reviews, r.mean_stars, r.change) for r in got}
    assert len(got) == len(found) and found.keys() == want.keys()
    for key, value in want.items():
        assert all(a == b or math.isclose(a, b, abs_tol=1e-12) for a, b in zip(found[key], value))


def test_a_version_that_comes_back_is_a_new_release(spark):
    day = datetime.datetime(2026, 1, 1)
    versions = ["1", "1", "2", "1", "Varies with device", None, "1", "3"]
    listings = listing_rows(spark, [{"app": "a", "row_id": i, "rating": "4", "current_ver": v, "scraped_at": day + datetime.timedelta(days=i // 7 * 7 + i % 7)} for i, v in enumerate(versions)])
    rows = [(i, "a", 1 + i % 5, day + datetime.timedelta(days=i - 1)) for i in range(10)]
    reviews = spark.createDataFrame([*rows, rows[2], (90, "a", None, day), (91, "b", 5, day)], "review_id long, app string, stars long, reviewed_at timestamp")
    got = release_ratings(reviews, listings.unionByName(listings)).collect()
    same_releases(got, plain_releases(reviews.collect(), listings.collect()))
    assert sorted(r.version for r in got) == ["1", "1", "2", "3"]


def test_split_breaks_follow_numpy(spark, data_root):
    study = CatalogStudy.from_folder(spark, os.path.join(data_root, "odd"))
    ratings = [r.rating for r in study.clean.select("rating").collect()]
    assert study.breaks == sorted(set(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]).tolist()))
