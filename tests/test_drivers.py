"""Jointly fitted effects against a dense least-squares solution in NumPy."""

import os

import numpy as np
import pytest

from starcast.operators.drivers import PENALTIES
from starcast.plans import model_queries
from starcast.plans.study import CatalogStudy

FACTORS = ["category", "installs", "genres", "content_rating", "type", "android_ver", "reviews"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drivers_equal_dense_fit(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    study = CatalogStudy.from_folder(spark, data_dir)
    side = {r.row_id: r.side for r in study.split.select("row_id", "side").collect()}
    rows = study.clean.collect()
    levels = [[(f, None if r[f] is None else str(len(str(r[f]))) if f == "reviews" else str(r[f])) for f in FACTORS] for r in rows]
    training = np.array([side[r.row_id] == "training" for r in rows])
    known = {x: i for i, x in enumerate(sorted({x for row, t in zip(levels, training) if t for x in row}, key=str))}
    design = np.zeros((len(rows), len(known) + 1))
    for i, row in enumerate(levels):
        design[i, [known.get(x, len(known)) for x in row]] = 1
    design = design[:, :-1]
    y = np.array([r.rating for r in rows])
    y = y - y[training].mean()
    x, z = design[training], design[~training]

    def error(columns, penalty):
        effects = np.linalg.solve(x[:, columns].T @ x[:, columns] + penalty * np.eye(len(columns)), x[:, columns].T @ y[training])
        return np.sqrt(np.mean((y[~training] - z[:, columns] @ effects) ** 2)), effects

    every = np.arange(len(known))
    gram, right = x.T @ x, x.T @ y[training]
    errors = [np.sqrt(np.mean((y[~training] - z @ np.linalg.solve(gram + p * np.eye(len(known)), right)) ** 2)) for p in PENALTIES[::8]]
    got = model_queries.rating_drivers(spark, data_dir).collect()
    penalty, rmse = got[0]["lambda"], got[0].rmse
    assert rmse <= min(errors) + 1e-12
    assert all(error(every, p)[0] >= rmse - 1e-12 for p in (penalty - 0.25, penalty + 0.25) if 0 < p <= 400)
    want_rmse, effects = error(every, penalty)
    assert {(r.factor, r.level) for r in got} == set(known) and len(got) == len(known)
    without = {f: error(np.array([i for level, i in known.items() if level[0] != f]), penalty)[0] for f in FACTORS}
    for r in got:
        i = known[r.factor, r.level]
        assert r.n == x[:, i].sum() and r["lambda"] == penalty
        np.testing.assert_allclose([r.effect, r.rmse_without, r.rmse], [effects[i], without[r.factor], want_rmse], rtol=1e-8, atol=1e-10)
