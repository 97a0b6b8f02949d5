"""The additive model, the penalty sweep, the split and the global numbering."""

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from starcast.operators.effects import alike, fit
from starcast.operators.ordering import ordinal
from starcast.operators.split import holdout_split
from starcast.operators.tuning import added_effect, lambda_curve, tune
from starcast.operators.effects import residuals_after
from starcast.operators.clean import clean_catalog
from starcast.sources.listings import read_listings


def _train(spark):
    return spark.createDataFrame([("A", 4.0), ("A", 5.0), ("B", 3.0)], "g string, rating double")


def test_effects_at_zero_and_one(spark):
    train = _train(spark)
    m0 = fit(train, "rating", ["g"], [0.0])
    assert m0.mu == 4.0
    assert {r.g: r.effect for r in m0.tables[0].collect()} == {"A": 0.5, "B": -1.0}
    m1 = fit(train, "rating", ["g"], [1.0])
    eff = {r.g: r.effect for r in m1.tables[0].collect()}
    assert math.isclose(eff["A"], 1 / 3) and math.isclose(eff["B"], -0.5)


def test_rmse_of_small_models(spark):
    train = _train(spark)
    hold = spark.createDataFrame([("A", 4.5), ("B", 3.5)], "g string, rating double")
    for lam, want in [(0.0, 0.353553), (1.0, 0.117851)]:
        scored = fit(train, "rating", ["g"], [lam]).transform(hold)
        got = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
        assert math.isclose(got, want, abs_tol=1e-6)


def test_unseen_level_scores_null(spark):
    model = fit(_train(spark), "rating", ["g"])
    hold = spark.createDataFrame([("C", 4.0)], "g string, rating double")
    assert model.transform(hold).first().prediction is None


def test_null_level_matches_null(spark):
    train = spark.createDataFrame([(None, 4.0), ("A", 2.0)], "g string, rating double")
    model = fit(train, "rating", ["g"])
    hold = spark.createDataFrame([(None, 5.0)], "g string, rating double")
    assert model.transform(hold).first().prediction == 4.0


def test_sweep_matches_refitting_each_penalty(spark):
    rng = np.random.default_rng(7)
    rows = [(f"g{int(k)}", float(v)) for k, v in zip(rng.integers(0, 6, 200), rng.normal(4, 0.5, 200))]
    train = spark.createDataFrame(rows[:150], "g string, rating double")
    hold = spark.createDataFrame([r for r in rows[150:] if r[0] != "g9"], "g string, rating double")
    mu = train.agg(F.avg("rating")).first()[0]
    curve = {
        r.lam: r.rmse
        for r in lambda_curve(residuals_after(train, "rating", mu), residuals_after(hold, "rating", mu), "g", 9, 2.5).collect()
    }
    assert sorted(curve) == [i * 2.5 for i in range(9)]
    for lam in [0.0, 5.0, 20.0]:
        scored = fit(train, "rating", ["g"], [lam], mu=mu).transform(hold)
        direct = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
        assert math.isclose(curve[lam], direct, rel_tol=1e-12)


def test_effect_shrinks_with_penalty(spark):
    train = _train(spark)
    sizes = [abs(fit(train, "rating", ["g"], [lam]).tables[0].filter("g = 'B'").first().effect) for lam in (0, 1, 5, 50)]
    assert sizes == sorted(sizes, reverse=True)


def test_constant_target_is_one_stratum(spark):
    df = spark.createDataFrame([(i, 4.0, "c", 1, "g") for i in range(1, 26)], "row_id long, rating double, category string, installs long, genres string")
    split = holdout_split(df)
    assert split.select("stratum").distinct().count() == 1
    assert split.filter(F.col("side") == "holdout").count() + split.filter("moved").count() == 3


def test_split_properties(spark, data_root):
    clean = clean_catalog(read_listings(spark, os.path.join(data_root, "odd")))
    split = holdout_split(clean)
    assert split.count() == clean.count() == split.select("row_id").distinct().count()
    hold = split.filter(F.col("side") == "holdout")
    train = split.filter(F.col("side") == "training")
    for f in ["category", "installs", "genres"]:
        missing = hold.join(train.select(f).distinct(), hold[f].eqNullSafe(train[f]), "left_anti")
        assert missing.count() == 0
    again = holdout_split(clean.repartition(3))
    diff = split.select("row_id", "side").exceptAll(again.select("row_id", "side"))
    assert diff.count() == 0


def test_ordinal_is_dense_and_ordered(spark):
    rows = [(i, i % 3 if i % 7 else None) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "row_id long, tier long")
    out = ordinal(df, [F.col("tier").desc_nulls_last(), F.col("row_id").asc()], partitions=5).collect()
    got = [r.row_id for r in sorted(out, key=lambda r: r.position)]
    want = [r[0] for r in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))]
    assert got == want and sorted(r.position for r in out) == list(range(1, 400))


def test_rows_that_are_alike_are_fitted_as_one(spark):
    """Tuning and an added effect are the same for rows and for equal rows counted together, levels without training rows included."""
    rng = random.Random(4)
    rows = [(rng.choice([3.5, 4.0, 4.1, 4.7]), rng.choice(["a", "b", None]), rng.randrange(3), rng.choice("xyz"), rng.choice(["Teen", None]), rng.random() < 0.8) for _ in range(600)]
    rows += [(4.0, "a", 1, "x", "new", False)]
    table = spark.createDataFrame(rows, "rating double, category string, installs long, genres string, content_rating string, training boolean")
    cells = alike(table, table.columns)
    assert cells.count() < len(set(rows)) + 1 < len(rows)
    found = []
    for data in (table, cells):
        sides = data.filter("training"), data.filter("not training")
        tuned = tune(*sides)
        added = sorted((tuple(r) for r in added_effect(*sides, tuned.model, "content_rating").collect()), key=str)
        found.append(([s.lam for s in tuned.stages], [s.rmse for s in tuned.stages], added))
    assert found[0][0] == found[1][0]
    np.testing.assert_allclose(found[0][1], found[1][1], rtol=1e-12)
    for one, other in zip(found[0][2], found[1][2], strict=True):
        assert one[:2] == other[:2]
        np.testing.assert_allclose(one[2:], other[2:], rtol=1e-9, atol=1e-12)
