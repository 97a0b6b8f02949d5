"""Plan shape: model work stays in JVM expressions and the sweep's job count ignores grid size."""

import contextlib
import io

from pyspark.sql import functions as F

from starcast.operators.effects import fit, residuals_after
from starcast.operators.tuning import lambda_curve


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _frames(spark):
    rows = [(f"g{i % 7}", 3.0 + (i % 5) * 0.3) for i in range(300)]
    train = spark.createDataFrame(rows[:250], "g string, rating double")
    hold = spark.createDataFrame(rows[250:], "g string, rating double")
    return train, hold


def test_no_python_evaluation_in_model_plans(spark):
    train, hold = _frames(spark)
    model = fit(train, "rating", ["g"], [2.0])
    mu = model.mu
    curve = lambda_curve(residuals_after(train, "rating", mu), residuals_after(hold, "rating", mu), "g")
    for df in (model.transform(hold), curve):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "BroadcastHashJoin" in plan or df is curve


def test_sweep_jobs_do_not_grow_with_grid(spark):
    train, hold = _frames(spark)
    mu = train.agg(F.avg("rating")).first()[0]
    counts = []
    sc = spark.sparkContext
    for size in (11, 1601):
        group = f"sweep-{size}"
        sc.setJobGroup(group, group)
        curve = lambda_curve(residuals_after(train, "rating", mu), residuals_after(hold, "rating", mu), "g", size, 0.25)
        assert curve.count() == size
        counts.append(len(sc.statusTracker().getJobIdsForGroup(group)))
    sc.setJobGroup("", "")
    # Adaptive execution may add a stage as the aggregate grows, never one per penalty.
    assert counts[1] - counts[0] <= 2 and counts[1] < 20
