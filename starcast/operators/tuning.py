"""Choosing each effect's penalty by holdout RMSE over a fixed grid.

A literal sweep would refit and rescore the model once per grid value. The
penalty enters only through the denominator ``n + L``, so per-level statistics
are enough: with training sum S and count n, and holdout count m, mean
residual e and population variance v of each level,

    RMSE(L)^2 = sum_levels m * (v + (e - S / (n + L))^2) / sum_levels m.

That is one aggregation of each side, then a grid over small sums, however
many rows the tables hold. Stages run in order: each fixes the chosen penalty
of the earlier factors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.effects import (
    FACTORS,
    RESIDUAL,
    AdditiveModel,
    StagewiseFit,
    residuals_after,
    subtract_effect,
    table_from_sums,
    weight,
    weighted_mean,
    with_weight,
)
from starcast.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from starcast.session import materialize, materialize_counted

GRID_SIZE = 1601
GRID_STEP = 0.25


@dataclass
class Stage:
    stage: int
    factor: str
    lam: float
    rmse: float | None
    curve: DataFrame


def level_sums(train_residuals: DataFrame, factor: str) -> DataFrame:
    """Per level of ``factor``: training residual sum ``_s`` and row count ``_n``.

    Both the sweep and the effect table at the chosen penalty are projections
    of this one aggregation.
    """
    n = weight(train_residuals)
    return train_residuals.groupBy(factor).agg(F.sum(F.col(RESIDUAL) * n).alias("_s"), F.sum(n).alias("_n"))


def lambda_curve(
    train_residuals: DataFrame | None,
    holdout_residuals: DataFrame,
    factor: str,
    grid_size: int = GRID_SIZE,
    grid_step: float = GRID_STEP,
    sums: DataFrame | None = None,
    sums_rows: int | None = None,
    unseen_adds_zero: bool = False,
) -> DataFrame:
    """(lam, rmse) for each grid value: holdout RMSE after adding ``factor`` at that penalty.

    RMSE is null when a holdout row has no residual or a holdout level is absent
    from training, since such a row gets no prediction; with ``unseen_adds_zero``
    an absent level has effect 0 instead. ``sums`` may pass the training
    ``level_sums`` when they are already computed.
    """
    train = sums if sums is not None else level_sums(train_residuals, factor)
    residual, m = F.col(RESIDUAL), weight(holdout_residuals)
    mean = weighted_mean(holdout_residuals, residual)
    hold = holdout_residuals.groupBy(factor).agg(
        F.sum(F.when(residual.isNull(), 0).otherwise(m)).alias("_m"),
        mean.alias("_e"),
        (weighted_mean(holdout_residuals, residual * residual) - mean * mean).alias("_v"),
        F.sum(F.when(residual.isNull(), m).otherwise(0)).alias("_missing"),
    )
    # One row per level on each side; the training side is broadcast when its known size allows.
    stats = lookup_join(hold, train, [factor], "left", sums_rows if sums_rows is not None else MAX_BROADCAST_ROWS + 1)
    # One empty level keeps every penalty in the result even for an empty holdout.
    names = ["_s", "_n", "_m", "_e", "_v", "_missing"]
    filler = holdout_residuals.sparkSession.range(1).select(*[F.lit(v).alias(c) for c, v in zip(names, [0.0, 1, 0, 0.0, 0.0, 0])])
    return penalty_errors(stats.select(*names).unionByName(filler), [], grid_size, grid_step, unseen_adds_zero)


def penalty_errors(
    levels: DataFrame,
    keys: list[str],
    grid_size: int = GRID_SIZE,
    grid_step: float = GRID_STEP,
    unseen_adds_zero: bool = False,
) -> DataFrame:
    """(*keys, lam, rmse) for each grid value, from one row of statistics per level and ``keys``.

    ``_s`` and ``_n`` are the level's training residual sum and count (null if
    it has no training row); ``_m``, ``_e`` and ``_v`` the count, mean and
    population variance of its holdout residuals, ``_missing`` the holdout rows
    without one. With x = S/n and u = L/(n+L), a level's squared error is

        m * (v + (e-x)^2 + 2u * x(e-x) + u^2 * x^2),

    where only u depends on the penalty and only n on the level. So levels of
    equal n are added up first, and the grid multiplies the distinct counts,
    not the levels: a factor may have a level for every user.
    """
    x = F.coalesce(F.col("_s") / F.col("_n"), F.lit(0.0))
    gap, m = F.col("_e") - x, F.col("_m")
    unseen = F.lit(0) if unseen_adds_zero else F.count_if(F.col("_n").isNull() & (m > 0))
    alike = levels.groupBy(*keys, "_n").agg(
        F.sum(m).alias("_rows"),
        F.sum(m * (F.col("_v") + gap * gap)).alias("_plain"),
        F.sum(m * x * gap).alias("_cross"),
        F.sum(m * x * x).alias("_square"),
        (F.sum("_missing") + unseen).alias("_unscored"),
    )
    grid = F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))).alias("_i")
    points = alike.select("*", grid).withColumn("lam", F.col("_i") * F.lit(grid_step))
    u = F.coalesce(F.col("lam") / (F.col("_n") + F.col("lam")), F.lit(0.0))
    error = F.sum(F.col("_plain") + 2 * u * F.col("_cross") + u * u * F.col("_square"))
    rmse = F.when(F.sum("_unscored") == 0, F.sqrt(F.try_divide(F.greatest(error, F.lit(0.0)), F.sum("_rows"))))
    return points.groupBy(*keys, "lam").agg(rmse.cast("double").alias("rmse"))


def best_lambda(curve: DataFrame) -> tuple[float, float | None]:
    """Smallest penalty reaching the lowest non-null RMSE (unrounded); grid start if none."""
    # One aggregate row: the best scored point and the grid start, collected in one job.
    scored = F.when(F.col("rmse").isNotNull(), F.struct("rmse", "lam"))
    row = curve.agg(F.min(scored).alias("best"), F.min("lam").alias("start")).collect()[0]
    if row["best"] is None:
        return (float(row["start"]) if row["start"] is not None else 0.0), None
    return float(row["best"]["lam"]), float(row["best"]["rmse"])


@dataclass
class Tuning:
    stages: list[Stage]
    model: AdditiveModel

    def table(self) -> DataFrame:
        """(stage, factor, lambda, rmse) rows, read off each stage's curve at its chosen penalty."""
        parts = [
            s.curve.filter(F.col("lam") == F.lit(s.lam)).select(
                F.lit(s.stage).cast("int").alias("stage"),
                F.lit(s.factor).alias("factor"),
                F.col("lam").alias("lambda"),
                F.col("rmse"),
            )
            for s in self.stages
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def tune(
    train: DataFrame,
    holdout: DataFrame,
    target: str = "rating",
    factors: tuple[str, ...] | list[str] = FACTORS,
    grid_size: int = GRID_SIZE,
    grid_step: float = GRID_STEP,
    mu: float | None = None,
    first_sums: tuple[DataFrame, int] | None = None,
) -> Tuning:
    """Tune each factor's penalty in order; returns the stages and the tuned training model.

    ``first_sums`` may pass the materialized ``level_sums`` of the first factor
    (residual after the mean) and its row count, when already computed.
    """
    fitter = StagewiseFit(with_weight(train, target, *factors), target, mu)
    hold = residuals_after(with_weight(holdout, target, *factors), target, fitter.mu)
    stages: list[Stage] = []
    for i, f in enumerate(factors, start=1):
        if i == 1 and first_sums is not None:
            sums, n_levels = first_sums
        else:
            sums, n_levels = materialize_counted(level_sums(fitter.residuals, f))
        curve = lambda_curve(None, hold, f, grid_size, grid_step, sums=sums, sums_rows=n_levels).cache()
        lam, err = best_lambda(curve)
        stages.append(Stage(i, f, lam, err, curve))
        table = table_from_sums(sums, f, lam)
        fitter.add_table(f, lam, table, n_levels)
        hold = subtract_effect(hold, table, f, n_levels)
    return Tuning(stages, fitter.model)


def added_effect(train: DataFrame, holdout: DataFrame, model: AdditiveModel, factor: str) -> DataFrame:
    """What one more factor would add to a fitted model, its penalty tuned on the holdout.

    One row per training level of ``factor``: the level, n, effect, and on every
    row lambda and the holdout RMSE before and after. A holdout level without
    training rows gets an effect of 0.
    """
    def left_over(rows: DataFrame) -> DataFrame:
        scored = model.transform(with_weight(rows, model.target, *model.factors, factor))
        return with_weight(scored.withColumn(RESIDUAL, F.col(model.target) - F.col("prediction")), factor, RESIDUAL)

    hold = materialize(left_over(holdout))
    sums, n_levels = materialize_counted(level_sums(left_over(train), factor))
    lam, after = best_lambda(lambda_curve(None, hold, factor, sums=sums, sums_rows=n_levels, unseen_adds_zero=True))
    before = hold.agg(F.sqrt(weighted_mean(hold, F.pow(RESIDUAL, F.lit(2))))).first()[0]
    return table_from_sums(sums, factor, lam).select(
        factor,
        "n",
        "effect",
        F.lit(lam).alias("lambda"),
        F.lit(before).cast("double").alias("rmse_before"),
        F.lit(after).cast("double").alias("rmse_after"),
    )
