"""The additive rating model: ``prediction = mu + b1[level1] + b2[level2] + ...``.

Effects are fitted one factor at a time, each on what the earlier ones leave:
for factor k at penalty L, per level, ``b = sum(residual) / (rows + L)`` with
``residual = target - mu - b1 - ... - b(k-1)``. Earlier effects are never
revisited, so factor order matters. L = 0 gives the plain mean residual.

Each effect table holds one row per level (a null level is a level of its
own) and is materialized, so later stages and scoring read it instead of
recomputing the chain; it is joined back by a size-checked broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.session import materialize_counted

FACTORS = ("category", "installs", "genres")
RESIDUAL = "_residual"
WEIGHT = "_weight"
"""Column of tables whose rows stand for several equal ones: their number."""


def alike(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that are equal in ``columns`` as one row with their number, for all fits and errors below."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(WEIGHT))


def weight(df: DataFrame) -> Column:
    """How many rows each row of ``df`` stands for."""
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1)


def with_weight(df: DataFrame, *columns: str) -> DataFrame:
    """Only ``columns``, and the weight if there is one."""
    return df.select(*columns, *[c for c in [WEIGHT] if c in df.columns])


def weighted_mean(df: DataFrame, value: Column) -> Column:
    """Mean over all rows that ``df`` stands for; nulls do not count."""
    if WEIGHT not in df.columns:
        return F.avg(value)
    return F.try_divide(F.sum(value * F.col(WEIGHT)), F.sum(F.when(value.isNotNull(), F.col(WEIGHT))))


def global_mean(df: DataFrame, target: str = "rating") -> float | None:
    """Mean of the target, as a driver-side scalar used as a literal."""
    return df.agg(weighted_mean(df, F.col(target))).collect()[0][0]


def effect_table(residuals: DataFrame, factor: str, lam: float) -> DataFrame:
    """(level, n, effect) with effect = sum(residual) / (n + lam), per level of ``factor``."""
    n = F.sum(weight(residuals))
    return residuals.groupBy(factor).agg(
        n.alias("n"), (F.sum(F.col(RESIDUAL) * weight(residuals)) / (n + F.lit(float(lam)))).alias("effect")
    )


def table_from_sums(sums: DataFrame, factor: str, lam: float) -> DataFrame:
    """Effect table at penalty ``lam`` from per-level residual sums ``_s`` and counts ``_n``."""
    return sums.select(factor, F.col("_n").alias("n"), (F.col("_s") / (F.col("_n") + F.lit(float(lam)))).alias("effect"))


def subtract_effect(residuals: DataFrame, table: DataFrame, factor: str, table_rows: int) -> DataFrame:
    """Residual minus the row's effect for ``factor``; null when its level has none."""
    out = lookup_join(residuals, table.select(factor, F.col("effect").alias("_e")), [factor], "left", table_rows)
    return out.withColumn(RESIDUAL, F.col(RESIDUAL) - F.col("_e")).drop("_e")


def residuals_after(df: DataFrame, target: str, mu: float | None) -> DataFrame:
    return df.withColumn(RESIDUAL, F.col(target) - F.lit(mu).cast("double"))


@dataclass
class AdditiveModel:
    """A fitted model: the mean, and one materialized effect table per factor."""

    target: str
    mu: float | None
    factors: list[str]
    lambdas: list[float]
    tables: list[DataFrame] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)

    def prefix(self, k: int) -> "AdditiveModel":
        """The model made of the first ``k`` factors."""
        return AdditiveModel(self.target, self.mu, self.factors[:k], self.lambdas[:k], self.tables[:k], self.sizes[:k])

    def with_effects(self, df: DataFrame, prefix: str = "_b_") -> DataFrame:
        """``df`` plus one effect column per factor (null for an unseen level)."""
        out = df
        for f, table, size in zip(self.factors, self.tables, self.sizes):
            out = lookup_join(out, table.select(f, F.col("effect").alias(f"{prefix}{f}")), [f], "left", size)
        return out

    def prediction(self, prefix: str = "_b_") -> Column:
        pred = F.lit(self.mu).cast("double")
        for f in self.factors:
            pred = pred + F.col(f"{prefix}{f}")
        return pred

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Score rows: mu plus their effects, null if any level has no effect; not clipped."""
        scored = self.with_effects(df)
        return scored.withColumn(output, self.prediction()).drop(*[f"_b_{f}" for f in self.factors])

    def effects(self) -> DataFrame:
        """All effects in one table: factor, level as text, n, effect."""
        parts = [
            t.select(
                F.lit(f).alias("factor"),
                F.col(f).cast("string").alias("level"),
                F.col("n").cast("bigint").alias("n"),
                F.col("effect"),
            )
            for f, t in zip(self.factors, self.tables)
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class StagewiseFit:
    """Fits effects one factor at a time, exposing the running residuals between stages."""

    def __init__(self, df: DataFrame, target: str = "rating", mu: float | None = None):
        self.target = target
        self.mu = global_mean(df, target) if mu is None else mu
        self.residuals = residuals_after(df, target, self.mu)
        self.model = AdditiveModel(target, self.mu, [], [])

    def add(self, factor: str, lam: float) -> DataFrame:
        """Fit ``factor`` at penalty ``lam`` on the current residuals and subtract it."""
        table, size = materialize_counted(effect_table(self.residuals, factor, lam))
        return self.add_table(factor, lam, table, size)

    def add_table(self, factor: str, lam: float, table: DataFrame, size: int) -> DataFrame:
        """Record an already fitted effect table (level, n, effect) and subtract it."""
        self.model.factors.append(factor)
        self.model.lambdas.append(float(lam))
        self.model.tables.append(table)
        self.model.sizes.append(size)
        self.residuals = subtract_effect(self.residuals, table, factor, size)
        return table


def fit(
    df: DataFrame,
    target: str = "rating",
    factors: tuple[str, ...] | list[str] = FACTORS,
    lambdas: tuple[float, ...] | list[float] | None = None,
    mu: float | None = None,
) -> AdditiveModel:
    """Fit the additive model on ``df``; ``mu`` defaults to the mean target of ``df``."""
    lambdas = list(lambdas) if lambdas is not None else [0.0] * len(factors)
    stages = StagewiseFit(with_weight(df, target, *factors), target, mu)
    for f, lam in zip(factors, lambdas):
        stages.add(f, lam)
    return stages.model
