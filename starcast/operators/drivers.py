"""What drives a rating: the effects of all descriptive columns, fitted together.

Effects that are fitted one after another give the first column whatever it
shares with later ones. Here all effects minimize one sum: the squared errors
plus a penalty times the squared effects. The data enter only through how often
two levels meet in a row, which one aggregation counts for both sides of the
split; the equations have one unknown per level and are solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.session import materialize

MAX_LEVELS = 10_000
"""Levels of all factors together that the driver's matrix may have."""
PENALTIES = np.arange(1, 1601) * 0.25


def digits(number: Column) -> Column:
    """How many decimal digits a whole number has."""
    return F.length(F.regexp_replace(number.cast("string"), "^-", ""))


def _meetings(rows: DataFrame, factors: dict[str, Column], target: str, mu: float) -> DataFrame:
    """(training, a, b, n, residual): rows and residual sum for every two levels that meet, each also with itself.

    Rows that agree in all levels are added up before they are spread over pairs.
    """
    left = F.col(target) - F.lit(mu)
    levels = [F.struct(F.lit(i).alias("factor"), value.cast("string").alias("level")) for i, value in enumerate(factors.values())]
    cells = rows.select("training", F.array(*levels).alias("levels"), left.alias("left")).groupBy("training", "levels").agg(F.count(F.lit(1)).alias("n"), F.sum("left").alias("residual"))
    first = cells.select("*", F.explode("levels").alias("a"))
    pairs = first.select("training", "a", "n", "residual", F.explode(F.filter("levels", lambda b: b["factor"] >= F.col("a.factor"))).alias("b"))
    return pairs.groupBy("training", "a", "b").agg(F.sum("n").alias("n"), F.sum("residual").alias("residual"))


def rating_drivers(rows: DataFrame, factors: dict[str, Column], mu: float, target: str = "rating") -> DataFrame:
    """One row per factor and training level: n, effect, rmse_without, lambda and rmse.

    ``rows`` has a boolean ``training``; the other rows are the holdout, whose
    error (``rmse``) chooses the penalty ``lambda``. ``rmse_without`` is the
    error when the factor is left out and the others are fitted anew. A holdout
    level that training lacks adds nothing. Null is a level like any other.
    """
    spark = rows.sparkSession
    schema = "factor string, level string, n bigint, effect double, rmse_without double, lambda double, rmse double"
    met = materialize(_meetings(rows, factors, target, mu))
    known = met.filter(F.col("training") & (F.col("a") == F.col("b"))).select("a.factor", "a.level", "n").limit(MAX_LEVELS + 1).collect()
    if len(known) > MAX_LEVELS:
        raise ValueError(f"the factors have more than {MAX_LEVELS} levels")
    held = rows.filter(~F.col("training")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.pow(F.col(target) - F.lit(mu), 2)).alias("squares")).first()
    if not known or not held["n"]:
        return spark.createDataFrame([], schema)
    known.sort(key=lambda r: (r["factor"], r["level"] is not None, r["level"] or ""))
    place = {(r["factor"], r["level"]): i for i, r in enumerate(known)}
    grams, sums = np.zeros((2, len(known), len(known))), np.zeros((2, len(known)))
    # At most one entry for every two of the levels counted above, and for holdout levels beside them.
    for r in met.toLocalIterator():
        i, j = (place.get((x["factor"], x["level"])) for x in (r["a"], r["b"]))
        if i is not None and j is not None:
            side = int(r["training"])
            grams[side, i, j] = grams[side, j, i] = r["n"]
            if i == j:
                sums[side, i] = r["residual"]
    apart, gram = grams

    def error(effects: np.ndarray) -> np.ndarray:
        left = held["squares"] - 2 * sums[0] @ effects + np.sum(effects * (apart @ effects), axis=0)
        return np.sqrt(np.maximum(left, 0) / held["n"])

    values, directions = np.linalg.eigh(gram)
    errors = error(directions @ ((directions.T @ sums[1])[:, None] / (np.maximum(values, 0)[:, None] + PENALTIES)))
    penalty = float(PENALTIES[np.argmin(errors)])

    def fitted(chosen: np.ndarray) -> np.ndarray:
        effects = np.zeros(len(known))
        effects[chosen] = np.linalg.solve(gram[np.ix_(chosen, chosen)] + penalty * np.eye(len(chosen)), sums[1][chosen])
        return effects

    owner = np.array([r["factor"] for r in known])
    effects = fitted(np.arange(len(known)))
    without = [float(error(fitted(np.flatnonzero(owner != i)))) for i in range(len(factors))]
    names, rmse = list(factors), float(error(effects))
    out = [(names[r["factor"]], r["level"], r["n"], float(e), without[r["factor"]], penalty, rmse) for r, e in zip(known, effects)]
    return spark.createDataFrame(out, schema)
