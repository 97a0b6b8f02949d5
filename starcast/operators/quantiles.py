"""Exact quantiles of a column in bounded memory.

A column with few distinct values is counted by value. Otherwise the range that
must hold each wanted rank is cut into equal steps again and again: one pass
counts the rows of every step and finds its least and greatest value, until
both are the same. Neither a task nor the driver ever holds more than the steps.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_VALUES = 10_000
"""Distinct values that are counted one by one."""
STEPS = 4096


def _pick(counts: list[tuple], ranks: list[int]) -> dict[int, tuple]:
    """For each rank (from 0) the entry (value, count, ...) that holds it and the number of rows before that entry."""
    out, before, wanted = {}, 0, sorted(ranks)
    for entry in sorted(counts):
        while wanted and wanted[0] < before + entry[1]:
            out[wanted.pop(0)] = (entry, before)
        before += entry[1]
    return out


def values_at(df: DataFrame, column: str, ranks: list[int], low: float, high: float, steps: int = STEPS) -> dict[int, float]:
    """The values at ranks (from 0) of a column without nulls whose values lie between ``low`` and ``high``."""
    x = F.col(column)
    found: dict[int, float] = {}
    ranges = {rank: (low, high, 0) for rank in set(ranks)}
    while ranges:
        # Two ranks have the same range or ranges apart, so a row counts for one range at most.
        distinct = sorted(set(ranges.values()))
        number, step = F.lit(None).cast("int"), F.lit(None).cast("int")
        for i, (a, b, _) in enumerate(distinct):
            inside = x.between(a, b)
            number = F.when(inside, F.lit(i)).otherwise(number)
            width = F.floor((x - F.lit(a)) / F.lit((b - a) or 1.0) * steps)
            step = F.when(inside, F.least(width, F.lit(steps - 1)).cast("int")).otherwise(step)
        counted = df.select(x, number.alias("_range"), step.alias("_step")).filter("_range is not null")
        rows = counted.groupBy("_range", "_step").agg(F.count(F.lit(1)).alias("n"), F.min(x).alias("low"), F.max(x).alias("high")).collect()
        for i, (a, b, before) in enumerate(distinct):
            own = [r - before for r, held in ranges.items() if held == (a, b, before)]
            for rank, ((_, _, least, most), skipped) in _pick([(r["_step"], r["n"], r["low"], r["high"]) for r in rows if r["_range"] == i], own).items():
                if least == most:
                    found[rank + before] = least
                    del ranges[rank + before]
                else:
                    ranges[rank + before] = (least, most, before + skipped)
    return found


def exact_quantiles(df: DataFrame, column: str, probabilities: list[float], max_values: int = MAX_VALUES) -> list[float]:
    """Quantiles with linear interpolation between neighbours; nulls and NaN do not count, and no value gives no quantile."""
    values = df.select(F.col(column).cast("double").alias(column)).filter(F.col(column).isNotNull() & ~F.isnan(column))
    counts = [tuple(r) for r in values.groupBy(column).count().limit(max_values + 1).collect()]
    if not counts:
        return []
    few = len(counts) <= max_values
    ends = None if few else values.agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).first()
    n = sum(c for _, c in counts) if few else ends["n"]
    places = [(n - 1) * p for p in probabilities]
    ranks = [r for at in places for r in (math.floor(at), math.ceil(at))]
    if few:
        at_rank = {rank: entry[0] for rank, (entry, _) in _pick(counts, list(set(ranks))).items()}
    else:
        at_rank = values_at(values, column, ranks, ends["low"], ends["high"])

    def between(at: float) -> float:
        low, high = at_rank[math.floor(at)], at_rank[math.ceil(at)]
        return low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high

    return [between(at) for at in places]
