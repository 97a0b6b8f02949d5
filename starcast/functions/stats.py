"""Aggregate and scalar expressions used by the model and the charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rmse(label: Column | str, prediction: Column | str) -> Column:
    """Root mean squared error; null when any prediction (or label) is null.

    Spark's ``avg`` skips nulls, which would hide unscored rows, so the
    aggregate checks for them explicitly.
    """
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    err = y - p
    return F.when(F.count_if(err.isNull()) > 0, F.lit(None).cast("double")).otherwise(
        F.sqrt(F.avg(err * err))
    )


def mean_or_null(c: Column) -> Column:
    """Mean that is null as soon as one value is null."""
    return F.when(F.count_if(c.isNull()) > 0, F.lit(None).cast("double")).otherwise(F.avg(c))


def chart_bin_center(x: Column, width: Column | float) -> Column:
    """Center of the histogram bin holding ``x`` for bins of ``width`` centered on multiples of it.

    Bins are right-closed: the index is ``ceil(x / width - 0.5)``. A zero width
    puts every value in one bin centered at the value itself.
    """
    w = width if isinstance(width, Column) else F.lit(float(width))
    return F.when(w == 0, x).otherwise(F.ceil(x / w - F.lit(0.5)).cast("double") * w)


def round_half_even_exact(x: Column, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, ties to even, judged on the double's exact binary value.

    Rounding the shortest decimal text of a double (as ``bround`` does) treats
    a stored 4.35, really 4.3499999999999996..., as a tie and rounds it up.
    Here t = x * 10^digits is computed with its exact rounding error e
    (Dekker's two-product; 10^digits splits exactly), so t + e is compared with
    the half-way point without error.
    """
    scale = float(10**digits)
    p = x * F.lit(scale)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    e = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    k = F.floor(p).cast("double")
    half = k + F.lit(0.5)
    up = (p > half) | ((p == half) & (e > 0)) | ((p == half) & (e == 0) & (F.pmod(k, F.lit(2.0)) == 1))
    r = F.when(p == k, p).when(up, k + 1).otherwise(k)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(r / F.lit(scale))
