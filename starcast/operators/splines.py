"""A smooth curve with a confidence band: a penalized natural cubic spline.

The spline is given by its values at ten knots. Between two knots it is a cubic
polynomial, so all that the fit needs from the data are sums of powers for each
of the nine intervals: one aggregation, whatever the number of rows. The small
equations are solved in long decimals, since knots can lie very close together.
"""

from __future__ import annotations

from decimal import Decimal, localcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.quantiles import exact_quantiles

KNOTS = 10
POINTS = 80
DIGITS = 80
BAND = Decimal("1.96")

Matrix = list[list[Decimal]]


def _product(a: Matrix, b: Matrix) -> Matrix:
    columns = list(zip(*b))
    return [[sum((x * y for x, y in zip(row, column)), Decimal(0)) for column in columns] for row in a]


def _solve(a: Matrix, b: Matrix) -> Matrix:
    """The matrix X with A X = B, by elimination with the largest pivot."""
    rows, n = [[*x, *y] for x, y in zip(a, b)], len(a)
    for k in range(n):
        best = max(range(k, n), key=lambda i: abs(rows[i][k]))
        rows[k], rows[best] = rows[best], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i in range(n):
            if i != k and rows[i][k]:
                rows[i] = [x - rows[i][k] * y for x, y in zip(rows[i], rows[k])]
    return [row[n:] for row in rows]


class NaturalSpline:
    """Natural cubic splines on ascending knots, as linear functions of their values there."""

    def __init__(self, knots: list[Decimal]):
        n = len(knots)
        self.knots, self.widths = knots, [b - a for a, b in zip(knots, knots[1:])]
        h, zero = self.widths, Decimal(0)
        bend = [[zero] * n for _ in range(n - 2)]
        band = [[zero] * (n - 2) for _ in range(n - 2)]
        for i in range(n - 2):
            bend[i][i], bend[i][i + 1], bend[i][i + 2] = 1 / h[i], -1 / h[i] - 1 / h[i + 1], 1 / h[i + 1]
            band[i][i] = (h[i] + h[i + 1]) / 3
            if i + 1 < n - 2:
                band[i][i + 1] = band[i + 1][i] = h[i + 1] / 6
        inner = _solve(band, bend)
        self.second = [[zero] * n, *inner, [zero] * n]
        """Second derivatives at the knots, per value at each knot."""
        self.penalty = _product([list(column) for column in zip(*bend)], inner)
        """Gives the integral of the squared second derivative."""

    def piece(self, i: int) -> Matrix:
        """For interval i and each knot's value, the coefficients of 1, t, t^2 and t^3, t running from 0 to 1."""
        n, w = len(self.knots), self.widths[i] ** 2 / 6
        left, right = self.second[i], self.second[i + 1]
        unit = [[Decimal(k == i), Decimal(k == i + 1)] for k in range(n)]
        return [[a, b - a - w * (2 * p + q), 3 * w * p, w * (q - p)] for (a, b), p, q in zip(unit, left, right)]


def _interval(x: Decimal, knots: list[Decimal]) -> int:
    return sum(k <= x for k in knots[1:-1])


def smooth_band(df: DataFrame, x: str, y: str) -> DataFrame:
    """The curve of ``y`` against ``x`` at 80 even points with its 95% band: index, x0, fit, lower, upper.

    The penalty is the one of 41 powers of ten with the smallest generalized
    cross-validation error. Rows with a null are ignored; fewer than ten
    distinct ``x`` give no curve.
    """
    spark = df.sparkSession
    schema = "index int, x0 double, fit double, lower double, upper double"
    points = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    distinct = points.select("x").distinct()
    if distinct.limit(KNOTS).count() < KNOTS:
        return spark.createDataFrame([], schema)
    places = exact_quantiles(distinct, "x", [i / (KNOTS - 1) for i in range(KNOTS)])
    inner = F.array(*[F.lit(p) for p in places[1:-1]])
    at = points.withColumn("i", F.size(F.filter(inner, lambda k: k <= F.col("x"))))
    start, width = (F.element_at(F.array(*[F.lit(v) for v in values]), F.col("i") + 1) for values in (places[:-1], [b - a for a, b in zip(places, places[1:])]))
    at = at.withColumn("t", (F.col("x") - start) / width)
    powers = [F.sum(F.pow("t", F.lit(k))).alias(f"t{k}") for k in range(7)]
    weighted = [F.sum(F.pow("t", F.lit(k)) * F.col("y")).alias(f"y{k}") for k in range(4)]
    sums = at.groupBy("i").agg(*powers, *weighted, F.sum(F.col("y") * F.col("y")).alias("yy")).collect()

    with localcontext() as context:
        context.prec = DIGITS
        low, span = Decimal(places[0]), Decimal(places[-1]) - Decimal(places[0])
        spline = NaturalSpline([(Decimal(p) - low) / span for p in places])
        n = Decimal(sum(round(s["t0"]) for s in sums))
        gram, target = [[Decimal(0)] * KNOTS for _ in range(KNOTS)], [[Decimal(0)] for _ in range(KNOTS)]
        for s in sums:
            piece = spline.piece(s["i"])
            moments = [[Decimal(s[f"t{j + k}"]) for k in range(4)] for j in range(4)]
            own = _product(_product(piece, moments), [list(c) for c in zip(*piece)])
            gram = [[a + b for a, b in zip(*rows)] for rows in zip(gram, own)]
            right = _product(piece, [[Decimal(s[f"y{k}"])] for k in range(4)])
            target = [[a[0] + b[0]] for a, b in zip(target, right)]
        squares = sum(Decimal(s["yy"]) for s in sums)
        identity = [[Decimal(i == j) for j in range(KNOTS)] for i in range(KNOTS)]
        best = None
        for k in range(41):
            p = Decimal(10) ** (Decimal(-k) / 2)
            inverse = _solve([[g + n * p * s for g, s in zip(*rows)] for rows in zip(gram, spline.penalty)], identity)
            c = _product(inverse, target)
            shrunk = _product(inverse, gram)
            free = n - sum(shrunk[i][i] for i in range(KNOTS))
            fitted = _product(gram, c)
            left = squares - sum(v[0] * (2 * t[0] - g[0]) for v, t, g in zip(c, target, fitted))
            if free > 0 and (best is None or left / free**2 < best[0]):
                best = (left / free**2, c, inverse, max(left, Decimal(0)) / free)
        if best is None:
            return spark.createDataFrame([], schema)
        _, c, inverse, variance = best
        rows = []
        for index in range(POINTS):
            share = Decimal(index) / (POINTS - 1)
            i = _interval(share, spline.knots)
            t = (share - spline.knots[i]) / spline.widths[i]
            basis = _product(spline.piece(i), [[Decimal(1)], [t], [t * t], [t * t * t]])
            fit = sum(b[0] * v[0] for b, v in zip(basis, c))
            half = BAND * (variance * sum(b[0] * v[0] for b, v in zip(basis, _product(inverse, basis)))).sqrt()
            rows.append((index + 1, float(low + share * span), float(fit), float(fit - half), float(fit + half)))
    return spark.createDataFrame(rows, schema)
