"""The statistics behind the catalog's charts: distributions, histograms, smoothed curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from starcast.functions.stats import chart_bin_center
from starcast.session import materialize

CURVE_SCHEMA = StructType(
    [StructField("index", IntegerType()), StructField("x0", DoubleType()), StructField("fit", DoubleType())]
)


def rating_distribution(clean: DataFrame, max_rating: float = 5.0) -> DataFrame:
    """Apps per rating value, for ratings up to ``max_rating``."""
    r = F.col("rating")
    return clean.filter(r.isNotNull() & ~F.isnan(r) & (r <= max_rating)).groupBy("rating").agg(
        F.count(F.lit(1)).alias("count")
    )


def installs_distribution(clean: DataFrame, min_apps: int = 100) -> DataFrame:
    """Apps per install tier, for tiers holding more than ``min_apps`` apps."""
    counts = clean.groupBy("installs").agg(F.count(F.lit(1)).alias("count"))
    return counts.filter(F.col("count") > min_apps)


def range_by_group(clean: DataFrame, key: str = "category", value: str = "installs") -> DataFrame:
    """Lowest and highest ``value`` per group (null when the group has none)."""
    return clean.groupBy(key).agg(F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}"))


def chart_histogram(values: DataFrame, x: str, bins: int) -> DataFrame:
    """Histogram with ``bins`` bins of width (max - min) / (bins - 1), centered on multiples of it.

    Right-closed bins: a value lands in bin ``ceil(x / w - 0.5)``. With zero
    width every value lands in one bin centered at the value.
    """
    lo_hi = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).collect()[0]
    if lo_hi is None or lo_hi["lo"] is None:
        return values.select(F.col(x).cast("double").alias("bin_center"), F.lit(0).cast("bigint").alias("count")).limit(0)
    width = (float(lo_hi["hi"]) - float(lo_hi["lo"])) / (bins - 1)
    center = chart_bin_center(F.col(x).cast("double"), width)
    return values.filter(F.col(x).isNotNull()).groupBy(center.alias("bin_center")).agg(F.count(F.lit(1)).alias("count"))


def group_size_histogram(df: DataFrame, key: str, bins: int = 30) -> DataFrame:
    """Histogram of log10 group sizes of ``key`` (null a group)."""
    sizes = df.groupBy(key).agg(F.log10(F.count(F.lit(1)).cast("double")).alias("x"))
    return chart_histogram(sizes, "x", bins)


def _qth_distance(grid: DataFrame, q: float, spread: float, buckets: int = 1024) -> DataFrame:
    """Per evaluation index, the smallest distance ``_d`` whose cumulative multiplicity reaches q.

    Distances are first counted in ``buckets`` equal-width bands per index (an
    aggregation); only the rows of the band where the running total crosses q
    are then sorted, so the window sees a small fraction of the rows.
    """
    width = spread / buckets if spread > 0 else 1.0
    banded = grid.withColumn("_band", F.least(F.floor(F.col("_d") / F.lit(width)), F.lit(buckets)).cast("int"))
    bands = banded.groupBy("index", "_band").agg(F.sum("_m").alias("_bm"))
    upto = Window.partitionBy("index").orderBy("_band").rowsBetween(Window.unboundedPreceding, 0)
    bands = bands.withColumn("_cum", F.sum("_bm").over(upto)).withColumn("_before", F.col("_cum") - F.col("_bm"))
    # At most n_eval rows: the first band per index where the running total reaches q.
    crossing = (
        bands.filter(F.col("_cum") >= q)
        .groupBy("index")
        .agg(F.min(F.struct("_band", "_before")).alias("_c"))
        .select("index", F.col("_c._band").alias("_band"), F.col("_c._before").alias("_before"))
    )
    inside = banded.join(F.broadcast(crossing), ["index", "_band"])
    nearest = Window.partitionBy("index").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    return (
        inside.withColumn("_run", F.col("_before") + F.sum("_m").over(nearest))
        .filter(F.col("_run") >= q)
        .groupBy("index")
        .agg(F.min("_d").alias("_h"))
    )


def local_quadratic(
    points: DataFrame,
    x: str,
    y: str,
    weight: str | None = None,
    n_eval: int = 80,
    span: float = 0.75,
) -> DataFrame:
    """Local quadratic regression (LOESS) of ``y`` on ``x``, evaluated at ``n_eval`` points.

    ``weight`` gives each point's multiplicity, so rows can be pre-aggregated to
    distinct (x, y) pairs before this runs. At each evaluation point x0 the
    bandwidth h is the distance to the q-th nearest point, q = floor(span * N)
    but at least 1; tricube weights (1 - (|x - x0| / h)^3)^3 apply inside h.
    The fit is the value at x0 of the weighted least-squares quadratic, null
    when fewer than three distinct x have positive weight.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    # Points sharing an x add up: the fit needs, per distinct x, the total
    # multiplicity and the multiplicity-weighted sum of y.
    pts = (
        points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(F.col(x).cast("double").alias("_x"))
        .agg(F.sum(w).alias("_m"), F.sum(w * F.col(y).cast("double")).alias("_my"))
    )
    pts = materialize(pts)
    stats = pts.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"), F.sum("_m").alias("n")).collect()[0]
    spark = points.sparkSession
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], CURVE_SCHEMA)
    lo, hi, total = float(stats["lo"]), float(stats["hi"]), float(stats["n"])
    q = max(1, int(span * total))
    count = 1 if lo == hi else n_eval
    step = (hi - lo) / (n_eval - 1)
    index = F.explode(F.sequence(F.lit(1), F.lit(count))).alias("index")
    x0 = F.when(F.col("index") == n_eval, F.lit(hi)).otherwise(F.lit(lo) + (F.col("index") - 1) * F.lit(step))
    grid = pts.select("*", index).withColumn("x0", x0).withColumn("_d", F.abs(F.col("_x") - F.col("x0")))
    bandwidth = _qth_distance(grid, q, hi - lo)
    # At most n_eval rows.
    local = grid.join(F.broadcast(bandwidth), "index")
    u = F.try_divide(F.col("_d"), F.col("_h"))
    tricube = F.when(F.col("_d") < F.col("_h"), F.pow(1 - F.pow(u, 3), 3)).otherwise(F.lit(0.0))
    v = F.try_divide(F.col("_x") - F.col("x0"), F.col("_h"))
    local = local.withColumn("_w", tricube).withColumn("_v", v)
    sums = [F.sum(F.col("_w") * F.col("_m") * F.pow(F.col("_v"), k)).alias(f"s{k}") for k in range(5)]
    sums += [F.sum(F.col("_w") * F.col("_my") * F.pow(F.col("_v"), k)).alias(f"t{k}") for k in range(3)]
    support = F.count_if(F.col("_w") > 0).alias("support")
    agg = local.groupBy("index", "x0").agg(*sums, support)
    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"t{k}") for k in range(3))
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s2 * s3) + s2 * (s1 * s3 - s2 * s2)
    num = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    fit = F.when(F.col("support") >= 3, F.try_divide(num, det))
    return agg.select(F.col("index").cast("int").alias("index"), F.col("x0").cast("double").alias("x0"), fit.cast("double").alias("fit"))
