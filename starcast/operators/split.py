"""Reproducible stratified holdout split with coverage repair.

The target is cut at its 0/25/50/75/100% quantiles (equal breaks merged);
stratum k holds values above break k up to break k+1, the lowest break
belonging to stratum 1. Each stratum of n rows gives ceil(fraction * n)
candidates: the rows with the smallest hex MD5 of ``"<seed>:<row_id>"``, ties
by row_id. A candidate whose category, installs or genres level occurs in no
non-candidate row moves back to training, so every holdout level is seen in
training.

Ranking inside a stratum with one window would put a whole stratum on one
task. Instead rows are bucketed by a hash prefix; the small table of counts
per (stratum, bucket) gives running totals, so whole buckets are decided at
once and only the one boundary bucket of each stratum is ranked row by row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.operators.quantiles import exact_quantiles
from starcast.session import materialize, materialize_counted, store

FACTORS = ("category", "installs", "genres")
QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
HOLDOUT = "holdout"
TRAINING = "training"


def rating_breaks(df: DataFrame, target: str = "rating") -> list[float]:
    """Exact quantile breaks of ``target`` (linear interpolation), equal ones merged."""
    merged: list[float] = []
    for v in exact_quantiles(df, target, QUANTILES):
        if not merged or v != merged[-1]:
            merged.append(float(v))
    return merged


def stratum_of(target: Column, breaks: list[float]) -> Column:
    """Stratum number (from 1) of a target value for merged ascending breaks."""
    if len(breaks) <= 2:
        return F.lit(1)
    expr = None
    for k, upper in enumerate(breaks[1:-1], start=1):
        expr = F.when(target <= F.lit(upper), F.lit(k)) if expr is None else expr.when(target <= F.lit(upper), F.lit(k))
    return expr.otherwise(F.lit(len(breaks) - 1))


def quota(n: Column, fraction: float) -> Column:
    """ceil(fraction * n) in exact decimal arithmetic, so 0.1 * 30 is 3, not 4."""
    frac = F.lit(Decimal(str(fraction))).cast("decimal(12,8)")
    return F.ceil(n.cast("decimal(20,0)") * frac).cast("bigint")


def draw_candidates(
    rows: DataFrame, key: str, seed: int, fraction: float, prefix_len: int = 4
) -> DataFrame:
    """Flag ``candidate`` on rows that already carry ``stratum``."""
    hashed = rows.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))).withColumn(
        "_b", F.substring("_h", 1, prefix_len)
    )
    buckets = hashed.groupBy("stratum", "_b").agg(F.count(F.lit(1)).alias("_c"))
    in_stratum = Window.partitionBy("stratum")
    before = in_stratum.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        buckets.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
        .withColumn("_quota", quota(F.sum("_c").over(in_stratum), fraction))
        .withColumn("_take", F.greatest(F.lit(0), F.least(F.col("_c"), F.col("_quota") - F.col("_before"))))
        .select("stratum", "_b", "_c", "_take")
    )
    # At most (strata x 16^prefix_len) rows, so broadcasting it is bounded;
    # materialized so that both branches below read it instead of recounting.
    buckets = materialize(buckets)
    joined = hashed.join(F.broadcast(buckets), ["stratum", "_b"])
    whole = joined.filter((F.col("_take") == 0) | (F.col("_take") == F.col("_c"))).withColumn(
        "candidate", F.col("_take") > 0
    )
    boundary = joined.filter((F.col("_take") > 0) & (F.col("_take") < F.col("_c")))
    rank = F.row_number().over(Window.partitionBy("stratum", "_b").orderBy("_h", key))
    ranked = boundary.withColumn("candidate", rank <= F.col("_take"))
    return whole.unionByName(ranked).drop("_h", "_b", "_c", "_take")


def holdout_split(
    clean: DataFrame,
    target: str = "rating",
    factors: tuple[str, ...] = FACTORS,
    fraction: float = 0.1,
    seed: int = 1,
    key: str = "row_id",
    breaks: list[float] | None = None,
) -> DataFrame:
    """Clean rows plus ``stratum``, ``side`` ('holdout'/'training') and ``moved``; materialized.

    ``breaks`` may pass already computed ``rating_breaks``.
    """
    breaks = rating_breaks(clean, target) if breaks is None else breaks
    rows = clean.withColumn("stratum", stratum_of(F.col(target), breaks))
    drawn = store(draw_candidates(rows, key, seed, fraction))
    # Rows outside the candidate set, per level of every factor, in one long table.
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors])
    )
    levels, n_levels = materialize_counted(
        drawn.select(pairs.alias("p"), "candidate")
        .groupBy(F.col("p.factor").alias("factor"), F.col("p.level").alias("level"))
        .agg(F.count_if(~F.col("candidate")).alias("_seen"))
    )
    # Only candidates can move back, so only they are joined with the levels.
    unseen = F.lit(False)
    out = drawn.filter("candidate")
    for f in factors:
        seen = levels.filter(F.col("factor") == f).select(F.col("level").alias(f"_lv_{f}"), F.col("_seen").alias(f"_seen_{f}"))
        out = out.withColumn(f"_lv_{f}", F.col(f).cast("string"))
        out = lookup_join(out, seen, [f"_lv_{f}"], "left", n_levels)
        unseen = unseen | (F.col(f"_seen_{f}") == 0)
    out = out.withColumn("moved", unseen).drop(*[f"_seen_{f}" for f in factors], *[f"_lv_{f}" for f in factors])
    out = out.unionByName(drawn.filter("not candidate").withColumn("moved", F.lit(False)))
    side = F.when(F.col("candidate") & ~F.col("moved"), F.lit(HOLDOUT)).otherwise(F.lit(TRAINING))
    return store(out.withColumn("side", side).drop("candidate"))


def split_strata(split: DataFrame, breaks: list[float], fraction: float = 0.1) -> DataFrame:
    """Per stratum: its breaks, size, candidates drawn, moved back and kept in the holdout."""
    bounds = F.array(*[F.lit(float(b)) for b in breaks]) if breaks else F.array().cast("array<double>")
    last = F.lit(max(len(breaks), 1))
    return (
        split.groupBy("stratum")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("moved")).alias("moved"),
            F.count_if(F.col("side") == HOLDOUT).alias("holdout"),
        )
        .withColumn("lower", F.element_at(bounds, F.col("stratum")))
        .withColumn("upper", F.element_at(bounds, F.least(F.col("stratum") + 1, last)))
        .withColumn("candidates", quota(F.col("n"), fraction))
        .select("stratum", "lower", "upper", "n", "candidates", "moved", "holdout")
    )
