"""Global row numbering without a single-partition window.

``row_number()`` over a window with no partition moves every row into one
task. Instead rows are range-partitioned on the sort key (sampling balances
the partitions even when one key value is very common, as long as the full
key is unique), sorted inside each partition, and numbered there; a table of
per-partition counts, one row per partition, gives each partition its offset.
The numbered rows are materialized once so both uses see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.session import materialize

_LOW_BITS = (1 << 33) - 1


def ordinal(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name`` = 1..n in ``order``, which must be a strict total order."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialized once: recomputing would resample the range bounds from rows
    # whose order inside shuffle partitions is not fixed, moving rows between
    # partitions, so counts and ids would no longer line up.
    ranged = materialize(
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    # One row per partition, so the broadcast is bounded by the partition count.
    out = ranged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return out.withColumn(name, F.col("_offset") + local + F.lit(1)).drop("_mid", "_pid", "_offset")
