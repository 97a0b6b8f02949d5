"""Reconciling the export manifest with the files actually received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = "missing"
UNLISTED = "unlisted"
UNKNOWN = "unknown"
MISMATCH = "mismatch"
OK = "ok"


def reconcile_manifest(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file seen in either table, with its status.

    Status, first rule that applies: 'missing' (listed, no lines), 'unlisted'
    (lines, no entry), 'unknown' (no declared count), 'mismatch' (declared count
    differs from the data lines received), else 'ok'. Data lines are lines
    after line 1, blank ones included.
    """
    listed = manifest.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("listed_times"),
        F.first("file_name").alias("file_name"),
        F.first("declared_rows").alias("declared_rows"),
    )
    received = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(F.col("line_no") > 1).alias("actual_rows")
    )
    both = listed.join(received, "file_id", "full_outer")
    has_lines = F.coalesce(F.col("_lines"), F.lit(0)) > 0
    listed_times = F.coalesce(F.col("listed_times"), F.lit(0)).cast("bigint")
    status = (
        F.when((listed_times > 0) & ~has_lines, F.lit(MISSING))
        .when(listed_times == 0, F.lit(UNLISTED))
        .when(F.col("declared_rows").isNull(), F.lit(UNKNOWN))
        .when(F.col("declared_rows") != F.col("actual_rows"), F.lit(MISMATCH))
        .otherwise(F.lit(OK))
    )
    return both.select(
        "file_id",
        "file_name",
        F.col("declared_rows").cast("bigint").alias("declared_rows"),
        F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint").alias("actual_rows"),
        listed_times.alias("listed_times"),
        status.alias("status"),
    )


def files_to_rerequest(reconciled: DataFrame) -> DataFrame:
    """Files that never arrived or arrived with a different row count than declared."""
    return reconciled.filter(F.col("status").isin(MISSING, MISMATCH))
