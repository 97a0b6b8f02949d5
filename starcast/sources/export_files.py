"""Reading catalog export files from storage as numbered text lines.

Spark's text source reads each file split in order but carries no line
numbers. The number of a line is rebuilt from where its split starts in the
file and its position inside the split: splits of one file are ordered by
their starting byte, the rows of earlier splits are counted, and the
position inside a split comes from a row id that grows by one per row. The
rows with their ids are stored once so every later use sees the same
numbering. Lines are split on newline only, so a trailing carriage return
stays on the line, as the line parser expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.session import store


def read_export_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_id, file_path, line_no, line) for every line of the files, line_no from 1.

    ``file_id`` is a 64-bit hash of the file path, so no step ranks all files.
    """
    raw = store(
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    splits = raw.groupBy("file_path", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "_block", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    numbered = lookup_join(raw, splits, ["file_path", "_block"], "left")
    return numbered.select(
        F.xxhash64("file_path").alias("file_id"),
        "file_path",
        (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).alias("line_no"),
        "line",
    )
