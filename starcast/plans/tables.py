"""Writing result tables into the folder of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new parquet table at ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
