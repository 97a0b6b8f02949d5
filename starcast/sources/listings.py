"""Reading the raw catalog.

The catalog keeps every source field as text, exactly as crawled; parsing to
numbers happens in cleaning, where a dirty cell becomes null instead of
failing the whole read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The thirteen source fields of a catalog record, in export-file column order.
SOURCE_FIELDS = [
    "app",
    "category",
    "rating",
    "reviews",
    "size",
    "installs",
    "type",
    "price",
    "content_rating",
    "genres",
    "last_updated",
    "current_ver",
    "android_ver",
]
# Stored listing columns: file position, the source fields, and the crawl time.
LISTING_COLUMNS = ["row_id", *SOURCE_FIELDS, "scraped_at"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table ``name`` of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def listings_path(data_dir: str) -> str:
    """Where a data folder keeps its raw listing table."""
    return os.path.join(data_dir, "app_listings.parquet")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listing table (``app_listings``) of a data folder."""
    return read_table(spark, data_dir, "app_listings")
