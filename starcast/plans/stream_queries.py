"""Named streaming queries: each runs its stream over a data folder to the end and returns the table.

Every run uses a fresh output folder (with its stream checkpoint) under the
session's output location, so the result reflects the whole input; the jobs
in ``starcast.streaming.jobs`` resume from a kept checkpoint when reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.session import output_dir
from starcast.sources.listings import LISTING_COLUMNS
from starcast.streaming import jobs
from starcast.streaming.keyed_table import read_batches

# Result schemas, used when a stream saw no rows and so wrote no table.
RECORDS = (
    "file_id bigint, line_no bigint, app string, category string, rating string, reviews string, size string, "
    "installs string, type string, price string, content_rating string, genres string, last_updated string, "
    "current_ver string, android_ver string, n_fields int"
)
CLEAN = (
    "row_id bigint, app string, category string, rating double, reviews bigint, size string, installs bigint, "
    "type string, price string, content_rating string, genres string, last_updated string, current_ver string, "
    "android_ver string, scraped_at timestamp"
)
DAILY = "category string, day date, listings bigint, rated bigint, mean_rating double"
LATEST = "app string, row_id bigint, scraped_at timestamp, category string, rating string, reviews string, installs string"
SCORES = "app string, raters bigint, score double, low bigint, last_rated_at timestamp"
REPEATED = "app string, records bigint, first_row_id bigint, second_row_id bigint"


def _result(spark: SparkSession, rows: DataFrame | None, schema: str, columns: list[str] | None = None) -> DataFrame:
    """The rows of a stream's table; a stream over an empty table has no batches and gives no rows."""
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select(*columns) if columns else rows


def _run_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_dir(spark, data_dir, name)


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.table_stream(spark, f"{data_dir}/app_listings.parquet", jobs.LISTING_SCHEMA)


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines parsed as they arrive; equals the batch ingest once all have arrived."""
    out = _run_folder(spark, data_dir, "stream_ingest_lines")
    lines = jobs.table_stream(spark, f"{data_dir}/listing_lines.parquet", jobs.LINE_SCHEMA)
    jobs.ingest_lines(lines, out, f"{out}/_checkpoint").awaitTermination()
    return _result(spark, read_batches(spark, f"{out}/records"), RECORDS, jobs.RECORD_COLUMNS)


def stream_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalog kept current by app as listings stream in."""
    out = _run_folder(spark, data_dir, "stream_clean_catalog")
    jobs.clean_catalog(_listings(spark, data_dir), out, f"{out}/_checkpoint").awaitTermination()
    return _result(spark, jobs.clean_table(out).read(spark), CLEAN, LISTING_COLUMNS)


def stream_category_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and mean rating per category and crawl day, late records included."""
    out = _run_folder(spark, data_dir, "stream_category_daily_ratings")
    jobs.category_daily_ratings(_listings(spark, data_dir), out, f"{out}/_checkpoint").awaitTermination()
    return _result(spark, jobs.daily_table(out).read(spark), DAILY, ["category", "day", "listings", "rated", "mean_rating"])


def stream_latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's most recently crawled record, merged as records stream in."""
    out = _run_folder(spark, data_dir, "stream_latest_listing")
    jobs.latest_listing(_listings(spark, data_dir), out, f"{out}/_checkpoint").awaitTermination()
    return _result(spark, jobs.latest_table(out).read(spark), LATEST, ["app", "row_id", "scraped_at", "category", "rating", "reviews", "installs"])


def stream_repeated_app_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps listed at least twice, with record count and two smallest row ids."""
    out = _run_folder(spark, data_dir, "stream_repeated_app_alerts")
    jobs.repeated_app_alerts(_listings(spark, data_dir), out, f"{out}/_checkpoint").awaitTermination()
    return _result(spark, jobs.repeated_apps(spark, out), REPEATED)


def stream_app_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters and mean stars of every app, kept current as reviews stream in; each user's latest rating counts."""
    out = _run_folder(spark, data_dir, "stream_app_scores")
    reviews = jobs.table_stream(spark, f"{data_dir}/app_reviews.parquet", jobs.REVIEW_SCHEMA)
    jobs.app_scores(reviews, out, f"{out}/_checkpoint").awaitTermination()
    return _result(spark, jobs.score_table(out).read(spark), SCORES, ["app", "raters", "score", "low", "last_rated_at"])
