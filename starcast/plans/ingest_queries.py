"""Named queries over raw export files: ingest, rejects, manifest checks and the full run.

Each takes a session and a data folder holding ``listing_lines.parquet`` and
``export_files.parquet``; ``csv_folder_scoring`` takes a folder of CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import clean as cleaning
from starcast.operators.evaluate import leaderboard
from starcast.operators.ordering import ordinal
from starcast.plans.study import TARGET, CatalogStudy
from starcast.plans.tables import write_table
from starcast.session import materialize, output_dir
from starcast.sources.export_csv import ingest_rejects as rejects_of, parse_export_lines
from starcast.sources.export_files import read_export_lines
from starcast.sources.listings import LISTING_COLUMNS, SOURCE_FIELDS, read_table
from starcast.sources.manifest import files_to_rerequest, reconcile_manifest

RECORD_COLUMNS = ["file_id", "line_no", *SOURCE_FIELDS, "n_fields"]


def ingest(lines: DataFrame, root: str) -> DataFrame:
    """Parse every export line, write the raw catalog and the quarantine of bad field counts.

    Parsing is one pass over the lines without a shuffle, so each table parses them for itself.
    """
    records = parse_export_lines(lines)
    write_table(rejects_of(records), f"{root}/ingest_rejects")
    return write_table(records.select(*RECORD_COLUMNS), f"{root}/raw_catalog")


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records parsed from the raw CSV lines of every export file."""
    return ingest(read_table(spark, data_dir, "listing_lines"), output_dir(spark, data_dir, "catalog_ingest"))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV records whose field count does not match the 13-column header."""
    return rejects_of(parse_export_lines(read_table(spark, data_dir, "listing_lines")))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries against files received; writes the files to re-request."""
    out = reconcile_manifest(read_table(spark, data_dir, "export_files"), read_table(spark, data_dir, "listing_lines"))
    out = materialize(out)
    write_table(files_to_rerequest(out), output_dir(spark, data_dir, "manifest_reconciliation/rerequest"))
    return out


def records_as_listings(records: DataFrame) -> DataFrame:
    """Ingested records in the listing layout: row_id by (file_id, line_no), no crawl time, and the file_id."""
    numbered = ordinal(records, [F.col("file_id").asc(), F.col("line_no").asc()], name="row_id")
    return numbered.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        *SOURCE_FIELDS,
        F.lit(None).cast("timestamp").alias("scraped_at"),
        "file_id",
    ).select(*LISTING_COLUMNS, "file_id")


def run_study(lines: DataFrame, root: str) -> tuple[DataFrame, CatalogStudy, DataFrame]:
    """Ingest, clean, split, tune and score export lines, writing every table under ``root``.

    Returns the numbered listings, their study and the scored catalog.
    """
    listings = write_table(records_as_listings(ingest(lines, root)), f"{root}/listings")
    study = CatalogStudy(listings, clean_path=f"{root}/clean")
    write_table(cleaning.quarantine(listings), f"{root}/quarantine")
    study.write_sides(f"{root}/split")
    write_table(study.tuning.table(), f"{root}/tuned_lambdas")
    scored = study.refit.transform(study.clean.select("row_id", "app", *study.factors, TARGET))
    return listings, study, write_table(scored, f"{root}/scored")


def catalog_rating_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw export lines to the model leaderboard, writing every intermediate table."""
    root = output_dir(spark, data_dir, "catalog_rating_run")
    _, study, _ = run_study(read_table(spark, data_dir, "listing_lines"), root)
    board = leaderboard(study.holdout, study.plain, study.tuned, TARGET)
    return write_table(board, f"{root}/leaderboard").select(
        F.col("step").cast("int").alias("step"), "method", "rmse"
    )


def csv_folder_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """From a folder of CSV export files to a predicted rating for every clean app.

    Files are named by their number (``12.csv``); records are numbered from 1 by
    file number, then by place in the file. Writes the same tables as
    ``catalog_rating_run``.
    """
    number = F.regexp_extract("file_path", r"([0-9]+)[.]csv\z", 1).cast("bigint")
    lines = read_export_lines(spark, f"{folder.rstrip('/')}/*.csv").withColumn("file_id", number)
    listings, _, scored = run_study(lines, output_dir(spark, folder, "csv_folder_scoring"))
    files = listings.select("row_id", F.concat("file_id", F.lit(".csv")).alias("file_name"))
    return scored.join(files, "row_id").select("file_name", "row_id", "app", "category", "installs", "genres", TARGET, "prediction")
