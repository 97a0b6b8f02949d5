"""Streaming jobs over the listing and export-line tables.

Every job writes through ``foreachBatch`` to a folder named by the batch id and
reads only what earlier batches left, so a batch delivered again writes the same
rows again. With the query checkpoint this gives results with no loss and no
duplicates across a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from starcast.functions.numbers import parse_number
from starcast.operators.clean import MALFORMED, UNRATED, malformed, parse_fields, rated
from starcast.sources.export_csv import ingest_rejects, parse_export_lines
from starcast.sources.listings import LISTING_COLUMNS, SOURCE_FIELDS
from starcast.streaming.keyed_table import KeyedTable, read_batches, write_batch

LISTING_SCHEMA = StructType(
    [StructField("row_id", LongType())]
    + [StructField(f, StringType()) for f in SOURCE_FIELDS]
    + [StructField("scraped_at", TimestampType())]
)
LINE_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("line_no", LongType()), StructField("line", StringType())]
)
REVIEW_SCHEMA = StructType(
    [StructField("review_id", LongType()), StructField("user_id", LongType()), StructField("app", StringType())]
    + [StructField("stars", LongType()), StructField("reviewed_at", TimestampType())]
)
RECORD_COLUMNS = ["file_id", "line_no", *SOURCE_FIELDS, "n_fields"]
# Records arrive at most this late in crawl time; state older than this is dropped.
LATENESS = "21 days"


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """The parquet table at ``path``, one file or a folder of files, read as a stream as files appear."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The source takes a plain path for a folder; a pattern that fits only this path also admits a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _start(df: DataFrame, write, checkpoint: str, available_now: bool, mode: str = "update") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def ingest_lines(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse export lines as they arrive; append records and quarantine bad field counts.

    Output: ``out/records`` and ``out/rejects``, one ``batch=<id>`` folder per micro-batch.
    """
    records = parse_export_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*RECORD_COLUMNS), f"{out}/records", batch_id)
        write_batch(ingest_rejects(batch), f"{out}/rejects", batch_id)

    return _start(records, write, checkpoint, available_now, "append")


def clean_table(out: str) -> KeyedTable:
    """Where ``clean_catalog`` keeps the catalog."""
    return KeyedTable(f"{out}/clean", ["app"], ["row_id"], "min")


def clean_catalog(listings: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the clean catalog current: per app, the well-formed rated row with the smallest row_id.

    A smaller row_id arriving late replaces the stored row. Dropped rows go to
    ``out/quarantine``; ``clean_table`` reads the catalog.
    """
    reason = F.when(malformed(), F.lit(MALFORMED)).when(~rated(), F.lit(UNRATED))
    tagged = listings.withColumn("reason", reason)
    table = clean_table(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter(F.col("reason").isNotNull()), f"{out}/quarantine", batch_id)
        good = parse_fields(batch.filter(F.col("reason").isNull()).select(*LISTING_COLUMNS))
        table.upsert(good, batch_id)
        batch.unpersist()

    return _start(tagged, write, checkpoint, available_now, "append")


def latest_table(out: str) -> KeyedTable:
    """Where ``latest_listing`` keeps the records."""
    return KeyedTable(f"{out}/latest", ["app"], ["scraped_at", "row_id"], "max")


def latest_listing(listings: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each app's most recently crawled record (ties by larger row_id); ``latest_table`` reads them."""
    cols = ["app", "row_id", "scraped_at", "category", "rating", "reviews", "installs"]
    table = latest_table(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select(*cols), batch_id)

    return _start(listings.select(*cols), write, checkpoint, available_now, "append")


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_table(out: str) -> KeyedTable:
    """Where ``category_daily_ratings`` keeps its groups; counts only grow, so the largest one wins."""
    return KeyedTable(f"{out}/daily", ["category", "day"], ["listings", "rated"], "max")


def category_daily_ratings(
    listings: DataFrame, out: str, checkpoint: str, available_now: bool = True, lateness: str = LATENESS
) -> StreamingQuery:
    """Per category and UTC crawl day: distinct listings, rated ones and their mean rating.

    Copies share row_id and crawl time, so deduplicating on both lets the
    watermark retire old keys. ``daily_table`` reads the latest state of each group.
    """
    r = parse_number("rating")
    usable = r.isNotNull() & ~F.isnan(r) & (r <= F.lit(5.0))
    deduped = listings.withWatermark("scraped_at", lateness).dropDuplicates(["row_id", "scraped_at"])
    daily = deduped.groupBy("category", F.window("scraped_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(usable).alias("rated"),
        F.avg(F.when(usable, r)).alias("mean_rating"),
    )
    daily = daily.select("category", _utc_day(F.col("w.start")).alias("day"), "listings", "rated", "mean_rating")
    table = daily_table(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    return _start(daily, write, checkpoint, available_now, "update")


def score_table(out: str) -> KeyedTable:
    """Where ``app_scores`` keeps the scores; the latest batch that touched an app has its current one."""
    return KeyedTable(f"{out}/scores", ["app"], ["scored_in"], "max")


def app_scores(reviews: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every app's user score current: of each user and app only the latest star rating counts.

    ``out/ratings`` holds the rating of each user and app, so reviews may come
    in any order and however late. Each batch scores the apps it rates anew;
    ``score_table`` reads the scores.
    """
    ratings = KeyedTable(f"{out}/ratings", ["user_id", "app"], ["reviewed_at", "review_id"], "max")
    table = score_table(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ratings.upsert(batch, batch_id)
        rated = ratings.read(batch.sparkSession).join(batch.select("app").distinct(), "app", "left_semi")
        scores = rated.groupBy("app").agg(
            F.count(F.lit(1)).alias("raters"),
            F.avg("stars").alias("score"),
            F.count_if(F.col("stars") <= 2).alias("low"),
            F.max("reviewed_at").alias("last_rated_at"),
        )
        table.upsert(scores.withColumn("scored_in", F.lit(batch_id).cast("bigint")), batch_id)
        batch.unpersist()

    return _start(reviews.filter(F.col("stars").between(1, 5)), write, checkpoint, available_now, "append")


def alert_batch(batch: DataFrame, out: str, batch_id: int) -> None:
    """Store a batch's new records and alert the apps whose second distinct record is among them.

    A record is new if no earlier batch stored its app and row id, however old
    it is. Only rows of the batch's apps are taken from the stored records.
    """
    spark = batch.sparkSession
    records = batch.select("app", "row_id").distinct()
    stored = read_batches(spark, f"{out}/records", before=batch_id)
    if stored is None:
        stored = spark.createDataFrame([], records.schema)
    same_app = F.col("s.app").eqNullSafe(F.col("r.app"))
    new = records.alias("r").join(stored.alias("s"), same_app & F.col("s.row_id").eqNullSafe(F.col("r.row_id")), "left_anti").persist()
    apps = new.select("app").distinct()
    before = stored.alias("s").join(apps.alias("r"), same_app, "left_semi").withColumn("known", F.lit(1))
    counted = before.unionByName(new.withColumn("known", F.lit(0))).groupBy("app").agg(F.count("*").alias("records"), F.sum("known").alias("known"), F.min("row_id").alias("first_row_id"))
    crossed = counted.filter("known < 2 and records >= 2")
    # Apps that cross had at most one record before, so their second smallest id is in the batch or is that record.
    both = before.unionByName(new.withColumn("known", F.lit(0))).alias("s").join(crossed.alias("r"), same_app & (F.col("s.row_id") > F.col("r.first_row_id")))
    alerts = both.groupBy("r.app", "r.records", "r.first_row_id").agg(F.min("s.row_id").alias("second_row_id"))
    write_batch(alerts, f"{out}/alerts", batch_id)
    write_batch(new, f"{out}/records", batch_id)
    new.unpersist()


def repeated_app_alerts(listings: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Flag apps when their second distinct record arrives, however late.

    ``out/records`` holds the app and row id of every record seen, ``out/alerts``
    the apps that each batch brought to a second record.
    """
    return _start(listings.select("app", "row_id"), lambda batch, batch_id: alert_batch(batch, out, batch_id), checkpoint, available_now, "append")


def repeated_apps(spark: SparkSession, out: str) -> DataFrame | None:
    """Apps with at least two distinct records, with their number and two smallest row ids; None before the first batch."""
    records = read_batches(spark, f"{out}/records")
    if records is None:
        return None
    firsts = records.groupBy("app").agg(F.count("*").alias("records"), F.min("row_id").alias("first_row_id")).filter("records >= 2")
    later = records.alias("s").join(firsts.alias("r"), F.col("s.app").eqNullSafe(F.col("r.app")) & (F.col("s.row_id") > F.col("r.first_row_id")))
    return later.groupBy("r.app", "r.records", "r.first_row_id").agg(F.min("s.row_id").alias("second_row_id"))
