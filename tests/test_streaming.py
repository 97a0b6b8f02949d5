"""Streams read files one per trigger, stop, resume on the same checkpoint, and end equal to batch."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from starcast.operators.clean import clean_catalog
from starcast.sources.export_csv import parse_export_lines
from starcast.plans import stream_queries
from starcast.streaming import jobs
from starcast.streaming.keyed_table import KeyedTable
from tests.listings import listing_rows

T0 = datetime.datetime(2026, 3, 1)


def _rows():
    # Made-up listings: repeats, an exact copy, a late record, a smaller row id arriving last,
    # a null app, a malformed and an unrated row.
    def rec(row_id, app, rating, hours, **kw):
        return {"row_id": row_id, "app": app, "rating": rating, "scraped_at": T0 + datetime.timedelta(hours=hours), **kw}

    first = [rec(10, "A", "4.0", 10), rec(11, "B", "3.0", 11), rec(12, "A", "5.0", 12), rec(13, None, "4.5", 13)]
    second = [rec(14, "C", "NaN", 14), rec(15, "D", "4.0", 15, type="NaN"), rec(12, "A", "5.0", 12), rec(16, "B", "2.0", 40)]
    third = [rec(5, "A", "3.5", 30 - 24 * 5), rec(17, None, "4.0", 41), rec(18, "B", "x", 42, category="GAMES")]
    return [first, second, third]


def _write_files(spark, folder, groups):
    for i, g in enumerate(groups):
        listing_rows(spark, g).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _stream(spark, src):
    return spark.readStream.schema(jobs.LISTING_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)


def _run(job, spark, src, out):
    job(_stream(spark, src), out, os.path.join(out, "_checkpoint")).awaitTermination()


def test_streams_resume_and_match_batch(spark):
    base = tempfile.mkdtemp(prefix="starcast-stream-")
    src, out = os.path.join(base, "src"), os.path.join(base, "out")
    groups = _rows()
    _write_files(spark, src, groups[:2])
    for job in (jobs.clean_catalog, jobs.latest_listing, jobs.repeated_app_alerts, jobs.category_daily_ratings):
        _run(job, spark, src, os.path.join(out, job.__name__))
    listing_rows(spark, groups[2]).coalesce(1).write.parquet(os.path.join(src, "part2"))
    for job in (jobs.clean_catalog, jobs.latest_listing, jobs.repeated_app_alerts, jobs.category_daily_ratings):
        _run(job, spark, src, os.path.join(out, job.__name__))

    every = listing_rows(spark, [r for g in groups for r in g])
    clean = jobs.clean_table(os.path.join(out, "clean_catalog")).read(spark)
    want = clean_catalog(every)
    assert clean.select(*want.columns).exceptAll(want).count() == 0 and clean.count() == want.count() == 3
    assert {r.app: r.row_id for r in clean.collect()} == {"A": 5, "B": 11, None: 13}

    latest = {r.app: r.row_id for r in jobs.latest_table(os.path.join(out, "latest_listing")).read(spark).collect()}
    assert latest == {"A": 12, "B": 18, None: 17, "C": 14, "D": 15}

    rep = {r.app: (r.records, r.first_row_id, r.second_row_id) for r in jobs.repeated_apps(spark, os.path.join(out, "repeated_app_alerts")).collect()}
    alerts = spark.read.parquet(os.path.join(out, "repeated_app_alerts", "alerts")).select("app").collect()
    assert sorted(r.app or "" for r in alerts) == ["", "A", "B"]
    assert rep == {"A": (3, 5, 10), "B": (3, 11, 16), None: (2, 13, 17)}

    daily = jobs.daily_table(os.path.join(out, "category_daily_ratings")).read(spark)
    tools = {r.day: (r.listings, r.rated) for r in daily.filter(F.col("category") == "TOOLS").collect()}
    assert tools == {datetime.date(2026, 3, 1): (6, 5), datetime.date(2026, 2, 25): (1, 1), datetime.date(2026, 3, 2): (2, 2)}


def test_line_stream_matches_batch(spark, data_root):
    base = tempfile.mkdtemp(prefix="starcast-lines-")
    lines = spark.read.parquet(os.path.join(data_root, "odd", "listing_lines.parquet"))
    src = os.path.join(base, "src")
    lines.filter("file_id % 2 = 0").write.parquet(os.path.join(src, "a"))
    lines.filter("file_id % 2 = 1").write.parquet(os.path.join(src, "b"))
    out = os.path.join(base, "out")
    stream = spark.readStream.schema(jobs.LINE_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 2).parquet(src)
    jobs.ingest_lines(stream, out, os.path.join(out, "_checkpoint")).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "records")).select(*jobs.RECORD_COLUMNS)
    want = parse_export_lines(lines).select(*jobs.RECORD_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_replayed_batch_repeats_its_alerts(spark):
    base = tempfile.mkdtemp(prefix="starcast-replay-")
    first = spark.createDataFrame([("A", 3), ("A", 1), ("B", 2), (None, 9)], "app string, row_id long")
    second = spark.createDataFrame([("A", 0), ("A", 3), ("B", 7), ("B", 2), ("C", 4)], "app string, row_id long")
    jobs.alert_batch(first, base, 0)
    for _ in range(2):  # the second batch is delivered again after a stop
        jobs.alert_batch(second, base, 1)
        alerts = {r.app: r.batch for r in spark.read.parquet(f"{base}/alerts").collect()}
        assert alerts == {"A": 0, "B": 1}
        got = {r.app: (r.records, r.first_row_id, r.second_row_id) for r in jobs.repeated_apps(spark, base).collect()}
        assert got == {"A": (3, 0, 1), "B": (2, 2, 7)}

    latest = KeyedTable(f"{base}/latest", ["app"], ["t", "row_id"], "max")
    rows = spark.createDataFrame([("A", 5, 2), ("A", 6, 1), ("B", 1, 1)], "app string, row_id long, t long")
    for _ in range(2):
        latest.upsert(rows, 0)
    assert {r.app: r.row_id for r in latest.read(spark).collect()} == {"A": 5, "B": 1}


def test_queries_read_tables_of_one_or_many_files(spark):
    base = tempfile.mkdtemp(prefix="starcast-many-")
    every = listing_rows(spark, [r for g in _rows() for r in g])
    every.repartition(3).write.parquet(os.path.join(base, "app_listings.parquet"))
    got = stream_queries.stream_latest_listing(spark, base)
    assert {r.app: r.row_id for r in got.collect()} == {"A": 12, "B": 18, None: 17, "C": 14, "D": 15}
    # The second record of this app comes two months after the first.
    late = listing_rows(spark, [{"row_id": 1, "app": "L", "scraped_at": T0}, {"row_id": 2, "app": "M", "scraped_at": T0 + datetime.timedelta(days=60)}])
    folder = tempfile.mkdtemp(prefix="starcast-late-")
    late.coalesce(1).write.parquet(os.path.join(folder, "app_listings.parquet"))
    again = listing_rows(spark, [{"row_id": 0, "app": "M", "scraped_at": T0}])
    again.coalesce(1).write.mode("append").parquet(os.path.join(folder, "app_listings.parquet"))
    assert [tuple(r) for r in stream_queries.stream_repeated_app_alerts(spark, folder).collect()] == [("M", 2, 0, 2)]
