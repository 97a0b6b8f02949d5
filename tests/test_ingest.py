"""CSV line parsing against Python's csv module, and manifest reconciliation."""

import csv
import datetime
import io
import os

from pyspark.sql import functions as F

from starcast.sources.export_csv import parse_export_lines
from starcast.sources.listings import SOURCE_FIELDS
from starcast.sources.manifest import reconcile_manifest

HEADER = "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver"


def test_quoted_and_short_lines(spark):
    # Made-up export lines for the test.
    lines = [
        (1, 1, "\ufeff" + HEADER + "\r"),
        (1, 2, '"A ""x"", y",ART,4.1,159,2.0M,"10,000+",Free,0,Everyone,Art,"May 1, 2018",1.0,4.1 and up\r'),
        (1, 3, "C,1.9,19,3.0M"),
        (1, 4, ""),
        (1, 5, "D,TOOLS,,12,1M,10+,Free,0,Teen,Tools,x,1,4.0 and up,"),
        (2, 2, "E,TOOLS,4.0,1,1M,10+,Free,0,Teen,Tools,y,1,4.0 and up"),
    ]
    df = spark.createDataFrame(lines, "file_id long, line_no long, line string")
    out = {(r.file_id, r.line_no): r for r in parse_export_lines(df).collect()}
    assert set(out) == {(1, 2), (1, 3), (1, 5), (2, 2)}
    a = out[(1, 2)]
    assert a.app == 'A "x", y' and a.installs == "10,000+" and a.last_updated == "May 1, 2018"
    assert a.android_ver == "4.1 and up" and a.n_fields == 13
    c = out[(1, 3)]
    assert (c.app, c.category, c.rating, c.reviews, c.size, c.n_fields) == ("C", "1.9", "19", "3.0M", None, 4)
    d = out[(1, 5)]
    assert d.rating is None and d.n_fields == 14 and d.android_ver == "4.0 and up"


def test_matches_python_csv_on_export_lines(spark, data_root):
    path = os.path.join(data_root, "odd", "listing_lines.parquet")
    lines = spark.read.parquet(path)
    got = {(r.file_id, r.line_no): r for r in parse_export_lines(lines).collect()}
    n = 0
    for r in lines.filter("line_no > 1").collect():
        text = r.line.removeprefix("\ufeff").removesuffix("\r")
        if text == "":
            assert (r.file_id, r.line_no) not in got
            continue
        fields = next(csv.reader(io.StringIO(text)))
        rec = got[(r.file_id, r.line_no)]
        assert rec.n_fields == len(fields)
        for name, value in zip(SOURCE_FIELDS, fields):
            assert (rec[name] or "") == value
        n += 1
    assert n > 0


def test_manifest_status(spark):
    t = datetime.datetime(2026, 1, 1)
    manifest = spark.createDataFrame(
        [(1, "a.csv", t, 2, "utf-8"), (1, "a.csv", t, 2, "utf-8"), (2, "b.csv", t, 5, None), (3, "c.csv", t, None, "utf-8"), (4, "d.csv", t, 1, "utf-8")],
        "file_id long, file_name string, exported_at timestamp, declared_rows long, encoding string",
    )
    lines = spark.createDataFrame(
        [(1, 1, "h"), (1, 2, "x"), (1, 3, ""), (2, 1, "h"), (3, 1, "h"), (5, 1, "h"), (5, 2, "y")],
        "file_id long, line_no long, line string",
    )
    out = {r.file_id: (r.status, r.listed_times, r.actual_rows) for r in reconcile_manifest(manifest, lines).collect()}
    assert out == {1: ("ok", 2, 2), 2: ("mismatch", 1, 0), 3: ("unknown", 1, 0), 4: ("missing", 1, 0), 5: ("unlisted", 0, 1)}


def test_export_files_are_numbered_in_file_order(spark, scratch):
    from starcast.sources.export_files import read_export_lines

    folder = os.path.join(scratch, "exports")
    os.makedirs(folder, exist_ok=True)
    # Made-up export files: one with a byte-order mark and CRLF endings, one with a blank line.
    files = {
        "a.csv": ["\ufeff" + HEADER + "\r"] + [f"app{i},TOOLS,4.{i % 10},{i},1M,10+,Free,0,Teen,Tools,x,1,4.0 and up\r" for i in range(60)],
        "b.csv": [HEADER, "z,GAMES,3.0,5,2M,\"1,000+\",Paid,$1.99,Teen,Arcade,y,2,5.0 and up", ""] + [f"b{i},GAMES,3.5,1,1M,10+,Free,0,Teen,Arcade,y,1,4.0 and up" for i in range(40)],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_export_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_path), {})[r.line_no] = r.line
    for name, lines in files.items():
        # The text source drops a byte-order mark at the start of a file.
        want = {i + 1: line.removeprefix("\ufeff") for i, line in enumerate(lines)}
        assert by_file[name] == want
    records = parse_export_lines(read_export_lines(spark, folder))
    assert records.count() == 60 + 41
    assert records.filter(F.col("installs") == "1,000+").first().price == "$1.99"


def test_rating_run_equals_leaderboard_of_numbered_records(spark, data_root, scratch):
    from starcast.plans.ingest_queries import catalog_rating_run
    from starcast.plans.model_queries import model_leaderboard
    from starcast.sources.listings import LISTING_COLUMNS

    odd = os.path.join(data_root, "odd")
    records = parse_export_lines(spark.read.parquet(os.path.join(odd, "listing_lines.parquet"))).collect()
    records.sort(key=lambda r: (r.file_id, r.line_no))
    rows = [(i + 1, *[r[f] for f in SOURCE_FIELDS], None) for i, r in enumerate(records)]
    schema = ", ".join(f"{c} {'bigint' if c == 'row_id' else 'timestamp' if c == 'scraped_at' else 'string'}" for c in LISTING_COLUMNS)
    folder = os.path.join(scratch, "numbered")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "app_listings.parquet"))
    want = {r.step: r.rmse for r in model_leaderboard(spark, folder).collect()}
    got = {r.step: r.rmse for r in catalog_rating_run(spark, odd).collect()}
    assert sorted(got) == list(range(1, 8))
    for step, value in want.items():
        assert (value is None and got[step] is None) or abs(got[step] - value) < 1e-12


def test_long_and_badly_quoted_fields(spark):
    from starcast.sources.export_csv import split_fields

    # Made-up lines: very long quoted fields, quotes in mid-field, a quote that is never closed, empty and missing fields.
    long_text, doubled = "x, " * 30_000, '""' * 20_000
    lines = [f'"{long_text}",b', f'"{doubled}",b', '"a,b"c,d', '"a,b', '"",,z']
    got = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, x string").select("i", split_fields(F.col("x")).alias("f"))
    want = [[long_text, "b"], ['"' * 20_000, "b"], ['"a,b"c', "d"], ['"a,b'], ["", None, "z"]]
    assert [r.f for r in got.orderBy("i").collect()] == want
