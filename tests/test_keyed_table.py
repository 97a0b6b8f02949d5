"""Compaction of keyed tables: same rows, fewer files to read, and nothing lost by a stop on the way."""

import datetime

import pytest
from pyspark.sql import functions as F

from starcast.streaming import jobs
from starcast.streaming.keyed_table import KeyedTable, read_batches


def batch(spark, i):
    return spark.createDataFrame([(k, i * 10 + k, f"b{i}") for k in range(i % 4, 6)], "key long, version long, text string")


def as_map(df):
    return {r.key: (r.version, r.text) for r in df.collect()}


def test_compacted_table_reads_the_same_from_few_files(spark, tmp_path):
    plain = KeyedTable(f"{tmp_path}/plain", ["key"], ["version"], "max", compact_every=1000)
    small = KeyedTable(f"{tmp_path}/small", ["key"], ["version"], "max", compact_every=3)
    for i in range(8):
        for table in (plain, small):
            table.upsert(batch(spark, i).coalesce(1), i)
        assert as_map(small.read(spark)) == as_map(plain.read(spark))
    assert any("/small-snapshots/5-" in f for f in small.read(spark).inputFiles())
    later = read_batches(spark, f"{tmp_path}/small", after=5)
    assert {r.text for r in later.collect()} == {"b6", "b7"}, "only these are read beside the snapshot"
    small.upsert(batch(spark, 7), 7)
    assert as_map(small.read(spark)) == as_map(plain.read(spark)), "a batch delivered again changes nothing"


def test_a_stop_during_compaction_leaves_the_last_snapshot_in_use(spark, tmp_path, monkeypatch):
    table = KeyedTable(f"{tmp_path}/t", ["key"], ["version"], "max", compact_every=2)
    for i in range(3):
        table.upsert(batch(spark, i), i)
    names = iter(["stopped"])
    monkeypatch.setattr("starcast.streaming.keyed_table.run_token", lambda: next(names))
    monkeypatch.setattr(type(spark), "range", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):  # after the snapshot, before its mark
        table.upsert(batch(spark, 3), 3)
    monkeypatch.undo()
    want = {k: (v, t) for i in range(4) for k, v, t in [tuple(r) for r in batch(spark, i).collect()]}
    assert as_map(table.read(spark)) == want
    table.upsert(batch(spark, 3), 3)
    assert as_map(table.read(spark)) == want


def test_app_scores_after_late_ratings_and_a_restart(spark, tmp_path):
    day = datetime.datetime(2026, 2, 1)

    def reviews(rows):
        made_up = [(i, u, a, s, day + datetime.timedelta(days=d)) for i, u, a, s, d in rows]
        spark.createDataFrame(made_up, jobs.REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/reviews")

    def run():
        stream = spark.readStream.schema(jobs.REVIEW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/reviews")
        jobs.app_scores(stream, f"{tmp_path}/out", f"{tmp_path}/check").awaitTermination()
        return {r.app: (r.raters, r.score, r.low, r.last_rated_at) for r in jobs.score_table(f"{tmp_path}/out").read(spark).collect()}

    reviews([(1, 1, "a", 5, 3), (2, 2, "a", 2, 4), (3, 1, "b", 4, 1), (4, 1, "b", None, 9)])
    assert run() == {"a": (2, 3.5, 1, day + datetime.timedelta(days=4)), "b": (1, 4.0, 0, day + datetime.timedelta(days=1))}
    reviews([(5, 1, "a", 1, 2), (6, 2, "a", 4, 5), (2, 2, "a", 2, 4), (7, 3, "b", 0, 9)])
    reviews([(8, 1, "a", 3, 3)])
    assert run() == {"a": (2, 3.5, 0, day + datetime.timedelta(days=5)), "b": (1, 4.0, 0, day + datetime.timedelta(days=1))}
