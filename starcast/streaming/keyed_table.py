"""A parquet table kept current by key, for streaming upserts without a table format.

Each micro-batch adds one folder with its own rows and never touches another,
so what a batch writes follows its size, a stop in the middle harms nothing
stored before, and a batch delivered again replaces exactly its own folder.
Reading picks one row per key by a fixed order: smallest row id, latest crawl
time or largest count.

Now and then the table is compacted: the current rows are written as a snapshot,
and later reads need only the newest one and the batches after it. A snapshot
counts once a mark names it, which is written last, so a stop on the way leaves
the one before in use.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.session import run_token

COMPACT_EVERY = 20
"""Batches between two snapshots."""


def _read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_batches(spark: SparkSession, path: str, before: int | None = None, after: int = -1) -> DataFrame | None:
    """All rows written to ``path`` (by batches between the given ones), or None if no batch wrote there yet."""
    rows = None if before == 0 else _read_if_there(spark, path)
    if rows is None:
        return None
    wanted = F.col("batch") > after if before is None else (F.col("batch") > after) & (F.col("batch") < before)
    return rows.filter(wanted).drop("batch")


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one batch, in place of those an interrupted delivery of it left."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


class KeyedTable:
    """A table at ``path`` holding one row per value of ``keys`` (null is a key value).

    Of several rows with a key, the one with the smallest (``pick="min"``) or
    largest values in ``order`` counts.
    """

    def __init__(self, path: str, keys: list[str], order: list[str], pick: str = "min", compact_every: int = COMPACT_EVERY):
        self.path, self.keys, self.order, self.pick, self.compact_every = path, keys, order, pick, compact_every

    def _winners(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.keys]
        fields = [*self.order, *[c for c in others if c not in self.order]]
        choose = F.min if self.pick == "min" else F.max
        best = rows.groupBy(*self.keys).agg(choose(F.struct(*fields)).alias("_w"))
        return best.select(*[c if c in self.keys else F.col(f"_w.{c}").alias(c) for c in rows.columns])

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch, at most one per key, and compact the table when it is time."""
        write_batch(self._winners(batch), self.path, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id)

    def compact(self, spark: SparkSession, through: int) -> None:
        """Store the current rows, of batches up to ``through``, as the snapshot that reads start from."""
        name = f"{through}-{run_token()}"
        self.read(spark).write.parquet(f"{self.path}-snapshots/{name}")
        mark = spark.range(1).select(F.lit(through).cast("bigint").alias("through"), F.lit(name).alias("name"))
        mark.coalesce(1).write.mode("append").parquet(f"{self.path}-marks")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current row of every key, or None before the first batch."""
        marks = _read_if_there(spark, f"{self.path}-marks")
        newest = marks.orderBy(F.desc("through"), "name").first() if marks is not None else None
        if newest is None:
            rows = read_batches(spark, self.path)
            return None if rows is None else self._winners(rows)
        snapshot = spark.read.parquet(f"{self.path}-snapshots/{newest['name']}")
        return self._winners(snapshot.unionByName(read_batches(spark, self.path, after=newest["through"])))
