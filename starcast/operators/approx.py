"""Bounded-memory summaries for very large catalogs: quantiles and frequent keys."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from starcast.session import materialize

QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def approx_quantiles(df: DataFrame, column: str, probs: list[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """(p, value) for each probability; rank error at most 1/accuracy, ends exact."""
    est = df.agg(
        F.percentile_approx(column, probs, accuracy).alias("q"),
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
    )
    rows = [
        F.struct(
            F.lit(float(p)).alias("p"),
            (F.col("lo") if p == 0 else F.col("hi") if p == 1 else F.col("q")[i]).cast("double").alias("value"),
        )
        for i, p in enumerate(probs)
    ]
    return est.select(F.inline(F.array(*rows)))


SUMMARY_SCHEMA = StructType(
    [StructField("key", StringType()), StructField("count", LongType()), StructField("is_total", BooleanType())]
)


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary over Arrow batches of one string column ``key``.

    Keeps at most ``capacity`` counters; each count is a lower bound that falls
    short of the true count by at most (partition rows) / (capacity + 1).
    Nulls are counted exactly on a counter of their own.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, int] = {}
        nulls = 0
        rows = 0
        for batch in batches:
            col = batch.column(0)
            rows += len(col)
            nulls += col.null_count
            vc = col.drop_null().value_counts()
            for value, n in zip(vc.field(0).to_pylist(), vc.field(1).to_pylist()):
                counters[value] = counters.get(value, 0) + n
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: c - cut for k, c in counters.items() if c > cut}
        keys = list(counters) + [None, None]
        counts = list(counters.values()) + [nulls, rows]
        totals = [False] * len(counters) + [False, True]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array(counts, pa.int64()), pa.array(totals, pa.bool_())],
            schema=pa.schema([("key", pa.string()), ("count", pa.int64()), ("is_total", pa.bool_())]),
        )

    return summarize


def frequent_keys(df: DataFrame, key: str, phi: float = 0.001) -> DataFrame:
    """Keys holding at least ``phi`` of all rows, found with per-partition Misra-Gries summaries.

    With 20/phi counters per partition, the summed lower-bound estimate of a
    key misses its true count by at most 0.05 * phi * n. Keeping estimates of at
    least 0.95 * phi * n returns every key with phi * n rows and none with
    fewer than 0.95 * phi * n. Only the summaries, at most 20/phi rows per
    partition, are shuffled.
    """
    capacity = int(round(20 / phi))
    summaries = df.select(F.col(key).cast("string").alias("key")).mapInArrow(_misra_gries(capacity), SUMMARY_SCHEMA)
    merged = materialize(summaries.groupBy("key", "is_total").agg(F.sum("count").alias("estimate")))
    total = merged.filter(F.col("is_total")).agg(F.sum("estimate")).collect()[0][0] or 0
    threshold = 0.95 * phi * total
    keep = ~F.col("is_total") & (F.col("estimate") > 0) & (F.col("estimate") >= F.lit(threshold))
    return merged.filter(keep).select(
        F.col("key").alias(key), F.col("estimate").cast("bigint").alias("estimate")
    )
