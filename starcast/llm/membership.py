"""A bitmap of fixed size that tells which 64-bit keys can be skipped before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """Mark two bits for each key of a column, in 2 MB whatever their number. Bits may be shared with other keys."""
    places = F.explode(F.array(F.pmod(F.col(column), F.lit(BITS)), F.pmod(F.shiftright(column, 24), F.lit(BITS)))).alias("place")
    marked = keys.filter(F.col(column).isNotNull()).select(places)
    words = marked.groupBy((F.col("place") / 64).cast("int").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow()
    out = np.zeros(BITS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def maybe_in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are certainly not marked."""
    found = np.ones(len(keys), bool)
    for shift in (0, 24):
        place = (keys.view(np.uint64) >> np.uint64(shift)) & np.uint64(BITS - 1)
        found &= (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    return found
