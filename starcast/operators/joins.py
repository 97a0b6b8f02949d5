"""Lookup joins of small per-level tables onto large row tables.

Model factors are low-cardinality columns with heavy hitters (one category can
hold a large share of all rows), so a shuffle join on them would put a hot
level's rows in one task. The lookup side is broadcast when its row count is
under a bound; past the bound the join falls back to a shuffle join, which
adaptive execution splits when a partition is skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    lookup_rows: int | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``lookup`` (unique per key) onto ``rows`` where keys are equal, null equal to null.

    ``lookup_rows`` is the known size of ``lookup``; when omitted it is counted.
    """
    renamed = lookup.select(
        *[F.col(k).alias(f"_lk_{k}") for k in keys], *[c for c in lookup.columns if c not in keys]
    )
    cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(renamed[f"_lk_{k}"]) for k in keys])
    size = lookup_rows if lookup_rows is not None else lookup.count()
    side = F.broadcast(renamed) if size <= max_broadcast_rows else renamed
    out = rows.join(side, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_lk_{k}" for k in keys])
