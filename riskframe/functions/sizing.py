"""Broadcast only what is proven small.

Dimension tables (currencies, countries, monthly rates) are tiny, but a
broadcast must never be decided by assumption: the row count is checked with
a bounded job (``limit(n + 1).count()`` reads at most ``n + 1`` rows), and a
side over the bound is left to Catalyst/AQE, which falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold. 2M short rows stay well below the default
# 8 GB broadcast ceiling and the driver's memory.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the side is proven small, else return it unchanged."""
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def small_flags(*dfs: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> list[bool]:
    """For each DataFrame, whether it holds at most ``max_rows`` rows; one job for all."""
    if not dfs:
        return []
    probes = [df.limit(max_rows + 1).select(F.lit(i).alias("_side")) for i, df in enumerate(dfs)]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    counts = {r["_side"]: r["count"] for r in union.groupBy("_side").count().collect()}
    return [counts.get(i, 0) <= max_rows for i in range(len(dfs))]
