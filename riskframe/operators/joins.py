"""Joins of the payments to account-level tables that survive a hot account.

When the account-side table is proven small it is broadcast. Otherwise the
keys holding more than ``hot_threshold`` payment rows are found with a
key-only count (a bounded list), their rows are joined map-side against a
broadcast of just those keys' account rows, and only the remaining rows go
through the shuffle join - which then holds no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sizing import DEFAULT_MAX_BROADCAST_ROWS, row_count_at_most
from riskframe.operators.quantiles import hot_keys

HOT_JOIN_ROWS = 5_000_000


def join_splitting_hot_keys(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "left",
    hot_threshold: int = HOT_JOIN_ROWS,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    known_small: bool | None = None,
) -> DataFrame:
    """``big`` joined to ``small`` on ``big_key == small_key`` (``how`` is
    left, inner, left_semi or left_anti); ``small`` should hold few rows per key.

    ``known_small`` passes a size check the caller already made.
    """
    if known_small is None:
        known_small = row_count_at_most(small, max_broadcast_rows)
    if known_small:
        return big.join(F.broadcast(small), big[big_key] == small[small_key], how)
    if big.isStreaming:
        # A micro-batch stream cannot be counted ahead; join each batch as is.
        return big.join(small, big[big_key] == small[small_key], how)
    hot = hot_keys(big.select(big_key), [big_key], hot_threshold)
    if hot is None:
        return big.join(small, big[big_key] == small[small_key], how)
    hot_list = F.broadcast(hot.select(F.col(big_key).alias("_hot_key")))
    big_hot = big.join(hot_list, big[big_key] == hot_list["_hot_key"], "left_semi")
    big_rest = big.join(hot_list, big[big_key] == hot_list["_hot_key"], "left_anti")
    small_hot = F.broadcast(small.join(hot_list, small[small_key] == hot_list["_hot_key"], "left_semi"))
    joined_hot = big_hot.join(small_hot, big_hot[big_key] == small_hot[small_key], how)
    joined_rest = big_rest.join(small, big_rest[big_key] == small[small_key], how)
    return joined_hot.unionByName(joined_rest)
