"""Combinations of payment traits that fraudsters show far more often than other accounts.

A combination can only be frequent among fraudsters if each of its values is. So the frequent
single values are found first, all others are blanked, and the payments of an account shrink to
the few different rows that are left. Other accounts are counted only for the combinations that
are frequent among fraudsters. An account has its rows in one task, which tells how many accounts
match each combination; pairs of accounts and combinations are never written down. The lists of
frequent values and combinations do not grow with the accounts, only with what one of them uses.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sizing import broadcast_if_small
from riskframe.session import stored

TRAITS = ("currency", "state", "merchant_category", "merchant_country", "entry_method", "type", "source")
#: Values that a pattern may fix, hundredths of the fraudsters that must match it, and how many times their share must be that of others.
MOST_TRAITS, SUPPORT_PERCENT, LEAST_LIFT = 3, 10, 2


def _frequent(matches: Column, fraudsters: int, support_percent: int) -> Column:
    return (matches > 0) & (100 * matches >= support_percent * fraudsters)


def _numbered(rows: DataFrame, values: dict[str, list[str]]) -> DataFrame:
    """The different rows of each account with trait values as places in ``values``, from 1; 0 for all others.

    An account's rows come one after the other.
    """
    spark = rows.sparkSession
    for trait in TRAITS:
        places = spark.createDataFrame(list(enumerate(values[trait], 1)), f"_at int, `{trait}` string")
        rows = rows.join(F.broadcast(places), trait, "left").withColumn(trait, F.coalesce("_at", F.lit(0))).drop("_at")
    return rows.select("user_id", *TRAITS).distinct().repartition("user_id").sortWithinPartitions("user_id")


def _count_matches(rows: DataFrame, sizes: list[int], most_traits: int, among: np.ndarray | None = None) -> DataFrame:
    """``TRAITS, n``: the accounts that match each pattern, or each one ``among`` the given rows of places.

    ``rows`` come from :func:`_numbered`, so only the patterns of one account have to be remembered
    from batch to batch, and counts are all that is shuffled.
    """
    subsets = [chosen for n in range(1, most_traits + 1) for chosen in combinations(range(len(TRAITS)), n)]
    if max(prod(sizes[t] for t in chosen) for chosen in subsets) >= 2**63:
        raise ValueError("too many frequent values for patterns of so many traits; raise support_percent")

    def coded(places: Sequence[np.ndarray], chosen: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        code, whole = np.zeros(len(places[0]), np.int64), np.ones(len(places[0]), bool)
        for t in chosen:
            code = code * sizes[t] + places[t]
            whole &= places[t] > 0
        return code, whole

    wanted = {}
    if among is not None:
        used = (among > 0).sum(axis=1)
        for chosen in subsets:
            code, whole = coded(among.T, chosen)
            wanted[chosen] = code[whole & (used == len(chosen))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, dict.fromkeys(subsets, np.empty(0, np.int64))
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, places = batch.column(0), [c.to_numpy().astype(np.int64) for c in batch.columns[1:]]
            # Account 0 is the one that the batch before ended with.
            new = np.full(len(ids), ids[0].as_py() != last)
            new[1:] = pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
            account, last = np.cumsum(new), ids[-1].as_py()
            found = []
            for chosen in subsets:
                code, whole = coded(places, chosen)
                if among is not None:
                    whole &= np.isin(code, wanted[chosen])
                codes, at = np.unique(code[whole], return_inverse=True)
                who, at = np.divmod(np.unique(account[whole] * len(codes) + at), max(1, len(codes)))
                code = codes[at]
                ending = code[who == account[-1]]
                first = (who > 0) | ~np.isin(code, held[chosen])
                held[chosen] = ending if account[-1] else np.union1d(held[chosen], ending)
                code, n = np.unique(code[first], return_counts=True)
                rows = np.zeros((len(TRAITS) + 1, len(code)), np.int64)
                rows[-1] = n
                for t in reversed(chosen):
                    code, rows[t] = np.divmod(code, sizes[t])
                found.append(rows)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], [*TRAITS, "n"])

    counted = rows.mapInArrow(count, ", ".join(f"`{c}` long" for c in (*TRAITS, "n")))
    return counted.groupBy(*TRAITS).agg(F.sum("n").alias("n"))


def fraud_patterns(
    transactions: DataFrame,
    fraudsters: DataFrame,
    most_traits: int = MOST_TRAITS,
    support_percent: int = SUPPORT_PERCENT,
    least_lift: int = LEAST_LIFT,
) -> DataFrame:
    """Patterns of up to ``most_traits`` traits with the accounts that match them.

    An account matches if one of its payments has all the pattern's values. ``fraudsters`` and
    ``others`` count matching accounts. Kept are patterns that enough fraudsters match, and whose
    share of fraudsters is at least ``least_lift`` times that of others; ``lift`` is how many
    times, NULL where no other account matches. Payments without an account do not count.
    """
    listed = broadcast_if_small(fraudsters.where("user_id IS NOT NULL").select("user_id").distinct().withColumn("_listed", F.lit(True)))
    different = transactions.where("user_id IS NOT NULL").select("user_id", *TRAITS).distinct()
    rows = stored(different.join(listed, "user_id", "left").select("user_id", *TRAITS, F.coalesce("_listed", F.lit(False)).alias("listed")), "payment-traits")
    accounts = rows.groupBy("user_id").agg(F.first("listed").alias("listed")).agg(F.count_if("listed").alias("bad"), F.count_if(~F.col("listed")).alias("good")).first()
    bad, good = accounts["bad"], accounts["good"]

    pairs = F.explode(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS))).alias("_p")
    singles = rows.where("listed").select("user_id", pairs).select("user_id", "_p.*").where("value IS NOT NULL").distinct()
    frequent_values = singles.groupBy("trait", "value").agg(F.count("*").alias("n")).where(_frequent(F.col("n"), bad, support_percent))
    values: dict[str, list[str]] = {t: [] for t in TRAITS}
    for row in frequent_values.select("trait", "value").collect():
        values[row["trait"]].append(row["value"])
    sizes = [len(values[t]) + 1 for t in TRAITS]

    theirs = _count_matches(_numbered(rows.where("listed"), values), sizes, most_traits).withColumnRenamed("n", "fraudsters")
    frequent = stored(theirs.where(_frequent(F.col("fraudsters"), bad, support_percent)), "frequent-patterns")
    among = np.array(frequent.select(*TRAITS).collect(), np.int64).reshape(-1, len(TRAITS))
    others = _count_matches(_numbered(rows.where("NOT listed"), values), sizes, most_traits, among).withColumnRenamed("n", "others")
    matched = frequent.join(others, [*TRAITS], "left").withColumn("others", F.coalesce("others", F.lit(0)))

    wide = "decimal(38,0)"
    theirs_times, others_times = F.col("fraudsters").cast(wide) * F.lit(good), F.col("others").cast(wide) * F.lit(bad)
    lift = F.when(F.col("others") > 0, (F.col("fraudsters") / F.lit(bad)) / (F.col("others") / F.lit(good)))
    return matched.where(theirs_times >= others_times * F.lit(least_lift)).select(
        *(F.get(F.lit(values[t]).cast("array<string>"), F.col(t).cast("int") - 1).alias(t) for t in TRAITS), "fraudsters", "others", lift.alias("lift")
    )
