"""Every account's features as they stood at past dates.

The cut-offs divide the payments into intervals. Payments are aggregated once, per account and
interval; the state at a cut-off is the sum of the intervals before it. So many cut-offs cost
little more than one, and no payment at or after a cut-off can reach its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators import features, profile
from riskframe.operators.features import Vocabulary
from riskframe.operators.quantiles import exact_quantiles, hot_keys
from riskframe.session import stored

#: A cut-off after everything that is stored.
NOW = date(9999, 1, 1)


def _midnight(day: date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def payment_sums(imputed: DataFrame, *by: str) -> DataFrame:
    """Figures of the payments that can be merged later: counts, sum, first and last."""
    return imputed.groupBy(*by).agg(
        F.count("amount").alias("amounts"), F.count(F.lit(1)).alias("payments"), F.min("created_date").alias("first"),
        F.max("created_date").alias("last"), F.sum("amount_usd").alias("usd"),
    )


def rows_of_parts(sums: DataFrame, medians: DataFrame, counts: DataFrame, users: DataFrame, countries: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Feature rows with labels, from :func:`payment_sums` and category counts that may come in several parts.

    ``medians`` holds ``user_id, median_amount_usd``.
    """
    merged = sums.groupBy("user_id").agg(
        F.sum("amounts").alias("transaction_count"), F.sum("payments").alias("_n"), F.min("first").alias("_first"), F.max("last").alias("_last"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("total_amount_usd"),
    )
    aggregates = merged.join(medians, "user_id", "left").select(
        "user_id", "transaction_count", profile.period_expr("_n", "_first", "_last").alias("mean_transaction_period"), "total_amount_usd", "median_amount_usd"
    )
    profiles = profile.with_aggregates(profile.join_user_country(users, countries), aggregates)
    return features.rows_with_shares(profiles, features.shares_of_counts(counts, vocab), vocab, with_label=True)


class Snapshots:
    """Feature rows at each of ``cutoffs`` from imputed payments, accounts and countries.

    A cut-off takes in what happened before 00:00 of its day.
    """

    def __init__(self, imputed: DataFrame, users: DataFrame, countries: DataFrame, cutoffs: Sequence[date]):
        self.cutoffs = sorted(set(cutoffs))
        self.users, self.countries = users, countries
        interval = sum(((F.col("created_date") >= _midnight(c)).cast("int") for c in self.cutoffs), F.lit(0))
        past = imputed.withColumn("interval", interval).where(F.col("interval") < len(self.cutoffs))
        self.sums = stored(payment_sums(past, "user_id", "interval"), "interval-sums")
        self.categories = stored(features.category_counts(past, "user_id", "interval"), "interval-categories")
        self.medians = stored(self._medians(past), "interval-medians")

    def _medians(self, past: DataFrame) -> DataFrame:
        """``user_id, m0, m1, ...``: the median dollars at each cut-off."""
        names = [f"m{i}" for i in range(len(self.cutoffs))]
        hot = hot_keys(past.select("user_id"), ["user_id"])
        usual = past if hot is None else past.join(F.broadcast(hot), "user_id", "left_anti")
        # Amounts hardly repeat, so they are shuffled once as they are; accounts too large for a task are left out here.
        amounts = usual.where("amount_usd IS NOT NULL").select("user_id", "interval", "amount_usd").repartition("user_id")
        medians = amounts.groupBy("user_id").agg(
            *(F.percentile(F.when(F.col("interval") <= i, F.col("amount_usd")), F.lit(0.5)).alias(name) for i, name in enumerate(names))
        )
        if hot is None:
            return medians
        # Accounts with very many payments: no task may hold all their amounts.
        rows = past.join(F.broadcast(hot), "user_id", "left_semi").select(
            "user_id", "amount_usd", F.explode(F.sequence("interval", F.lit(len(names) - 1))).alias("at")
        )
        each = exact_quantiles(rows, ["user_id", "at"], "amount_usd", {"median": 0.5}, hot_threshold=0)
        wide = each.groupBy("user_id").agg(*(F.max(F.when(F.col("at") == i, F.col("median"))).alias(name) for i, name in enumerate(names)))
        return medians.unionByName(wide)

    def vocabulary(self, cutoff: date) -> Vocabulary:
        """The categories frequent enough to keep, judged by the payments before the cut-off."""
        return features.vocabulary_of(features.frequent_of_counts(self._counts(cutoff)))

    def _counts(self, cutoff: date) -> DataFrame:
        return self.categories.where(F.col("interval") <= self.cutoffs.index(cutoff))

    def rows(self, cutoff: date, vocab: Vocabulary | None = None) -> DataFrame:
        """Feature rows with labels at one of the cut-offs, over its own vocabulary unless another is given."""
        at = self.cutoffs.index(cutoff)
        vocab = vocab or self.vocabulary(cutoff)
        medians = self.medians.select("user_id", F.col(f"m{at}").alias("median_amount_usd"))
        known = self.users.where(F.col("created_date") < _midnight(cutoff))
        return rows_of_parts(self.sums.where(F.col("interval") <= at), medians, self._counts(cutoff), known, self.countries, vocab)


def feature_snapshots(imputed: DataFrame, users: DataFrame, countries: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """The feature rows of all cut-offs, each with its ``cutoff``; every one has its own keys in ``shares``."""
    snapshots = Snapshots(imputed, users, countries, cutoffs)
    parts = [snapshots.rows(c).select(F.lit(c).alias("cutoff"), "*") for c in snapshots.cutoffs]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
