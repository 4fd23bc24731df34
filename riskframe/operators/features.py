"""Model features: category shares, encoded attributes and labels.

Category counts are taken in long form ``(user_id, feature, category, n)`` and
gathered into one short row per account. Only the result spreads them over
the fitted vocabulary, so the work grows with the payments, not with
users x categories. The
vocabulary is bounded by construction: a kept category holds more than
``min_share`` of its feature's values, so there are fewer than
``1 / min_share`` per feature.
"""

from __future__ import annotations

import json

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE_HOT_FEATURES = ("currency", "merchant_country", "source", "state")
MIN_SHARE = 0.001
FIXED_FEATURES = [
    "has_email", "birth_year", "kyc", "failed_sign_in_attempts",
    "transaction_count", "mean_transaction_period", "total_amount_usd", "median_amount_usd",
]
REMOVED_PROFILE_COLUMNS = ["terms_version", "created_date", "country_name", "country", "phone_country", "state"]


def _category_rows(transactions: DataFrame, features: Sequence[str], *by: str) -> DataFrame:
    """One ``(*by, feature, category)`` row per payment and feature; the category may be NULL."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category")) for f in features])
    return transactions.select(*by, F.explode(pairs).alias("_fc")).select(*by, "_fc.feature", "_fc.category")


def category_counts(transactions: DataFrame, *by: str, features: Sequence[str] = ONE_HOT_FEATURES) -> DataFrame:
    """Payments ``n`` per ``(*by, feature, category)``. A NULL category is counted too, so no account is lost."""
    return _category_rows(transactions, features, *by).groupBy(*by, "feature", "category").agg(F.count(F.lit(1)).alias("n"))


def user_category_counts(transactions: DataFrame, features: Sequence[str] = ONE_HOT_FEATURES) -> DataFrame:
    """Payments per account, feature and exact category text."""
    return category_counts(transactions, "user_id", features=features).where(F.col("category").isNotNull())


def frequent_categories(
    transactions: DataFrame, features: Sequence[str] = ONE_HOT_FEATURES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Categories holding strictly more than ``min_share`` of their feature's non-NULL values."""
    return frequent_of_counts(category_counts(transactions, features=features), min_share)


def frequent_of_counts(counts: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """As :func:`frequent_categories`, from rows of ``feature, category, n`` that are added up."""
    counts = counts.where(F.col("category").isNotNull()).groupBy("feature", "category").agg(F.sum("n").alias("n"))
    # Per-feature totals are one row per feature: joined back as a broadcast.
    totals = counts.groupBy("feature").agg(F.sum("n").alias("_t"))
    shares = counts.join(F.broadcast(totals), "feature").select("feature", "category", "n", (F.col("n") / F.col("_t")).alias("share"))
    return shares.where(F.col("share") > F.lit(min_share))


@dataclass(frozen=True)
class Vocabulary:
    """The kept categories of each one-hot feature, in a fixed order.

    ``keys`` are the share names ``<feature>_<category>``; fitting happens
    once (on the training population) and scoring reuses the same object.
    """

    entries: tuple[tuple[str, str], ...]

    @property
    def keys(self) -> list[str]:
        return [f"{f}_{c}" for f, c in self.entries]

    def features(self) -> list[str]:
        seen: list[str] = []
        for f, _ in self.entries:
            if f not in seen:
                seen.append(f)
        return seen

    def to_json(self) -> list[list[str]]:
        return [list(e) for e in self.entries]

    @staticmethod
    def from_json(data) -> "Vocabulary":
        return Vocabulary(tuple((str(f), str(c)) for f, c in data))


def fit_vocabulary(
    transactions: DataFrame, features: Sequence[str] = ONE_HOT_FEATURES, min_share: float = MIN_SHARE
) -> Vocabulary:
    """Collect the kept categories (fewer than 1 / min_share per feature)."""
    return vocabulary_of(frequent_categories(transactions, features, min_share), features)


def vocabulary_of(frequent: DataFrame, features: Sequence[str] = ONE_HOT_FEATURES) -> Vocabulary:
    rows = frequent.select("feature", "category").collect()
    order = {f: i for i, f in enumerate(features)}
    entries = sorted(((r["feature"], r["category"]) for r in rows), key=lambda e: (order[e[0]], e[1]))
    return Vocabulary(tuple(entries))


def _keys_literal(vocab: Vocabulary) -> Column:
    return F.lit(vocab.keys).cast("array<string>") if vocab.entries else F.array().cast("array<string>")


def shares_of_counts(counts: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``(user_id, shares)``: each account's share per kept category, as an array in vocabulary order.

    ``counts`` holds ``user_id, feature, category, n``. A share is the category's count by the
    feature's kept total: 0 for an unused kept category, NULL where that total is 0. An account
    is one short row of the categories it uses until its result is written. That row is sorted,
    so the zeros between two used categories are filled in without searching for each kept one.
    """
    spark = counts.sparkSession
    places = spark.createDataFrame([(f, c, i) for i, (f, c) in enumerate(vocab.entries)], "feature string, category string, idx int")
    kept = counts.join(F.broadcast(places), ["feature", "category"], "left")
    features = vocab.features()
    # Counts of one category may come in parts. They are few for each account, so one shuffle serves both steps.
    parts = kept.repartition("user_id").groupBy("user_id", "feature", "idx").agg(F.sum("n").alias("n"))
    figures = []
    for i, feature in enumerate(features):
        own = (F.col("feature") == feature) & F.col("idx").isNotNull()
        figures += [F.sort_array(F.collect_list(F.when(own, F.struct("idx", "n")))).alias(f"_used{i}"), F.sum(F.when(own, F.col("n"))).alias(f"_t{i}")]
    # Without a kept category there is nothing to add up.
    per_user = parts.groupBy("user_id").agg(*figures) if figures else parts.select("user_id").distinct()

    def block(feature: str, used: Column, total: Column) -> Column:
        places_of = [at for at, (f, _) in enumerate(vocab.entries) if f == feature]
        before = lambda at: F.coalesce(F.get(used, at - 1)["idx"], F.lit(places_of[0] - 1))
        zeros = lambda times: F.array_repeat(F.lit(0.0), times)
        filled = F.flatten(F.transform(used, lambda entry, at: F.concat(zeros(entry["idx"] - before(at) - 1), F.array(entry["n"] / total))))
        unknown = F.array_repeat(F.lit(None).cast("double"), len(places_of))
        return F.when(total > 0, F.concat(filled, zeros(F.lit(places_of[-1]) - before(F.size(used))))).otherwise(unknown)

    blocks = [block(feature, F.col(f"_used{i}"), F.col(f"_t{i}")) for i, feature in enumerate(features)]
    shares = F.concat(*blocks) if blocks else F.array().cast("array<double>")
    return per_user.select("user_id", shares.alias("shares"))


def empty_shares(vocab: Vocabulary) -> Column:
    """All vocabulary keys with NULL values (accounts without payments)."""
    return F.array_repeat(F.lit(None).cast("double"), len(vocab.entries))


def shares_in_order(shares: str, vocab: Vocabulary) -> Column:
    """The values of a map of shares as an array in vocabulary order.

    Maps are written with their keys in that order, so their values are taken as they lie. Only a
    map with other keys is searched for each key, which costs the square of their number.
    """
    keys = _keys_literal(vocab)
    searched = F.transform(keys, lambda key: F.try_element_at(F.col(shares), key))
    return F.when(F.map_keys(shares) == keys, F.map_values(shares)).otherwise(searched)


def user_category_shares(transactions: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Long form of the shares: one row per account, feature and kept category."""
    shares = shares_of_counts(category_counts(transactions, "user_id"), vocab)
    entries = F.from_json(F.lit(json.dumps([{"feature": f, "category": c} for f, c in vocab.entries])), "array<struct<feature:string,category:string>>")
    each = shares.select("user_id", F.explode(F.arrays_zip(entries.alias("entry"), F.col("shares").alias("share"))).alias("_e"))
    return each.select("user_id", "_e.entry.feature", "_e.entry.category", "_e.share")


def encode_kyc(c: str | Column = "kyc") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit("PASSED"), 1).otherwise(0).cast("int")


def encode_label(c: str | Column = "is_fraudster") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c, 1).when(~c, -1).cast("int")


def encode_user_attributes(profile: DataFrame) -> DataFrame:
    return profile.select(F.col("id").alias("user_id"), F.col("has_email").cast("int").alias("has_email"), encode_kyc().alias("kyc"))


def encode_labels(profile: DataFrame) -> DataFrame:
    return profile.select(F.col("id").alias("user_id"), encode_label().alias("is_fraudster"))


def drop_non_features(profile: DataFrame) -> DataFrame:
    """Profile columns allowed as model inputs (plus the label), id renamed user_id."""
    removed = {c.lower() for c in REMOVED_PROFILE_COLUMNS}
    kept = [c for c in profile.columns if c.lower() not in removed and c not in ("id", "is_fraudster")]
    label = ["is_fraudster"] if "is_fraudster" in profile.columns else []
    return profile.select(F.col("id").alias("user_id"), *kept, *label)


def feature_matrix(profile: DataFrame, transactions: DataFrame, vocab: Vocabulary, with_label: bool = False) -> DataFrame:
    """One row per profile row: encoded attributes, aggregates and the shares
    map; with ``with_label`` also the +1/-1/NULL training label."""
    return rows_with_shares(profile, shares_of_counts(category_counts(transactions, "user_id"), vocab), vocab, with_label)


def rows_with_shares(profile: DataFrame, shares: DataFrame, vocab: Vocabulary, with_label: bool = False) -> DataFrame:
    """As :func:`feature_matrix`, from the accounts' shares."""
    shares = shares.withColumnRenamed("user_id", "_share_user")
    joined = profile.join(shares, profile["id"] == shares["_share_user"], "left")
    cols = [
        profile["id"].alias("user_id"),
        F.col("has_email").cast("int").alias("has_email"),
        "birth_year",
        encode_kyc().alias("kyc"),
        "failed_sign_in_attempts",
        "transaction_count",
        "mean_transaction_period",
        "total_amount_usd",
        "median_amount_usd",
        F.map_from_arrays(_keys_literal(vocab), F.coalesce(F.col("shares"), empty_shares(vocab))).alias("shares"),
    ]
    if with_label:
        cols.append(encode_label(profile["is_fraudster"]).alias("is_fraudster"))
    return joined.select(*cols)


def with_labels(profile: DataFrame, transactions: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Feature rows plus the +1/-1/NULL label."""
    return feature_matrix(profile, transactions, vocab, with_label=True)


def labelled_rows(feature_rows: DataFrame, label: str = "is_fraudster") -> DataFrame:
    return feature_rows.where(F.col(label).isNotNull())
