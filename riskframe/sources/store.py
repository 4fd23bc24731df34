"""Feature store: the features and labels tables keyed by user id.

Both tables are Parquet, sorted by ``user_id`` inside each file so that a
lookup of a few ids reads few row groups (the filter is pushed into the
scan). Writes replace both tables at once and refuse a repeated id before
touching anything.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.features import FIXED_FEATURES, Vocabulary, shares_in_order
from riskframe.session import stored
from riskframe.sources import versions

LABEL = "is_fraudster"


class RepeatedUserId(ValueError):
    """A feature or label table would hold the same user id twice."""


def assert_unique_user_id(df: DataFrame, *within: str) -> None:
    """Raise if a user id occurs more than once, or more than once for the same values of ``within``."""
    repeated = df.groupBy("user_id", *within).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise RepeatedUserId(f"user_id {repeated[0]['user_id']!r} occurs more than once")


def write_feature_store(rows: DataFrame, path: str) -> None:
    """Replace the features and labels under ``path`` with the given rows.

    The rows are computed once, into a work folder; the check and both tables read them there.
    """
    rows = stored(rows, "feature-rows")
    assert_unique_user_id(rows)
    tables = {"features": rows.drop(LABEL), "labels": rows.select("user_id", LABEL)}
    versions.publish(rows.sparkSession, path, {name: table.sortWithinPartitions("user_id") for name, table in tables.items()})


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return versions.current(spark, path, "features")[0]


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    return versions.current(spark, path, "labels")[0]


def read_feature_store(spark: SparkSession, path: str) -> DataFrame:
    """Feature rows inner-joined to their labels; a NULL label survives."""
    features, labels = versions.current(spark, path, "features", "labels")
    return features.join(labels, "user_id", "inner")


def refresh_feature_store(rows: DataFrame, path: str, arrived: DataFrame) -> DataFrame:
    """Publish ``rows`` as the next version of the store and tell what became of each account.

    ``arrived`` holds in its first column the ids that payments or account rows arrived for. An
    account is ``added`` if the version before lacks it, ``updated`` if something arrived for it,
    else ``kept``. The version before stays readable.
    """
    spark = rows.sparkSession
    figures = ("transaction_count", "total_amount_usd")
    before = read_features(spark, path).select(F.col("user_id").alias("_old_id"), *(F.col(c).alias(f"old_{c}") for c in figures), F.lit(True).alias("_old"))
    write_feature_store(rows, path)
    after = read_features(spark, path).select("user_id", *figures)
    touched = arrived.select(F.col(arrived.columns[0]).alias("_touched_id")).distinct().withColumn("_touched", F.lit(True))
    both = after.join(before, F.col("user_id").eqNullSafe(F.col("_old_id")), "left").join(touched, F.col("user_id").eqNullSafe(F.col("_touched_id")), "left")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_touched"), "updated").otherwise("kept")
    return both.select("user_id", change.alias("change"), *(c for name in figures for c in (f"old_{name}", name)))


def feature_lookup(spark: SparkSession, path: str, user_ids: DataFrame | Iterable[str]) -> DataFrame:
    """Stored rows of the given ids (exact match); unknown ids give no row."""
    store = read_feature_store(spark, path)
    if isinstance(user_ids, DataFrame):
        wanted = user_ids.select(F.col(user_ids.columns[0]).alias("user_id")).distinct()
        return store.join(wanted, "user_id", "left_semi")
    ids = sorted(set(user_ids))
    return store.where(F.col("user_id").isin(ids))


def share_column_names(vocab: Vocabulary) -> list[str]:
    """CSV column names ``<feature>_<category>``.

    Spark resolves column names without regard to case, so names that
    differ only in case get a stable ``__<n>`` suffix in vocabulary order.
    """
    seen: dict[str, int] = {}
    names = []
    for key in vocab.keys:
        low = key.lower()
        n = seen.get(low, 0)
        seen[low] = n + 1
        names.append(key if n == 0 else f"{key}__{n + 1}")
    return names


# Spark's CSV writer trims white space unless told not to; ids and
# categories must come back byte for byte.
CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(rows: DataFrame, vocab: Vocabulary, path: str) -> None:
    """Write features (one column per fixed feature and per share) and labels as CSV."""
    shares = [F.col("_shares")[i].alias(n) for i, n in enumerate(share_column_names(vocab))]
    rows.withColumn("_shares", shares_in_order("shares", vocab)).select("user_id", *FIXED_FEATURES, *shares).write.mode("overwrite").options(**CSV_WRITE).csv(
        os.path.join(path, "features_csv")
    )
    rows.select("user_id", LABEL).write.mode("overwrite").options(**CSV_WRITE).csv(os.path.join(path, "labels_csv"))


def import_csv(spark: SparkSession, path: str, feature_schema, vocab: Vocabulary) -> DataFrame:
    """Read the exported CSV files back with their schema and join features to labels.

    An id may hold line breaks, so files are read whole; each was written by one task.
    """
    names = share_column_names(vocab)
    fixed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in feature_schema.fields if f.name in ["user_id", *FIXED_FEATURES])
    share_ddl = "".join(f", `{n}` double" for n in names)
    features = spark.read.options(**CSV_WRITE, multiLine="true").schema(fixed + share_ddl).csv(os.path.join(path, "features_csv"))
    labels = spark.read.options(**CSV_WRITE, multiLine="true").schema("user_id string, is_fraudster int").csv(os.path.join(path, "labels_csv"))
    return features.join(labels, "user_id", "inner")
