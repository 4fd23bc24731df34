"""Merge arriving payment rows into a table keyed by payment id.

Without a transactional table format, a merge writes a new version of the
target: ``target/version=<n>``. Per id, an incoming row beats the stored
one, and among incoming rows the one that arrived last wins; arrival order
is the source file name and the row's position in it (Parquet
``_metadata``). Re-merging the same input yields the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.enrich import TRANSACTION_COLUMNS
from riskframe.sources.tables import read_if_present


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Payment rows with their arrival position ``(file name, row index)``."""
    df = spark.read.parquet(path)
    return df.select(*TRANSACTION_COLUMNS, F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index")).alias("_arrival"))


def _versions(spark: SparkSession, target: str) -> list[int]:
    table = read_if_present(spark, target)
    return sorted(int(r["version"]) for r in table.select("version").distinct().collect()) if table else []


def current(spark: SparkSession, target: str) -> DataFrame | None:
    versions = _versions(spark, target)
    if not versions:
        return None
    stored = spark.read.parquet(target).where(F.col("version") == versions[-1])
    return stored.select("id", *[c for c in TRANSACTION_COLUMNS if c != "id"])


def merge_by_id(spark: SparkSession, target: str, incoming: DataFrame) -> DataFrame:
    """Write the merged table as a new version and return it."""
    existing = current(spark, target)
    # Stored rows have no arrival, which comes before any other.
    rows = incoming.select(*TRANSACTION_COLUMNS, F.col("_arrival.file_name").alias("_file"), F.col("_arrival.row_index").alias("_row"))
    if existing is not None:
        rows = existing.select(*TRANSACTION_COLUMNS, F.lit(None).cast("string").alias("_file"), F.lit(None).cast("bigint").alias("_row")).unionByName(rows)
    # Few ids repeat within a task, so rows are shuffled as they are, not sorted and merged before it.
    others = [c for c in TRANSACTION_COLUMNS if c != "id"]
    # A struct is never null itself, and nulls in it come first.
    latest = rows.repartition("id").groupBy("id").agg(F.max_by(F.struct(*others), F.struct("_file", "_row")).alias("_latest"))
    merged = latest.select("id", "_latest.*")
    version = (_versions(spark, target) or [0])[-1] + 1
    merged.write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(target, f"version={version}"))
    return current(spark, target)
