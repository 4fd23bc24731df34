"""Per-account payment aggregates kept up to date from a payment stream.

Each micro-batch (``foreachBatch``):

1. stores its priced rows as ``history/epoch=<id>`` - rewriting that folder
   if the batch is replayed after a failure, so rows are never repeated;
2. merges the batch's mergeable aggregates (counts, sum, first and last
   payment time) into the previous profile snapshot;
3. recomputes the exact median only for accounts the batch touched, from
   their full history, with the skew-safe quantile operator;
4. writes the new snapshot as ``profile/epoch=<id>``.

The latest snapshot therefore reflects every payment seen so far; late rows
count like any other, so neither arrival order nor batch sizes change it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.enrich import impute_amount_usd
from riskframe.operators.joins import join_splitting_hot_keys
from riskframe.operators.profile import period_expr
from riskframe.operators.quantiles import exact_quantiles
from riskframe.sources.tables import read_if_present
from riskframe.streaming.enrichment import payment_stream

PROFILE_COLUMNS = ["user_id", "transaction_count", "total_amount_usd", "median_amount_usd", "mean_transaction_period"]
STATE_SCHEMA = (
    "user_id string, transaction_count bigint, n_rows bigint, total_sum double, first_ts timestamp_ntz, "
    "last_ts timestamp_ntz, median_amount_usd double"
)


def _snapshot_epochs(spark: SparkSession, state_dir: str) -> list[int]:
    table = read_if_present(spark, os.path.join(state_dir, "profile"))
    return sorted(int(r["epoch"]) for r in table.select("epoch").distinct().collect()) if table else []


def _update(spark: SparkSession, batch: DataFrame, epoch_id: int, state_dir: str) -> None:
    history_dir = os.path.join(state_dir, "history")
    stored_batch = os.path.join(history_dir, f"epoch={epoch_id}")
    batch.write.mode("overwrite").parquet(stored_batch)
    batch = spark.read.schema(batch.schema).parquet(stored_batch)
    earlier = [e for e in _snapshot_epochs(spark, state_dir) if e < epoch_id]
    if earlier:
        prev = spark.read.parquet(os.path.join(state_dir, "profile")).where(F.col("epoch") == earlier[-1]).drop("epoch")
    else:
        prev = spark.createDataFrame([], STATE_SCHEMA)
    delta = batch.groupBy("user_id").agg(
        F.count("amount").alias("d_count"),
        F.count(F.lit(1)).alias("d_rows"),
        F.sum("amount_usd").alias("d_sum"),
        F.min("created_date").alias("d_first"),
        F.max("created_date").alias("d_last"),
    )
    merged = prev.join(delta, "user_id", "full").select(
        "user_id",
        (F.coalesce("transaction_count", F.lit(0)) + F.coalesce("d_count", F.lit(0))).alias("transaction_count"),
        (F.coalesce("n_rows", F.lit(0)) + F.coalesce("d_rows", F.lit(0))).alias("n_rows"),
        F.when(F.col("total_sum").isNull(), F.col("d_sum"))
        .when(F.col("d_sum").isNull(), F.col("total_sum"))
        .otherwise(F.col("total_sum") + F.col("d_sum"))
        .alias("total_sum"),
        F.least("first_ts", "d_first").alias("first_ts"),
        F.greatest("last_ts", "d_last").alias("last_ts"),
        "median_amount_usd",
        F.col("d_rows").isNotNull().alias("_touched"),
    )
    history = spark.read.parquet(history_dir).where(F.col("epoch") <= epoch_id)
    touched = batch.select(F.col("user_id").alias("_id")).distinct()
    # The busiest account pays in every batch; no task may get its whole history.
    paid = join_splitting_hot_keys(history.select("user_id", "amount_usd"), touched, "user_id", "_id", "left_semi")
    fresh = exact_quantiles(paid, ["user_id"], "amount_usd", {"_median": 0.5})
    updated = merged.join(fresh, "user_id", "left").withColumn(
        "median_amount_usd", F.when(F.col("_touched"), F.col("_median")).otherwise(F.col("median_amount_usd"))
    ).drop("_touched", "_median")
    updated.write.mode("overwrite").parquet(os.path.join(state_dir, "profile", f"epoch={epoch_id}"))


def run_profile_stream(
    spark: SparkSession,
    source_dir: str,
    currency_details: DataFrame,
    fx_rates: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every arrived file (``availableNow``), updating the profile per batch."""
    stream = payment_stream(spark, source_dir, max_files_per_trigger)
    priced = impute_amount_usd(stream, currency_details, fx_rates).select("user_id", "amount", "amount_usd", "created_date")
    query = (
        priced.writeStream.foreachBatch(lambda df, epoch: _update(spark, df, epoch, state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_profile(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest snapshot as ``(user_id, transaction_count, total, median, mean period)``."""
    epochs = _snapshot_epochs(spark, state_dir)
    if not epochs:
        return spark.createDataFrame([], "user_id string, transaction_count bigint, total_amount_usd double, "
                                         "median_amount_usd double, mean_transaction_period bigint")
    snap = spark.read.parquet(os.path.join(state_dir, "profile")).where(F.col("epoch") == epochs[-1])
    period = period_expr("n_rows", "first_ts", "last_ts")
    return snap.select(
        "user_id",
        "transaction_count",
        F.coalesce("total_sum", F.lit(0.0)).alias("total_amount_usd"),
        "median_amount_usd",
        period.alias("mean_transaction_period"),
    )
