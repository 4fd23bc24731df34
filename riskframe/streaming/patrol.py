"""Fraud decisions kept up to date from a payment stream.

Each micro-batch adds figures that can be merged later: payment sums, category counts and counts
of equal amounts for each account. Only the accounts that the batch touches are decided again,
from all their figures, so late and repeated payments count like any others.

What a batch adds is stored in a folder named after it. Every eighth folder also takes in the
seven before it, every 64th the eight of those, and so on. So a state of n batches lies in about
7 log8(n) folders, rows are rewritten as often as there are such steps, and a batch that is
replayed after a failure writes the same folder again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import features, snapshots
from riskframe.operators.enrich import impute_amount_usd
from riskframe.operators.features import ONE_HOT_FEATURES, Vocabulary
from riskframe.operators.quantiles import exact_quantiles
from riskframe.plans import model
from riskframe.sources.tables import read_if_present
from riskframe.streaming.enrichment import payment_stream

MERGED = 8
DECISIONS = "user_id string, fraud_probability double, action string"
#: For each stored table, its key and how rows of the same key are merged.
PARTS = {
    "sums": (["user_id"], {"amounts": F.sum, "payments": F.sum, "first": F.min, "last": F.max, "usd": F.sum}),
    "categories": (["user_id", "feature", "category"], {"n": F.sum}),
    "dollars": (["user_id", "amount_usd"], {"n": F.sum}),
    "decisions": (["user_id"], {"decision": F.max}),
}


def _folders(batch: int) -> Iterator[int]:
    """The folders that together hold the batches 0 to ``batch``, newest first."""
    while batch >= 0:
        yield batch
        batch -= _taken_in(batch)


def _taken_in(batch: int) -> int:
    """How many batches the folder of ``batch`` holds."""
    span = 1
    while (batch + 1) % (span * MERGED) == 0:
        span *= MERGED
    return span


def _read(spark: SparkSession, state_dir: str, name: str, folders: list[int]) -> DataFrame:
    return spark.read.parquet(*(os.path.join(state_dir, name, f"batch={b}") for b in folders))


def _add(rows: DataFrame, state_dir: str, name: str, batch: int) -> None:
    """Store what a batch adds to a table, with the folders that it takes in."""
    older = [b for b in _folders(batch - 1) if b > batch - _taken_in(batch)]
    if older:
        keys, merges = PARTS[name]
        rows = rows.unionByName(_read(rows.sparkSession, state_dir, name, older))
        rows = rows.groupBy(*keys).agg(*(merge(c).alias(c) for c, merge in merges.items()))
    rows.write.mode("overwrite").parquet(os.path.join(state_dir, name, f"batch={batch}"))


def _decide(priced: DataFrame, batch: int, state_dir: str, fitted: PipelineModel, vocab: Vocabulary, users: DataFrame, countries: DataFrame) -> None:
    spark = priced.sparkSession
    priced = priced.where("user_id IS NOT NULL").persist()
    _add(snapshots.payment_sums(priced, "user_id"), state_dir, "sums", batch)
    _add(features.category_counts(priced, "user_id"), state_dir, "categories", batch)
    _add(priced.where("amount_usd IS NOT NULL").groupBy("user_id", "amount_usd").agg(F.count("*").alias("n")), state_dir, "dollars", batch)

    touched = priced.select("user_id").distinct()
    folders = list(_folders(batch))
    sums, counts, dollars = (_read(spark, state_dir, name, folders).join(touched, "user_id", "left_semi") for name in ("sums", "categories", "dollars"))
    medians = exact_quantiles(dollars, ["user_id"], "amount_usd", {"median_amount_usd": 0.5}, times="n")
    known = users.join(touched, users["id"] == touched["user_id"], "left_semi")
    decided = model.patrol(fitted, snapshots.rows_of_parts(sums, medians, counts, known, countries, vocab))
    # The newest decision on an account is the greatest.
    latest = F.struct(F.lit(batch).cast("long").alias("batch"), "fraud_probability", "action").alias("decision")
    _add(decided.select("user_id", latest), state_dir, "decisions", batch)
    # The last thing written; readers go by it.
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(os.path.join(state_dir, "done", f"batch={batch}"))
    priced.unpersist()


def run_patrol_stream(
    spark: SparkSession,
    source_dir: str,
    model_path: str,
    users: DataFrame,
    countries: DataFrame,
    currency_details: DataFrame,
    fx_rates: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file that has arrived (``availableNow``) and decide on the accounts that paid.

    The model must have been saved with its categories; a missing one fails before anything is
    read. A changed account row counts from the account's next payment on.
    """
    fitted, vocab = model.load_model(model_path), model.load_vocabulary(spark, model_path)
    stream = payment_stream(spark, source_dir, max_files_per_trigger)
    priced = impute_amount_usd(stream, currency_details, fx_rates).select("user_id", "amount", "amount_usd", "created_date", *ONE_HOT_FEATURES)
    query = (
        priced.writeStream.foreachBatch(lambda rows, batch: _decide(rows, batch, state_dir, fitted, vocab, users, countries))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_decisions(spark: SparkSession, state_dir: str) -> DataFrame:
    """``user_id, fraud_probability, action`` of every account that has paid, as last decided."""
    done = read_if_present(spark, os.path.join(state_dir, "done"))
    last = done and done.agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], DECISIONS)
    newest = _read(spark, state_dir, "decisions", list(_folders(last))).groupBy("user_id").agg(F.max("decision").alias("decision"))
    return newest.select("user_id", "decision.fraud_probability", "decision.action")
