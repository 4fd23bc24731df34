"""Enrich and price payments as they arrive.

Payments are read with Structured Streaming from a folder of arriving
Parquet files; the reference tables are static DataFrames joined to every
micro-batch (stream-static left joins against size-checked broadcasts). The
Parquet file sink with a checkpoint writes each input row exactly once,
across restarts, and nothing is dropped for lateness: enrichment is a
per-row map with no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.enrich import enriched_imputed
from riskframe.schemas import TRANSACTIONS

STREAM_COLUMNS = [
    "id", "user_id", "currency", "amount", "state", "created_date", "merchant_category", "merchant_country",
    "entry_method", "type", "source", "amount_usd", "merchant_country_name", "is_crypto", "exponent", "is_fraudster",
]


def payment_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    # By default, files dated a week before the newest one seen would never be read.
    reader = spark.readStream.schema(TRANSACTIONS.schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_enrichment(
    spark: SparkSession,
    source_dir: str,
    currency_details: DataFrame,
    countries: DataFrame,
    fraudsters: DataFrame,
    fx_rates: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file that has arrived, then stop (``availableNow``).

    Run it again after more files arrive: the checkpoint makes the new run
    pick up exactly the files not yet written to the sink.
    """
    stream = payment_stream(spark, source_dir, max_files_per_trigger)
    enriched = enriched_imputed(stream, currency_details, countries, fraudsters, fx_rates).select(*STREAM_COLUMNS)
    query = (
        enriched.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The sink as committed (the file sink's log hides partial writes)."""
    return spark.read.parquet(sink_dir)
