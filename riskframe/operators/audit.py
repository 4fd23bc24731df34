"""Checks of the inputs that training relies on: fraud labels and imputed dollars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import cents_to_dollars, normalise_uuid
from riskframe.operators.enrich import convert_minor_units
from riskframe.operators.quantiles import exact_quantiles


def _account(col: str) -> Column:
    """One spelling for all spellings of a UUID; other text stays as it is."""
    return F.coalesce(normalise_uuid(col), F.col(col))


def fraud_label_audit(imputed: DataFrame, users: DataFrame, fraudsters: DataFrame) -> DataFrame:
    """Every account that the user table or the fraudster list calls a fraudster.

    ``labelled`` is NULL where the user table lacks the account. ``odd_payments`` counts
    payments that spell the account's id differently. Payments are summed for each
    spelling before any join, so the busiest account arrives there as a few rows.
    """
    labels = users.groupBy(_account("id").alias("user_id")).agg(F.coalesce(F.bool_or("is_fraudster"), F.lit(False)).alias("labelled"))
    listed = fraudsters.select(_account("user_id").alias("user_id")).distinct().withColumn("listed", F.lit(True))
    suspects = labels.join(listed, "user_id", "full").withColumn("listed", F.coalesce("listed", F.lit(False))).where("labelled or listed")

    spelled = imputed.groupBy(F.col("user_id").alias("spelling")).agg(F.count("*").alias("n"), F.sum("amount_usd").alias("usd"))
    paid = spelled.groupBy(_account("spelling").alias("user_id")).agg(
        F.sum("n").alias("payments"),
        F.sum(F.when(F.col("spelling") != _account("spelling"), F.col("n"))).alias("odd_payments"),
        F.sum("usd").alias("total_amount_usd"),
    )
    return suspects.join(paid, "user_id", "left").select("user_id", "labelled", "listed", *(
        F.coalesce(c, F.lit(0)).alias(c) for c in ("payments", "odd_payments", "total_amount_usd")
    ))


def imputation_audit(transactions: DataFrame, currency_details: DataFrame, rate_sources: dict[str, DataFrame]) -> DataFrame:
    """How far converted amounts lie from recorded dollars, for each rate source and currency.

    ``rate_sources`` maps a name to a table with one ``usd_per_unit`` for each ``currency``
    and ``rate_month``. Errors are relative; payments recorded as zero or less have none.
    """
    recorded, converted = F.col("amount_usd"), F.col("converted_usd")
    comparable = (recorded > 0) & (recorded < float("inf")) & converted.isNotNull()
    error = F.when(comparable, F.abs(converted / cents_to_dollars("amount_usd") - 1))
    priced = None
    for name, rates in rate_sources.items():
        one = convert_minor_units(transactions, currency_details, rates).select(
            F.lit(name).alias("rate_source"), "currency", "amount_usd", "converted_usd", error.alias("error")
        )
        priced = one if priced is None else priced.unionByName(one)
    keys = ["rate_source", "currency"]
    counts = priced.groupBy(*keys).agg(
        F.count("amount_usd").alias("recorded"),
        F.count_if(recorded.isNull()).alias("missing"),
        F.count_if(recorded.isNull() & converted.isNotNull()).alias("filled"),
        F.count("error").alias("compared"),
    )
    errors = exact_quantiles(priced, keys, "error", {"median_error": 0.5, "p99_error": 0.99})
    return counts.join(errors, keys, "left").select(*counts.columns, *(F.round(c, 9).alias(c) for c in ("median_error", "p99_error")))
