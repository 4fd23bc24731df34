"""Shared inputs of the jobs: the stored tables and the imputed payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import enrich
from riskframe.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def imputed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payment columns with dollars imputed from monthly rates."""
    t, cd, fx = tables(spark, data_dir, "transactions", "currency_details", "fx_rates")
    return enrich.impute_amount_usd(t, cd, fx)


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cd, c, f = tables(spark, data_dir, "transactions", "currency_details", "countries", "fraudsters")
    return enrich.enrich_transactions(t, cd, c, f)
