"""Batch jobs over a data folder: enrichment, pricing and profiles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import audit, enrich, patterns, profile
from riskframe.plans.inputs import enriched_transactions, imputed_transactions, tables
from riskframe.session import ensure_checkpoint_dir


def usd_from_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    (t,) = tables(spark, data_dir, "transactions")
    return enrich.usd_from_cents(t)


def monthly_fx_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t, fx = tables(spark, data_dir, "transactions", "fx_rates")
    return enrich.monthly_fx_lookup(t, fx)


def minor_units_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cd, fx = tables(spark, data_dir, "transactions", "currency_details", "fx_rates")
    return enrich.minor_units_to_usd_table(t, cd, fx)


def impute_amount_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputed_transactions(spark, data_dir).select("id", "amount_usd", "imputed")


def join_currency_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cd = tables(spark, data_dir, "transactions", "currency_details")
    return enrich.join_currency_details(t, cd).select("id", "currency", "is_crypto", "exponent")


def join_merchant_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t, c = tables(spark, data_dir, "transactions", "countries")
    return enrich.join_merchant_country(t, c).select("id", "merchant_country", "merchant_country_name")


def flag_fraudster_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t, f = tables(spark, data_dir, "transactions", "fraudsters")
    return enrich.flag_fraudster_transactions(t, f).select("id", "user_id", "is_fraudster")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_transactions(spark, data_dir)


def user_transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    (t,) = tables(spark, data_dir, "transactions")
    return profile.user_transaction_count(t)


def user_total_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_total_usd(imputed_transactions(spark, data_dir))


def user_median_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_median_usd(imputed_transactions(spark, data_dir))


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    (t,) = tables(spark, data_dir, "transactions")
    return profile.transaction_gaps(t)


def mean_transaction_period(spark: SparkSession, data_dir: str) -> DataFrame:
    (t,) = tables(spark, data_dir, "transactions")
    return profile.mean_transaction_period(t)


def join_user_country(spark: SparkSession, data_dir: str) -> DataFrame:
    u, c = tables(spark, data_dir, "users", "countries")
    return profile.join_user_country(u, c)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    u, c = tables(spark, data_dir, "users", "countries")
    return profile.user_profile(u, c, imputed_transactions(spark, data_dir))


def known_user_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    (u,) = tables(spark, data_dir, "users")
    return profile.known_user_aggregates(imputed_transactions(spark, data_dir), u)


def transaction_label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t, u = tables(spark, data_dir, "transactions", "users")
    return profile.transaction_label_lookup(t, u)


def country_short_name(spark: SparkSession, data_dir: str) -> DataFrame:
    u, t, c = tables(spark, data_dir, "users", "transactions", "countries")
    return profile.country_short_name(u, t, c)


# Features ------------------------------------------------------------------

from riskframe.operators import explore, features, snapshots


def _profile_and_vocab(spark: SparkSession, data_dir: str):
    u, c, t = tables(spark, data_dir, "users", "countries", "transactions")
    prof = profile.user_profile(u, c, imputed_transactions(spark, data_dir))
    vocab = features.fit_vocabulary(t)
    return prof, t, vocab


def user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (t,) = tables(spark, data_dir, "transactions")
    return features.user_category_counts(t)


def frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    (t,) = tables(spark, data_dir, "transactions")
    return features.frequent_categories(t)


def user_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    (t,) = tables(spark, data_dir, "transactions")
    return features.user_category_shares(t, features.fit_vocabulary(t))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    prof, t, vocab = _profile_and_vocab(spark, data_dir)
    return features.feature_matrix(prof, t, vocab)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their label, before storing."""
    prof, t, vocab = _profile_and_vocab(spark, data_dir)
    return features.with_labels(prof, t, vocab)


def encode_user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.encode_user_attributes(user_profile(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.encode_labels(user_profile(spark, data_dir))


def drop_non_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.drop_non_features(user_profile(spark, data_dir))


# Exploration ---------------------------------------------------------------


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.null_profile(enriched_transactions(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.category_frequencies(enriched_transactions(spark, data_dir))


def _checkpointed(df: DataFrame) -> DataFrame:
    # For tables read more than once: sums of doubles may differ in the last digit
    # between evaluations, so that bounds found in one need not hold in the next.
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = _checkpointed(user_profile(spark, data_dir))
    return explore.trim_outliers(prof, explore.quantile_value(prof))


def class_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_value_counts(enriched_transactions(spark, data_dir), _trimmed(spark, data_dir))


def _payment_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.payment_class_counts(enriched_transactions(spark, data_dir))


def class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_crosstab(_payment_class_counts(spark, data_dir))


def merge_small_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.merge_small_categories(_payment_class_counts(spark, data_dir), less_than=0.005)


def class_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = explore.merge_small_categories(_payment_class_counts(spark, data_dir), less_than=0.01)
    return explore.class_category_shares(merged)


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_box_stats(_trimmed(spark, data_dir))


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_density(_trimmed(spark, data_dir))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.complete_cases(user_profile(spark, data_dir))


def class_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_pair_grid(_checkpointed(complete_cases(spark, data_dir)))


def top_categories_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_categories_by_class(_payment_class_counts(spark, data_dir))


def top_categories_union(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _payment_class_counts(spark, data_dir)
    return explore.top_categories_union(explore.top_categories_by_class(counts), explore.class_crosstab(counts))


def total_usd_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.total_usd_quantile(_checkpointed(user_profile(spark, data_dir)))


def total_usd_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.total_usd_quantile_approx(user_profile(spark, data_dir))


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trimmed(spark, data_dir).select("id", "is_fraudster", "total_amount_usd")


# Sources and the feature store -----------------------------------------------

import os

from riskframe import schemas
from riskframe.session import stored, work_dir
from riskframe.sources import ingest, jdbc, rates, store


def fx_rates_from_html(spark: SparkSession, data_dir: str) -> DataFrame:
    (pages,) = tables(spark, data_dir, "rate_pages")
    return rates.fx_rates_from_html(pages)


def dedupe_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.dedupe_fx_rates(fx_rates_from_html(spark, data_dir))


def crypto_rates_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    (payloads,) = tables(spark, data_dir, "crypto_payloads")
    return rates.crypto_rates_from_json(payloads)


def crypto_rate_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cd, fx, cp = tables(spark, data_dir, "transactions", "currency_details", "fx_rates", "crypto_payloads")
    return enrich.crypto_rate_fallback(t, cd, fx, rates.crypto_rates_from_json(cp)).select("id", "amount_usd")


def impute_from_rate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cd = tables(spark, data_dir, "transactions", "currency_details")
    return enrich.impute_from_rate_pages(t, cd, dedupe_fx_rates(spark, data_dir)).select("id", "amount_usd", "imputed")


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t, cd, fx = tables(spark, data_dir, "transactions", "currency_details", "fx_rates")
    return audit.imputation_audit(t, cd, {"fx_rates": enrich.monthly_rates(fx), "rate_pages": dedupe_fx_rates(spark, data_dir)})


def fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.fraud_patterns(*tables(spark, data_dir, "transactions", "fraudsters"))


def fraud_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    u, f = tables(spark, data_dir, "users", "fraudsters")
    return audit.fraud_label_audit(imputed_transactions(spark, data_dir), u, f)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [ingest.constraint_check(tables(spark, data_dir, t.name)[0], t) for t in schemas.SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_features(spark: SparkSession, data_dir: str, path: str):
    """The feature job: build feature rows and labels, check ids, store both
    tables and export them as CSV. Returns the vocabulary used."""
    prof, t, vocab = _profile_and_vocab(spark, data_dir)
    rows = features.with_labels(prof, t, vocab)
    store.write_feature_store(rows, path)
    stored = store.read_feature_store(spark, path)
    store.export_csv(stored, vocab, path)
    return vocab


def feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "feature-store")
    build_features(spark, data_dir, path)
    return store.read_feature_store(spark, path)


CUTOFFS = [date(2017, 7, 1), date(2018, 1, 1), date(2018, 7, 1), date(2019, 1, 1), date(2019, 7, 1)]


def feature_snapshots(spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = CUTOFFS) -> DataFrame:
    """Feature rows as :func:`feature_build` would have given them at each cut-off."""
    u, c = tables(spark, data_dir, "users", "countries")
    rows = stored(snapshots.feature_snapshots(imputed_transactions(spark, data_dir), u, c, cutoffs), "snapshots")
    store.assert_unique_user_id(rows, "cutoff")
    return rows


def feature_refresh(spark: SparkSession, data_dir: str, cutoff: date = date(2019, 1, 1)) -> DataFrame:
    """Bring a store that ends at ``cutoff`` up to date with the payments and accounts since."""
    t, u, c = tables(spark, data_dir, "transactions", "users", "countries")
    path = work_dir(spark, "feature-store")
    store.write_feature_store(snapshots.Snapshots(imputed_transactions(spark, data_dir), u, c, [cutoff]).rows(cutoff), path)
    late = F.col("created_date") >= F.lit(cutoff).cast("timestamp_ntz")
    arrived = t.where(late).select("user_id").unionByName(u.where(late).select(F.col("id").alias("user_id")))
    return store.refresh_feature_store(feature_rows(spark, data_dir), path, arrived)


def feature_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "feature-store")
    store.write_feature_store(feature_rows(spark, data_dir), path)
    return store.read_labels(spark, path)


def feature_store_read(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "feature-store")
    store.write_feature_store(feature_rows(spark, data_dir), path)
    return store.read_feature_store(spark, path)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.labelled_rows(feature_build(spark, data_dir))


def feature_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "feature-csv")
    vocab = build_features(spark, data_dir, path)
    schema = store.read_features(spark, path).schema
    back = store.import_csv(spark, path, schema, vocab)
    return back.select("user_id", *features.FIXED_FEATURES, "is_fraudster")


def jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions written to an in-process database and read back in ranges."""
    (t,) = tables(spark, data_dir, "transactions")
    name = os.path.basename(work_dir(spark, "jdbc")).replace("-", "_")
    return jdbc.roundtrip(t, jdbc.in_memory_derby_url(name), "TRANSACTIONS", "amount", num_partitions=8)


# Merges ----------------------------------------------------------------------

from riskframe.sources.tables import table_path
from riskframe.streaming import upsert


def transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored payments (in arrival order) into an empty table keyed by id, twice.

    The second merge of the same rows must change nothing; the result is the
    table after both.
    """
    target = work_dir(spark, "upsert")
    arrivals = upsert.read_arrivals(spark, table_path(data_dir, "transactions"))
    upsert.merge_by_id(spark, target, arrivals)
    return upsert.merge_by_id(spark, target, arrivals)


# Activity and drift ------------------------------------------------------------


def monthly_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_category_shares(enriched_transactions(spark, data_dir))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_daily_activity(imputed_transactions(spark, data_dir))


def payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.payment_velocity(imputed_transactions(spark, data_dir))
