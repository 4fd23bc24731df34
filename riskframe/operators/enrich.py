"""Payment enrichment and US-dollar pricing.

Every payment keeps its row: the dimension joins are left joins against
small, size-checked broadcast tables, so enrichment is one narrow stage over
the payments with no shuffle of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import cents_to_dollars, minor_units_to_usd, month_start
from riskframe.functions.sizing import broadcast_if_small, small_flags
from riskframe.operators.joins import join_splitting_hot_keys

TRANSACTION_COLUMNS = [
    "currency", "amount", "state", "created_date", "merchant_category", "merchant_country",
    "entry_method", "user_id", "type", "source", "id", "amount_usd",
]
ENRICHED_COLUMNS = TRANSACTION_COLUMNS + ["merchant_country_name", "is_crypto", "exponent", "is_fraudster"]


def usd_from_cents(transactions: DataFrame) -> DataFrame:
    """The recorded US-cent amount in dollars; nothing is filled in."""
    return transactions.select("id", "created_date", cents_to_dollars("amount_usd").alias("amount_usd_dollars"))


def _currency_dim(currency_details: DataFrame) -> DataFrame:
    return currency_details.select(F.col("ccy").alias("_ccy"), "is_crypto", "exponent")


def join_currency_details(transactions: DataFrame, currency_details: DataFrame) -> DataFrame:
    """Attach ``is_crypto`` and ``exponent`` by exact currency code (left join)."""
    dim = broadcast_if_small(_currency_dim(currency_details))
    return transactions.join(dim, transactions["currency"] == dim["_ccy"], "left").drop("_ccy")


def _country3_dim(countries: DataFrame) -> DataFrame:
    return countries.where(F.col("code3").isNotNull()).select(
        F.upper("code3").alias("_code3"), F.col("name").alias("merchant_country_name")
    )


def join_merchant_country(transactions: DataFrame, countries: DataFrame) -> DataFrame:
    """Attach the merchant country name, matching three-letter codes ignoring case.

    ``countries`` has no key: a code listed twice repeats the payment, exactly
    as a relational left join does. Codes are not repaired.
    """
    dim = broadcast_if_small(_country3_dim(countries))
    return transactions.join(dim, F.upper(transactions["merchant_country"]) == dim["_code3"], "left").drop("_code3")


def _fraud_dim(fraudsters: DataFrame) -> DataFrame:
    return (
        fraudsters.where(F.col("user_id").isNotNull())
        .select(F.col("user_id").alias("_fraud_id"))
        .dropDuplicates(["_fraud_id"])
        .withColumn("_listed", F.lit(True))
    )


def flag_fraudster_transactions(
    transactions: DataFrame, fraudsters: DataFrame, known_small: bool | None = None
) -> DataFrame:
    """``is_fraudster`` is true exactly when user_id is on the fraudster list (never NULL).

    The list grows with the accounts, so a large list is joined with the
    busiest accounts split off (see :mod:`riskframe.operators.joins`).
    """
    listed = _fraud_dim(fraudsters)
    joined = join_splitting_hot_keys(transactions, listed, "user_id", "_fraud_id", "left", known_small=known_small)
    return joined.withColumn("is_fraudster", F.coalesce(F.col("_listed"), F.lit(False))).drop("_fraud_id", "_listed")


def enrich_transactions(
    transactions: DataFrame, currency_details: DataFrame, countries: DataFrame, fraudsters: DataFrame
) -> DataFrame:
    """The 12 payment columns with dollars from cents, the merchant country
    name, currency details and the fraudster flag (16 columns)."""
    cd, c3, fr = _currency_dim(currency_details), _country3_dim(countries), _fraud_dim(fraudsters)
    cd_small, c3_small, fr_small = small_flags(cd, c3, fr)
    cd = F.broadcast(cd) if cd_small else cd
    c3 = F.broadcast(c3) if c3_small else c3
    df = transactions.join(cd, transactions["currency"] == cd["_ccy"], "left").drop("_ccy")
    df = df.join(c3, F.upper(df["merchant_country"]) == c3["_code3"], "left").drop("_code3")
    df = flag_fraudster_transactions(df, fraudsters, known_small=fr_small)
    df = df.withColumn("amount_usd", cents_to_dollars("amount_usd"))
    return df.select(*ENRICHED_COLUMNS)


def monthly_rates(fx_rates: DataFrame) -> DataFrame:
    """One rate per (currency, rate_month): identical repeats count once; a
    pair carrying two or more different rates has no usable rate."""
    return (
        fx_rates.groupBy("currency", "rate_month")
        .agg(F.min("usd_per_unit").alias("usd_per_unit"), F.max("usd_per_unit").alias("_hi"))
        .where(F.col("usd_per_unit") == F.col("_hi"))
        .drop("_hi")
    )


def _rate_dim(rates: DataFrame) -> DataFrame:
    return broadcast_if_small(
        rates.select(
            F.col("currency").alias("_rate_ccy"),
            F.col("rate_month").alias("_rate_month"),
            F.col("usd_per_unit").alias("_usd_per_unit"),
        )
    )


def _with_rate(transactions: DataFrame, rates: DataFrame, out: str = "usd_per_unit") -> DataFrame:
    """Left join a (currency, rate_month, usd_per_unit) table on the payment's
    month start; no carry-forward from other months."""
    dim = _rate_dim(rates)
    df = transactions.withColumn("rate_month", month_start("created_date"))
    cond = (df["currency"] == dim["_rate_ccy"]) & (df["rate_month"] == dim["_rate_month"])
    return df.join(dim, cond, "left").withColumnRenamed("_usd_per_unit", out).drop("_rate_ccy", "_rate_month")


def monthly_fx_lookup(transactions: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Rate of the payment's currency on the first day of its month."""
    return _with_rate(transactions, monthly_rates(fx_rates)).select("id", "currency", "rate_month", "usd_per_unit")


def convert_minor_units(transactions: DataFrame, currency_details: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``converted_usd = amount * rate * 10^-exponent`` (dollars)."""
    df = join_currency_details(transactions, currency_details)
    df = _with_rate(df, rates)
    return df.withColumn("converted_usd", minor_units_to_usd("amount", "usd_per_unit", "exponent"))


def minor_units_to_usd_table(transactions: DataFrame, currency_details: DataFrame, fx_rates: DataFrame) -> DataFrame:
    return convert_minor_units(transactions, currency_details, monthly_rates(fx_rates)).select("id", "converted_usd")


def impute_with_rates(transactions: DataFrame, currency_details: DataFrame, rates: DataFrame) -> DataFrame:
    """All payment columns with ``amount_usd`` in dollars: the recorded cents
    turned into dollars, else the amount priced at the month-start rate.

    Adds ``imputed`` (true exactly when the value came from a rate). A
    recorded amount is never changed, and an imputed value (already in
    dollars) is never scaled again.
    """
    df = convert_minor_units(transactions, currency_details, rates)
    recorded = cents_to_dollars("amount_usd")
    return df.withColumn("imputed", F.col("amount_usd").isNull() & F.col("converted_usd").isNotNull()).withColumn(
        "amount_usd", F.coalesce(recorded, F.col("converted_usd"))
    )


def impute_amount_usd(transactions: DataFrame, currency_details: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Payments with missing dollars filled from the monthly rate table."""
    return impute_with_rates(transactions, currency_details, monthly_rates(fx_rates))


def rates_with_crypto_fallback(fx_rates: DataFrame, crypto_rates: DataFrame) -> DataFrame:
    """Monthly fiat rates, plus crypto month-start prices for the
    (currency, month) pairs that have no fiat rate."""
    fiat = monthly_rates(fx_rates)
    crypto = (
        crypto_rates.where(F.col("usd_per_unit").isNotNull())
        .groupBy("currency", "rate_month")
        .agg(F.min("usd_per_unit").alias("usd_per_unit"), F.max("usd_per_unit").alias("_hi"))
        .where(F.col("usd_per_unit") == F.col("_hi"))
        .drop("_hi")
    )
    missing = crypto.join(fiat.select("currency", "rate_month"), ["currency", "rate_month"], "left_anti")
    return fiat.unionByName(missing)


def crypto_rate_fallback(
    transactions: DataFrame, currency_details: DataFrame, fx_rates: DataFrame, crypto_rates: DataFrame
) -> DataFrame:
    """As :func:`impute_amount_usd`, falling back to the crypto price."""
    return impute_with_rates(transactions, currency_details, rates_with_crypto_fallback(fx_rates, crypto_rates))


def impute_from_rate_pages(transactions: DataFrame, currency_details: DataFrame, page_rates: DataFrame) -> DataFrame:
    """As :func:`impute_amount_usd`, with rates from the deduplicated rate
    pages (one rate per page and currency) instead of the rate table."""
    rates = page_rates.where(F.col("usd_per_unit").isNotNull()).select("currency", "rate_month", "usd_per_unit")
    return impute_with_rates(transactions, currency_details, rates)


def enriched_imputed(
    transactions: DataFrame,
    currency_details: DataFrame,
    countries: DataFrame,
    fraudsters: DataFrame,
    fx_rates: DataFrame,
) -> DataFrame:
    """Enriched payments (16 columns) with dollars imputed from monthly rates."""
    imputed = impute_amount_usd(transactions, currency_details, fx_rates).select(
        *[c for c in TRANSACTION_COLUMNS], "is_crypto", "exponent"
    )
    df = join_merchant_country(imputed, countries)
    df = flag_fraudster_transactions(df, fraudsters)
    return df.select(*ENRICHED_COLUMNS)
