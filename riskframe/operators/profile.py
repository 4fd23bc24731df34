"""Per-account payment aggregates and the account profile.

All aggregates of one account come from a single ``groupBy('user_id').agg``
with partial (map-side) aggregation, so the busiest account costs one
partial row per task. The exact median runs through
:func:`riskframe.operators.quantiles.exact_quantiles`, which splits hot
accounts instead of buffering them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.sizing import broadcast_if_small
from riskframe.operators.joins import join_splitting_hot_keys
from riskframe.operators.ordering import previous_timestamp
from riskframe.operators.quantiles import HOT_THRESHOLD, exact_quantiles, hot_keys

USER_COLUMNS = [
    "id", "has_email", "phone_country", "is_fraudster", "terms_version", "created_date", "state",
    "country", "birth_year", "kyc", "failed_sign_in_attempts",
]
AGGREGATE_COLUMNS = ["transaction_count", "mean_transaction_period", "total_amount_usd", "median_amount_usd"]
PROFILE_COLUMNS = USER_COLUMNS + ["country_name"] + AGGREGATE_COLUMNS



def user_transaction_count(transactions: DataFrame) -> DataFrame:
    """Payments with a non-NULL amount per account (0 when all are NULL)."""
    return transactions.groupBy("user_id").agg(F.count("amount").alias("transaction_count"))


def user_total_usd(imputed: DataFrame) -> DataFrame:
    """Sum of dollar amounts per account; 0.0 when every amount is missing."""
    return imputed.groupBy("user_id").agg(F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("total_amount_usd"))


def user_median_usd(imputed: DataFrame) -> DataFrame:
    """Exact median dollar amount per account; NULL without any amount."""
    users = imputed.select("user_id").distinct()
    med = exact_quantiles(imputed, ["user_id"], "amount_usd", {"median_amount_usd": 0.5})
    return users.join(med, "user_id", "left")


def period_expr(n: str, first: str, last: str) -> F.Column:
    # Two whole divisions instead of one by a product, which overflows for billions of payments.
    # The difference of two zoneless times is an interval, whatever the session's time zone.
    hours = F.expr(f"bigint(extract(DAY FROM ({last} - {first}))) * 24 + extract(HOUR FROM ({last} - {first}))")
    return F.when(F.col(n) > 1, F.call_function("div", hours, F.col(n) - 1)).cast("bigint")


def mean_transaction_period(transactions: DataFrame) -> DataFrame:
    """Mean gap between consecutive payments, floored to whole hours.

    In (created_date, id) order the gaps telescope, so their mean is
    ``(latest - earliest) / (n - 1)``: an aggregate, with no window at all.
    """
    agg = transactions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("created_date").alias("_first"), F.max("created_date").alias("_last")
    )
    return agg.select("user_id", period_expr("_n", "_first", "_last").alias("mean_transaction_period"))


def transaction_gaps(transactions: DataFrame) -> DataFrame:
    """Microseconds since the account's previous payment in (created_date, id) order."""
    prev = previous_timestamp(transactions.select("id", "user_id", "created_date"), "user_id", "created_date", "id")
    gap = F.abs(F.expr("timestampdiff(MICROSECOND, previous_ts, created_date)"))
    return prev.select("id", "user_id", "created_date", gap.cast("bigint").alias("gap_microseconds"))


def user_aggregates(imputed: DataFrame, hot_threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Count, mean period, total and median per account, over every payment row.

    ``imputed`` carries ``amount_usd`` in dollars after imputation. One pass
    computes all four; accounts with more than ``hot_threshold`` payments
    (found by a cheap key-only count) take their median from the
    distributed selection instead of the in-aggregate ``percentile``.
    """
    hot = hot_keys(imputed.select("user_id"), ["user_id"], hot_threshold)
    rows = imputed
    value = F.col("amount_usd")
    if hot is not None:
        rows = imputed.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), "user_id", "left")
        value = F.when(F.col("_hot").isNull(), F.col("amount_usd"))
    agg = rows.groupBy("user_id").agg(
        F.count("amount").alias("transaction_count"),
        F.count(F.lit(1)).alias("_n"),
        F.min("created_date").alias("_first"),
        F.max("created_date").alias("_last"),
        F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("total_amount_usd"),
        F.percentile(value, F.lit(0.5)).alias("median_amount_usd"),
    )
    agg = agg.select(
        "user_id",
        "transaction_count",
        period_expr("_n", "_first", "_last").alias("mean_transaction_period"),
        "total_amount_usd",
        "median_amount_usd",
    )
    if hot is None:
        return agg
    hot_rows = imputed.join(F.broadcast(hot), "user_id", "left_semi")
    hot_median = exact_quantiles(hot_rows, ["user_id"], "amount_usd", {"_hot_median": 0.5}, hot_threshold=0)
    return agg.join(F.broadcast(hot_median), "user_id", "left").select(
        "user_id", "transaction_count", "mean_transaction_period", "total_amount_usd",
        F.coalesce("_hot_median", "median_amount_usd").alias("median_amount_usd"),
    )


def join_user_country(users: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct account rows with the name of their country (exact two-letter
    code, inner join: unmatched accounts drop out)."""
    dim = broadcast_if_small(
        countries.where(F.col("code").isNotNull()).select(F.col("code").alias("_code"), F.col("name").alias("country_name"))
    )
    distinct_users = users.select(*USER_COLUMNS).dropDuplicates()
    return distinct_users.join(dim, distinct_users["country"] == dim["_code"], "inner").drop("_code")


def user_profile(users: DataFrame, countries: DataFrame, imputed: DataFrame) -> DataFrame:
    """Account rows (with country name) full-outer-joined to their aggregates.

    An account without payments has all four aggregates NULL; an account
    known only from payments gets NULL attributes.
    """
    return with_aggregates(join_user_country(users, countries), user_aggregates(imputed))


def with_aggregates(profiles: DataFrame, agg: DataFrame) -> DataFrame:
    """As :func:`user_profile`, from account rows and aggregates."""
    joined = profiles.join(agg, profiles["id"] == agg["user_id"], "full")
    cols = [F.coalesce(profiles["id"], agg["user_id"]).alias("id")]
    cols += [profiles[c] for c in USER_COLUMNS[1:]] + [profiles["country_name"]]
    cols += [agg[c] for c in AGGREGATE_COLUMNS]
    return joined.select(*cols)


def known_user_aggregates(imputed: DataFrame, users: DataFrame) -> DataFrame:
    """Count, total and median for accounts present in the user table."""
    ids = users.select(F.col("id").alias("_uid")).distinct()
    known = join_splitting_hot_keys(imputed, ids, "user_id", "_uid", "left_semi")
    return user_aggregates(known).select("user_id", "transaction_count", "total_amount_usd", "median_amount_usd")


def transaction_label_lookup(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Each payment with its account's ``is_fraudster`` label; NULL for an unknown account."""
    labels = users.select(F.col("id").alias("_uid"), F.col("is_fraudster").alias("_label")).dropDuplicates()
    joined = join_splitting_hot_keys(transactions, labels, "user_id", "_uid", "left")
    return joined.select("id", "user_id", F.col("_label").alias("is_fraudster"))


def country_short_name(users: DataFrame, transactions: DataFrame, countries: DataFrame, length: int = 15) -> DataFrame:
    """Short country names (first ``length`` characters) by exact two-letter
    account code or exact three-letter merchant code, for chart labels."""
    by_code = countries.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("name").alias("_name"))
    by_code3 = countries.where(F.col("code3").isNotNull()).groupBy("code3").agg(F.min("name").alias("_name"))
    acc = users.where(F.col("country").isNotNull()).select(F.col("country").alias("code")).distinct()
    mer = transactions.where(F.col("merchant_country").isNotNull()).select(F.col("merchant_country").alias("code3")).distinct()
    a = acc.join(broadcast_if_small(by_code), "code", "left").select(
        F.lit("code").alias("kind"), "code", F.substring("_name", 1, length).alias("short_name")
    )
    m = mer.join(broadcast_if_small(by_code3), "code3", "left").select(
        F.lit("code3").alias("kind"), F.col("code3").alias("code"), F.substring("_name", 1, length).alias("short_name")
    )
    return a.unionByName(m)


def user_daily_activity(imputed: DataFrame) -> DataFrame:
    """Per account and calendar day: payments, payments with an amount,
    dollars after imputation and distinct currencies.

    Grouping by (account, day) spreads a busy account over its days.
    """
    day = F.to_date("created_date").alias("day")
    return imputed.groupBy("user_id", day).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count("amount").alias("payments_with_amount"),
        F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("amount_usd"),
        F.count_distinct("currency").alias("currencies"),
    )


def payment_velocity(imputed: DataFrame, hours: int = 24) -> DataFrame:
    """For every payment: the account's payments and dollars in the ``hours``
    up to and including its time (``[t - hours, t]``, repeats included).

    A window partitioned by account would put the busiest account in one
    task. Instead time is cut into slots of ``hours``, so only two slots count
    for a payment: its own up to ``t``, and the one before from ``t - hours``
    on. Each payment therefore stands in its own slot's partition and, moved on
    by ``hours``, in the next one's, and a running window in each direction
    gives both parts after a single shuffle.

    Payments without an account or a time are left out.
    """
    # A number, because truncating to an instant would depend on the session's time zone.
    hour = F.datediff(F.to_date("created_date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("created_date")
    rows = imputed.where(F.col("user_id").isNotNull() & F.col("created_date").isNotNull()).select(
        "id", "user_id", "created_date", F.coalesce("amount_usd", F.lit(0.0)).alias("_usd"), F.floor(hour / hours).alias("_slot"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("_moved"),
    )
    moved = F.col("_moved")
    placed = rows.select(
        F.when(~moved, F.col("id")).alias("id"), "user_id", "_usd", "_moved", (F.col("_slot") + moved.cast("int")).alias("_slot"),
        F.when(moved, F.col("created_date") + F.expr(f"INTERVAL {hours} HOURS")).otherwise(F.col("created_date")).alias("created_date"),
    )
    slot = Window.partitionBy("user_id", "_slot")
    own = slot.orderBy("created_date").rangeBetween(Window.unboundedPreceding, 0)
    before = slot.orderBy(F.desc("created_date")).rangeBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "id", "user_id", "created_date", "_moved",
        (F.count_if(~moved).over(own) + F.count_if(moved).over(before)).alias("payments_window"),
        (F.sum(F.when(~moved, F.col("_usd")).otherwise(0.0)).over(own) + F.sum(F.when(moved, F.col("_usd")).otherwise(0.0)).over(before)).alias("amount_usd_window"),
    ).where(~moved).drop("_moved")
