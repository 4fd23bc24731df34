"""Hand-computed cases for the rules that are easy to get wrong."""

import math
import random
from datetime import datetime

import pytest

from riskframe.operators import enrich, explore, features, profile
from riskframe.operators.quantiles import exact_quantiles

TX_SCHEMA = (
    "currency string, amount bigint, state string, created_date timestamp_ntz, merchant_category string, "
    "merchant_country string, entry_method string, user_id string, type string, source string, id string, "
    "amount_usd double"
)
USER_SCHEMA = (
    "id string, has_email int, phone_country string, is_fraudster boolean, terms_version date, "
    "created_date timestamp_ntz, state string, country string, birth_year int, kyc string, failed_sign_in_attempts int"
)


@pytest.fixture(scope="module")
def small_world(spark):
    """Made-up accounts A-D and five payments (see the expected profile below)."""
    countries = spark.createDataFrame(
        [("GB", "United Kingdom", "gBR", 826, 44), ("FR", "France", "FRA", 250, 33), (None, "Namibia", "nAM", 516, 264)],
        "code string, name string, code3 string, numcode int, phonecode int",
    )
    cd = spark.createDataFrame([("GBP", 2, False), ("JPY", 0, False), ("BTC", 8, True)], "ccy string, exponent int, is_crypto boolean")
    fx = spark.createDataFrame(
        [(datetime(2018, 1, 1).date(), "GBP", 1.25), (datetime(2018, 1, 1).date(), "JPY", 0.01)],
        "rate_month date, currency string, usd_per_unit double",
    )
    users = spark.createDataFrame(
        [
            ("A", 1, "GB", True, None, datetime(2017, 1, 1), "LOCKED", "GB", 1980, "PASSED", 0),
            ("B", 1, "FR", False, None, datetime(2017, 1, 1), "ACTIVE", "FR", 1981, None, 0),
            ("C", 0, "GB", False, None, datetime(2017, 1, 1), "ACTIVE", "GB", 1982, "PASSED", 1),
            ("D", 1, "NA", False, None, datetime(2017, 1, 1), "ACTIVE", "NA", 1983, "PASSED", 2),
        ],
        USER_SCHEMA,
    )
    tx = spark.createDataFrame(
        [
            ("GBP", 1000, "COMPLETED", datetime(2018, 1, 2, 0), None, "GBR", "chip", "A", "CARD_PAYMENT", "S1", "t1", 1300.0),
            ("GBP", 2000, "COMPLETED", datetime(2018, 1, 2, 10), None, "GBR", "chip", "A", "CARD_PAYMENT", "S1", "t2", None),
            ("JPY", 500, "COMPLETED", datetime(2018, 1, 2, 3), None, None, "chip", "A", "CARD_PAYMENT", "S1", "t3", None),
            ("BTC", 100000000, "COMPLETED", datetime(2018, 1, 5), None, None, "chip", "B", "CARD_PAYMENT", "S1", "t4", None),
            ("GBP", 800, "COMPLETED", datetime(2018, 1, 7), None, "FRA", "chip", "D", "CARD_PAYMENT", "S1", "t5", 1000.0),
        ],
        TX_SCHEMA,
    )
    return {"countries": countries, "cd": cd, "fx": fx, "users": users, "tx": tx}


def test_imputation_keeps_recorded_and_never_rescales(small_world):
    w = small_world
    got = {r["id"]: r["amount_usd"] for r in enrich.impute_amount_usd(w["tx"], w["cd"], w["fx"]).collect()}
    assert got == {"t1": 13.0, "t2": 25.0, "t3": 5.0, "t4": None, "t5": 10.0}


def test_profile_hand_case(small_world):
    w = small_world
    imputed = enrich.impute_amount_usd(w["tx"], w["cd"], w["fx"])
    prof = {r["id"]: r for r in profile.user_profile(w["users"], w["countries"], imputed).collect()}
    assert set(prof) == {"A", "B", "C", "D"}
    a, b, c, d = prof["A"], prof["B"], prof["C"], prof["D"]
    assert (a["transaction_count"], a["total_amount_usd"], a["median_amount_usd"], a["mean_transaction_period"]) == (3, 43.0, 13.0, 5)
    assert (b["transaction_count"], b["total_amount_usd"], b["median_amount_usd"], b["mean_transaction_period"]) == (1, 0.0, None, None)
    assert (c["transaction_count"], c["total_amount_usd"], c["median_amount_usd"]) == (None, None, None)
    assert d["is_fraudster"] is None and d["country_name"] is None and d["total_amount_usd"] == 10.0
    vocab = features.fit_vocabulary(w["tx"])
    fm = {r["user_id"]: r for r in features.feature_matrix(profile.user_profile(w["users"], w["countries"], imputed), w["tx"], vocab).collect()}
    assert fm["A"]["kyc"] == 1 and fm["B"]["kyc"] == 0 and fm["D"]["kyc"] == 0
    assert math.isclose(fm["A"]["shares"]["currency_GBP"], 2 / 3)
    assert fm["A"]["shares"]["merchant_country_GBR"] == 1.0
    assert fm["B"]["shares"]["currency_GBP"] == 0.0 and fm["B"]["shares"]["merchant_country_GBR"] is None
    assert all(v is None for v in fm["C"]["shares"].values())
    assert fm["D"]["shares"]["currency_GBP"] == 1.0 and fm["D"]["shares"]["merchant_country_GBR"] == 0.0


def test_frequent_categories_threshold_is_strict(spark):
    rows = [("u", "x")] * 999 + [("u", "y")]
    tx = spark.createDataFrame(rows, "user_id string, currency string")
    kept = {r["category"] for r in features.frequent_categories(tx, ["currency"]).collect()}
    assert kept == {"x"}


def test_quantile_and_trim(spark):
    prof = spark.createDataFrame([(str(i), v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])], "id string, total_amount_usd double")
    q = explore.total_usd_quantile(prof).first()["q"]
    assert math.isclose(q, 9.79)
    kept = sorted(r["total_amount_usd"] for r in explore.trim_outliers(prof, q).collect())
    assert kept == [1.0, 2.0, 3.0]
    empty = spark.createDataFrame([("a", None)], "id string, total_amount_usd double")
    assert explore.total_usd_quantile(empty).collect()[0]["q"] is None


@pytest.mark.parametrize(
    "counts,expected",
    [({"a": 96, "b": 2, "c": 2}, {"a": 96, "OTHER": 4}), ({"a": 98, "b": 2}, {"a": 98, "b": 2})],
)
def test_merge_small_categories(spark, counts, expected):
    df = spark.createDataFrame([("c", True, k, v) for k, v in counts.items()], "column_name string, is_fraudster boolean, category string, n bigint")
    got = {r["category"]: r["n"] for r in explore.merge_small_categories(df, less_than=0.05).collect()}
    assert got == expected


def test_hot_group_quantiles_match_percentile(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)] + [("hot", rng.random()) for _ in range(500)]
    rows += [(f"g{i % 7}", rng.gauss(0, 100)) for i in range(700)] + [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "med": 0.5, "q99": 0.99}
    fast = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, hot_threshold=100, resolve_rows=50).collect()}
    plain = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert set(fast) == set(plain)
    for g in plain:
        for name in probs:
            assert math.isclose(fast[g][name], plain[g][name], rel_tol=1e-12, abs_tol=1e-12), (g, name)
    whole = exact_quantiles(df, [], "v", {"med": 0.5}, hot_threshold=10, resolve_rows=20).first()["med"]
    assert math.isclose(whole, exact_quantiles(df, [], "v", {"med": 0.5}).first()["med"])


def test_profile_with_hot_accounts_matches_plain(small_world):
    w = small_world
    imputed = enrich.impute_amount_usd(w["tx"], w["cd"], w["fx"])
    plain = sorted(profile.user_aggregates(imputed).collect())
    split = sorted(profile.user_aggregates(imputed, hot_threshold=1).collect())
    assert plain == split


def test_hot_key_join_matches_plain_join(spark):
    from riskframe.operators.joins import join_splitting_hot_keys

    # Made-up payments where one account holds a third of the rows.
    big = spark.createDataFrame([(f"t{i}", "hot" if i % 3 == 0 else f"u{i % 50}") for i in range(600)] + [("tx", None)], "id string, user_id string")
    small = spark.createDataFrame([("hot", True)] + [(f"u{i}", i % 2 == 0) for i in range(0, 50, 2)], "_uid string, flag boolean")
    for how in ("left", "inner", "left_semi", "left_anti"):
        split = join_splitting_hot_keys(big, small, "user_id", "_uid", how, hot_threshold=100, max_broadcast_rows=5)
        plain = big.join(small, big["user_id"] == small["_uid"], how)
        assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr), how


def test_payment_velocity_edges_match_brute_force(spark):
    from datetime import timedelta

    # Made-up payments: exactly 24 h apart, repeats at one instant, hour edges.
    t0 = datetime(2018, 3, 1, 10, 0, 0)
    times = [t0, t0, t0 + timedelta(minutes=59, seconds=59), t0 + timedelta(hours=1), t0 + timedelta(hours=24),
             t0 + timedelta(hours=24, microseconds=1), t0 + timedelta(hours=47, minutes=30), t0 + timedelta(days=5)]
    rows = [(f"p{i}", "u", ts, float(i)) for i, ts in enumerate(times)] + [("q", "v", t0, None)]
    df = spark.createDataFrame(rows, "id string, user_id string, created_date timestamp_ntz, amount_usd double")
    got = {r["id"]: (r["payments_window"], r["amount_usd_window"]) for r in profile.payment_velocity(df).collect()}
    for pid, user, ts, _ in rows:
        inside = [r for r in rows if r[1] == user and ts - timedelta(hours=24) <= r[2] <= ts]
        want = (len(inside), sum(r[3] or 0.0 for r in inside))
        assert got[pid][0] == want[0] and math.isclose(got[pid][1], want[1]), (pid, got[pid], want)
