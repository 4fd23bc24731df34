"""Laws that hold without a fixed expected output."""

import math

from pyspark.sql import functions as F

from riskframe.plans import jobs


def test_approx_quantile_rank_bound(spark, medium_dir):
    prof = jobs.user_profile(spark, medium_dir)
    q = jobs.total_usd_quantile_approx(spark, medium_dir).first()["q"]
    values = [r["total_amount_usd"] for r in prof.where(F.col("total_amount_usd").isNotNull()).collect()]
    n = len(values)
    at_or_below = sum(1 for v in values if v <= q * (1 + 1e-12))
    # Two runs may sum an account's doubles in a different order, so q is
    # matched to a value within rounding.
    assert any(math.isclose(q, v, rel_tol=1e-9) for v in values)
    assert abs(at_or_below - 0.99 * n) <= 0.01 * n + 1


def test_feature_matrix_agrees_with_long_shares(spark, small_dir):
    fm = {r["user_id"]: r["shares"] for r in jobs.feature_matrix(spark, small_dir).collect()}
    keys = {frozenset(v) for v in fm.values()}
    assert len(keys) == 1
    for r in jobs.user_category_shares(spark, small_dir).collect():
        got = fm[r["user_id"]][f"{r['feature']}_{r['category']}"]
        assert (got is None and r["share"] is None) or math.isclose(got, r["share"])


def test_shares_sum_to_one_or_are_null(spark, small_dir):
    sums = (
        jobs.user_category_shares(spark, small_dir)
        .groupBy("user_id", "feature")
        .agg(F.sum("share").alias("s"), F.count("share").alias("k"))
        .collect()
    )
    for r in sums:
        assert r["k"] == 0 or math.isclose(r["s"], 1.0, rel_tol=1e-9)


def test_imputation_never_changes_a_recorded_amount(spark, small_dir):
    rec = {r["id"]: r["amount_usd_dollars"] for r in jobs.usd_from_cents(spark, small_dir).collect()}
    for r in jobs.impute_amount_usd(spark, small_dir).collect():
        if rec[r["id"]] is not None:
            assert r["amount_usd"] == rec[r["id"]] and not r["imputed"]
