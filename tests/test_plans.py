"""Physical plans: broadcast dimension joins, pruned reads, pushed filters, no Python."""

from riskframe.operators import features
from riskframe.plans import jobs
from riskframe.session import work_dir
from riskframe.sources import store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_dimensions_and_prunes(spark, small_dir):
    plan = _plan(jobs.enrich_transactions(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_profile_reads_only_needed_payment_columns(spark, small_dir):
    plan = _plan(jobs.user_profile(spark, small_dir))
    assert "merchant_category" not in plan and "entry_method" not in plan
    assert "BatchEvalPython" not in plan


def test_lookup_pushes_filter_into_scan(spark, small_dir):
    path = work_dir(spark, "plan-store")
    store.write_feature_store(jobs.feature_rows(spark, small_dir), path)
    df = store.feature_lookup(spark, path, ["a", "b"])
    plan = _plan(df)
    pushed = plan[plan.index("PushedFilters"):]
    assert "In(user_id, [a,b])" in pushed.split("]],")[0] + "]]"


def test_velocity_shuffles_payments_once(spark, small_dir):
    plan = _plan(jobs.payment_velocity(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert "SortMergeJoin" not in plan


def test_shares_shuffle_category_counts_once(spark):
    counts = spark.createDataFrame([("a", "currency", "EUR", 1), ("a", "currency", "GBP", 2), ("a", "currency", "GBP", 1), ("b", "source", "APP", 1)], "user_id string, feature string, category string, n long")
    vocab = features.Vocabulary((("currency", "CHF"), ("currency", "EUR"), ("currency", "GBP"), ("currency", "USD"), ("source", "WEB")))
    shares = features.shares_of_counts(counts, vocab)
    assert _plan(shares).count("Exchange hashpartitioning(user_id") == 1
    assert {r["user_id"]: r["shares"] for r in shares.collect()} == {"a": [0.0, 0.25, 0.75, 0.0, None], "b": [None] * 5}
