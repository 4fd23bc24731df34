"""Decisions from a stopped and restarted stream equal those from all payments at once."""

import pytest

from riskframe.operators import features
from riskframe.plans import jobs
from riskframe.plans.inputs import tables
from riskframe.streaming import patrol


def test_folders_hold_every_batch_once():
    for last in range(200):
        held = [b for f in patrol._folders(last) for b in range(f, f - patrol._taken_in(f), -1)]
        assert held == list(range(last, -1, -1))


def test_refresh_tells_what_became_of_each_account(spark, small_dir):
    got = {r["user_id"]: r for r in jobs.feature_refresh(spark, small_dir).collect()}
    want = {r["user_id"]: r for r in jobs.feature_rows(spark, small_dir).collect()}
    assert set(got) == set(want)
    payments, users = tables(spark, small_dir, "transactions", "users")
    late = "created_date >= '2019-01-01'"
    arrived = {r[0] for r in payments.where(late).select("user_id").union(users.where(late).select("id")).collect()}
    assert {r["change"] for r in got.values()} == {"added", "updated", "kept"}
    for user, row in got.items():
        assert (row["transaction_count"], row["total_amount_usd"]) == (want[user]["transaction_count"], pytest.approx(want[user]["total_amount_usd"]))
        if row["change"] == "kept":
            assert user not in arrived and row["old_transaction_count"] == row["transaction_count"]
        else:
            assert user in arrived
        if row["change"] == "added":
            assert row["old_transaction_count"] is None
