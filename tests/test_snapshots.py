"""Features at past dates equal a rebuild from tables that end there."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from riskframe.operators import quantiles, snapshots
from riskframe.plans import jobs
from riskframe.plans.inputs import imputed_transactions
from tests.conftest import assert_same_rows

EARLY, LATE = date(2017, 9, 1), date(2018, 7, 1)


def _flat(rows):
    return [(*r[:-2], *sum(sorted(r["shares"].items()), ()), r["is_fraudster"]) for r in rows.collect()]


@pytest.mark.parametrize("hot", [quantiles.HOT_THRESHOLD, 40])
def test_snapshot_equals_a_build_from_the_past_alone(spark, small_dir, tmp_path, monkeypatch, hot):
    monkeypatch.setattr(snapshots, "hot_keys", lambda df, keys: quantiles.hot_keys(df, keys, hot))
    got = jobs.feature_snapshots(spark, small_dir, [LATE, EARLY, date(2001, 1, 1)])
    assert got.where(F.col("cutoff") == date(2001, 1, 1)).count() == 0
    for cutoff in (EARLY, LATE):
        past = str(tmp_path / str(cutoff))
        for name in ("transactions", "users", "countries", "currency_details", "fx_rates"):
            table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
            kept = table.where(F.col("created_date") < F.lit(cutoff).cast("timestamp_ntz")) if name in ("transactions", "users") else table
            kept.write.parquet(os.path.join(past, f"{name}.parquet"))
        want = _flat(jobs.feature_build(spark, past))
        assert want
        assert_same_rows(_flat(got.where(F.col("cutoff") == cutoff).drop("cutoff")), want)


def test_rows_over_an_older_vocabulary(spark, small_dir):
    users, countries = (spark.read.parquet(os.path.join(small_dir, f"{n}.parquet")) for n in ("users", "countries"))
    taken = snapshots.Snapshots(imputed_transactions(spark, small_dir), users, countries, [EARLY, snapshots.NOW])
    old = taken.vocabulary(EARLY)
    keys = {frozenset(r["shares"]) for r in taken.rows(snapshots.NOW, old).collect()}
    assert keys == {frozenset(old.keys)}
