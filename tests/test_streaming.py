"""Streams over arriving files, restarted mid-way, against the batch results."""

import math
from datetime import datetime, timedelta

from riskframe.operators import enrich, profile
from riskframe.schemas import TRANSACTIONS
from riskframe.streaming import enrichment
from riskframe.streaming import profile as stream_profile


def _payments(spark, start, n, late=False):
    """Made-up payments; with ``late`` their times fall before earlier files."""
    rows = []
    for i in range(n):
        ts = start + timedelta(hours=i * 7)
        if late:
            ts -= timedelta(days=20)
        rows.append(("GBP", 100 + i, "COMPLETED", ts, None, "GBR", "chip", f"u{i % 3}", "CARD_PAYMENT", "NYX", f"p{start.day}-{i}", None if i % 4 == 0 else 150.0 + i))
    rows.append(rows[-1])  # an exact repeat
    return spark.createDataFrame(rows, TRANSACTIONS.schema)


def _dims(spark):
    cd = spark.createDataFrame([("GBP", 2, False)], "ccy string, exponent int, is_crypto boolean")
    fx = spark.createDataFrame(
        [(datetime(2018, m, 1).date(), "GBP", 1.2 + m / 100) for m in range(1, 13)], "rate_month date, currency string, usd_per_unit double"
    )
    countries = spark.createDataFrame([("GB", "United Kingdom", "gBR", 826, 44)], "code string, name string, code3 string, numcode int, phonecode int")
    fraudsters = spark.createDataFrame([("u1",)], "user_id string")
    return cd, countries, fraudsters, fx


def test_streams_survive_restart_and_match_batch(spark, tmp_path):
    cd, countries, fraudsters, fx = _dims(spark)
    source = str(tmp_path / "source")
    files = [_payments(spark, datetime(2018, 3, 1), 10), _payments(spark, datetime(2018, 4, 1), 10), _payments(spark, datetime(2018, 5, 1), 6, late=True)]
    files[0].coalesce(1).write.mode("append").parquet(source)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    state, ckpt2 = str(tmp_path / "state"), str(tmp_path / "ckpt2")
    enrichment.run_enrichment(spark, source, cd, countries, fraudsters, fx, sink, ckpt)
    stream_profile.run_profile_stream(spark, source, cd, fx, state, ckpt2)
    for f in files[1:]:
        f.coalesce(1).write.mode("append").parquet(source)
    enrichment.run_enrichment(spark, source, cd, countries, fraudsters, fx, sink, ckpt, max_files_per_trigger=1)
    stream_profile.run_profile_stream(spark, source, cd, fx, state, ckpt2, max_files_per_trigger=1)

    everything = files[0].unionByName(files[1]).unionByName(files[2])
    batch = enrich.enriched_imputed(everything, cd, countries, fraudsters, fx)
    streamed = enrichment.read_sink(spark, sink)
    assert sorted(map(tuple, streamed.select(*batch.columns).collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)

    want = {r["user_id"]: r for r in profile.user_aggregates(enrich.impute_amount_usd(everything, cd, fx)).collect()}
    got = {r["user_id"]: r for r in stream_profile.read_profile(spark, state).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g["transaction_count"] == w["transaction_count"]
        assert g["mean_transaction_period"] == w["mean_transaction_period"]
        assert math.isclose(g["total_amount_usd"], w["total_amount_usd"])
        assert math.isclose(g["median_amount_usd"], w["median_amount_usd"])
