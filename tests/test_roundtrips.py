"""Round trips that must lose nothing: JDBC, feature CSV export and the id merge."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from riskframe.plans import jobs
from riskframe.schemas import TRANSACTIONS
from riskframe.streaming import upsert


def _multiset(df):
    def key(row):
        return tuple((0, "") if v is None else (1, repr(v)) for v in row)

    return sorted((tuple(r) for r in df.collect()), key=key)


def test_jdbc_roundtrip_is_exact(spark, odd_dir):
    t = spark.read.parquet(os.path.join(odd_dir, "transactions.parquet"))
    back = jobs.jdbc_roundtrip(spark, odd_dir)
    assert back.rdd.getNumPartitions() > 1
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in t.schema.fields]
    assert _multiset(back) == _multiset(t)


def test_feature_csv_roundtrip_keeps_nulls_and_doubles(spark, medium_dir):
    # This folder holds an account id with a trailing space next to its trimmed twin.
    back = jobs.feature_csv_roundtrip(spark, medium_dir)
    built = jobs.feature_build(spark, medium_dir).drop("shares")
    assert _multiset(back) == _multiset(built.select(*back.columns))


def test_upsert_keeps_last_arrival_and_is_idempotent(spark, tmp_path):
    # Made-up arrivals: a PENDING payment sent again with its final state, and an exact repeat.
    base = ("GBP", 100, "PENDING", datetime(2018, 1, 1), None, "GBR", "chip", "u1", "CARD_PAYMENT", "NYX", "p1", None)
    final = base[:2] + ("COMPLETED",) + base[3:]
    other = ("EUR", 5, "COMPLETED", datetime(2018, 1, 2), None, None, "chip", "u2", "ATM", "NYX", "p2", 5.0)
    src = str(tmp_path / "arrivals")
    spark.createDataFrame([base, other, other, final], TRANSACTIONS.schema).coalesce(1).write.parquet(src)
    target = str(tmp_path / "target")
    arrivals = upsert.read_arrivals(spark, src)
    first = _multiset(upsert.merge_by_id(spark, target, arrivals))
    second = _multiset(upsert.merge_by_id(spark, target, arrivals))
    assert first == second
    states = {r["id"]: r["state"] for r in upsert.current(spark, target).collect()}
    assert states == {"p1": "COMPLETED", "p2": "COMPLETED"}
    assert upsert.current(spark, target).columns[0] == "id"
    assert upsert.current(spark, target).where(F.col("id") == "p2").count() == 1


def test_store_refuses_repeated_ids_and_keeps_tables(spark, tmp_path):
    import pytest

    from riskframe.sources import store

    schema = "user_id string, has_email int, is_fraudster int"
    path = str(tmp_path / "store")
    store.write_feature_store(spark.createDataFrame([("a", 1, 1), ("b", 0, None)], schema), path)
    # Made-up rows with one id twice.
    with pytest.raises(store.RepeatedUserId):
        store.write_feature_store(spark.createDataFrame([("c", 1, 1), ("c", 0, -1)], schema), path)
    kept = sorted(tuple(r) for r in store.read_feature_store(spark, path).collect())
    assert kept == [("a", 1, 1), ("b", 0, None)]


def test_csv_export_keeps_every_id(spark, tmp_path):
    from riskframe.operators.features import Vocabulary
    from riskframe.sources import store

    # Made-up ids with spaces, quotes and line breaks.
    ids = [" a", "b ", '"c"', "d\ne", "f\r\ng", "h\ri", "j,k"]
    schema = ("user_id string, has_email int, birth_year int, kyc int, failed_sign_in_attempts int, transaction_count bigint, "
              "mean_transaction_period bigint, total_amount_usd double, median_amount_usd double, shares map<string, double>, is_fraudster int")
    rows = spark.createDataFrame([(i, 1, None, 0, 0, 5, None, 0.1, None, {"state_X": 0.5}, -1) for i in ids], schema)
    path, vocab = str(tmp_path / "csv"), Vocabulary((("state", "X"),))
    store.export_csv(rows, vocab, path)
    back = store.import_csv(spark, path, rows.drop("is_fraudster").schema, vocab)
    assert sorted(r["user_id"] for r in back.where("state_X = 0.5 AND is_fraudster = -1").collect()) == sorted(ids)


def test_feature_build_refuses_repeated_accounts(spark, odd_dir):
    import pytest

    from riskframe.sources.store import RepeatedUserId

    countries = spark.read.parquet(os.path.join(odd_dir, "countries.parquet"))
    repeated = countries.where(F.col("code").isNotNull()).groupBy("code").count().where("count > 1").count()
    if repeated == 0:
        pytest.skip("no repeated country code in this folder")
    with pytest.raises(RepeatedUserId):
        jobs.feature_build(spark, odd_dir)


def test_shares_come_in_vocabulary_order_whatever_order_a_map_has(spark):
    from riskframe.operators.features import Vocabulary, shares_in_order

    vocab = Vocabulary((("source", "NYX"), ("source", "MINOS")))
    maps = [{"source_NYX": 0.25, "source_MINOS": 0.75}, {"source_MINOS": 0.75, "source_NYX": 0.25}, {"source_MINOS": 1.0}]
    rows = spark.createDataFrame([(i, m) for i, m in enumerate(maps)], "i int, shares map<string,double>")
    got = [r[0] for r in rows.orderBy("i").select(shares_in_order("shares", vocab)).collect()]
    assert got == [[0.25, 0.75], [0.25, 0.75], [None, 1.0]]
