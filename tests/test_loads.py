"""Raw CSV loads: binding by name, the constraint report and the validated reload."""

import os

from pyspark.sql import functions as F

from riskframe import schemas
from riskframe.sources import ingest

GOOD = "0a1b2c3d-0000-4000-8000-00000000000{}"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_reload_rejects_broken_rows(spark, tmp_path):
    # Made-up raw files with one broken row per rule; header case and order differ from the declaration.
    raw = tmp_path / "raw"
    header = "ID,User_Id,AMOUNT,currency,state,created_date,merchant_category,merchant_country,entry_method,type,source,amount_usd\n"
    rows = [
        f"{GOOD.format(1)},{GOOD.format(9)},100,GBP,COMPLETED,2018-01-01 10:00:00.123456,shop,GBR,chip,CARD_PAYMENT,NYX,120.5",
        f"{GOOD.format(1)},{GOOD.format(9)},100,GBP,PENDING,2018-01-01 10:00:00.123456,shop,GBR,chip,CARD_PAYMENT,NYX,120.5",
        f"{GOOD.format(2)},{GOOD.format(9)},,GBP,COMPLETED,2018-01-01 10:00:00,shop,GBR,chip,CARD_PAYMENT,NYX,",
        f"{GOOD.format(3)},{GOOD.format(9)},5,GBP,COMPLETED,2018-01-01 10:00:00,shop,GBRX,chip,CARD_PAYMENT,NYX,",
        f"{GOOD.format(4)},not-a-uuid,5,GBP,COMPLETED,2018-01-01 10:00:00,shop,GBR,chip,CARD_PAYMENT,NYX,",
        f"{GOOD.format(5)},{GOOD.format(9)},5,GBP,COMPLETED,yesterday,shop,GBR,chip,CARD_PAYMENT,NYX,",
        f"{{{GOOD.format(6).upper()}}},{GOOD.format(9)},5,GBP,COMPLETED,2018-01-01 10:00:00,shop,NA,chip,CARD_PAYMENT,NYX,",
        f"{{{GOOD.format(6).upper()}}},{GOOD.format(9)},5,GBP,COMPLETED,2018-01-01 10:00:00,shop,NA,chip,CARD_PAYMENT,NYX,",
    ]
    _write(str(raw / "transactions" / "part-0.csv"), header + "\n".join(rows) + "\n")
    _write(str(raw / "countries" / "part-0.csv"), 'NAME,code,code3,numcode,phonecode\n"Korea, Republic of",KR,KOR,410,82\nNamibia,NA,NAM,516,264\n')
    target = str(tmp_path / "stored")
    tables = (schemas.TRANSACTIONS, schemas.COUNTRIES)
    report = {r["table_name"]: (r["loaded"], r["rejected"]) for r in ingest.etl_reload(spark, str(raw), target, tables).collect()}
    # 2 rows share an id with different state: both rejected; NULL amount, 4-letter country,
    # bad UUID and bad timestamp rejected; the braced upper-case UUID loads once.
    assert report["transactions"] == (1, 6)
    assert report["countries"] == (2, 0)
    stored = spark.read.parquet(os.path.join(target, "transactions")).collect()
    assert stored[0]["id"] == GOOD.format(6)
    countries = {r["code"]: r["name"] for r in spark.read.parquet(os.path.join(target, "countries")).collect()}
    assert countries == {"KR": "Korea, Republic of", "NA": "Namibia"}
    again = {r["table_name"]: (r["loaded"], r["rejected"]) for r in ingest.etl_reload(spark, str(raw), target, tables).collect()}
    assert again == report


def test_csv_ingest_binds_by_name_and_appends(spark, tmp_path):
    raw = tmp_path / "raw"
    _write(str(raw / "part-0.csv"), "SOURCE,id,User_ID,amount,currency,state,created_date,entry_method,type\nNYX,x1,u1,7,gbp,NA,2018-01-01 00:00:00.000001,chip,ATM\n")
    target = str(tmp_path / "t")
    spark.createDataFrame([], schemas.TRANSACTIONS.schema).write.parquet(target)
    once = ingest.csv_ingest(spark, str(raw), schemas.TRANSACTIONS, target)
    r = once.collect()[0]
    assert (r["source"], r["id"], r["user_id"], r["amount"], r["currency"], r["state"]) == ("NYX", "x1", "u1", 7, "gbp", "NA")
    assert r["created_date"].microsecond == 1 and r["merchant_country"] is None
    assert ingest.csv_ingest(spark, str(raw), schemas.TRANSACTIONS, target).count() == 2


def test_constraint_report_counts(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", "y"), ("b", None)], "ccy string, extra string"
    ).select("ccy", F.lit(2).alias("exponent"), F.lit(None).cast("boolean").alias("is_crypto"))
    rep = {(r["column_name"], r["rule"]): r["violations"] for r in ingest.constraint_check(df, schemas.CURRENCY_DETAILS).collect()}
    assert rep[("ccy", "unique")] == 2 and rep[("is_crypto", "not_null")] == 3 and rep[("ccy", "max_length")] == 0


def test_malformed_ids_stay_readable(spark):
    # Made-up ids that are no UUIDs.
    rows = spark.createDataFrame([("bad-one",), ("bad-two",)], "user_id string")
    assert sorted((r["user_id"], r["_rule"]) for r in ingest.validate(rows, schemas.FRAUDSTERS).collect()) == [("bad-one", "uuid"), ("bad-two", "uuid")]


def test_rows_with_different_unreadable_values_are_rejected_each(spark, tmp_path):
    # Made-up rows: an unreadable exponent, another one, a repeat of it, and equal values written differently.
    _write(str(tmp_path / "raw" / "currency_details" / "a.csv"), "ccy,exponent,is_crypto\nEUR,abc,false\nEUR,def,false\nEUR,def,false\nGBP,2,false\nGBP,02,False\n,1,false\n,1,true\n")
    target = str(tmp_path / "stored")
    report = ingest.etl_reload(spark, str(tmp_path / "raw"), target, (schemas.CURRENCY_DETAILS,)).collect()
    assert [tuple(r) for r in report] == [("currency_details", 1, 4)]
    rejected = spark.read.parquet(os.path.join(target, "_rejected", "currency_details")).collect()
    assert sorted(map(tuple, rejected), key=str) == [("EUR", "abc", "false", "type"), ("EUR", "def", "false", "type"), (None, "1", "false", "not_null"), (None, "1", "true", "not_null")]


def test_reload_shuffles_rows_once(spark):
    table = schemas.TRANSACTIONS
    text = spark.createDataFrame([], ", ".join(f"{c.name} string" for c in table.columns))
    plan = ingest.validate(text.repartition(3), table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
