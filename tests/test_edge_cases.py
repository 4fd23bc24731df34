"""Rare inputs that must neither be lost nor misread."""

import os
import time

from pyspark.sql import functions as F

from riskframe.functions.columns import is_uuid
from riskframe.operators import profile
from riskframe.schemas import BY_NAME
from riskframe.sources import ingest
from riskframe.streaming import enrichment


def test_mean_period_of_billions_of_payments(spark):
    row = spark.sql("SELECT 3000000000L AS n, TIMESTAMP_NTZ'2017-01-01' AS a, TIMESTAMP_NTZ'2019-01-01' AS b")
    assert row.select(profile.period_expr("n", "a", "b")).first()[0] == 0


def test_uuid_with_a_line_break_is_refused(spark):
    good = "12345678-1234-1234-1234-123456789abc"
    rows = spark.createDataFrame([(good,), (good + "\n",)], "id string").select(is_uuid("id")).collect()
    assert [r[0] for r in rows] == [True, False]


def test_files_with_other_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ccy,exponent,is_crypto\nEUR,2,false\n")
    (tmp_path / "b.csv").write_text("Exponent,IS_CRYPTO,CCY\n8,true,BTC\n")
    rows = ingest.read_raw_csv(spark, str(tmp_path), BY_NAME["currency_details"]).select("ccy", "exponent").collect()
    assert {tuple(r) for r in rows} == {("EUR", "2"), ("BTC", "8")}


def test_a_file_a_month_old_is_still_read(spark, small_dir, tmp_path):
    source, sink = tmp_path / "in", str(tmp_path / "out")
    rows = spark.read.parquet(os.path.join(small_dir, "transactions.parquet")).limit(10).coalesce(1)

    def run():
        stream = enrichment.payment_stream(spark, str(source))
        stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(sink).awaitTermination()

    rows.write.parquet(str(source))
    run()
    known = set(source.iterdir())
    rows.write.mode("append").parquet(str(source))
    for path in set(source.iterdir()) - known:
        os.utime(path, (time.time() - 30 * 86400,) * 2)
    run()
    assert spark.read.parquet(sink).count() == 2 * rows.count()


def test_velocity_does_not_depend_on_the_time_zone(spark):
    hours = spark.range(80).select(
        F.col("id").cast("string").alias("id"), F.lit("u").alias("user_id"), F.lit(1.0).alias("amount_usd"),
        F.expr("TIMESTAMP_NTZ'2018-03-24 00:30:00' + INTERVAL '1' HOUR * int(id)").alias("created_date"),
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        found = []
        for name in ("UTC", "Europe/London"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(sorted(map(tuple, profile.payment_velocity(hours).select("id", "payments_window").collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
