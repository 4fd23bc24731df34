"""Account profiles and aggregates."""

from datetime import datetime

from riskframe.operators import profile


def test_known_accounts_are_aggregated_in_one_pass_after_the_count(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "user_id string, amount long, amount_usd double, created_date timestamp_ntz"
    rows = [(f"u{i % 4}", i, None if i % 4 == 1 else float(i), datetime(2020, 1, 1)) for i in range(40)]
    payments = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    users = spark.createDataFrame([("u0",), ("u1",), ("u9",)], "id string")
    got = profile.known_user_aggregates(payments, users).collect()
    assert sorted(map(tuple, got)) == [("u0", 10, 180.0, 18.0), ("u1", 10, 0.0, None)]
    assert read.value <= 2 * len(rows)
