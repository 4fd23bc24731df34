"""Accounts that match combinations of payment traits."""

from collections import defaultdict
from itertools import combinations

from riskframe.operators import patterns


def test_accounts_are_counted_once_across_batches(spark):
    # Made-up payments: each account's rows are spread over several small batches.
    rows = [(f"u{i % 7}", *("ab"[(i * k) % 5 % 2] if (i + k) % 4 else None for k in range(1, 8))) for i in range(90)]
    payments = spark.createDataFrame(rows, "user_id string, " + ", ".join(f"{t} string" for t in patterns.TRAITS))
    want = defaultdict(set)
    for user, *values in rows:
        numbers = [0 if v is None else "ab".index(v) + 1 for v in values]
        for n in (1, 2, 3):
            for chosen in combinations(range(7), n):
                if all(numbers[t] for t in chosen):
                    want[tuple(numbers[t] if t in chosen else 0 for t in range(7))].add(user)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        numbered = patterns._numbered(payments, {t: ["a", "b"] for t in patterns.TRAITS})
        got = patterns._count_matches(numbered, [3] * 7, 3).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {tuple(r[:-1]): r["n"] for r in got} == {pattern: len(users) for pattern, users in want.items()}
