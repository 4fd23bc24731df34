"""Quantiles of values that count several times."""

import pytest
from pyspark.sql import functions as F

from riskframe.operators.quantiles import exact_quantiles
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("hot", [10**6, 0])
def test_counted_values_equal_repeated_ones(spark, hot):
    counted = spark.range(300).select((F.col("id") % 3).alias("g"), F.when(F.col("id") % 17 > 0, F.col("id") * 7919 % 101).alias("v"), (F.col("id") % 5 + 1).alias("n"))
    repeated = counted.select("g", "v", F.explode(F.sequence(F.lit(1), "n")))
    probs = {"low": 0.1, "median": 0.5}
    got = exact_quantiles(counted, ["g"], "v", probs, hot_threshold=hot, resolve_rows=5, times="n")
    want = repeated.where("v IS NOT NULL").groupBy("g").agg(F.percentile("v", F.lit(0.1)), F.percentile("v", F.lit(0.5)))
    assert_same_rows(got.collect(), want.collect())


def test_large_groups_read_their_source_few_times(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7919 % 1009).alias("v")).mapInArrow(counted, "g long, v long")
    got = exact_quantiles(rows, ["g"], "v", {"median": 0.5}, hot_threshold=0, resolve_rows=5).collect()
    assert len(got) == 2
    # Once to find the groups, once for small and once for large ones.
    assert read.value <= 3 * 1000


def test_data_is_read_once_when_every_group_is_hot(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def seen(x):
        read.add(1)
        return float(x)

    rows = spark.range(100).select(F.lit("a").alias("g"), seen.asNondeterministic()("id").alias("v"))
    assert exact_quantiles(rows, ["g"], "v", {"median": 0.5}, hot_threshold=0, resolve_rows=5).first()["median"] == 49.5
    assert read.value == 100
