"""Stored intermediate tables and small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(col: str) -> Column:
    """A text column as UTF-8 bytes, null as the empty text."""
    return F.coalesce(F.col(col), F.lit("")).cast("binary")


def each(values: pa.Array) -> Iterator:
    """The values one by one, so a batch of long texts is never held twice."""
    return (value.as_py() for value in values)
