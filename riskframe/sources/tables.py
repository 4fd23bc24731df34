"""Read the stored Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored Parquet table, or None where nothing is stored yet. Any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
