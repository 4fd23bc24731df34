"""A durable record of cross-validation fits, so that a stopped search goes on where it was.

Each finished fit is a folder of its own, ``<ledger>/<search>/setting=<n>/fold=<n>``. Fits end in
any order and at the same time, and a folder without its success mark does not count. The search
part of the path depends on the rows and parameters, so a changed table never meets old figures.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.tables import read_if_present


def fingerprint(rows: DataFrame, *parameters: object) -> str:
    """A name for these rows, in any order, and parameters."""
    columns = [F.map_entries(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name) for f in rows.schema.fields]
    found = rows.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")), F.sum(F.xxhash64(F.lit(1), *columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((rows.columns, tuple(found), parameters)).encode()).hexdigest()[:24]


class FitLedger:
    """Scores of the fits of one search, by setting and fold."""

    def __init__(self, spark: SparkSession, path: str, search: str):
        self.spark = spark
        self.path = os.path.join(path, search)
        stored = read_if_present(spark, self.path)
        rows = stored.select("setting", "fold", "score").collect() if stored else []
        self.scores: dict[tuple[int, int], float | None] = {(r["setting"], r["fold"]): r["score"] for r in rows}

    def __contains__(self, fit: tuple[int, int]) -> bool:
        return fit in self.scores

    def __getitem__(self, fit: tuple[int, int]) -> float | None:
        return self.scores[fit]

    def record(self, fit: tuple[int, int], score: float | None) -> None:
        folder = os.path.join(self.path, f"setting={fit[0]}", f"fold={fit[1]}")
        self.spark.createDataFrame([(score,)], "score double").coalesce(1).write.mode("append").parquet(folder)
        self.scores[fit] = score
