"""Raw-file loads: create tables, append CSV files, report and enforce the
declared constraints, and the validated full reload.

CSV columns bind to declared columns by lower-cased header name, never by
position, and are cast by name to the declared types. Only an empty field
is NULL; texts such as ``NA`` stay as they are.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.columns import is_uuid, normalise_uuid
from riskframe.schemas import SOURCE_TABLES, Table

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def create_tables(spark: SparkSession, target_dir: str, tables: tuple[Table, ...] = SOURCE_TABLES) -> None:
    """Drop and recreate each declared table, empty."""
    for t in tables:
        spark.createDataFrame([], t.schema).write.mode("overwrite").parquet(os.path.join(target_dir, t.name))


def read_raw_csv(spark: SparkSession, path: str, table: Table, options: dict | None = None) -> DataFrame:
    """The raw files as text columns named by the declared lower-case names.

    Header names may differ from the declaration in case and order; columns
    the declaration does not know are ignored and missing ones are NULL.
    """
    settings = {**CSV_OPTIONS, **(options or {})}
    # Spark takes one header for all files it reads together, so files are grouped by theirs.
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    heads = lines.groupBy("file").agg(F.min_by("value", "at").alias("head")).groupBy("head").agg(F.collect_list("file").alias("files")).collect()
    if len(heads) < 2:
        return _declared(spark.read.options(**settings).csv(path), table)
    parts = [_declared(spark.read.options(**settings).csv(row["files"]), table) for row in sorted(heads, key=lambda r: r["head"])]
    return reduce(DataFrame.unionByName, parts)


def _declared(raw: DataFrame, table: Table) -> DataFrame:
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for c in table.columns:
        src = by_lower.get(c.name)
        cols.append((F.col(f"`{src}`") if src else F.lit(None)).cast("string").alias(c.name))
    return raw.select(*cols)


def cast_declared(text: DataFrame, table: Table) -> DataFrame:
    """Cast text columns to the declared types (unparseable values become NULL)."""
    return text.select(*[F.col(c.name).try_cast(c.dtype).alias(c.name) for c in table.columns])


def csv_ingest(spark: SparkSession, path: str, table: Table, target: str, options: dict | None = None) -> DataFrame:
    """Append a table's raw CSV files to its stored table and return the stored table."""
    typed = cast_declared(read_raw_csv(spark, path, table, options), table)
    typed.write.mode("append").parquet(target)
    return spark.read.schema(table.schema).parquet(target)


def _checks(table: Table) -> list[tuple[str, str, F.Column]]:
    """(column, rule, violated) for the row-level rules of a table."""
    out = []
    for c in table.columns:
        if not c.nullable:
            out.append((c.name, "not_null", F.col(c.name).isNull()))
        if c.max_length is not None:
            out.append((c.name, "max_length", F.coalesce(F.length(c.name) > c.max_length, F.lit(False))))
        if c.uuid:
            out.append((c.name, "uuid", F.coalesce(~is_uuid(c.name), F.lit(False))))
    return out


def _repeated_value_rows(df: DataFrame, column: str, case_insensitive: bool = False) -> DataFrame:
    key = F.upper(F.col(column)) if case_insensitive else F.col(column)
    counts = df.where(F.col(column).isNotNull()).groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    return counts.where(F.col("_c") > 1).agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("violations"))


def constraint_check(df: DataFrame, table: Table) -> DataFrame:
    """``(table_name, column_name, rule, violations)`` for every declared rule, zeros included."""
    checks = _checks(table)
    spark = df.sparkSession
    parts = []
    if checks:
        agg = df.agg(*[F.count_if(v).alias(f"_{i}") for i, (_, _, v) in enumerate(checks)]).first()
        rows = [(table.name, col, rule, int(agg[f"_{i}"])) for i, (col, rule, _) in enumerate(checks)]
        parts.append(spark.createDataFrame(rows, "table_name string, column_name string, rule string, violations bigint"))
    keyed = []
    if table.key:
        keyed.append((table.key, "unique", False))
    for col, ci in table.join_keys:
        keyed.append((col, "join_key", ci))
    for col, rule, ci in keyed:
        parts.append(
            _repeated_value_rows(df, col, ci).select(
                F.lit(table.name).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), "violations"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate(text: DataFrame, table: Table) -> DataFrame:
    """Typed, normalised rows with ``_rule``, the first rule a row breaks or NULL, and ``_unread``.

    UUID columns are checked on the raw text and stored lower-case and hyphenated, or as they
    came where malformed. ``_unread`` holds, by column, the texts that do not read as the
    declared type; the typed column is NULL there. Rows that are identical in all this are kept
    once; a key carried by differing rows rejects all of them.
    """
    typed_cols = []
    broken = []
    unread = []
    for c in table.columns:
        raw = F.col(c.name)
        value = F.coalesce(normalise_uuid(raw), raw) if c.uuid else raw.try_cast(c.dtype)
        typed_cols.append(value.alias(c.name))
        if not c.nullable:
            broken.append((raw.isNull(), "not_null"))
        if c.max_length is not None:
            broken.append((F.coalesce(F.length(raw) > c.max_length, F.lit(False)), "max_length"))
        if c.uuid:
            broken.append((raw.isNotNull() & ~F.coalesce(is_uuid(raw), F.lit(False)), "uuid"))
        elif not isinstance(c.dtype, T.StringType):
            lost = raw.isNotNull() & raw.try_cast(c.dtype).isNull()
            broken.append((lost, "type"))
            unread.append(F.when(lost, raw).alias(c.name))
    rule = F.lit(None).cast("string")
    for cond, name in reversed(broken):
        rule = F.when(cond, F.lit(name)).otherwise(rule)
    texts = F.struct(*unread) if unread else F.lit(None).cast("string")
    checked = text.select(*typed_cols, rule.alias("_rule"), texts.alias("_unread"))
    if not table.key:
        return checked.dropDuplicates()
    # Rows without a key clash with none; the hash spreads them.
    keyless = F.when(F.col(table.key).isNull(), F.xxhash64(*(c.name for c in table.columns)))
    # Identical rows have the same key, so one shuffle serves both steps.
    checked = checked.withColumn("_keyless", keyless).repartition(table.key, "_keyless").dropDuplicates()
    clash = F.when(F.col(table.key).isNotNull(), F.count(F.lit(1)).over(Window.partitionBy(table.key, "_keyless")) > 1).otherwise(F.lit(False))
    return checked.withColumn("_rule", F.coalesce("_rule", F.when(clash, F.lit("unique")))).drop("_keyless")


def _as_text(rejected: DataFrame, table: Table) -> DataFrame:
    """Rejected rows with every value as text, as it came where it could not be read."""
    kinds = rejected.schema["_unread"].dataType
    names = kinds.names if isinstance(kinds, T.StructType) else []
    own = [F.coalesce(f"_unread.{c.name}", F.col(c.name).cast("string")) if c.name in names else F.col(c.name) for c in table.columns]
    return rejected.select(*(value.alias(c.name) for value, c in zip(own, table.columns)), "_rule")


def etl_reload(
    spark: SparkSession, raw_dir: str, target_dir: str, tables: tuple[Table, ...] = SOURCE_TABLES, options: dict | None = None
) -> DataFrame:
    """Recreate the tables, load each ``raw_dir/<table>`` from CSV, keep rejected
    rows aside (``target_dir/_rejected/<table>``) and report loaded/rejected counts."""
    create_tables(spark, target_dir, tables)
    report = []
    for t in tables:
        checked = validate(read_raw_csv(spark, os.path.join(raw_dir, t.name), t, options), t)
        staged = os.path.join(target_dir, "_staged", t.name)
        checked.write.mode("overwrite").parquet(staged)
        staged_df = spark.read.parquet(staged)
        staged_df.where(F.col("_rule").isNull()).drop("_rule", "_unread").write.mode("overwrite").parquet(os.path.join(target_dir, t.name))
        _as_text(staged_df.where(F.col("_rule").isNotNull()), t).write.mode("overwrite").parquet(os.path.join(target_dir, "_rejected", t.name))
        counts = staged_df.agg(F.count_if(F.col("_rule").isNull()).alias("l"), F.count_if(F.col("_rule").isNotNull()).alias("r")).first()
        report.append((t.name, int(counts["l"]), int(counts["r"])))
    return spark.createDataFrame(report, "table_name string, loaded bigint, rejected bigint")
