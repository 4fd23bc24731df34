"""Exact quantiles with linear interpolation, per group or over a whole table.

For quantile ``p`` over ``n`` sorted values ``x0..x(n-1)``, with
``h = p * (n - 1)``: ``q = x(floor h) + (h - floor h) * (x(floor h + 1) - x(floor h))``.

Groups up to ``hot_threshold`` values use Spark's exact ``percentile``
aggregate, which keeps a group's distinct values in one buffer. Larger
("hot") groups - one account can hold a sizeable share of all payments, and
a global quantile is one group - are solved by distributed selection: the
value range of each wanted rank is cut into equal-width buckets, bucket
counts locate the rank, and the range shrinks to that bucket's values until
at most ``resolve_rows`` candidates are left, which are ranked exactly. No
task ever holds a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import stored

HOT_THRESHOLD = 1_000_000
RESOLVE_ROWS = 1_000_000
SELECT_BUCKETS = 1 << 16
MAX_HOT_GROUPS = 1_000_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probs: dict[str, float],
    hot_threshold: int = HOT_THRESHOLD,
    resolve_rows: int = RESOLVE_ROWS,
    times: str | None = None,
) -> DataFrame:
    """One row per group that has a non-NULL value, with one column per entry
    of ``probs`` (output name -> probability). With ``times``, that column says
    how often each row's value counts."""
    group_cols = list(group_cols)
    weight = (F.col(times) if times else F.lit(1)).cast("bigint").alias("_w")
    keyed = df.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).cast("double").alias("_v"), weight)
    if not group_cols:
        keyed = keyed.withColumn("_g", F.lit(0))
        keys = ["_g"]
    else:
        keys = group_cols
    if hot_threshold <= 0:
        # No group is small, so the data is read once, for its distinct values.
        keyed = _distinct_values(keyed, keys)
    counts = keyed.groupBy(*keys).agg(F.sum("_w").alias("_n"))
    hot = _listed(counts.where(F.col("_n") > hot_threshold))
    if hot is None:
        out = _small_groups(keyed, keys, probs)
    elif hot_threshold <= 0:
        out = _hot_groups(keyed, hot, keys, probs, resolve_rows)
    else:
        hot_b = F.broadcast(hot)
        small = _small_groups(keyed.join(hot_b.select(*keys), keys, "left_anti"), keys, probs)
        values = _distinct_values(keyed.join(hot_b.select(*keys), keys, "left_semi"), keys)
        big = _hot_groups(values, hot, keys, probs, resolve_rows)
        out = small.unionByName(big)
    if not group_cols:
        out = out.drop("_g")
    return out


def hot_keys(df: DataFrame, group_cols: Sequence[str], hot_threshold: int = HOT_THRESHOLD) -> DataFrame | None:
    """Groups with more than ``hot_threshold`` rows, as a small DataFrame, or
    None when there is none. Counting rows (not values) only over the key
    columns keeps this pass cheap and errs on the side of "hot"."""
    hot = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_threshold)
    return _listed(hot.select(*group_cols))


def _listed(hot: DataFrame) -> DataFrame | None:
    """The hot groups, found in one pass over the data however often they are used; None if there are none."""
    found = hot.limit(MAX_HOT_GROUPS + 1).collect()
    if len(found) > MAX_HOT_GROUPS:
        raise ValueError("too many groups above the hot threshold; raise hot_threshold")
    return hot.sparkSession.createDataFrame(found, hot.schema) if found else None


def _small_groups(keyed: DataFrame, keys: list[str], probs: dict[str, float]) -> DataFrame:
    names = list(probs)
    arr = F.percentile(F.col("_v"), [float(probs[n]) for n in names], F.col("_w")).alias("_q")
    agg = keyed.groupBy(*keys).agg(arr)
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _distinct_values(keyed: DataFrame, keys: list[str]) -> DataFrame:
    """Each group's distinct values and how often they count, stored because every step reads them again."""
    return stored(keyed.groupBy(*keys, "_v").agg(F.sum("_w").alias("_w")), "hot-values")


def _hot_groups(
    keyed: DataFrame, hot: DataFrame, keys: list[str], probs: dict[str, float], resolve_rows: int
) -> DataFrame:
    spark: SparkSession = keyed.sparkSession
    bounds = keyed.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    stats = hot.join(bounds, keys)
    # Wanted 0-based ranks: floor(h) and floor(h) + 1 for each probability.
    wanted = []
    for name, p in probs.items():
        h = F.lit(float(p)) * (F.col("_n") - 1)
        lo_rank = F.floor(h).cast("bigint")
        hi_rank = F.least(lo_rank + 1, F.col("_n") - 1)
        wanted.append(stats.select(*keys, F.lit(name).alias("_p"), F.lit("lo").alias("_side"), lo_rank.alias("_r"), "_lo", "_hi", "_n"))
        wanted.append(stats.select(*keys, F.lit(name).alias("_p"), F.lit("hi").alias("_side"), hi_rank.alias("_r"), "_lo", "_hi", "_n"))
    targets = wanted[0]
    for w in wanted[1:]:
        targets = targets.unionByName(w)
    targets = targets.select(*keys, "_p", "_side", "_r", "_lo", "_hi", F.col("_n").alias("_cnt"), F.lit(0).cast("bigint").alias("_below"))
    rows = [r.asDict() for r in targets.collect()]  # bounded: hot groups x 2 ranks per probability
    schema = targets.schema
    while True:
        open_rows = [r for r in rows if r["_lo"] != r["_hi"] and r["_cnt"] > resolve_rows]
        if not open_rows:
            break
        done = [r for r in rows if not (r["_lo"] != r["_hi"] and r["_cnt"] > resolve_rows)]
        t = F.broadcast(spark.createDataFrame(open_rows, schema))
        cand = keyed.join(t, keys).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        b = F.least(
            F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(float(SELECT_BUCKETS))),
            F.lit(SELECT_BUCKETS - 1),
        ).cast("int")
        hist = cand.groupBy(*keys, "_p", "_side", "_r", "_below", b.alias("_b")).agg(
            F.sum("_w").alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")
        )
        w = Window.partitionBy(*keys, "_p", "_side").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
        pick = hist.where(
            (F.col("_below") + F.col("_before") <= F.col("_r")) & (F.col("_r") < F.col("_below") + F.col("_before") + F.col("_c"))
        ).select(
            *keys, "_p", "_side", "_r",
            F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"),
            F.col("_c").alias("_cnt"), (F.col("_below") + F.col("_before")).alias("_below"),
        )
        rows = done + [r.asDict() for r in pick.collect()]  # one row per open target
    resolved = []
    pending = []
    for r in rows:
        if r["_lo"] == r["_hi"]:
            resolved.append({**{k: r[k] for k in keys}, "_p": r["_p"], "_side": r["_side"], "_x": r["_lo"]})
        else:
            pending.append(r)
    result_schema = "{}, _p string, _side string, _x double".format(
        ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name in keys)
    )
    values = spark.createDataFrame(resolved, result_schema) if resolved else None
    if pending:
        t = F.broadcast(spark.createDataFrame(pending, schema))
        cand = keyed.join(t, keys).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        per_value = cand.groupBy(*keys, "_p", "_side", "_r", "_below", "_v").agg(F.sum("_w").alias("_c"))
        w = Window.partitionBy(*keys, "_p", "_side").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
        per_value = per_value.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
        exact = per_value.where(
            (F.col("_below") + F.col("_before") <= F.col("_r")) & (F.col("_r") < F.col("_below") + F.col("_before") + F.col("_c"))
        ).select(*keys, "_p", "_side", F.col("_v").alias("_x"))
        values = exact if values is None else values.unionByName(exact)
    out = hot.select(*keys, "_n")
    for name, p in probs.items():
        lo_x = values.where((F.col("_p") == name) & (F.col("_side") == "lo")).select(*keys, F.col("_x").alias("_xl"))
        hi_x = values.where((F.col("_p") == name) & (F.col("_side") == "hi")).select(*keys, F.col("_x").alias("_xh"))
        h = F.lit(float(p)) * (F.col("_n") - 1)
        frac = h - F.floor(h)
        out = (
            out.join(lo_x, keys).join(hi_x, keys)
            .withColumn(name, F.col("_xl") + frac * (F.col("_xh") - F.col("_xl")))
            .drop("_xl", "_xh")
        )
    return out.drop("_n")


def approx_quantile(df: DataFrame, value: str, p: float, accuracy: int = 10_000) -> DataFrame:
    """One-row approximate quantile (Greenwald-Khanna sketch, mergeable, bounded memory).

    The result is an input value whose rank is within ``n / accuracy`` of ``p * n``.
    """
    return df.where(F.col(value).isNotNull()).agg(F.percentile_approx(value, float(p), accuracy).cast("double").alias("q"))
