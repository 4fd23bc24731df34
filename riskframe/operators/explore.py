"""Fraudster-versus-normal exploration: value counts, rankings, box and
density figures, 2-D histograms and outlier trimming.

Charts are not drawn here; these operators produce the numbers behind
them. Group-wise figures use aggregates joined back through tiny
broadcast tables, and rankings avoid one-task windows: top-k is taken in
two salted phases and full rankings use bucketed running counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordering import cumulative_sums
from riskframe.operators.quantiles import approx_quantile, exact_quantiles

PAYMENT_COLUMNS = ("state", "merchant_category", "merchant_country_name", "currency", "entry_method", "type", "source")
PROFILE_COLUMNS = ("has_email", "kyc", "country_name")
TOP_K_SALTS = 64


def _long(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One ``(extra..., column_name, category)`` row per row and non-NULL value, as text."""
    stacked = df.select(
        *extra,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in columns])
        ).alias("_e"),
    )
    return stacked.select(*extra, "_e.column_name", "_e.category").where(F.col("category").isNotNull())


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column, from one aggregate pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return agg.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, missing)")


def _rank_by_count(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rank categories within groups by n descending, then category ascending.

    Buckets ``(-n, first two characters)`` follow that order, so each bucket
    is ranked in its own window partition and bucket offsets come from a
    table with one row per distinct (n, prefix) - never one task per group.
    """
    bucket = F.struct((-F.col("n")).alias("neg_n"), F.substring("category", 1, 2).alias("prefix"))
    out = cumulative_sums(counts, group_cols, bucket, [F.desc("n"), F.asc("category")], {"rank": F.lit(1).cast("bigint")})
    return out.withColumn("rank", F.col("rank").cast("int"))


def category_frequencies(enriched: DataFrame, columns: Sequence[str] = PAYMENT_COLUMNS) -> DataFrame:
    """Rows per non-NULL value of each column, ranked most frequent first."""
    counts = _long(enriched, columns).groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n"))
    return _rank_by_count(counts, ["column_name"]).select("column_name", "category", "n", "rank")


def payment_class_counts(enriched: DataFrame, columns: Sequence[str] = PAYMENT_COLUMNS) -> DataFrame:
    """``(column_name, is_fraudster, category, n)`` over payments, class from the fraudster flag."""
    return (
        _long(enriched, columns, ["is_fraudster"])
        .groupBy("column_name", "is_fraudster", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def class_value_counts(enriched: DataFrame, trimmed_profiles: DataFrame) -> DataFrame:
    """Value counts per class for payment columns and profile columns."""
    pay = payment_class_counts(enriched).select(F.lit("transactions").alias("source"), "column_name", "is_fraudster", "category", "n")
    prof = (
        _long(trimmed_profiles.where(F.col("is_fraudster").isNotNull()), PROFILE_COLUMNS, ["is_fraudster"])
        .groupBy("column_name", "is_fraudster", "category")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("users").alias("source"), "column_name", "is_fraudster", "category", "n")
    )
    return pay.unionByName(prof)


def class_crosstab(class_counts: DataFrame) -> DataFrame:
    """Category by class counts with absent cells as 0."""
    return class_counts.groupBy("column_name", "category").agg(
        F.sum(F.when(~F.col("is_fraudster"), F.col("n")).otherwise(0)).cast("bigint").alias("normal"),
        F.sum(F.when(F.col("is_fraudster"), F.col("n")).otherwise(0)).cast("bigint").alias("fraudster"),
    )


def merge_small_categories(class_counts: DataFrame, less_than: float = 0.005, other: str = "OTHER") -> DataFrame:
    """Fold categories below ``less_than`` of their (column, class) total into
    ``other``, only where at least two are that small; totals are kept."""
    keys = ["column_name", "is_fraudster"]
    totals = class_counts.groupBy(*keys).agg(F.sum("n").alias("_t"))
    flagged = class_counts.join(F.broadcast(totals), keys).withColumn("_small", F.col("n") < F.lit(less_than) * F.col("_t"))
    smalls = flagged.groupBy(*keys).agg(F.count_if("_small").alias("_k"))
    merged = flagged.join(F.broadcast(smalls), keys).withColumn(
        "category", F.when(F.col("_small") & (F.col("_k") >= 2), F.lit(other)).otherwise(F.col("category"))
    )
    return merged.groupBy(*keys, "category").agg(F.sum("n").cast("bigint").alias("n")).select(
        "column_name", "is_fraudster", "category", "n"
    )


def class_category_shares(merged: DataFrame) -> DataFrame:
    """Percentage of each class's rows per category."""
    keys = ["column_name", "is_fraudster"]
    totals = merged.groupBy(*keys).agg(F.sum("n").alias("_t"))
    return merged.join(F.broadcast(totals), keys).select(
        "column_name", "is_fraudster", "category", (F.lit(100.0) * F.col("n") / F.col("_t")).alias("pct")
    )


def top_categories_by_class(class_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent categories per column and class (ties by category).

    Phase one keeps the top ``k`` of each hash salt, phase two ranks the at
    most ``k x salts`` survivors, so no window sees a whole group.
    """
    keys = ["column_name", "is_fraudster"]
    order = [F.desc("n"), F.asc("category")]
    salted = class_counts.withColumn("_salt", F.abs(F.xxhash64("category")) % TOP_K_SALTS)
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order))).where(
        F.col("_r") <= k
    )
    final = local.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
        F.col("rank") <= k
    )
    return final.select("column_name", "is_fraudster", F.col("rank").cast("int").alias("rank"), "category", "n")


def top_categories_union(top: DataFrame, crosstab: DataFrame) -> DataFrame:
    """Per column, the fraudster top list then the normal list's new categories,
    numbered from 1, with both classes' counts."""
    listed = top.select(
        "column_name", "category", F.struct(F.when(F.col("is_fraudster"), 0).otherwise(1).alias("l"), "rank").alias("_pos")
    )
    first = listed.groupBy("column_name", "category").agg(F.min("_pos").alias("_pos"))
    w = Window.partitionBy("column_name").orderBy("_pos")
    numbered = first.withColumn("position", F.row_number().over(w).cast("int"))
    joined = numbered.join(crosstab, ["column_name", "category"], "left")
    return joined.select(
        "column_name", "position", "category",
        F.coalesce("fraudster", F.lit(0)).cast("bigint").alias("fraudster"),
        F.coalesce("normal", F.lit(0)).cast("bigint").alias("normal"),
    )


def total_usd_quantile(profile: DataFrame, p: float = 0.99) -> DataFrame:
    """Exact quantile (linear interpolation) of per-account totals; one row, NULL if none."""
    q = exact_quantiles(profile, [], "total_amount_usd", {"q": p})
    # A global aggregate always yields one row: NULL when there is no value.
    return q.agg(F.max("q").alias("q"))


def total_usd_quantile_approx(profile: DataFrame, p: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    return approx_quantile(profile, "total_amount_usd", p, accuracy)


def quantile_value(profile: DataFrame, p: float = 0.99) -> float | None:
    """The exact quantile as a driver-side scalar (one number)."""
    row = exact_quantiles(profile, [], "total_amount_usd", {"q": p}).first()
    return None if row is None else row["q"]


def trim_outliers(profile: DataFrame, q: float | None) -> DataFrame:
    """Profile rows whose total is strictly below ``q``; NULL totals drop out."""
    if q is None:
        return profile.where(F.lit(False))
    return profile.where(F.col("total_amount_usd") < F.lit(float(q)))


def complete_cases(profile: DataFrame) -> DataFrame:
    """Profile rows with no NULL at all, named Fraudster or Normal."""
    full = profile.dropna(how="any")
    return full.select(
        "id",
        F.when(F.col("is_fraudster"), "Fraudster").otherwise("Normal").alias("class"),
        "transaction_count",
        "total_amount_usd",
        "median_amount_usd",
    )


def class_box_stats(trimmed: DataFrame, value: str = "transaction_count") -> DataFrame:
    """Quartiles, whiskers (last value within 1.5 IQR) and outlier counts per class."""
    rows = trimmed.where(F.col("is_fraudster").isNotNull() & F.col(value).isNotNull()).select(
        "is_fraudster", F.col(value).cast("double").alias("_v")
    )
    q = exact_quantiles(rows, ["is_fraudster"], "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    joined = rows.join(F.broadcast(q), "is_fraudster")
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("_iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("_iqr")
    agg = joined.groupBy("is_fraudster", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("upper_whisker"),
    )
    counted = joined.join(F.broadcast(agg.select("is_fraudster", "lower_whisker", "upper_whisker")), "is_fraudster")
    outliers = counted.groupBy("is_fraudster").agg(
        F.count_if((F.col("_v") < F.col("lower_whisker")) | (F.col("_v") > F.col("upper_whisker"))).alias("outliers")
    )
    return agg.join(outliers, "is_fraudster").select(
        "is_fraudster", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


DENSITY_VARIABLES = ("total_amount_usd", "median_amount_usd", "birth_year")
GRID_POINTS = 100


def class_density(trimmed: DataFrame, variables: Sequence[str] = DENSITY_VARIABLES, grid: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density per variable and class on a ``grid``-point grid.

    Bandwidth ``b = s * n^-0.2`` (sample standard deviation). Every grid
    point's density is its own partial sum, so the values are read once and
    never multiplied by the grid size.
    """
    vals = _long_numeric(trimmed.where(F.col("is_fraudster").isNotNull()), variables)
    stats = vals.groupBy("variable", "is_fraudster").agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_s"), F.min("_v").alias("_min"), F.max("_v").alias("_max")
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_b", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("_step", (F.col("_max") - F.col("_min") + F.lit(4.0) * F.col("_b")) / F.lit(float(grid - 1)))
    stats = stats.withColumn("_x0", F.col("_min") - F.lit(2.0) * F.col("_b"))
    joined = vals.join(F.broadcast(stats), ["variable", "is_fraudster"])
    root_two_pi = (2.0 * 3.141592653589793) ** 0.5

    def kernel(k: int):
        # One SQL expression per grid point keeps the plan small to build.
        x = f"(_x0 + {float(k)}D * _step)"
        return F.expr(f"sum(exp(-(({x} - _v) * ({x} - _v)) / (2D * _b * _b)) / (_b * {root_two_pi!r}D))")

    agg = joined.groupBy("variable", "is_fraudster", "_n", "_x0", "_step").agg(
        *[kernel(k).alias(f"_d{k}") for k in range(grid)]
    )
    points = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"_d{k}").alias("d")) for k in range(grid)])
    out = agg.select("variable", "is_fraudster", "_n", "_x0", "_step", F.explode(points).alias("_p"))
    return out.select(
        "variable",
        "is_fraudster",
        F.col("_p.k").cast("int").alias("k"),
        (F.col("_x0") + F.col("_p.k").cast("double") * F.col("_step")).alias("x"),
        (F.col("_p.d") / F.col("_n")).alias("density"),
    )


def _long_numeric(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    stacked = df.select(
        "is_fraudster",
        F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("_v")) for v in variables])).alias("_e"),
    )
    return stacked.select("is_fraudster", "_e.variable", "_e._v").where(F.col("_v").isNotNull())


PAIR_VARIABLES = (
    ("transaction_count", "total_amount_usd"),
    ("transaction_count", "median_amount_usd"),
    ("total_amount_usd", "median_amount_usd"),
)


def class_pair_grid(complete: DataFrame, pairs=PAIR_VARIABLES, bins: int = 10) -> DataFrame:
    """Per-class 2-D histograms of each variable pair on ``bins`` equal-width bins
    spanning both classes' range; the maximum falls in the last bin."""
    variables = sorted({v for p in pairs for v in p})
    # The range is one row of 2 x variables numbers, read to the driver.
    rng = complete.agg(
        *[F.min(v).cast("double").alias(f"lo_{v}") for v in variables],
        *[F.max(v).cast("double").alias(f"hi_{v}") for v in variables],
    ).first()

    def bin_of(v: str):
        lo, hi = F.lit(rng[f"lo_{v}"]).cast("double"), F.lit(rng[f"hi_{v}"]).cast("double")
        raw = F.floor(F.lit(float(bins)) * (F.col(v).cast("double") - lo) / (hi - lo))
        return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")

    parts = []
    for x, y in pairs:
        parts.append(
            complete.select(F.lit(x).alias("x_var"), F.lit(y).alias("y_var"), "class", bin_of(x).alias("x_bin"), bin_of(y).alias("y_bin"))
        )
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("x_var", "y_var", "class", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def monthly_category_shares(enriched: DataFrame, features_: Sequence[str] = ("currency", "merchant_country", "source", "state")) -> DataFrame:
    """Share of each category among a class's payments per calendar month.

    Shows whether the category mix (and so the fitted share vocabulary)
    drifts over time. ``share`` is over the month's payments of that class
    with a non-NULL value of the feature. All aggregates; no window.
    """
    month = F.trunc(F.to_date("created_date"), "month").alias("month")
    stacked = enriched.select(
        month,
        "is_fraudster",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category")) for f in features_])).alias("_e"),
    ).select("month", "is_fraudster", "_e.feature", "_e.category").where(F.col("category").isNotNull())
    counts = stacked.groupBy("month", "is_fraudster", "feature", "category").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("month", "is_fraudster", "feature").agg(F.sum("n").alias("_t"))
    return counts.join(totals, ["month", "is_fraudster", "feature"]).select(
        "month", "is_fraudster", "feature", "category", "n", (F.col("n") / F.col("_t")).alias("share")
    )
