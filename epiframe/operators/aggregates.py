"""Aggregations and statistics.

Everything here is a built-in aggregate, so partial aggregation runs on the
map side before any shuffle.  Statistics use the ``regr_*`` family rather
than ``corr``: they skip incomplete pairs and return null instead of raising
on zero variance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions.columns import finite_or_null, trim_ws


def sum_or_zero(c: str | Column) -> Column:
    """Sum that is 0 rather than null when there is nothing to add."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def token_counts(df: DataFrame, column: str, token: str = "token",
                 alias: str = "mentions", weight: str | None = None) -> DataFrame:
    """Count comma-separated tokens across rows, stripped of white space.

    A row counts once, or as often as its ``weight`` says.

    Null and empty strings are skipped; an empty token between two commas
    counts as the empty string.  ``explode`` keeps the work per row, so no
    group ever holds more than one token value.
    """
    rows = df.filter(F.col(column).isNotNull() & (F.col(column) != ""))
    tokens = rows.select(F.explode(F.split(F.col(column), ",", -1)).alias("_t"),
                         F.col(weight).alias("_n") if weight else F.lit(1).alias("_n"))
    return (tokens.select(trim_ws("_t").alias(token), "_n")
                  .groupBy(token).agg(F.sum("_n").alias(alias)))


def pearson(x: str | Column, y: str | Column, min_rows: int = 2) -> Column:
    """Pearson correlation over complete pairs.

    Null below ``min_rows`` pairs or when either side has zero variance.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x, y = finite_or_null(x.cast("double")), finite_or_null(y.cast("double"))
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(F.regr_count(y, x) >= min_rows, r)


def ols_slope(x: str | Column, y: str | Column, min_rows: int = 2) -> Column:
    """Least-squares slope of ``y`` on ``x`` (with intercept) over complete pairs."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x, y = finite_or_null(x.cast("double")), finite_or_null(y.cast("double"))
    s = F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))
    return F.when(F.regr_count(y, x) >= min_rows, s)


def correlation_matrix(df: DataFrame, columns: Sequence[str], min_rows: int = 2) -> DataFrame:
    """Correlation of every ordered pair of ``columns``, each over its own complete rows.

    Each input row becomes one row per unordered pair, and a grouped aggregate
    computes all pairs in one pass.  Every ordered pair has a row, with a null
    correlation where the input gives none; ``rows`` counts the input's rows.
    """
    pairs = F.array(*[
        F.struct(F.lit(a).alias("metric1"), F.lit(b).alias("metric2"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for i, a in enumerate(columns) for b in columns[i:]
    ])
    long = df.select(F.inline(pairs))
    found = long.groupBy(F.col("metric1").alias("_a"), F.col("metric2").alias("_b")).agg(
        pearson("x", "y", min_rows).alias("correlation"), F.count("*").alias("rows"))
    every = df.sparkSession.createDataFrame(
        [(a, b, i, j, columns[min(i, j)], columns[max(i, j)])
         for i, a in enumerate(columns) for j, b in enumerate(columns)],
        "metric1 string, metric2 string, i1 int, i2 int, _a string, _b string")
    return every.join(found, ["_a", "_b"], "left").select(
        "metric1", "metric2", "correlation", "i1", "i2", F.coalesce("rows", F.lit(0)).alias("rows"))


def describe_columns(df: DataFrame, columns: Sequence[str], name: str = "metric") -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max.

    Columns are unpivoted to (metric, value) and aggregated in one grouped
    pass.  ``percentile`` is exact and holds each metric's values in memory,
    so it is meant for per-key summaries such as one row per country.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), finite_or_null(F.col(c).cast("double")).alias("value"))
        for c in columns
    ])))
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    every = df.sparkSession.createDataFrame([(c,) for c in columns], f"{name} string")
    found = (long.groupBy(name).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"))
        .select(name, "count", "mean", "std", "min",
                F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p75"), "max"))
    return every.join(found, name, "left").withColumn("count", F.coalesce("count", F.lit(0)))


def first_positive_date(value: str, date: str) -> Column:
    """Earliest ``date`` whose ``value`` is above 0."""
    return F.min(F.when(F.col(value) > 0, F.col(date)))


def peak(value: str, date: str) -> tuple[Column, Column]:
    """Largest positive value and its earliest date, as two aggregates."""
    best = F.min(F.when(F.col(value) > 0, F.struct((-F.col(value)).alias("neg"),
                                                   F.col(date).alias("d"))))
    return (-best["neg"]).cast("long"), best["d"]


def bucket_mean(df: DataFrame, bands: DataFrame, band_expr: Column, value: str) -> DataFrame:
    """Mean and count per band; bands without rows stay, with a null mean.

    ``bands`` is the small list of (band_order, band) rows; the fact side is
    aggregated first, so the join sees one row per band.
    """
    agg = (df.withColumn("band", band_expr).groupBy("band")
             .agg(F.count("*").alias("countries"), F.avg(value).alias("mean")))
    return (bands.join(agg, "band", "left")
                 .select("band_order", "band",
                         F.coalesce(F.col("countries"), F.lit(0)).cast("long").alias("countries"),
                         F.col("mean")))
