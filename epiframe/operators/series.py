"""Window operators over per-key time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows dealt out to one partition on average; a task sorts them in about 200 MB.
ROWS_A_PARTITION = 850_000


def collapse_daily_max(df: DataFrame, keys: Sequence[str | Column], date: str,
                       value: str, alias: str | None = None) -> DataFrame:
    """One row per key and day holding the maximum value.

    Several rows for a day (provinces, repeats, late corrections) collapse by
    maximum.  The aggregate is partial on the map side, so a key holding a
    large share of the rows is reduced before the shuffle.
    """
    return df.groupBy(*keys, date).agg(F.max(value).alias(alias or value))


def cumulative_to_daily(df: DataFrame, keys: Sequence[str], date: str, value: str,
                        alias: str = "increment", null_as_zero: bool = True) -> DataFrame:
    """Add the clamped difference from the previous row of the same key.

    ``value - lag(value)`` in date order, 0 when negative, on the first row
    or when either side is null; date gaps are not filled.  Always
    partitioned by ``keys``; after a daily collapse each partition holds one
    row per date, so no window group grows with the raw row count.
    """
    w = Window.partitionBy(*keys).orderBy(date)
    diff = F.col(value) - F.lag(value).over(w)
    inc = F.greatest(F.coalesce(diff, F.lit(0)), F.lit(0)).cast("long")
    if not null_as_zero:
        inc = F.when(diff.isNotNull(), inc)
    return df.withColumn(alias, inc)


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` to partitions of about ``ROWS_A_PARTITION`` rows.

    For tables in which nearly every row is a group of its own: grouping such
    rows where they are read would hold a whole file's rows in memory.  The
    rows are counted first, so that longer tables get more partitions, not
    larger ones; there are at least as many as the session shuffles into.  The
    number is given because rows of counters shrink so much when shuffled that
    partitions merged by their shuffled size would be too large to sort in
    memory.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-df.count() // ROWS_A_PARTITION)), *keys)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The whole first row per key under ``order`` (newest first), nulls kept.

    ``row_number() == 1`` is planned as a window group limit on both sides
    of the shuffle, so each key ships at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))
