"""Joins between sources and with one-row totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_aggregates(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner, case-sensitive join of two per-key aggregates."""
    return left.join(right, key, "inner")


def align_by_day(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on exact key and date; nothing is carried forward."""
    return left.join(right, list(keys), "left")


def beside(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row global aggregate to every row.

    ``one_row`` must be an ungrouped aggregate, so it holds exactly one row
    and is safe to broadcast; each row of ``rows`` gains its values and
    nothing fans out.
    """
    return (rows.withColumn("_one", F.lit(1))
                .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "inner")
                .drop("_one"))
