"""Sorting, slices and top-k.

Limits here are the feature of a report (its newest rows, its top ten); a
sort followed by a limit plans as ``TakeOrderedAndProject``, a per-partition
top-k merged on one task that never holds more than ``k`` rows per input
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slice_order(df: DataFrame, descending: Sequence[str]) -> list[Column]:
    """Descending keys with nulls first, then every other column ascending, nulls last.

    The tail makes the order total, so a cut through tied rows is
    deterministic.
    """
    rest = [c for c in df.columns if c not in descending]
    return ([F.col(c).desc_nulls_first() for c in descending]
            + [F.col(c).asc_nulls_last() for c in rest])


def cap_rows(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """The first ``n`` rows under ``order``; ``None`` keeps every row."""
    if n is None:
        return df
    if int(n) < 0:
        raise ValueError("row cap must be non-negative")
    return df.orderBy(*order).limit(int(n))


def first_rows(df: DataFrame, order: Sequence[Column], n: int,
               position: str = "position") -> DataFrame:
    """The first ``n`` rows under ``order``, numbered from 1 in ``position``.

    The numbering window runs after the limit, over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(int(n))
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def check_range(name: str, value: int, lo: int, hi: int) -> int:
    """Validate an integer parameter, raising ``ValueError`` outside ``[lo, hi]``."""
    if value is None or not (lo <= int(value) <= hi):
        raise ValueError(f"{name} must be between {lo} and {hi}, got {value!r}")
    return int(value)
