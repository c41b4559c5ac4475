"""Row filters and projections (case-insensitive matches, date ranges)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.columns import finite_or_null

def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def filter_date_range(df: DataFrame, column: str, start, end,
                      optional: bool = False) -> DataFrame:
    """Rows with ``start <= column <= end``.

    With ``optional=True`` the filter applies only when both bounds are given.
    Literal date bounds reach the Parquet reader as pushed filters.
    """
    if start is None or end is None:
        if optional:
            return df
        raise ValueError("start and end are required")
    return df.filter(F.col(column).between(F.lit(as_date(start)), F.lit(as_date(end))))


def filter_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Rows in calendar ``year``, written as a half-open range for pushdown."""
    lo, hi = _dt.date(int(year), 1, 1), _dt.date(int(year) + 1, 1, 1)
    return df.filter((F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi)))
