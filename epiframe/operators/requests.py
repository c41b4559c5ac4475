"""Requested country lists as DataFrames.

Callers name countries as a Python list or as a DataFrame of names.  Either
way the request becomes a small frame ``(country, name_key, position)``:
names trimmed, blanks dropped, names equal ignoring case kept once with their
first spelling, ``position`` the 1-based place of the last occurrence.  The
analyses join this frame instead of looping over countries, so the number of
table scans never depends on the length of the list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.columns import trim_ws

REQUEST_SCHEMA = T.StructType([
    T.StructField("country", T.StringType(), False),
    T.StructField("name_key", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
])

Countries = Iterable[str] | DataFrame | None

# Marker column of a request naming every country its source tables name.
EVERY = "_every_name"


def clean_names(names: Iterable[str] | None) -> list[str]:
    """Trim each name and drop blanks and nulls, keeping list order."""
    return [n.strip() for n in (names or []) if n is not None and n.strip()]


def requested_names(spark: SparkSession, countries: Countries) -> DataFrame | None:
    """The request frame for ``countries``; ``None`` means no restriction.

    A DataFrame argument must hold a ``country`` column and may hold a
    ``position`` column giving list order; places are then counted anew, so that
    blank names take none.  Without one, requested names have no place.
    """
    if countries is None:
        return None
    if isinstance(countries, DataFrame):
        if {"country", "name_key", "position"} <= set(countries.columns):
            keep = [c for c in ("country", "name_key", "position", EVERY) if c in countries.columns]
            return countries.select(*keep)
        return _names_from_frame(countries)
    names = clean_names(countries)
    first: dict[str, str] = {}
    last: dict[str, int] = {}
    for i, n in enumerate(names, start=1):
        k = n.upper()
        first.setdefault(k, n)
        last[k] = i
    rows = [(first[k], k, last[k]) for k in first]
    # The list is a caller parameter, so its size is bounded by the request.
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def optional_names(spark: SparkSession, countries: Countries) -> DataFrame | None:
    """``requested_names`` for analyses that need no list: one without any name restricts nothing."""
    if countries is None or not isinstance(countries, DataFrame):
        return requested_names(spark, clean_names(countries) or None)
    request = requested_names(spark, countries)
    # A request for every stored name is not read just to see whether there is one.
    return None if EVERY not in request.columns and request.isEmpty() else request


def _names_from_frame(df: DataFrame) -> DataFrame:
    name = trim_ws("country")
    if "position" in df.columns:
        pos = F.col("position").cast("int")
    else:
        pos = F.lit(None).cast("int")
    t = (df.select(name.alias("country"), pos.alias("position"))
           .filter(F.col("country").isNotNull() & (F.col("country") != ""))
           .withColumn("name_key", F.upper("country")))
    if "position" in df.columns:
        # Only lists that callers wrote have places, so one task can count them.
        t = t.withColumn("position", F.row_number().over(Window.orderBy("position", "country")))
        agg = t.groupBy("name_key").agg(
            F.min_by("country", F.struct("position", "country")).alias("country"),
            F.max("position").alias("position"))
        return agg.select("country", "name_key", "position")
    # No list order: keep one spelling per key and number the keys in order.
    agg = t.groupBy("name_key").agg(preferred_spelling("country").alias("country"))
    return agg.select("country", "name_key",
                      F.lit(None).cast("int").alias("position"))


def preferred_spelling(c: str) -> Column:
    """Aggregate picking one spelling among case variants of a name.

    Mixed-case spellings win over all-upper or all-lower ones; among equals
    the smallest in binary order wins, so the choice is deterministic.
    """
    col = F.col(c)
    mixed = (col != F.upper(col)) & (col != F.lower(col))
    return F.coalesce(F.min(F.when(mixed, col)), F.min(col))


def every_name(request: DataFrame) -> DataFrame:
    """Mark a request built from every name stored in some tables.

    Only restrict those same tables with it: ``restrict`` then filters rows
    instead of joining them to the request.
    """
    return request.withColumn(EVERY, F.lit(True))


def restrict(df: DataFrame, column: str, request: DataFrame | None) -> DataFrame:
    """Keep rows whose ``column`` equals a requested name ignoring case.

    Stored names are not trimmed: a stored name with a stray blank matches
    nothing.  No broadcast hint is given: a list from the caller is a local
    relation that the planner broadcasts on its known size, and a list derived
    from data is broadcast by adaptive execution only once its measured size
    is under the threshold, else it is shuffled like any join side.
    """
    if request is None:
        return df
    if EVERY in request.columns:
        # The request holds the trimmed form of every name stored in the
        # tables it was built from, so for those tables a stored name matches
        # exactly when it is already trimmed and not blank: a row filter, with
        # no join and no second pass over the names.
        c = F.col(column)
        return df.filter(c.isNotNull() & (c != "") & (c == trim_ws(c)))
    keys = request.select("name_key")
    return df.join(keys, F.upper(df[column]) == keys["name_key"], "left_semi")
