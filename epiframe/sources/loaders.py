"""Typed loads of the fact tables with a quarantine for unusable rows.

A load reads a raw table with its declared schema, turns NaN and infinite
doubles into null and splits the rows: those with every key column present
go to the typed table unchanged (repeats and late corrections included),
the rest go to a quarantine table with a reason.  Both are written with
``overwrite``, so rerunning a load replaces its output instead of adding to
it, and each write commits atomically through Spark's output committer.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.columns import finite_or_null
from epiframe.schemas import KEY_COLUMNS, TABLES
from epiframe.sources.tables import table_path


class LoadResult(NamedTuple):
    table: DataFrame
    quarantine: DataFrame


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema`` declared up front (no inference)."""
    return spark.read.format(fmt).schema(schema).load(path)


def clean_doubles(df: DataFrame) -> DataFrame:
    """NaN and infinite values of every double column become null."""
    return df.select(*[
        finite_or_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields])


def quarantine_reason(keys: tuple[str, ...]) -> F.Column:
    """``missing a, b`` naming the null key columns, or null when none is missing."""
    missing = [F.when(F.col(k).isNull(), F.lit(k)) for k in keys]
    return F.when(F.concat_ws(", ", *missing) != "",
                  F.concat(F.lit("missing "), F.concat_ws(", ", *missing)))


def split_rows(df: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with a ``reason`` column).

    Both are plain null tests on the keys, which reach the Parquet scan, so
    the quarantine pass skips row groups without nulls.
    """
    missing = reduce(or_, [F.col(k).isNull() for k in keys])
    ok = df.filter(~missing)
    bad = df.filter(missing).withColumn("reason", quarantine_reason(keys))
    return ok, bad


def load_table(spark: SparkSession, name: str, source: str, target: str,
               fmt: str = "parquet") -> LoadResult:
    """Load fact table ``name`` from folder ``source`` into folder ``target``.

    Writes ``<target>/<name>`` (typed rows) and ``<target>/<name>_quarantine``
    and returns both as read back from storage.
    """
    schema = TABLES[name]
    raw = clean_doubles(read_declared(spark, table_path(source, name, fmt), schema, fmt))
    ok, bad = split_rows(raw, KEY_COLUMNS[name])
    table_out = f"{target.rstrip('/')}/{name}"
    quarantine_out = f"{target.rstrip('/')}/{name}_quarantine"
    ok.write.mode("overwrite").parquet(table_out)
    bad.write.mode("overwrite").parquet(quarantine_out)
    return LoadResult(spark.read.schema(schema).parquet(table_out),
                      spark.read.parquet(quarantine_out))
