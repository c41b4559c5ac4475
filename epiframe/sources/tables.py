"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.schemas import TABLES


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under ``location``: ``<location>/<name>.<fmt>``."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, cast to the declared types.

    A missing column raises; extra columns are dropped before anything else
    runs, so the scan reads only declared columns.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_source(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                schema: T.StructType | None = None) -> DataFrame:
    """Read one table as a typed frame.

    Filters and projections applied later reach the Parquet scan as pushed
    filters and a pruned read schema.
    """
    schema = schema or TABLES[name]
    df = spark.read.format(fmt).load(table_path(location, name, fmt))
    return conform(df, schema)


class Sources:
    """The input tables of one location, read lazily by attribute.

    ``Sources(spark, "/data/epi").case_series`` is the typed ``case_series``
    frame; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_source(self.spark, name, self.location, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]
