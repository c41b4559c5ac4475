"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.session import work_dir

# A word is a run of anything but ASCII white space; only A-Z are lower-cased.
SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: later jobs neither repeat the work nor depend on
    the executors that did it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The text's words in order, A-Z lower-cased; no words for null or blank text."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(plain, SPACE), lambda w: w != "")


def fold(key: Column, parts: int) -> Column:
    """Which of ``parts`` folds a row belongs to, by the CRC-32 of its id written as text."""
    return F.crc32(key.cast("string")) % parts


def broadcast_if_small(table: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``most`` of them.

    A larger one is returned as it is and joined by a shuffle.
    """
    return F.broadcast(table) if table.count() <= most else table


def byte_words(text: str | None) -> list[bytes]:
    """The text's words as UTF-8, A-Z lower-cased; bytes know only ASCII letters and white space."""
    return (text or "").encode().lower().split()
