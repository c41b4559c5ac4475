"""Streaming reads of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.schemas import TABLES
from epiframe.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``location`` as a stream with its declared schema.

    A table stored as a folder streams its files as they land; a table
    stored as one file is matched by a one-file pattern under its folder.
    """
    path = table_path(location, name, fmt)
    reader = spark.readStream.format(fmt).schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.load(path)
    # Bracketing the last letter makes the path a pattern matching exactly this file.
    pattern = path[:-1] + "[" + path[-1] + "]"
    return reader.option("basePath", location).load(pattern)
