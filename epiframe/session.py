"""Where jobs keep the tables they write.

Jobs that write (typed loads, snapshots, the note log, stream state) keep
their output under the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; nothing
here sets it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return "/".join([root.rstrip("/"), "epiframe", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system of the path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def location_key(location: str) -> str:
    """A short stable tag of an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
