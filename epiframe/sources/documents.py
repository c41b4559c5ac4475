"""Country documents: typed reads and queued upserts.

Documents are keyed by the exact country string (case and blanks matter).
An upsert applies queued updates in sequence order, keeps the last one per
country, and reports what happened to each key.  It returns the merged
frame and writes it as a new snapshot; it refuses to write over the
snapshot it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.columns import coerce_numeric, finite_or_null


def scan_documents(spark: SparkSession, path: str, schema: T.StructType,
                   fmt: str = "parquet") -> DataFrame:
    """Read documents keeping the declared fields; unparsable numbers become null.

    JSON documents are read with every field as text and parsed with
    ``try_cast``; columnar documents are cast the same way.
    """
    if fmt == "json":
        text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
        df = spark.read.schema(text).json(path)
    else:
        df = spark.read.format(fmt).load(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.LongType, T.IntegerType)):
            c = finite_or_null(coerce_numeric(c, "double")) if isinstance(
                f.dataType, T.DoubleType) else coerce_numeric(c, f.dataType.simpleString())
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


DIMENSION = T.StructType([
    T.StructField("country", T.StringType(), True),
    T.StructField("gdp_per_capita", T.DoubleType(), True),
    T.StructField("population", T.LongType(), True),
])


def load_country_stats(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The country documents as (country, gdp_per_capita, population).

    Names are copied exactly; NaN, infinite or unparsable numbers become
    null; zeros are kept.
    """
    return scan_documents(spark, path, DIMENSION, fmt)


def latest_updates(updates: DataFrame) -> DataFrame:
    """The highest-``seq`` update per exact country; repeated ``seq`` rows count once.

    ``max_by`` is a partial aggregate, so a country with many queued updates
    is reduced on the map side.
    """
    u = updates.dropDuplicates(["seq"])
    return u.groupBy("country").agg(
        F.max_by(F.struct("gdp_per_capita", "population", "submitted_at"), "seq").alias("_u"),
        F.count("*").alias("_updates"))


def upsert_country_stats(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge queued updates into the documents; one row per country in either.

    ``action`` is ``inserted`` (no stored document), ``modified`` (final
    values differ from the stored ones), ``matched`` (updated but unchanged)
    or ``untouched`` (no updates).  Values compare null-safely.
    """
    last = latest_updates(updates)
    cur = current.select("country", F.col("gdp_per_capita").alias("_g0"),
                         F.col("population").alias("_p0"),
                         F.col("updated_at").alias("_t0") if "updated_at" in current.columns
                         else F.lit(None).cast("timestamp_ntz").alias("_t0"),
                         F.lit(True).alias("_stored"))
    j = cur.join(last, "country", "full_outer")
    has_update = F.col("_u").isNotNull()
    gdp = F.when(has_update, F.col("_u.gdp_per_capita")).otherwise(F.col("_g0"))
    pop = F.when(has_update, F.col("_u.population")).otherwise(F.col("_p0"))
    stamp = F.when(has_update, F.col("_u.submitted_at")).otherwise(F.col("_t0"))
    same = F.col("_g0").eqNullSafe(gdp) & F.col("_p0").eqNullSafe(pop)
    action = (F.when(F.col("_stored").isNull(), "inserted")
              .when(~has_update, "untouched")
              .when(same, "matched")
              .otherwise("modified"))
    return j.select("country", gdp.cast("double").alias("gdp_per_capita"),
                    pop.cast("long").alias("population"), action.alias("action"),
                    stamp.alias("updated_at"))


def update_counts(current: DataFrame, updates: DataFrame) -> DataFrame:
    """What the queued updates did, applied one at a time in ``seq`` order: one row.

    An update ``matched`` if its country had a document at that moment, stored
    or inserted earlier, and ``inserted`` one otherwise; a matching update also
    ``modified`` if it changed a value.  Repeated ``seq`` rows count once.
    """
    values = F.struct("gdp_per_capita", "population")
    stored = current.groupBy("country").agg(F.first(values).alias("stored"))
    earlier = F.lag(values).over(Window.partitionBy("country").orderBy("seq"))
    each = updates.dropDuplicates(["seq"]).withColumn("now", values).withColumn("earlier", earlier).join(
        stored, "country", "left").withColumn("before", F.coalesce("earlier", "stored"))
    same = F.col("before.gdp_per_capita").eqNullSafe(F.col("now.gdp_per_capita")) & F.col(
        "before.population").eqNullSafe(F.col("now.population"))
    there = F.col("before").isNotNull()
    return each.agg(F.count_if(there).alias("matched"), F.count_if(there & ~same).alias("modified"),
                    F.count_if(~there).alias("inserted"))


def write_snapshot(merged: DataFrame, target: str, source: str | None = None) -> str:
    """Write the merged documents as a new snapshot at ``target``.

    Refuses ``target == source``: a snapshot is never written over the one
    being read.  Rewriting the same target replaces it.
    """
    if source is not None and target.rstrip("/") == source.rstrip("/"):
        raise ValueError("snapshot target must differ from the snapshot being read")
    (merged.select("country", "gdp_per_capita", "population", "updated_at")
           .write.mode("overwrite").parquet(target))
    return target
