"""Row counts and completeness of the fact tables, for the service health view."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import reduce

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import PySparkException

from epiframe.functions.columns import finite_or_null, trim_ws
from epiframe.schemas import FACT_TABLES
from epiframe.sources.tables import scan_source

ROW_COUNT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("available", T.BooleanType(), False),
    T.StructField("row_count", T.LongType(), True),
    T.StructField("error", T.StringType(), True),
])


def source_row_counts(spark: SparkSession, location: str,
                      tables: Iterable[str] = FACT_TABLES, fmt: str = "parquet") -> DataFrame:
    """Per table: readable or not, its row count (repeats included), or the error.

    Each table is counted on its own, so one that is missing or damaged doesn't
    hide the others; Parquet answers from footers without reading the data.
    """
    rows = []
    for name in tables:
        try:
            rows.append((name, True, scan_source(spark, name, location, fmt).count(), None))
        except (PySparkException, Py4JJavaError) as exc:
            rows.append((name, False, None, (str(exc).strip() or type(exc).__name__).splitlines()[0]))
    return spark.createDataFrame(rows, ROW_COUNT_SCHEMA)


def column_completeness_of(df: DataFrame, table_name: str) -> DataFrame:
    """Share of rows holding a usable value, per column of one table.

    One aggregate pass counts rows and usable values of every column; an
    unpivot then turns the single wide row into one row per column.
    """
    usable = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = finite_or_null(c)
        usable.append(F.count(c).alias(f.name))
    wide = df.agg(F.count("*").alias("_rows"), *usable)
    long = wide.unpivot(["_rows"], [f.name for f in df.schema.fields], "column_name", "non_null")
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("_rows").cast("long").alias("rows"), F.col("non_null").cast("long"),
        F.when(F.col("_rows") > 0,
               F.col("non_null").cast("double") / F.col("_rows") * 100.0).alias(
            "completeness_pct"))


def column_completeness(spark: SparkSession, location: str,
                        tables: Iterable[str] = FACT_TABLES, fmt: str = "parquet") -> DataFrame:
    """``column_completeness_of`` for every fact table, stacked."""
    parts = [column_completeness_of(scan_source(spark, t, location, fmt), t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def country_name_audit(names: dict[str, DataFrame], country_stats: DataFrame) -> DataFrame:
    """How each stored country name links to the country documents and the other tables.

    ``names`` maps a table's name to a frame of its ``country`` column.  Names
    are alike when equal but for case and outer white space.
    """
    alike = F.upper(trim_ws(F.col("country"))).alias("_key")
    parts = [df.groupBy("country").agg(F.count("*").alias("rows")).select(F.lit(t).alias("table_name"), "country", "rows")
             for t, df in names.items()]
    # A name has one row per table by now, so its few rows meet in a window.
    spelled, keyed = Window.partitionBy("_key", "country"), Window.partitionBy("_key")
    stored = reduce(DataFrame.unionByName, parts).select("*", alike).select(
        "*", F.count("*").over(spelled).cast("int").alias("tables_exact"),
        F.size(F.collect_set("table_name").over(keyed)).alias("tables_alike"))
    documents = country_stats.where("country is not null").groupBy(alike).agg(F.collect_set("country").alias("_documents"))
    same = F.coalesce(F.array_contains("_documents", F.col("country")), F.lit(False))
    return stored.join(documents, "_key", "left").select(
        "table_name", "country", "rows", F.when(same, "exact").when(F.col("_documents").isNotNull(), "alike").otherwise("none").alias("match"),
        F.when(same, F.col("country")).otherwise(F.array_min("_documents")).alias("stats_country"), "tables_exact", "tables_alike")


@F.pandas_udf(T.StringType())
def plain_form(names: pd.Series) -> pd.Series:
    """Names without accents, case, punctuation and word order: their words in lower case, sorted."""
    def plain(name: str) -> str:
        letters = [c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M"]
        return " ".join(sorted("".join(c if unicodedata.category(c)[0] == "L" or c.isdecimal() else " " for c in "".join(letters).lower()).split()))
    return names.map(plain, na_action="ignore")


def country_name_links(names: dict[str, DataFrame], country_stats: DataFrame) -> DataFrame:
    """Country documents that stored names without one may mean, by edit distance of their plain forms.

    ``names`` is that of ``country_name_audit``.  A document qualifies if at
    most a quarter of the longer plain form would have to change.  Two such
    forms are equal or share a pair of neighbouring letters, so only names that
    do are compared.
    """
    lost = country_name_audit(names, country_stats).where("match = 'none'").groupBy("country").agg(F.sum("rows").alias("rows"))
    form = F.col("form")
    # Forms of fewer than four letters must be equal and meet under the whole form.
    pairs = F.array_distinct(F.concat(F.array(form), F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(form) - 1, F.lit(1))), lambda i: F.substring(form, i, F.lit(2)))))
    sides = [df.withColumn("form", plain_form("country")).where("form <> ''").withColumn("pair", F.explode(pairs)) for df in (
        lost, country_stats.select("country").distinct())]
    other = sides[1].select(F.col("country").alias("stats_country"), F.col("form").alias("_other"), "pair")
    longer = F.greatest(F.length("form"), F.length("_other"))
    near = sides[0].join(other, "pair").where(F.abs(F.length("form") - F.length("_other")) * 4 <= longer).select(
        "country", "rows", "stats_country", "form", "_other").distinct().withColumn("distance", F.levenshtein("form", "_other")).where(
        F.col("distance") * 4 <= longer)
    name = Window.partitionBy("country")
    return near.withColumn("_least", F.min("distance").over(name)).where("distance = _least").select(
        "country", "stats_country", "distance", F.count("*").over(name).cast("int").alias("candidates"), "rows")
