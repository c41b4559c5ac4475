"""Travel notices beside case figures, as periods of restrictions, and found by words."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.columns import trim_ws
from epiframe.operators.joins import beside

# Longest runs of letters, combining marks and digits.
WORD = r"([\p{L}\p{M}\p{Nd}]+)"


def _key(column: str) -> Column:
    return F.upper(trim_ws(column))


def _daily(who: DataFrame, figure: str) -> DataFrame:
    """The largest value of ``figure`` per country and day, for days that have one."""
    return who.where(F.col(figure).isNotNull()).groupBy(_key("country").alias("key"), F.unix_date("date").alias("day")).agg(
        F.max(figure).alias("figure"))


def notice_case_asof(travel: DataFrame, who: DataFrame) -> DataFrame:
    """Each notice with its country's latest total by the day of publication, and the growth over the week before.

    Only the days on which a country has notices are looked up, so a country
    with very many notices costs no more than its days; the answers then go
    back to the notices by country and day.  Without an earlier figure the
    columns are null.
    """
    asked = travel.select(_key("country").alias("key"), F.unix_date("published").alias("day")).distinct()
    known = F.struct("day", F.col("figure").alias("total"))
    days = _daily(who, "total_cases").select("key", "day", known.alias("known"), F.lit(False).alias("asked")).unionByName(
        asked.select("key", "day", F.lit(None).cast("struct<day:int,total:bigint>").alias("known"), F.lit(True).alias("asked")))
    upto = lambda end: Window.partitionBy("key").orderBy("day").rangeBetween(Window.unboundedPreceding, end)
    found = days.withColumn("now", F.last("known", ignorenulls=True).over(upto(0))).withColumn(
        "then", F.last("known", ignorenulls=True).over(upto(-7))).where("asked").select("key", "day", "now", "then")
    return travel.withColumn("key", _key("country")).withColumn("day", F.unix_date("published")).join(found, ["key", "day"], "left").select(
        "country", "airline", "published", "restriction_text", F.date_from_unix_date("now.day").alias("figure_date"),
        F.col("now.total").alias("total_cases"), (F.col("day") - F.col("now.day")).alias("days_old"),
        (F.col("now.total") - F.col("then.total")).alias("new_cases_week"))


def restriction_spells(travel: DataFrame, who: DataFrame, max_gap: int = 14) -> DataFrame:
    """Periods of restrictions per country, with new cases during each and over as many days before.

    A notice more than ``max_gap`` days after the previous one starts a new
    period.  Cases come from running sums read at three days per period, so no
    period is joined to all of its days.
    """
    order = Window.partitionBy("country").orderBy("day")
    notices = travel.groupBy(_key("country").alias("country"), F.unix_date("published").alias("day"), "airline").agg(F.count("*").alias("notices"))
    starts = (F.col("day") - F.coalesce(F.lag("day").over(order), F.lit(-(1 << 30))) > max_gap).cast("int")
    spells = notices.withColumn("_starts", starts).withColumn("_spell", F.sum("_starts").over(order)).groupBy("country", "_spell").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.sum("notices").alias("notices"), F.count_distinct("airline").alias("airlines"))
    spell = F.struct("first", "last", "notices", "airlines")
    length = F.col("last") - F.col("first") + 1
    marks = F.array(*[F.struct(F.lit(m).alias("mark"), d.alias("day")) for m, d in (
        ("end", F.col("last")), ("start", F.col("first") - 1), ("before", F.col("first") - 1 - length))])
    points = spells.select("country", spell.alias("spell"), F.inline(marks))
    days = _daily(who, "cases_new").withColumnRenamed("key", "country").unionByName(points, allowMissingColumns=True)
    sums = days.select("country", "spell", "mark", F.coalesce(F.sum("figure").over(order), F.lit(0)).alias("cases"),
                       F.count("figure").over(order).alias("days")).where("spell is not null")
    at = lambda mark, c: F.max(F.when(F.col("mark") == mark, F.col(c)))
    between = lambda a, b: F.when(at(b, "days") > at(a, "days"), at(b, "cases") - at(a, "cases"))
    return sums.groupBy("country", "spell").agg(
        between("start", "end").alias("cases_during"), between("before", "start").alias("cases_before")).select(
        "country", F.date_from_unix_date("spell.first").alias("first_notice"), F.date_from_unix_date("spell.last").alias("last_notice"),
        (F.col("spell.last") - F.col("spell.first") + 1).alias("days"), "spell.notices", "spell.airlines", "cases_during", "cases_before")


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts in composed form (NFC), which Spark has no function for."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def notice_search(travel: DataFrame, phrase: str = "proof of vaccination", top: int = 20) -> DataFrame:
    """The ``top`` notices for a phrase, ranked by BM25 over all distinct notices.

    Every notice is reduced to its length and the counts of the phrase's words
    where it is read; texts travel only if they hold one of the words.
    """
    spark = travel.sparkSession
    text = spark.createDataFrame([(unicodedata.normalize("NFC", phrase),)], "text string")
    wanted = sorted({w for r in text.select(F.regexp_extract_all(F.lower("text"), F.lit(WORD))).collect() for w in r[0]})
    words = F.regexp_extract_all(F.lower(composed("restriction_text")), F.lit(WORD))
    times = lambda word: F.size(F.filter("words", lambda x: x == word))
    counts = F.array(*map(times, wanted)).cast("array<int>")
    counted = travel.select("country", "airline", "published", "restriction_text", words.alias("words")).select(
        "country", "airline", "published", "restriction_text", F.size("words").alias("length"), counts.alias("f"))
    hit = F.exists("f", lambda n: n > 0)
    notices = counted.groupBy("country", "airline", "published", F.sha2("restriction_text", 256).alias("_text")).agg(
        F.first("length").alias("length"), F.first("f").alias("f"), F.first(F.when(hit, F.col("restriction_text")), ignorenulls=True).alias("restriction_text"))
    size = notices.agg(F.count("*").alias("n"), F.avg("length").alias("mean"),
                       F.array(*[F.count_if(F.get("f", F.lit(i)) > 0) for i in range(len(wanted))]).alias("having"))
    weight = lambda i: F.log(1 + (F.col("n") - F.get("having", F.lit(i)) + 0.5) / (F.get("having", F.lit(i)) + 0.5))
    f = lambda i: F.get("f", F.lit(i))
    score = sum((weight(i) * 2.2 * f(i) / (f(i) + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean"))) for i in range(len(wanted))), F.lit(0.0))
    order = [F.desc("score"), F.desc("published"), F.asc("country"), F.asc_nulls_last("airline"), F.asc("restriction_text")]
    best = beside(notices.where(hit), size).withColumn("score", F.round(score, 6)).orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "country", "airline", "published", "restriction_text", "score")
