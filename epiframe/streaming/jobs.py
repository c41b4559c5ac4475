"""The streaming jobs: row counts, daily increments, the note log and a board of latest figures.

By default a job processes everything available in micro-batches, commits
each to its checkpoint and stops.  Run again, it resumes from the checkpoint
and processes only what arrived since.  With ``every``, an interval such as
``"1 minute"``, it runs on at that interval until the query is stopped.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from epiframe.functions.columns import trim_ws
from epiframe.schemas import ANNOTATIONS, FACT_TABLES
from epiframe.session import path_exists
from epiframe.sources.annotations import ACCEPTED_COLUMNS, LOG_COLUMNS, validate_submissions
from epiframe.streaming.sources import stream_table


def _run(stream: DataStreamWriter, checkpoint: str, every: str | None) -> None:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = stream.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --------------------------------------------------------------------------
# Row counts

def stream_row_counts(spark: SparkSession, location: str, output: str, checkpoint: str,
                      tables: Iterable[str] = FACT_TABLES,
                      max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Running row count per fact table, kept in a streaming aggregate.

    The per-table counts live in the checkpointed state store (one key per
    table); every batch rewrites the small complete result, so a replayed
    batch rewrites the same rows.
    """
    parts = [stream_table(spark, t, location, max_files_per_trigger=max_files_per_trigger)
             .select(F.lit(t).alias("source")) for t in tables]
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)
    counts = stream.groupBy("source").agg(F.count("*").alias("row_count"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        (batch.select("source", F.lit(True).alias("available"),
                      F.col("row_count").cast("long"))
              .write.mode("overwrite").parquet(output))

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, every)
    names = spark.createDataFrame([(t,) for t in tables], "source string")
    if not path_exists(spark, output):
        found = spark.createDataFrame([], "source string, row_count long")
    else:
        found = spark.read.parquet(output).select("source", "row_count")
    return names.join(found, "source", "left").select(
        "source", F.lit(True).alias("available"), F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


# --------------------------------------------------------------------------
# Daily increments

MAXIMA = "country_region string, case_type string, date date, cumulative long, batch_id long, bucket int, copy int"


def series_bucket(buckets: int) -> F.Column:
    """Bucket of a (country, counter) series; the unit of incremental recomputation."""
    return F.pmod(F.xxhash64("country_region", "case_type"), F.lit(int(buckets))).cast("int")


def _in_copies(copy_of: dict[int, int]) -> F.Column:
    """Rows of the given copy of each bucket, as a filter on partition columns alone."""
    return reduce(lambda x, y: x | y, [
        (F.col("copy") == copy) & F.col("bucket").isin([b for b, c in copy_of.items() if c == copy]) for copy in (0, 1)])


def stream_case_increments(spark: SparkSession, location: str, output: str, state: str,
                           checkpoint: str, buckets: int = 64,
                           max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Keep the daily increments of every counter series current as rows arrive.

    ``state`` holds the day maxima of every series, in two copies per bucket of
    series.  A batch merges its own maxima with the newer copy of the buckets it
    touches, writes the result over the older copy, and overwrites just those
    buckets of ``output``.  It thus reads and writes as much after a thousand
    batches as after one.  A late row updates its own date and the date after
    it.  Each copy names the batch that wrote it: a batch that is repeated after
    a failure starts from the copy it started from before, which it never
    overwrites.
    """
    rows = stream_table(spark, "case_series", location,
                        max_files_per_trigger=max_files_per_trigger)
    series_day = ["bucket", "country_region", "case_type", "date"]

    def merge(maxima: DataFrame, batch_id: int) -> dict[int, int]:
        """Merge a batch's maxima into the state; return the copy written for each bucket."""
        # There are at most ``buckets`` buckets, so these lists are small.
        touched = [r.bucket for r in maxima.select("bucket").distinct().collect()]
        if not touched:
            return {}
        newest = {}
        if path_exists(spark, state):
            earlier = spark.read.schema(MAXIMA).parquet(state).where(
                F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
            newest = {r.bucket: r.copy for r in earlier.groupBy("bucket").agg(
                F.max_by("copy", "batch_id").alias("copy")).collect()}
        if newest:
            maxima = maxima.unionByName(earlier.where(_in_copies(newest)).select(*maxima.columns))
        target = {b: 1 - newest.get(b, 1) for b in touched}
        (maxima.groupBy(*series_day).agg(F.max("cumulative").alias("cumulative"))
               .withColumn("batch_id", F.lit(batch_id).cast("long"))
               .withColumn("copy", F.col("bucket").isin([b for b, c in target.items() if c == 1]).cast("int"))
               # One task writes a bucket, so each copy is one file.
               .repartition("bucket")
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("bucket", "copy").parquet(state))
        return target

    def process(batch: DataFrame, batch_id: int) -> None:
        maxima = (batch.filter(F.col("cases").isNotNull())
                  .select("country_region", F.upper("case_type").alias("case_type"), "date", "cases")
                  .withColumn("bucket", series_bucket(buckets))
                  .groupBy(*series_day).agg(F.max("cases").alias("cumulative")).persist())
        try:
            written = merge(maxima, int(batch_id))
        finally:
            maxima.unpersist()
        if not written:
            return
        w = Window.partitionBy("bucket", "country_region", "case_type").orderBy("date")
        inc = spark.read.schema(MAXIMA).parquet(state).where(_in_copies(written)).withColumn(
            "increment", F.greatest(F.coalesce(F.col("cumulative") - F.lag("cumulative").over(w), F.lit(0)),
                                    F.lit(0)).cast("long"))
        (inc.select("country_region", "case_type", "date", "cumulative", "increment", "bucket")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket").parquet(output))

    _run(rows.writeStream.foreachBatch(process), checkpoint, every)
    if not path_exists(spark, output):
        return spark.createDataFrame([], "country_region string, case_type string, date date, "
                                         "cumulative long, increment long")
    return spark.read.parquet(output).select("country_region", "case_type", "date",
                                             "cumulative", "increment")


# --------------------------------------------------------------------------
# Note log

# Declared, so that a table whose first write was interrupted reads as empty.
ACCEPTED = ("submission_id long, id string, dashboard_id string, author string, text string, "
            "tags array<string>, created_at timestamp_ntz")


def stream_annotations(spark: SparkSession, location: str, log_path: str, accepted_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Append posted notes to the note log as they arrive, exactly once.

    A missing ``created_at`` becomes the row's ``received_at``.  The stream's
    state remembers every submission id, so a batch holds new submissions only
    and is appended without a look at earlier ones.  Their number is all that
    the state grows with; for very many, let the session keep it in RocksDB.

    A batch first writes its own partition of the accepted table, then appends
    to the log.  If that partition is there already, an earlier attempt was
    interrupted, and only ids that the log lacks are appended.  No other job
    may append the same submissions to this log.
    """
    subs = stream_table(spark, "annotation_submissions", location,
                        max_files_per_trigger=max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        part = f"{accepted_path}/batch_id={int(batch_id)}"
        repeated = path_exists(spark, part)
        if repeated:
            # The stream's state is complete only once the batch was read.
            batch.write.format("noop").mode("overwrite").save()
        else:
            (batch.select(*ACCEPTED_COLUMNS, F.lit(int(batch_id)).cast("long").alias("batch_id"))
                  .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                  .partitionBy("batch_id").parquet(accepted_path))
            if not path_exists(spark, part):
                return
        notes = spark.read.schema(ACCEPTED).parquet(part)
        if repeated:
            notes = notes.join(spark.read.schema(ANNOTATIONS).parquet(log_path).select("id"), "id", "left_anti")
        notes.select(*LOG_COLUMNS).write.mode("append").parquet(log_path)

    accepted = validate_submissions(subs, F.col("received_at"))
    _run(accepted.writeStream.foreachBatch(process), checkpoint, every)
    if not path_exists(spark, accepted_path):
        return spark.createDataFrame([], ACCEPTED)
    return spark.read.schema(ACCEPTED).parquet(accepted_path).select(*ACCEPTED_COLUMNS)


# --------------------------------------------------------------------------
# Latest figures

# Per table: the name column and the columns whose newest values are shown.
# The case series names its measure in each row instead.
FIGURES = {
    "case_series": ("country_region", {}),
    "ecdc_global": ("country_region", {"CASES": "cases", "DEATHS": "deaths"}),
    "who_reports": ("country", {"TOTAL_CASES": "total_cases", "DEATHS": "deaths"}),
    "vaccinations": ("country_region", {"TOTAL_VACCINATIONS": "total_vaccinations",
                                        "PEOPLE_FULLY_VACCINATED": "people_fully_vaccinated"}),
}
BOARD = "table_name string, country string, measure string, date date, value long"


def stream_latest_figures(spark: SparkSession, location: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Keep the newest value of every country's measures from four sources.

    The newest date with a value counts, and its largest value.  That is a
    maximum, so late, repeated and differently batched rows change nothing.  The
    state has one key per table, country and measure, and every batch rewrites
    the whole small board.
    """
    parts = []
    for table, (name, columns) in FIGURES.items():
        rows = stream_table(spark, table, location, max_files_per_trigger=max_files_per_trigger)
        figures = [F.struct(F.lit(m).alias("measure"), F.col(c).alias("value")) for m, c in columns.items()] or [
            F.struct(F.upper("case_type").alias("measure"), F.col("cases").alias("value"))]
        parts.append(rows.select(F.lit(table).alias("table_name"), F.upper(trim_ws(name)).alias("country"),
                                 "date", F.inline(F.array(*figures))))
    newest = reduce(DataFrame.unionByName, parts).filter("value is not null").groupBy(
        "table_name", "country", "measure").agg(F.max(F.struct("date", "value")).alias("_newest"))
    board = newest.select("table_name", "country", "measure", "_newest.date", "_newest.value")

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    _run(board.writeStream.outputMode("complete").foreachBatch(write), checkpoint, every)
    return spark.read.schema(BOARD).parquet(output) if path_exists(spark, output) else spark.createDataFrame([], BOARD)


# --------------------------------------------------------------------------
# Silent sources

# Per table: the name column and the running total that makes a row a report.
REPORTS = {"case_series": ("country_region", "cases"), "ecdc_global": ("country_region", "cases"),
           "who_reports": ("country", "total_cases"), "vaccinations": ("country_region", "total_vaccinations")}
ALERTS = "table_name string, country string, last_report date, source_latest date, days_silent int"


def stream_silent_sources(spark: SparkSession, location: str, output: str, checkpoint: str, max_silence: int = 14,
                          max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Keep alerts for countries whose latest report to a table is over ``max_silence`` days older than the table's.

    The state is the newest report date per table and country, a maximum, so
    late and repeated rows change nothing.  Every batch writes all alerts anew,
    which lifts those of countries that report again.
    """
    parts = []
    for table, (name, total) in REPORTS.items():
        rows = stream_table(spark, table, location, max_files_per_trigger=max_files_per_trigger)
        parts.append(rows.where(F.col(total).isNotNull()).select(F.lit(table).alias("table_name"), F.upper(trim_ws(name)).alias("country"), "date"))
    newest = reduce(DataFrame.unionByName, parts).groupBy("table_name", "country").agg(F.max("date").alias("last_report"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        latest = F.max("last_report").over(Window.partitionBy("table_name"))
        (batch.withColumn("source_latest", latest).withColumn("days_silent", F.date_diff("source_latest", "last_report"))
              .where(F.col("days_silent") > max_silence).write.mode("overwrite").parquet(output))

    _run(newest.writeStream.outputMode("complete").foreachBatch(write), checkpoint, every)
    return spark.read.schema(ALERTS).parquet(output) if path_exists(spark, output) else spark.createDataFrame([], ALERTS)
