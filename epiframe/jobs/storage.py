"""Jobs that load, merge, append and export tables.

Written tables go under the session's shared checkpoint folder
(``spark.checkpoint.dir``), never into the input location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.jobs.common import FIRST_DAY, LAST_DAY
from epiframe.plans import anomalies, consensus, correlation, panel
from epiframe.schemas import ANNOTATIONS, TABLES
from epiframe.operators.joins import beside
from epiframe.session import location_key, work_dir
from epiframe.sources import annotations, documents, export, health, loaders
from epiframe.sources.tables import Sources, table_path

# The clock of the note jobs: ages and default creation times are taken at this instant.
NOW = dt.datetime(2026, 1, 1, 0, 0, 0)


def _load(spark: SparkSession, location: str, name: str) -> DataFrame:
    return loaders.load_table(spark, name, location, work_dir(spark, "typed", location_key(location))).table


def load_case_series(spark: SparkSession, location: str) -> DataFrame:
    """Typed case series, with unusable rows quarantined."""
    return _load(spark, location, "case_series")


def load_ecdc_global(spark: SparkSession, location: str) -> DataFrame:
    """Typed ECDC figures, with unusable rows quarantined."""
    return _load(spark, location, "ecdc_global")


def load_who_reports(spark: SparkSession, location: str) -> DataFrame:
    """Typed WHO reports, with unusable rows quarantined."""
    return _load(spark, location, "who_reports")


def load_vaccinations(spark: SparkSession, location: str) -> DataFrame:
    """Typed vaccination figures, with unusable rows quarantined."""
    return _load(spark, location, "vaccinations")


def load_travel_restrictions(spark: SparkSession, location: str) -> DataFrame:
    """Typed travel notices, with unusable rows quarantined."""
    return _load(spark, location, "travel_restrictions")


def load_rki_counties(spark: SparkSession, location: str) -> DataFrame:
    """Typed county snapshots, with unusable rows quarantined."""
    return _load(spark, location, "rki_counties")


def load_country_stats(spark: SparkSession, location: str) -> DataFrame:
    """The country documents as a typed dimension."""
    return documents.load_country_stats(spark, table_path(location, "country_stats"))


def upsert_country_stats(spark: SparkSession, location: str) -> DataFrame:
    """Apply every queued update to the documents and write the new snapshot."""
    s = Sources(spark, location)
    merged = documents.upsert_country_stats(s.country_stats, s.country_stat_updates)
    target = work_dir(spark, "country_stats_snapshot", location_key(location))
    documents.write_snapshot(merged, target, source=table_path(location, "country_stats"))
    return merged.select("country", "gdp_per_capita", "population", "action")


def upsert_counts(spark: SparkSession, location: str) -> DataFrame:
    """How many queued updates matched, modified or inserted a country document."""
    s = Sources(spark, location)
    return documents.update_counts(s.country_stats, s.country_stat_updates)


def _note_log(spark: SparkSession, location: str) -> str:
    """The writable note log, which holds all stored notes from the start."""
    path = work_dir(spark, "annotation_log", location_key(location))
    annotations.start_log(Sources(spark, location).annotations, path)
    return path


def append_annotations(spark: SparkSession, location: str) -> DataFrame:
    """Validate every posted note and append the new ones to the note log."""
    s = Sources(spark, location)
    accepted = annotations.accept_submissions(s.annotation_submissions, NOW)
    path = _note_log(spark, location)
    log = spark.read.schema(ANNOTATIONS).parquet(path)
    annotations.append_new(accepted, log, path)
    return accepted.select(*annotations.ACCEPTED_COLUMNS)


def list_annotations(spark: SparkSession, location: str) -> DataFrame:
    """The 100 newest notes of the main dashboard."""
    return annotations.list_annotations(Sources(spark, location).annotations)


def annotation_feed(spark: SparkSession, location: str) -> DataFrame:
    """The 100 newest notes of the main dashboard with their age at ``NOW``."""
    return annotations.annotation_feed(Sources(spark, location).annotations, NOW)


def source_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Readability and row count of each fact table."""
    return health.source_row_counts(spark, location)


def column_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Share of usable values per column of every fact table."""
    return health.column_completeness(spark, location)


def export_report_json(spark: SparkSession, location: str) -> DataFrame:
    """Write the per-country metrics as nested JSON records and read the lines back.

    Each record groups a country's metrics into sections (totals, period
    changes, rates, vaccination, notices); the returned frame holds the
    written JSON lines.
    """
    s = Sources(spark, location)
    m = correlation.country_metrics(s.ecdc_global, s.vaccinations, s.travel_restrictions,
                                    None, FIRST_DAY, LAST_DAY)
    days = s.ecdc_global.agg(F.min("date").alias("date_from"), F.max("date").alias("date_to"))
    nested = beside(m, days).select(
        "country",
        F.struct("total_cases", "total_deaths", "population").alias("totals"),
        F.struct("new_cases_period", "new_deaths_period").alias("period"),
        F.struct("cases_per_100k", "deaths_per_100k", "case_fatality_rate").alias("rates"),
        F.struct("vaccination_rate", "total_vaccinations").alias("vaccination"),
        "restrictions_count",
        F.struct("date_from", "date_to").alias("period_range"))
    out = export.export_json(nested, work_dir(spark, "exports", location_key(location), "country_metrics_json"))
    return spark.read.text(out).select(F.col("value").alias("json"))


def _stored_names(s: Sources) -> dict[str, DataFrame]:
    column = {"case_series": "country_region", "ecdc_global": "country_region", "who_reports": "country",
              "vaccinations": "country_region", "travel_restrictions": "country"}
    return {t: s[t].select(F.col(c).alias("country")) for t, c in column.items()}


def country_name_audit(spark: SparkSession, location: str) -> DataFrame:
    """How the country names of five fact tables link to the documents and each other."""
    s = Sources(spark, location)
    return health.country_name_audit(_stored_names(s), s.country_stats)


def country_name_links(spark: SparkSession, location: str) -> DataFrame:
    """Country documents that names without one may mean."""
    s = Sources(spark, location)
    return health.country_name_links(_stored_names(s), s.country_stats)


def country_day_panel(spark: SparkSession, location: str) -> DataFrame:
    """Write the integrated country and day table anew and read it back."""
    s = Sources(spark, location)
    built = panel.country_day_panel(s.case_series, s.ecdc_global, s.who_reports, s.vaccinations, s.travel_restrictions)
    return _rewritten(built, work_dir(spark, "country_day_panel", location_key(location)))


def _rewritten(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` in place of what an earlier run left at ``target``, and read it back."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def consensus_series(spark: SparkSession, location: str) -> DataFrame:
    """Write the agreed case and death series anew and read it back."""
    s = Sources(spark, location)
    # Vaccinations and notices play no part in the series, so they are not read.
    none = [spark.createDataFrame([], TABLES[t]) for t in ("vaccinations", "travel_restrictions")]
    built = consensus.consensus_series(panel.country_day_panel(s.case_series, s.ecdc_global, s.who_reports, *none))
    return _rewritten(built, work_dir(spark, "consensus_series", location_key(location)))


def series_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Days on which running totals conflict, fall or skip dates."""
    s = Sources(spark, location)
    return anomalies.series_anomalies(s.case_series, s.ecdc_global, s.who_reports)
