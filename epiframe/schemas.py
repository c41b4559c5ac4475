"""Declared schemas of the input tables.

Every fact column is nullable.  Timestamps are zone-free (``TIMESTAMP_NTZ``)
and always read as UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
DT = T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CASE_SERIES = _struct(
    ("country_region", S), ("province_state", S), ("date", DT), ("case_type", S),
    ("cases", L), ("last_updated_date", TS),
)

ECDC_GLOBAL = _struct(
    ("country_region", S), ("date", DT), ("cases", L), ("deaths", L),
    ("cases_since_prev_day", L), ("deaths_since_prev_day", L), ("population", L),
)

WHO_REPORTS = _struct(
    ("country", S), ("date", DT), ("total_cases", L), ("cases_new", L), ("deaths", L),
    ("deaths_new", L), ("transmission_classification", S),
    ("days_since_last_reported_case", L),
)

VACCINATIONS = _struct(
    ("country_region", S), ("date", DT), ("total_vaccinations", L),
    ("people_vaccinated", L), ("people_fully_vaccinated", L), ("daily_vaccinations", L),
    ("total_vaccinations_per_hundred", D), ("people_vaccinated_per_hundred", D),
    ("people_fully_vaccinated_per_hundred", D), ("daily_vaccinations_per_million", D),
    ("vaccines", S),
)

TRAVEL_RESTRICTIONS = _struct(
    ("country", S), ("airline", S), ("restriction_text", S), ("published", DT),
    ("sources", S), ("lat", D), ("long", D),
)

RKI_COUNTIES = _struct(
    ("county", S), ("cases", L), ("deaths", L), ("cases_per_100k", D), ("death_rate", D),
    ("population", L), ("last_update_date", DT),
)

COUNTRY_STATS = _struct(
    ("country", S), ("gdp_per_capita", D), ("population", L), ("updated_at", TS),
)

COUNTRY_STAT_UPDATES = _struct(
    ("seq", L), ("country", S), ("gdp_per_capita", D), ("population", L),
    ("submitted_at", TS),
)

ANNOTATIONS = _struct(
    ("id", S), ("dashboard_id", S), ("author", S), ("text", S),
    ("tags", T.ArrayType(S, True)), ("created_at", TS),
)

ANNOTATION_SUBMISSIONS = _struct(
    ("submission_id", L), ("dashboard_id", S), ("author", S), ("text", S),
    ("tags", T.ArrayType(S, True)), ("created_at", TS), ("received_at", TS),
)

COUNTRY_GROUPS = _struct(("group_name", S), ("country", S))

MILESTONES = _struct(("date", DT), ("event", S), ("type", S))

# Table name -> declared schema.
TABLES: dict[str, T.StructType] = {
    "case_series": CASE_SERIES,
    "ecdc_global": ECDC_GLOBAL,
    "who_reports": WHO_REPORTS,
    "vaccinations": VACCINATIONS,
    "travel_restrictions": TRAVEL_RESTRICTIONS,
    "rki_counties": RKI_COUNTIES,
    "country_stats": COUNTRY_STATS,
    "country_stat_updates": COUNTRY_STAT_UPDATES,
    "annotations": ANNOTATIONS,
    "annotation_submissions": ANNOTATION_SUBMISSIONS,
    "country_groups": COUNTRY_GROUPS,
    "milestones": MILESTONES,
}

# The six fact tables, in reporting order.
FACT_TABLES = (
    "case_series", "ecdc_global", "who_reports", "vaccinations",
    "travel_restrictions", "rki_counties",
)

# Columns that identify a fact row; a row missing any of them is unusable.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "case_series": ("country_region", "date", "case_type"),
    "ecdc_global": ("country_region", "date"),
    "who_reports": ("country", "date"),
    "vaccinations": ("country_region", "date"),
    "travel_restrictions": ("country", "published"),
    "rki_counties": ("county", "last_update_date"),
}
