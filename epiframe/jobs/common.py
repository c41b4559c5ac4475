"""Parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from epiframe.operators.requests import every_name, requested_names
from epiframe.plans.cases import every_country

# Jobs over every reported date use the widest range there is, so new days always count.
FIRST_DAY = dt.date(1000, 1, 1)
LAST_DAY = dt.date(9999, 12, 31)
# Year of the yearly mortality jobs.
YEAR = 2021


def all_countries(*frames: tuple[DataFrame, str]) -> DataFrame:
    """Request frame naming every country stored in the given columns.

    Restrict only the given tables with it (see ``every_name``).
    """
    source = every_country(*frames)
    return every_name(requested_names(source.sparkSession, source))
