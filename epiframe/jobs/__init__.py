"""Runnable jobs: one function per analysis taking ``(spark, location)``.

``location`` is the folder holding the input tables as ``<name>.parquet``.
Each job reads whole tables and fixes the analysis parameters to cover them:
the requested country list is every country the relevant table names, date
ranges span every reported date, and report slices are uncapped.  Where a
job's result can be stated in SQL, ``<job>.sql`` beside its module states
it over the same tables for testing with DuckDB; ``reference_sql(name)``
returns that text.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement that states what job ``name`` returns, if there is one."""
    f = resources.files(__name__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None
