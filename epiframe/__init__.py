"""Epidemiological time-series analytics on Spark.

The package turns cumulative reporting counters into daily increments and
per-capita rates, summarises case, vaccination and travel-notice sources,
reconciles the sources against each other and scores their agreement, and
fits per-country forecasts.  Every operator takes and returns Spark
DataFrames and keeps all countries in one lazy plan.

Layout:

* ``schemas``     declared types of every input table
* ``sources``     reading, loading with quarantine, upserts, note logs, sinks
* ``functions``   column expressions (ratings, safe rates, rounding, ...)
* ``operators``   filters, joins, aggregates, window series, ranking
* ``plans``       the analyses composed from the operators
* ``streaming``   incremental versions of the note log, increments and counts
* ``jobs``        one function per analysis taking ``(spark, location)``
"""

__version__ = "0.1.0"
