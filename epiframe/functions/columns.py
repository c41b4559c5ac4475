"""Column expressions shared by the analyses.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# White space: the ASCII and C1 controls that Python's str.strip removes, and every Unicode separator.
WHITE_SPACE = "".join(map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: ColumnOrName) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def finite_or_null(c: ColumnOrName) -> Column:
    """NaN and +/- infinity become null; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def coerce_numeric(c: ColumnOrName, to: str = "double") -> Column:
    """Parse a value as a number; anything unparsable becomes null."""
    return _col(c).try_cast(to)


def safe_rate(num: ColumnOrName, den: ColumnOrName, scale: float = 1.0,
              default: Column | float | None = None) -> Column:
    """``num / den * scale`` when ``den > 0``, else ``default``.

    Division never raises under ANSI mode: a zero or null denominator falls
    through to the default.
    """
    num, den = _col(num), _col(den)
    rate = F.try_divide(num.cast("double") * F.lit(scale), den.cast("double"))
    d = default if isinstance(default, Column) else F.lit(default).cast("double")
    return F.when(den > 0, rate).otherwise(d)


def round_half_even(c: ColumnOrName, places: int) -> Column:
    """Round half to even at ``places`` decimals, on the binary double value.

    ``rint(x * 10^p) / 10^p`` matches NumPy and Python's ``round`` for the
    values produced here, unlike ``bround`` which works on the decimal
    expansion.
    """
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def correlation_strength(r: ColumnOrName) -> Column:
    """Strength label of a correlation coefficient by its absolute value."""
    a = F.abs(_col(r))
    return (F.when(_col(r).isNull(), "undefined")
            .when(a < 0.1, "negligible")
            .when(a < 0.3, "weak")
            .when(a < 0.5, "moderate")
            .when(a < 0.7, "strong")
            .otherwise("very strong"))


def correlation_direction(r: ColumnOrName) -> Column:
    """``positive``, ``negative`` or ``no correlation`` (zero or null)."""
    r = _col(r)
    return (F.when(r > 0, "positive")
            .when(r < 0, "negative")
            .otherwise("no correlation"))


def quality_rating(pct: ColumnOrName) -> Column:
    """Coverage rating of a percentage."""
    p = _col(pct)
    return (F.when(p >= 90, "excellent")
            .when(p >= 80, "good")
            .when(p >= 60, "fair")
            .when(p >= 40, "poor")
            .otherwise("very_poor"))


def consistency_rating(cv: ColumnOrName) -> Column:
    """Agreement rating of a coefficient of variation in percent."""
    v = _col(cv)
    return (F.when(v <= 5, "very_consistent")
            .when(v <= 15, "consistent")
            .when(v <= 30, "moderately_consistent")
            .otherwise("inconsistent"))


def reliability_rating(dev: ColumnOrName) -> Column:
    """Reliability rating of a mean deviation from consensus in percent."""
    v = _col(dev)
    return (F.when(v <= 10, "highly_reliable")
            .when(v <= 25, "reliable")
            .when(v <= 50, "moderately_reliable")
            .otherwise("unreliable"))


def coverage_advice(source: ColumnOrName, pct: ColumnOrName) -> Column:
    """Advice sentence for low or moderate coverage, else null."""
    s = F.upper(_col(source))
    p = F.format_string("%.1f", round_half_even(pct, 1))
    low = F.concat(F.lit("Low coverage for "), s, F.lit(" data source ("), p,
                   F.lit("%). Consider alternative sources or different time period."))
    moderate = F.concat(F.lit("Moderate coverage for "), s, F.lit(" data source ("), p,
                        F.lit("%). Results may be incomplete for some countries."))
    pct = _col(pct)
    return F.when(pct < 50, low).when(pct < 80, moderate)


def interpret_correlation(m1: ColumnOrName, m2: ColumnOrName, r: ColumnOrName) -> Column:
    """Plain-language sentence for a metric pair, naming strength and direction.

    The wording reports association only; it never claims that one metric
    drives the other.
    """
    strength = F.initcap(correlation_strength(r))
    direction = correlation_direction(r)
    pair = F.concat(F.regexp_replace(_col(m1), "_", " "), F.lit(" and "),
                    F.regexp_replace(_col(m2), "_", " "))
    generic = F.concat(strength, F.lit(" "), direction, F.lit(" association between "),
                       pair, F.lit("."))
    lo, hi = F.least(_col(m1), _col(m2)), F.greatest(_col(m1), _col(m2))
    special = (
        F.when((lo == "total_cases") & (hi == "total_deaths") & (_col(r) > 0),
               F.lit(" Countries reporting more cases also tend to report more deaths."))
        .when((lo == "population") & (hi == "total_cases") & (_col(r) > 0),
              F.lit(" Case totals move with population size, so per-capita rates compare better."))
        .when((lo == "deaths_per_100k") & (hi == "vaccination_rate"),
              F.lit(" Observational only: vaccination coverage and mortality co-vary across countries."))
        .when((lo == "restrictions_count") & (hi == "total_cases"),
              F.lit(" Observational only: notice counts and case totals co-vary across countries."))
        .otherwise(F.lit(""))
    )
    return F.concat(generic, special)


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal from a ``datetime`` or ISO text."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def relative_age(ts: ColumnOrName, now) -> Column:
    """Human-readable age of ``ts`` at ``now``: just now, Nm, Nh or Nd ago.

    Ages are whole seconds rounded down; a time after ``now`` reads
    ``just now``.
    """
    s = F.timestamp_diff("SECOND", _col(ts).cast("timestamp_ntz"), ntz_literal(now))
    return (F.when(s < 60, F.lit("just now"))
            .when(s < 3600, F.concat(F.floor(s / 60).cast("string"), F.lit("m ago")))
            .when(s < 86400, F.concat(F.floor(s / 3600).cast("string"), F.lit("h ago")))
            .otherwise(F.concat(F.floor(s / 86400).cast("string"), F.lit("d ago"))))


def iso_date(c: ColumnOrName) -> Column:
    """ISO ``yyyy-MM-dd`` text of a date."""
    return F.date_format(_col(c), "yyyy-MM-dd")
