"""What the shape of a country's case curve tells: reproduction, phases, and who runs ahead."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.plans.cases import national_case_totals

# Share of infections that an infected person passes on s days later, for s = 1, 2, ...
INFECTIVITY = np.array([s * math.exp(-s / 2.6) for s in range(1, 22)])
INFECTIVITY /= INFECTIVITY.sum()
# Normal quantile of the upper end of a 95% interval.
Z = 1.959963984540054
# Up to this shape gamma quantiles come from a table, beyond it from an expansion.
TABLED = 400


def daily_new_cases(case_series: DataFrame) -> DataFrame:
    """(country, date, new_cases) for every calendar day from a country's first total to its last.

    A day counts by how far its total exceeds all earlier ones, so a total that
    falls and recovers adds nothing.  Missing days get 0 without any join: each
    total fills the days up to the next.
    """
    order = Window.partitionBy("country").orderBy("date")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    totals = national_case_totals(case_series).where("case_type = 'CONFIRMED'")
    grown = F.greatest(F.coalesce(F.col("cumulative") - F.max("cumulative").over(before), F.lit(0)), F.lit(0))
    upto = F.coalesce(F.date_sub(F.lead("date").over(order), 1), F.col("date"))
    return totals.select("country", F.col("date").alias("_from"), grown.alias("_new"), upto.alias("_upto")).select(
        "country", "_from", "_new", F.explode(F.sequence("_from", "_upto")).alias("date")).select(
        "country", "date", F.when(F.col("date") == F.col("_from"), F.col("_new")).otherwise(0).alias("new_cases"))


def gamma_expansion(shape, z: float):
    """Quantile of the gamma distribution with a large shape and rate 1, by the Cornish-Fisher expansion."""
    root = shape ** 0.5
    return (shape + z * root + (z ** 2 - 1) / 3 + (z ** 3 - 7 * z) / (36 * root) - (3 * z ** 4 + 7 * z ** 2 - 16) / (810 * shape)
            + (9 * z ** 5 + 256 * z ** 3 - 433 * z) / (38880 * shape * root))


@lru_cache(maxsize=2)
def gamma_quantiles(share: float) -> list[float]:
    """Quantiles for rate 1 and the shapes 1 to TABLED, by bisection of the Poisson sum that gives their distribution."""
    shapes = np.arange(1, TABLED + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, TABLED)))])
    low, high = np.zeros(TABLED), 2.0 * shapes + 20
    for _ in range(80):
        x = (low + high) / 2
        terms = np.exp(np.arange(TABLED) * np.log(x)[:, None] - x[:, None] - logs)
        above = np.tril(terms).sum(axis=1)
        low, high = np.where(1 - above < share, x, low), np.where(1 - above < share, high, x)
    return ((low + high) / 2).tolist()


def _gamma_quantile(shape: Column, upper: bool) -> Column:
    table = F.array(*map(F.lit, gamma_quantiles(0.975 if upper else 0.025)))
    return F.when(shape <= TABLED, F.get(table, F.least(shape, F.lit(TABLED)).cast("int") - 1)).otherwise(
        gamma_expansion(shape.cast("double"), Z if upper else -Z))


def reproduction_rate(case_series: DataFrame) -> DataFrame:
    """How many others an infected person infects, per country and day, with a 95% interval.

    The week's new cases are compared with those that the infected of the three
    weeks before each day would cause if each infected one other person.
    """
    order = Window.partitionBy("country").orderBy("date")
    week = order.rowsBetween(-6, 0)
    spread = sum((F.lit(float(w)) * F.coalesce(F.lag("new_cases", s).over(order), F.lit(0)) for s, w in enumerate(INFECTIVITY, 1)), F.lit(0.0))
    days = daily_new_cases(case_series).withColumn("_spread", spread).select(
        "country", "date", F.row_number().over(order).alias("_day"), F.sum("new_cases").over(week).alias("new_cases"),
        F.sum("_spread").over(week).alias("pressure")).where("_day > 7 and pressure > 0")
    shape, rate = F.col("new_cases") + 1, F.col("pressure") + 0.2
    return days.select("country", "date", "new_cases", "pressure", (shape / rate).alias("reproduction"),
                       (_gamma_quantile(shape, False) / rate).alias("lower"), (_gamma_quantile(shape, True) / rate).alias("upper"))


def best_cuts(y: np.ndarray, least: int, penalty: float) -> list[int]:
    """Ends of the phases with the lowest total of penalties and squared distances from each phase's own line.

    Ties go to fewer phases, then to earlier cuts.
    """
    n = len(y)
    x, zero = np.arange(n, dtype=float), np.zeros(1)
    sums = [np.concatenate([zero, np.cumsum(v)]) for v in (x, y - y.mean(), x * x, x * (y - y.mean()), (y - y.mean()) ** 2)]
    best: list[tuple | None] = [(0.0, 0, ())] + [None] * n
    for end in range(least, n + 1):
        start = np.arange(0, end - least + 1)
        size = end - start
        sx, sy, sxx, sxy, syy = (s[end] - s[start] for s in sums)
        off = syy - sy ** 2 / size - np.where(size > 1, (sxy - sx * sy / size) ** 2 / np.maximum(sxx - sx ** 2 / size, 1e-9), 0)
        best[end] = min(((round(best[a][0] + penalty + max(float(o), 0.0), 9), best[a][1] + 1, (*best[a][2], end))
                         for a, o in zip(start.tolist(), off, strict=True) if best[a] is not None), default=None)
    return list(best[n][2]) if best[n] else []


def wave_breaks(case_series: DataFrame, min_weeks: int = 4, penalty: float = 2.0) -> DataFrame:
    """Phases of steady growth or decline per country, from weekly new cases on a log scale.

    Spark reduces a country to one row a week; only those few numbers reach the search for the best cuts.
    """
    def phases(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week", ignore_index=True)
        y = np.log1p(weeks["new_cases"].to_numpy(float))
        ends = best_cuts(y, min_weeks, penalty)
        out = [(weeks["country"][0], k, weeks["week"][a], weeks["sunday"][b - 1], int(weeks["new_cases"][a:b].sum()),
                math.exp(np.polyfit(np.arange(b - a), y[a:b], 1)[0]) if b - a > 1 else 1.0)
               for k, (a, b) in enumerate(zip([0, *ends], ends, strict=False), 1)]
        return pd.DataFrame(out, columns=["country", "phase", "start_date", "end_date", "new_cases", "weekly_factor"])

    weeks = daily_new_cases(case_series).groupBy("country", F.trunc("date", "week").alias("week")).agg(
        F.sum("new_cases").alias("new_cases"), F.count("*").alias("days")).where("days = 7").withColumn("sunday", F.date_add("week", 6))
    return weeks.groupBy("country").applyInPandas(
        phases, "country string, phase int, start_date date, end_date date, new_cases long, weekly_factor double")


def best_lags(followers: list[np.ndarray], follower_start: np.ndarray, leaders: list[np.ndarray], leader_start: np.ndarray,
              lags: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every follower and leader the highest correlation, its lag in days, and the days compared.

    Curves are unbroken and begin at the given days.  A lag counts with at
    least ``least`` common days on which neither curve is constant; without
    one the correlation is -inf.
    """
    first = int(min(follower_start.min(), leader_start.min()))
    last = int(max((s + len(c) for c, s in zip([*followers, *leaders], [*follower_start, *leader_start], strict=True)))) + lags

    def spread(curves: list[np.ndarray], start: np.ndarray) -> tuple[np.ndarray, ...]:
        value, there, turns = (np.zeros((len(curves), last - first)) for _ in range(3))
        for i, (c, s) in enumerate(zip(curves, start - first, strict=True)):
            value[i, s:s + len(c)] = c - c.mean()
            there[i, s:s + len(c)] = 1
            turns[i, s + 1:s + len(c)] = np.cumsum(c[1:] != c[:-1])
        return value, there, turns, start - first, start - first + np.array([len(c) for c in curves]) - 1

    x, x_there, x_turns, x_first, x_last = spread(followers, follower_start)
    y, y_there, y_turns, y_first, y_last = spread(leaders, leader_start)
    shape = (len(followers), len(leaders))
    best, lag_of, days_of = np.full(shape, -np.inf), np.zeros(shape, int), np.zeros(shape, int)
    row, column = np.indices(shape)
    for lag in range(1, lags + 1):
        late, late_there = x[:, lag:], x_there[:, lag:]
        early, early_there = y[:, :-lag], y_there[:, :-lag]
        n = late_there @ early_there.T
        sx, sy, sxy = late @ early_there.T, late_there @ early.T, late @ early.T
        sxx, syy = late ** 2 @ early_there.T, late_there @ (early ** 2).T
        start = np.maximum(x_first[:, None], y_first + lag)
        end = np.maximum(start, np.minimum(x_last[:, None], y_last + lag))
        usable = n >= least
        start, end = np.where(usable, start, lag), np.where(usable, end, lag)
        usable &= (x_turns[row, start] != x_turns[row, end]) & (y_turns[column, start - lag] != y_turns[column, end - lag])
        with np.errstate(all="ignore"):
            r = (n * sxy - sx * sy) / np.sqrt((n * sxx - sx ** 2) * (n * syy - sy ** 2))
        better = usable & (r > best + 1e-12)
        best, lag_of, days_of = np.where(better, r, best), np.where(better, lag, lag_of), np.where(better, n, days_of).astype(int)
    return best, lag_of, days_of


def lagged_neighbours(case_series: DataFrame, lags: int = 28, least: int = 60, top: int = 5, blocks: int = 8) -> DataFrame:
    """For each country the ``top`` countries whose weekly case curve its own follows best, and after how many days.

    A country is one row holding its curve.  Countries are dealt into blocks,
    and every two blocks meet in a task of their own, which keeps only each
    follower's best leaders.
    """
    week = Window.partitionBy("country").orderBy("date").rowsBetween(-6, 0)
    days = daily_new_cases(case_series).select("country", F.unix_date("date").alias("day"), F.sum("new_cases").over(week).alias("x"),
                                               F.count("*").over(week).alias("n")).where("n = 7")
    curves = days.groupBy("country").agg(F.min("day").alias("start"), F.transform(
        F.array_sort(F.collect_list(F.struct("day", "x"))), lambda d: d["x"].cast("double")).alias("curve"))
    block = F.pmod(F.xxhash64("country"), F.lit(blocks))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = curves.withColumn("own", block).withColumn("other", other).withColumn("follows", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "meeting", F.when(F.col("follows"), F.col("own") * blocks + F.col("other")).otherwise(F.col("other") * blocks + F.col("own")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [rows[rows["follows"] == side].sort_values("country", ignore_index=True) for side in (True, False)]
        out = []
        if all(map(len, sides)):
            found = best_lags(*[x for s in sides for x in (list(s["curve"]), s["start"].to_numpy(np.int64))], lags, least)
            follower, leader = (s["country"].to_numpy() for s in sides)
            for i, name in enumerate(follower):
                r = np.where(leader == name, -np.inf, found[0][i])
                out += [(name, leader[j], found[1][i, j], r[j], found[2][i, j]) for j in np.argsort(-r, kind="stable")[:top] if r[j] > 0]
        return pd.DataFrame(out, columns=["country", "leader", "lag_days", "correlation", "days"])

    found = dealt.groupBy("meeting").applyInPandas(compare, "country string, leader string, lag_days int, correlation double, days int")
    rank = F.row_number().over(Window.partitionBy("country").orderBy(F.desc("correlation"), "leader"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("country", "rank", "leader", "lag_days", "correlation", "days")
