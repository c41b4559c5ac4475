"""Curves, notices, counties and corrected counts against plain Python over the stored tables."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from epiframe.jobs import epidemics, storage
from epiframe.jobs.cases import national_case_totals
from epiframe.plans import curves, notices
from epiframe.schemas import TABLES
from epiframe.sources.tables import Sources
from tests.conftest import data_dir

DAY = dt.timedelta(1)


def key(name):
    return name.strip().upper() if name is not None else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def place(request):
    return data_dir(request.param)


def rows(spark, place, table):
    return Sources(spark, place)[table].collect()


def same(got, expected, digits=9):
    def plain(r):
        return tuple(float(f"{x:.{digits}g}") if isinstance(x, float) else x for x in r)
    assert sorted(map(plain, got), key=str) == sorted(map(plain, expected), key=str)
    assert expected


def test_figures_as_known(spark, place):
    updates = defaultdict(lambda: defaultdict(int))
    for r in rows(spark, place, "case_series"):
        if r.cases is not None:
            figure = updates[key(r.country_region), key(r.province_state) or None, key(r.case_type), r.date]
            figure[r.last_updated_date] = max(figure.get(r.last_updated_date, -10**18), r.cases)
    expected = []
    for figure, known in updates.items():
        versions = []
        for at, cases in sorted(known.items()):
            if not versions or versions[-1][1] != cases:
                versions.append((at, cases))
        for i, (at, cases) in enumerate(versions):
            expected.append((*figure, i + 1, cases, at, versions[i + 1][0] if i + 1 < len(versions) else None,
                             cases - versions[i - 1][1] if i else None))
    same(epidemics.figures_as_known(spark, place).collect(), expected)


def daily(reports, column):
    out = defaultdict(dict)
    for r in reports:
        if r[column] is not None:
            out[key(r.country)][r.date] = max(r[column], out[key(r.country)].get(r.date, r[column]))
    return out


def test_notices_with_the_latest_figures(spark, place):
    totals = daily(rows(spark, place, "who_reports"), "total_cases")
    expected = []
    for n in rows(spark, place, "travel_restrictions"):
        figures = totals[key(n.country)]
        now = max((d for d in figures if d <= n.published), default=None)
        then = max((d for d in figures if d <= n.published - 7 * DAY), default=None)
        expected.append((n.country, n.airline, n.published, n.restriction_text, now, figures.get(now), now and (n.published - now).days,
                         figures[now] - figures[then] if then else None))
    same(epidemics.notice_case_asof(spark, place).collect(), expected)


def test_restriction_spells(spark, place):
    new, by_country, expected = daily(rows(spark, place, "who_reports"), "cases_new"), defaultdict(list), []
    for n in rows(spark, place, "travel_restrictions"):
        by_country[key(n.country)].append((n.published, n.airline))
    for country, listed in by_country.items():
        listed.sort(key=lambda n: n[0])
        cuts = [i for i in range(1, len(listed)) if (listed[i][0] - listed[i - 1][0]).days > 14]
        for a, b in zip([0, *cuts], [*cuts, len(listed)], strict=True):
            first, last = listed[a][0], listed[b - 1][0]
            days = (last - first).days + 1
            sums = [[c for d, c in new[country].items() if start <= d < start + days * DAY] for start in (first, first - days * DAY)]
            expected.append((country, first, last, days, b - a, len({x for _, x in listed[a:b]} - {None}), *[sum(s) if s else None for s in sums]))
    same(epidemics.restriction_spells(spark, place).collect(), expected)


def test_county_incidence(spark, place):
    totals, people, expected = defaultdict(dict), defaultdict(dict), []
    for r in rows(spark, place, "rki_counties"):
        for out, value in ((totals, r.cases), (people, r.population if (r.population or 0) > 0 else None)):
            if value is not None:
                out[r.county][r.last_update_date] = max(value, out[r.county].get(r.last_update_date, value))
    for county, known in totals.items():
        for day, total in known.items():
            before = max((d for d in known if (day - d).days >= 7), default=None)
            if before:
                since = max((d for d in people[county] if d <= day), default=None)
                new, days, population = max(0, total - known[before]), (day - before).days, people[county].get(since)
                expected.append((county, day, before, days, new, population, new / days * 7 / population * 100000 if population else None))
    same(epidemics.county_incidence(spark, place).collect(), expected)


def test_notice_search(spark, place):
    def words(text):
        letters = unicodedata.normalize("NFC", text).lower()
        return "".join(c if unicodedata.category(c)[0] in "LM" or c.isdecimal() else " " for c in letters).split()
    found = {(n.country, n.airline, n.published, n.restriction_text): words(n.restriction_text) for n in rows(spark, place, "travel_restrictions")}
    mean = sum(map(len, found.values())) / len(found)
    scores = defaultdict(float)
    for w in {"proof", "of", "vaccination"}:
        having = sum(w in text for text in found.values())
        for notice, text in found.items():
            if f := text.count(w):
                scores[notice] += math.log(1 + (len(found) - having + 0.5) / (having + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(text) / mean))
    order = sorted(((-round(s, 6), -n[2].toordinal(), n[0], n[1] is None, n[1] or "", n[3].encode(), n) for n, s in scores.items()), key=lambda x: x[:6])
    expected = [(i, *x[6], -x[0]) for i, x in enumerate(order[:20], 1)]
    same(epidemics.notice_search(spark, place).collect(), expected)
    travel = Sources(spark, place).travel_restrictions
    assert notices.notice_search(travel, "Vaccination, PROOF (of)").collect() == notices.notice_search(travel).collect()
    assert notices.notice_search(travel, "?").collect() == []


def test_consensus_series(spark, place):
    expected, series, people = [], defaultdict(lambda: defaultdict(list)), {}
    for country_rows in [sorted((r for r in storage.country_day_panel(spark, place).collect()), key=lambda r: (str(r.country), r.date))]:
        last = {}
        for r in country_rows:
            if (r.population or 0) > 0:
                people[r.country] = r.population
            for measure, columns in (("cases", ("jhu_confirmed", "ecdc_cases", "who_cases")), ("deaths", ("jhu_deaths", "ecdc_deaths", "who_deaths"))):
                for c in columns:
                    if r[c] is not None:
                        if (r.country, c) in last:
                            series[r.country, measure][r.date].append(r[c] - last[r.country, c])
                        last[r.country, c] = r[c]
    for (country, measure), days in series.items():
        new = {d: float(np.median(v)) for d, v in days.items()}
        for d, v in days.items():
            week = sum(x for e, x in new.items() if 0 <= (d - e).days < 7)
            expected.append((country, measure, d, len(v), min(v), max(v), new[d], sum(x for e, x in new.items() if e <= d), week,
                             week / people[country] * 100000 if country in people else None))
    same(storage.consensus_series(spark, place).collect(), expected)


def new_cases(spark, place):
    totals, out = defaultdict(dict), {}
    for r in national_case_totals(spark, place).where("case_type = 'CONFIRMED'").collect():
        totals[r.country][r.date] = r.cumulative
    for country, known in totals.items():
        day, highest, out[country] = min(known), None, {}
        while day <= max(known):
            total = known.get(day, highest)
            out[country][day] = max(0, total - highest) if highest is not None and day in known else 0
            highest = total if highest is None else max(highest, total)
            day += DAY
    return out


def test_reproduction_rate(spark, place):
    weight = [s * math.exp(-s / 2.6) for s in range(1, 22)]
    expected, known = [], new_cases(spark, place)
    for country, days in known.items():
        spread = {d: sum(w / sum(weight) * days.get(d - s * DAY, 0) for s, w in enumerate(weight, 1)) for d in days}
        for d in sorted(days)[7:]:
            new, pressure = (sum(x[d - i * DAY] for i in range(7)) for x in (days, spread))
            if pressure:
                expected.append((country, d, new, pressure, (1 + new) / (0.2 + pressure)))
    got = epidemics.reproduction_rate(spark, place).collect()
    same([tuple(r)[:5] for r in got], expected, 7)
    assert all(r.lower < r.reproduction < r.upper for r in got)


def test_gamma_quantiles():
    # Shape 1 is the exponential distribution; table and expansion agree where they meet.
    assert math.isclose(curves.gamma_quantiles(0.975)[0], -math.log(0.025), rel_tol=1e-9)
    assert math.isclose(curves.gamma_quantiles(0.025)[0], -math.log(0.975), rel_tol=1e-9)
    for share, z in ((0.975, curves.Z), (0.025, -curves.Z)):
        assert math.isclose(curves.gamma_quantiles(share)[-1], curves.gamma_expansion(float(curves.TABLED), z), rel_tol=1e-7)


def test_cuts_equal_all_permitted_ones():
    rng = np.random.default_rng(1)

    def cost(y, ends):
        return sum(2 + np.sum((y[a:b] - np.polyval(np.polyfit(np.arange(b - a), y[a:b], 1), np.arange(b - a))) ** 2) for a, b in zip([0, *ends], ends, strict=False))
    for n in [4, 7, 8, 13, 16] * 4:
        y = np.abs(np.cumsum(rng.normal(0, 2, n)))
        every = [[*cuts, n] for k in range(n // 4) for cuts in combinations(range(4, n - 3), k)
                 if all(b - a >= 4 for a, b in zip([0, *cuts], [*cuts, n], strict=True))]
        assert curves.best_cuts(y, 4, 2.0) == min(every, key=lambda e: (round(cost(y, e), 9), len(e), e))
    assert curves.best_cuts(np.zeros(3), 4, 2.0) == []


def test_phases_cover_all_weeks(spark, place):
    known, phases = new_cases(spark, place), defaultdict(list)
    for r in epidemics.wave_breaks(spark, place).collect():
        phases[r.country].append(r)
    for country, days in known.items():
        weeks = [d for d in days if d.weekday() == 0 and d + 6 * DAY in days]
        found = sorted(phases[country], key=lambda r: r.phase)
        assert bool(found) == (len(weeks) >= 4)
        if found:
            assert (found[0].start_date, found[-1].end_date) == (min(weeks), max(weeks) + 6 * DAY)
            assert all(a.end_date + DAY == b.start_date for a, b in zip(found, found[1:], strict=False))
            assert sum(r.new_cases for r in found) == sum(days[w + i * DAY] for w in weeks for i in range(7))


def test_lagged_neighbours(spark, place):
    curve = {}
    for country, days in new_cases(spark, place).items():
        x = np.array([days[d] for d in sorted(days)], float)
        if len(x) >= 7:
            curve[country] = (min(days).toordinal() + 6, np.convolve(x, np.ones(7), "valid"))
    names = sorted(curve)[:12]
    got = defaultdict(list)
    for r in epidemics.lagged_neighbours(spark, place).collect():
        got[r.country].append(r)
    assert set(got) <= set(curve)
    for country in names:
        start, x = curve[country]
        expected = []
        for leader, (s, y) in curve.items():
            best = (0.0,)
            for lag in range(1, 29) if leader != country else ():
                a, b = max(start, s + lag), min(start + len(x), s + lag + len(y))
                left, right = x[a - start:b - start], y[a - s - lag:b - s - lag]
                if b - a >= 60 and np.ptp(left) and np.ptp(right):
                    r = np.corrcoef(left, right)[0, 1]
                    best = (r, lag, b - a) if r > best[0] + 1e-12 else best
            if best[0] > 0:
                expected.append((-round(best[0], 9), leader, *best[1:]))
        assert [(-round(r.correlation, 9), r.leader, r.lag_days, r.days) for r in sorted(got[country], key=lambda r: r["rank"])] == sorted(expected)[:5]


def test_country_name_links(spark, place):
    def plain(name):
        text = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M").lower()
        return " ".join(sorted("".join(c if c.isalpha() or c.isdecimal() else " " for c in text).split()))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
        return row[-1]
    lost, expected = defaultdict(int), []
    for r in storage.country_name_audit(spark, place).where("match = 'none'").collect():
        lost[r.country] += r["rows"]
    documents = {r.country for r in rows(spark, place, "country_stats")}
    for name, n in lost.items():
        a = plain(name)
        near = [(distance(a, plain(d)), d) for d in documents if a and 4 * distance(a, plain(d)) <= max(len(a), len(plain(d)))]
        best = [x for x in near if x[0] == min(near)[0]]
        expected += [(name, d, k, len(best), n) for k, d in best]
    assert sorted(map(tuple, storage.country_name_links(spark, place).collect())) == sorted(expected)


def test_links_of_made_up_names(spark):
    from epiframe.sources.health import country_name_links
    names = {"who_reports": spark.createDataFrame([("Korea, South",), ("Côte d’Ivoire",), ("Chad ",), ("--",), ("Oz",)], "country string")}
    stats = spark.createDataFrame([(c, 1.0, 1, None) for c in ("South Korea", "Cote d'Ivoire", "CHAD", "Ox", "Cote d'Ivoir")], TABLES["country_stats"])
    assert sorted(map(tuple, country_name_links(names, stats).collect())) == [
        ("Côte d’Ivoire", "Cote d'Ivoire", 0, 1, 1), ("Korea, South", "South Korea", 0, 1, 1)]
