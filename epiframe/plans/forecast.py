"""Per-series ARIMA(2,1,2) forecasts of cumulative confirmed cases.

Spark collapses each country's counter to one value per day and shuffles
the series by country; each series then becomes one pandas group on a
Python worker (``applyInPandas``), where a small NumPy routine fits the
model and forecasts.  A group holds one row per reported day, so its size
is bounded by the length of the reporting period, not by the raw row count.

The fit is conditional sum of squares on the once-differenced series
(no constant, i.e. no drift): Hannan-Rissanen regression gives starting
values, the AR and MA parts are kept stationary and invertible by mapping
unconstrained parameters through partial autocorrelations (Monahan 1984),
and a Nelder-Mead search minimises the squared one-step errors.  Forecast
intervals come from the psi-weights of the integrated model at 95%.  A
series the model cannot describe (too short to difference twice, constant
changes, a failed fit) falls back to a random walk, named in ``model``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.ranking import check_range
from epiframe.operators.requests import Countries, requested_names, restrict

MODEL_NAME = "ARIMA(2,1,2)"
FALLBACK_NAME = "random walk"
MIN_POINTS = 10
FIRST_DATE = dt.date(2020, 3, 1)
Z95 = 1.959963984540054
_LONG_MAX = float(np.iinfo(np.int64).max)

FORECAST_SCHEMA = (
    "name_key string, date date, predicted_cases long, confidence_lower long, "
    "confidence_upper long, model string, last_observed_date date, last_observed_value long")


def pacf_to_coefs(r: np.ndarray) -> np.ndarray:
    """AR coefficients of a stationary polynomial from partial autocorrelations in (-1, 1)."""
    phi = np.zeros(0)
    for rk in r:
        phi = np.concatenate([phi - rk * phi[::-1], [rk]])
    return phi


def coefs_to_pacf(phi: np.ndarray) -> np.ndarray:
    """Inverse of ``pacf_to_coefs`` (reverse Durbin-Levinson); NaN outside the region."""
    phi = np.asarray(phi, dtype=float).copy()
    out = np.zeros(len(phi))
    for k in range(len(phi), 0, -1):
        rk = phi[k - 1]
        out[k - 1] = rk
        if k > 1:
            if abs(rk) >= 1:
                return np.full(len(out), np.nan)
            phi = (phi[:k - 1] + rk * phi[:k - 1][::-1]) / (1 - rk * rk)
    return out


def _unpack(u: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    phi = pacf_to_coefs(np.tanh(u[:p]))
    theta = -pacf_to_coefs(np.tanh(u[p:p + q]))
    return phi, theta


def _pack(phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    parts = []
    for c in (np.asarray(phi), -np.asarray(theta)):
        r = coefs_to_pacf(c)
        r = np.where(np.isfinite(r), r, 0.0)
        parts.append(np.arctanh(np.clip(r, -0.95, 0.95)))
    return np.concatenate(parts)


def residuals(z: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """One-step errors of an ARMA model, started at zero before the first ``p`` points.

    The autoregressive part is one vectorised expression; only the moving
    average recursion runs point by point, on plain floats.
    """
    p, q, n = len(phi), len(theta), len(z)
    w = z[p:].astype(float).copy()
    for i in range(p):
        w -= phi[i] * z[p - 1 - i:n - 1 - i]
    th = [float(t) for t in theta]
    past = [0.0] * q
    out = [0.0] * p
    for wt in w.tolist():
        et = wt - sum(th[j] * past[j] for j in range(q)) if q else wt
        if q:
            past = [et] + past[:-1]
        out.append(et)
    return np.asarray(out)


def hannan_rissanen(z: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Starting values: a long autoregression's errors as regressors of the ARMA."""
    n = len(z)
    m = int(min(max(p + q + 2, round(np.log(n) ** 2)), n // 3))
    if m < 1 or n - m <= p + q + 1:
        return np.zeros(p), np.zeros(q)
    x = np.column_stack([z[m - i:n - i] for i in range(1, m + 1)])
    a, *_ = np.linalg.lstsq(x, z[m:], rcond=None)
    e = np.zeros(n)
    e[m:] = z[m:] - x @ a
    start = m + max(p, q)
    cols = [z[start - i:n - i] for i in range(1, p + 1)] + \
           [e[start - j:n - j] for j in range(1, q + 1)]
    b, *_ = np.linalg.lstsq(np.column_stack(cols), z[start:], rcond=None)
    return b[:p], b[p:]


def nelder_mead(f, x0: np.ndarray, step: float = 0.3, iters: int = 400,
                tol: float = 1e-10) -> np.ndarray:
    """Minimise ``f`` from ``x0`` with the Nelder-Mead simplex method."""
    n = len(x0)
    pts = [x0] + [x0 + step * np.eye(n)[i] for i in range(n)]
    vals = [f(x) for x in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2 * (centroid - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (x - pts[0]) for x in pts[1:]]
                vals = [vals[0]] + [f(x) for x in pts[1:]]
    return pts[int(np.argmin(vals))]


def fit_arma_css(z: np.ndarray, p: int = 2, q: int = 2):
    """Fit a zero-mean ARMA(p, q) by conditional sum of squares.

    Returns (phi, theta, sigma2, residuals).  The series is scaled to unit
    spread for the search and the variance scaled back.
    """
    scale = float(np.std(z)) or 1.0
    zs = z / scale
    phi0, theta0 = hannan_rissanen(zs, p, q)

    def sse(u):
        phi, theta = _unpack(u, p, q)
        e = residuals(zs, phi, theta)
        v = float(np.dot(e[p:], e[p:]))
        return v if np.isfinite(v) else np.inf

    # Long series with a few large corrections have a second minimum near
    # exponential smoothing of the changes, so the search also starts there.
    smoothing = np.concatenate([[2.0], np.zeros(p - 1), [2.0], np.full(q - 1, -1.5)])
    best = min((nelder_mead(sse, u) for u in (_pack(phi0, theta0), smoothing)), key=sse)
    best = nelder_mead(sse, best, step=0.05)
    phi, theta = _unpack(best, p, q)
    e = residuals(zs, phi, theta) * scale
    sigma2 = float(np.dot(e[p:], e[p:]) / max(len(z) - p, 1))
    return phi, theta, sigma2, e


def psi_weights(phi: np.ndarray, theta: np.ndarray, h: int) -> np.ndarray:
    """First ``h`` psi-weights of an ARMA model."""
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        v = theta[j - 1] if j - 1 < len(theta) else 0.0
        for i in range(1, min(j, len(phi)) + 1):
            v += phi[i - 1] * psi[j - i]
        psi[j] = v
    return psi


def forecast_arima(y: np.ndarray, h: int, p: int = 2, q: int = 2):
    """Mean and 95% bounds of an ARIMA(p,1,q) forecast of ``y`` for steps 1..h.

    Returns (mean, lower, upper, model name).
    """
    y = np.asarray(y, dtype=float)
    z = np.diff(y)
    model = MODEL_NAME
    try:
        if len(z) < p + q + 4 or np.std(z) == 0:
            raise ValueError("series too short or changes constant")
        phi, theta, sigma2, e = fit_arma_css(z, p, q)
        if not (np.all(np.isfinite(phi)) and np.all(np.isfinite(theta)) and np.isfinite(sigma2)):
            raise ValueError("fit did not converge")
        zz, ee = list(z), list(e)
        for _ in range(h):
            ar = sum(phi[i] * zz[-1 - i] for i in range(p))
            ma = sum(theta[j] * ee[-1 - j] for j in range(q))
            zz.append(ar + ma)
            ee.append(0.0)
        mean = y[-1] + np.cumsum(zz[len(z):])
        psi = np.cumsum(psi_weights(phi, theta, h))
    except (ValueError, np.linalg.LinAlgError, FloatingPointError):
        model = FALLBACK_NAME
        sigma2 = float(np.mean(z ** 2)) if len(z) else 0.0
        mean = np.full(h, y[-1])
        psi = np.ones(h)
    half = Z95 * np.sqrt(sigma2 * np.cumsum(psi ** 2))
    return mean, mean - half, mean + half, model


def _to_long(v: np.ndarray) -> np.ndarray:
    return np.trunc(np.clip(v, -_LONG_MAX, _LONG_MAX)).astype(np.int64)


def forecast_group(horizon: int):
    """The per-series pandas function for ``applyInPandas``."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        if len(pdf) < MIN_POINTS:
            return pd.DataFrame(columns=[c.split()[0] for c in FORECAST_SCHEMA.split(", ")])
        y = pdf["cases"].to_numpy(dtype=float)
        mean, lower, upper, model = forecast_arima(y, horizon)
        last_date = pdf["date"].iloc[-1]
        return pd.DataFrame({
            "name_key": pdf["name_key"].iloc[0],
            "date": [last_date + dt.timedelta(days=s) for s in range(1, horizon + 1)],
            "predicted_cases": np.maximum(_to_long(mean), 0),
            "confidence_lower": np.maximum(_to_long(lower), 0),
            "confidence_upper": _to_long(upper),
            "model": model,
            "last_observed_date": last_date,
            "last_observed_value": int(y[-1]),
        })

    return run


def confirmed_series(case_series: DataFrame, countries: Countries = None) -> tuple[DataFrame, DataFrame | None]:
    """Daily maximum of non-negative confirmed counts since 2020-03-01, per upper-cased name."""
    request = requested_names(case_series.sparkSession, countries)
    rows = case_series.filter((F.upper("case_type") == "CONFIRMED")
                              & (F.col("date") >= F.lit(FIRST_DATE))
                              & F.col("cases").isNotNull() & (F.col("cases") >= 0))
    rows = restrict(rows, "country_region", request)
    daily = (rows.groupBy(F.upper("country_region").alias("name_key"), "date")
                 .agg(F.max("cases").alias("cases")))
    return daily, request


def _spread(daily: DataFrame) -> DataFrame:
    """Deal the series out over all cores.

    Series are small in bytes but costly to fit, so adaptive execution would
    coalesce them into a few tasks; an explicit partition count keeps one slot
    per core busy.  Grouping by ``name_key`` reuses this partitioning.
    """
    spark = daily.sparkSession
    slots = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    return daily.repartition(slots, "name_key")


def predict_infections(case_series: DataFrame, countries: Countries = None,
                       days_ahead: int = 7) -> DataFrame:
    """Forecast cumulative confirmed cases for each series, ``days_ahead`` days on.

    Series with fewer than ten dates give no rows.  ``country`` is the
    requested spelling, or the upper-cased stored name without a request.
    """
    h = check_range("days_ahead", days_ahead, 1, 30)
    daily, request = confirmed_series(case_series, countries)
    out = _spread(daily).groupBy("name_key").applyInPandas(forecast_group(h), FORECAST_SCHEMA)
    if request is not None:
        out = out.join(request.select("name_key", "country"), "name_key", "inner")
    else:
        out = out.withColumn("country", F.col("name_key"))
    return out.select("country", "date", "predicted_cases", "confidence_lower",
                      "confidence_upper", "model", "last_observed_date", "last_observed_value")


BACKTEST_SCHEMA = ("country string, date date, cutoff_date date, actual_cases long, naive_cases long, "
                   "predicted_cases long, confidence_lower long, confidence_upper long")


def forecast_backtest(case_series: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Forecast every series' last ``days_ahead`` dates from its earlier ones and compare.

    Only the earlier dates reach the model.  A series with fewer than ten of
    them gives no rows, and neither does a forecast day without a report.
    ``naive_cases`` repeats the last value that the model saw, as a yardstick.
    """
    h = check_range("days_ahead", days_ahead, 1, 30)
    forecast = forecast_group(h)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        found = forecast(pdf.iloc[:-h]).merge(pdf.iloc[-h:][["date", "cases"]], on="date")
        return found.rename(columns={"name_key": "country", "last_observed_date": "cutoff_date",
                                     "cases": "actual_cases", "last_observed_value": "naive_cases"}
                            )[[c.split()[0] for c in BACKTEST_SCHEMA.split(", ")]]

    daily, _ = confirmed_series(case_series)
    tested = _spread(daily).groupBy("name_key").applyInPandas(run, BACKTEST_SCHEMA)
    return tested.withColumns({
        "absolute_error": F.abs(F.col("predicted_cases") - F.col("actual_cases")),
        "within_interval": F.col("actual_cases").between(F.col("confidence_lower"), F.col("confidence_upper"))})
