"""The per-series ARIMA fit: coefficient recovery, interval coverage and edge series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from epiframe.plans.forecast import (FALLBACK_NAME, MODEL_NAME, coefs_to_pacf, fit_arma_css,
                                     forecast_arima, pacf_to_coefs, predict_infections)
from epiframe.schemas import CASE_SERIES


def _arma(n, phi, theta, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 200)
    z = np.zeros(n + 200)
    for t in range(2, n + 200):
        z[t] = phi[0] * z[t - 1] + phi[1] * z[t - 2] + e[t] + theta[0] * e[t - 1] + theta[1] * e[t - 2]
    return z[200:]


def test_pacf_transform_round_trip():
    phi = np.array([0.5, -0.3])
    assert np.allclose(pacf_to_coefs(coefs_to_pacf(phi)), phi)


def test_recovers_known_coefficients():
    z = _arma(2500, [0.5, -0.3], [0.4, 0.2], seed=11)
    phi, theta, sigma2, _ = fit_arma_css(z)
    assert np.allclose(phi, [0.5, -0.3], atol=0.1)
    assert np.allclose(theta, [0.4, 0.2], atol=0.1)
    assert sigma2 == pytest.approx(1.0, rel=0.1)


def test_one_step_interval_covers_held_out_points():
    z = _arma(700, [0.5, -0.3], [0.4, 0.2], seed=5)
    y = np.cumsum(z) + 10_000
    hits = 0
    trials = list(range(500, 700, 5))
    for end in trials:
        _, lo, hi, model = forecast_arima(y[:end], 1)
        assert model == MODEL_NAME
        hits += lo[0] <= y[end] <= hi[0]
    assert hits / len(trials) >= 0.85


def test_constant_and_linear_series_fall_back():
    mean, lo, hi, model = forecast_arima(np.full(20, 7.0), 3)
    assert model == FALLBACK_NAME and np.all(mean == 7) and np.all(lo == 7) and np.all(hi == 7)
    mean, lo, hi, model = forecast_arima(np.arange(20) * 5.0, 3)
    assert model == FALLBACK_NAME and np.all(lo <= mean) and np.all(mean <= hi)


def test_short_series_give_no_rows(spark):
    ts = dt.datetime(2021, 1, 1)
    rows = [("Nine", None, dt.date(2021, 1, 1) + dt.timedelta(days=i), "Confirmed", 10 * i, ts)
            for i in range(9)]
    rows += [("Ten", None, dt.date(2021, 1, 1) + dt.timedelta(days=i), "confirmed", 10 * i + i * i, ts)
             for i in range(10)]
    rows += [("Ten", None, dt.date(2021, 1, 3), "Confirmed", -5, ts)]
    df = spark.createDataFrame(rows, CASE_SERIES)
    out = predict_infections(df, ["nine", "ten"], 7).orderBy("date").collect()
    assert {r.country for r in out} == {"ten"}
    assert [r.date for r in out] == [dt.date(2021, 1, 10) + dt.timedelta(days=i) for i in range(1, 8)]
    assert all(r.confidence_lower <= r.predicted_cases for r in out)
    assert all(r.last_observed_value == 171 for r in out)
    with pytest.raises(ValueError):
        predict_infections(df, ["ten"], 31)
