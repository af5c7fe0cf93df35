"""Exponential smoothing of many monthly series, with the model chosen by AICc.

'level' foretells its level l, and then adds a·e to it, e being the month's error.
'trend' foretells l + t; then l becomes that plus a·e, and t grows by b·e, with
0 <= b <= a <= 1. A month without a value has no error. Errors are linear in the
starting values, so for given a and b the best ones come from least squares, and
only a and b are searched, on a grid that closes in on the best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Parameters of each model: smoothing, starting values and the error's variance.
_PARAMETERS = {"level": 3, "trend": 5}


def _foretell(y: np.ndarray, a: np.ndarray, b: np.ndarray, trend: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What every (a, b) foretells for each month with the best starting values, and its level and trend after the last.

    The recursion runs for the series itself and once for each starting value; axis 0 holds these runs.
    """
    known = ~np.isnan(y)
    runs = 3 if trend else 2
    level, slope = np.zeros((runs, len(a))), np.zeros((runs, len(a)))
    level[1] = 1.0
    slope[2:] = 1.0
    foretold = np.zeros((len(y), runs, len(a)))
    for n, value in enumerate(y):
        foretold[n] = level = level + slope
        if known[n]:
            error = -level
            error[0] += value
            level = level + a * error
            slope = slope + b * error
    # Least squares for the starting values: one small system for every (a, b).
    basis = foretold[known, 1:]
    left = np.einsum("nik,njk->kij", basis, basis)
    right = np.einsum("nik,nk->ki", basis, y[known, None] - foretold[known, 0])
    start = np.einsum("kij,kj->ki", np.linalg.pinv(left), right).T
    join = lambda runs_: runs_[..., 0, :] + (runs_[..., 1:, :] * start).sum(axis=-2)
    return join(foretold), join(level), join(slope)


def fit_model(y: np.ndarray, model: str) -> dict | None:
    """A model at its best ``a`` and ``b``: its ``aicc`` (None if it fits exactly), what it foretells, and its last level and trend; None if the series is too short."""
    k, n = _PARAMETERS[model], int((~np.isnan(y)).sum())
    if n <= k + 1:
        return None
    trend = model == "trend"
    centre, width, steps = np.array([[0.5, 0.5]]), 0.5, 20
    while True:
        offsets = np.linspace(-width, width, 2 * steps + 1)
        a = np.clip(centre[:, :1] + offsets, 0, 1).ravel()
        if trend:
            b = np.clip(centre[:, 1:] + offsets, 0, 1).ravel()
            a, b = (g.ravel() for g in np.meshgrid(a, b))
            a, b = np.unique(np.stack([a, b])[:, b <= a], axis=1)
        else:
            b = np.zeros_like(a)
        foretold, level, slope = _foretell(y, a, b, trend)
        squares = np.nansum((y[:, None] - foretold) ** 2, axis=0)
        at = int(squares.argmin())
        if width < 1e-3:
            break
        centre, width, steps = np.array([[a[at], b[at]]]), width / 8, 8
    exact = squares[at] <= 1e-18 * max(1.0, np.nansum(y**2))
    aicc = None if exact else float(n * np.log(squares[at] / n) + 2 * k + 2 * k * (k + 1) / (n - k - 1))
    return {"model": model, "aicc": aicc, "foretold": foretold[:, at], "level": float(level[at]), "slope": float(slope[at]) if trend else 0.0}


def choose_model(y: np.ndarray) -> dict | None:
    """The model of least AICc; one that fits exactly is taken, the simpler first. None for fewer than five months."""
    fits = [f for f in (fit_model(y, m) for m in _PARAMETERS) if f]
    return min(fits, key=lambda f: -np.inf if f["aicc"] is None else f["aicc"], default=None)


def fit_series(values: DataFrame, ahead: int) -> DataFrame:
    """``series, month, months, model, aicc, forecast`` for every month of each series and ``ahead`` months after it.

    ``values`` has one row ``series, month, value`` per series and month (the first day); months
    between without a row have no value. ``forecast`` is what the chosen model foretells from the months before.
    ``months`` is the series' length. A series of fewer than five values has no model, aicc or forecast.
    A series has one row a month, so it fits into a task.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        month = pd.to_datetime(rows["month"]).dt.to_period("M")
        span = pd.period_range(month.min(), month.max() + ahead, freq="M")
        y = pd.Series(rows["value"].to_numpy(float), index=month).reindex(span[: len(span) - ahead]).to_numpy()
        found = choose_model(y) or {"model": None, "aicc": None}
        forecast = np.full(len(span), np.nan)
        if found["model"]:
            forecast[: len(y)] = found["foretold"]
            forecast[len(y) :] = found["level"] + found["slope"] * np.arange(1, ahead + 1)
        return pd.DataFrame(
            {
                "series": rows["series"].iloc[0],
                "month": span.to_timestamp().date,
                "months": len(y),
                "model": found["model"],
                "aicc": found["aicc"],
                "forecast": [None if np.isnan(f) else f for f in forecast],
            }
        )

    return values.groupBy("series").applyInPandas(fit, "series string, month date, months int, model string, aicc double, forecast double")
