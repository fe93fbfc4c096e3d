"""Seasonal adjustment of monthly series by repeated local regression (STL).

A series is split into trend, seasonal pattern and rest.  Each pass smooths
every calendar month's values over the years, takes out what of that is slow
movement, and smooths the series without its pattern into the trend.  All
smoothing is linear in the values.  Away from the ends the weights are the
same everywhere, so the time taken grows with the length of a series.

One group holds one series: a value per month of the calendar at most.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import ship_library

PERIOD, SEASONAL_SPAN, TREND_SPAN, LOW_PASS_SPAN, PASSES = 12, 7, 23, 13, 5
FEWEST_MONTHS = 36
PARTS = "panel string, series_id string, month date, value double, trend double, seasonal double, adjusted double"


@lru_cache(maxsize=256)
def local_lines(n: int, span: int, beyond: int = 0) -> np.ndarray:
    """Weights that turn ``n`` evenly spaced values into local straight-line fits.

    Row i is the fit at position i - ``beyond``, so ``beyond`` positions on
    either side are extrapolated.  A fit uses the ``span`` nearest values with
    tricube weights; where there are fewer values, the weights widen by half
    of what is missing.
    """
    out = np.zeros((n + 2 * beyond, n))
    width = min(span, n)
    for row, at in enumerate(range(-beyond, n + beyond)):
        first = min(max(at - width // 2, 0), n - width)
        offset = np.arange(first, first + width) - at
        reach = np.abs(offset).max() + max(0, span - n) // 2
        weight = (1 - np.minimum(np.abs(offset) / reach, 1.0) ** 3) ** 3
        weight /= weight.sum()
        centre = weight @ offset
        slope = weight * (offset - centre) / (weight @ (offset - centre) ** 2)
        out[row, first:first + width] = weight - centre * slope
    return out


def fit_lines(x: np.ndarray, span: int) -> np.ndarray:
    """``local_lines(len(x), span) @ x`` for an odd ``span``, without the weights for every pair of positions."""
    ends, half = 2 * span, span // 2
    if len(x) <= ends:
        return local_lines(len(x), span) @ x
    weights = local_lines(ends, span)
    inner = np.convolve(x, weights[half, span - 1::-1], mode="valid")
    return np.concatenate([weights[:half] @ x[:ends], inner, weights[-half:] @ x[-ends:]])


def smooth_months(x: np.ndarray) -> np.ndarray:
    """Each calendar month's values smoothed over the years, from a year before the first value to one after the last."""
    n, (years, longer) = len(x), divmod(len(x), PERIOD)
    table = np.zeros((years + 1, PERIOD))
    table.flat[:n] = x
    smooth = np.zeros((years + 3, PERIOD))
    smooth[:, :longer] = local_lines(years + 1, SEASONAL_SPAN, 1) @ table[:, :longer]
    smooth[:-1, longer:] = local_lines(years, SEASONAL_SPAN, 1) @ table[:-1, longer:]
    return smooth.ravel()[:n + 2 * PERIOD]


def _moving_average(x: np.ndarray, width: int) -> np.ndarray:
    return np.convolve(x, np.full(width, 1.0 / width), mode="valid")


def decompose(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(trend, seasonal) of a monthly series without gaps, at least two years long."""
    n = len(x)
    level = x.mean()
    x, trend = x - level, np.zeros(n)
    for _ in range(PASSES):
        cycle = smooth_months(x - trend)
        slow = _moving_average(_moving_average(_moving_average(cycle, PERIOD), PERIOD), 3)
        seasonal = cycle[PERIOD:-PERIOD] - fit_lines(slow, LOW_PASS_SPAN)
        trend = fit_lines(x - seasonal, TREND_SPAN)
    return trend + level, seasonal


def seasonal_adjustment(monthly: DataFrame) -> DataFrame:
    """Trend, seasonal part and adjusted value of each month with a value.

    ``monthly`` has one row per (panel, series_id, month).  Series known in
    fewer than 36 months, or in under half the months between their first and
    last value, are left out.  Missing months are bridged by a straight line
    for the fit and give no row.
    """
    ship_library(monthly.sparkSession)

    def adjust(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month", ignore_index=True)
        dates = pd.to_datetime(rows["month"])
        at = (dates.dt.year * 12 + dates.dt.month).to_numpy()
        at = at - at[0]
        value = rows["value"].to_numpy(dtype=float)
        if len(at) < FEWEST_MONTHS or 2 * len(at) < at[-1] + 1:
            return rows.iloc[:0].assign(trend=0.0, seasonal=0.0, adjusted=0.0)
        trend, seasonal = decompose(np.interp(np.arange(at[-1] + 1), at, value))
        return rows.assign(trend=trend[at], seasonal=seasonal[at], adjusted=value - seasonal[at])

    known = monthly.select("panel", "series_id", "month", "value").where(F.col("value").isNotNull())
    return known.groupBy("panel", "series_id").applyInPandas(adjust, PARTS)
