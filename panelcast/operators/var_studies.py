"""Studies around the panel VARs: unit roots, Granger causality, impulse responses, backtests.

Each study solves one panel at a time in ``applyInPandas``.  A panel's input
is one row per month since 1985, so a task never holds more than a few
hundred rows, however many panels there are.

Panels whose VAR has no selected order, or a singular design, give no rows.
Causality and responses use the selected order, or 1 where 0 is selected.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.operators.var import DEFAULT_STEPS, Fit, fit_order, levels_and_variables, order_scores
from panelcast.session import ship_library

HORIZON = 10
TEST_ROWS = 24
# Augmented Dickey-Fuller test with a constant: most lags tried, least rows, and the 5% critical value.
ADF_LAGS = 12
ADF_ROWS = 28
ADF_CRITICAL = -2.86


def _per_panel(rows: DataFrame, names: list[str], study: Callable[[np.ndarray], list[tuple]], columns: str) -> DataFrame:
    """``study`` applied to each panel's matrix of ``names`` in month order; it gives rows of ``columns``."""
    ship_library(rows.sparkSession)
    fields = [c.split()[0] for c in columns.split(", ")]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        found = study(pdf.sort_values("month")[names].to_numpy(dtype=float))
        out = pd.DataFrame(found, columns=fields, dtype=object)
        out.insert(0, "panel", pdf["panel"].iloc[0])
        return out

    return rows.select("panel", "month", *names).groupBy("panel").applyInPandas(solve, f"panel string, {columns}")


def _fit_with_lags(y: np.ndarray) -> Fit | None:
    """The selected VAR, with one lag at least."""
    scores = order_scores(y)
    return None if isinstance(scores, str) else fit_order(y, max(1, int(np.argmin(scores))))


# ---------------------------------------------------------------- Granger causality


def _beta_fraction(x: float, a: float, b: float) -> float:
    """The continued fraction of the incomplete beta function, evaluated from its tail."""
    value = 0.0
    for j in range(400, 0, -1):
        k = j // 2
        if j % 2:
            term = -(a + k) * (a + b + k) * x / ((a + 2 * k) * (a + 2 * k + 1))
        else:
            term = k * (b - k) * x / ((a + 2 * k - 1) * (a + 2 * k))
        value = term / (1.0 + value)
    return 1.0 / (1.0 + value)


def f_tail(f: float, d1: int, d2: int) -> float:
    """Probability that an F distribution with ``d1`` and ``d2`` degrees of freedom exceeds ``f``."""
    if f <= 0:
        return 1.0
    x, a, b = d2 / (d2 + d1 * f), d2 / 2, d1 / 2
    scale = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) \
        if 0 < x < 1 else 0.0
    # The fraction converges fast only on the near side of the distribution's centre.
    if x < (a + 1) / (a + b + 2):
        return scale * _beta_fraction(x, a, b) / a
    return 1.0 - scale * _beta_fraction(1 - x, b, a) / b


def causality(y: np.ndarray, names: list[str]) -> list[tuple]:
    """(cause, effect, f_stat, p_value) of every ordered pair of different variables."""
    fit, k = _fit_with_lags(y), len(names)
    if fit is None:
        return []
    (n, m), p = fit.design.shape, fit.order
    full, target = (fit.resid ** 2).sum(axis=0), y[p:]
    out = []
    for c, cause in enumerate(names):
        kept = np.delete(fit.design, 1 + c + k * np.arange(p), axis=1)
        without = ((target - kept @ np.linalg.lstsq(kept, target, rcond=None)[0]) ** 2).sum(axis=0)
        for e, effect in enumerate(names):
            if e != c:
                f = max(0.0, float((without[e] - full[e]) / p / (full[e] / (n - m))))
                out.append((cause, effect, f, f_tail(f, p, n - m)))
    return out


def granger_causality(inputs: DataFrame) -> DataFrame:
    """Which model variables help to predict which others: an F test on leaving their lags out."""
    names = schemas.VAR_VARIABLES
    return _per_panel(inputs, names, lambda y: causality(y, names),
                      "cause string, effect string, f_stat double, p_value double")


# ---------------------------------------------------------------- impulse responses


def responses(y: np.ndarray, names: list[str], horizon: int = HORIZON) -> list[tuple]:
    """(impulse, response, step, effect, variance_share) of orthogonal one-deviation shocks."""
    fit, k = _fit_with_lags(y), len(names)
    if fit is None:
        return []
    n, m = fit.design.shape
    lags = [fit.coef[1 + i * k:1 + (i + 1) * k].T for i in range(fit.order)]
    moving = [np.eye(k)]
    for h in range(1, horizon + 1):
        moving.append(sum(a @ moving[h - 1 - i] for i, a in enumerate(lags[:h])))
    effects = np.array(moving) @ np.linalg.cholesky(fit.resid.T @ fit.resid / (n - m))
    squares = (effects ** 2).cumsum(axis=0)
    shares = squares / squares.sum(axis=2, keepdims=True)
    return [(impulse, response, h, float(effects[h, r, i]), float(shares[h, r, i]))
            for i, impulse in enumerate(names) for r, response in enumerate(names) for h in range(horizon + 1)]


def impulse_responses(inputs: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """How a shock to each variable moves the others, and its share in their forecast error variance."""
    names = schemas.VAR_VARIABLES
    return _per_panel(inputs, names, lambda y: responses(y, names, horizon),
                      "impulse string, response string, step int, effect double, variance_share double")


# ---------------------------------------------------------------- backtest


def backtest_errors(y: np.ndarray, names: list[str], test_rows: int = TEST_ROWS, steps: int = DEFAULT_STEPS) -> list[tuple]:
    """(variable, step, n_origins, rmse, mae, naive_rmse) over refits at each of the last ``test_rows`` rows."""
    errors: dict[int, list] = {h: [] for h in range(1, steps + 1)}
    for t in range(max(1, len(y) - test_rows), len(y)):
        past, scores = y[:t], order_scores(y[:t])
        fit = None if isinstance(scores, str) else fit_order(past, int(np.argmin(scores)))
        if fit is None:
            continue
        for h, (actual, forecast) in enumerate(zip(y[t:], fit.forecast(past, steps), strict=False), 1):
            errors[h].append((actual - forecast, actual - past[-1]))
    out = []
    for h, made in errors.items():
        if made:
            model, naive = np.array(made).transpose(1, 0, 2)
            rmse, mae, naive_rmse = np.sqrt((model ** 2).mean(axis=0)), np.abs(model).mean(axis=0), np.sqrt((naive ** 2).mean(axis=0))
            out += [(v, h, len(made), float(rmse[i]), float(mae[i]), float(naive_rmse[i])) for i, v in enumerate(names)]
    return out


def backtest(inputs: DataFrame, test_rows: int = TEST_ROWS) -> DataFrame:
    """Out-of-sample errors of the VAR's forecasts, next to those of repeating the last value."""
    names = schemas.VAR_VARIABLES
    return _per_panel(inputs, names, lambda y: backtest_errors(y, names, test_rows),
                      "variable string, step int, n_origins long, rmse double, mae double, naive_rmse double")


# ---------------------------------------------------------------- unit roots


def _adf_fit(x: np.ndarray, k: int, first: int) -> tuple[float, float, int] | None:
    """(residual sum of squares, t statistic of the level, changes used), from change ``first`` on."""
    change = np.diff(x)
    t = np.arange(first, len(change))
    z = np.column_stack([np.ones(len(t)), x[t], *[change[t - i] for i in range(1, k + 1)]])
    coef, _, rank, _ = np.linalg.lstsq(z, change[t], rcond=None)
    rss = float(((change[t] - z @ coef) ** 2).sum())
    # A perfect fit leaves only rounding.
    if rank < z.shape[1] or rss <= 1e-20 * float((change[t] ** 2).sum()):
        return None
    variance = rss / (len(t) - k - 2) * np.linalg.inv(z.T @ z)[1, 1]
    return rss, float(coef[1] / math.sqrt(variance)), len(t)


def unit_root(x: np.ndarray) -> tuple:
    """(lags, nobs, adf_stat, stationary) of a series; all None if it is too short or no lag order fits."""
    none = (None, None, None, None)
    if len(x) < ADF_ROWS:
        return none
    n, scores = len(x) - ADF_LAGS - 1, {}
    for k in range(ADF_LAGS + 1):
        if fit := _adf_fit(x, k, ADF_LAGS):
            scores[k] = n * math.log(fit[0] / n) + 2 * (k + 2)
    best = min(scores, key=scores.get, default=None)
    fit = None if best is None else _adf_fit(x, best, best)
    return (best, fit[2], fit[1], fit[1] < ADF_CRITICAL) if fit else none


def stationarity_tests(wide: DataFrame) -> DataFrame:
    """A unit-root test of each model variable and its level, over the months the VAR uses."""
    names = schemas.VAR_VARIABLES + schemas.VAR_LEVELS
    rows = levels_and_variables(wide).na.drop("any", subset=schemas.VAR_VARIABLES)
    return _per_panel(rows, names, lambda y: [(v, *unit_root(y[:, i])) for i, v in enumerate(names)],
                      "variable string, lags int, nobs int, adf_stat double, stationary boolean")


def experiment_records(inputs: DataFrame, scores: DataFrame, test_rows: int = TEST_ROWS) -> DataFrame:
    """One row per panel of a backtest: data range, series, preprocessing, split, configuration and metrics."""
    ranges = inputs.groupBy("panel").agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                                         F.count("*").alias("n_rows"))
    metrics = scores.groupBy("panel").agg(F.sort_array(F.collect_list(F.struct(
        "variable", "step", "n_origins", "rmse", "mae", "naive_rmse"))).alias("metrics"))
    return ranges.join(metrics, "panel", "left").select(
        "panel", "first_month", "last_month", "n_rows", F.array(*map(F.lit, schemas.VAR_VARIABLES)).alias("series"),
        F.lit("first differences of rates and unemployment, 100 times log changes of prices and output, complete rows").alias("preprocessing"),
        F.lit(test_rows).alias("test_rows"), F.lit("VAR with intercept, order by AIC, refitted at each test row").alias("configuration"),
        "metrics")
