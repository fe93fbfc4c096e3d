"""Expansions and contractions inferred from production, employment and unemployment.

A two-state Markov chain is fitted per panel by expectation maximisation.  In
each state the monthly changes of the three series are independent normals
with means of that state; their variances are shared.  State 1 starts from
the lower means, so it is the contraction.

One group holds the calendar months of some panels, 64 on average.  They are
fitted together: each step of a chain is taken for all of them at once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.expressions import regime_flag, safe_log
from panelcast.session import ship_library

SOURCES = ["indpro", "payems", "unrate"]
FEWEST_MONTHS, ROUNDS = 48, 100
PANELS_AT_ONCE = 64
RESULTS = "panel string, kind string, month date, round int, name string, value double, recession_regime int"


@dataclass(frozen=True)
class Chain:
    """Chances of staying in each state, means per state and series, and variances per series.

    Further leading axes hold the chains of several panels.
    """

    stay: np.ndarray
    mean: np.ndarray
    variance: np.ndarray


def smooth(x: np.ndarray, chain: Chain) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(state chances per month given all months, expected moves between states, log-likelihood).

    ``x`` is (month, series), with the same leading axes as ``chain``.  Months
    after the last one with a known value only fill up shorter panels.
    """
    known = np.isfinite(x)
    variance = chain.variance[..., None, None, :]
    gap = np.where(known, x, 0.0)[..., None, :] - chain.mean[..., None, :, :]
    terms = -0.5 * (gap ** 2 / variance + np.log(2 * np.pi * variance))
    logs = np.where(known[..., None, :], terms, 0.0).sum(axis=-1)
    top = logs.max(axis=-1)
    # Months lead from here on.
    density = np.moveaxis(np.exp(logs - top[..., None]), -2, 0).copy()
    moves = np.stack([chain.stay, 1 - chain.stay], axis=-1)
    moves[..., 1, :] = moves[..., 1, ::-1].copy()
    ahead, scale = np.empty_like(density), np.empty(density.shape[:-1])
    prior = np.full(density.shape[1:], 0.5)
    for t, d in enumerate(density):
        joint = prior * d
        scale[t] = joint.sum(axis=-1)
        ahead[t] = joint / scale[t][..., None]
        prior = (ahead[t][..., None, :] @ moves)[..., 0, :]
    back = np.ones_like(density)
    for t in range(len(density) - 2, -1, -1):
        back[t] = (moves @ (density[t + 1] * back[t + 1])[..., None])[..., 0] / scale[t + 1][..., None]
    some = np.moveaxis(known.any(axis=-1), -1, 0)
    within = np.logical_or.accumulate(some[::-1])[::-1][1:, ..., None]
    entered = np.where(within, density[1:] * back[1:] / scale[1:, ..., None], 0.0)
    pairs = moves * np.einsum("t...i,t...j->...ij", ahead[:-1], entered)
    return np.moveaxis(ahead * back, 0, -2), pairs, np.log(scale).sum(axis=0) + top.sum(axis=-1)


def improve(x: np.ndarray, chain: Chain, chance: np.ndarray, pairs: np.ndarray) -> Chain:
    """The chain that fits best given the state chances; a state that never occurs keeps its values."""
    known = np.isfinite(x)
    filled = np.where(known, x, 0.0)
    by_state = np.swapaxes(chance, -1, -2)
    weight, left = by_state @ known, pairs.sum(axis=-1)
    mean = np.divide(by_state @ filled, weight, out=chain.mean.copy(), where=weight > 0)
    squares = (filled[..., None, :] - mean[..., None, :, :]) ** 2 * known[..., None, :]
    variance = (chance[..., None] * squares).sum(axis=(-3, -2)) / known.sum(axis=-2)
    stay = np.divide(np.diagonal(pairs, axis1=-2, axis2=-1), left, out=chain.stay.copy(), where=left > 0)
    return replace(chain, stay=stay, mean=mean, variance=variance)


def fit_chain(x: np.ndarray, rounds: int = ROUNDS) -> tuple[Chain, np.ndarray, list[np.ndarray]]:
    """(fitted chain, chance of contraction per month, log-likelihood at the start and after each round)."""
    *panels, _, series = x.shape
    start = np.array([0.95, 0.95]), np.array([[0.5] * series, [-1.0] * series]), np.ones(series)
    chain = Chain(*[np.broadcast_to(values, (*panels, *values.shape)) for values in start])
    chance, pairs, likelihood = smooth(x, chain)
    history = [likelihood]
    for _ in range(rounds):
        chain = improve(x, chain, chance, pairs)
        chance, pairs, likelihood = smooth(x, chain)
        history.append(likelihood)
    return chain, chance[..., 1], history


def standardised(x: np.ndarray) -> np.ndarray | None:
    """Columns with mean 0 and deviation 1, or None where one is constant or known in too few months."""
    if (np.isfinite(x).sum(axis=0) < FEWEST_MONTHS).any():
        return None
    spread = np.nanstd(x, axis=0)
    # Rounding makes constant growth vary a little.
    if (spread <= 1e-12 * np.nanmax(np.abs(x), axis=0)).any():
        return None
    return (x - np.nanmean(x, axis=0)) / spread


def regime_results(wide: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """All results of every panel's chain in one table; ``kind`` tells months, rounds and fitted values apart."""
    ship_library(wide.sparkSession)
    w = Window.partitionBy("panel").orderBy("month")

    def change(level):
        return level - F.lag(level).over(w)

    changes = [change(safe_log(F.col("indpro"))), change(safe_log(F.col("payems"))), -change(F.col("unrate"))]
    rows = wide.select("panel", "month", *[c.alias(n) for c, n in zip(changes, SOURCES, strict=True)],
                       regime_flag(F.col("usrec")).alias("recession_regime"))

    columns = RESULTS.replace(",", "").split()[0::2]

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        months, values = [], []
        for _, panel in group.sort_values(["panel", "month"]).groupby("panel"):
            some = np.flatnonzero(panel[SOURCES].notna().any(axis=1))
            panel = panel.iloc[some[0]:some[-1] + 1] if len(some) else panel.iloc[:0]
            x = standardised(panel[SOURCES].to_numpy(dtype=float))
            if x is not None:
                months.append(panel[["panel", "month", "recession_regime"]])
                values.append(x)
        if not values:
            return pd.DataFrame(columns=columns)
        filled = np.full((len(values), max(map(len, values)), len(SOURCES)), np.nan)
        for at, x in enumerate(values):
            filled[at, :len(x)] = x
        chain, chance, history = fit_chain(filled, rounds)
        fitted = {f"stay_{s}": chain.stay[:, s] for s in (0, 1)}
        fitted |= {f"mean_{s}_{n}": chain.mean[:, s, j] for s in (0, 1) for j, n in enumerate(SOURCES)}
        fitted |= {f"variance_{n}": chain.variance[:, j] for j, n in enumerate(SOURCES)}
        panels = [m["panel"].iloc[0] for m in months]
        found = pd.concat([
            *[m.assign(kind="month", value=c[:len(m)]) for m, c in zip(months, chance, strict=True)],
            *[pd.DataFrame({"panel": panels, "kind": "log_likelihood", "round": r, "value": v}) for r, v in enumerate(history)],
            *[pd.DataFrame({"panel": panels, "kind": "fitted", "name": n, "value": v}) for n, v in fitted.items()]])
        return found.astype({"round": "Int32", "recession_regime": "Int32"})[columns]

    groups = wide.select("panel").distinct().count() // PANELS_AT_ONCE + 1
    return rows.groupBy(F.pmod(F.xxhash64("panel"), F.lit(groups))).applyInPandas(fit, RESULTS)


def hidden_regimes(results: DataFrame) -> DataFrame:
    """Per panel and month, the chance of a contraction next to the published recession flag."""
    return results.where("kind = 'month'").select("panel", "month", F.col("value").alias("probability"), "recession_regime")


def fitted_values(results: DataFrame) -> DataFrame:
    """The fitted values of each panel's chain and its log-likelihood per round (0: the start)."""
    return results.where("kind <> 'month'").select("panel", "kind", "round", "name", "value")
