"""Long-run relations between a panel's yields, by a reduced-rank (trace) test.

The changes of the yields and their previous levels, both cleared of a
constant and the previous change, are compared by canonical correlation.
Each strong correlation is a combination of yields that returns to a fixed
level.  If there is one, a VAR in differences leaves information unused.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelcast.operators.extract import select_panel
from panelcast.session import ship_library

YIELDS = ["dgs10", "dgs2", "tb3ms"]
START = "1985-01-01"
FEWEST_ROWS = 30
# 5% points of the trace statistic with an unrestricted constant, for at most 0, 1 and 2 relations of three series.
CRITICAL_VALUES = [29.80, 15.49, 3.84]
RANKS = "panel string, rank int, eigenvalue double, trace_stat double, critical_value double, relations int"
# Directions whose spread is below this share of the largest one count as absent.
SINGULAR = 1e-10


def _basis(residuals: np.ndarray, scale: np.ndarray) -> np.ndarray | None:
    """Orthonormal columns spanning ``residuals``, or None where they don't vary independently."""
    if not scale.all():
        return None
    u, spread, _ = np.linalg.svd(residuals / scale, full_matrices=False)
    return u if spread[-1] > SINGULAR * max(1.0, spread[0]) else None


def trace_test(y: np.ndarray) -> list[tuple[float, float]]:
    """(eigenvalue, trace statistic) of each rank from 0; empty where there are too few rows or a singular matrix."""
    if len(y) < FEWEST_ROWS:
        return []
    change = np.diff(y, axis=0)
    known = np.column_stack([np.ones(len(change) - 1), change[:-1]])
    bases = []
    for target in (change[1:], y[1:-1]):
        residuals = target - known @ np.linalg.lstsq(known, target, rcond=None)[0]
        bases.append(_basis(residuals, np.linalg.norm(target, axis=0)))
    if any(b is None for b in bases):
        return []
    eigenvalues = np.linalg.svd(bases[0].T @ bases[1], compute_uv=False) ** 2
    with np.errstate(divide="ignore"):
        logs = np.log1p(-np.minimum(eigenvalues, 1.0))
    return [(float(e), float(-len(known) * logs[r:].sum())) for r, e in enumerate(eigenvalues)]


def yield_cointegration(wide: DataFrame) -> DataFrame:
    """Per panel and rank, the test of at most that many relations, and the number of relations found."""
    ship_library(wide.sparkSession)

    def test(rows: pd.DataFrame) -> pd.DataFrame:
        found = trace_test(rows.sort_values("month")[YIELDS].to_numpy(dtype=float))
        accepted = [r for r, (_, stat) in enumerate(found) if stat <= CRITICAL_VALUES[r]]
        relations = accepted[0] if accepted else len(YIELDS)
        return pd.DataFrame([(rows["panel"].iloc[0], r, e, stat, CRITICAL_VALUES[r], relations)
                             for r, (e, stat) in enumerate(found)],
                            columns=["panel", "rank", "eigenvalue", "trace_stat", "critical_value", "relations"])

    return select_panel(wide, YIELDS, START).na.drop("any", subset=YIELDS).groupBy("panel").applyInPandas(test, RANKS)
