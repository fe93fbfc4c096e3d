"""Structural breaks: the months in which the average level of a feature shifted.

Per panel and feature, the known months are cut into segments that each keep
their own mean.  Dynamic programming finds the best cuts for every number of
breaks, and an information criterion picks the number:
T ln(RSS / T) + (2b + 1) ln T for b breaks over T months.

Each group holds one value per month of a panel's calendar, so its size
doesn't grow with the number of panels or observations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.session import ship_library

# Fewest months between two breaks.
SHORTEST = 60
FEATURES = [c for c in schemas.FEATURE_COLUMNS if c != "recession_regime"]
SEGMENTS = "panel string, feature string, segment int, start_month date, end_month date, n_rows int, mean double"
# Sums of squares this small, as a share of that of all deviations or of all values, are rounding errors.
ROUNDING, NOISE = 1e-12, 1e-24


def _segment_costs(x: np.ndarray, shortest: int) -> np.ndarray:
    """Squared deviations from the mean of x[i:k] at [i, k]; infinite where the segment is too short."""
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    length = np.arange(len(x) + 1)[None, :] - np.arange(len(x) + 1)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = (squares[None, :] - squares[:, None]) - (total[None, :] - total[:, None]) ** 2 / length
    return np.where(length >= shortest, np.maximum(cost, 0.0), np.inf)


def segment_starts(x: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """The first positions of the best segments of ``x``; none if ``x`` is too short.

    Among equally good cuts the one with the earlier first differing break
    wins, and among equally good numbers of breaks the smaller.
    """
    n = len(x)
    if n < shortest:
        return []
    centred = x - x.mean()
    rounding = max(ROUNDING * (centred ** 2).sum(), NOISE * (x ** 2).sum())
    cost = _segment_costs(centred, shortest)
    # rest[i]: the least cost of x[i:] with the breaks allowed so far; following[b][i]: where its first segment ends.
    rest, following, scores = cost[:, n], [], []
    for b in range(n // shortest):
        if b:
            through = cost + rest[None, :]
            least = through.min(axis=1)
            following.append((through <= least[:, None] + rounding).argmax(axis=1))
            rest = least
        rss = rest[0] if rest[0] > rounding else 0.0
        scores.append((n * np.log(rss / n) if rss else -np.inf) + (2 * b + 1) * np.log(n))
    starts = [0]
    for ends in reversed(following[:int(np.argmin(scores))]):
        starts.append(int(ends[starts[-1]]))
    return starts


def structural_breaks(features: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The segments of every panel and feature, numbered from 1, with their months and mean."""
    ship_library(features.sparkSession)

    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month", ignore_index=True)
        x = rows["value"].to_numpy(dtype=float)
        starts = segment_starts(x, shortest)
        ends = [*starts[1:], len(x)]
        return pd.DataFrame([
            (rows["panel"][0], rows["feature"][0], i, rows["month"][a], rows["month"][z - 1], z - a, x[a:z].mean())
            for i, (a, z) in enumerate(zip(starts, ends, strict=True), 1)] if starts else [],
            columns=["panel", "feature", "segment", "start_month", "end_month", "n_rows", "mean"])

    values = features.select("panel", "month", *FEATURES).unpivot(["panel", "month"], FEATURES, "feature", "value")
    return values.where(F.col("value").isNotNull()).groupBy("panel", "feature").applyInPandas(segments, SEGMENTS)
