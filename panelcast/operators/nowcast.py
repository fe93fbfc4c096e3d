"""Estimates of each quarter's GDP from monthly production and employment.

The log of a quarter's GDP is taken as the mean over its months of a line in
log production, log employment and time, plus a slowly moving part that
changes as little as possible from month to month while matching every
earlier quarter.  That part is a random walk, so the best estimate is a
generalised least-squares fit: with the covariance of its quarterly means
factored once per panel, every quarter's fit on the quarters before it is a
small regression.

One group holds three monthly series of a panel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import ship_library

OUTPUT, MONTHLY = "GDPC1", ["INDPRO", "PAYEMS"]
FEWEST_QUARTERS = 20
NOWCASTS = "panel string, quarter date, nowcast double, actual double, carried double"
# Regressors that vary less than this beside the others don't determine a solution.
SINGULAR = 1e-9


def nowcasts(gdp: np.ndarray, monthly: np.ndarray, fewest: int = FEWEST_QUARTERS) -> list[tuple[int, float, float]]:
    """(quarter, nowcast, latest earlier value) in logs, for quarters with enough known ones before them.

    ``gdp`` holds a value or NaN per quarter, ``monthly`` three rows per
    quarter and a column per indicator.  No estimate uses later quarters.
    """
    n = len(gdp)
    months = np.arange(3 * n)
    trend = np.column_stack([monthly, months])
    means = trend.reshape(n, 3, -1).mean(axis=1)
    # Steps from the first month up to each month, averaged by quarter: the loading of a quarter on every step.
    steps = (months[:, None] > months[None, :-1]).reshape(n, 3, -1).mean(axis=1)
    shared = steps @ steps.T
    known = np.flatnonzero(np.isfinite(gdp))
    factor = np.linalg.cholesky(shared[np.ix_(known, known)])
    out = []
    for q in range(n):
        k = int(np.searchsorted(known, q))
        if k < fewest:
            continue
        past, root = known[:k], factor[:k, :k]
        centre = means[past].mean(axis=0)
        spread = means[past].std(axis=0)
        if not spread.all():
            continue
        design = np.column_stack([np.ones(k), (means[past] - centre) / spread])
        solved = np.linalg.solve(root, np.column_stack([gdp[past], design, shared[past, q]]))
        target, z, link = solved[:, 0], solved[:, 1:-1], solved[:, -1]
        length = np.linalg.norm(z, axis=0)
        coef, _, rank, _ = np.linalg.lstsq(z / length, target, rcond=SINGULAR)
        if rank == z.shape[1]:
            here = np.concatenate([[1.0], (means[q] - centre) / spread])
            out.append((q, float(here @ (coef / length) + link @ (target - z @ (coef / length))), float(gdp[past[-1]])))
    return out


def _panel_nowcasts(rows: pd.DataFrame) -> list[tuple]:
    """(quarter's first day, nowcast, actual, carried) of one panel's monthly values."""
    dates = pd.to_datetime(rows["month"])
    rows = rows.assign(at=dates.dt.year * 12 + dates.dt.month - 1,
                       log=np.log(rows["value"].astype(float).where(rows["value"] > 0)))
    output, indicators = rows[rows["series_id"] == OUTPUT], rows[rows["series_id"].isin(MONTHLY)].dropna(subset="log")
    if output["log"].isna().all() or indicators["series_id"].nunique() < len(MONTHLY):
        return []
    gdp = output.sort_values("at").groupby(output["at"] // 3)["log"].agg(lambda x: x.iloc[-1])
    last = int(indicators["at"].max()) // 3
    filled = (indicators.pivot(index="at", columns="series_id", values="log")[MONTHLY]
              .reindex(range(int(indicators["at"].min()) // 3 * 3, last * 3 + 3)).ffill())
    complete = filled.notna().all(axis=1).groupby(filled.index // 3).all()
    first = next((q for q in complete.index[complete] if pd.notna(gdp.get(q))), None)
    if first is None:
        return []
    known = gdp.reindex(range(first, last + 1)).to_numpy()
    return [(pd.Timestamp((first + q) // 4, (first + q) % 4 * 3 + 1, 1).date(), np.exp(estimate), np.exp(known[q]), np.exp(carried))
            for q, estimate, carried in nowcasts(known, filled.loc[first * 3:].to_numpy())]


def gdp_nowcast(monthly: DataFrame) -> DataFrame:
    """Each quarter's nowcast next to its actual GDP and the latest value known before it.

    ``monthly`` has one row per (panel, series_id, month).  Missing or
    non-positive values are unknown; production and employment keep their
    latest earlier value then.
    """
    ship_library(monthly.sparkSession)

    def estimate(rows: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(_panel_nowcasts(rows), columns=["quarter", "nowcast", "actual", "carried"])
        found.insert(0, "panel", rows["panel"].iloc[0])
        return found

    rows = monthly.where(F.col("series_id").isin(OUTPUT, *MONTHLY)).select("panel", "series_id", "month", "value")
    return rows.groupBy("panel").applyInPandas(estimate, NOWCASTS)


def experiment_records(estimates: DataFrame) -> DataFrame:
    """One row per panel: data range, series, preprocessing, split, configuration and errors in percent."""
    def rmse(name: str):
        return F.sqrt(F.avg(F.pow(100 * F.log(F.col(name) / F.col("actual")), 2)))

    return estimates.groupBy("panel").agg(
        F.min("quarter").alias("first_quarter"), F.max("quarter").alias("last_quarter"),
        F.count("actual").alias("n_scored"), rmse("nowcast").alias("nowcast_rmse"), rmse("carried").alias("carried_rmse"),
    ).select(
        "*", F.array(*map(F.lit, [OUTPUT, *MONTHLY])).alias("series"),
        F.lit("logs of monthly values; production and employment keep their latest known value").alias("preprocessing"),
        F.lit("each quarter is estimated from the quarters before it").alias("split"),
        F.lit(f"line in the indicators and time plus a random walk, at least {FEWEST_QUARTERS} known quarters").alias("configuration"))
