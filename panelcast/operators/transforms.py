"""Changes over time on the dense monthly grid.

Lags are taken by row over windows partitioned by (panel, series) on the
long grid or by panel on the wide panel.  Both partitions hold one row per
calendar month, so a window task is bounded by the length of the calendar,
never by the number of raw observations, and a hot panel costs no more
than any other.  On the dense grid a lag of k rows is exactly k months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.expressions import log_change, pct_change


def _series_window(by: list[str]) -> Window:
    return Window.partitionBy(*by).orderBy("month")


def first_difference(long: DataFrame) -> DataFrame:
    """value minus the previous calendar month's value of the same panel and series."""
    w = _series_window(["panel", "series_id"])
    return long.select("panel", "month", "series_id",
                       (F.col("value") - F.lag("value", 1).over(w)).alias("diff"))


def log_difference(long: DataFrame) -> DataFrame:
    """100 times the change in natural log from the previous calendar month."""
    w = _series_window(["panel", "series_id"])
    return long.select("panel", "month", "series_id",
                       log_change(F.col("value"), F.lag("value", 1).over(w)).alias("log_diff"))


def yoy_pct_change(long: DataFrame, periods: int = 12) -> DataFrame:
    """Percent change over ``periods`` rows of the dense grid, with no fill."""
    w = _series_window(["panel", "series_id"])
    return long.select("panel", "month", "series_id",
                       pct_change(F.col("value"), F.lag("value", periods).over(w)).alias("yoy"))


def lag_columns(wide: DataFrame, columns: list[str], lags: int,
                by: list[str] | None = None, order: str = "month") -> DataFrame:
    """Add ``{c}_l{i}`` for i = 1..lags, lagging by row within each panel."""
    w = Window.partitionBy(*(by or ["panel"])).orderBy(order)
    extra = [F.lag(c, i).over(w).alias(f"{c}_l{i}") for i in range(1, lags + 1) for c in columns]
    # Every lag shares one window, so Spark sorts each panel once.
    return wide.select("*", *extra)
