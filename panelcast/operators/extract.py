"""Research extracts: series and date filters, panel selections, raw pivots, previews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.functions.expressions import latest_row_order


def filter_series(obs: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Rows of the listed series (exact ids), repeats and NULL values kept."""
    ids = ids or schemas.EXTRACT_SERIES
    return obs.where(F.col("series_id").isin(ids)).select("panel", "date", "series_id", "value")


def filter_date_range(obs: DataFrame, start: str | dt.date = "1945-01-01",
                      end: str | dt.date | None = "2026-11-30") -> DataFrame:
    """Rows with start <= date <= end; no upper bound when ``end`` is None."""
    cond = F.col("date") >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end).cast("date"))
    return obs.where(cond)


def select_panel(wide: DataFrame, columns: list[str] | None = None,
                 start: str | dt.date = "1985-01-01") -> DataFrame:
    """Chosen wide columns from a start month on."""
    columns = columns or schemas.VAR_LEVELS
    return wide.where(F.col("month") >= F.lit(start).cast("date")).select("panel", "month", *columns)


def drop_incomplete(wide: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows where every chosen column is non-NULL."""
    columns = columns or schemas.VAR_LEVELS
    return wide.na.drop("any", subset=columns)


def latest_per_key(obs: DataFrame) -> DataFrame:
    """One row per (panel, series_id, date): the one with the latest ``created_at``.

    The rows are divided by panel and date before they are sorted for this, so
    a task sorts its share of the dates, and a pivot by date needs no further shuffle.
    """
    return (
        obs.select("panel", "series_id", "date", "value", "created_at").repartition("panel", "date")
        .groupBy("panel", "series_id", "date")
        .agg(F.max_by("value", latest_row_order("created_at")).alias("value"))
    )


def pivot_raw(obs: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """One row per (panel, date) with one upper-case column per series, unaligned.

    Columns follow the sorted ids of the listed series that have rows; a short
    job over that one column finds them.
    """
    listed = obs.where(F.col("series_id").isin(ids or schemas.EXTRACT_SERIES))
    ids = sorted(r["series_id"] for r in listed.select("series_id").distinct().collect())
    rows = latest_per_key(listed)
    if not ids:
        return rows.select("panel", "date").distinct()
    aggs = [F.max(F.when(F.col("series_id") == s, F.col("value"))).alias(s.upper()) for s in ids]
    return rows.groupBy("panel", "date").agg(*aggs)


def ordered_extract(long: DataFrame) -> DataFrame:
    """The long monthly view in ascending panel, month, series order."""
    return long.orderBy("panel", "month", "series_id")


def latest_rows(frame: DataFrame, n: int = 5, order: str = "month") -> DataFrame:
    """The ``n`` rows with the latest ``order`` value in each panel.

    ``row_number`` over a window per panel keeps each task to one panel's
    rows, and the filter on it lets Spark use a per-partition top-k.
    """
    w = Window.partitionBy("panel").orderBy(F.col(order).desc())
    return frame.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def student_pivot_preview(obs: DataFrame, ids: list[str] | None = None, n: int = 5) -> DataFrame:
    """The last ``n`` dates of each panel's raw pivot of six series."""
    return latest_rows(pivot_raw(obs, ids), n, order="date")

