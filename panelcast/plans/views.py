"""Read-only jobs over the observation and feature tables.

Every function takes a Spark session and the folder holding the tables
(``<dir>/macro_observations.parquet`` and so on) and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast import schemas
from panelcast.operators import align, extract, features, transforms
from panelcast.sources.warehouse import Warehouse


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(tables_dir).observations(spark)


def monthly_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense monthly grid of every panel: (panel, month, series_id, value)."""
    return align.monthly_long(_obs(spark, tables_dir))


def monthly_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per panel and month with the eighteen core series as columns."""
    return align.monthly_wide(_obs(spark, tables_dir))


def research_view(obs: DataFrame, stored: DataFrame) -> DataFrame:
    """The wide panel with the stored features of the same month (NULL when not stored)."""
    wide = align.monthly_wide(obs)
    stored = features.latest_stored(stored).select("panel", "month", *schemas.FEATURE_COLUMNS)
    return wide.join(stored, ["panel", "month"], "left")


def research_features_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(tables_dir)
    return research_view(wh.observations(spark), wh.read(spark, "feature_store"))


def month_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month of each panel, over all rows whatever their value."""
    return align.month_bounds(Warehouse(tables_dir).read(spark, "macro_observations"))


def distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align.distinct_series(Warehouse(tables_dir).read(spark, "macro_observations"))


def monthly_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align.monthly_last(_obs(spark, tables_dir)).select("panel", "series_id", "month", "value")


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align.month_spine(align.month_bounds(Warehouse(tables_dir).read(spark, "macro_observations")))


def calendar_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = Warehouse(tables_dir).read(spark, "macro_observations")
    return align.calendar_grid(align.distinct_series(obs), align.month_bounds(obs))


def align_to_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly values on the grid with no carry for any series."""
    obs = _obs(spark, tables_dir)
    monthly = align.monthly_last(obs)
    grid = align.calendar_grid(align.distinct_series(monthly), align.month_bounds(monthly, "month"))
    return align.align_to_grid(grid, monthly)


def asof_carry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align.asof_carry(_obs(spark, tables_dir))


def filter_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.filter_series(Warehouse(tables_dir).read(spark, "macro_observations"))


def filter_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.filter_date_range(Warehouse(tables_dir).read(spark, "macro_observations"))


def select_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = _obs(spark, tables_dir)
    return extract.select_panel(align.monthly_wide(obs, [c.upper() for c in schemas.VAR_LEVELS]))


def pivot_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.pivot_raw(_obs(spark, tables_dir))


def ordered_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.ordered_extract(monthly_long(spark, tables_dir))


def latest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.latest_rows(monthly_wide(spark, tables_dir), 5)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.drop_incomplete(select_panel(spark, tables_dir))


def first_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.first_difference(monthly_long(spark, tables_dir))


def log_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.log_difference(monthly_long(spark, tables_dir))


def yoy_pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transforms.yoy_pct_change(monthly_long(spark, tables_dir))


def macro_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.macro_features(_obs(spark, tables_dir))


def yield_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.yield_spreads(align.monthly_wide(_obs(spark, tables_dir), ["DGS10", "DGS2", "TB3MS"]))


def real_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.real_rates(align.monthly_wide(_obs(spark, tables_dir), ["DGS10", "FEDFUNDS", "CPIAUCSL"]))


def recession_regime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.recession_regime(align.monthly_wide(_obs(spark, tables_dir), ["USREC"]))


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.encode_features(macro_features(spark, tables_dir))


def latest_feature_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(tables_dir)
    stored = wh.read(spark, "feature_store")
    panels = wh.read(spark, "macro_observations").select("panel").unionByName(stored.select("panel"))
    return features.latest_feature_month(stored, panels)


def filter_incremental(spark: SparkSession, tables_dir: str, full_refresh: bool = False) -> DataFrame:
    stored = Warehouse(tables_dir).read(spark, "feature_store")
    return features.filter_incremental(macro_features(spark, tables_dir),
                                       features.latest_feature_month(stored), full_refresh)


def stale_feature_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = Warehouse(tables_dir).read(spark, "feature_store")
    return features.stale_feature_months(stored, macro_features(spark, tables_dir))


def student_pivot_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.student_pivot_preview(_obs(spark, tables_dir))


def scan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _obs(spark, tables_dir)
