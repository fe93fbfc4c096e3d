"""Monthly alignment of mixed-frequency observations.

The grain of the input is one row per observation (panel, series, date),
daily to quarterly.  It is first divided by panel and month, so that a
hot panel spreads over many tasks, and reduced there to at most one row
per (panel, series, month).  Only the monthly grain is densified, and the
densifying join never crosses panels.

Semantics:

* Where a key (panel, series_id, date) repeats, the row with the latest
  ``created_at`` counts.
* A series' monthly value is its value on the latest date in the month,
  even when that value is NULL.
* The calendar of a panel runs from the month of its earliest date to the
  month of its latest date over all of its rows, so short series are
  padded at both ends.
* Carried series (GDPC1 by default, three months) take the monthly value of
  the latest month among m, m-1, ..., m-(k-1) that has a row; a NULL there
  hides older values and the carry stops at the calendar's end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.functions.expressions import latest_row_order, month_start


def monthly_last(obs: DataFrame) -> DataFrame:
    """One row per (panel, series_id, month) with the value of the month's latest date.

    Ties on a date go to the row with the latest ``created_at`` (then a
    non-NULL value, then the greater one); the value is kept even when it is
    NULL.  Such an order needs sorted rows, so they are divided by month
    first: a task then sorts its share of the months, not a whole input file.
    """
    return (
        obs.select("panel", "series_id", month_start(F.col("date")).alias("month"), "date", "value", "created_at")
        .repartition("panel", "month").groupBy("panel", "series_id", "month")
        .agg(F.max_by("value", latest_row_order("date", "created_at")).alias("value"))
    )


def month_bounds(frame: DataFrame, date_col: str = "date") -> DataFrame:
    """First and last month of each panel over all rows, whatever their value."""
    return frame.groupBy("panel").agg(
        month_start(F.min(date_col)).alias("min_month"),
        month_start(F.max(date_col)).alias("max_month"),
    )


def distinct_series(frame: DataFrame) -> DataFrame:
    """(panel, series_id) pairs with at least one row; ids compared exactly."""
    return frame.select("panel", "series_id").distinct()


def _months() -> "F.Column":
    return F.explode(F.sequence("min_month", "max_month", F.expr("INTERVAL 1 MONTH")))


def month_spine(bounds: DataFrame) -> DataFrame:
    """Every month from each panel's ``min_month`` to ``max_month`` inclusive."""
    return bounds.select("panel", _months().alias("month"))


def calendar_grid(series: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every calendar month of a panel crossed with every series of that panel.

    The grid is generated per series row: the panel bounds (one row per
    panel) are joined on to the distinct series and each row expands into its
    months.  Adaptive execution broadcasts the bounds when they are small and
    falls back to a shuffle join when they are not; no step pairs rows across
    panels.
    """
    return (
        series.join(bounds, "panel")
        .select("panel", _months().alias("month"), "series_id")
    )


def carry_values(monthly: DataFrame, carry: dict[str, int], others: bool = False) -> DataFrame:
    """Spread each observed month of a carried series over the k months it covers.

    Each monthly row of a series with carry k becomes k rows (m, m+1, ...,
    m+k-1) tagged with the month it came from; per target month the row from
    the latest source month wins, NULL value included.  The fan-out is the
    fixed k, so no window or range join is needed.  Other series are left
    out, or, with ``others``, keep their own month.
    """
    if not carry:
        return monthly.limit(0)
    carried = monthly if others else monthly.where(F.col("series_id").isin(list(carry)))
    return (
        _spread(carried, carry).groupBy("panel", "series_id", "month")
        .agg(F.max_by("value", "source_month").alias("value"))
    )


def _spread(monthly: DataFrame, carry: dict[str, int]) -> DataFrame:
    """Each monthly row once for every month it covers, with the month it came from."""
    if not carry:
        return monthly.withColumn("source_month", F.col("month"))
    spans = F.create_map(*[x for s, k in carry.items() for x in (F.lit(s), F.lit(int(k)))])
    months = F.coalesce(F.try_element_at(spans, F.col("series_id")), F.lit(1))
    return monthly.select(
        "panel", "series_id", F.col("month").alias("source_month"), "value",
        F.explode(F.sequence(F.lit(0), months - 1)).alias("offset"),
    ).select("panel", "series_id", "source_month", "value", F.add_months("source_month", F.col("offset")).alias("month"))


def aligned_values(monthly: DataFrame, carry: dict[str, int] | None = None) -> DataFrame:
    """Monthly values with carried series spread forward; sparse, not yet on the grid."""
    carry = schemas.DEFAULT_CARRY if carry is None else carry
    return carry_values(monthly, carry, others=True) if carry else monthly


def series_calendar(obs: DataFrame) -> DataFrame:
    """Every series with the first and last month of its panel, from one pass over the rows."""
    panel = Window.partitionBy("panel")
    return (
        obs.groupBy("panel", "series_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
        .select("panel", "series_id", month_start(F.min("first").over(panel)).alias("min_month"),
                month_start(F.max("last").over(panel)).alias("max_month"))
    )


def align_to_grid(grid: DataFrame, values: DataFrame) -> DataFrame:
    """Left-join monthly values onto the grid; months without a row get NULL."""
    return grid.join(values, ["panel", "series_id", "month"], "left").select(
        "panel", "month", "series_id", "value"
    )


def monthly_long(obs: DataFrame, carry: dict[str, int] | None = None) -> DataFrame:
    """Dense (panel, month, series_id, value) grid of every panel.

    ``obs`` holds cleaned observations (NaN already NULL).  They are read
    twice: once for the calendar, which needs no values, and once for the
    monthly values.
    """
    grid = series_calendar(obs).select("panel", _months().alias("month"), "series_id")
    return align_to_grid(grid, aligned_values(monthly_last(obs), carry))


def asof_carry(obs: DataFrame, carry: dict[str, int] | None = None) -> DataFrame:
    """The carried series alone on their panels' monthly grids."""
    carry = schemas.DEFAULT_CARRY if carry is None else carry
    carried = F.col("series_id").isin(list(carry))
    grid = series_calendar(obs).where(carried).select("panel", _months().alias("month"), "series_id")
    return align_to_grid(grid, carry_values(monthly_last(obs.where(carried)), carry))


def pivot_wide(values: DataFrame, series: list[str], key: str | list[str] = "month", carry: dict[str, int] | None = None) -> DataFrame:
    """One row per (panel, key) with one lower-case column per listed series.

    Written as conditional aggregates rather than ``pivot`` so that it runs as
    one hash aggregate and one shuffle, and the column set is fixed whatever
    series are present.  Of a series in ``carry``, which may have several rows
    for a month, the one with the latest ``source_month`` counts.
    """
    def column(s: str) -> "F.Column":
        own = F.col("series_id") == s
        if s in (carry or {}):
            return F.max_by(F.when(own, F.col("value")), F.when(own, F.col("source_month")))
        return F.max(F.when(own, F.col("value")))

    keys = [key] if isinstance(key, str) else key
    return values.where(F.col("series_id").isin(series)).groupBy("panel", *keys).agg(*[column(s).alias(s.lower()) for s in series])


def monthly_wide(obs: DataFrame, series: list[str] | None = None,
                 carry: dict[str, int] | None = None, bounds: DataFrame | None = None) -> DataFrame:
    """One row per (panel, month) of the calendar with one column per core series.

    The calendar comes from every series of the panel, listed or not; only
    the listed series are pivoted, so unlisted series widen the calendar but
    never travel through the pivot.  ``bounds`` gives the calendar's first and
    last month per panel when ``obs`` holds only part of the rows.
    """
    series = series or schemas.CORE_SERIES
    carry = schemas.DEFAULT_CARRY if carry is None else carry
    spine = month_spine(month_bounds(obs) if bounds is None else bounds)
    monthly = monthly_last(obs.where(F.col("series_id").isin(series)))
    # The pivot picks the carried value itself, so that the months need no shuffle of their own before it.
    carry = {s: k for s, k in carry.items() if s in series}
    wide = pivot_wide(_spread(monthly, carry), series, carry=carry)
    cols = [F.col(c) for c in schemas.wide_columns(series)]
    return spine.join(wide, ["panel", "month"], "left").select("panel", "month", *cols)
