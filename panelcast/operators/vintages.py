"""Vintages: every value an observation has had, and when it was known.

A version of an observation is a value and the instant it became known.  The
history keeps a row for each change of value, valid from the instant it was
known until the next change, so a past state is a filter on the interval.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.expressions import month_start
from panelcast.operators.align import month_spine, pivot_wide
from panelcast.operators.features import FEATURE_INPUTS, features_from_wide
from panelcast.schemas import wide_columns

KEY = ["panel", "series_id", "date"]
# Length of a date in text, which leads the panel's name where several dates are computed at once.
_DATE_CHARS = 10


def value_history(versions: DataFrame) -> DataFrame:
    """(key, value, valid_from, valid_to) from versions (key, value, known_at) in any order and number.

    Of versions known at the same instant one counts: a value before a NULL,
    then the greater one.  A version equal to the one before it is no change.
    """
    # Both windows use one shuffle and one sort.
    next_known = F.lead("known_at").over(Window.partitionBy(*KEY).orderBy("known_at", "value"))
    known = versions.withColumn("_next", next_known).where(F.col("_next").isNull() | ~F.col("_next").eqNullSafe(F.col("known_at")))
    w = Window.partitionBy(*KEY).orderBy("known_at")
    changed = (F.row_number().over(w) == 1) | ~F.col("value").eqNullSafe(F.lag("value").over(w))
    return (known.withColumn("_changed", changed).where("_changed")
            .select(*KEY, "value", F.col("known_at").alias("valid_from"), F.lead("known_at").over(w).alias("valid_to")))


def as_versions(history: DataFrame) -> DataFrame:
    """The versions that a history was made of, as far as they changed anything."""
    return history.select(*KEY, "value", F.col("valid_from").alias("known_at"))


def known_at(history: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """The observations (key, value, created_at) as they were known at an instant."""
    when = F.lit(instant).cast("timestamp")
    return (history.where((F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when)))
            .select(*KEY, "value", F.col("valid_from").alias("created_at")))


def realtime_features(history: DataFrame, as_of: list[str]) -> DataFrame:
    """The macro features as they were known at 00:00 UTC of each day in ``as_of``.

    Equal to ``macro_features(known_at(history, day))`` for each day, but all
    days are computed in one pass: every panel is taken once for each day.
    Features use the last date of a month, so a row counts from the instant it
    was known until it was revised or a later date of its month was known.
    These spells don't overlap, so a series has one row for each month and day,
    and the rows of a month are turned into columns where they lie.
    """
    dates = [F.lit(day).cast("date") for day in sorted(set(as_of))]
    days = F.array(*dates).cast("array<date>")
    panel_then = F.concat(F.col("day").cast("string"), "panel").alias("panel")

    def days_before(instant: "F.Column | str") -> "F.Column":
        instant = F.col(instant) if isinstance(instant, str) else instant
        return sum(((day.cast("timestamp") < instant).cast("int") for day in dates), F.lit(0))

    # The calendar spans all series, by the dates known on each day; a key once known stays known.
    first_day = F.coalesce(F.lit(None).cast("date"), *[F.when(F.col("valid_from") <= day.cast("timestamp"), day) for day in dates])
    spans = (history.groupBy("panel", first_day.alias("day")).agg(F.min("date").alias("first"), F.max("date").alias("last"))
             .where("day is not null")
             .select("panel", "first", "last", F.explode(F.filter(days, lambda day: day >= F.col("day"))).alias("day")))
    bounds = spans.groupBy("panel", "day").agg(
        month_start(F.min("first")).alias("min_month"), month_start(F.max("last")).alias("max_month"))
    calendar = month_spine(bounds.select(panel_then, "min_month", "max_month"))

    later = (Window.partitionBy("panel", "series_id", "month").orderBy(F.unix_date("date").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    until = F.least("valid_to", F.min("valid_from").over(later))
    spells = (history.where(F.col("series_id").isin(FEATURE_INPUTS))
              .select("panel", "series_id", month_start(F.col("date")).alias("month"), "date", "value", "valid_from", "valid_to")
              .repartition("panel", "month")
              .withColumns({"skipped": days_before("valid_from"), "ended": F.coalesce(days_before(until), F.lit(len(dates)))})
              .where("ended > skipped"))
    shown = F.slice(days, F.col("skipped") + 1, F.col("ended") - F.col("skipped"))
    values = spells.select("panel", "month", "series_id", "value", F.explode(shown).alias("day"))
    wide = pivot_wide(values, FEATURE_INPUTS, ["month", "day"]).select(panel_then, "month", *wide_columns(FEATURE_INPUTS))

    # Calendar months without a row are added as empty ones, which needs no join.
    dense = (wide.unionByName(calendar, allowMissingColumns=True).repartition("panel").groupBy("panel", "month")
             .agg(*[F.max(c).alias(c) for c in wide_columns(FEATURE_INPUTS)]))
    features = features_from_wide(dense)
    named = [c for c in features.columns if c not in ("panel", "month")]
    return features.select(F.expr(f"substring(panel, {_DATE_CHARS + 1})").alias("panel"),
                           F.substring("panel", 1, _DATE_CHARS).cast("date").alias("as_of"), "month", *named)
