"""Checks that stand in for database constraints before anything is written.

Parquet tables accept no keys, NOT NULL or length limits, so these jobs
count what a constraint would have rejected.  Each is one aggregation with
a partial phase; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.joins import broadcast_if_small

# Keys, required columns and character limits of the stored tables.
TABLE_RULES = {
    "series_catalog": {
        "key": ["panel", "series_id"],
        "required": ["series_id", "title", "source", "created_at"],
        "max_chars": {"series_id": 64, "title": 512, "frequency": 128, "units": 128, "source": 128},
    },
    "macro_observations": {
        "key": ["panel", "series_id", "date"],
        "required": ["series_id", "date", "created_at"],
        "max_chars": {"series_id": 64},
    },
    "feature_store": {
        "key": ["panel", "month"],
        "required": ["month", "created_at", "updated_at"],
        "max_chars": {},
    },
}


def orphan_observations(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observation rows whose (panel, series_id) has no catalog row (exact ids).

    The catalog keys (one row per series) are broadcast when their count is
    small, so the observations are filtered where they are read, without a
    shuffle.
    """
    keys = broadcast_if_small(catalog.select("panel", "series_id").distinct())
    return obs.join(keys, ["panel", "series_id"], "left_anti")


def _rule_counts(name: str, df: DataFrame, rules: dict) -> DataFrame:
    key = rules["key"]
    dup = (df.groupBy(*key).count().where(F.col("count") > 1)
           .agg(F.count(F.lit(1)).alias("n")).select(F.lit("duplicate_key").alias("rule"), "n"))
    null_req = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rules["required"]])
    long_cond = F.lit(False)
    for c, limit in rules["max_chars"].items():
        long_cond = long_cond | F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False))
    per_row = df.agg(
        F.count_if(null_req).alias("null_required"),
        F.count_if(long_cond).alias("too_long"),
    ).select(F.expr("stack(2, 'null_required', null_required, 'too_long', too_long) AS (rule, n)"))
    return dup.unionByName(per_row).select(F.lit(name).alias("table_name"), "rule", F.col("n").cast("bigint"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, rule) with its count; zero counts included."""
    parts = [_rule_counts(name, df, TABLE_RULES[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table as stored, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def series_coverage(obs: DataFrame) -> DataFrame:
    """Rows, first date and last date per (panel, series_id); NULL values count."""
    return obs.groupBy("panel", "series_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def database_check(catalog: DataFrame, obs: DataFrame) -> DataFrame:
    """Table counts followed by per-series coverage, in one result."""
    counts = table_counts({"series_catalog": catalog, "macro_observations": obs}).select(
        "table_name", F.lit(None).cast("string").alias("panel"), F.lit(None).cast("string").alias("series_id"),
        "n", F.lit(None).cast("date").alias("first_date"), F.lit(None).cast("date").alias("last_date"))
    cover = series_coverage(obs).select(F.lit("macro_observations").alias("table_name"), "panel", "series_id",
                                        "n", "first_date", "last_date")
    return counts.unionByName(cover)


# Native frequency by the median gap between consecutive dates, in days:
# business-daily rows are 1 to 3 days apart, weekly 7, monthly 28 to 31 and
# quarterly 89 to 92.
FREQUENCY_BY_GAP = [("daily", 0, 4), ("weekly", 5, 10), ("monthly", 25, 35), ("quarterly", 80, 100)]


def _frequency_of_gap(gap: "F.Column") -> "F.Column":
    out = F.lit("irregular")
    for name, lo, hi in reversed(FREQUENCY_BY_GAP):
        out = F.when(gap.between(lo, hi), F.lit(name)).otherwise(out)
    return F.when(gap.isNull(), F.lit("unknown")).otherwise(out)


def catalog_frequency(text: "F.Column") -> "F.Column":
    """Catalog frequency text reduced to its first word, lower case (``Daily, Close`` is daily)."""
    return F.nullif(F.lower(F.trim(F.substring_index(text, ",", 1))), F.lit(""))


def frequency_check(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per series, the frequency its dates show next to the frequency its catalog row states.

    Dates are first reduced to distinct (panel, series, date) by a hash
    aggregate, so copies collapse map-side; the gaps come from a window per
    series over those dates (at most one row per calendar day), and the
    median gap is exact.  The catalog row with the latest ``created_at`` is
    used.
    """
    from panelcast.functions.expressions import prefer_latest

    dates = obs.select("panel", "series_id", "date").distinct()
    w = Window.partitionBy("panel", "series_id").orderBy("date")
    gaps = dates.select("panel", "series_id", "date", F.datediff("date", F.lag("date").over(w)).alias("gap"))
    per_series = gaps.groupBy("panel", "series_id").agg(
        F.count(F.lit(1)).alias("n_dates"), F.median("gap").cast("double").alias("median_gap_days"))
    rest = ["frequency", "title", "units", "source"]
    cat = (catalog.groupBy("panel", "series_id")
           .agg(F.max_by("frequency", prefer_latest(["created_at"], rest)).alias("frequency")))
    inferred = _frequency_of_gap(F.col("median_gap_days"))
    stated = catalog_frequency(F.col("frequency"))
    return per_series.join(cat, ["panel", "series_id"], "left").select(
        "panel", "series_id", "n_dates", "median_gap_days",
        inferred.alias("inferred_frequency"), stated.alias("catalog_frequency"),
        (inferred == stated).alias("consistent"))
