"""Physical plans: pushdown, pruning, no Python in the relational jobs, bounded windows."""

import datetime as dt

from panelcast.operators import merge
from panelcast.plans import reports, views
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_filter_reaches_the_scan(spark):
    plan = _plan(views.filter_series(spark, tables_dir()))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "In(series_id" in pushed


def test_bounds_read_two_columns(spark):
    plan = _plan(views.month_bounds(spark, tables_dir()))
    assert "ReadSchema: struct<panel:string,date:date>" in plan


def test_relational_jobs_run_no_python(spark):
    for job in (views.monthly_long, views.monthly_wide, views.macro_features, views.research_features_view,
                views.pivot_raw, reports.constraint_violations, reports.usage_summary):
        plan = _plan(job(spark, tables_dir()))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_feature_window_is_partitioned_by_panel(spark):
    df = views.macro_features(spark, tables_dir())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window [lag(" in plan and "[panel" in plan.split("Window [lag(")[1].split("\n")[0]


def test_run_time_is_utc_whatever_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        value = spark.range(1).select(merge.run_timestamp("2026-12-01T00:00:00Z").alias("t"))
        value = value.selectExpr("unix_seconds(t) AS s").collect()[0]["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert value == int(dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc).timestamp())


def test_no_window_runs_unpartitioned(spark):
    from panelcast.plans import ingest, models

    jobs = [getattr(views, n) for n in ("monthly_long", "monthly_wide", "first_difference", "log_difference",
                                        "yoy_pct_change", "macro_features", "real_rates", "latest_rows",
                                        "student_pivot_preview", "filter_incremental", "stale_feature_months")]
    jobs += [models.var_inputs, models.var_input_gaps, models.lag_matrix, ingest.parse_observations, reports.database_check]
    for job in jobs:
        assert not _unpartitioned_windows(_plan(job(spark, tables_dir()))), job.__name__


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is a sort key, i.e. that have no partition columns."""
    import re

    firsts = re.findall(r"windowspecdefinition\(([^,]*)", plan)
    return [f for f in firsts if re.search(r" (ASC|DESC) NULLS", f)]


def test_carried_series_need_no_shuffle_of_their_own(spark):
    from panelcast.operators.align import monthly_wide

    obs = spark.createDataFrame([], "panel string, series_id string, date date, value double, created_at timestamp")
    # One each for the calendar, the monthly values and the pivot, and one to join the first to the last.
    assert _plan(monthly_wide(obs.union(obs))).count("Exchange hashpartitioning") <= 4


def test_unpartitioned_window_check_works(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(3).withColumn("l", F.lag("id").over(Window.orderBy("id")))
    good = spark.range(3).withColumn("l", F.lag("id").over(Window.partitionBy("id").orderBy("id")))
    assert _unpartitioned_windows(_plan(bad)) and not _unpartitioned_windows(_plan(good))
