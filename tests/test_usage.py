"""Usage rounding: per-statement half away from zero, summary over the rounded figures."""

from decimal import Decimal

from panelcast import schemas
from panelcast.operators import usage


def test_rounded_totals_and_unweighted_mean(spark):
    stats = spark.createDataFrame([
        (7, 1, True, 1, "select 1", 1, 10.125, 10.125, 1, 0, 0, 0),
        (7, 1, True, 2, "select 2", 100, 100.125, 1.00125, 5, 0, 0, 0),
        (7, 2, True, 3, "select 3", 5, 50.0, 10.0, 5, 0, 0, 0),
        (99, 1, True, 4, "select 4", 5, 50.0, 10.0, 5, 0, 0, 0),
    ], schemas.STATEMENT_STATS)
    roles = spark.createDataFrame([(7, "analyst")], schemas.ROLES)
    dbs = spark.createDataFrame([(1, "macro_research"), (2, "other")], schemas.DATABASES)
    per = usage.query_usage(stats, roles, dbs)
    rows = per.collect()
    assert [(r["total_exec_ms"], r["mean_exec_ms"]) for r in rows] == \
        [(Decimal("100.13"), Decimal("1.00")), (Decimal("10.13"), Decimal("10.13"))]
    summary = usage.usage_summary(per).collect()[0]
    assert summary["total_exec_ms"] == Decimal("110.26")
    assert summary["avg_mean_exec_ms"] == Decimal("5.57")
    assert summary["query_patterns"] == 2


def test_query_sample_counts_characters(spark):
    text = "é" * 600
    stats = spark.createDataFrame([(7, 1, True, 1, text, 1, 1.0, 1.0, 1, 0, 0, 0)], schemas.STATEMENT_STATS)
    per = usage.query_usage(stats, spark.createDataFrame([(7, "a")], schemas.ROLES),
                            spark.createDataFrame([(1, "macro_research")], schemas.DATABASES))
    assert per.collect()[0]["query_sample"] == "é" * 500


def test_tables_that_statements_touch(spark):
    texts = [
        "SELECT * FROM research.Feature_Store f JOIN feature_store USING (month)",
        "insert into /* not series_catalog */ public.feature_store select 1",
        "select 'feature_store', 'it''s feature_store', E'a\\' feature_store', $$feature_store$$, $t$ feature_store $t$",
        "-- feature_store\nselect $1, $2 /* /* nested */ feature_store **/",
        "select feature_store_old, my_feature_store, feature_store$1, éfeature_store",
        'update "Research" . "series_catalog" set title = (select max(x) from monthly_long)',
        "truncate series_catalog", "TRUNCATE\n TABLE series_catalog", "select 1 for update of series_catalog",
        "select title from series_catalog where note = 'cut off, monthly_wide",
        "select 1 /" + "*" * 9000 + "/ from monthly_wide where x in (" + "'a''b', " * 3000 + "$1)",
    ]
    stats = spark.createDataFrame([(7, 1, True, i, text, 10 ** i, 1.005, 1.0, 1, 0, 0, 0)
                                   for i, text in enumerate(texts)], schemas.STATEMENT_STATS)
    roles = spark.createDataFrame([(7, "analyst")], schemas.ROLES)
    dbs = spark.createDataFrame([(1, "macro_research")], schemas.DATABASES)
    got = {r["table_name"]: tuple(r)[2:] for r in usage.table_usage(stats, roles, dbs).collect()}
    assert got == {
        "feature_store": (2, 11, 10, Decimal("2.02")),
        "series_catalog": (5, 1_111_100_000, 11_100_000, Decimal("5.05")),
        "monthly_long": (1, 100_000, 0, Decimal("1.01")),
        "monthly_wide": (1, 10 ** 10, 0, Decimal("1.01")),
    }


def test_users_and_statements_come_by_total_time(spark):
    times = {1: 5.0, 2: 90.0, 3: 40.0, 4: 70.0}
    stats = spark.createDataFrame([(i % 3, 1, True, i, f"select {i}", 1, ms, ms, 1, 0, 0, 0) for i, ms in times.items()],
                                  schemas.STATEMENT_STATS)
    roles = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], schemas.ROLES)
    per = usage.query_usage(stats, roles, spark.createDataFrame([(1, "macro_research")], schemas.DATABASES))
    assert [r["query_sample"] for r in per.collect()] == ["select 2", "select 4", "select 3", "select 1"]
    assert [r["query_sample"] for r in usage.costliest_queries(per).collect()] == ["select 2", "select 4", "select 3", "select 1"]
    assert [r["username"] for r in usage.usage_summary(per).collect()] == ["c", "b", "a"]
