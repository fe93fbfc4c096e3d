"""Database checks and usage reports as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast import schemas
from panelcast.operators import quality, usage
from panelcast.sources.warehouse import Warehouse


def orphan_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(tables_dir)
    return quality.orphan_observations(wh.read(spark, "macro_observations"), wh.read(spark, "series_catalog"))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(tables_dir)
    names = ["series_catalog", "macro_observations", "feature_store"]
    return quality.constraint_violations({n: wh.read(spark, n) for n in names})


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(tables_dir)
    return quality.table_counts({n: wh.read(spark, n) for n in ["series_catalog", "macro_observations"]})


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.series_coverage(Warehouse(tables_dir).read(spark, "macro_observations"))


def database_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(tables_dir)
    return quality.database_check(wh.read(spark, "series_catalog"), wh.read(spark, "macro_observations"))


def frequency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, the frequency its dates show next to the one its catalog row states."""
    wh = Warehouse(tables_dir)
    return quality.frequency_check(wh.read(spark, "macro_observations"), wh.read(spark, "series_catalog"))


def _usage(spark: SparkSession, tables_dir: str, database: str) -> DataFrame:
    wh = Warehouse(tables_dir)
    return usage.query_usage(wh.read(spark, "statement_stats"), wh.read(spark, "db_roles"),
                             wh.read(spark, "db_list"), database)


def query_usage(spark: SparkSession, tables_dir: str, database: str = schemas.RESEARCH_DATABASE) -> DataFrame:
    return _usage(spark, tables_dir, database)


def usage_summary(spark: SparkSession, tables_dir: str, database: str = schemas.RESEARCH_DATABASE) -> DataFrame:
    return usage.usage_summary(_usage(spark, tables_dir, database))


def costliest_queries(spark: SparkSession, tables_dir: str, database: str = schemas.RESEARCH_DATABASE) -> DataFrame:
    return usage.costliest_queries(_usage(spark, tables_dir, database))


def usage_monitoring(spark: SparkSession, tables_dir: str, database: str = schemas.RESEARCH_DATABASE,
                     usage_view: str = "user_query_usage", summary_view: str = "user_usage_summary") -> DataFrame:
    """Register the per-statement and per-user views and return the per-user summary."""
    per_statement = _usage(spark, tables_dir, database)
    per_statement.createOrReplaceTempView(usage_view)
    summary = usage.usage_summary(spark.table(usage_view))
    summary.createOrReplaceTempView(summary_view)
    return spark.table(summary_view)


def table_usage(spark: SparkSession, tables_dir: str, database: str = schemas.RESEARCH_DATABASE,
                names: list[str] | None = None) -> DataFrame:
    """Which stored tables and research views each user reads and writes."""
    wh = Warehouse(tables_dir)
    return usage.table_usage(wh.read(spark, "statement_stats"), wh.read(spark, "db_roles"),
                             wh.read(spark, "db_list"), database, names)
