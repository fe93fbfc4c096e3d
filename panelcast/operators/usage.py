"""Usage reports over a table of per-statement statistics.

The statistics table has one row per (user, database, statement pattern);
roles and databases are small dimension tables joined by oid.  Times are
rounded to two places half away from zero as exact decimals, and the
per-user summary adds the rounded figures, as a reader of the per-statement
view would.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.functions.expressions import round_half_up
from panelcast.functions.joins import broadcast_if_small

USAGE_COLUMNS = ["username", "database_name", "calls", "rows", "total_exec_ms", "mean_exec_ms",
                 "shared_blks_hit", "shared_blks_read", "temp_blks_written", "query_sample"]


def query_usage(stats: DataFrame, roles: DataFrame, databases: DataFrame,
                database: str = schemas.RESEARCH_DATABASE, sample_chars: int = 500) -> DataFrame:
    """Per-statement usage for one database, ordered by total time descending."""
    return (
        _statements(stats, roles, databases, database)
        .orderBy(F.col("total_exec_time").desc())
        .select(
            "username", "database_name", "calls", "rows",
            round_half_up(F.col("total_exec_time")).alias("total_exec_ms"),
            round_half_up(F.col("mean_exec_time")).alias("mean_exec_ms"),
            "shared_blks_hit", "shared_blks_read", "temp_blks_written",
            F.substring("query", 1, sample_chars).alias("query_sample"),
        )
    )


def _statements(stats: DataFrame, roles: DataFrame, databases: DataFrame, database: str) -> DataFrame:
    """The statistics of one database's statements with the names of user and database."""
    dbs = broadcast_if_small(databases.where(F.col("datname") == database)
                             .select(F.col("oid").alias("dbid"), F.col("datname").alias("database_name")))
    users = broadcast_if_small(roles.select(F.col("oid").alias("userid"), F.col("rolname").alias("username")))
    return stats.join(dbs, "dbid").join(users, "userid")


def _exact_mean_2(cents_sum: str, n: str) -> "F.Column":
    """Round sum/n (sum in hundredths) to hundredths, half away from zero, in integers."""
    q = (f"CASE WHEN {cents_sum} < 0 THEN -((-{cents_sum} * 2 + {n}) div ({n} * 2)) "
         f"ELSE ({cents_sum} * 2 + {n}) div ({n} * 2) END")
    return (F.expr(q).cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")


def usage_summary(usage: DataFrame) -> DataFrame:
    """Per-user totals over the per-statement usage, by total time descending."""
    cents = (F.col("mean_exec_ms") * 100).cast("bigint")
    return (
        usage.groupBy("username").agg(
            F.count(F.lit(1)).alias("query_patterns"),
            F.sum("calls").alias("total_calls"),
            F.sum("rows").alias("total_rows_returned"),
            F.sum("total_exec_ms").cast("decimal(38,2)").alias("total_exec_ms"),
            F.sum(cents).alias("_cents"),
            F.sum("shared_blks_read").alias("shared_blocks_read"),
            F.sum("temp_blks_written").alias("temp_blocks_written"),
        )
        .select("username", "query_patterns", "total_calls", "total_rows_returned", "total_exec_ms",
                _exact_mean_2("_cents", "query_patterns").alias("avg_mean_exec_ms"),
                "shared_blocks_read", "temp_blocks_written")
        .orderBy(F.col("total_exec_ms").desc())
    )


def costliest_queries(usage: DataFrame) -> DataFrame:
    """Every statement pattern, most total time first, with no limit."""
    return usage.select("username", "calls", "rows", "total_exec_ms", "mean_exec_ms", "query_sample") \
        .orderBy(F.col("total_exec_ms").desc())


# ---------------------------------------------------------------- tables that statements touch


def _block_comment(depth: int = 4) -> str:
    """A pattern for ``/* */`` comments, which may hold others down to ``depth`` levels."""
    inner = ""
    for _ in range(depth):
        inner = rf"/\*(?:[^*/]++|{inner}\*+(?!/)|/(?!\*))*+(?:\*/|\z)|"
    return inner[:-1]


# What a statement's text holds besides code.  A quoted name (group 1) is matched to be kept.
# Texts can be cut off, so the end closes whatever is open.
NOT_CODE = "|".join([
    r'("[^"]*+")',
    r"(?<![\p{L}\p{N}_$])[eE]'(?:[^'\\]++|\\[\s\S]|'')*+(?:'|\z)",
    r"'[^']*+(?:'|\z)",
    r"--[^\r\n]*+",
    _block_comment(),
    r"(?<![\p{L}\p{N}_$])\$((?:[\p{L}_][\p{L}\p{N}_]*+)?)\$[\s\S]*?(?:\$\2\$|\z)",
])
NAME_START, NAME_END = r"(?<![\p{L}\p{N}_$])", r"(?![\p{L}\p{N}_$])"
WRITES = (rf"{NAME_START}(?:insert\s+into|update|delete\s+from|merge\s+into|truncate\s+table|truncate){NAME_END}\s*"
          r'(?:(?:"[^"]*+"|[\p{L}_][\p{L}\p{N}_$]*+)\s*\.\s*)*+"?')
RESEARCH_TABLES = ["macro_observations", "series_catalog", "feature_store", "monthly_long", "monthly_wide", "monthly_features"]


def table_usage(stats: DataFrame, roles: DataFrame, databases: DataFrame, database: str = schemas.RESEARCH_DATABASE,
                names: list[str] | None = None) -> DataFrame:
    """Per user and table or view, the statements that touch it, their calls and time, and the calls that write it.

    Names count in any case, quoted or not, with or without a schema, but not
    inside comments and string literals.  A statement counts once however
    often it has a name.
    """
    code = F.regexp_replace("query", F.lit(NOT_CODE), F.lit("$1 "))
    touched = F.array(*[
        F.when(F.col("code").rlike(f"(?i){NAME_START}{re.escape(name)}{NAME_END}"),
               F.struct(F.lit(name).alias("table_name"),
                        F.col("code").rlike(f"(?i){WRITES}{re.escape(name)}{NAME_END}").alias("writes")))
        for name in (RESEARCH_TABLES if names is None else names)])
    return (
        _statements(stats, roles, databases, database)
        .select("username", "calls", round_half_up(F.col("total_exec_time")).alias("ms"), code.alias("code"))
        .select("username", "calls", "ms", F.explode(F.array_compact(touched)).alias("touched"))
        .groupBy("username", F.col("touched.table_name").alias("table_name")).agg(
            F.count(F.lit(1)).alias("query_patterns"),
            F.sum("calls").alias("total_calls"),
            F.sum(F.when(F.col("touched.writes"), F.col("calls")).otherwise(0)).alias("write_calls"),
            F.sum("ms").cast("decimal(38,2)").alias("total_exec_ms"))
    )
