"""Declared schemas and the fixed vocabularies shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eighteen core series, in the column order of the wide monthly panel.
CORE_SERIES = [
    "DGS10", "DGS2", "TB3MS", "FEDFUNDS", "CPIAUCSL", "CPILFESL", "UNRATE", "NROU", "INDPRO",
    "USREC", "M2SL", "MORTGAGE30US", "GDPC1", "VIXCLS", "UMCSENT", "PAYEMS", "WALCL", "T10Y2Y",
]

# Quarterly series carried forward on the monthly grid, with the number of
# months (the observed month included) that one observation covers.
DEFAULT_CARRY = {"GDPC1": 3}

# The eight stored features, in table order.
FEATURE_COLUMNS = [
    "inflation_yoy", "core_inflation_yoy", "spread_10y_2y", "spread_10y_3m",
    "real_10y_rate", "real_fedfunds_rate", "industrial_production_yoy", "recession_regime",
]
CONTINUOUS_FEATURES = FEATURE_COLUMNS[:-1]

# Series used by the research extract and the VAR example.
EXTRACT_SERIES = ["DGS10", "DGS2", "FEDFUNDS", "CPIAUCSL", "UNRATE", "GDPC1"]
VAR_LEVELS = ["dgs10", "dgs2", "fedfunds", "cpiaucsl", "unrate", "indpro"]
VAR_VARIABLES = ["d_dgs10", "d_dgs2", "d_fedfunds", "inflation", "d_unrate", "indpro_growth"]

CATALOG_SOURCE = "ECONDATA"
RESEARCH_DATABASE = "macro_research"


def wide_columns(series: list[str] | None = None) -> list[str]:
    """Lower-case wide column names for a list of series ids."""
    return [s.lower() for s in (series or CORE_SERIES)]


OBSERVATIONS = T.StructType([
    T.StructField("panel", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

CATALOG = T.StructType([
    T.StructField("panel", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

FEATURES = T.StructType(
    [T.StructField("panel", T.StringType()), T.StructField("month", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in CONTINUOUS_FEATURES]
    + [T.StructField("recession_regime", T.IntegerType()),
       T.StructField("created_at", T.TimestampType()),
       T.StructField("updated_at", T.TimestampType())]
)

PAYLOADS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("panel", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("observation_start", T.DateType()),
    T.StructField("observation_end", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The history of revisions: one row for each value an observation has had.
VINTAGES = T.StructType([
    T.StructField("panel", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])

STATEMENT_STATS = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("dbid", T.LongType()),
    T.StructField("toplevel", T.BooleanType()),
    T.StructField("queryid", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("calls", T.LongType()),
    T.StructField("total_exec_time", T.DoubleType()),
    T.StructField("mean_exec_time", T.DoubleType()),
    T.StructField("rows", T.LongType()),
    T.StructField("shared_blks_hit", T.LongType()),
    T.StructField("shared_blks_read", T.LongType()),
    T.StructField("temp_blks_written", T.LongType()),
])

ROLES = T.StructType([T.StructField("oid", T.LongType()), T.StructField("rolname", T.StringType())])
DATABASES = T.StructType([T.StructField("oid", T.LongType()), T.StructField("datname", T.StringType())])

# Decoded shape of a response body: metadata responses carry ``seriess``,
# observation responses carry ``observations``; other fields are dropped.
SERIES_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("units", T.StringType()),
])
OBSERVATION_ITEM = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
])
PAYLOAD_BODY = T.StructType([
    T.StructField("seriess", T.ArrayType(SERIES_ITEM)),
    T.StructField("observations", T.ArrayType(OBSERVATION_ITEM)),
])

TABLE_SCHEMAS = {
    "macro_observations": OBSERVATIONS,
    "series_catalog": CATALOG,
    "feature_store": FEATURES,
    "api_payloads": PAYLOADS,
    "observation_vintages": VINTAGES,
    "statement_stats": STATEMENT_STATS,
    "db_roles": ROLES,
    "db_list": DATABASES,
}
