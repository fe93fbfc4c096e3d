"""Reading landed API responses: decoded bodies, catalog rows and observation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import payloads as pl
from panelcast.sources.warehouse import Warehouse


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(tables_dir).read(spark, "api_payloads")


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response once, its body decoded into typed arrays."""
    return pl.decode_payloads(_payloads(spark, tables_dir))


def parse_series_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog row per requested series from its applied metadata response."""
    return pl.parse_series_metadata(_payloads(spark, tables_dir))


def parse_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observation rows of every applied observation response."""
    return pl.parse_observations(_payloads(spark, tables_dir))
