"""Keeping the history of revisions in a store, and features as they were known in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.operators import vintages as vt
from panelcast.plans import sync as sy
from panelcast.plans.upserts import table_exists
from panelcast.session import reliable_checkpoint, scratch
from panelcast.sources import payloads as pl
from panelcast.sources.store import create_table, layout_of, new_job_dir, parts_of, read_raw, rows_in, write_bucketed
from panelcast.sources.tables import read_table
from panelcast.sources.warehouse import Warehouse, buckets_for

TABLE = "observation_vintages"
# Days on which a forecaster is taken to look at the data, by default.
FIRST_DAYS = [f"{2025 + m // 12}-{m % 12 + 1:02d}-01" for m in range(9, 24)]


def record_vintages(spark: SparkSession, store: str, versions: DataFrame, base: DataFrame | None = None,
                    n_buckets: int | None = None) -> DataFrame:
    """Add versions (key, value, known_at) to the history in ``store`` and return it.

    A new history starts from the versions in ``base`` as well.  Later runs
    read and write only the parts that the new versions fall in.  Recording
    the same versions again changes nothing.
    """
    path, key = Warehouse(store).path(TABLE), [*vt.KEY, "valid_from"]
    with scratch(spark) as keep:
        versions = keep(versions.select(*vt.KEY, "value", "known_at"), "versions")
        stored = read_raw(spark, path)
        if stored is None and base is not None and n_buckets is None:
            n_buckets = buckets_for(TABLE, base)
        part = layout_of(stored, TABLE, n_buckets)
        if not table_exists(spark, path):
            whole = versions if base is None else versions.unionByName(base.select(*versions.columns))
            create_table(vt.value_history(whole), path, TABLE, key, part)
        elif touched := parts_of(versions, part):
            old = vt.as_versions(rows_in(stored, schemas.VINTAGES, touched))
            write_bucketed(vt.value_history(old.unionByName(versions)), path, TABLE, key, part=part, only=touched)
    return read_table(spark, path, TABLE)


def vintage_history(spark: SparkSession, tables_dir: str, store: str | None = None, n_buckets: int | None = None) -> DataFrame:
    """The history of every observation: stored values from their load, those of the landed responses from their fetch."""
    given = Warehouse(tables_dir)
    validated = reliable_checkpoint(pl.validate(given.read(spark, "api_payloads")), "validated_responses")
    fetched = pl.observation_rows(validated.where("apply"), ["obs_fetched_at"]).withColumnRenamed("obs_fetched_at", "known_at")
    return record_vintages(spark, store or new_job_dir(spark, "vintages"), fetched,
                           given.observations(spark).withColumnRenamed("created_at", "known_at"), n_buckets)


def realtime_features(spark: SparkSession, tables_dir: str, as_of: list[str] | None = None, store: str | None = None) -> DataFrame:
    """The macro features as they were known at the start of each day in ``as_of``, for forecasts without hindsight."""
    return vt.realtime_features(vintage_history(spark, tables_dir, store), FIRST_DAYS if as_of is None else as_of)
