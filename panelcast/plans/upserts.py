"""Store-writing jobs: catalog and observation upserts, feature upserts and refreshes.

Every job merges a batch into a table of the store (``<store>/<table>.parquet``,
bucketed, see ``sources.store``) and rewrites only the buckets, and of
observations only the years, that the batch touches.  ``n_buckets`` sets the
number of buckets when a table is first written; later runs find it there.  A
store that has no such table yet is seeded from ``base``, when given (for
instance a snapshot in another folder), even if the batch is empty;
afterwards ``base`` is not read again, so repeated runs build on each other.
A first write that was stopped counts as none: the next run starts from
``base`` again.

Each job returns the table as read back after the write, so the result
reflects what was committed.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from panelcast import schemas
from panelcast.operators import features as feat
from panelcast.operators import merge as mg
from panelcast.operators.align import month_bounds
from panelcast.session import scratch
from panelcast.sources.store import create_table, is_whole, layout_of, parts_of, read_raw, rows_in, write_bucketed
from panelcast.sources.tables import read_table
from panelcast.sources.warehouse import Warehouse, buckets_for

log = logging.getLogger(__name__)

RunTs = str | dt.datetime | None

_TABLES = {
    "macro_observations": (mg.OBSERVATION_KEY, mg.merge_observations),
    "series_catalog": (mg.CATALOG_KEY, mg.merge_catalog),
    "feature_store": (mg.FEATURE_KEY, mg.merge_features),
}


def upsert(spark: SparkSession, store: str, table: str, batch: DataFrame, run_ts: RunTs = None,
           base: DataFrame | None = None, n_buckets: int | None = None) -> DataFrame:
    """Merge ``batch`` into ``table`` of ``store`` and return the table after the write.

    A key repeated within the batch is an error and nothing is written.
    """
    return upsert_counted(spark, store, table, batch, run_ts, base, n_buckets)[1]


def upsert_counted(spark: SparkSession, store: str, table: str, batch: DataFrame, run_ts: RunTs = None,
                   base: DataFrame | None = None, n_buckets: int | None = None) -> tuple[int, DataFrame]:
    """``upsert``, returning the number of rows inserted or updated with the table."""
    key, merge_fn = _TABLES[table]
    path = Warehouse(store).path(table)
    ts = mg.run_timestamp(run_ts)
    with scratch(spark) as keep:
        batch = keep(batch, "batch")
        stored = read_raw(spark, path)
        if stored is None and base is not None and n_buckets is None:
            n_buckets = buckets_for(table, base)
        part = layout_of(stored, table, n_buckets)
        rows, only = mg.assert_unique(batch, key, part)
        schema = schemas.TABLE_SCHEMAS[table]
        if not table_exists(spark, path):
            if rows or base is not None:
                start = spark.createDataFrame([], schema) if base is None else base
                create_table(merge_fn(start, batch, ts), path, table, key, part)
        elif rows:
            write_bucketed(merge_fn(rows_in(stored, schema, only), batch, ts), path, table, key, part=part, only=only)
    log.info("upserted %d rows into %s", rows, table)
    return rows, read_table(spark, path, table)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a whole Parquet table can be read at ``path``."""
    return is_whole(spark, path) and read_raw(spark, path) is not None


def observations_near(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """The stored observations of the parts that ``batch`` touches."""
    raw = read_raw(spark, Warehouse(store).path("macro_observations"))
    return rows_in(raw, schemas.OBSERVATIONS, parts_of(batch, layout_of(raw, "macro_observations")))


def refresh_features(spark: SparkSession, obs: DataFrame, store: str, run_ts: RunTs,
                     full_refresh: bool = False, base: DataFrame | None = None) -> DataFrame:
    """Recompute the features and upsert them: every month, or the incremental window."""
    return refresh_features_counted(spark, obs, store, run_ts, full_refresh, base)[1]


def refresh_features_counted(spark: SparkSession, obs: DataFrame, store: str, run_ts: RunTs,
                             full_refresh: bool = False, base: DataFrame | None = None) -> tuple[int, DataFrame]:
    """``refresh_features``, returning the number of months upserted with the table."""
    computed = feat.macro_features(obs) if full_refresh else recent_features(spark, obs, store, base)
    return upsert_counted(spark, store, "feature_store", computed, run_ts, base=base)


def recent_features(spark: SparkSession, obs: DataFrame, store: str, base: DataFrame | None = None) -> DataFrame:
    """The feature months an incremental refresh writes.

    Per panel, these start twelve months before its latest stored month (all
    months of a panel never stored).  Older months keep their stored values
    until a full refresh.
    """
    path = Warehouse(store).path("feature_store")
    stored = base if base is not None and not table_exists(spark, path) else read_table(spark, path, "feature_store")
    latest = feat.latest_feature_month(stored)
    recent = feat.macro_features(feat.incremental_inputs(obs, latest), month_bounds(obs))
    return feat.filter_incremental(recent, latest)
