"""The sync applied to a stream of landed API responses.

Responses land as files and are read with Structured Streaming; each
micro-batch is applied with ``foreachBatch``.  The store folder keeps:

* ``base_catalog`` and ``base_observations``: the tables as they were when
  the stream started (written once by ``prepare``);
* ``requests``: every requested (panel, series_id) seen so far;
* ``responses``: per (panel, series_id, endpoint) the status-200 response
  fetched last, decoded and checked; a response arriving later replaces it
  only if its ``fetched_at`` is later;
* ``catalog_rows``: the catalog row that each applied request gives;
* ``series_catalog`` and ``macro_observations``: the synced tables;
* ``quarantine``: the applied responses of series that fail validation.

A batch re-derives only the series it holds responses for, each as its base
rows merged with those of its applicable responses, and rewrites only the
buckets, and of observations the years, in which something changed.  The tables are therefore a function of the base and
of the responses seen, never of the batch boundaries, and replaying a
batch after a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelcast import schemas
from panelcast.operators import merge as mg
from panelcast.plans import sync as batch_sync
from panelcast.session import scratch
from panelcast.sources import payloads as pl
from panelcast.sources.store import layout_of, parts_of, read_buckets, read_raw, write_bucketed
from panelcast.sources.tables import read_table
from panelcast.sources.warehouse import Warehouse, part_of

SERIES = ["panel", "series_id"]
RESPONSE_KEY = [*SERIES, "endpoint"]


def prepare(spark: SparkSession, store: str, base_catalog: DataFrame, base_observations: DataFrame,
            n_buckets: int | None = None) -> None:
    """Write the starting tables once: as the base and as the first state of the synced tables."""
    wh = Warehouse(store)
    if read_raw(spark, wh.path("base_catalog")) is not None:
        return
    catalog = mg.latest_by_key(base_catalog.select(*schemas.CATALOG.fieldNames()), mg.CATALOG_KEY, ["created_at"])
    obs = base_observations.select(*schemas.OBSERVATIONS.fieldNames()).withColumn(
        "value", F.nanvl("value", F.lit(None).cast("double")))
    obs = mg.latest_by_key(obs, mg.OBSERVATION_KEY, mg.latest_row_order("created_at"))
    # The base copies are written last: their presence marks a finished start.
    for rows, key, names in [(obs, mg.OBSERVATION_KEY, ("macro_observations", "base_observations")),
                             (catalog, mg.CATALOG_KEY, ("series_catalog", "base_catalog"))]:
        for name in names:
            write_bucketed(rows, wh.path(name), name, key, part=part_of(name, n_buckets))


def _of(series: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of the given (panel, series_id) pairs."""
    return rows.join(series, SERIES, "left_semi")


def _not_of(series: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.join(series, SERIES, "left_anti")


def apply_batch(batch: DataFrame, store: str, run_ts: str | dt.datetime, n_buckets: int | None = None) -> None:
    """Apply one micro-batch of landed responses to the store."""
    spark = batch.sparkSession
    wh = Warehouse(store)
    ts = mg.run_timestamp(run_ts)

    def stored(name: str, schema: StructType, parts: list[str]) -> DataFrame:
        return read_buckets(spark, wh.path(name), schema, parts)

    def replace(name: str, rows: DataFrame, key: list[str], parts: list[str], part: Column) -> None:
        write_bucketed(rows, wh.path(name), name, key, only=parts, keep_empty=True, part=part)

    with scratch(spark) as keep:
        batch = keep(batch.select(*schemas.PAYLOADS.fieldNames()).dropDuplicates(["response_id"]), "batch")
        by_series = layout_of(read_raw(spark, wh.path("requests")), "requests", n_buckets)
        here = parts_of(batch, by_series)
        if not here:
            return

        # The series of this batch, validated as they were and as they are now.
        series = keep(batch.select(*SERIES).distinct(), "series")
        fresh = pl.checked_responses(pl.used_responses(batch)).join(batch.select("response_id", "body"), "response_id")
        responses = stored("responses", fresh.schema, here)
        old = _of(series, responses)
        rest = [c for c in fresh.columns if c not in RESPONSE_KEY]
        last = F.max_by(F.struct(*rest), F.struct("fetched_at", "response_id"))
        new = keep(old.unionByName(fresh).groupBy(*RESPONSE_KEY).agg(last.alias("_r"))
                   .select(*RESPONSE_KEY, *[F.col(f"_r.{c}").alias(c) for c in rest]), "responses")
        before = keep(pl.validate_checked(series, old.drop("body")), "before")
        after = keep(pl.validate_checked(series, new.drop("body")), "after")

        # A catalog id may differ from the requested one and have several requests, so each request's row is kept.
        was, now = (pl.metadata_rows(v.where("apply"), extra=batch_sync.LATEST_METADATA) for v in (before, after))
        catalog = read_raw(spark, wh.path("series_catalog"))
        by_id = layout_of(catalog, "catalog_rows", n_buckets)
        ids = parts_of(was.unionByName(now), by_id)
        rows = keep(_not_of(series, stored("catalog_rows", now.schema, ids)).unionByName(now), "catalog_rows")
        replace("catalog_rows", rows, ["panel", "catalog_id"], ids, by_id)
        merged = mg.merge_catalog(stored("base_catalog", schemas.CATALOG, ids),
                                  batch_sync.one_per_catalog_id(rows, batch_sync.LATEST_METADATA), ts)
        replace("series_catalog", merged, mg.CATALOG_KEY, ids, layout_of(catalog, "series_catalog", n_buckets))

        # Responses repeat long histories; only years in which a row changed are written.
        was, now = (batch_sync.observation_batch(v) for v in (before, after))
        by_year = layout_of(read_raw(spark, wh.path("macro_observations")), "macro_observations", n_buckets)
        years = parts_of(was.exceptAll(now).unionByName(now.exceptAll(was)), by_year)
        synced = mg.merge_observations(_of(series, stored("base_observations", schemas.OBSERVATIONS, years)),
                                       now.where(by_year.isin(years)), ts)
        others = _not_of(series, stored("macro_observations", schemas.OBSERVATIONS, years))
        replace("macro_observations", others.unionByName(synced), mg.OBSERVATION_KEY, years, by_year)

        failing = new.join(after.where("not apply").select(*SERIES, "reason"), SERIES)
        others = _not_of(series, stored("quarantine", failing.schema, here))
        replace("quarantine", others.unionByName(failing), RESPONSE_KEY, here, by_series)

        # Written last: until then, a replay after a failure still sees what this batch changes.
        requests = stored("requests", series.schema, here).unionByName(series).distinct()
        replace("requests", requests, SERIES, here, by_series)
        replace("responses", _not_of(series, responses).unionByName(new), RESPONSE_KEY, here, by_series)


def start(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
          run_ts: str | dt.datetime = "2026-12-01T00:00:00Z",
          max_files_per_trigger: int | None = None, available_now: bool = True,
          n_buckets: int | None = None) -> StreamingQuery:
    """Start the sync over Parquet files of landed responses arriving in ``source_dir``."""
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(lambda df, epoch: apply_batch(df, store, run_ts, n_buckets))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def report(spark: SparkSession, store: str) -> DataFrame:
    """One row per requested series seen so far, as the batch sync reports it."""
    wh = Warehouse(store)
    every = pl.validate_checked(read_buckets(spark, wh.path("requests")),
                                read_buckets(spark, wh.path("responses")).drop("body"))
    return batch_sync.sync_report(every)


def synced_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return read_table(spark, Warehouse(store).path(name), name)
