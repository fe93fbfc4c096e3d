"""Recurring care of a store: the first fetch, the nightly update and the repair of old tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.operators import merge as mg
from panelcast.operators.repair import grade_rows
from panelcast.plans import sync as sy
from panelcast.plans import upserts as up
from panelcast.plans.writes import DEFAULT_RUN_TS
from panelcast.session import reliable_checkpoint
from panelcast.sources import payloads as pl
from panelcast.sources.http_fetch import series_requests
from panelcast.sources.store import new_job_dir, write_bucketed
from panelcast.sources.warehouse import Warehouse, part_of

# Last month whose features a nightly update writes; projections reach further.
DEFAULT_END = "2026-11-30"


def core_series(panels: DataFrame) -> DataFrame:
    """(panel, series_id): the eighteen core series of each panel."""
    return panels.select("panel").distinct().select(
        "panel", F.explode(F.array(*map(F.lit, schemas.CORE_SERIES))).alias("series_id"))


def fetch_and_sync(spark: SparkSession, series: DataFrame, fetch: Callable[[DataFrame], DataFrame],
                   run_ts: up.RunTs = DEFAULT_RUN_TS, store: str | None = None, start: str = "1945-01-01",
                   n_buckets: int | None = None) -> DataFrame:
    """Request ``series``, land the responses, sync them and report each series.

    ``fetch`` turns requests into responses, for example
    ``lambda r: fetch_responses(r, HttpTransport(url, key))``.  Its output is
    written before anything is parsed, so no request is sent twice.  A series
    that nothing answers is reported as ``http_error``.  The store may be empty
    or hold what earlier runs wrote.
    """
    root = store or new_job_dir(spark, "fetch")
    wanted = series.select("panel", "series_id").distinct()
    end = None if run_ts is None else str(run_ts)[:10]
    landed = reliable_checkpoint(fetch(series_requests(wanted, start, end)).select(*schemas.PAYLOADS.fieldNames()), "landed")
    report = sy.sync_series(spark, landed, root, f"{root}/quarantine.parquet", run_ts, n_buckets=n_buckets)
    return wanted.join(report, ["panel", "series_id"], "left").select(
        "panel", "series_id", F.coalesce("rows_fetched", F.lit(0).cast("long")).alias("rows_fetched"),
        F.coalesce("status", F.lit("http_error")).alias("status"))


def nightly_update(spark: SparkSession, tables_dir: str, run_ts: up.RunTs = DEFAULT_RUN_TS, end: str = DEFAULT_END,
                   store: str | None = None, n_buckets: int | None = None) -> DataFrame:
    """Sync the landed responses, refresh the recent features and report per panel what changed.

    A new store starts from the tables in ``tables_dir``.  No feature month
    after ``end`` is written, so projections don't move the next run's window.
    """
    given, root = Warehouse(tables_dir), store or new_job_dir(spark, "nightly")
    kept = Warehouse(root)
    payloads = given.read(spark, "api_payloads")
    validated = reliable_checkpoint(pl.validate(payloads), "validated_responses")
    batch = reliable_checkpoint(sy.observation_batch(validated), "observations")
    exists = up.table_exists(spark, kept.path("macro_observations"))
    before = up.observations_near(spark, root, batch) if exists else given.observations(spark)
    changes = reliable_checkpoint(
        mg.revision_report(before, batch).groupBy("panel").agg(
            F.count_if(F.col("change") == "new").alias("observations_new"),
            F.count_if(F.col("change") != "new").alias("observations_changed")), "changes")
    sy.apply_responses(spark, payloads, validated, root, f"{root}/quarantine.parquet", run_ts,
                       given.read(spark, "series_catalog"), given.observations(spark), n_buckets)
    stored = given.read(spark, "feature_store")
    recent = reliable_checkpoint(up.recent_features(spark, kept.observations(spark), root, stored)
                                 .where(F.col("month") <= F.lit(end).cast("date")), "recent_features")
    features = up.upsert(spark, root, "feature_store", recent, run_ts, base=stored)

    ok = F.col("status") == "ok"
    series = sy.sync_report(validated).groupBy("panel").agg(
        F.count_if(ok).alias("series_ok"), F.count_if(~ok).alias("series_failed"))
    upserted = recent.groupBy("panel").agg(F.count("*").alias("features_upserted"))
    latest = features.groupBy("panel").agg(F.max("month").alias("latest_month"))
    others = [kept.read(spark, t).select("panel").distinct() for t in ("series_catalog", "macro_observations")]
    report = reduce(lambda a, b: a.join(b, "panel", "full"), [series, changes, upserted, latest, *others])
    counts = ["series_ok", "series_failed", "observations_new", "observations_changed", "features_upserted"]
    return report.na.fill(0, counts).select("panel", *counts, "latest_month")


def repair_store(spark: SparkSession, tables_dir: str, store: str | None = None,
                 n_buckets: int | None = None) -> DataFrame:
    """Write the stored tables anew so that keys, foreign key and text limits hold; account for every row.

    Rows that are not kept go to ``rejected/<table>.parquet`` of the new store
    with their outcome and number.  The tables in ``tables_dir`` stay as they are.
    """
    given, root = Warehouse(tables_dir), store or new_job_dir(spark, "repair")
    reports, catalog = [], None
    for name, key, order in (("series_catalog", mg.CATALOG_KEY, ["created_at"]),
                             ("macro_observations", mg.OBSERVATION_KEY, ["created_at"]),
                             ("feature_store", mg.FEATURE_KEY, ["updated_at", "created_at"])):
        rows = given.read(spark, name)
        latest = mg.order_of(rows.columns, key, order)
        graded = reliable_checkpoint(grade_rows(name, rows, latest, catalog if name == "macro_observations" else None), name)
        kept = graded.where("outcome = 'kept'").select(*rows.columns)
        write_bucketed(kept, Warehouse(root).path(name), name, key, part=part_of(name, n_buckets))
        graded.where("outcome <> 'kept'").write.mode("overwrite").parquet(f"{root}/rejected/{name}.parquet")
        reports.append(graded.groupBy(F.lit(name).alias("table_name"), "outcome").agg(F.sum("n").alias("n")))
        catalog = kept if name == "series_catalog" else catalog
    return reduce(DataFrame.unionByName, reports)
