"""Store-writing jobs over a folder of tables.

Each job reads its inputs from ``tables_dir`` and writes into a fresh store
folder under the session's shared checkpoint folder (or ``store`` when
given), so the input tables are never modified.  A new store starts from the
tables in ``tables_dir``; a run on an existing one builds on what it holds.  ``run_ts`` is the time
stamped on inserted and updated rows; it defaults to a fixed instant so a
rerun writes identical tables, and production runs pass the actual time.
``n_buckets`` divides the observations of a new store; raise it with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.operators import features as feat
from panelcast.plans import sync as sy
from panelcast.plans import upserts as up
from panelcast.plans import views
from panelcast.session import reliable_checkpoint
from panelcast.sources import payloads as pl
from panelcast.sources.store import new_job_dir
from panelcast.sources.tables import read_table
from panelcast.sources.warehouse import Warehouse

# Fixed default run time of the writing jobs (the day after the data ends).
DEFAULT_RUN_TS = "2026-12-01T00:00:00Z"
# First month of the feature batch merged by ``upsert_features``.
FEATURE_BATCH_START = "2025-01-01"


def _store(spark: SparkSession, store: str | None, name: str) -> str:
    return store or new_job_dir(spark, name)


def upsert_series(spark: SparkSession, tables_dir: str, run_ts: up.RunTs = DEFAULT_RUN_TS,
                  store: str | None = None) -> DataFrame:
    """Merge the parsed metadata of the landed responses into the catalog."""
    wh = Warehouse(tables_dir)
    latest = ["fetched_at", "response_id"]
    batch = sy.one_per_catalog_id(
        pl.parse_series_metadata(wh.read(spark, "api_payloads"), latest), latest)
    return up.upsert(spark, _store(spark, store, "upsert_series"), "series_catalog", batch, run_ts,
                     base=wh.read(spark, "series_catalog"))


def upsert_observations(spark: SparkSession, tables_dir: str, run_ts: up.RunTs = DEFAULT_RUN_TS,
                        store: str | None = None, n_buckets: int | None = None) -> DataFrame:
    """Merge the parsed observations of every applicable series into the observation table."""
    wh = Warehouse(tables_dir)
    validated = reliable_checkpoint(pl.validate(wh.read(spark, "api_payloads")), "validated_responses")
    return up.upsert(spark, _store(spark, store, "upsert_observations"), "macro_observations",
                     sy.observation_batch(validated), run_ts, base=wh.observations(spark), n_buckets=n_buckets)


def revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations the landed responses would change: revised, turned missing, restored or new."""
    from panelcast.operators.merge import revision_report as report

    wh = Warehouse(tables_dir)
    validated = reliable_checkpoint(pl.validate(wh.read(spark, "api_payloads")), "validated_responses")
    return report(wh.observations(spark), reliable_checkpoint(sy.observation_batch(validated), "observations"))


def upsert_features(spark: SparkSession, tables_dir: str, run_ts: up.RunTs = DEFAULT_RUN_TS,
                    store: str | None = None, start: str = FEATURE_BATCH_START) -> DataFrame:
    """Merge the computed features of months from ``start`` on into the feature table."""
    wh = Warehouse(tables_dir)
    batch = feat.macro_features(wh.observations(spark)).where(F.col("month") >= F.lit(start).cast("date"))
    return up.upsert(spark, _store(spark, store, "upsert_features"), "feature_store", batch, run_ts,
                     base=wh.read(spark, "feature_store"))


def refresh_features_full(spark: SparkSession, tables_dir: str, run_ts: up.RunTs = DEFAULT_RUN_TS,
                          store: str | None = None) -> DataFrame:
    """Recompute every month of every panel and upsert all of them."""
    wh = Warehouse(tables_dir)
    return up.refresh_features(spark, wh.observations(spark), _store(spark, store, "refresh_full"), run_ts,
                               full_refresh=True, base=wh.read(spark, "feature_store"))


def refresh_features_incremental(spark: SparkSession, tables_dir: str, run_ts: up.RunTs = DEFAULT_RUN_TS,
                                 store: str | None = None, full_refresh: bool = False) -> DataFrame:
    """Upsert the months from twelve before each panel's latest stored month."""
    wh = Warehouse(tables_dir)
    return up.refresh_features(spark, wh.observations(spark), _store(spark, store, "refresh_incremental"),
                               run_ts, full_refresh=full_refresh, base=wh.read(spark, "feature_store"))


def payload_quarantine(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Series whose landed responses cannot be applied, with the failing responses set aside."""
    payloads = Warehouse(tables_dir).read(spark, "api_payloads")
    validated = reliable_checkpoint(pl.validate(payloads), "validated_responses")
    folder = f"{_store(spark, store, 'quarantine')}/quarantine.parquet"
    sy.quarantine(pl.quarantined_responses(payloads, validated, include_applied=True), folder)
    return pl.payload_quarantine(validated)


def sync_series(spark: SparkSession, tables_dir: str, run_ts: up.RunTs = DEFAULT_RUN_TS,
                store: str | None = None, n_buckets: int | None = None) -> DataFrame:
    """Apply the landed responses to the catalog and observations; report per requested series."""
    wh = Warehouse(tables_dir)
    root = _store(spark, store, "sync")
    return sy.sync_series(spark, wh.read(spark, "api_payloads"), root, f"{root}/quarantine.parquet", run_ts,
                          base_catalog=wh.read(spark, "series_catalog"),
                          base_observations=wh.observations(spark), n_buckets=n_buckets)


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the feature table if absent and register the long, wide and feature views."""
    wh = Warehouse(tables_dir)
    path = wh.path("feature_store")
    if not up.table_exists(spark, path):
        spark.createDataFrame([], schemas.FEATURES).write.mode("ignore").parquet(path)
    obs = wh.observations(spark)
    registered = {
        "monthly_long": views.align.monthly_long(obs),
        "monthly_wide": views.align.monthly_wide(obs),
        "monthly_features": views.research_view(obs, read_table(spark, path, "feature_store")),
    }
    for name, df in registered.items():
        df.createOrReplaceTempView(name)
    rows = [(name, len(spark.table(name).columns)) for name in registered]
    return spark.createDataFrame(rows, "view_name string, n_columns int")


def export_features_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the research feature view as CSV with a header and return what reads back."""
    view = views.research_features_view(spark, tables_dir)
    folder = out_dir or f"{new_job_dir(spark, 'export')}/features_csv"
    # Spark writes doubles in a form that parses back to the same double.
    text = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
    view.write.mode("overwrite").options(**text).csv(folder)
    return spark.read.schema(view.schema).options(multiLine=True, **text).csv(folder)


def build_research_dataset(spark: SparkSession, tables_dir: str, run_ts: up.RunTs = DEFAULT_RUN_TS,
                           store: str | None = None) -> DataFrame:
    """Sync, publish the views, fully refresh the features, and return the feature view."""
    wh = Warehouse(tables_dir)
    root = _store(spark, store, "research")
    sy.sync_series(spark, wh.read(spark, "api_payloads"), root, f"{root}/quarantine.parquet", run_ts,
                   base_catalog=wh.read(spark, "series_catalog"), base_observations=wh.observations(spark))
    new = Warehouse(root)
    up.refresh_features(spark, new.observations(spark), root, run_ts, full_refresh=True,
                        base=wh.read(spark, "feature_store"))
    publish_views(spark, root)
    return spark.table("monthly_features")
