"""Applying landed API responses to the catalog and observation tables.

The sync validates every requested series (see ``sources.payloads``),
upserts the catalog rows of the applicable series first and their
observations second, sets the responses of failed series aside in a
quarantine folder, and reports one row per requested series.  The decoded
responses are checkpointed once, so the bodies are parsed a single time
however many outputs read them, and a lost executor recomputes from the
checkpoint rather than from the raw bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.plans.upserts import RunTs, upsert
from panelcast.session import reliable_checkpoint
from panelcast.sources import payloads as pl
from panelcast.sources.store import read_raw


def one_per_catalog_id(rows: DataFrame, latest: list[str]) -> DataFrame:
    """Catalog rows keyed by the id the response gives, one per (panel, id).

    Should several requests of a panel return the same id, the response that
    is greatest in the columns ``latest`` (when it was fetched, then its id)
    counts.  The window holds the rows of one id, at most the number of
    requests that returned it.
    """
    w = Window.partitionBy("panel", "catalog_id").orderBy(*[F.col(c).desc() for c in latest])
    return (rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("panel", F.col("catalog_id").alias("series_id"), "title", "frequency", "units", "source"))


# What tells the later of two metadata responses in validated rows.
LATEST_METADATA = ["meta_fetched_at", "meta_response_id"]


def catalog_batch(validated: DataFrame) -> DataFrame:
    """Catalog rows of the applied series, one per catalog id."""
    return one_per_catalog_id(pl.metadata_rows(validated.where(F.col("apply")), extra=LATEST_METADATA), LATEST_METADATA)


def observation_batch(validated: DataFrame) -> DataFrame:
    """Observation rows of the applied series, keyed by the requested id."""
    return pl.observation_rows(validated.where(F.col("apply")))


def sync_report(validated: DataFrame) -> DataFrame:
    """One row per requested series: observations in the applied response and the status."""
    return validated.select(
        "panel", "series_id",
        F.when(F.col("observations").isNull(), F.lit(0)).otherwise(F.size("observations"))
        .cast("bigint").alias("rows_fetched"),
        F.when(F.col("apply"), F.lit("ok")).otherwise(F.col("reason")).alias("status"),
    )


def sync_series(spark: SparkSession, payloads: DataFrame, store: str, quarantine_path: str,
                run_ts: RunTs = None, base_catalog: DataFrame | None = None,
                base_observations: DataFrame | None = None, n_buckets: int | None = None) -> DataFrame:
    """Validate, quarantine, upsert catalog then observations, and report per series."""
    validated = reliable_checkpoint(pl.validate(payloads), "validated_responses")
    apply_responses(spark, payloads, validated, store, quarantine_path, run_ts, base_catalog, base_observations,
                    n_buckets)
    return sync_report(validated)


def quarantine(responses: DataFrame, path: str) -> None:
    """Add the responses that the quarantine at ``path`` doesn't hold yet; what earlier runs set aside stays."""
    held = read_raw(responses.sparkSession, path)
    if held is not None:
        responses = responses.join(held.select("response_id"), "response_id", "left_anti").select(*responses.columns)
    responses.write.mode("append").parquet(path)


def apply_responses(spark: SparkSession, payloads: DataFrame, validated: DataFrame, store: str, quarantine_path: str,
                    run_ts: RunTs = None, base_catalog: DataFrame | None = None,
                    base_observations: DataFrame | None = None, n_buckets: int | None = None) -> None:
    """Quarantine the responses of failed series, then upsert the catalog, then the observations."""
    quarantine(pl.quarantined_responses(payloads, validated), quarantine_path)
    upsert(spark, store, "series_catalog", catalog_batch(validated), run_ts, base=base_catalog)
    upsert(spark, store, "macro_observations", observation_batch(validated), run_ts,
           base=base_observations, n_buckets=n_buckets)
