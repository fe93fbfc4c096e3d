"""Upserts as DataFrame merges.

A merge is a full outer join of the stored rows with the batch on the
key.  Presence is tested explicitly: a batch row replaces the listed
columns even with NULL, which ``coalesce(new, old)`` would get wrong.
``created_at`` survives an update and is the run time for a new key;
``updated_at``, where the table has one, moves to the run time on every
key in the batch, changed or not.  Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.functions.expressions import latest_row_order, prefer_latest
from panelcast.functions.joins import broadcast_if_small


class DuplicateKeyError(ValueError):
    """A batch holds the same key more than once."""


def run_timestamp(run_ts: str | dt.datetime | None) -> "F.Column":
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


def assert_unique(batch: DataFrame, key: list[str], part: "F.Column | None" = None) -> tuple[int, list]:
    """Raise when a key repeats in the batch; return the number of keys and the distinct values of ``part``.

    ``part`` is computed from the key and has few values.  One aggregation
    job answers all questions.
    """
    parts = F.collect_set(F.lit(None).cast("string") if part is None else part)
    stats = batch.groupBy(*key).count().agg(
        F.count(F.lit(1)).alias("keys"), F.max("count").alias("most"), parts.alias("parts")).collect()[0]
    if stats["most"] is not None and stats["most"] > 1:
        example = batch.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()[0]
        raise DuplicateKeyError(f"batch repeats key {dict(zip(key, example[:len(key)]))}")
    return stats["keys"], sorted(stats["parts"])


def order_of(columns: list[str], key: list[str], order: list[str]) -> "F.Column":
    """The order among the rows of a key: by ``order``, then by the other columns so that it never depends on chance."""
    return prefer_latest(order, [c for c in columns if c not in key and c not in order])


def latest_by_key(stored: DataFrame, key: list[str], order: list[str] | "F.Column") -> DataFrame:
    """One stored row per key: the one greatest in ``order`` (copies count once)."""
    rest = [c for c in stored.columns if c not in key]
    rank = order if not isinstance(order, list) else order_of(stored.columns, key, order)
    return (
        stored.groupBy(*key)
        .agg(F.max_by(F.struct(*rest), rank).alias("_r"))
        .select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest])
    )


def merge(stored: DataFrame, batch: DataFrame, key: list[str], set_cols: list[str],
          run_ts: "F.Column", touch_updated: bool = False) -> DataFrame:
    """Stored rows with the batch applied; ``stored`` must already hold one row per key."""
    s = stored.withColumn("_in_s", F.lit(True)).alias("s")
    b = batch.select(*key, *set_cols).withColumn("_in_b", F.lit(True)).alias("b")
    j = s.join(b, key, "full")
    in_b = F.col("b._in_b").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    out = [F.col(k) for k in key]
    for c in stored.columns:
        if c in key:
            continue
        if c in set_cols:
            out.append(F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        elif c == "created_at":
            out.append(F.when(in_s, F.col("s.created_at")).otherwise(run_ts).alias(c))
        elif c == "updated_at" and touch_updated:
            out.append(F.when(in_b, run_ts).otherwise(F.col("s.updated_at")).alias(c))
        else:
            out.append(F.col(f"s.{c}").alias(c))
    return j.select(*out)


OBSERVATION_KEY = ["panel", "series_id", "date"]
CATALOG_KEY = ["panel", "series_id"]
FEATURE_KEY = ["panel", "month"]


def latest_observations(stored: DataFrame) -> DataFrame:
    return latest_by_key(stored, OBSERVATION_KEY, latest_row_order("created_at"))


def latest_catalog(stored: DataFrame) -> DataFrame:
    return latest_by_key(stored, CATALOG_KEY, ["created_at"])


def latest_features(stored: DataFrame) -> DataFrame:
    return latest_by_key(stored, FEATURE_KEY, ["updated_at", "created_at"])


def merge_observations(stored: DataFrame, batch: DataFrame, run_ts: "F.Column") -> DataFrame:
    """Observations with the batch values applied; stored NaN is NULL, latest created_at wins."""
    return merge(latest_observations(stored), batch, OBSERVATION_KEY, ["value"], run_ts).select(*schemas.OBSERVATIONS.fieldNames())


def merge_catalog(stored: DataFrame, batch: DataFrame, run_ts: "F.Column") -> DataFrame:
    """Catalog with title, frequency, units and source replaced for batch keys."""
    return merge(latest_catalog(stored), batch, CATALOG_KEY, ["title", "frequency", "units", "source"], run_ts) \
        .select(*schemas.CATALOG.fieldNames())


def merge_features(stored: DataFrame, batch: DataFrame, run_ts: "F.Column") -> DataFrame:
    """Feature table with all eight features and ``updated_at`` replaced for batch months."""
    return merge(latest_features(stored), batch, FEATURE_KEY, schemas.FEATURE_COLUMNS, run_ts, touch_updated=True) \
        .select(*schemas.FEATURES.fieldNames())


def revision_report(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch observations that change the stored table, with the old and new value.

    ``change`` is ``revised`` (both values present and different), ``missing``
    (a stored value turns NULL), ``restored`` (a stored NULL gets a value) or
    ``new`` (a key not stored yet).  Unchanged keys are left out.  Stored rows
    are first reduced to one per key, as the upsert does; those of other series
    and of dates outside a series' batch are left out before that.
    """
    spans = batch.groupBy("panel", "series_id").agg(F.min("date").alias("_from"), F.max("date").alias("_to"))
    stored = (stored.join(broadcast_if_small(spans), ["panel", "series_id"])
              .where(F.col("date").between(F.col("_from"), F.col("_to"))).select(*stored.columns))
    current = latest_observations(stored).select(
        *OBSERVATION_KEY, F.col("value").alias("old_value"), F.lit(True).alias("_stored"))
    joined = batch.select(*OBSERVATION_KEY, F.col("value").alias("new_value")) \
        .join(current, OBSERVATION_KEY, "left")
    old, new = F.col("old_value"), F.col("new_value")
    change = (
        F.when(F.col("_stored").isNull(), F.lit("new"))
        .when(old.isNotNull() & new.isNull(), F.lit("missing"))
        .when(old.isNull() & new.isNotNull(), F.lit("restored"))
        .when(old != new, F.lit("revised"))
    )
    return joined.select(*OBSERVATION_KEY, "old_value", "new_value", change.alias("change")) \
        .where(F.col("change").isNotNull())
