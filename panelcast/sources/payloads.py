"""Landed API responses: decoding, choosing the response to apply, validation and parsing.

A sync run lands one row per HTTP response (``api_payloads``): the request
(panel, series id, endpoint, date range), the fetch time, the status and
the raw JSON body.  Metadata responses carry a ``seriess`` array and
observation responses an ``observations`` array.

For every (panel, series_id, endpoint) the response applied is the
status-200 response fetched last; copies of a response (same
``response_id``) count once.  Bodies are parsed once, in the JVM, with
``from_json`` and a corrupt-record column that tells bad JSON from an
absent array.  Per-response checks (bad dates, repeated dates) are
higher-order array functions, so they need no shuffle.

Validation order for a requested series, first match wins:
``http_error`` (no status-200 response for one of the two endpoints),
``bad_json``, ``no_metadata`` (empty or absent ``seriess``), ``bad_date``
(an observation date that is not a real YYYY-MM-DD date),
``duplicate_date`` (a date twice in the response), then ``id_mismatch``
(the first ``seriess`` id differs from the request), which is reported but
does not stop the sync.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import schemas
from panelcast.functions.expressions import plain_number, strict_date
from panelcast.functions.joins import broadcast_if_small

METADATA = "series"
OBSERVATIONS = "series/observations"
CORRUPT = "_corrupt"
_BODY_WITH_CORRUPT = T.StructType(schemas.PAYLOAD_BODY.fields + [T.StructField(CORRUPT, T.StringType())])


def parse_body(body: Column) -> Column:
    """Decode a body into (seriess, observations, _corrupt); NULL or a set ``_corrupt`` means bad JSON.

    ``from_json`` alone accepts single quotes and text after the object, so
    the body must also be the only element of a strictly parsed array.
    """
    strict = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    alone = strict.isNotNull() & F.try_variant_get(strict, "$[1]", "variant").isNull()
    return F.when(alone, F.from_json(body, _BODY_WITH_CORRUPT, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}))


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """One row per response_id with its body decoded into typed arrays.

    Metadata responses fill ``seriess``, observation responses fill
    ``observations``; a body that is not valid JSON gives NULL for both.
    """
    distinct = payloads.dropDuplicates(["response_id"])
    j = parse_body(F.col("body"))
    valid = j[CORRUPT].isNull() & j.isNotNull()
    return distinct.select(
        "response_id", "panel", "series_id", "endpoint", "fetched_at", "http_status",
        F.when(valid & (F.col("endpoint") == METADATA), j["seriess"]).alias("seriess"),
        F.when(valid & (F.col("endpoint") == OBSERVATIONS), j["observations"]).alias("observations"),
    )


def used_responses(payloads: DataFrame) -> DataFrame:
    """Per (panel, series_id, endpoint), the status-200 response fetched last.

    ``max_by`` keeps only the winning body per key, in the partial aggregate
    as well, so each body crosses the shuffle at most once.
    """
    ok = payloads.where(F.col("http_status") == 200)
    win = F.max_by(F.struct("response_id", "fetched_at", "body"), F.struct("fetched_at", "response_id"))
    return (
        ok.groupBy("panel", "series_id", "endpoint").agg(win.alias("r"))
        .select("panel", "series_id", "endpoint", "r.response_id", "r.fetched_at", "r.body")
    )


def checked_responses(used: DataFrame) -> DataFrame:
    """Decode applied responses and add their per-response checks (no shuffle)."""
    j = parse_body(F.col("body"))
    obs = j["observations"]
    dates = F.transform(obs, lambda x: x["date"])
    return used.select(
        "panel", "series_id", "endpoint", "response_id", "fetched_at",
        (j.isNull() | j[CORRUPT].isNotNull()).alias("bad_json"),
        F.get(j["seriess"], 0).alias("item"),
        obs.alias("observations"),
        F.coalesce(~F.forall(obs, lambda x: strict_date(x["date"]).isNotNull()), F.lit(False)).alias("bad_date"),
        F.coalesce(obs.isNotNull() & (F.size(F.array_distinct(dates)) < F.size(dates)),
                   F.lit(False)).alias("duplicate_date"),
    )



def validate_checked(requested: DataFrame, checked: DataFrame) -> DataFrame:
    """Validation of every requested (panel, series_id) from its checked applied responses."""
    meta = checked.where(F.col("endpoint") == METADATA).select(
        "panel", "series_id", F.col("response_id").alias("meta_response_id"),
        F.col("fetched_at").alias("meta_fetched_at"),
        F.col("bad_json").alias("meta_bad_json"), "item")
    obs = checked.where(F.col("endpoint") == OBSERVATIONS).select(
        "panel", "series_id", F.col("response_id").alias("obs_response_id"),
        F.col("fetched_at").alias("obs_fetched_at"),
        F.col("bad_json").alias("obs_bad_json"), "observations", "bad_date", "duplicate_date")
    joined = requested.join(meta, ["panel", "series_id"], "left").join(obs, ["panel", "series_id"], "left")
    reason = (
        F.when(F.col("meta_response_id").isNull() | F.col("obs_response_id").isNull(), "http_error")
        .when(F.col("meta_bad_json") | F.col("obs_bad_json"), "bad_json")
        .when(F.col("item").isNull(), "no_metadata")
        .when(F.col("bad_date"), "bad_date")
        .when(F.col("duplicate_date"), "duplicate_date")
        .when(~F.col("item.id").eqNullSafe(F.col("series_id")), "id_mismatch")
    )
    return joined.withColumn("reason", reason).withColumn(
        "apply", F.col("reason").isNull() | (F.col("reason") == "id_mismatch"))


def validate(payloads: DataFrame) -> DataFrame:
    """One row per requested (panel, series_id) with its applied responses and ``reason``.

    ``reason`` is NULL when both responses can be applied; ``apply`` tells
    whether the sync applies the series (true for ``id_mismatch``).
    """
    requested = payloads.select("panel", "series_id").distinct()
    return validate_checked(requested, checked_responses(used_responses(payloads)))


def payload_quarantine(validated: DataFrame) -> DataFrame:
    """Requested series that fail validation, with the first reason that applies."""
    return validated.where(F.col("reason").isNotNull()).select("panel", "series_id", "reason")


def quarantined_responses(payloads: DataFrame, validated: DataFrame,
                          include_applied: bool = False) -> DataFrame:
    """The landed responses of every failing series, tagged with the reason.

    Series that are still applied (``id_mismatch``) are included only when
    ``include_applied`` is set.
    """
    failing = validated.where(F.col("reason").isNotNull())
    if not include_applied:
        failing = failing.where(~F.col("apply"))
    failing = broadcast_if_small(failing.select("panel", "series_id", "reason"))
    return payloads.dropDuplicates(["response_id"]).join(failing, ["panel", "series_id"])


def metadata_rows(checked_meta: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Catalog rows from decoded metadata: first ``seriess`` item, title falling back to the id."""
    item = F.col("item")
    return checked_meta.where(item.isNotNull()).select(
        "panel", "series_id", *(extra or []),
        item["id"].alias("catalog_id"),
        F.coalesce(F.nullif(item["title"], F.lit("")), item["id"]).alias("title"),
        item["frequency"].alias("frequency"),
        item["units"].alias("units"),
        F.lit(schemas.CATALOG_SOURCE).alias("source"),
    )


def parse_series_metadata(payloads: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One catalog row per (panel, requested series) with a usable metadata response."""
    checked = checked_responses(used_responses(payloads.where(F.col("endpoint") == METADATA)))
    return metadata_rows(checked.where(~F.col("bad_json")), extra)


def observation_rows(checked_obs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed (panel, series_id, date, value) rows from decoded observation arrays."""
    more = extra or []
    return checked_obs.select("panel", "series_id", *more, F.inline("observations")).select(
        "panel", "series_id", *more, strict_date(F.col("date")).alias("date"),
        plain_number(F.col("value")).alias("value"))


def parse_observations(payloads: DataFrame) -> DataFrame:
    """Observation rows of every applied response whose JSON and dates are sound."""
    checked = checked_responses(used_responses(payloads.where(F.col("endpoint") == OBSERVATIONS)))
    return observation_rows(checked.where(~F.col("bad_json") & ~F.col("bad_date")))
