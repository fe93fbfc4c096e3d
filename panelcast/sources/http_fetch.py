"""Fetching series metadata and observations from the remote HTTP service.

Requests are a DataFrame (panel, series_id, endpoint, observation_start,
observation_end).  They are spread over ``partitions`` tasks and fetched
with ``mapInPandas``, so the number of concurrent connections is the number
of tasks and no request list passes through the driver.  Each response is
landed as one row of the ``api_payloads`` schema; an HTTP error is landed
with its status instead of failing the job, and the sync's validation
decides later what can be applied.

The transport is replaceable: ``HttpTransport`` talks to the service,
``FileTransport`` serves responses saved as files (for replays and tests).
"""

from __future__ import annotations

import contextlib
import datetime as dt
import http.client
import json
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.session import ship_library

PLACEHOLDER_KEYS = {"", "your_api_key_here"}
LANDED = ("panel string, series_id string, endpoint string, observation_start date, "
          "observation_end date, fetched_at timestamp, http_status int, body string")


@dataclass(frozen=True)
class HttpTransport:
    """GET ``{base_url}/{endpoint}`` with the API key and JSON output requested."""

    base_url: str
    api_key: str
    timeout: float = 30.0

    def __post_init__(self):
        if not self.api_key or self.api_key in PLACEHOLDER_KEYS:
            raise ValueError("the API key is missing or still the placeholder value")

    def get(self, endpoint: str, params: dict) -> tuple[int, str]:
        known = {k: v for k, v in params.items() if k != "panel"}  # the service knows series, not panels
        query = urllib.parse.urlencode({"api_key": self.api_key, "file_type": "json", **known})
        url = f"{self.base_url.rstrip('/')}/{endpoint}?{query}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            with contextlib.suppress(OSError, http.client.HTTPException):  # the status counts, whatever became of the body
                return err.code, err.read().decode("utf-8", "replace")
            return err.code, json.dumps({"error_message": str(err)})
        except (OSError, http.client.HTTPException) as err:
            # A timeout, no connection or a body cut off; the sync reports the series as failed.
            return 0, json.dumps({"error_message": f"{type(err).__name__}: {err}"})


@dataclass(frozen=True)
class FileTransport:
    """Serve ``{root}/{panel}/{series_id}/{endpoint with '/' as '_'}.json``; absent files are 404."""

    root: str

    def path(self, panel: str, series_id: str, endpoint: str) -> str:
        return os.path.join(self.root, panel, series_id, endpoint.replace("/", "_") + ".json")

    def get(self, endpoint: str, params: dict) -> tuple[int, str]:
        path = self.path(params["panel"], params["series_id"], endpoint)
        if not os.path.exists(path):
            return 404, json.dumps({"error_code": 404, "error_message": "not found"})
        with open(path, encoding="utf-8") as fh:
            return 200, fh.read()


def _params(row) -> dict:
    params = {"series_id": row.series_id, "panel": row.panel}
    if row.endpoint == "series/observations":
        if pd.notna(row.observation_start):
            params["observation_start"] = str(row.observation_start)[:10]
        if pd.notna(row.observation_end):
            params["observation_end"] = str(row.observation_end)[:10]
    return params


def _fetcher(transport):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                status, body = transport.get(row.endpoint, _params(row))
                out.append((row.panel, row.series_id, row.endpoint, row.observation_start,
                            row.observation_end, dt.datetime.now(dt.timezone.utc), status, body))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in LANDED.split(", ")])
    return fetch


def fetch_responses(requests: DataFrame, transport, partitions: int = 8) -> DataFrame:
    """Fetch every request and return the landed responses (``api_payloads`` schema)."""
    ship_library(requests.sparkSession)
    landed = (requests.select("panel", "series_id", "endpoint", "observation_start", "observation_end")
              .repartition(partitions, "panel", "series_id")
              .mapInPandas(_fetcher(transport), LANDED))
    rid = F.xxhash64("panel", "series_id", "endpoint", "fetched_at")
    return landed.select(rid.alias("response_id"), *[c for c in schemas.PAYLOADS.fieldNames() if c != "response_id"])


def series_requests(series: DataFrame, start: str = "1945-01-01", end: str | None = None) -> DataFrame:
    """Two requests per (panel, series_id): its metadata and its observations in the range."""
    end_col = F.current_date() if end is None else F.lit(end).cast("date")
    endpoints = F.explode(F.array(F.lit("series"), F.lit("series/observations"))).alias("endpoint")
    req = series.select("panel", "series_id").distinct().select("panel", "series_id", endpoints)
    obs = F.col("endpoint") == "series/observations"
    return req.select("panel", "series_id", "endpoint",
                      F.when(obs, F.lit(start).cast("date")).alias("observation_start"),
                      F.when(obs, end_col).alias("observation_end"))
