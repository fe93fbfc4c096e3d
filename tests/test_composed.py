"""Jobs without a single reference query, checked against brute force or composed SQL."""

import json
import os

import duckdb
import pandas as pd
import pytest

from panelcast.plans import ingest
from panelcast.sources import payloads as pl
from panelcast.sources.http_fetch import FileTransport, fetch_responses
from tests.conftest import data_root, duck, tables_dir


def _folders():
    return [n for n in ["sf0.001", "odd"] if os.path.isdir(os.path.join(data_root(), n))]


def _decode_in_python(body: str, endpoint: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return None, None
    if not isinstance(doc, dict):
        return None, None
    if endpoint == "series":
        items = doc.get("seriess")
        if items is None:
            return None, None
        return [tuple(i.get(k) for k in ("id", "title", "frequency", "units")) for i in items], None
    items = doc.get("observations")
    if items is None:
        return None, None
    return None, [(i.get("date"), i.get("value")) for i in items]


@pytest.mark.parametrize("folder", _folders())
def test_decode_matches_python_json(spark, folder):
    path = os.path.join(data_root(), folder)
    raw = spark.read.parquet(f"{path}/api_payloads.parquet").toPandas().drop_duplicates("response_id")
    got = {r["response_id"]: r for r in ingest.decode_payloads(spark, path).collect()}
    assert len(got) == len(raw)
    for row in raw.itertuples():
        seriess, observations = _decode_in_python(row.body, row.endpoint)
        mine = got[row.response_id]
        mine_s = None if mine["seriess"] is None else [tuple(x) for x in mine["seriess"]]
        mine_o = None if mine["observations"] is None else [tuple(x) for x in mine["observations"]]
        assert mine_s == seriess and mine_o == observations, row.response_id


def _with_tables(folder: str, **replaced) -> duckdb.DuckDBPyConnection:
    con = duck(folder)
    for name, frame in replaced.items():
        con.register(f"{name}_df", frame)
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_df")
    return con


def test_fetch_round_trips_saved_responses(spark, tmp_path):
    payloads = spark.read.parquet(f"{tables_dir()}/api_payloads.parquet")
    used = pl.used_responses(payloads).toPandas()
    transport = FileTransport(str(tmp_path))
    for row in used.itertuples():
        target = transport.path(row.panel, row.series_id, row.endpoint)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(row.body)
    requests = spark.createDataFrame(
        used[["panel", "series_id", "endpoint"]].assign(observation_start=None, observation_end=None),
        "panel string, series_id string, endpoint string, observation_start date, observation_end date")
    extra = spark.createDataFrame([("P", "MISSING", "series", None, None)], requests.schema)
    landed = fetch_responses(requests.unionByName(extra), transport, partitions=3).toPandas()
    assert len(landed) == len(used) + 1
    merged = landed.merge(used, on=["panel", "series_id", "endpoint"], suffixes=("", "_saved"))
    assert (merged["body"] == merged["body_saved"]).all() and (merged["http_status"] == 200).all()
    missing = landed[landed.series_id == "MISSING"]
    assert list(missing["http_status"]) == [404]
    assert pd.Series(landed["response_id"]).is_unique
