"""Stores that outlive one run, and calendars with long gaps."""

import datetime as dt
import http.client
import io
import json
import urllib.request

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.operators import extract
from panelcast.operators import features as feat
from panelcast.plans import maintenance, upserts, views, writes
from panelcast.sources import payloads as pl
from panelcast.sources.http_fetch import HttpTransport
from tests.conftest import tables_dir
from tests.frames import T0, d, observations


def _responses(spark, day, value, status=200, title="Rate"):
    """Made-up responses of one series: its metadata and one observation."""
    bodies = {"series": {"seriess": [{"id": "DGS10", "title": title, "frequency": "Daily", "units": "%"}]},
              "series/observations": {"observations": [{"date": day, "value": value}]}}
    rows = [(i, "P", "DGS10", e, None, None, T0, status, json.dumps(b)) for i, (e, b) in enumerate(bodies.items())]
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def _folder(spark, path, responses, obs):
    responses.write.mode("overwrite").parquet(f"{path}/api_payloads.parquet")
    obs.write.mode("overwrite").parquet(f"{path}/macro_observations.parquet")
    spark.createDataFrame([], schemas.CATALOG).write.mode("overwrite").parquet(f"{path}/series_catalog.parquet")
    spark.createDataFrame([], schemas.FEATURES).write.mode("overwrite").parquet(f"{path}/feature_store.parquet")
    return str(path)


def test_a_second_sync_keeps_what_the_first_wrote(spark, tmp_path):
    store, old = str(tmp_path / "store"), observations(spark, [("DGS2", "2019-01-01", 1.0)])
    first = _folder(spark, tmp_path / "a", _responses(spark, "2020-01-01", "1.5"), old)
    second = _folder(spark, tmp_path / "b", _responses(spark, "2020-02-01", "2.5"), old)
    writes.sync_series(spark, first, "2021-01-01", store)
    writes.sync_series(spark, second, "2022-01-01", store)
    rows = {(r["series_id"], str(r["date"])): r for r in spark.read.parquet(f"{store}/macro_observations.parquet").collect()}
    assert set(rows) == {("DGS2", "2019-01-01"), ("DGS10", "2020-01-01"), ("DGS10", "2020-02-01")}
    catalog = spark.read.parquet(f"{store}/series_catalog.parquet").collect()
    assert [r["created_at"].year for r in catalog] == [2021]


def test_a_failed_fetch_leaves_the_research_view_intact(spark, tmp_path):
    folder = _folder(spark, tmp_path / "a", _responses(spark, "2020-01-01", "1", status=500), observations(spark, [("DGS10", "2019-01-01", 1.0)]))
    assert writes.build_research_dataset(spark, folder, store=str(tmp_path / "store")).count() == 1


def test_incremental_features_cover_gaps_of_any_length(spark, tmp_path):
    obs = observations(spark, [("DGS10", "2022-01-01", 1.0), ("DGS10", "2024-10-01", 2.0), ("TB3MS", "2024-10-01", 1.5)])
    stored = spark.createDataFrame([("P", d("2024-05-01"), *[None] * 8, T0, T0)], schemas.FEATURES)
    n, table = upserts.refresh_features_counted(spark, obs, str(tmp_path), None, base=stored)
    expected = feat.macro_features(obs).where("month >= '2023-05-01'")
    cols = expected.columns
    assert n == expected.count() == 18
    assert table.select(*cols).exceptAll(expected.select(*[F.col(c).cast(table.schema[c].dataType) for c in cols])).count() == 0


def test_observations_are_read_twice_at_most(spark):
    for job in (views.monthly_long, views.monthly_wide, views.macro_features, views.yoy_pct_change, views.asof_carry):
        plan = job(spark, tables_dir())._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") <= 2, job.__name__


# Made up for the test: bodies that a lenient parser would take.
@pytest.mark.parametrize("body", ['{"seriess": []} trailing', "{'seriess': []}", '{"seriess": []}{"seriess": []}', '{"seriess": []}, {}', '{"seriess": NaN}'])
def test_only_valid_json_is_decoded(spark, body):
    row = _responses(spark, "2020-01-01", "1").where("endpoint = 'series'").withColumn("body", F.lit(body))
    assert pl.decode_payloads(row).first()["seriess"] is None
    assert pl.payload_quarantine(pl.validate(row.union(_responses(spark, "2020-01-01", "1").where("response_id = 1")))).first()["reason"] == "bad_json"


def test_numbers_are_plain_and_finite(spark):
    for text, value in (("1.5", 1.5), ("1.5\n", None), ("1e999", None), (" 2 ", 2.0)):
        assert pl.parse_observations(_responses(spark, "2020-01-01", text)).first()["value"] == value


def test_pivot_has_a_column_for_each_series_present(spark):
    assert extract.pivot_raw(observations(spark, [("DGS10", "2020-01-01", 1.0)])).columns == ["panel", "date", "DGS10"]


def test_csv_export_round_trips_text(spark, tmp_path):
    rows = [(name, "DGS10", d("2020-01-01"), 1.0, T0) for name in (" US ", "two\nlines", 'a "quoted", name')]
    folder = _folder(spark, tmp_path / "a", _responses(spark, "2020-01-01", "1"), spark.createDataFrame(rows, schemas.OBSERVATIONS))
    back = writes.export_features_csv(spark, folder, str(tmp_path / "csv"))
    assert {r["panel"] for r in back.collect()} == {r[0] for r in rows}


def test_requests_carry_only_what_the_service_knows(monkeypatch):
    seen = []

    def refuse(url, timeout):
        seen.append(url)
        raise TimeoutError("too slow")

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    status, body = HttpTransport("https://example.org/api", "a-test-key").get("series", {"series_id": "DGS10", "panel": "NAT"})
    assert status == 0 and "too slow" in body and "panel" not in seen[0] and "series_id=DGS10" in seen[0]
    with pytest.raises(ValueError, match="missing"):
        HttpTransport("https://example.org/api", "")


@pytest.mark.parametrize("answer", [http.client.IncompleteRead(b"{"), http.client.BadStatusLine("?"), ConnectionResetError("reset"), b"\xff{}"])
def test_a_broken_response_becomes_a_failed_row(monkeypatch, answer):
    class Response(io.BytesIO):
        status = 200

        def read(self):
            if isinstance(answer, Exception):
                raise answer
            return answer

    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: Response())
    status, body = HttpTransport("https://example.org/api", "a-test-key").get("series", {"series_id": "DGS10"})
    assert status == (0 if isinstance(answer, Exception) else 200) and isinstance(body, str)


def test_every_run_adds_to_the_quarantine(spark, tmp_path):
    store, old = str(tmp_path / "store"), observations(spark, [("DGS2", "2019-01-01", 1.0)])
    failed = _responses(spark, "2020-01-01", "1", status=500)
    other = failed.withColumn("series_id", F.lit("DGS2")).withColumn("response_id", F.col("response_id") + 10)
    for name, responses in (("a", failed), ("b", other), ("c", other)):
        maintenance.nightly_update(spark, _folder(spark, tmp_path / name, responses, old), store=store)
    kept = spark.read.parquet(f"{store}/quarantine.parquet").collect()
    assert sorted((r["series_id"], r["response_id"]) for r in kept) == [("DGS10", 0), ("DGS10", 1), ("DGS2", 10), ("DGS2", 11)]


def test_the_latest_response_counts_for_a_shared_catalog_id(spark, tmp_path):
    exact = _responses(spark, "2020-01-01", "1", title="Exact")
    later = (_responses(spark, "2020-01-01", "1", title="Later").withColumn("series_id", F.lit("dgs10"))
             .withColumn("response_id", F.col("response_id") + 10))
    folder = _folder(spark, tmp_path / "a", exact.union(later), observations(spark, []))
    for job in (writes.upsert_series, writes.sync_series):
        job(spark, folder, store=str(tmp_path / job.__name__))
        assert [r["title"] for r in spark.read.parquet(f"{tmp_path}/{job.__name__}/series_catalog.parquet").collect()] == ["Later"]


def test_run_time_defaults_to_now(spark, tmp_path):
    batch = observations(spark, [("DGS10", "2020-01-01", 1.0)]).drop("created_at")
    n, table = upserts.upsert_counted(spark, str(tmp_path), "macro_observations", batch)
    assert n == 1 and table.first()["created_at"].year >= dt.date.today().year - 1
