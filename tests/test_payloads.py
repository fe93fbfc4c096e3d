"""Decoding, parsing and validation of landed API responses.

The response bodies below are made up for the tests.
"""

import datetime as dt
import json

from panelcast import schemas
from panelcast.plans import sync
from panelcast.sources import payloads as pl
from tests.frames import T0, T1, observations

FETCH = dt.datetime(2026, 11, 30, 1, 0, 0)


def _payloads(spark, rows):
    """rows: (response_id, series_id, endpoint, status, body[, fetched_at])."""
    data = [(r[0], "P", r[1], r[2], None, None, r[5] if len(r) > 5 else FETCH, r[3], r[4]) for r in rows]
    return spark.createDataFrame(data, schemas.PAYLOADS)


def _meta(items):
    return json.dumps({"realtime_start": "2026-11-30", "seriess": items})


def _obs(pairs):
    return json.dumps({"count": len(pairs), "observations": [
        {"realtime_start": "x", "date": a, "value": b} for a, b in pairs]})


def test_metadata_title_falls_back_to_the_id(spark):
    p = _payloads(spark, [(1, "X", "series", 200, _meta([{"id": "X", "title": ""}, {"id": "Y"}]))])
    rows = pl.parse_series_metadata(p).collect()
    assert [(r["catalog_id"], r["title"], r["frequency"], r["units"], r["source"]) for r in rows] == \
        [("X", "X", None, None, "ECONDATA")]


def test_empty_or_absent_metadata_gives_no_row(spark):
    p = _payloads(spark, [(1, "X", "series", 200, _meta([])), (2, "Y", "series", 200, "{}")])
    assert pl.parse_series_metadata(p).count() == 0


def test_values_are_lenient_and_plain(spark):
    texts = ["1.5", ".", "", "abc", "NaN", "1d", "1e3", " 2.5 ", "inf", "-4"]
    body = _obs([(f"2020-01-{i + 1:02d}", t) for i, t in enumerate(texts)])
    rows = pl.parse_observations(_payloads(spark, [(1, "X", "series/observations", 200, body)])).collect()
    values = [r["value"] for r in sorted(rows, key=lambda r: r["date"])]
    assert values == [1.5, None, None, None, None, None, 1000.0, 2.5, None, -4.0]


def test_a_bad_date_drops_the_whole_response(spark):
    body = _obs([("2020-01-01", "1"), ("2025-02-30", "2")])
    p = _payloads(spark, [(1, "X", "series/observations", 200, body)])
    assert pl.parse_observations(p).count() == 0


def test_latest_ok_response_is_used(spark):
    p = _payloads(spark, [
        (1, "X", "series/observations", 200, _obs([("2020-01-01", "1")]), dt.datetime(2026, 1, 1)),
        (2, "X", "series/observations", 200, _obs([("2020-01-01", "2")]), dt.datetime(2026, 2, 1)),
        (3, "X", "series/observations", 500, '{"error": "x"}', dt.datetime(2026, 3, 1)),
    ])
    assert [r["value"] for r in pl.parse_observations(p).collect()] == [2.0]


def test_validation_reasons_in_order(spark):
    ok_meta = _meta([{"id": "A", "title": "a"}])
    rows = [
        (1, "A", "series", 200, ok_meta), (2, "A", "series/observations", 429, "{}"),
        (3, "B", "series", 200, _meta([{"id": "B"}])), (4, "B", "series/observations", 200, '{"observ'),
        (5, "C", "series", 200, _meta([])), (6, "C", "series/observations", 200, _obs([])),
        (7, "D", "series", 200, _meta([{"id": "D"}])), (8, "D", "series/observations", 200, _obs([("2020-13-01", "1")])),
        (9, "E", "series", 200, _meta([{"id": "E"}])),
        (10, "E", "series/observations", 200, _obs([("2020-01-01", "1"), ("2020-01-01", "2")])),
        (11, "F", "series", 200, _meta([{"id": "f"}])), (12, "F", "series/observations", 200, _obs([])),
        (13, "G", "series", 200, _meta([{"id": "G"}])), (14, "G", "series/observations", 200, _obs([])),
    ]
    got = {r["series_id"]: r["reason"] for r in pl.payload_quarantine(pl.validate(_payloads(spark, rows))).collect()}
    assert got == {"A": "http_error", "B": "bad_json", "C": "no_metadata", "D": "bad_date",
                   "E": "duplicate_date", "F": "id_mismatch"}


def test_decode_keeps_one_row_per_response(spark):
    body = _obs([("2020-01-01", "1")])
    p = _payloads(spark, [(1, "X", "series/observations", 200, body), (1, "X", "series/observations", 200, body),
                          (2, "X", "series", 200, "not json")])
    rows = {r["response_id"]: r for r in pl.decode_payloads(p).collect()}
    assert len(rows) == 2
    assert rows[1]["observations"][0]["value"] == "1" and rows[1]["seriess"] is None
    assert rows[2]["seriess"] is None and rows[2]["observations"] is None


def test_sync_applies_ok_series_and_is_repeatable(spark, tmp_path):
    rows = [
        (1, "A", "series", 200, _meta([{"id": "A", "title": "new"}])),
        (2, "A", "series/observations", 200, _obs([("2020-01-01", "."), ("2020-02-01", "3")])),
        (3, "B", "series", 200, _meta([])), (4, "B", "series/observations", 200, _obs([("2020-01-01", "9")])),
    ]
    p = _payloads(spark, rows)
    stored = observations(spark, [("A", "2020-01-01", 1.0), ("B", "2020-01-01", 5.0)])
    catalog = spark.createDataFrame([("P", "A", "old", None, None, "ECONDATA", T0)], schemas.CATALOG)
    root = str(tmp_path / "store")
    report = sync.sync_series(spark, p, root, str(tmp_path / "q"), T1, base_catalog=catalog,
                              base_observations=stored)
    assert {(r["series_id"], r["rows_fetched"], r["status"]) for r in report.collect()} == \
        {("A", 2, "ok"), ("B", 1, "no_metadata")}
    from panelcast.sources.warehouse import Warehouse
    wh = Warehouse(root)
    first = sorted(wh.read(spark, "macro_observations").collect())
    assert {(r["series_id"], r["date"].isoformat(), r["value"]) for r in first} == \
        {("A", "2020-01-01", None), ("A", "2020-02-01", 3.0), ("B", "2020-01-01", 5.0)}
    cat = wh.read(spark, "series_catalog").collect()
    assert [(r["title"], r["created_at"]) for r in cat] == [("new", T0)]
    sync.sync_series(spark, p, root, str(tmp_path / "q"), T1)
    assert sorted(wh.read(spark, "macro_observations").collect()) == first
    assert spark.read.parquet(str(tmp_path / "q")).select("series_id").distinct().collect()[0][0] == "B"
