"""Upserts: NULL overwrites, timestamps, duplicate keys, idempotence and bucket rewrites."""

import datetime as dt

import pytest

from panelcast import schemas
from panelcast.operators.merge import DuplicateKeyError
from panelcast.plans import upserts
from panelcast.sources.warehouse import Warehouse
from tests.frames import T0, T1, d, observations


def _batch(spark, rows):
    return spark.createDataFrame([("P", s, d(day), v) for s, day, v in rows],
                                 "panel string, series_id string, date date, value double")


def _table(df):
    return {(r["series_id"], r["date"].isoformat()): (r["value"], r["created_at"]) for r in df.collect()}


def test_null_overwrites_and_created_at_survives(spark, tmp_path):
    stored = observations(spark, [("X", "2020-01-01", 1.0), ("X", "2020-02-01", 2.0)])
    batch = _batch(spark, [("X", "2020-02-01", None), ("X", "2020-03-01", 3.0)])
    got = _table(upserts.upsert(spark, str(tmp_path), "macro_observations", batch, T1, base=stored))
    assert got == {("X", "2020-01-01"): (1.0, T0), ("X", "2020-02-01"): (None, T0),
                   ("X", "2020-03-01"): (3.0, T1)}


def test_repeated_key_in_a_batch_is_rejected_and_nothing_is_written(spark, tmp_path):
    stored = observations(spark, [("X", "2020-01-01", 1.0)])
    batch = _batch(spark, [("X", "2020-02-01", 1.0), ("X", "2020-02-01", 2.0)])
    with pytest.raises(DuplicateKeyError):
        upserts.upsert(spark, str(tmp_path), "macro_observations", batch, T1, base=stored)
    assert Warehouse(str(tmp_path)).read(spark, "macro_observations").count() == 0


def test_in_place_upsert_rewrites_only_touched_buckets_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path)
    series = [f"S{i:03d}" for i in range(40)]
    stored = observations(spark, [(s, "2020-01-01", 1.0) for s in series])
    upserts.upsert(spark, root, "macro_observations", _batch(spark, []), T1, base=stored)
    upserts.upsert(spark, root, "macro_observations", _batch(spark, [("S000", "2020-01-01", 5.0)]), T1,
                   base=stored)
    batch = _batch(spark, [("S001", "2020-01-01", None), ("S002", "2020-02-01", 2.0)])
    first = _table(upserts.upsert(spark, root, "macro_observations", batch, T1))
    second = _table(upserts.upsert(spark, root, "macro_observations", batch, T1))
    assert first == second
    assert len(first) == 41
    assert first[("S000", "2020-01-01")] == (5.0, T0)
    assert first[("S001", "2020-01-01")] == (None, T0)
    assert first[("S002", "2020-02-01")] == (2.0, T1)
    assert first[("S039", "2020-01-01")] == (1.0, T0)


def test_feature_upsert_moves_updated_at_even_without_change(spark, tmp_path):
    cols = schemas.FEATURE_COLUMNS
    stored = spark.createDataFrame([("P", d("2020-01-01"), *[1.0] * 7, 1, T0, T0)], schemas.FEATURES)
    batch = spark.createDataFrame([("P", d("2020-01-01"), *[1.0] * 7, 1), ("P", d("2020-02-01"), *[None] * 8)],
                                  "panel string, month date, " + ", ".join(
                                      f"{c} {'int' if c == 'recession_regime' else 'double'}" for c in cols))
    got = {r["month"]: r for r in upserts.upsert(spark, str(tmp_path), "feature_store", batch, T1,
                                                 base=stored).collect()}
    assert got[d("2020-01-01")]["created_at"] == T0 and got[d("2020-01-01")]["updated_at"] == T1
    assert got[d("2020-02-01")]["created_at"] == T1 and got[d("2020-02-01")]["inflation_yoy"] is None


def test_incremental_refresh_rewrites_thirteen_months_plus_new_ones(spark, tmp_path):
    rows = [("CPIAUCSL", f"{2018 + m // 12}-{m % 12 + 1:02d}-01", 100.0 + m) for m in range(32)]
    obs = observations(spark, rows)
    stored_months = [dt.date(2018 + m // 12, m % 12 + 1, 1) for m in range(30)]
    stored = spark.createDataFrame([("P", m, *[0.0] * 7, 0, T0, T0) for m in stored_months], schemas.FEATURES)
    table = upserts.refresh_features(spark, obs, str(tmp_path), dt.datetime(2022, 1, 1), base=stored)
    written = table.where("updated_at = '2022-01-01'").collect()
    months = sorted(r["month"] for r in written)
    assert months[0] == dt.date(2019, 6, 1) and months[-1] == dt.date(2020, 8, 1)
    assert len(months) == 15
    assert table.where("month = '2019-05-01'").collect()[0]["inflation_yoy"] == 0.0


def test_revision_report_labels_each_change(spark):
    from panelcast.operators.merge import revision_report

    stored = observations(spark, [("X", "2020-01-01", 1.0), ("X", "2020-02-01", 2.0),
                                  ("X", "2020-03-01", None), ("X", "2020-04-01", 4.0)])
    batch = _batch(spark, [("X", "2020-01-01", 1.0), ("X", "2020-02-01", None), ("X", "2020-03-01", 3.0),
                           ("X", "2020-04-01", 4.5), ("X", "2020-05-01", 5.0)])
    got = {r["date"].month: (r["old_value"], r["new_value"], r["change"])
           for r in revision_report(stored, batch).collect()}
    assert got == {2: (2.0, None, "missing"), 3: (None, 3.0, "restored"), 4: (4.0, 4.5, "revised"),
                   5: (None, 5.0, "new")}
