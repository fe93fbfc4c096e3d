"""First fetch, nightly update and repair of a store."""

import os

import pytest
from pyspark.sql import functions as F

from panelcast import schemas
from panelcast.operators import merge, repair
from panelcast.plans import maintenance, reference_sql
from panelcast.sources.http_fetch import LANDED
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir
from tests.frames import T0, T1, d, observations
from tests.test_repeated_runs import _folder, _responses


def test_first_fetch_reports_every_request_and_stores_only_those(spark, tmp_path):
    answers = _responses(spark, "2020-01-01", "1.5")
    stray = answers.withColumn("series_id", F.lit("OTHER"))

    def fetch(requests):
        assert requests.columns == [c.split()[0] for c in LANDED.split(", ")][:5]
        return answers.union(stray).join(requests.select("panel", "series_id", "endpoint"), ["panel", "series_id", "endpoint"], "left_semi")

    store = str(tmp_path / "store")
    series = maintenance.core_series(answers)
    for _ in range(2):
        report = {r["series_id"]: (r["rows_fetched"], r["status"]) for r in maintenance.fetch_and_sync(spark, series, fetch, store=store).collect()}
        assert len(report) == 18 and report["DGS10"] == (1, "ok") and report["DGS2"] == (0, "http_error")
        assert [r["series_id"] for r in spark.read.parquet(f"{store}/macro_observations.parquet").collect()] == ["DGS10"]


def test_nightly_update_counts_changes_once(spark, tmp_path):
    old = observations(spark, [("DGS10", "2020-01-01", 1.0), ("DGS10", "2020-03-01", 1.0), ("NROU", "2030-01-01", 4.0)])
    first = _folder(spark, tmp_path / "a", _responses(spark, "2020-01-01", "1.5"), old)
    second = _folder(spark, tmp_path / "b", _responses(spark, "2020-02-01", "2.5"), old)
    store = str(tmp_path / "store")

    def run(folder):
        return tuple(maintenance.nightly_update(spark, folder, end="2020-12-31", store=store).collect()[0])

    assert run(first) == ("P", 1, 0, 0, 1, 12, d("2020-12-01"))
    assert run(first)[3:5] == (0, 0)
    assert run(second)[3:5] == (1, 0)
    values = {str(r["date"]): r["value"] for r in spark.read.parquet(f"{store}/macro_observations.parquet").collect()}
    assert values == {"2020-01-01": 1.5, "2020-02-01": 2.5, "2020-03-01": 1.0, "2030-01-01": 4.0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_accounts_for_every_row_and_is_stable(spark, tmp_path, folder):
    store, again = str(tmp_path / "store"), str(tmp_path / "again")
    report = maintenance.repair_store(spark, tables_dir(folder), store).toPandas()
    assert_same_rows(report, duck(tables_dir(folder)).execute(reference_sql("repair_store")).df())
    assert set(maintenance.repair_store(spark, store, again).toPandas()["outcome"]) <= {"kept"}
    assert sorted(os.listdir(f"{store}/rejected")) == sorted(f"{t}.parquet" for t in ("series_catalog", "macro_observations", "feature_store"))


def test_repair_keeps_the_latest_row_and_counts_copies(spark, tmp_path):
    old = observations(spark, [("DGS10", "2020-01-01", 1.0)] * 3 + [("DGS10", "2020-01-01", float("nan"), T1)] * 2 + [("DGS2", "2020-01-01", 1.0)])
    folder = _folder(spark, tmp_path / "a", _responses(spark, "2020-01-01", "1"), old)
    spark.createDataFrame([("P", "DGS10", "Rate", None, None, "ECONDATA", T0)], schemas.CATALOG).write.mode("overwrite") \
        .parquet(f"{folder}/series_catalog.parquet")
    report = {tuple(r)[:2]: r["n"] for r in maintenance.repair_store(spark, folder, str(tmp_path / "store")).collect()}
    assert report == {("series_catalog", "kept"): 1, ("macro_observations", "kept"): 1,
                      ("macro_observations", "superseded"): 4, ("macro_observations", "orphan"): 1}
    assert [r["value"] for r in spark.read.parquet(f"{tmp_path}/store/macro_observations.parquet").collect()] == [None]


def test_rows_to_repair_travel_once_to_be_counted_and_once_to_be_compared(spark):
    rows = observations(spark, [("DGS10", "2020-01-01", 1.0), ("DGS10", "2020-01-01", 2.0, T1), ("DGS10", "2020-01-02", None)])
    graded = repair.grade_rows("macro_observations", rows, merge.order_of(rows.columns, merge.OBSERVATION_KEY, ["created_at"]))
    assert sorted((r["value"] or 0, r["outcome"]) for r in graded.collect()) == [(0, "kept"), (1.0, "superseded"), (2.0, "kept")]
    assert graded._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert graded._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 2
