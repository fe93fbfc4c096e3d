"""The bucketed writer: touched buckets only, and emptied buckets really replaced."""

import pytest
from pyspark.sql import functions as F

from panelcast.plans import maintenance, upserts, writes
from panelcast.sources import store
from panelcast.sources.store import read_buckets, write_bucketed
from panelcast.sources.tables import read_table
from panelcast.sources.warehouse import part_of
from tests.frames import observations
from tests.test_repeated_runs import _folder, _responses


@pytest.fixture
def eighth(spark):
    return part_of("series_catalog", 8)


def _rows(spark, ids):
    return spark.createDataFrame([("P", f"S{i:02d}", i) for i in ids], "panel string, series_id string, x int")


def test_only_touched_buckets_are_rewritten(spark, tmp_path, eighth):
    path = str(tmp_path / "t")
    write_bucketed(_rows(spark, range(20)), path, "series_catalog", ["panel", "series_id"], part=eighth)
    changed = _rows(spark, [0]).withColumn("x", F.lit(100))
    bucket = changed.select(eighth).collect()[0][0]
    write_bucketed(changed, path, "series_catalog", ["panel", "series_id"], part=eighth, only=[bucket])
    got = {r["series_id"]: r["x"] for r in read_buckets(spark, path).collect()}
    same_bucket = {r["series_id"] for r in _rows(spark, range(20)).where(
        eighth == bucket).collect()}
    assert got["S00"] == 100
    assert set(got) == ({f"S{i:02d}" for i in range(20)} - same_bucket) | {"S00"}


def test_an_emptied_bucket_is_replaced_only_with_markers(spark, tmp_path, eighth):
    path = str(tmp_path / "t")
    write_bucketed(_rows(spark, [1]), path, "series_catalog", ["panel", "series_id"], part=eighth)
    bucket = _rows(spark, [1]).select(eighth).collect()[0][0]
    empty = _rows(spark, []).limit(0)
    write_bucketed(empty, path, "series_catalog", ["panel", "series_id"], part=eighth, only=[bucket])
    assert read_buckets(spark, path).count() == 1
    write_bucketed(empty, path, "series_catalog", ["panel", "series_id"], part=eighth, only=[bucket],
                   keep_empty=True)
    assert read_buckets(spark, path).count() == 0


def test_new_rows_leave_other_years_and_the_bucket_count_alone(spark, tmp_path):
    def files():
        return {str(f): f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet") if f.is_file()}

    days = [f"{year}-{month:02d}-01" for year in (2019, 2020, 2021) for month in (1, 7)]
    old = observations(spark, [(s, day, 1.0) for s in ("DGS2", "DGS10", "INDPRO") for day in days])
    upserts.upsert(spark, str(tmp_path), "macro_observations", old.drop("created_at"), base=old.limit(0), n_buckets=3)
    before = files()
    batch = observations(spark, [("DGS10", "2021-01-01", 5.0), ("DGS10", "2021-02-01", 6.0)]).drop("created_at")
    table = upserts.upsert(spark, str(tmp_path), "macro_observations", batch)
    after = files()
    assert table.count() == 19 and table.where("value = 5").count() == 1
    gone = [f for f in before if after.get(f) != before[f]]
    assert gone and all("of3-from2021" in f for f in gone) and len(gone) < len(before) / 3


# The first write of each job is made to stop halfway: only some parts of the table arrive.
@pytest.mark.parametrize("job", [writes.sync_series, writes.upsert_observations, writes.refresh_features_full,
                                 writes.build_research_dataset, writes.upsert_series, maintenance.nightly_update])
def test_a_stopped_first_write_is_made_anew(spark, tmp_path, monkeypatch, job):
    days = [f"{year}-01-01" for year in range(1995, 2024)]
    old = observations(spark, [(s, day, 1.0) for s in ("DGS2", "DGS10", "INDPRO") for day in days])
    folder = _folder(spark, tmp_path / "given", _responses(spark, "2020-01-01", "1.5"), old)
    job(spark, folder, store=str(tmp_path / "clean"))
    whole = store.write_bucketed

    def stops_halfway(df, path, table, key, part=None, **options):
        whole(df.where("series_id = 'DGS2'" if "series_id" in df.columns else "month < '2000-01-01'"), path, table, key, part=part, **options)
        raise InterruptedError("stopped")

    for _ in range(2):
        with monkeypatch.context() as m, pytest.raises(InterruptedError):
            m.setattr(store, "write_bucketed", stops_halfway)
            job(spark, folder, store=str(tmp_path / "stopped"))
    job(spark, folder, store=str(tmp_path / "stopped"))
    for table in ("macro_observations", "series_catalog", "feature_store"):
        clean, again = (read_table(spark, str(tmp_path / s / f"{table}.parquet"), table) for s in ("clean", "stopped"))
        assert clean.exceptAll(again).isEmpty() and again.exceptAll(clean).isEmpty()


def test_stores_with_a_part_for_every_year_keep_their_layout(spark, tmp_path):
    path = str(tmp_path / "macro_observations.parquet")
    old = observations(spark, [("DGS10", f"{year}-01-01", 1.0) for year in range(2001, 2005)])
    write_bucketed(old, path, "macro_observations", ["panel", "series_id", "date"], part=part_of("macro_observations", 2, single_years=True))
    batch = observations(spark, [("DGS10", "2003-01-01", 2.0)]).drop("created_at")
    assert upserts.upsert(spark, str(tmp_path), "macro_observations", batch).count() == 4
