"""Streamed features and sync equal their batch counterparts, across a restart."""

import datetime as dt
import json

from panelcast import schemas
from panelcast.operators import features
from panelcast.plans import sync as batch_sync
from panelcast.sources import payloads as pl
from panelcast.streaming import sync as stream_sync
from tests.frames import T0, observations


def _ts(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day)


def _rows():
    base = []
    for m in range(30):
        month = f"{2018 + m // 12}-{m % 12 + 1:02d}"
        base.append(("CPIAUCSL", f"{month}-01", 100.0 + m, _ts(m)))
        base.append(("DGS10", f"{month}-03", 2.0 + m / 10, _ts(m)))
        base.append(("DGS2", f"{month}-03", 1.0, _ts(m)))
        base.append(("USREC", f"{month}-01", 0.5 if m == 7 else 0.0, _ts(m)))
    late = [
        ("CPIAUCSL", "2018-03-01", 150.0, _ts(40)),   # a revision that arrives late
        ("DGS10", "2018-05-03", 9.0, _ts(2)),         # older than the stored row: ignored
        ("DGS10", "2018-05-28", float("nan"), _ts(41)),
        ("INDPRO", "2016-11-01", 50.0, _ts(42)),       # widens the calendar backwards
        ("TB3MS", "2021-02-01", 1.5, _ts(43)),         # and forwards
    ]
    return base, late


def _payload_rows():
    """Responses made up for the test: one series revised, one failing later, one new."""
    def meta(sid, title):
        return json.dumps({"seriess": [{"id": sid, "title": title}]})

    def obs(pairs):
        return json.dumps({"observations": [{"date": a, "value": b} for a, b in pairs]})

    t = dt.datetime(2026, 11, 30)
    h = dt.timedelta(hours=1)
    return [
        (1, "P", "A", "series", None, None, t, 200, meta("A", "first")),
        (2, "P", "A", "series/observations", None, None, t, 200, obs([("2020-01-01", "1"), ("2020-02-01", "2")])),
        (3, "P", "B", "series", None, None, t, 200, meta("B", "b")),
        (4, "P", "B", "series/observations", None, None, t, 200, obs([("2020-01-01", "5")])),
        (5, "P", "A", "series", None, None, t + 2 * h, 200, meta("A", "second")),
        (6, "P", "A", "series/observations", None, None, t + 2 * h, 200, obs([("2020-02-01", "."), ("2020-03-01", "3")])),
        (7, "P", "B", "series/observations", None, None, t + 3 * h, 200, obs([("2020-13-01", "1")])),
        (8, "P", "C", "series", None, None, t + 3 * h, 429, "{}"),
        (9, "P", "A", "series/observations", None, None, t + h, 200, obs([("2020-05-01", "9")])),
    ]


def test_streamed_sync_equals_one_sync(spark, tmp_path):
    rows = _payload_rows()
    payloads = spark.createDataFrame(rows, schemas.PAYLOADS)
    stored = observations(spark, [("A", "2019-12-01", 0.0), ("B", "2019-12-01", 4.0)])
    catalog = spark.createDataFrame([("P", "A", "old", None, None, "ECONDATA", T0)], schemas.CATALOG)
    run = dt.datetime(2026, 12, 1)

    one = str(tmp_path / "one")
    report = batch_sync.sync_series(spark, payloads, one, str(tmp_path / "q"), run,
                                    base_catalog=catalog, base_observations=stored)

    landing, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    stream_sync.prepare(spark, store, catalog, stored)
    for part in (rows[:4], rows[4:7]):
        spark.createDataFrame(part, schemas.PAYLOADS).coalesce(1).write.mode("append").parquet(landing)
    stream_sync.start(spark, landing, store, ckpt, run, max_files_per_trigger=1).awaitTermination()
    spark.createDataFrame(rows[7:], schemas.PAYLOADS).coalesce(1).write.mode("append").parquet(landing)
    stream_sync.start(spark, landing, store, ckpt, run, max_files_per_trigger=1).awaitTermination()

    assert sorted(stream_sync.report(spark, store).collect()) == sorted(report.collect())
    for name in ("series_catalog", "macro_observations"):
        a = stream_sync.synced_table(spark, store, name)
        b = stream_sync.synced_table(spark, one, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    status = {r["series_id"]: r["status"] for r in report.collect()}
    assert status == {"A": "ok", "B": "bad_date", "C": "http_error"}
    assert pl.payload_quarantine(pl.validate(payloads)).count() == 2


def test_a_new_month_rewrites_only_its_year_and_a_replay_nothing(spark, tmp_path):
    def files():
        return {str(f): f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")
                if f.is_file() and "macro_observations" in str(f)}

    def respond(number, days):  # responses made up for the test
        at = dt.datetime(2026, 11, number)
        body = json.dumps({"observations": [{"date": d, "value": "1"} for d in days]})
        return spark.createDataFrame([
            (10 * number, "P", "A", "series", None, None, at, 200, json.dumps({"seriess": [{"id": "A"}]})),
            (10 * number + 1, "P", "A", "series/observations", None, None, at, 200, body)], schemas.PAYLOADS)

    store, run = str(tmp_path), dt.datetime(2026, 12, 1)
    days = ["2019-01-01", "2020-01-01", "2021-01-01"]
    stream_sync.prepare(spark, store, spark.createDataFrame([], schemas.CATALOG), observations(spark, [("B", days[0], 0.0)]))
    stream_sync.apply_batch(respond(1, days), store, run)
    before = files()
    stream_sync.apply_batch(respond(2, [*days, "2021-02-01"]), store, run)
    after = files()
    changed = [f for f in {**before, **after} if before.get(f) != after.get(f)]
    assert changed and all("-from2021" in f for f in changed)
    assert stream_sync.synced_table(spark, store, "macro_observations").count() == 5
    stream_sync.apply_batch(respond(2, [*days, "2021-02-01"]), store, run)
    assert files() == after
