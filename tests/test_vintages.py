"""The history of revisions, and features as they were known in the past."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.operators import vintages as vt
from panelcast.plans import vintages
from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from tests.frames import d

VERSIONS = "panel string, series_id string, date date, value double, known_at timestamp"


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def revisions(seed, count):
    """Made-up versions of a few monthly and daily observations, many of them repeated or late."""
    rng = random.Random(seed)
    dates = {"CPIAUCSL": [f"{y}-{m:02d}-01" for y in (2022, 2023) for m in range(1, 13)],
             "DGS10": [f"2023-{m:02d}-{x:02d}" for m in (5, 6) for x in (1, 15, 20, 28)], "XM1": ["2021-11-05", "2024-02-01"]}
    rows = []
    for _ in range(count):
        series = rng.choice(list(dates))
        rows.append((rng.choice("AB"), series, d(rng.choice(dates[series])), rng.choice([None, 1.0, 2.0, 4.0]), day(rng.randint(0, 30))))
    return rows


def replayed(rows, instant):
    """What the last version of each key says at an instant."""
    state = {}
    for *key, value, known in sorted(rows, key=lambda r: (r[4], r[3] is not None, r[3] or 0)):
        if known <= instant:
            state[tuple(key)] = value
    return state


def test_any_past_state_equals_a_replay(spark):
    rows = revisions(1, 600)
    history = vt.value_history(spark.createDataFrame(rows + rows[:50], VERSIONS)).cache()
    for n in (-1, 0, 7, 15, 30, 99):
        known = vt.known_at(history, day(n)).collect()
        assert {tuple(r)[:3]: r["value"] for r in known} == replayed(rows, day(n)) and len(known) == len(replayed(rows, day(n)))
    by_key = {}
    for r in history.orderBy("valid_from").collect():
        before = by_key.get(tuple(r)[:3])
        assert before is None or before["valid_to"] == r["valid_from"] and before["value"] != r["value"]
        by_key[tuple(r)[:3]] = r
    assert all(r["valid_to"] is None for r in by_key.values())


def test_history_grows_run_by_run(spark, tmp_path):
    rows = sorted(revisions(2, 400), key=lambda r: r[4])
    whole = vt.value_history(spark.createDataFrame(rows, VERSIONS))
    first, *later = [spark.createDataFrame(rows[i:i + 100], VERSIONS) for i in range(0, 400, 100)]
    store = str(tmp_path)
    vintages.record_vintages(spark, store, later[0], base=first, n_buckets=2)
    for batch in (*later, *later[1:]):  # the last ones twice
        kept = vintages.record_vintages(spark, store, batch)
    assert kept.exceptAll(whole).isEmpty() and whole.exceptAll(kept).isEmpty()


def plain_features(history, as_of):
    known = vt.known_at(history, f"{as_of} 00:00:00")
    return feat.macro_features(known).select("panel", F.lit(as_of).cast("date").alias("as_of"), "month", *feat.schemas.FEATURE_COLUMNS)


@pytest.mark.parametrize("seed", [3, 4])
def test_features_of_the_past_equal_those_of_a_replay(spark, seed):
    history = vt.value_history(spark.createDataFrame(revisions(seed, 500), VERSIONS)).cache()
    days = ["2023-12-31", "2024-01-01", "2024-01-09", "2024-01-20", "2024-03-01"]
    found = vt.realtime_features(history, days).cache()
    for as_of in days:
        assert_same_rows(found.where(F.col("as_of") == as_of).toPandas(), plain_features(history, as_of).toPandas())


def test_features_of_the_past_sort_and_join_no_rows_for_every_day(spark):
    found = vt.realtime_features(vt.value_history(spark.createDataFrame(revisions(5, 20), VERSIONS)), ["2024-01-05", "2024-01-20"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_of_the_past_over_whole_tables(spark, tmp_path, folder):
    found = vintages.realtime_features(spark, tables_dir(folder), store=str(tmp_path)).cache()
    history = vintages.vintage_history(spark, tables_dir(folder), store=str(tmp_path))
    for as_of in ("2025-10-01", "2026-12-01"):
        assert_same_rows(found.where(F.col("as_of") == as_of).toPandas(), plain_features(history, as_of).toPandas())
    assert found.select("as_of").distinct().count() == 15
