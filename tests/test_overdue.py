"""The watch for silent series against a plain replay of all rows."""

import datetime as dt
import random

import pyarrow as pa
import pytest

from panelcast import schemas
from panelcast.streaming import overdue

START = dt.datetime(2024, 1, 1, 12)


def replay(rows, slack):
    """Silences found by going through the whole history of each series at every rise."""
    latest, out = max(r[4] for r in rows), set()
    for key in {r[:2] for r in rows}:
        own, rises, last = [r for r in rows if r[:2] == key], [], None
        for now in sorted({r[4] for r in own}):
            dates = sorted({r[2] for r in own if r[4] <= now})
            if last is None or dates[-1] > last:
                last = dates[-1]
                gaps = sorted((b - a).days for a, b in zip(dates, dates[1:]))
                rises.append((now, last, gaps[(len(gaps) - 1) // 2] if gaps else None))
        for (_, last, gap), following in zip(rises, [*[r[0] for r in rises[1:]], latest]):
            if gap is not None:
                due = dt.datetime.combine(last, dt.time()) + dt.timedelta(days=2 * gap + slack)
                if following > due:
                    out.add((*key, last, gap, due))
    return out


def made_up_rows(seed=4):
    """Series with pauses, late rows for old dates, copies, and histories that arrive at once."""
    rng, rows = random.Random(seed), []
    for s in range(12):
        date, step = dt.date(2024, 1, 1) - dt.timedelta(days=rng.randrange(200)), rng.choice([1, 7, 30])
        for i in range(rng.choice([1, 2, 25])):
            date += dt.timedelta(days=step * rng.choice([1, 1, 1, 2, 9]))
            arrived = max(START, dt.datetime.combine(date, dt.time(6))) + dt.timedelta(hours=rng.randrange(30))
            rows.append(("P", f"S{s}", date, rng.choice([None, 1.0]), arrived))
            if i % 6 == 5:
                rows.append(("P", f"S{s}", date - dt.timedelta(days=3), 1.0, arrived + dt.timedelta(days=40)))
    return sorted([*rows, *rows[::5]], key=lambda r: r[4])


@pytest.mark.parametrize("runs", [1, 3])
def test_silences_equal_a_replay_whatever_the_batches(spark, tmp_path, runs):
    rows, slack = made_up_rows(), 5
    expected = replay(rows, slack)
    assert len(expected) > 10
    landing, reports, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    arrivals = sorted({r[4] for r in rows})
    cuts = [arrivals[i * len(arrivals) // runs] for i in range(runs)] + [dt.datetime.max]
    for lo, hi in zip(cuts, cuts[1:]):
        part = [r for r in rows if lo <= r[4] < hi]
        spark.createDataFrame(part, schemas.OBSERVATIONS).repartition(2).write.mode("append").parquet(landing)
        overdue.start(spark, landing, reports, checkpoint, slack).awaitTermination()
        # What is overdue by now has been reported, though the silent series have sent nothing since.
        so_far = [tuple(r) for r in overdue.reported(spark, reports).collect()]
        assert len(so_far) == len(set(so_far)) and set(so_far) == replay([r for r in rows if r[4] < hi], slack)
    overdue.start(spark, landing, reports, checkpoint, slack).awaitTermination()
    assert sorted(tuple(r) for r in overdue.reported(spark, reports).collect()) == sorted(expected)


def test_the_rows_of_a_series_travel_as_one():
    names = ["panel", "series_id", "day", "arrived", "created_at"]
    rows = [("P", "A", 1, 30, 30), ("P", "A", 1, 10, 10), ("P", "B", 5, 20, 20), ("P", "A", 2, 10, 10)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
    packed = pa.Table.from_batches(overdue.pack_by_series(iter([batch]))).sort_by("series_id").to_pylist()
    assert packed == [
        {"panel": "P", "series_id": "A", "days": [1, 2], "arrived": [10, 10], "created_at": 30},
        {"panel": "P", "series_id": "B", "days": [5], "arrived": [20], "created_at": 20}]
