"""A watch over arriving observations that reports every series silent beyond its usual gap.

Each (panel, series_id) has a state: the dates known so far and when its next
date is overdue.  That moment is set whenever the latest known date rises:
twice the usual (median) gap between dates plus some slack after it.  The
clock is the arrival time ``created_at`` of all observations, so a timer
reports a silence as soon as any series' rows show that the moment has
passed; the silent series needs no new row.

Reports go to a Parquet folder through the file sink, whose log and the
stream's checkpoint make each appear once, also after a restart.  The state
of a series holds one number per date of its calendar; repeated rows add
nothing to it.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelcast import schemas
from panelcast.session import ship_library

SLACK_DAYS = 45
REPORTS = "panel string, series_id string, last_date date, usual_gap int, due_at timestamp"
# Known dates as 32-bit day numbers, the usual gap at the latest rise, and whether its silence was reported.
STATE = "days binary, usual_gap int, reported boolean"
PACKED = "panel string, series_id string, days array<int>, arrived array<bigint>, created_at timestamp"
DAY_MS = 86_400_000


class KnownDates:
    """The distinct dates of a series, as day numbers, with the gaps between neighbours in order of size."""

    def __init__(self, days: np.ndarray):
        self.days = days.tolist()
        self.gaps = sorted(np.diff(days).tolist())

    def add(self, day: int) -> None:
        at = bisect_left(self.days, day)
        before = self.days[at - 1] if at else None
        after = self.days[at] if at < len(self.days) else None
        if after == day:
            return
        if before is not None and after is not None:
            del self.gaps[bisect_left(self.gaps, after - before)]
        for gap in ([] if before is None else [day - before]) + ([] if after is None else [after - day]):
            insort(self.gaps, gap)
        self.days.insert(at, day)

    def usual_gap(self) -> int | None:
        """The median gap, the lower middle one of an even number; None for a single date."""
        return self.gaps[(len(self.gaps) - 1) // 2] if self.gaps else None


def pack_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per series of a batch: its days, the first arrival of each, and the latest arrival of all."""
    for batch in batches:
        days = pa.Table.from_batches([batch]).group_by(["panel", "series_id", "day"], use_threads=False).aggregate(
            [("arrived", "min"), ("created_at", "max")])
        packed = days.group_by(["panel", "series_id"], use_threads=False).aggregate(
            [("day", "list"), ("arrived_min", "list"), ("created_at_max", "max")])
        yield from packed.select(["panel", "series_id", "day_list", "arrived_min_list", "created_at_max_max"]).rename_columns(
            ["panel", "series_id", "days", "arrived", "created_at"]).to_batches()


def first_arrivals(batches: Iterator[pd.DataFrame]) -> list[tuple[int, list[int]]]:
    """(arrival in microseconds, day numbers) in order of arrival, each day at its first arrival only."""
    first: dict[int, int] = {}
    for rows in batches:
        for days, arrivals in zip(rows["days"], rows["arrived"], strict=True):
            for day, arrived in zip(days.tolist(), arrivals.tolist(), strict=True):
                first[day] = min(arrived, first.get(day, arrived))
    together: dict[int, list[int]] = {}
    for day, arrived in first.items():
        together.setdefault(arrived, []).append(day)
    return sorted(together.items())


def _watch(slack_days: int):
    def due_ms(last_day: int, gap: int) -> int:
        return (last_day + 2 * gap + slack_days) * DAY_MS

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        days, gap, reported = state.get if state.exists else (b"", None, False)
        known, silences = KnownDates(np.frombuffer(days, dtype="<i4")), []

        def report_if_past(clock_us: int) -> None:
            nonlocal reported
            if gap is not None and not reported and due_ms(known.days[-1], gap) * 1000 < clock_us:
                silences.append((*key, dt.date(1970, 1, 1) + dt.timedelta(days=known.days[-1]), gap,
                                 pd.Timestamp(due_ms(known.days[-1], gap), unit="ms")))
                reported = True

        clock = max(0, state.getCurrentWatermarkMs()) * 1000
        for arrived, new in [] if state.hasTimedOut else first_arrivals(batches):
            rises = not known.days or max(new) > known.days[-1]
            if rises:
                report_if_past(arrived)
            for day in new:
                known.add(day)
            if rises:
                gap, reported = known.usual_gap(), False
            clock = max(clock, arrived)
        report_if_past(clock)
        state.update((np.array(known.days, dtype="<i4").tobytes(), gap, reported))
        if gap is not None and not reported:
            state.setTimeoutTimestamp(due_ms(known.days[-1], gap))
        if silences:
            yield pd.DataFrame(silences, columns=["panel", "series_id", "last_date", "usual_gap", "due_at"])

    return watch


def overdue_series(observations: DataFrame, slack_days: int = SLACK_DAYS) -> DataFrame:
    """The silences in a stream of observations that arrive in ``created_at`` order.

    Rows are packed by series where they are read, so that neither the shuffle
    nor the state's function handles them one by one.
    """
    ship_library(observations.sparkSession)
    rows = observations.select(
        "panel", "series_id", F.unix_date("date").alias("day"), F.unix_micros("created_at").alias("arrived"), "created_at")
    packed = rows.mapInArrow(pack_by_series, PACKED).withWatermark("created_at", "0 seconds")
    return packed.groupBy("panel", "series_id").applyInPandasWithState(
        _watch(slack_days), REPORTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start(spark: SparkSession, source_dir: str, reports: str, checkpoint: str, slack_days: int = SLACK_DAYS,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Watch the Parquet files of observations landing in ``source_dir`` and add silences to ``reports``.

    Files are read in the order they land.  With ``max_files_per_trigger``,
    no file may hold rows that arrived before those of an earlier one.
    """
    reader = spark.readStream.schema(schemas.OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (overdue_series(reader.parquet(source_dir), slack_days).writeStream.format("parquet")
              .option("path", reports).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def reported(spark: SparkSession, reports: str) -> DataFrame:
    """Every silence reported so far."""
    return spark.read.schema(REPORTS).parquet(reports)
