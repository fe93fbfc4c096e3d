"""What a task sorts is its share of the rows after a shuffle, never a whole input file."""

import pytest
from pyspark.sql import DataFrameWriter

from panelcast import schemas
from panelcast.plans import views, writes
from tests.frames import T0, d, observations

ROWS = [(s, f"2020-0{m}-0{d}", float(d)) for s in ("DGS10", "GDPC1", "OTHER") for m in (1, 2) for d in (1, 2)]


def sorts_of_input(df) -> list[str]:
    """The steps that sort rows as they are read, before any shuffle."""
    found, above = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        text = line.lstrip(" :+-*()0123456789")
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [a for a in above if a[0] < depth] + [(depth, text)]
        if "Scan parquet" in text:
            since = [name for _, name in above]
            shuffles = [i for i, name in enumerate(since) if name.startswith("Exchange")]
            found += [name for name in since[shuffles[-1] if shuffles else 0:] if name.startswith("Sort")]
    return found


@pytest.fixture
def tables(spark, tmp_path):
    observations(spark, ROWS).write.parquet(str(tmp_path / "macro_observations.parquet"))
    month = ("P", d("2020-01-01"), *[None] * len(schemas.FEATURE_COLUMNS), T0, T0)
    spark.createDataFrame([month], schemas.FEATURES).write.parquet(str(tmp_path / "feature_store.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("query, rows", [
    (views.monthly_wide, 2), (views.pivot_raw, 4), (views.student_pivot_preview, 4), (views.latest_rows, 2),
    (views.research_features_view, 2)])
def test_no_task_sorts_a_whole_input_file(spark, tables, query, rows):
    df = query(spark, tables)
    assert df.count() == rows
    assert sorts_of_input(df) == []


def test_the_export_sorts_no_whole_input_file(spark, tables, tmp_path, monkeypatch):
    written, csv = [], DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", lambda self, path: written.append(self._df) or csv(self, path))
    assert writes.export_features_csv(spark, tables, str(tmp_path / "out")).count() == 2
    assert [sorts_of_input(df) for df in written] == [[]]
