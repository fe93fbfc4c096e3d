"""Reading with declared schemas and encoding features for storage."""

import datetime as dt
from decimal import Decimal

from panelcast import schemas
from panelcast.operators import features
from panelcast.sources.tables import scan_observations


def test_missing_table_reads_empty_with_its_schema(spark, tmp_path):
    df = scan_observations(spark, str(tmp_path / "absent.parquet"))
    assert df.count() == 0
    assert df.schema == schemas.OBSERVATIONS


def test_nan_reads_as_null(spark, tmp_path):
    path = str(tmp_path / "obs.parquet")
    rows = [("P", "X", dt.date(2020, 1, 1), float("nan"), dt.datetime(2020, 1, 1)),
            ("P", "X", dt.date(2020, 1, 2), 1.5, dt.datetime(2020, 1, 1))]
    spark.createDataFrame(rows, schemas.OBSERVATIONS).write.parquet(path)
    values = sorted((r["date"], r["value"]) for r in scan_observations(spark, path).collect())
    assert [v for _, v in values] == [None, 1.5]


def test_encode_features_rounds_to_eighteen_places_and_drops_non_finite(spark):
    cols = ", ".join(f"{c} {'int' if c == 'recession_regime' else 'double'}" for c in schemas.FEATURE_COLUMNS)
    row = ("P", dt.date(2020, 1, 1), 0.1, float("nan"), float("inf"), 1e25, -2.5, 1 / 3, None, 1)
    df = spark.createDataFrame([row], f"panel string, month date, {cols}")
    out = features.encode_features(df).collect()[0]
    assert out["inflation_yoy"] == Decimal("0.100000000000000000")
    assert out["core_inflation_yoy"] is None and out["spread_10y_2y"] is None
    assert out["spread_10y_3m"] is None
    assert out["real_10y_rate"] == Decimal("-2.500000000000000000")
    assert out["real_fedfunds_rate"] == Decimal("0.333333333333333300")
    assert out["industrial_production_yoy"] is None and out["recession_regime"] == 1
