"""Small hand-built inputs for the edge-case tests."""

import datetime as dt

from panelcast import schemas

T0 = dt.datetime(2020, 1, 1, 0, 0, 0)
T1 = dt.datetime(2021, 1, 1, 0, 0, 0)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def observations(spark, rows, panel="P"):
    """rows: (series_id, 'YYYY-MM-DD', value[, created_at])."""
    data = [(panel, r[0], d(r[1]), r[2], r[3] if len(r) > 3 else T0) for r in rows]
    return spark.createDataFrame(data, schemas.OBSERVATIONS)
