"""Comparing a Spark result with an expected pandas frame, ignoring row order."""

import numpy as np
import pandas as pd


def _norm(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert(None)
    if s.dtype == object and s.map(lambda x: isinstance(x, (list, np.ndarray))).any():
        return s.map(lambda x: None if x is None else str([str(v) for v in x]))
    return s


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, ordered: bool = False):
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    cols = list(actual.columns)
    a = actual.apply(_norm)
    e = expected.apply(_norm)
    if not ordered:
        key = [c for c in cols if a[c].dtype.kind not in "fc"]
        a = a.sort_values(key + [c for c in cols if c not in key], na_position="first").reset_index(drop=True)
        e = e.sort_values(key + [c for c in cols if c not in key], na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], e[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc" or c.endswith("_ms"):
            x = pd.to_numeric(x, errors="coerce").astype(float)
            y = pd.to_numeric(y, errors="coerce").astype(float)
            ok = (x.isna() & y.isna()) | np.isclose(x, y, rtol=rtol, atol=1e-12)
        else:
            ok = (x.isna() & y.isna()) | (x.astype(str) == y.astype(str))
        assert ok.all(), f"column {c} differs:\n{a[~ok].head()}\n{e[~ok].head()}"
