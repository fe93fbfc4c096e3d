"""Studies around the panel VARs, against plain linear algebra."""

import numpy as np
import pytest

from panelcast import schemas
from panelcast.operators import var_studies as studies

NAMES = schemas.VAR_VARIABLES


def test_f_tail_matches_known_quantiles():
    # Upper 5% points from published tables.
    for d1, d2, point in ((1, 10, 4.965), (2, 9, 4.256), (5, 5, 5.050), (12, 120, 1.834)):
        assert studies.f_tail(point, d1, d2) == pytest.approx(0.05, abs=2e-4)
    assert studies.f_tail(0.0, 3, 50) == 1.0 and 0 <= studies.f_tail(1e6, 3, 50) < 1e-9


def test_unit_roots():
    noise = np.random.default_rng(4).standard_normal(400)
    assert studies.unit_root(noise)[3] and not studies.unit_root(noise.cumsum())[3]
    for x in (noise[:27], np.ones(100), np.arange(100.0)):
        assert studies.unit_root(x) == (None, None, None, None)
    lags, nobs, stat, _ = studies.unit_root(noise[:28])
    assert nobs == 27 - lags and np.isfinite(stat)
