"""Properties over generated observations: grid size, idempotent upserts, partition independence."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelcast.operators import align
from panelcast.plans import upserts
from tests.frames import T0, observations

DAY0 = dt.date(2019, 1, 1)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["DGS10", "GDPC1", "CPIAUCSL", "XM1"]),
        st.integers(min_value=0, max_value=900),
        st.one_of(st.none(), st.floats(min_value=-5, max_value=5, allow_nan=False)),
        st.integers(min_value=0, max_value=3),
    ),
    min_size=1, max_size=25,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _obs(spark, rows):
    return observations(spark, [(s, (DAY0 + dt.timedelta(days=day)).isoformat(), v, T0 + dt.timedelta(hours=h))
                                for s, day, v, h in rows])


@SETTINGS
@given(rows=rows_strategy)
def test_grid_has_months_times_series_rows(spark, rows):
    obs = _obs(spark, rows)
    days = [DAY0 + dt.timedelta(days=d) for _, d, _, _ in rows]
    lo, hi = min(days), max(days)
    months = (hi.year - lo.year) * 12 + hi.month - lo.month + 1
    series = len({s for s, _, _, _ in rows})
    long = align.monthly_long(obs)
    assert long.count() == months * series
    assert sorted(long.collect()) == sorted(align.monthly_long(obs.repartition(5)).collect())


@SETTINGS
@given(rows=rows_strategy, new=rows_strategy)
def test_upsert_is_idempotent(spark, tmp_path_factory, rows, new):
    root = str(tmp_path_factory.mktemp("prop"))
    stored = _obs(spark, rows)
    batch = _obs(spark, new).groupBy("panel", "series_id", "date").agg({"value": "max"}) \
        .withColumnRenamed("max(value)", "value")
    run = dt.datetime(2030, 1, 1)
    first = sorted(upserts.upsert(spark, root, "macro_observations", batch, run, base=stored).collect())
    again = sorted(upserts.upsert(spark, root, "macro_observations", batch, run).collect())
    assert first == again
    keys = {(s, (DAY0 + dt.timedelta(days=d))) for s, d, _, _ in rows + new}
    assert len(first) == len(keys)
