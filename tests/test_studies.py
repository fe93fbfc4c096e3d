"""Breaks, long-run relations and seasonal patterns, against exhaustive search and planted answers."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from panelcast.operators import breaks, cointegration, seasonal


def best_cuts(x, shortest):
    """All allowed cuts, scored one by one: (score, number of breaks, breaks)."""
    n, per_count = len(x), {}
    for b in range(n // shortest):
        for cut in combinations(range(shortest, n), b):
            edges = [0, *cut, n]
            if min(np.diff(edges)) >= shortest:
                rss = sum(((x[a:z] - x[a:z].mean()) ** 2).sum() for a, z in zip(edges, edges[1:]))
                if b not in per_count or rss < per_count[b][0] - 1e-9:
                    per_count[b] = (rss, cut)
    scores = [(n * np.log(rss / n) + (2 * b + 1) * np.log(n) if rss > 1e-9 else -np.inf, b, cut)
              for b, (rss, cut) in per_count.items()]
    return [0, *min(scores)[2]]


@pytest.mark.parametrize("seed", range(12))
def test_breaks_equal_trying_every_cut(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=22) + np.repeat(rng.integers(0, 4, 4), [5, 6, 4, 7]) * 2.0
    assert breaks.segment_starts(x, 4) == best_cuts(x, 4)
    # Whole numbers with many ties.
    x = rng.integers(0, 2, 20).astype(float)
    assert breaks.segment_starts(x, 4) == best_cuts(x, 4)


def test_breaks_of_flat_short_and_stepped_features():
    assert breaks.segment_starts(np.full(200, 0.1)) == [0]
    assert breaks.segment_starts(np.arange(59.0)) == []
    assert breaks.segment_starts(np.repeat([0.1, 7.3], [70, 90])) == [0, 70]


def test_relations_match_the_eigenvalues_of_the_moment_matrices():
    rng = np.random.default_rng(2)
    y = rng.normal(size=(300, 3)).cumsum(axis=0)
    y[:, 1] = y[:, 0] + rng.normal(size=300)
    found = cointegration.trace_test(y)
    d = np.diff(y, axis=0)
    z = np.column_stack([np.ones(298), d[:-1]])
    clear = np.eye(298) - z @ np.linalg.inv(z.T @ z) @ z.T
    r0, r1 = clear @ d[1:], clear @ y[1:-1]
    s00, s01, s11 = r0.T @ r0 / 298, r0.T @ r1 / 298, r1.T @ r1 / 298
    e = np.sort(np.linalg.eigvals(np.linalg.inv(s11) @ s01.T @ np.linalg.inv(s00) @ s01).real)[::-1]
    assert [f[0] for f in found] == pytest.approx(e.tolist(), rel=1e-8)
    assert found[1][1] == pytest.approx(-298 * np.log(1 - e[1:]).sum(), rel=1e-8)


def test_one_planted_relation_is_found_about_nineteen_times_in_twenty():
    hits = 0
    for seed in range(100):
        rng = np.random.default_rng(seed)
        y = rng.normal(size=(300, 3)).cumsum(axis=0)
        y[:, 1] = y[:, 0] + rng.normal(size=300)
        none, one, _ = (stat for _, stat in cointegration.trace_test(y))
        assert none > cointegration.CRITICAL_VALUES[0]
        hits += one <= cointegration.CRITICAL_VALUES[1]
    assert 88 <= hits <= 99


def test_yields_that_never_move_apart_cannot_be_tested():
    y = np.random.default_rng(3).normal(size=(100, 3)).cumsum(axis=0)
    assert cointegration.trace_test(y[:29]) == []
    y[:, 2] = 4.0
    assert cointegration.trace_test(y) == []
    y[:, 2] = y[:, 0] - y[:, 1]
    assert cointegration.trace_test(y) == []


def test_a_planted_seasonal_pattern_is_found():
    t = np.arange(240)
    pattern = np.tile(np.sin(np.arange(12) * np.pi / 6) * 5, 20)
    trend, season = seasonal.decompose(100 + 0.3 * t + pattern)
    assert season == pytest.approx(pattern, abs=1e-6) and trend == pytest.approx(100 + 0.3 * t, abs=1e-6)
    noisy = pattern + np.random.default_rng(1).normal(size=240).cumsum()
    (trend, season), (more_trend, more_season) = seasonal.decompose(noisy), seasonal.decompose(3 * noisy + 50)
    assert more_season == pytest.approx(3 * season) and more_trend == pytest.approx(3 * trend + 50)


def test_local_lines_fit_weighted_regressions():
    x = np.random.default_rng(5).normal(size=30)
    for n, span, beyond in ((30, 7, 1), (30, 23, 0), (4, 7, 1)):
        got = seasonal.local_lines(n, span, beyond) @ x[:n]
        for row, at in enumerate(range(-beyond, n + beyond)):
            near = sorted(range(n), key=lambda i: abs(i - at))[:span]
            far = max(abs(i - at) for i in near) + max(0, span - n) // 2
            w = np.array([(1 - (abs(i - at) / far) ** 3) ** 1.5 for i in near])
            line = np.linalg.lstsq(np.column_stack([w, w * near]), w * x[near], rcond=None)[0]
            assert got[row] == pytest.approx(line[0] + line[1] * at)


def test_gaps_are_bridged_and_sparse_series_left_out(spark):
    months = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(80)]
    rows = [("P", "FULL", m, None if i in (0, 9, 10) else float(i)) for i, m in enumerate(months)]
    rows += [("P", "SHORT", m, 1.0) for m in months[:35]]
    rows += [("P", "SPARSE", m, 1.0) for m in [*months[:36], dt.date(2010, 1, 1)]]
    monthly = spark.createDataFrame(rows, "panel string, series_id string, month date, value double")
    got = seasonal.seasonal_adjustment(monthly).orderBy("month").collect()
    assert {r["series_id"] for r in got} == {"FULL"} and len(got) == 77
    assert [r["adjusted"] for r in got] == pytest.approx([r["value"] for r in got], abs=1e-8)


def test_smoothing_takes_no_weights_for_every_pair_of_positions():
    x = np.random.default_rng(5).normal(size=1100).cumsum()
    for n, span in ((20, 23), (46, 23), (47, 23), (400, 13), (1100, 23)):
        assert seasonal.fit_lines(x[:n], span) == pytest.approx(seasonal.local_lines(n, span) @ x[:n], abs=1e-9)
    for n in (36, 41, 599):
        smooth = seasonal.smooth_months(x[:n])
        for m in range(12):
            years = x[m:n:12]
            assert smooth[m::12] == pytest.approx(seasonal.local_lines(len(years), 7, 1) @ years, abs=1e-9)
    seasonal.local_lines.cache_clear()
    for n in range(1000, 1100):
        seasonal.decompose(x[:n])
    # Weights are kept for both spans and the numbers of years, not for each length.
    assert seasonal.local_lines.cache_info().currsize < 15
