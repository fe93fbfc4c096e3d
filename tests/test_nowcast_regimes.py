"""GDP nowcasts against the constrained problem they solve; hidden regimes against all state paths."""

from itertools import product

import numpy as np
import pytest

from panelcast.operators import nowcast, regimes


def dense_nowcast(gdp, monthly, q):
    """The least-change problem for quarter q as one linear system with multipliers."""
    m = 3 * (q + 1)
    past = [k for k in range(q) if np.isfinite(gdp[k])]
    lines = np.column_stack([monthly[:m], np.arange(m) / 100])
    steps = np.diff(np.eye(m), axis=0)
    mean = np.zeros((len(past), m))
    for i, k in enumerate(past):
        mean[i, 3 * k:3 * k + 3] = 1 / 3
    size, free = m + lines.shape[1], len(past)
    system = np.zeros((size + free, size + free))
    system[:m, :m] = steps.T @ steps
    constraint = np.hstack([mean, mean @ lines])
    system[size:, :size], system[:size, size:] = constraint, constraint.T
    solution = np.linalg.solve(system, np.concatenate([np.zeros(size), gdp[past]]))
    return (solution[m - 3:m] + lines[-3:] @ solution[m:size]).mean()


def test_nowcasts_solve_the_constrained_problem():
    rng = np.random.default_rng(1)
    monthly = rng.normal(size=(120, 2)).cumsum(axis=0) * 0.01 + 4
    gdp = (monthly @ [0.5, 0.7]).reshape(40, 3).mean(axis=1) + rng.normal(size=40).cumsum() * 0.002 + 3
    gdp[[7, 30, 39]] = np.nan
    found = {q: (estimate, carried) for q, estimate, carried in nowcast.nowcasts(gdp, monthly)}
    assert sorted(found) == list(range(21, 40)) and found[31][1] == gdp[29]
    for q, (estimate, _) in found.items():
        assert estimate == pytest.approx(dense_nowcast(gdp, monthly, q), abs=1e-7)
    # Later quarters have no say, and an indicator that never moves leaves the solution open.
    early = nowcast.nowcasts(gdp[:25], monthly[:75])
    assert [e[1] for e in early] == pytest.approx([found[q][0] for q in range(21, 25)])
    monthly[:, 1] = 4.0
    assert nowcast.nowcasts(gdp, monthly) == []


def test_state_chances_equal_a_sum_over_all_paths():
    x = np.random.default_rng(2).normal(size=(7, 3))
    x[2, 1] = x[4] = np.nan
    chain = regimes.Chain(np.array([0.9, 0.7]), np.array([[0.5, 0.2, 0.1], [-1.0, -0.4, 0.3]]), np.array([1.0, 0.5, 2.0]))
    total, in_one, moves = 0.0, np.zeros(7), np.zeros((2, 2))
    for path in product((0, 1), repeat=7):
        p = 0.5
        for a, b in zip(path, path[1:]):
            p *= chain.stay[a] if a == b else 1 - chain.stay[a]
        for row, s in zip(x, path):
            for value, mean, var in zip(row, chain.mean[s], chain.variance):
                if np.isfinite(value):
                    p *= np.exp(-(value - mean) ** 2 / 2 / var) / np.sqrt(2 * np.pi * var)
        total += p
        in_one += p * np.array(path)
        for a, b in zip(path, path[1:]):
            moves[a, b] += p
    chance, pairs, likelihood = regimes.smooth(x, chain)
    assert chance[:, 1] == pytest.approx(in_one / total) and pairs == pytest.approx(moves / total)
    assert likelihood == pytest.approx(np.log(total))


def test_planted_regimes_are_found_and_the_likelihood_never_falls():
    rng = np.random.default_rng(3)
    state = np.repeat([0, 1, 0, 1, 0], [80, 14, 90, 20, 60])
    x = rng.normal(size=(len(state), 3)) - 3 * state[:, None]
    x[rng.random(x.shape) < 0.05] = np.nan
    _, chance, history = regimes.fit_chain(regimes.standardised(x))
    assert ((chance > 0.5) == state).mean() > 0.98
    assert len(history) == 101 and min(np.diff(history)) > -1e-8
    x[:, 0] = 0.1
    assert regimes.standardised(x) is None and regimes.standardised(x[:47]) is None


def test_panels_fitted_together_equal_each_alone():
    rng = np.random.default_rng(4)
    alone = [rng.normal(size=(n, 3)) - 2 * (np.arange(n) % 40 < 9)[:, None] for n in (90, 60, 75)]
    alone[1][20] = np.nan
    together = np.full((3, 90, 3), np.nan)
    for at, x in enumerate(alone):
        together[at, :len(x)] = x
    chain, chance, history = regimes.fit_chain(together, 20)
    for at, x in enumerate(alone):
        own, own_chance, own_history = regimes.fit_chain(x, 20)
        assert chance[at, :len(x)] == pytest.approx(own_chance) and np.array(history)[:, at] == pytest.approx(np.array(own_history))
        assert chain.mean[at] == pytest.approx(own.mean) and chain.stay[at] == pytest.approx(own.stay)
