"""A station's hyperparameter trials reuse computations that depend only on its sufficient statistics."""

from itertools import product

import numpy as np

from loadloom.domain import WEEK_HORIZON
from loadloom.models import week_model
from loadloom.models.week_model import Sums, WeekModel
from loadloom.operators.features import PREVIOUS_FEATURES
from loadloom.plans.training import DEFAULT_SETTINGS


def make_synthetic_sums() -> Sums:
    rng = np.random.default_rng(0)
    feature_names = [*PREVIOUS_FEATURES, "temp", "hour", "minute"]
    stats = Sums.over(
        feature_names,
        np.repeat([[-4.0], [4.0]], 2 + len(feature_names), axis=1),
        WEEK_HORIZON,
    )
    design = np.column_stack(
        [np.ones(200), rng.normal(size=(200, 2 + len(feature_names)))]
    )
    stats.gram[:], stats.cross[:] = design.T @ design, design.T @ rng.normal(
        size=(200, 14)
    )
    return stats


def test_trials_with_same_features_share_one_eigendecomposition(monkeypatch):
    trials = [
        DEFAULT_SETTINGS | {"top_k": k, "penalty": penalty}
        for penalty, k in product((1.0, 30.0, 900.0), (1, 5))
    ]
    independent_fits = [WeekModel.fit(make_synthetic_sums(), t) for t in trials]
    stats = make_synthetic_sums()
    calls = []
    eigh = np.linalg.eigh
    monkeypatch.setattr(
        np.linalg, "eigh", lambda matrix: calls.append(1) or eigh(matrix)
    )
    for trial, expected in zip(trials, independent_fits):
        np.testing.assert_array_equal(
            WeekModel.fit(stats, trial).slopes, expected.slopes
        )
    assert len(calls) == 2


def test_sufficient_stats_store_one_triangle_of_gram_matrix():
    stats = make_synthetic_sums()
    assert len(stats.flat) == stats.cells.size + 8 * 9 // 2 + stats.cross.size
    restored = Sums.over(stats.names, stats.bounds, stats.horizon, stats.flat)
    np.testing.assert_equal(
        [restored.cells, restored.gram, restored.cross],
        [stats.cells, stats.gram, stats.cross],
    )


def test_optimized_gram_matrix_and_row_medians_match_numpy():
    rng = np.random.default_rng(0)
    basis = week_model._BASIS
    weights = rng.random(len(basis))
    np.testing.assert_allclose(
        week_model._basis_gram_matrix(weights),
        (basis.T * weights) @ basis,
        rtol=0,
        atol=1e-11,
    )
    for n_days in range(1, 9):
        values = rng.choice([0.0, 0.3, 0.7, 1.1, 5.0, np.nan], (300, n_days))
        np.testing.assert_array_equal(
            week_model._row_medians(values), np.median(values, axis=1)
        )
