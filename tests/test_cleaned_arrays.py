"""Tests that per-station imputation and quantiles are exact without a full sort."""

import numpy as np
import pandas as pd
import pytest

from loadloom.models import training_table
from loadloom.operators import window_arrays
from loadloom.operators.cleaning import WINSOR_QUANTILES


@pytest.mark.parametrize("rows", [1, 2, 95, 1001, 5003])
def test_winsor_bounds_match_quantiles_with_ties_and_periodic_data(rows):
    rng = np.random.default_rng(0)
    indices = np.arange(rows)
    columns = np.array(
        [
            rng.standard_cauchy(rows),
            rng.integers(0, 3, rows),
            indices,
            -indices,
            indices % 156,
        ]
    )
    np.testing.assert_array_equal(
        training_table._compute_winsor_bounds(columns),
        np.quantile(columns, WINSOR_QUANTILES, axis=1),
    )


def test_missing_values_are_filled_per_column():
    rng = np.random.default_rng(0)
    columns = np.where(rng.random((200, 4)) < 0.6, np.nan, rng.normal(size=(200, 4)))
    expected = pd.DataFrame(columns.T).ffill().bfill().fillna(0.0).T
    training_table._fill_missing(columns)
    np.testing.assert_array_equal(columns, expected)


def test_quantiles_sort_only_a_small_fraction_of_values(monkeypatch):
    load = np.random.default_rng(0).random(10_000)
    sort_sizes = []
    original_sort = np.sort
    monkeypatch.setattr(
        np,
        "sort",
        lambda values: sort_sizes.append(values.size) or original_sort(values),
    )
    training_table._compute_winsor_bounds(load[None])
    quantiles = dict(window_arrays._quantiles(load))
    assert sum(sort_sizes) < len(load) / 10
    for name, q in (("q10_48", 0.1), ("q90_48", 0.9)):
        np.testing.assert_allclose(
            quantiles[name], pd.Series(load).rolling(48, 1).quantile(q), rtol=1e-12
        )
