"""Tests that boosting histograms are exact and much cheaper than scanning every row at each tree level."""

import numpy as np
import pytest

from loadloom.models import boosting
from loadloom.models.stations import alone


@pytest.mark.parametrize("rows", [0, 900, 40_000])
def test_histogram_counts_and_sums_are_exact_at_any_size(rows):
    rng = np.random.default_rng(0)
    bin_indices = rng.integers(0, 4, (rows, 2)) + [0, 4]
    residuals = rng.integers(-(2**24), 2**24, rows).astype(float)
    expected = [
        np.bincount(bin_indices.ravel(), weights, 8)
        for weights in (None, residuals.repeat(2))
    ]
    np.testing.assert_array_equal(
        boosting._counts_and_sums(bin_indices, residuals, 8), expected
    )


def test_tree_scans_each_value_at_most_twice(monkeypatch):
    features = np.random.default_rng(0).normal(size=(10, 1000))
    scan_sizes = []
    original_bincount = np.bincount

    def bincount_spy(bin_indices, weights=None, minlength=0):
        scan_sizes.append(len(bin_indices) * (minlength >= 32))
        return original_bincount(bin_indices, weights, minlength)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    assert boosting.compute_feature_gains(
        features, features.sum(axis=0) / 20, np.arange(1000) < 800, 1, alone
    ).any()
    assert sum(scan_sizes) <= 2 * 3 * 800


def test_histogram_contains_only_splittable_bins(monkeypatch):
    binary_features = np.random.default_rng(0).integers(0, 2, (10, 1000)) * 1.0
    histogram_sizes = []
    original_counts_and_sums = boosting._counts_and_sums
    binary_features[::2] = np.arange(1000) < 19
    monkeypatch.setattr(
        boosting,
        "_counts_and_sums",
        lambda *args: histogram_sizes.append(args[-1])
        or original_counts_and_sums(*args),
    )
    gains = boosting.compute_feature_gains(
        binary_features, binary_features.sum(axis=0) / 10, np.arange(1000) < 800, 30
    )
    assert (gains > 0).tolist() == [False, True] * 5
    assert max(histogram_sizes) <= 2 * 3 * 2
