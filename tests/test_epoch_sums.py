"""Per-block epoch sums match those from the full design matrix while using far less memory."""

import tracemalloc

import numpy as np
import pytest

from loadloom.domain import STEPS_PER_DAY
from loadloom.models import day_ahead
from loadloom.models.kernels import pack_array


@pytest.mark.parametrize(
    ("samples", "training"), [(1, 1), (70, 0), (700, 545), (2048, 9999)]
)
def test_block_sums_match_full_normal_equations(samples, training):
    rng = np.random.default_rng(0)
    window_indices = np.arange(samples)[:, None] + np.arange(STEPS_PER_DAY)
    steps = rng.normal(size=(samples + STEPS_PER_DAY - 1, 8))
    loads = rng.normal(size=samples + STEPS_PER_DAY - 1)
    origins = rng.normal(size=(samples, 1 + len(day_ahead.ORIGIN_INPUTS)))
    effects = (
        origins[:, None] * np.exp(-np.arange(STEPS_PER_DAY) * rate)[:, None]
        for rate in (0, 1 / 16)
    )
    design = np.concatenate([steps[window_indices], *effects], axis=2).reshape(
        window_indices.size, -1
    )
    weights = rng.normal(size=design.shape[1])
    train_resid, val_resid = np.split(
        loads[window_indices].ravel() - design @ weights, [training * STEPS_PER_DAY]
    )
    weighted = design[: len(train_resid)].T / np.maximum(np.abs(train_resid), 0.01)
    losses = [
        np.abs(train_resid).sum(),
        np.abs(val_resid).sum(),
        len(train_resid),
        len(val_resid),
    ]
    expected = np.concatenate(
        [
            losses,
            weighted @ train_resid,
            (weighted @ design[: len(train_resid)]).ravel(),
        ]
    )

    block = {
        "steps": pack_array(steps),
        "origins": pack_array(origins),
        "loads": pack_array(loads),
        "training": training,
    }
    tracemalloc.start()
    sums, (_, peak_bytes) = (
        day_ahead._block_sums(block, weights),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    np.testing.assert_allclose(sums, expected, rtol=1e-9, atol=1e-8)
    assert peak_bytes < 5 << 20
