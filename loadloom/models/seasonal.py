"""Seasonal-trend decomposition based on STL (Cleveland et al., 1990), with weighted means as smoothers.

The seasonal component may drift from week to week, and each pass downweights rows with large residuals. The outlier
threshold is computed over the whole station. Everything else is local, so blocks only need a fixed overlap.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.domain import PREFIXES, STATION, TARGETS, STEPS_PER_WEEK
from loadloom.functions.numbers import finite
from loadloom.models.kernels import Record
from loadloom.models.stations import (
    MIN_MAGNITUDE,
    AllReduce,
    map_stations,
    estimate_median,
    build_histogram,
)
from loadloom.operators.decomposition import (
    DECOMPOSITION_FEATURES,
    MIN_ROWS,
    COMPONENTS,
)
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO
from loadloom.operators.series import IS_OWN, Series

_ROBUST_PASSES = 4
_SEASON_RADIUS_WEEKS = 3

# Each pass depends on the nearby weeks, one more row and two half-week windows. The initial estimate and the
# asymmetric windows at the series boundaries add less than two weeks to that.
_OVERLAP_ROWS = (
    _ROBUST_PASSES * ((_SEASON_RADIUS_WEEKS + 1) * STEPS_PER_WEEK + 1)
    + 2 * STEPS_PER_WEEK
)

# Adjacent rows are a fallback when a time slot is an outlier in every week. Their weight is too low to blur a sharp step.
_NEIGHBOUR_WEIGHT = 0.05


def decompose_robust(series: Series) -> DataFrame:
    """Decompose both targets into trend, seasonal and residual components. Missing values must already be filled."""
    range_aggs = {
        f"{name}_{agg}": F.expr(f"{agg}({name})")
        for name in TARGETS
        for agg in ("min", "max")
    }
    blocks = series.with_totals(range_aggs, ROW_NO).whole_or_cut(
        before=_OVERLAP_ROWS, after=_OVERLAP_ROWS
    )
    value_cols = (*TARGETS, *DECOMPOSITION_FEATURES)
    schema = ", ".join(
        ["reading_id array<long>", *(f"{name} array<double>" for name in value_cols)]
    )
    decomposed = map_stations(blocks, _decompose_block, schema).select(
        STATION, F.inline(F.arrays_zip("reading_id", *value_cols))
    )
    return decomposed.withColumns({name: finite(name) for name in value_cols})


def _decompose_block(block: Record, agree: AllReduce) -> Iterator[Record]:
    columns, is_own = {"reading_id": block["reading_id"]}, block[IS_OWN]
    for target, prefix in PREFIXES.items():
        observed = block[target]
        min_value = block[f"{target}_min"][0]
        trend = seasonal = np.full_like(observed, np.nan)
        if block[SERIES_LENGTH][0] >= MIN_ROWS and not np.isnan(min_value):
            scale = block[f"{target}_max"][0] - min_value or 1.0
            trend, seasonal = _robust_fit((observed - min_value) / scale, is_own, agree)
            trend = min_value + scale * trend
            seasonal = scale * seasonal
        components = zip(COMPONENTS, (trend, seasonal, observed - trend - seasonal))
        columns |= {
            target: observed,
            **{f"{prefix}_{component}": values for component, values in components},
        }
    yield {name: values[is_own] for name, values in columns.items()}


def _robust_fit(
    values: np.ndarray, is_own: np.ndarray, agree: AllReduce
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the trend and seasonal components. Requires at least two weeks of values scaled to [0, 1]."""

    def compute_bisquare_weights(residuals: np.ndarray) -> np.ndarray:
        abs_residuals = np.abs(residuals)
        threshold = agree(
            lambda: np.append(
                build_histogram(abs_residuals[is_own]), abs_residuals[is_own].sum()
            ),
            _outlier_threshold,
        )
        return (1 - np.minimum(abs_residuals / threshold, 1) ** 2) ** 2 + 1e-6

    # Start from a rolling median: with few weeks to compare, only adjacent rows reveal which week has the spike.
    fitted = np.median(
        sliding_window_view(np.pad(values, 2, mode="reflect"), 5), axis=1
    )
    trend = _weekly_mean(fitted, np.ones_like(values))
    for _ in range(_ROBUST_PASSES):
        weights = compute_bisquare_weights(values - fitted)
        cycle = _smooth_across_weeks(weights * (values - trend)) / _smooth_across_weeks(
            weights
        )
        seasonal = cycle - _weekly_mean(cycle, np.ones_like(values))
        trend = _weekly_mean(values - seasonal, weights)
        fitted = trend + seasonal
    return trend, seasonal


def _outlier_threshold(totals: np.ndarray) -> float:
    """Return six times the median absolute residual, or the mean absolute residual if the median is near zero."""
    median = estimate_median(totals[:-1])
    return (
        6 * median
        if median > 2 * MIN_MAGNITUDE
        else max(totals[-1] / totals[:-1].sum(), MIN_MAGNITUDE)
    )


def _weekly_mean(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the centered one-week weighted moving average, using the nearest full week at the boundaries."""
    start = np.clip(
        np.arange(len(values)) - STEPS_PER_WEEK // 2, 0, len(values) - STEPS_PER_WEEK
    )
    cum_values, cum_weights = (
        np.concatenate([[0.0], np.cumsum(terms)])
        for terms in (values * weights, weights)
    )
    return (cum_values[start + STEPS_PER_WEEK] - cum_values[start]) / (
        cum_weights[start + STEPS_PER_WEEK] - cum_weights[start]
    )


def _smooth_across_weeks(values: np.ndarray) -> np.ndarray:
    """Return tricube-weighted sums over the same time slot in nearby weeks."""
    smoothed = np.convolve(
        values, [_NEIGHBOUR_WEIGHT, 1.0, _NEIGHBOUR_WEIGHT], mode="same"
    )
    total = smoothed.copy()
    for weeks in range(1, _SEASON_RADIUS_WEEKS + 1):
        weight = (1 - (weeks / (_SEASON_RADIUS_WEEKS + 1)) ** 3) ** 3
        lag = weeks * STEPS_PER_WEEK
        total[lag:] += weight * smoothed[:-lag]
        total[:-lag] += weight * smoothed[lag:]
    return total
