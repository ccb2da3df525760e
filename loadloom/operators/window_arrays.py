"""NumPy calendar and window features for a series that Spark has already grouped into a single task.

Spark window functions copy increasingly wide rows on each pass, which costs far more than the arithmetic. These
vectorized versions apply the same operations in the same order, so results are bit-identical. NaN represents null.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from loadloom.domain import EPSILON, PREFIXES, STEPS_PER_WEEK
from loadloom.functions.clock import MONTH_BEGIN_DAYS, PEAK_MINUTES
from loadloom.functions.numbers import ROUNDING_LIMIT
from loadloom.operators.decomposition import COMPONENTS
from loadloom.operators.features import (
    FEATURE_LOOKBACK,
    LAGS,
    QUANTILE_WIDTH,
    ROLLING_WIDTHS,
    TEMP_DIFFS,
)
from loadloom.operators.holidays import SHIFTS
from loadloom.operators.windows import lag_name, pooled_widths, split_window

NamedArrays = Iterator[tuple[str, np.ndarray]]

# Loads up to this value cannot overflow a sum of squares.
_SAFE_LOAD = 1e150

# The rolling quantiles need only this many of a window's smallest or largest values. _SORTING_PAIRS is a sorting
# network for that many values; _MERGING_PAIRS is a merge network for bitonic (ascending, then descending) input.
_OUTER_VALUES = 6
_SORTING_PAIRS = (
    (0, 5),
    (1, 3),
    (2, 4),
    (1, 2),
    (3, 4),
    (0, 3),
    (2, 5),
    (0, 1),
    (2, 3),
    (4, 5),
    (1, 2),
    (3, 4),
)
_MERGING_PAIRS = ((0, 4), (1, 5), (2, 4), (3, 5), (0, 1), (2, 3), (4, 5))

_DAY_MINUTES = 24 * 60
_EPOCH_WEEKDAY = 3


def calendar_features(ts: np.ndarray) -> dict[str, np.ndarray]:
    """Derive the ``CALENDAR_FEATURES`` from timestamps, which is cheaper than transferring them from Spark."""
    is_valid = ~np.isnat(ts)
    days, minutes = np.divmod(
        ts.astype("datetime64[m]").view(np.int64) * is_valid, _DAY_MINUTES
    )
    dates = days.view("datetime64[D]")
    weekday = (days + _EPOCH_WEEKDAY) % 7
    months = dates.astype("datetime64[M]")
    day = (dates - months).view(np.int64) + 1
    month = months.view(np.int64) % 12 + 1
    numeric_features = {
        "hour": minutes // 60,
        "minute": minutes % 60,
        "weekday": weekday,
        "month": month,
        "day": day,
    }
    for name, indices, period in (
        ("hour", minutes, _DAY_MINUTES),
        ("wday", weekday, 7),
    ):
        angles = np.arange(period) * (2 * np.pi / period)
        numeric_features |= {
            f"{trig_fn.__name__}_{name}": _round_six_decimals(trig_fn(angles))[indices]
            for trig_fn in (np.sin, np.cos)
        }
    flags = {
        "is_peak": (minutes >= PEAK_MINUTES[0]) & (minutes <= PEAK_MINUTES[1]),
        "is_month_begin": day <= MONTH_BEGIN_DAYS,
        "is_month_end": dates + 1 == months + 1,
    }
    features = {
        name: np.where(is_valid, values, np.nan)
        for name, values in numeric_features.items()
    }
    return features | {
        name: (mask & is_valid).astype(float) for name, mask in flags.items()
    }


def window_features(
    columns: Mapping[str, np.ndarray], count: int | None = None
) -> dict[str, np.ndarray]:
    """Compute the decomposition components and all features except the ``ROW_FEATURES``.

    ``columns`` must contain the prepared targets, ``temp`` and ``is_holiday``. If ``count`` is given, only the
    last ``count`` values of each feature are valid, and earlier ones may be omitted.
    """
    features = {}
    temp = columns["temp"]
    is_holiday = columns["is_holiday"]
    tail_slice = slice(
        None if count is None else -count - max(*ROLLING_WIDTHS, QUANTILE_WIDTH), None
    )
    with np.errstate(all="ignore"):
        for target, prefix in PREFIXES.items():
            load = columns[target]
            features |= {
                lag_name(prefix, offset): _lag(load, offset) for offset in LAGS
            }
            features[f"prev_{prefix}"] = features[lag_name(prefix, 1)]
            for feature_group in (
                _rolling(load[tail_slice]),
                _quantiles(load[tail_slice]),
                _trailing_components(load),
            ):
                features |= {
                    f"{prefix}_{name}": values for name, values in feature_group
                }
        features |= {
            f"temp_diff{offset}": _round_six_decimals(temp - _lag(temp, offset))
            for offset in TEMP_DIFFS
        }
    for shift in SHIFTS:
        features[f"before_holiday_{shift}"] = _lag(is_holiday[::-1], shift, 0.0)[::-1]
        features[f"after_holiday_{shift}"] = _lag(is_holiday, shift, 0.0)
    return features


def tail_features(columns: Mapping[str, np.ndarray], count: int) -> dict[str, float]:
    """Return the latest non-null values of the columns and their :func:`window_features` in the last ``count`` rows."""
    inputs = {
        name: values[-count - FEATURE_LOOKBACK :] for name, values in columns.items()
    }
    features = null_reference = inputs | window_features(inputs, count)
    if any((inputs[target] > _SAFE_LOAD).any() for target in PREFIXES):
        # NaN from overflow must not trigger a fallback to an earlier row. Recompute with zeroed loads to find true nulls.
        null_reference = inputs | window_features(
            inputs | {target: inputs[target] * 0 for target in PREFIXES}, count
        )
    offsets = np.isnan(
        [values[-count:][::-1] for values in null_reference.values()]
    ).argmin(axis=1)
    return {
        name: values[-1 - offset]
        for (name, values), offset in zip(features.items(), offsets.tolist())
    }


def _lag(values: np.ndarray, rows: int, default: float = np.nan) -> np.ndarray:
    if not rows:
        return values
    lagged = np.empty(values.shape)
    lagged[..., :rows], lagged[..., rows:] = default, values[..., :-rows]
    return lagged


def _round_six_decimals(values: np.ndarray) -> np.ndarray:
    scaled = (values * 1e6 + np.sign(values) * 0.5).astype(np.int64)
    return np.where(np.abs(values) < ROUNDING_LIMIT, scaled / 1e6, values)


def _rolling(load: np.ndarray) -> NamedArrays:
    is_valid = ~np.isnan(load)
    values = np.where(is_valid, load, 0.0)
    pivot = values[np.maximum.accumulate(np.arange(len(load)) * is_valid)]
    moments = {1: (is_valid.astype(float), values, np.zeros(len(load)))}
    for width in pooled_widths(ROLLING_WIDTHS):
        total_count, shifted_sum, shifted_sum_sq = np.zeros((3, len(load)))
        for length, offset in split_window(width):
            count, mean, m2 = (moment[: -offset or None] for moment in moments[length])
            delta = mean - pivot[offset:]
            weighted_delta = count * delta
            total_count[offset:] += count
            shifted_sum[offset:] += weighted_delta
            shifted_sum_sq[offset:] += m2
            shifted_sum_sq[offset:] += weighted_delta * delta
        shifted_mean = shifted_sum / np.maximum(total_count, 1.0)
        moments[width] = (
            total_count,
            pivot + shifted_mean,
            np.maximum(shifted_sum_sq - shifted_mean * shifted_sum, 0.0),
        )
    for width in ROLLING_WIDTHS:
        count, mean, m2 = moments[width]
        yield f"ma{width}", np.where(count > 0, mean, np.nan)
        yield f"std{width}", np.where(count > 1, np.sqrt(m2 / (count - 1)), np.nan)


def _quantiles(load: np.ndarray) -> NamedArrays:
    is_valid = ~np.isnan(load)
    row_indices = np.arange(len(load))
    smallest, largest = (
        sign * _rolling_smallest(np.where(is_valid, sign * load, np.inf))
        for sign in (1, -1)
    )
    cumulative_count = np.cumsum(is_valid)
    max_rank = (
        cumulative_count - _lag(cumulative_count, QUANTILE_WIDTH, 0.0) - 1
    ).astype(int)

    def interpolate_quantile(q: float) -> np.ndarray:
        rank = (q * max_rank).astype(int)
        lower, upper = (
            smallest[i, row_indices] if q < 0.5 else largest[max_rank - i, row_indices]
            for i in (rank, rank + 1)
        )
        lower = np.where(max_rank >= 0, lower, np.nan)
        return lower + np.where(rank < max_rank, upper - lower, 0.0) * (
            q * max_rank - rank
        )

    q90 = interpolate_quantile(0.9)
    yield f"q10_{QUANTILE_WIDTH}", interpolate_quantile(0.1)
    yield f"q90_{QUANTILE_WIDTH}", q90
    yield f"norm_{QUANTILE_WIDTH}", load / (q90 + EPSILON)


def _rolling_smallest(values: np.ndarray) -> np.ndarray:
    """Return each quantile window's smallest values, indexed (rank, row), by merging subwindows of doubling width."""
    padded, width = (
        np.append(np.full(QUANTILE_WIDTH - 1, np.inf), values),
        _OUTER_VALUES,
    )
    smallest = _apply_sorting_network(
        [padded[start : len(padded) + start - width + 1] for start in range(width)],
        _SORTING_PAIRS,
    )
    while width < QUANTILE_WIDTH:
        lower_half = [
            np.minimum(current[width:], previous[:-width])
            for current, previous in zip(smallest, smallest[::-1])
        ]
        smallest, width = _apply_sorting_network(lower_half, _MERGING_PAIRS), 2 * width
    return np.array(smallest)


def _apply_sorting_network(
    arrays: list[np.ndarray], comparators: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    for low, high in comparators:
        arrays[low], arrays[high] = np.minimum(arrays[low], arrays[high]), np.maximum(
            arrays[low], arrays[high]
        )
    return arrays


def _trailing_components(load: np.ndarray) -> NamedArrays:
    is_valid = ~np.isnan(load)
    running_totals = np.cumsum([np.where(is_valid, load, 0.0), is_valid], axis=1)
    trend = (
        np.divide(*(running_totals - _lag(running_totals, STEPS_PER_WEEK, 0.0)))
        .astype(np.float32)
        .astype(float)
    )
    detrended, lag_1w, lag_2w = (
        _lag(load - trend, offset) for offset in (0, STEPS_PER_WEEK, 2 * STEPS_PER_WEEK)
    )
    seasonal = (lag_1w + np.where(np.isnan(lag_2w), lag_1w, lag_2w)) / 2
    yield from zip(COMPONENTS, (trend, seasonal, detrended - seasonal))
