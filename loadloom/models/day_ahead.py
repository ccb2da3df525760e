"""Global day-ahead model shared by all stations: predicts the next day's load from five days of prepared rows.

The model is linear in two kinds of inputs. *Step inputs* describe the same time of day on the five previous days,
mainly those of the same type (working day or day off) as the forecast day. *Origin inputs* are the standardized
features of the last history row, including the encoded station; each has a constant effect and one that decays
over the day.

An epoch is one pass over all samples. Each block computes its absolute errors and its partial sums for an
iteratively reweighted least squares (IRLS) step. Spark aggregates them, so only a small array reaches the driver.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.domain import STEPS_PER_DAY, STATION
from loadloom.functions.numbers import training_count
from loadloom.models.epochs import EpochResult
from loadloom.models.kernels import (
    Record,
    map_groups,
    map_records,
    pack_array,
    sum_arrays,
)
from loadloom.operators.forecasts import explode_future_steps
from loadloom.operators.groups import join_group_stats
from loadloom.operators.holidays import with_holidays
from loadloom.operators.load_export import LOAD, LOAD_FEATURES
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO
from loadloom.operators.scaling import FleetScaler
from loadloom.operators.series import BLOCK, Series

PAST_DAYS = 5
PAST_STEPS = PAST_DAYS * STEPS_PER_DAY
SAMPLE_STEPS = PAST_STEPS + STEPS_PER_DAY

ORIGIN_INPUTS = (LOAD, *LOAD_FEATURES, "station_enc")
FORECAST_SCHEMA = (
    "step int, load_id long, energy_date timestamp_ntz, actual double, predicted double"
)

_BLOCK_SAMPLES = 2048
_NUM_STEP_INPUTS = 8

# Samples are summed in slices so their errors stay in the CPU cache. Each slice is split into bands of adjacent samples.
_SLICE_SAMPLES = 512
_BAND_SAMPLES = 32
_BAND_ROWS = _BAND_SAMPLES + STEPS_PER_DAY - 1

_DECAY = np.exp(-np.arange(_BAND_ROWS) / 16)
_EFFECT_BASIS = np.column_stack([np.ones(STEPS_PER_DAY), _DECAY[:STEPS_PER_DAY]])
_EFFECT_BASIS_PRODUCTS = np.column_stack([_EFFECT_BASIS, _DECAY[:STEPS_PER_DAY] ** 2])
_NUM_WEIGHTS = _NUM_STEP_INPUTS + _EFFECT_BASIS.shape[1] * (1 + len(ORIGIN_INPUTS))

# Standardized errors below this floor get the same IRLS weight.
_SMOOTHING = 1e-2

# L2 penalties that shrink the step and origin weights toward their initial values. They prevent overfitting on
# a few days of overlapping samples, while a full fleet's data outweighs them.
_PENALTIES = np.where(np.arange(_NUM_WEIGHTS) < _NUM_STEP_INPUTS, 5e3, 1e5)


def initial_weights() -> np.ndarray:
    """Return untrained weights that predict the median of similar days, or of all days if none is similar."""
    weights = np.zeros(_NUM_WEIGHTS)
    weights[:3] = 1.0
    return weights


def prepare_model_inputs(
    df: DataFrame, scaler: FleetScaler, *passthrough_cols: str
) -> DataFrame:
    """Select the row keys, ``passthrough_cols``, the standardized ``ORIGIN_INPUTS`` and the ``is_off`` day flag."""
    scaled = (
        f"({name} - {scaler[name][0]!r}d) / {scaler[name][1] or 1.0!r}d AS {name}"
        for name in ORIGIN_INPUTS
    )
    return df.selectExpr(
        STATION,
        ROW_NO,
        *passthrough_cols,
        *scaled,
        "is_holiday = 1 OR weekday(energy_date) > 4 AS is_off",
    )


def build_sample_blocks(
    series: Series, scaler: FleetScaler, offsets: DataFrame
) -> DataFrame:
    """Return one row per block of samples, with its packed inputs, packed loads and training sample count."""

    def pack_block(block: Record) -> Iterator[Record]:
        if len(block[LOAD]) >= SAMPLE_STEPS:
            steps, origins = _build_inputs(block)
            packed = {
                "steps": pack_array(steps),
                "origins": pack_array(origins),
                "loads": pack_array(block[LOAD][PAST_STEPS:]),
            }
            yield {"first_sample": block[ROW_NO][0], **packed}

    inputs = prepare_model_inputs(
        series.at_least(SAMPLE_STEPS).blocks(
            after=SAMPLE_STEPS - 1, size=_BLOCK_SAMPLES
        ),
        scaler,
        BLOCK,
    )
    schema = "first_sample long, steps binary, origins binary, loads binary"
    blocks = join_group_stats(
        map_groups(inputs, [STATION, BLOCK], ROW_NO, pack_block, schema), offsets, BLOCK
    )
    num_train = training_count("samples_total") - F.expr(
        "samples_before + first_sample - 1"
    )
    return blocks.select(
        STATION,
        BLOCK,
        "steps",
        "origins",
        "loads",
        F.greatest(num_train, F.lit(0)).alias("training"),
    )


def run_pass(blocks: DataFrame, weights: np.ndarray) -> EpochResult:
    """Evaluate ``weights`` on all samples and take one IRLS step. Requires at least one training sample."""
    partial_sums = map_records(
        blocks,
        lambda block: [{"sums": _block_sums(block, weights)}],
        "sums array<double>",
    )
    sums = np.array(partial_sums.agg(sum_arrays("sums")).first()[0])
    losses = sums[:2] / sums[2:4]
    neg_gradient = sums[4 : 4 + _NUM_WEIGHTS]
    hessian = sums[4 + _NUM_WEIGHTS :].reshape(_NUM_WEIGHTS, _NUM_WEIGHTS)
    update = np.linalg.solve(
        hessian + np.diag(_PENALTIES),
        neg_gradient - _PENALTIES * (weights - initial_weights()),
    )
    return EpochResult(*losses.tolist(), weights + update)


def forecast_last_day(
    series: Series, scaler: FleetScaler, weights: np.ndarray
) -> DataFrame:
    """Backtest the last day of each station with enough history, returning the ``actual`` and ``predicted`` load."""
    return _forecast(
        series.at_least(SAMPLE_STEPS).tail(SAMPLE_STEPS).rows, scaler, weights
    )


def forecast_next_day(
    series: Series, holidays: DataFrame, scaler: FleetScaler, weights: np.ndarray
) -> DataFrame:
    """Return the next day's ``predicted`` load for each station with at least five days of rows."""
    history = series.at_least(PAST_STEPS).tail(PAST_STEPS).rows
    origins = history.where(f"{ROW_NO} = {SERIES_LENGTH}").selectExpr(
        STATION, SERIES_LENGTH, "energy_date AS origin_ts"
    )
    future = explode_future_steps(origins, STEPS_PER_DAY).selectExpr(
        STATION, f"{SERIES_LENGTH} + step AS {ROW_NO}", "ts AS energy_date"
    )
    sample_df = history.unionByName(
        with_holidays(future, holidays, "energy_date"), allowMissingColumns=True
    )
    return _forecast(sample_df.fillna({"load_id": 0}), scaler, weights).drop(
        "load_id", "actual"
    )


def _forecast(
    sample_df: DataFrame, scaler: FleetScaler, weights: np.ndarray
) -> DataFrame:
    mean, std = scaler[LOAD]

    def predict_station(columns: Record) -> Iterator[Record]:
        forecast = _predict(*_build_inputs(columns), weights)[0] * (std or 1.0) + mean
        for step, predicted in enumerate(forecast, 1):
            passthrough = {
                name: columns[name][PAST_STEPS + step - 1]
                for name in ("load_id", "energy_date", "actual")
            }
            yield {"step": step, **passthrough, "predicted": predicted}

    inputs = prepare_model_inputs(
        sample_df, scaler, "load_id", "energy_date", f"{LOAD} AS actual"
    )
    return map_groups(inputs, [STATION], ROW_NO, predict_station, FORECAST_SCHEMA)


def _build_inputs(columns: Record) -> tuple[np.ndarray, np.ndarray]:
    """Build the step inputs for each row after the first five days and the origin inputs for each sample."""
    load, is_off = columns[LOAD], columns["is_off"]
    lag_idx = np.arange(PAST_STEPS, len(load))[:, None] - STEPS_PER_DAY * np.arange(
        1, PAST_DAYS + 1
    )
    lagged_loads = load[lag_idx]
    is_similar = is_off[lag_idx] == is_off[PAST_STEPS:, None]
    num_similar = is_similar.sum(axis=1)
    has_similar = num_similar > 0
    sorted_loads = np.sort(np.where(is_similar, lagged_loads, np.inf), axis=1)
    median_idx = np.column_stack([(num_similar - 1) // 2, num_similar // 2])
    median_similar = np.where(
        has_similar,
        np.take_along_axis(sorted_loads, median_idx, axis=1).mean(axis=1),
        0.0,
    )
    latest_similar = lagged_loads[
        np.arange(len(lagged_loads)), is_similar.argmax(axis=1)
    ]
    median_all = np.median(lagged_loads, axis=1)
    first_off = ~has_similar & is_off[PAST_STEPS:]
    first_working = ~has_similar & ~is_off[PAST_STEPS:]
    steps = [
        median_similar,
        median_all * first_off,
        median_all * first_working,
        latest_similar * has_similar,
        median_all * has_similar,
        first_off,
    ]
    steps += [
        columns[f"load_{stat}{STEPS_PER_DAY}"][lag_idx[:, 0]] * first_off
        for stat in ("ma", "std")
    ]
    origins = [np.ones(len(load)), *(columns[name] for name in ORIGIN_INPUTS)]
    return (
        np.column_stack(steps),
        np.column_stack(origins)[PAST_STEPS - 1 : -STEPS_PER_DAY],
    )


def _predict(steps: np.ndarray, origins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    origin_weights = weights[_NUM_STEP_INPUTS:].reshape(_EFFECT_BASIS.shape[1], -1)
    return (
        sliding_window_view(steps @ weights[:_NUM_STEP_INPUTS], STEPS_PER_DAY)
        + origins @ origin_weights.T @ _EFFECT_BASIS.T
    )


def _block_sums(block: Record, weights: np.ndarray) -> np.ndarray:
    """Return the error sums and counts for both splits, followed by the training split's weighted normal equations."""
    steps = np.frombuffer(block["steps"]).reshape(-1, _NUM_STEP_INPUTS)
    origins = np.frombuffer(block["origins"]).reshape(
        len(steps) - STEPS_PER_DAY + 1, -1
    )
    loads, sums = np.frombuffer(block["loads"]), 0.0
    for start in range(0, len(origins), _SLICE_SAMPLES):
        origin_slice = origins[start : start + _SLICE_SAMPLES]
        rows = slice(start, start + len(origin_slice) + STEPS_PER_DAY - 1)
        num_train = min(max(block["training"] - start, 0), len(origin_slice))
        sums += _sample_sums(steps[rows], origin_slice, loads[rows], num_train, weights)
    return sums


def _sample_sums(
    steps: np.ndarray,
    origins: np.ndarray,
    loads: np.ndarray,
    num_train: int,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute :func:`_block_sums` for consecutive samples, using the first ``num_train`` for training."""
    errors = sliding_window_view(loads, STEPS_PER_DAY) - _predict(
        steps, origins, weights
    )
    train_errors = np.abs(errors[:num_train])
    val_errors = np.abs(errors[num_train:])
    irls_weights = 1 / np.maximum(train_errors, _SMOOTHING)
    weighted_errors, origins = irls_weights * errors[:num_train], origins[:num_train]

    band_weights = _to_banded(irls_weights)
    row_idx = np.arange(0, num_train, _BAND_SAMPLES)[:, None] + np.arange(_BAND_ROWS)
    row_weighted_errors, row_weights = (
        np.bincount(
            row_idx.ravel(), (np.ones(_BAND_SAMPLES) @ terms).ravel(), len(steps)
        )[: len(steps)]
        for terms in (_to_banded(weighted_errors), band_weights)
    )
    neg_gradient = np.concatenate(
        [
            row_weighted_errors @ steps,
            ((weighted_errors @ _EFFECT_BASIS).T @ origins).ravel(),
        ]
    )
    # The decay is exponential, so a sample's decay is its band's decay divided by the value at the sample's first step.
    band_steps = steps.take(row_idx, axis=0, mode="clip")
    effects = (
        band_weights @ band_steps,
        band_weights @ (band_steps * _DECAY[:, None]) / _DECAY[:_BAND_SAMPLES, None],
    )
    cross_terms = np.hstack(
        [
            effect.reshape(-1, _NUM_STEP_INPUTS)[:num_train].T @ origins
            for effect in effects
        ]
    )
    constant, mixed, decaying = (
        (origins.T * basis_weights) @ origins
        for basis_weights in _EFFECT_BASIS_PRODUCTS.T @ irls_weights.T
    )
    origin_hessian = np.vstack(
        [np.hstack([constant, mixed]), np.hstack([mixed, decaying])]
    )
    hessian = np.vstack(
        [
            np.hstack([(steps.T * row_weights) @ steps, cross_terms]),
            np.hstack([cross_terms.T, origin_hessian]),
        ]
    )
    return np.concatenate(
        [
            [train_errors.sum(), val_errors.sum(), train_errors.size, val_errors.size],
            neg_gradient,
            hessian.ravel(),
        ]
    )


def _to_banded(terms: np.ndarray) -> np.ndarray:
    """Convert (sample, step) to (band, sample, row), with zeros for rows outside a sample's horizon.

    Reshaping the padded buffer with a stride one element shorter shifts each sample one position past the previous one.
    """
    num_bands = -(-len(terms) // _BAND_SAMPLES)
    padded = np.zeros((num_bands, _BAND_SAMPLES * (_BAND_ROWS + 1)))
    padded.reshape(-1, _BAND_ROWS + 1)[: len(terms), :STEPS_PER_DAY] = terms
    return padded[:, :-_BAND_SAMPLES].reshape(num_bands, _BAND_SAMPLES, _BAND_ROWS)
