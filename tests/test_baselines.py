"""Tests for the linear baselines against in-memory reference fits for each station."""

import numpy as np
import pandas as pd
import pytest

from loadloom.domain import STEPS_PER_DAY, POWER, STATION, STEPS_PER_WEEK
from loadloom.plans import baselines
from loadloom.sources.feeds import READINGS, UPDATES
from tests.by_hand import (
    clean_targets,
    load_station_histories,
    step_weights,
    week_samples,
)
from tests.comparing import assert_rows
from tests.making import (
    END,
    STEP,
    as_updates,
    make_dataframe,
    with_sequential_ids,
    readings,
)


def ridge_fit(history: pd.DataFrame) -> tuple[pd.Index, list[float]]:
    """Fit a ridge regression; return the training examples' index and the coefficients followed by the RMSE."""
    dt = history["ts"].dt
    angle = 2 * np.pi * (dt.hour + dt.minute / 60) / 24
    columns = [
        angle * 0 + 1,
        history[POWER].shift(STEPS_PER_WEEK),
        np.sin(angle),
        np.cos(angle),
        dt.weekday < 5,
    ]
    examples = pd.concat([*columns, history[POWER]], axis=1).dropna().astype(float)
    if len(examples) < STEPS_PER_WEEK:
        return examples.index, []
    features = examples.to_numpy()[:, :-1]
    load = examples.to_numpy()[:, -1]
    coefficients = np.linalg.lstsq(
        np.vstack([features, np.eye(5)[1:]]), np.append(load, np.zeros(4)), rcond=0
    )[0]
    return examples.index, [
        *coefficients,
        np.sqrt(np.mean((features @ coefficients - load) ** 2)),
    ]


def test_ridge_regression_matches_reference(spark, either_dir):
    fits = {
        station: ridge_fit(history)
        for station, history in load_station_histories(either_dir).items()
    }
    expected = [
        (station, len(examples), *fit)
        for station, (examples, fit) in fits.items()
        if fit
    ]
    assert_rows(
        baselines.fit_linear_baseline(spark, either_dir), expected, tolerance=1e-6
    )


def test_incremental_refit_matches_full_retrain(spark, either_dir):
    updates = clean_targets(
        pd.read_parquet(UPDATES.path_in(either_dir)).dropna(subset=[STATION, "ts"])
    )
    updates = updates.sort_values(["ts", "update_id"]).drop_duplicates(
        [STATION, "ts"], keep="last"
    )
    histories = dict.fromkeys(updates[STATION], updates[:0]) | load_station_histories(
        either_dir
    )
    expected = []
    for station, history in histories.items():
        appended = updates[
            (updates[STATION] == station) & ~(updates["ts"] <= history["ts"].max())
        ]
        examples, fit = ridge_fit(
            pd.concat(
                [history[["ts", POWER]], appended[["ts", POWER]]], ignore_index=True
            )
        )
        if fit:
            expected.append(
                (station, len(examples), sum(examples >= len(history)), *fit)
            )
    assert_rows(
        baselines.refit_linear_baseline(spark, either_dir), expected, tolerance=1e-6
    )


def test_refit_records_parent_version_and_is_idempotent(spark, tmp_path):
    models = baselines.LinearModels(spark, str(tmp_path))
    models.fit(
        make_dataframe(
            spark,
            READINGS,
            with_sequential_ids(
                [*readings("a", STEPS_PER_WEEK + 9), *readings("b", 3)]
            ),
        )
    )
    for _ in range(2):
        models.refit(
            make_dataframe(
                spark, UPDATES, as_updates(readings("a", 5, end=END + 5 * STEP))
            )
        )
    versions_df = models.table.read().select(
        STATION, "version", "parent_version", "examples"
    )
    assert_rows(versions_df, [("a", 1, None, 9), ("a", 2, 1, 14), ("b", 1, None, 0)])


def least_absolute_loss(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> float:
    """Return the lowest weighted MAE found by iteratively reweighted least squares with decreasing smoothing."""
    residuals = targets - np.median(targets)
    losses = []
    for smoothing in np.geomspace(1, 1e-7, 120):
        sqrt_weights = np.sqrt(weights / np.maximum(np.abs(residuals), smoothing))
        residuals = (
            targets
            - features
            @ np.linalg.lstsq(features * sqrt_weights[:, None], targets * sqrt_weights)[
                0
            ]
        )
        losses.append(np.mean(weights * np.abs(residuals)))
    return min(losses)


def test_absolute_error_fit_reports_correct_near_optimal_loss(spark, either_dir):
    histories = load_station_histories(either_dir)
    fits = baselines.fit_weighted_absolute_error(spark, either_dir).collect()
    eligible_stations = [
        station
        for station, rows in histories.items()
        if len(rows) >= 2 * STEPS_PER_WEEK and rows[POWER].notna().any()
    ]
    assert sorted(fit[STATION] for fit in fits) == eligible_stations
    for station, example_count, *coefficients, loss in fits:
        past, future = week_samples(histories[station], STEPS_PER_DAY)
        features = np.column_stack(
            [
                np.ones(past.size),
                past.ravel(),
                np.repeat(past[:, -STEPS_PER_DAY:].mean(axis=1), STEPS_PER_WEEK),
            ]
        )
        targets = future.ravel()
        weights = np.tile(step_weights(), len(past))
        assert example_count == len(targets)
        assert loss == pytest.approx(
            np.mean(weights * np.abs(features @ coefficients - targets)), abs=1e-9
        )
        assert loss <= 1.01 * least_absolute_loss(features, targets, weights) + 0.001
