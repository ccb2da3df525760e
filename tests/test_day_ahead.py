"""Tests for the fleet-wide day-ahead model and its training loop."""

from dataclasses import replace

import numpy as np
import pytest

from loadloom.domain import STEPS_PER_DAY, POWER, STATION, STEPS_PER_WEEK
from loadloom.models.epochs import EpochResult, loss_history, run_epochs
from loadloom.plans import day_ahead
from loadloom.plans.day_ahead import DayAheadJob
from loadloom.sources.feeds import LOAD_HISTORY
from loadloom.sources.store import StoredTable
from tests.comparing import assert_rows
from tests.making import END, STEP, as_export, readings, usual_load, write_table


def make_job(spark, base_dir, rows: list[dict]) -> DayAheadJob:
    return DayAheadJob(
        spark,
        write_table(base_dir, LOAD_HISTORY, as_export(rows)),
        None,
        f"{base_dir}/out",
    )


def test_holdout_forecast_beats_last_value_baseline(spark, data_dir):
    job = DayAheadJob.on_tables(spark, data_dir)
    forecasts = job.train_and_test(max_epochs=3).sort(STATION, "step").toPandas()
    prepared = (
        job.prepared().rows.toPandas().sort_values([STATION, "energy_date", "load_id"])
    )
    eligible_histories = [
        rows for _, rows in prepared.groupby(STATION) if len(rows) >= 6 * STEPS_PER_DAY
    ]
    assert list(forecasts["load_id"]) == [
        load_id
        for rows in eligible_histories
        for load_id in rows["load_id"][-STEPS_PER_DAY:]
    ]
    errors = forecasts["predicted"] - forecasts["actual"]
    last_values = np.repeat(
        [rows["load_value"].iloc[-STEPS_PER_DAY - 1] for rows in eligible_histories],
        STEPS_PER_DAY,
    )
    assert errors.abs().mean() < 0.8 * np.abs(last_values - forecasts["actual"]).mean()
    fleet_metrics = (
        job.table("day_ahead_metrics").read().where("scope = 'fleet'").first()
    )
    assert fleet_metrics["rmse"] == pytest.approx(np.sqrt(np.mean(errors**2)))
    station_count = job.export.select(STATION).distinct().count()
    assert job.table("skipped_stations").read().count() == station_count - len(
        eligible_histories
    )


def test_holdout_day_does_not_leak_into_forecast(spark, tmp_path):
    original_rows = readings("a", 2 * STEPS_PER_WEEK)
    reversed_holdout = [
        row | {POWER: other[POWER]}
        for row, other in zip(original_rows[-STEPS_PER_DAY:], reversed(original_rows))
    ]
    original_predictions, altered_predictions = (
        make_job(spark, tmp_path / name, rows)
        .train_and_test(max_epochs=1)
        .sort("step")
        .toPandas()["predicted"]
        for name, rows in {
            "honest": original_rows,
            "altered": original_rows[:-STEPS_PER_DAY] + reversed_holdout,
        }.items()
    )
    np.testing.assert_allclose(original_predictions, altered_predictions)


def test_early_stopping_triggers_fifteen_epochs_after_best(spark, odd_dir):
    history = (
        day_ahead.train_with_early_stopping(spark, odd_dir).sort("epoch").toPandas()
    )
    best_index = history["validation_loss"].idxmin()
    assert list(history["epoch"]) == list(
        range(1, min(best_index + 16, day_ahead.MAX_EPOCHS) + 1)
    )
    assert list(history.index[history["is_best"]]) == [best_index]
    assert 0 < history["validation_loss"][best_index] < 0.5


def test_input_without_samples_produces_no_rows_or_model(spark, tmp_path):
    job = make_job(spark, tmp_path, readings("short", STEPS_PER_WEEK - 1))
    assert (
        job.train_and_test().isEmpty()
        and job.train().isEmpty()
        and job.forecast().isEmpty()
    )
    assert not job.table("day_ahead_model").exists()


def test_untrained_model_is_flagged_and_not_served(spark, tmp_path):
    job = make_job(
        spark, tmp_path, readings("just long enough to test", STEPS_PER_WEEK)
    )
    assert job.train_and_test().count() == STEPS_PER_DAY
    assert (
        not job.table("day_ahead_model").read().first()["is_trained"]
        and job.forecast().isEmpty()
    )


def test_forecasts_next_day_from_saved_model(spark, tmp_path):
    job = make_job(
        spark,
        tmp_path,
        [*readings("a", 2 * STEPS_PER_WEEK), *readings("short", 2 * STEPS_PER_DAY)],
    )
    job.train(max_epochs=2)
    inference_rows = [
        row
        for station in ("a", "new")
        for row in readings(station, STEPS_PER_WEEK, end=END + STEPS_PER_DAY * STEP)
    ] + readings("short", 9)
    job = replace(
        job,
        export_path=write_table(
            tmp_path / "later", LOAD_HISTORY, as_export(inference_rows)
        ),
    )
    forecast = job.forecast().sort("step").toPandas()
    assert list(forecast["energy_date"]) == [
        END + (STEPS_PER_DAY + step) * STEP for step in range(1, STEPS_PER_DAY + 1)
    ]
    np.testing.assert_allclose(
        forecast["predicted"], 100 * forecast["energy_date"].map(usual_load), 0.12
    )
    assert_rows(
        job.table("skipped_stations").read(),
        [("new", "no_code"), ("short", "too_short")],
    )


def test_tiny_improvements_reset_early_stopping_patience(spark, tmp_path):
    def train_epoch(weights: np.ndarray) -> EpochResult:
        return EpochResult(1.0, 0.5 - 1e-6 * min(weights[0], 5), weights + 1)

    assert run_epochs(
        StoredTable(spark, str(tmp_path)),
        train_epoch,
        np.zeros(1),
        max_epochs=50,
        patience=2,
    ) == [5.0]


def test_interrupted_training_resumes_from_last_checkpoint(spark, tmp_path):
    losses = [9.0, 5.0, 4.0, 4.5, 3.0, 3.0, 3.5, 1.0]
    epochs_run = []

    def train_epoch(weights: np.ndarray) -> EpochResult:
        epochs_run.append(epoch := int(weights[0]))
        if epochs_run == [0, 1, 2, 3, 4]:
            raise InterruptedError
        return EpochResult(1.0, losses[epoch], weights + 1)

    history = StoredTable(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        run_epochs(history, train_epoch, np.zeros(1), max_epochs=50, patience=2)
    assert run_epochs(history, train_epoch, np.zeros(1), max_epochs=50, patience=2) == [
        4.0
    ]
    assert epochs_run[5:] == [3, 4, 5, 6]
    assert_rows(
        loss_history(history),
        [(epoch, 1.0, losses[epoch], epoch == 4) for epoch in range(1, 7)],
    )
