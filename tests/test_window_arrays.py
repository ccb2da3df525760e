"""Per-station features computed with NumPy match those computed with Spark window functions."""

import numpy as np
import pytest

from loadloom.domain import STEPS_PER_DAY, POWER, STATION, TARGETS, STEPS_PER_WEEK
from loadloom.functions.clock import calendar_columns
from loadloom.models.training_table import COMMON_INPUTS, TrainingTable
from loadloom.operators import window_arrays
from loadloom.operators.features import (
    CALENDAR_FEATURES,
    ROW_FEATURES,
    with_all_features,
)
from loadloom.operators.ranking import ROW_NO
from loadloom.operators.readings import apply_series_defaults
from loadloom.plans.training import TrainingJob
from loadloom.sources.feeds import READINGS
from tests.making import with_sequential_ids, readings, write_table
from tests.test_physical_plans import get_explain_output


@pytest.fixture(scope="module")
def job(spark, odd_dir, tmp_path_factory) -> TrainingJob:
    """Return a job for synthetic stations with noise, spikes, missing values and outages."""
    rng = np.random.default_rng(0)
    rows = []
    base_dir = tmp_path_factory.mktemp("noisy")
    for length in (1, 3, 60, 4 * STEPS_PER_WEEK):
        for index, row in enumerate(readings(f"of-{length}", length)):
            row[POWER] *= rng.normal(1, 0.3) * rng.choice(
                [1, 1e6, np.nan], p=[0.9, 0.01, 0.09]
            )
            row["temp"] = rng.choice([rng.normal(5, 9), np.nan], p=[0.9, 0.1])
            rows.append(
                row | {POWER: None}
                if length > STEPS_PER_WEEK and index % 1000 < 120
                else row
            )
    write_table(base_dir, READINGS, with_sequential_ids(rows))
    return TrainingJob(
        spark,
        READINGS.path_in(str(base_dir)),
        f"{odd_dir}/holiday_calendar.parquet",
        f"{base_dir}/models",
    )


@pytest.fixture(scope="module")
def by_windows(job):
    feature_series = with_all_features(
        apply_series_defaults(job.series), job.holidays, decompose=True
    )
    return feature_series.rows.toPandas().sort_values(ROW_NO).groupby(STATION)


def test_numpy_features_exactly_match_spark_window_features(by_windows):
    for _, rows in by_windows:
        inputs = {
            name: rows[name].to_numpy(float)
            for name in (*TARGETS, "temp", "is_holiday")
        }
        features = window_arrays.window_features(inputs)
        assert features.keys() == set(COMMON_INPUTS) - set(ROW_FEATURES)
        for name, values in features.items():
            np.testing.assert_array_equal(
                values, rows[name].to_numpy(float), err_msg=name
            )


def test_plan_omits_feature_windows_when_station_fits_in_one_task(job):
    assert "lag(" not in get_explain_output(
        TrainingTable.of(job.series, job.holidays).series.rows
    )


def test_numpy_calendar_features_match_spark_for_any_minute(spark, job):
    ts_expr = "timestamp_ntz'1967-12-25 00:00:59.5' + nullif(id, 0) * INTERVAL 451 MINUTES AS ts"
    expected = (
        spark.range(6000)
        .selectExpr(ts_expr)
        .withColumns(calendar_columns("ts"))
        .toArrow()
    )
    features = window_arrays.calendar_features(expected["ts"].to_numpy())
    assert features.keys() == set(CALENDAR_FEATURES)
    for name, values in features.items():
        np.testing.assert_array_equal(values, expected[name].to_numpy(), err_msg=name)
    assert "SIN(" not in get_explain_output(
        TrainingTable.of(job.series, job.holidays).series.rows, "formatted"
    )


def test_last_day_rolling_statistics_read_only_two_days(monkeypatch):
    load = np.random.default_rng(0).random(3 * STEPS_PER_WEEK)
    input_lengths = []
    original_rolling = window_arrays._rolling
    columns = dict.fromkeys((*TARGETS, "temp", "is_holiday"), load)
    expected = {
        name: values[-1]
        for name, values in (columns | window_arrays.window_features(columns)).items()
    }
    monkeypatch.setattr(
        window_arrays,
        "_rolling",
        lambda values: input_lengths.append(len(values)) or original_rolling(values),
    )
    assert window_arrays.tail_features(columns, STEPS_PER_DAY) == expected
    assert input_lengths == [2 * STEPS_PER_DAY] * len(TARGETS)
