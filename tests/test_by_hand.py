"""Tests for query results and side tables on small inputs with hand-computed expected values."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from loadloom.domain import (
    STEPS_PER_DAY,
    MEASURES,
    NOT_USE_POWER,
    POWER,
    STATION,
    WEATHER,
)
from loadloom.plans import catalog, day_ahead, evaluation, preparation
from loadloom.sources import feeds
from loadloom.sources.store import StoredTable
from loadloom.sources.workspace import get_shared_dir
from tests.comparing import assert_rows
from tests.making import STEP, as_export, with_sequential_ids, write_table

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes each feed's rows and runs a query on them. The station defaults to 'a'."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            write_table(
                tmp_path,
                getattr(feeds, name.upper()),
                [{STATION: "a"} | row for row in rows],
            )
        return query(spark, str(tmp_path))

    return run_query


@pytest.fixture
def side_table(spark):
    """Return a function that reads the most recently written side table with a given name."""

    def read_latest(name):
        paths = Path(get_shared_dir(spark)).glob(f"loadloom/*/*/{name}")
        return StoredTable.found_at(
            spark, str(max(paths, key=lambda path: path.stat().st_mtime_ns))
        ).read()

    return read_latest


def loads(*minutes_and_values) -> list[dict]:
    return with_sequential_ids(
        {"ts": NOON + timedelta(minutes=offset), POWER: value}
        for offset, value in minutes_and_values
    )


def test_mape_skips_small_actuals_and_uses_latest_version(run, side_table):
    predictions = [{POWER: 12.0, NOT_USE_POWER: None}] * (STEPS_PER_DAY + 1)
    actuals = loads(
        (15, 99.0),
        (15, 10.0),
        (30, 1.0),
        (45, 24.0),
        (50, 5.0),
        (15 * (STEPS_PER_DAY + 1), 8.0),
    )
    forecasts = [{"forecast_id": 1, "origin_ts": NOON, "predictions": predictions}]
    scores_df = run(
        evaluation.mape_by_horizon_day, readings=actuals, forecasts=forecasts
    )
    expected = [
        (POWER, 1, 2, (0.2 + 0.5) / 2),
        (POWER, 2, 1, 0.5),
        (POWER, 0, 3, (0.2 + 0.5 + 0.5) / 3),
    ]
    for df in (scores_df, side_table("metrics")):
        assert df.count() == 16
        assert_rows(
            df.where("points > 0").select("target", "horizon_day", "points", "mape"),
            expected,
        )


def test_lineage_accumulates_fine_tuning_epochs(run):
    parent_ids = {1: None, 2: 1, 3: 2, 4: 3}
    models = [
        {
            "model_id": model_id,
            "saved_at": NOON,
            "fine_tuned_from": parent_id,
            "fine_tuning_epochs": parent_id and 10 * model_id,
        }
        for model_id, parent_id in parent_ids.items()
    ]
    lineage_df = run(catalog.finetune_lineage, saved_models=models)
    expected = [(1, 1, 0, 0), (2, 1, 1, 20), (3, 1, 2, 50), (4, 1, 3, 90)]
    assert_rows(
        lineage_df.select("model_id", "root_model_id", "depth", "total_epochs"),
        expected,
    )


def test_cadence_report_counts_duplicates_gaps_and_late_rows(run):
    report_df = run(
        preparation.cadence_report,
        readings=loads(*((offset, 1.0) for offset in (0, 30, 15, 30, 91, 105))),
    )
    expected_counts = {
        "row_count": 6,
        "repeated_rows": 1,
        "off_grid_rows": 1,
        "late_rows": 1,
        "gap_count": 1,
        "empty_slots": 3,
    }
    assert report_df.first().asDict() == {
        STATION: "a",
        "longest_interval": 61 * 60,
        "usual_interval": 900,
        **expected_counts,
    }


def test_resampling_averages_within_slots_and_leaves_gaps_null(run):
    rows = loads((1, 9.0), (1, 2.0), (14, 6.0), (30, -3.0), (44, math.inf))
    resampled_df = run(preparation.resample_quarter_hour, readings=rows)
    expected = [(NOON, 2, 4.0), (NOON + STEP, 0, None), (NOON + 2 * STEP, 2, 0.0)]
    assert_rows(resampled_df.select("slot_start", "readings", POWER), expected)


def test_defaulted_columns_are_recorded(run, side_table):
    prepared_df = run(
        preparation.prepare_readings,
        readings=[row | {"temp": 3.0} for row in loads((0, 10.0))],
    )
    assert_rows(
        prepared_df.select(*MEASURES, "code"), [(10.0, 7.0, 3.0, 60.0, 5.0, 999)]
    )
    assert_rows(
        side_table("defaulted_columns"),
        [("a", name) for name in (NOT_USE_POWER, *WEATHER[1:])],
    )


def test_winsor_limits_are_interpolated_and_saved(run, side_table):
    winsorized_df = run(
        preparation.winsorize_readings,
        readings=loads((0, 0.0), (15, None), (30, 1000.0)),
    )
    assert_rows(winsorized_df.select(POWER), [(1.0,), (500.0,), (999.0,)])
    limits_df = side_table("winsor_limits").where(f"measure = '{POWER}'")
    assert_rows(
        limits_df.select("lower_bound", "median_value", "upper_bound"),
        [(1.0, 500.0, 999.0)],
    )


def test_station_scalers_use_population_stddev_and_are_saved(run, side_table):
    run(preparation.fit_station_scalers, readings=loads((0, 2.0), (15, 8.0)))
    assert_rows(
        side_table("scalers").where(f"measure = '{POWER}'").select("mean", "std"),
        [(5.0, 3.0)],
    )


def test_fleet_scalers_and_station_codes_are_saved(run, side_table):
    export = as_export(
        {STATION: station, "ts": NOON, POWER: value}
        for station, value in (("b", 1), ("B", 5))
    )
    assert_rows(
        run(day_ahead.standardize_fleet_load, load_history=export).select(
            "load_scaled"
        ),
        [(-1.0,), (1.0,)],
    )
    assert_rows(
        side_table("fleet_scalers")
        .where("measure = 'load_value'")
        .select("mean", "std"),
        [(3.0, 2.0)],
    )
    assert_rows(side_table("station_codes"), [("B", 0), ("b", 1)])


def test_earliest_best_trial_is_saved_on_tie(run, side_table):
    trials = with_sequential_ids(
        ({"mape": mape} for mape in (None, 0.2, 0.1, 0.1, math.nan)), "trial_id"
    )
    run(catalog.best_trial_per_station, trials=trials)
    assert_rows(
        side_table("best_trials").select("trial_id", "best_mape", "failed_trials"),
        [(3, 0.1, 2)],
    )
