"""Training, tuning, fine-tuning and forecasting with the week-ahead models."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadloom.domain import STEPS_PER_DAY, POWER, STATION, TARGETS, STEPS_PER_WEEK
from loadloom.models import week_training
from loadloom.models.boosting import compute_feature_gains
from loadloom.models.week_model import WeekModel
from loadloom.operators.decomposition import DECOMPOSITION_FEATURES
from loadloom.plans import features, tuning
from loadloom.plans.training import FineTuning, TrainingJob
from loadloom.sources.feeds import HOLIDAYS, READINGS, REQUESTS, TRIALS, UPDATES
from loadloom.streaming.requests import answer_requests
from tests import by_hand, making
from tests.comparing import assert_rows
from tests.making import (
    END,
    HOT,
    STEP,
    TWIN,
    as_request_body,
    as_updates,
    make_dataframe,
    with_sequential_ids,
    readings,
    write_table,
)


@pytest.fixture(scope="module")
def given(spark, data_dir) -> TrainingJob:
    job = TrainingJob.on_tables(spark, data_dir)
    job.train()
    return job


@pytest.fixture(scope="module")
def trained_odd(spark, odd_dir, tmp_path_factory) -> TrainingJob:
    job = replace(
        TrainingJob.on_tables(spark, odd_dir),
        model_dir=str(tmp_path_factory.mktemp("models")),
    )
    job.train()
    return job


@pytest.fixture
def odd(trained_odd, tmp_path) -> TrainingJob:
    """Return a job for the edge-case stations with a copy of their trained models that the test may modify."""
    return replace(
        trained_odd,
        model_dir=str(shutil.copytree(trained_odd.model_dir, tmp_path / "models")),
    )


def test_models_outperform_last_value_baseline(given, data_dir):
    report = given.report().where("status = 'trained'").toPandas().set_index(STATION)
    histories = by_hand.load_trainable_histories(data_dir)
    assert sorted(report.index) == list(histories)
    baseline_mapes = []
    for station, history in histories.items():
        past, future = by_hand.week_samples(history)
        validation_slice = slice(len(past) * 4 // 5, None)
        baseline_mapes.append(
            by_hand.mape(past[validation_slice, -1:], future[validation_slice])
        )
        assert report.loc[station, "training_samples"] == len(past)
    assert report["features_count"].between(1, 92).all()
    assert report["power_mape"].median() < 0.6 * np.nanmedian(baseline_mapes)
    for overall_mape, daily_mapes in report.dropna(subset="power_mape")[
        ["power_mape", "power_mape_by_day"]
    ].to_numpy():
        assert len(daily_mapes) == 7 and np.nanmin(
            daily_mapes
        ) <= overall_mape <= np.nanmax(daily_mapes)


def test_edge_case_stations_get_a_status_without_blocking_training(odd):
    statuses = dict(odd.report().select(STATION, "status").collect())
    status_overrides = {
        HOT: "trained",
        TWIN: "trained",
        "constant": "trained",
        "powerless": "no_power",
    }
    assert (
        statuses
        == dict.fromkeys(
            ["bare", "week", "almost a week", *making.EDGE_CASE_IDS], "too_short"
        )
        | status_overrides
    )


def test_restart_skips_stations_with_saved_models(odd):
    odd.train()
    assert_rows(odd.registry.table.read().groupBy("version").count(), [(1, 3)])


def test_unknown_station_raises(odd):
    with pytest.raises(ValueError, match="nowhere"):
        replace(odd, station_id="nowhere").train()


def test_long_history_is_scored_on_all_validation_samples(spark, tmp_path):
    rows = [row | {POWER: 50.0} for row in readings("long", 14 * STEPS_PER_WEEK)]
    rows[-STEPS_PER_DAY:] = [row | {POWER: 100.0} for row in rows[-STEPS_PER_DAY:]]
    job = TrainingJob(
        spark,
        write_table(tmp_path, READINGS, with_sequential_ids(rows)),
        None,
        f"{tmp_path}/models",
        purge=True,
    )
    # Only the last day has a forecast error (50%), and it falls in day 7 of the last 96 samples.
    num_samples = len(rows) - 2 * STEPS_PER_WEEK + 1
    expected = (
        0.5
        * sum(range(STEPS_PER_DAY + 1))
        / (STEPS_PER_DAY * (num_samples - num_samples * 4 // 5))
    )
    assert job.train().first()["power_mape_by_day"] == pytest.approx(
        [0] * 6 + [expected], abs=1e-6
    )


def test_model_scalers_and_clipping_bounds_match_training_table(
    spark, odd_dir, trained_odd
):
    table = (
        features.prepare_training_table(spark, odd_dir)
        .where(F.col(STATION) == HOT)
        .toPandas()
    )
    table = table.sort_values(["energy_date", "reading_id"])
    train_origins = table[STEPS_PER_WEEK - 1 :][
        : (len(table) - 2 * STEPS_PER_WEEK + 1) * 4 // 5
    ]
    model_record = trained_odd.models().where(F.col(STATION) == HOT).toPandas().iloc[0]
    model = WeekModel.from_record(model_record)
    for feature, lower, upper in zip(
        model.features, model.lower_bounds, model.upper_bounds
    ):
        if (name := feature["name"]) in table:
            expected = (
                train_origins[name].mean(),
                train_origins[name].std(ddof=0),
                table[name].min(),
                table[name].max(),
            )
            assert (feature["mean"], feature["std"], lower, upper) == pytest.approx(
                expected, abs=1e-6
            )
    feature_names = [feature["name"] for feature in model.features]
    at_bounds, above_bounds = model.encode(
        feature_names, np.array([model.upper_bounds, model.upper_bounds + 1e6])
    )
    assert list(at_bounds) == list(above_bounds) and at_bounds.min() < 2


def test_next_model_version_uses_best_logged_trial_params(spark, odd):
    params = {"top_k": 10, "use_stl": False, "power_weight": 1.5}
    trials = [
        {STATION: HOT, "mape": 0.3, "params": {"top_k": 70}},
        {STATION: HOT, "mape": 0.1, "params": params},
    ]
    trials += [
        {STATION: TWIN, "mape": 0.2, "params": {}},
        {STATION: "constant", "mape": float("nan"), "params": params},
    ]
    report = odd.train_with_trials(
        make_dataframe(spark, TRIALS, with_sequential_ids(trials, "trial_id"))
    )
    expected = [
        (HOT, "tuned", 2, 10, False, 1.5, 0.7),
        (TWIN, "tuned", 3, 90, True, 1.0, 0.7),
    ]
    expected.append(("constant", "preset", None, 90, True, 1.2, 0.7))
    assert_rows(report.drop("features_count", "power_mape"), expected)
    model = odd.registry.newest().where(F.col(STATION) == HOT).first()
    feature_names = {feature["name"] for feature in model["features"]}
    assert (
        model["version"] == 2
        and len(feature_names) <= 12
        and {"prev_power", "prev_not_use_power"} <= feature_names
    )
    assert feature_names.isdisjoint(DECOMPOSITION_FEATURES)


def test_fine_tuning_adapts_to_drift_and_preserves_scalers(spark, odd):
    new_rows = readings(TWIN, 4 * STEPS_PER_WEEK, 8.0, END + 4 * STEPS_PER_WEEK * STEP)
    shifted_rows = [
        row | {name: lead_row[name] for name in TARGETS}
        for row, lead_row in zip(new_rows, new_rows[24:])
    ]
    updates = make_dataframe(
        spark,
        UPDATES,
        as_updates([*shifted_rows, *readings(HOT, 1), *readings("newcomer", 1)]),
    )
    report = (
        odd.fine_tune(FineTuning((1, 2, 3)), TRIALS.read(spark, None), updates)
        .toPandas()
        .set_index(STATION)
    )
    assert sorted(report.index) == [HOT, TWIN]
    assert (report["loss_after"] <= report["loss_before"]).all() and report[
        "epochs"
    ].between(15, 50).all()
    assert report.loc[TWIN, "loss_after"] < 0.7 * report.loc[TWIN, "loss_before"]
    assert list(report.loc[TWIN, "day_weights"]) == [2.0, 2.0, 2.6, 1.5, 1.2, 1.2, 1.2]
    parent, child = (
        odd.registry.table.read()
        .where(F.col(STATION) == TWIN)
        .sort("version")
        .collect()
    )
    assert (child["fine_tuned_from"], child["focus_days"]) == (
        parent["model_id"],
        [1, 2, 3],
    )
    assert (child["features"], child["target_stds"]) == (
        parent["features"],
        parent["target_stds"],
    )


def test_focus_days_receive_larger_coefficient_updates(odd):
    job = replace(odd, station_id=HOT)
    samples = job.samples(job.series)
    parent = job.models().withColumn("slopes", F.expr("transform(slopes, x -> 0d)"))
    day1_focus_updates, day7_focus_updates = (
        np.abs(
            np.reshape(
                FineTuning(days, epochs=1).run(samples, parent).first()["slopes"],
                (-1, 7),
            )
        ).sum(axis=0)
        for days in ((1, 1), (7, 7))
    )
    assert (
        day1_focus_updates[0] > 2 * day7_focus_updates[0]
        and day7_focus_updates[6] > 2 * day1_focus_updates[6]
    )


def test_random_trials_are_reproducible_and_cover_search_space(spark):
    stations = spark.range(20).selectExpr(f"string(id) AS {STATION}")
    trials, same_seed_trials, other_seed_trials = (
        stations.select(F.inline(tuning.random_trials(count=500, seed=seed))).toPandas()
        for seed in (1, 1, 2)
    )
    assert (
        trials.equals(same_seed_trials)
        and not trials.equals(other_seed_trials)
        and trials["trial"].max() == 100
    )
    for name, values in tuning.SEARCH_SPACE.items():
        frequencies = trials[name].value_counts(normalize=True).to_dict()
        assert frequencies == pytest.approx(
            dict.fromkeys(values, 1 / len(values)), abs=0.04
        )


def test_grid_trials_are_ordered_or_sampled_without_replacement(spark):
    def collect_grid_trials(*args):
        return (
            spark.range(1)
            .select(F.inline(tuning.grid_trials(*args)))
            .drop("trial")
            .collect()
        )

    assert [row[:2] for row in collect_grid_trials()] == [
        (k, stl) for k in (60, 70, 80, 90, 100) for stl in (True, False)
    ]
    assert len(set(collect_grid_trials(tuning.SEARCH_SPACE, 25))) == 25
    with pytest.raises(ValueError, match="depth"):
        tuning.grid_trials({"depth": [1]})


def test_search_tolerates_failed_trials_and_skips_completed_trials(odd):
    tuning.search(odd, tuning.grid_trials({"power_weight": [0.0, 1.0]}))
    report = tuning.search(
        odd, tuning.grid_trials({"power_weight": [0.0, 1.0, 900.0]})
    ).toPandas()
    assert len(report) == odd.table("trials", ()).read().count() == 9
    scored_trials = report.dropna(subset="mape")
    assert set(scored_trials[STATION]) == {HOT, TWIN} and set(
        scored_trials["trial"]
    ) == {2, 3}
    best_trials = scored_trials.sort_values(["mape", "trial"]).drop_duplicates(STATION)
    assert sorted(report.index[report["is_best"]]) == sorted(best_trials.index)
    expected = list(
        best_trials[[STATION, "power_weight", "mape"]].itertuples(index=False)
    )
    tuned_models = (
        odd.registry.newest()
        .where("version > 1")
        .select(STATION, "params.power_weight", "power_mape")
    )
    assert_rows(tuned_models, expected)
    assert_rows(
        tuning.load_best_trials(odd).select(STATION, "params.power_weight", "mape"),
        expected,
    )
    csv_report = pd.concat(
        map(pd.read_csv, Path(odd.model_dir).glob(f"trial_reports/*{HOT}/*.csv"))
    )
    assert sorted(csv_report["trial"]) == [1, 2, 3]


def test_learning_rate_above_one_raises(odd):
    with pytest.raises(ValueError, match="learning rate"):
        week_training.fine_tune(
            None, odd.registry.newest(), F.array(), epochs=1, rate=1.5, patience=1
        )


def test_boosting_ranks_informative_features_highest():
    rng = np.random.default_rng(0)
    columns = np.vstack([rng.normal(size=(9, 800)), np.ones(800)])
    gains = compute_feature_gains(
        columns, 5 * np.abs(columns[3]) + columns[6], np.arange(800) < 640
    )
    assert list(np.argsort(-gains)[:2]) == [3, 6] and gains[-1] == 0


def test_training_uses_selected_features(odd):
    job = replace(odd, model_dir=f"{odd.model_dir}-selected")
    selection = (
        job.select_features(top_k=5)
        .toPandas()
        .set_index([STATION, "feature"])
        .sort_index()
    )
    assert set(selection.index.unique(STATION)) == {HOT, TWIN, "constant", "bare"}
    assert (selection.loc["constant", "gain"] == 0).all() and selection.loc[
        ("bare", "code_999"), "gain"
    ] == 0
    ranked = selection.loc[HOT].sort_values("feature_rank")
    assert ranked["gain"].is_monotonic_decreasing and ranked["gain"].iloc[0] > 0
    assert set(ranked.index[ranked["in_encoder"]]) == {
        *ranked.index[:5],
        "prev_power",
        "prev_not_use_power",
    }
    assert (
        not ranked.index[ranked["in_decoder"]].str.match("power_|not_use_power_").any()
    )
    model = replace(job, station_id=HOT).train().first()
    assert [feature["name"] for feature in model["features"]][:90] == list(
        ranked.index[:90]
    )


def make_edge_case_requests() -> list[dict]:
    week_rows = readings(HOT, STEPS_PER_WEEK, 300.0, END + 5 * STEP)
    bodies = [
        (HOT, as_request_body(week_rows, [POWER])),
        (HOT, as_request_body(reversed(week_rows), [POWER])),
        (HOT, as_request_body(week_rows[1:])),
    ]
    bodies += [("bare", as_request_body(week_rows)), (HOT, "{")]
    return with_sequential_ids(
        ({STATION: station, "body": body} for station, body in bodies), "request_id"
    )


def test_restarted_request_stream_answers_each_request_exactly_once(
    spark, odd, tmp_path
):
    for part_index, requests in enumerate(
        [make_edge_case_requests()[2:], make_edge_case_requests()[:2]]
    ):
        path = write_table(tmp_path, REQUESTS, requests, part_index)
        responses = answer_requests(spark, path, odd.model_dir, odd.holidays)
    success_fields = ("success", STEPS_PER_WEEK, END + (5 + STEPS_PER_WEEK) * STEP)
    error_fields = ("error", None, None)
    expected = [
        (request_id, *(success_fields if request_id < 3 else error_fields))
        for request_id in range(1, 6)
    ]
    responses_df = responses.written("batch-0").union(responses.written("batch-1"))
    assert_rows(
        responses_df.select("request_id", "status", "total_points", "prediction_end"),
        expected,
    )
