"""End-to-end CLI tests, from raw CSV feeds to a published forecast."""

import pandas as pd
import pytest

from loadloom import cli
from loadloom.domain import NOT_USE_POWER, POWER, STATION, STEPS_PER_WEEK
from loadloom.sources.feeds import READINGS, UPDATES, UPLOADS
from tests.comparing import assert_rows, assert_same_table
from tests.making import (
    END,
    HOT,
    STEP,
    TWIN,
    as_updates,
    with_sequential_ids,
    readings,
    write_table,
)


@pytest.fixture
def run(spark):
    return lambda command: cli.run(command.split(), spark)


def test_csv_feeds_to_forecast_end_to_end(run, tmp_path):
    meters = pd.DataFrame([*readings(HOT, 1400), *readings(TWIN, 5)])[
        ["ts", STATION, POWER]
    ]
    meters.to_csv(tmp_path / "meters.csv", index=False)
    meters[["ts", STATION]].assign(power_send=1.0, power_use=11.0).to_csv(
        tmp_path / "devices.csv", index=False
    )
    feed_args = f"--meters {tmp_path}/meters.csv --devices {tmp_path}/devices.csv"
    assert run(f"merge {feed_args} --out {tmp_path} --station {HOT}").count() == 1400

    model_args = f"--models {tmp_path}/models"
    path_args = f"--readings {tmp_path}/merged {model_args}"
    (best_trial,) = (
        run(f'tune {path_args} --grid {{"penalty":[30,300],"top_k":[20]}}')
        .where("is_best")
        .collect()
    )
    applied = run(f"tune {path_args} --mode apply").first()
    assert (applied["source"], applied["power_mape"]) == (
        "tuned",
        pytest.approx(best_trial["mape"], rel=1e-9),
    )
    assert (
        run(f"finetune {path_args} --focus-days 1 7 --epochs 2").first()["epochs"] == 2
    )
    assert_rows(
        run(f"list-models {model_args}").select(STATION, "versions", "focus_days"),
        [(HOT, 3, [1, 7])],
    )
    assert (
        "prev_power"
        in run(f"describe-model {model_args} --station {HOT}").first()[
            "decoder_features"
        ]
    )
    forecast = run(f"forecast {path_args}").toPandas()
    assert len(forecast) == STEPS_PER_WEEK
    assert (forecast[POWER] - forecast[NOT_USE_POWER]).mean() == pytest.approx(
        10, abs=1
    )


def test_trains_on_ingested_uploads(run, tmp_path):
    content = pd.DataFrame(readings(HOT, 1400))[["ts", STATION, POWER]].to_csv(
        index=False
    )
    uploads_path = write_table(
        tmp_path, UPLOADS, [{"file_id": 1, "file_name": "a.csv", "content": content}]
    )
    run(f"ingest --uploads {uploads_path} --out {tmp_path}")
    report_df = run(
        f"train --readings {tmp_path}/uploaded_readings --models {tmp_path}/models"
    )
    assert_rows(
        report_df.select(STATION, "status", "data_points"), [(HOT, "trained", 1400)]
    )


def test_upsert_to_forecast_export_and_scoring_end_to_end(run, tmp_path):
    history = readings(HOT, 1400)
    future_readings = readings(HOT, STEPS_PER_WEEK, end=END + STEPS_PER_WEEK * STEP)
    upsert_command = f"upsert --readings {write_table(tmp_path, READINGS, with_sequential_ids(history[:-5]))} --out {tmp_path} --updates"
    run(
        f"{upsert_command} {write_table(tmp_path / 'first', UPDATES, as_updates(history[-20:]))}"
    )
    path_args = f"--readings {tmp_path}/readings --models {tmp_path}/models"
    assert run(f"train {path_args}").first()["data_points"] == 1400
    published_df = run(f"forecast {path_args}")

    forecast_args = f"--forecasts {tmp_path}/models/forecasts --out {tmp_path}"
    assert_same_table(
        run(f"export-forecasts {forecast_args}").select("step", POWER),
        published_df.select("step", POWER),
    )
    run(
        f"{upsert_command} {write_table(tmp_path / 'second', UPDATES, as_updates(future_readings))}"
    )
    overall_scores = (
        run(f"score {forecast_args} --readings {tmp_path}/readings")
        .where("horizon_day = 0")
        .toPandas()
    )
    assert (
        list(overall_scores["points"]) == [STEPS_PER_WEEK, STEPS_PER_WEEK]
        and (overall_scores["mape"] < 0.06).all()
    )


def test_query_runs_by_name_and_saves_result(run, odd_dir, tmp_path):
    run(f"query --name station_readiness --data {odd_dir} --out {tmp_path}/result")
    assert pd.read_parquet(tmp_path / "result")["can_train"].sum() == 3
    with pytest.raises(ValueError, match="station_readiness"):
        run(f"query --name nonsense --data {odd_dir}")


def test_missing_required_option_is_reported(run, capsys):
    with pytest.raises(SystemExit):
        run("train --readings somewhere")
    assert "--models" in capsys.readouterr().err
