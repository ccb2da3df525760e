"""Exported files contain exactly the rows returned by the export jobs."""

import json
import math
from pathlib import Path

from loadloom.domain import STATION, TARGETS
from loadloom.plans import evaluation
from loadloom.sources.exports import read_station_csv
from loadloom.sources.feeds import DEVICES, FORECASTS, METERS
from tests.comparing import assert_same_table
from tests.making import STEP, read_table


def build_expected_document(forecast: dict) -> dict:
    entries = []
    for step, prediction in enumerate(forecast["predictions"], 1):
        ts = forecast["origin_ts"] + step * STEP
        entry = {
            "step": step,
            "timestamp": ts.isoformat(timespec="seconds"),
            "day": math.ceil(step / 96),
        }
        entry |= {"hour_of_day": ts.hour, "minute_of_hour": ts.minute}
        for target in TARGETS:
            value = prediction and prediction[target]
            entry[target] = (
                max(value, 0.0) if value is not None and math.isfinite(value) else None
            )
        entries.append(entry)
    return {
        "status": "success",
        "station_id": forecast[STATION],
        "prediction_start": entries[0]["timestamp"],
        "prediction_end": entries[-1]["timestamp"],
        "total_points": len(entries),
        "metadata": {"prediction_horizon_days": 7, "interval_minutes": 15},
        "predictions": entries,
    }


def test_document_export_is_complete_and_idempotent(spark, either_dir, tmp_path):
    for _ in range(2):
        rows = evaluation.export_documents(
            spark, FORECASTS.path_in(either_dir), str(tmp_path)
        ).collect()
    forecasts = [
        forecast
        for forecast in read_table(either_dir, FORECASTS)
        if forecast["predictions"]
    ]
    expected = {
        forecast["forecast_id"]: build_expected_document(forecast)
        for forecast in forecasts
    }
    assert {row["forecast_id"]: json.loads(row["document"]) for row in rows} == expected
    files = Path(tmp_path).glob("forecast_documents/*/*.json")
    lines = [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert sorted(lines) == sorted(row["document"] for row in rows)


def test_csv_export_matches_returned_rows_after_rerun(spark, odd_dir, tmp_path):
    for _ in range(2):
        df = evaluation.export_rows(spark, FORECASTS.path_in(odd_dir), str(tmp_path))
    assert_same_table(
        read_station_csv(spark, f"{tmp_path}/forecast_rows", df.schema), df
    )
