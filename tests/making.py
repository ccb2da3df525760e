"""Synthetic test data: regular stations with a known load profile, and a fleet of edge cases."""

import itertools
import json
import math
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.domain import (
    STEPS_PER_DAY,
    MEASURES,
    NOT_USE_POWER,
    POWER,
    STATION,
    WEATHER,
    STEPS_PER_WEEK,
)
from loadloom.sources import feeds
from loadloom.sources.feeds import Feed

STEP = timedelta(minutes=15)

# The preceding weeks include a leap day and the start of daylight saving time in the test time zone.
END = datetime(2024, 3, 12, 23, 45)

# These IDs collide when cast to double. HOT is the skewed key, with a third of the edge-case fleet's rows.
HOT = "9007199254740993001"
TWIN = "9007199254740993002"
EDGE_CASE_IDS = ("", ' a/b=c%,"d" ', "站点", "𝔘")
EDGE_CASE_VALUES = (None, math.nan, math.inf, -math.inf, -5.0, 0.0, 1.0)

# At this block size, only the hot station is split into blocks.
EDGE_CASE_BLOCK_ROWS = 1500


def usual_load(ts: datetime) -> float:
    """Return a regular station's relative load: a daily sine wave, scaled down on weekends."""
    daily_factor = 1 + 0.5 * math.sin(2 * math.pi * (ts.hour + ts.minute / 60 - 6) / 24)
    return daily_factor * (0.7 if ts.weekday() > 4 else 1.0)


def readings(
    station: str, count: int, base_load: float = 100.0, end: datetime = END
) -> list[dict]:
    """Generate readings up to `end` from the regular load profile, with 3% noise and random weather."""
    rng = random.Random(f"{station} {end}")
    rows = []
    for steps_back in reversed(range(count)):
        ts = end - steps_back * STEP
        load = base_load * usual_load(ts) * rng.gauss(1, 0.03)
        measures = (
            load,
            load * rng.gauss(0.6, 0.02),
            rng.gauss(12, 4),
            rng.uniform(30, 90),
            rng.uniform(0, 9),
        )
        rounded = {name: round(value, 3) for name, value in zip(MEASURES, measures)}
        rows.append(
            {STATION: station, "ts": ts, **rounded, "code": rng.choice((1, 2, 100))}
        )
    return rows


def with_sequential_ids(
    rows: Iterable[dict], id_column: str = "reading_id"
) -> list[dict]:
    """Return the rows with sequential IDs starting at 1."""
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows, 1)]


def as_export(rows: Iterable[dict]) -> list[dict]:
    """Convert readings to the legacy load export format."""
    return with_sequential_ids(
        (
            {**r, "energy_date": r["ts"], "load_discharge_delta": str(r[POWER])}
            for r in rows
        ),
        "load_id",
    )


def as_updates(rows: Iterable[dict]) -> list[dict]:
    """Convert readings to update records, assigning IDs in input order."""
    return with_sequential_ids(
        ({**row, "received_at": END} for row in rows), "update_id"
    )


def as_request_body(rows: Iterable[dict], keys: Iterable[str] = MEASURES) -> str:
    """Serialize readings as the JSON body of a forecast request."""
    records = [
        {
            "ts": row["ts"].isoformat(),
            **{feeds.to_external_name(key): row[key] for key in keys},
        }
        for row in rows
    ]
    return json.dumps({"data": records})


def make_dataframe(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the feed's schema, filling missing columns with nulls."""
    return spark.createDataFrame(_table(feed, rows), feed.schema)


def write_table(
    data_dir: Path | str, feed: Feed, rows: list[dict], part: int = 0
) -> str:
    """Write the rows as one Parquet part file of the feed's table and return the table path."""
    path = Path(feed.path_in(str(data_dir)))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(feed, rows), path / f"part-{part}.parquet")
    return str(path)


def read_table(data_dir: Path | str, feed: Feed) -> list[dict]:
    """Read the feed's table from `data_dir` as a list of rows."""
    return pq.read_table(feed.path_in(str(data_dir))).to_pylist()


def write_edge_case_tables(data_dir: Path) -> None:
    """Write tables with missing data, overflows, duplicates, late rows, unusual IDs and all boundary lengths."""
    rng = random.Random(7)
    meters, devices = _make_edge_case_reports(rng)
    tables = [
        (feeds.READINGS, with_sequential_ids(_make_edge_case_readings(rng))),
        (feeds.UPDATES, _make_edge_case_updates(rng)),
        (feeds.LOAD_HISTORY, _make_edge_case_export(rng)),
        (feeds.METERS, meters),
        (feeds.DEVICES, devices),
        (feeds.FORECASTS, _make_edge_case_forecasts(rng)),
        (feeds.SAVED_MODELS, _make_edge_case_models(rng)),
        (feeds.TRIALS, _make_edge_case_trials(rng)),
        (
            feeds.HOLIDAYS,
            [{"holiday_date": date(2024, 3, day)} for day in (1, 1, 3, 8, 14)],
        ),
    ]
    for feed, rows in tables:
        rng.shuffle(rows)
        for part in range(2):
            write_table(data_dir, feed, rows[part::2], part)


def _table(feed: Feed, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(feed.schema)))


def _inject_edge_case_values(
    rows: list[dict], rng: random.Random, columns: Iterable[str] = MEASURES
) -> list[dict]:
    return [
        row
        | {
            name: rng.choice(EDGE_CASE_VALUES)
            for name in columns
            if rng.random() < 0.04
        }
        for row in rows
    ]


def _make_null_key_rows(row: dict) -> list[dict]:
    return [row | {STATION: None}, row | {"ts": None}]


def _make_edge_case_readings(rng: random.Random) -> list[dict]:
    hot_rows = _inject_edge_case_values(readings(HOT, 4200), rng)
    hot_rows[:30] = [row | dict.fromkeys((*MEASURES, "code")) for row in hot_rows[:30]]
    hot_rows[1200:3300] = [row | {"humidity": None} for row in hot_rows[1200:3300]]
    hot_rows[-900:] = [row | {NOT_USE_POWER: None} for row in hot_rows[-900:]]
    hot_rows[700]["ts"] += timedelta(seconds=61, microseconds=5)
    del hot_rows[2000:2100]
    duplicates = [row | {POWER: 77.0} for row in rng.sample(hot_rows, 40)]
    colliding_id_rows = _inject_edge_case_values(readings(TWIN, 1450, 8.0), rng)
    colliding_id_rows[300][POWER] = 1e9
    return [
        *hot_rows[:500],
        *hot_rows[600:],
        *hot_rows[500:600],
        *duplicates,
        *colliding_id_rows,
        *(
            row | dict.fromkeys(MEASURES, 0.1)
            for row in readings("constant", 2 * STEPS_PER_WEEK + 1)
        ),
        *(
            row | dict.fromkeys((NOT_USE_POWER, *WEATHER, "code"))
            for row in readings("bare", 2 * STEPS_PER_WEEK)
        ),
        *(
            row | {POWER: rng.choice(EDGE_CASE_VALUES[:4])}
            for row in readings("powerless", 2 * STEPS_PER_WEEK + 1)
        ),
        *readings("week", STEPS_PER_WEEK),
        *readings("almost a week", STEPS_PER_WEEK - 1),
        *(
            row
            for count, station in enumerate(EDGE_CASE_IDS, 1)
            for row in readings(station, count)
        ),
    ]


def _make_edge_case_updates(rng: random.Random) -> list[dict]:
    stations = (HOT, TWIN, "bare", "almost a week", "newcomer", *EDGE_CASE_IDS[:2])
    recent_rows = [
        row
        for station in stations
        for row in readings(station, 130, end=END + 110 * STEP)
    ]
    corrections = [
        row | {POWER: float(rng.randrange(50))} for row in recent_rows[100:104] * 100
    ]
    backfill_rows = readings(HOT, 20, end=END - 2110 * STEP)
    updates = as_updates(
        _inject_edge_case_values(
            [
                *recent_rows,
                *corrections,
                *backfill_rows,
                *_make_null_key_rows(recent_rows[0]),
            ],
            rng,
        )
    )
    return [*updates, *rng.sample(updates, 60), updates[-1]]


def _make_edge_case_export(rng: random.Random) -> list[dict]:
    # Synthetic load strings: some are malformed, others are valid but unusually formatted.
    load_strings = (
        None,
        "",
        " 12.5 ",
        "+3",
        "-.5e1",
        "7.",
        "1,5",
        "12 kWh",
        "１２",
        "nan",
        "inf",
        "1e999",
        "2d",
        "3\n",
    )
    row_counts = {
        HOT: 1700,
        TWIN: 800,
        "week": STEPS_PER_WEEK,
        "almost a week": STEPS_PER_WEEK - 1,
        EDGE_CASE_IDS[2]: 100,
        EDGE_CASE_IDS[3]: 97,
        "": 1,
    }
    rows = as_export(
        [
            *_inject_edge_case_values(
                [
                    row
                    for station, count in row_counts.items()
                    for row in readings(station, count)
                ],
                rng,
            ),
            *(row | {"temp": None} for row in readings("bare", 200)),
            *(row | {POWER: 0.1} for row in readings("constant", 200)),
            *(row | {POWER: None} for row in readings("powerless", 200)),
        ]
    )
    rows[:5] = [row | {"load_discharge_delta": None} for row in rows[:5]]
    rows[900]["load_discharge_delta"] = "5e4"
    return [
        (
            row | {"load_discharge_delta": rng.choice(load_strings)}
            if rng.random() < 0.04
            else row
        )
        for row in rows
    ]


def _make_edge_case_reports(rng: random.Random) -> tuple[list[dict], list[dict]]:
    meters, devices = [], []
    for station, device_count in {
        HOT: 12,
        TWIN: 2,
        "no devices": 0,
        "no meter": 1,
        **dict.fromkeys(EDGE_CASE_IDS, 1),
    }.items():
        for row in readings(station, 1600 if station == TWIN else 300):
            row["received_at"] = row["ts"] + rng.randrange(3) * STEP
            if station != "no meter":
                meters += [
                    row | {POWER: row[POWER] + rng.randrange(2)}
                    for _ in range(rng.choice((0, 1, 1, 3)))
                ]
            for device_id in range(device_count):
                power_values = {
                    name: round(rng.uniform(0, 40), 2)
                    for name in ("power_send", "power_use")
                }
                jitter = timedelta(seconds=rng.random() < 0.05)
                devices.append(
                    row
                    | {
                        "ts": row["ts"] + jitter,
                        "instance_id": device_id,
                        **power_values,
                    }
                )
    meters += [
        meters[0] | {"ts": meters[0]["ts"] + timedelta(minutes=5)},
        *_make_null_key_rows(meters[0]),
    ]
    devices += [*devices[:20], *_make_null_key_rows(devices[0])]
    return _inject_edge_case_values(meters, rng, [POWER]), _inject_edge_case_values(
        devices, rng, ["power_send", "power_use"]
    )


def _make_edge_case_forecasts(rng: random.Random) -> list[dict]:
    def make_forecast(
        station: str, days_back: int, steps: int = STEPS_PER_WEEK
    ) -> dict:
        origin = END - days_back * STEPS_PER_DAY * STEP
        values = _inject_edge_case_values(
            readings(station, steps, end=origin + steps * STEP), rng
        )
        predictions = [None if rng.random() < 0.01 else value for value in values]
        model_id = rng.choice((None, 1, 2, 3, 4, 9999))
        return {
            STATION: station,
            "model_id": model_id,
            "origin_ts": origin,
            "predictions": predictions,
        }

    origins = [
        (HOT, 9),
        (HOT, 9),
        (HOT, 4),
        (HOT, 20),
        (TWIN, 5),
        ("constant", 7),
        ("bare", 3),
        ("unknown", 1),
    ]
    forecasts = [
        *itertools.starmap(make_forecast, origins),
        make_forecast(TWIN, 8, 100),
        make_forecast(HOT, 12, STEPS_PER_WEEK + 5),
    ]
    empty_forecasts = [
        make_forecast("week", 1, 0),
        make_forecast("week", 1) | {"predictions": None},
    ]
    return with_sequential_ids(
        [
            *forecasts,
            *empty_forecasts,
            *(make_forecast(station, 1, STEPS_PER_DAY) for station in EDGE_CASE_IDS),
        ],
        "forecast_id",
    )


def _make_edge_case_models(rng: random.Random) -> list[dict]:
    feature_names = [
        *WEATHER,
        "temp",
        "power_lag7d",
        "not_use_power_lag14d",
        "not_use_power_std4",
        "power_q90_48",
        "hour",
    ]
    feature_names += [
        "prev_power",
        "dew_point",
        "after_holiday_2",
        "power_trend",
        "code",
        "code_1",
        "code_01",
        "code_999",
    ]
    models = []
    for station in [
        *[HOT] * 20,
        TWIN,
        TWIN,
        "bare",
        "week",
        "almost a week",
        "constant",
        "unknown",
        "",
        "powerless",
    ]:
        scalers = [
            {"name": name, "mean": rng.uniform(0, 9), "std": rng.uniform(1, 3)}
            for name in [*feature_names, None]
        ]
        models.append(
            {
                STATION: station,
                "saved_at": END - rng.randrange(3) * STEP,
                "data_points": rng.choice((None, 2000)),
                "fine_tuned_from": len(models) or None,
                "focus_days": rng.choice((None, [], [1, 1, 9], [None, 4])),
                "fine_tuning_epochs": rng.choice((None, 5, 50)),
                "features": _inject_edge_case_values(
                    _inject_edge_case_values(scalers, rng, ["mean", "std"]),
                    rng,
                    ["std"],
                ),
            }
        )
    # Lineage edge cases: a missing parent, a two-model cycle, and a self-reference that the last model descends from.
    for model_id, parent_id in {21: 9999, 24: 25, 25: 24, 28: 28}.items():
        models[model_id - 1]["fine_tuned_from"] = parent_id
    models[25]["features"], models[26]["features"] = [], None
    return with_sequential_ids(models, "model_id")


def _make_edge_case_trials(rng: random.Random) -> list[dict]:
    param_grid = {
        "top_k": (None, 60, 90),
        "use_stl": (None, True, False),
        "lr": (1e-4, math.nan),
        "power_weight": (1.5,),
    }
    trials = [
        {
            STATION: station,
            "trial": 1,
            "finished_at": END,
            "mape": rng.choice(
                (None, math.nan)
                if station == "bare"
                else (None, math.nan, -math.inf, 0.1, 0.2)
            ),
            "params": rng.choice(
                (
                    None,
                    *[
                        {
                            name: rng.choice(options)
                            for name, options in param_grid.items()
                        }
                    ]
                    * 4,
                )
            ),
        }
        for station in [HOT] * 30 + [TWIN] * 10 + ["bare", "bare", "unknown", ""]
    ]
    return with_sequential_ids(trials, "trial_id")
