"""Simple, unoptimized reference implementations used to compute expected test results."""

import math
import re
from datetime import datetime

import numpy as np
import pandas as pd

from loadloom.domain import (
    STEPS_PER_DAY,
    NOT_USE_POWER,
    POWER,
    STATION,
    TARGETS,
    STEPS_PER_WEEK,
)
from loadloom.sources.feeds import READINGS


def parse_timestamp(text: object) -> datetime | None:
    """Parse a timestamp with second precision, or return None if it is invalid."""
    if isinstance(text, str) and re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", text, re.ASCII
    ):
        try:
            return datetime.strptime(text.replace("T", " "), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return None


def parse_decimal(text: str) -> float | None:
    """Parse a decimal number, or return None if it is invalid or non-finite."""
    is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def normalize_measures(measures: dict[str, float | None]) -> list[float | None]:
    """Return the five measures, using defaults for absent ones and clipping negative power to 0."""
    total = measures.get(POWER)
    powers = [total, measures.get(NOT_USE_POWER, total and 0.7 * total)]
    weather = [
        measures.get("temp", 25.0),
        measures.get("humidity", 60.0),
        measures.get("wind_speed", 5.0),
    ]
    return [*(value and max(value, 0.0) for value in powers), *weather]


def clean_targets(df: pd.DataFrame) -> pd.DataFrame:
    """Replace non-finite power with NaN and clip negative power to 0."""
    return df.assign(
        **{
            name: df[name].where(np.isfinite(df[name])).clip(lower=0)
            for name in TARGETS
        }
    )


def load_station_histories(data_dir: str) -> dict[str, pd.DataFrame]:
    """Load each station's readings in time order, with cleaned targets."""
    readings = clean_targets(pd.read_parquet(READINGS.path_in(data_dir))).sort_values(
        ["ts", "reading_id"]
    )
    return {
        station: history.reset_index(drop=True)
        for station, history in readings.groupby(STATION)
    }


def load_trainable_histories(data_dir: str) -> dict[str, pd.DataFrame]:
    """Load the histories with enough rows for two samples and at least one non-null total load."""
    histories = load_station_histories(data_dir)
    return {
        station: df
        for station, df in histories.items()
        if len(df) > 2 * STEPS_PER_WEEK and df[POWER].notna().any()
    }


def week_samples(
    history: pd.DataFrame, stride: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the input and target weeks of the gap-filled total load, one row per sliding-window sample."""
    load = history[POWER].ffill().bfill().to_numpy()
    samples = np.array(
        [
            load[start : start + 2 * STEPS_PER_WEEK]
            for start in range(0, len(load) - 2 * STEPS_PER_WEEK + 1, stride)
        ]
    )
    return samples[:, :STEPS_PER_WEEK], samples[:, STEPS_PER_WEEK:]


def mape(predicted: np.ndarray, actual: np.ndarray) -> float:
    """Return the mean absolute percentage error over points with actual load above 1, or NaN if there are none."""
    errors = (np.abs(predicted - actual) / np.maximum(actual, 1))[actual > 1]
    return errors.mean() if errors.size else math.nan


def step_weights() -> np.ndarray:
    """Return the training loss weight for each step of the one-week horizon."""
    return np.repeat([1.0, 1.0, 1.3, 1.5, 1.2, 1.2, 1.2], STEPS_PER_DAY)
