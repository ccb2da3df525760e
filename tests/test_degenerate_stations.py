"""Tests that stations with degenerate data produce finite results and do not affect other stations."""

import numpy as np
import pandas as pd
import pytest

from loadloom.domain import (
    STEPS_PER_DAY,
    NOT_USE_POWER,
    POWER,
    STATION,
    TARGETS,
    STEPS_PER_WEEK,
)
from loadloom.plans import baselines, features
from loadloom.plans.training import TrainingJob
from loadloom.sources.feeds import HOLIDAYS, READINGS, TRIALS
from tests.making import END, with_sequential_ids, readings, write_table

ROWS = 2 * STEPS_PER_WEEK + STEPS_PER_DAY

# Synthetic faults: each maps a row index to column overrides for a regular station's reading.
FAULTS = {
    "idle": lambda i: dict.fromkeys(TARGETS, 0.0),
    "exporting": lambda i: dict.fromkeys(TARGETS, -7.0),
    "one value": lambda i: {POWER: 3.0 if i == 900 else None, NOT_USE_POWER: None},
    "one time": lambda i: {"ts": END},
    "just started": lambda i: {} if i > ROWS - 9 else dict.fromkeys(TARGETS, 0.0),
    "shut down": lambda i: {} if i < 200 else dict.fromkeys(TARGETS, 0.0),
    "nearly constant": lambda i: {POWER: 9.0 if i in (4, 700, 701) else 5.0},
    "tiny": lambda i: dict.fromkeys(TARGETS, 1e-300 * (i % 7)),
    "overflowing": lambda i: (
        dict.fromkeys((*TARGETS, "temp"), 1.7e308) if i % 50 == 0 else {}
    ),
    "many codes": lambda i: {"code": i % 300 - 150},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("degenerate")
    rows = [
        row | fault(i)
        for station, fault in FAULTS.items()
        for i, row in enumerate(readings(station, ROWS))
    ]
    write_table(data_dir, READINGS, with_sequential_ids(rows))
    write_table(data_dir, HOLIDAYS, [])
    return str(data_dir)


def assert_finite_for_all(df: pd.DataFrame, columns: list[str]) -> None:
    is_finite = (
        np.isfinite(df[columns].astype(float)).all(axis=1).groupby(df[STATION]).all()
    )
    assert is_finite.to_dict() == dict.fromkeys(FAULTS, True)


def test_feature_gains_are_all_zero_only_for_constant_load(spark, folder):
    gains = TrainingJob.on_tables(spark, folder).select_features().toPandas()
    assert_finite_for_all(gains, ["gain"])
    # Gains are in squared units, so the tiny load underflows and also counts as constant.
    assert set(FAULTS) - set(gains[STATION][gains["gain"] > 0]) == {
        "idle",
        "exporting",
        "one value",
        "tiny",
    }


def test_stl_components_are_finite(spark, folder):
    components = (
        features.stl_decomposition(spark, folder)
        .where(f"target = '{POWER}'")
        .toPandas()
    )
    assert_finite_for_all(components, ["trend", "seasonal", "resid"])


def test_absolute_error_fit_is_finite(spark, folder):
    fits = baselines.fit_weighted_absolute_error(spark, folder).toPandas()
    assert_finite_for_all(fits, ["intercept", "coef_week", "coef_level", "loss"])
