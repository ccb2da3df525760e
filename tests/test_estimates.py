"""Validate approximate quantiles, random samples and the robust STL decomposition against the exact data."""

import numpy as np
import pandas as pd
import pytest

from loadloom.domain import MEASURES, POWER, PREFIXES, STATION, STEPS_PER_WEEK
from loadloom.plans import evaluation, evaluation_sql, features, preparation, sampling
from loadloom.sources.feeds import DEVICES, READINGS
from tests.by_hand import load_station_histories
from tests.comparing import assert_is_quantile, assert_same_table, run_sql
from tests.making import (
    EDGE_CASE_BLOCK_ROWS,
    with_sequential_ids,
    readings,
    usual_load,
    write_table,
)


def assert_quantiles(
    estimates: list, values: pd.Series, fractions: list[float], tolerance: float
) -> None:
    if values.empty:
        assert estimates == [None] * len(fractions)
        return
    assert estimates == sorted(estimates)
    for value, fraction in zip(estimates, fractions, strict=True):
        assert_is_quantile(value, values.to_numpy(), fraction, tolerance)


def test_approximate_winsor_bounds(spark, either_dir):
    stations = pd.read_parquet(READINGS.path_in(either_dir)).groupby(STATION)
    rows = preparation.approx_winsor_bounds(spark, either_dir).collect()
    assert len(rows) == len(stations) * len(MEASURES)
    for station, measure, count, *estimates in rows:
        values = stations.get_group(station)[measure].loc[np.isfinite]
        assert count == len(values)
        assert_quantiles(estimates, values, [0.001, 0.5, 0.999], 0.0002)


def test_error_quantiles(spark, either_dir):
    pairs = run_sql(evaluation_sql.ALIGN_FORECAST_ACTUALS, either_dir).to_pandas()
    rows = evaluation.approx_error_quantiles(spark, either_dir).collect()
    assert len(rows) == 14
    for target, day, points, *estimates in rows:
        predicted, actual = (
            pairs[f"{side}_{PREFIXES[target]}"] for side in ("predicted", "actual")
        )
        errors = ((predicted - actual).abs() / actual)[
            (actual > 1) & (pairs["horizon_day"] == day)
        ].dropna()
        assert points == len(errors)
        assert_quantiles(estimates, errors, [0.5, 0.9, 0.99], 0.001)


def test_selection_sample_has_exact_size_and_covers_history(spark, either_dir):
    samples = (
        sampling.sample_selection_rows(spark, either_dir).toPandas().groupby(STATION)
    )
    for station, history in load_station_histories(either_dir).items():
        sample = samples.get_group(station)
        assert sample["reading_id"].is_unique
        assert (sample["split"] == "train").sum() == len(sample) * 4 // 5
        if len(history) < 1000:
            assert len(sample) == len(history)
        else:
            assert abs(len(sample) - 0.3 * len(history)) < 1
            assert (
                0.35
                < sample["reading_id"]
                .isin(history["reading_id"][: len(history) // 2])
                .mean()
                < 0.65
            )


def test_selection_sample_is_independent_of_block_size(spark, odd_dir, block_rows):
    expected = sampling.sample_selection_rows(spark, odd_dir).toArrow()
    block_rows(EDGE_CASE_BLOCK_ROWS)
    assert_same_table(sampling.sample_selection_rows(spark, odd_dir), expected)


def test_stl_components_sum_to_observed_and_trend_is_smooth(spark, either_dir):
    components = (
        features.stl_decomposition(spark, either_dir)
        .toPandas()
        .set_index(["target", "reading_id"])
    )
    is_plausible = []
    for history in load_station_histories(either_dir).values():
        for target in PREFIXES:
            stl = components.loc[target].loc[history["reading_id"]]
            observed = history[target].ffill().bfill()
            np.testing.assert_array_equal(stl["observed"], observed)
            if len(stl) < 2 * STEPS_PER_WEEK or observed.isna().all():
                assert stl[["trend", "seasonal", "resid"]].isna().all(axis=None)
                continue
            np.testing.assert_allclose(
                stl["trend"] + stl["seasonal"] + stl["resid"], observed, atol=1e-6
            )
            if observed.nunique() == 1:
                np.testing.assert_allclose(stl["trend"], observed)
                continue
            magnitudes = (
                abs(stl["seasonal"].mean()),
                stl["trend"].diff().abs().mean(),
                stl["resid"].abs().median(),
            )
            is_plausible.append(
                np.all(
                    np.array(magnitudes) < np.array([0.1, 0.01, 0.5]) * observed.std()
                )
            )
    assert np.mean(is_plausible) >= 0.8


def test_stl_assigns_spike_to_residual_across_blocks(spark, tmp_path, block_rows):
    rows = readings("spiky", 16 * STEPS_PER_WEEK)
    rows[4000][POWER] = 1e5
    write_table(tmp_path, READINGS, with_sequential_ids(rows))
    block_rows(4000)
    stl = (
        features.stl_decomposition(spark, str(tmp_path))
        .where(f"target = '{POWER}'")
        .sort("reading_id")
        .toPandas()
    )
    np.testing.assert_allclose(
        stl["trend"] + stl["seasonal"],
        [100 * usual_load(row["ts"]) for row in rows],
        0.08,
    )
