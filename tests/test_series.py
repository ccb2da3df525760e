"""Windows, fills, row numbers and quantiles match a row-by-row reference regardless of block size."""

import random
import statistics

import numpy as np
import pytest

from loadloom.domain import STATION
from loadloom.models.stations import map_stations
from loadloom.operators import quantiles
from loadloom.operators.groups import join_group_stats, split_by_group_size
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO
from loadloom.operators.samples import build_window_samples
from loadloom.operators.scaling import station_codes
from loadloom.operators.series import BLOCK, IS_OWN, build_series
from loadloom.operators.windows import with_history
from tests.comparing import assert_rows


def make_synthetic_values() -> dict[str, list[float | None]]:
    rng = random.Random(3)
    noisy = [
        None if rng.random() < 0.2 else round(rng.gauss(0, 10), 1) for _ in range(400)
    ]
    noisy[:45], noisy[150:260], noisy[300] = [None] * 45, [None] * 110, 1e12
    return {
        "noisy": noisy,
        "flat": [0.1] * 130,
        "empty": [None] * 50,
        "short": [2.0, None, -1.0],
        "single": [5.0],
    }


VALUES = make_synthetic_values()


@pytest.fixture(params=[40, 10_000], ids=["in-blocks", "whole"])
def rows(request, spark, block_rows):
    block_rows(request.param)
    records = [
        (station, 3 * i, value)
        for station, values in VALUES.items()
        for i, value in enumerate(values)
    ]
    random.Random(1).shuffle(records)
    return spark.createDataFrame(records, f"{STATION} string, place long, value double")


def iter_rows():
    return (
        (station, i, values)
        for station, values in VALUES.items()
        for i in range(len(values))
    )


def drop_nulls(values):
    return [value for value in values if value is not None]


def test_build_series_adds_row_number_and_series_length(rows):
    numbered_df = build_series(rows, ["place"]).rows.select(
        STATION, "place", ROW_NO, SERIES_LENGTH
    )
    assert_rows(
        numbered_df,
        [(station, 3 * i, i + 1, len(values)) for station, i, values in iter_rows()],
    )


def test_build_series_handles_many_multi_block_stations(spark, block_rows):
    block_rows(2)
    df = spark.range(452).selectExpr(f"string(id div 3) AS {STATION}", "id")
    assert_rows(
        build_series(df, ["id"]).rows.select("id", ROW_NO),
        [(i, i % 3 + 1) for i in range(452)],
    )


def test_lags_and_rolling_statistics_for_any_window_size(rows):
    window_sizes = (1, 2, 7, 24, 101)
    rolling_columns = [
        f"x_{stat}{size}" for size in window_sizes for stat in ("ma", "std")
    ]
    actual = with_history(
        build_series(rows, ["place"]), {"value": "x"}, [50], window_sizes
    ).rows
    expected = []
    for station, i, values in iter_rows():
        row = [station, i + 1, values[i - 50] if i >= 50 else None]
        for window in (
            drop_nulls(values[max(i + 1 - size, 0) : i + 1]) for size in window_sizes
        ):
            row += [
                statistics.mean(window) if window else None,
                statistics.stdev(window) if window[1:] else None,
            ]
        expected.append(row)
    assert_rows(
        actual.select(STATION, ROW_NO, "x_lag50", *rolling_columns),
        expected,
        tolerance=1e-12,
    )
    assert actual.where(f"{STATION} = 'flat' AND x_std101 != 0").isEmpty()


@pytest.mark.parametrize("backward", [True, False])
def test_fill_spans_any_gap_without_crossing_stations(rows, backward):
    def get_filled_value(values, i):
        return next(
            iter(drop_nulls(values[i::-1]) + (drop_nulls(values) if backward else [])),
            None,
        )

    actual = (
        build_series(rows, ["place"])
        .fill(["value"], backward)
        .rows.select(STATION, ROW_NO, "value")
    )
    assert_rows(
        actual,
        [
            (station, i + 1, get_filled_value(values, i))
            for station, i, values in iter_rows()
        ],
    )


@pytest.mark.parametrize("stride", [1, 7])
def test_window_samples_are_contiguous(rows, stride):
    actual = build_window_samples(
        build_series(rows, ["place"]), {"value": "x"}, 30, 20, stride
    )
    expected = [
        (
            station,
            i // stride + 1,
            3 * (i + 29),
            values[i : i + 30],
            values[i + 30 : i + 50],
        )
        for station, i, values in iter_rows()
        if i % stride == 0 and i + 50 <= len(values)
    ]
    assert_rows(actual, expected)


def test_map_stations_aggregates_across_blocks_with_varying_pass_counts(rows):
    def count_rows_iteratively(block, all_reduce):
        lengths = []
        while sum(lengths) < 100 or (len(lengths) == 1 and lengths[0] > 200):
            lengths.append(
                round(all_reduce(lambda: block[IS_OWN].sum(keepdims=True), sum))
            )
        yield {"length": lengths[-1], "agreements": len(lengths)}

    blocks = build_series(rows, ["place"]).whole_or_cut(before=5, after=3)
    actual = (
        map_stations(blocks, count_rows_iteratively, "length int, agreements int")
        .drop(BLOCK)
        .distinct()
    )
    assert_rows(
        actual,
        [
            ("noisy", 400, 2),
            ("flat", 130, 1),
            ("empty", 50, 2),
            ("short", 3, 34),
            ("single", 1, 100),
        ],
    )


def test_quantiles_are_exact_before_and_after_median_imputation(rows):
    fractions = (0.0, 0.001, 0.3, 0.5, 0.62, 0.999, 1.0)
    quantile_fns = (quantiles.quantile, quantiles.quantile_after_median_fill)
    positions = {
        f"q{k}_{i}": fn(fraction)
        for k, fn in enumerate(quantile_fns)
        for i, fraction in enumerate(fractions)
    }
    expected = []
    for station, values in VALUES.items():
        station_quantiles = [None] * len(positions)
        if non_null := drop_nulls(values):
            imputed = [
                np.median(non_null) if value is None else value for value in values
            ]
            station_quantiles = [
                *np.quantile(non_null, fractions),
                *np.quantile(imputed, fractions),
            ]
        expected.append((station, "value", *station_quantiles))
    assert_rows(
        quantiles.compute_order_statistics(
            split_by_group_size(rows), ["value"], positions
        ),
        expected,
    )


def test_large_station_tail_quantiles_are_exact_even_with_ties(spark, block_rows):
    block_rows(100)
    rng = np.random.default_rng(2)
    values = np.column_stack(
        [rng.standard_cauchy(5000), np.clip(rng.normal(size=5000), -1, 1)]
    )
    df = spark.createDataFrame(values.tolist(), "wild double, tied double").selectExpr(
        f"'a' AS {STATION}", "*"
    )
    actual = quantiles.with_quantiles(
        split_by_group_size(df), ["wild", "tied"], [0.001, 0.999], "wild"
    ).rows.first()
    expected = np.quantile(values, [0.001, 0.999], axis=0).T
    np.testing.assert_allclose(
        [actual["wild_quantiles"], actual["tied_quantiles"]], expected
    )


def test_join_group_stats_neither_drops_nor_duplicates_rows(spark, rows):
    stats_df = spark.createDataFrame(
        [("noisy", 1), ("absent", 2)], f"{STATION} string, fact int"
    )
    counts_df = (
        join_group_stats(rows, stats_df.hint("merge"), "place", how="left")
        .groupBy("fact")
        .count()
    )
    assert_rows(counts_df, [(1, 400), (None, 184)])


@pytest.mark.parametrize("size", [5, 10_000])
def test_station_codes_follow_code_point_order(spark, block_rows, size):
    block_rows(size)
    stations = ["", "10", "9", "Z", "a", "\uffee", "𝔘", *map(str, range(100, 130))]
    df = spark.createDataFrame(
        [(station,) for station in stations * 2], f"{STATION} string"
    )
    assert_rows(
        station_codes(df),
        [(station, code) for code, station in enumerate(sorted(stations))],
    )


@pytest.mark.parametrize("n_rows", [6000, 24_000])
def test_partition_size_stays_bounded_as_station_count_grows(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr("loadloom.operators.groups._ROWS_PER_TASK", 1000)
    series = build_series(
        spark.range(n_rows).selectExpr(f"string(id div 10) AS {STATION}", "id"), ["id"]
    )
    partition_sizes = (
        series.rows.selectExpr("spark_partition_id() AS task", ROW_NO)
        .toPandas()["task"]
        .value_counts()
    )
    assert partition_sizes.sum() == n_rows and partition_sizes.max() < 1500
