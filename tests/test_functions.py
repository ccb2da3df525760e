"""Edge-case tests for column expressions."""

import csv
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loadloom.functions import clock, losses, numbers, text


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to values of a given type and collects the results in order."""

    def run(column_fn, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return run


def test_clean_power_distinguishes_null_from_zero(evaluate):
    values = [None, math.nan, math.inf, -math.inf, -3.0, 2.5]
    assert evaluate(numbers.clean_power, "double", values) == [
        None,
        None,
        None,
        None,
        0.0,
        2.5,
    ]


def test_six_decimals_rounds_half_away_from_zero_without_overflow(evaluate):
    values = [None, 0.1234564, 0.0000025, -0.0000025, -1e-9, 1e300, -math.inf]
    assert evaluate(numbers.six_decimals, "double", values) == [
        None,
        0.123456,
        3e-6,
        -3e-6,
        0.0,
        1e300,
        -math.inf,
    ]


@pytest.mark.parametrize("std", [0.0, 2.5])
def test_scaling_round_trip(evaluate, std):
    def round_trip(value):
        return numbers.unstandardize(
            numbers.standardize(value, F.lit(4.0), F.lit(std)), F.lit(4.0), F.lit(std)
        )

    assert evaluate(round_trip, "double", [None, -1.0, 9.0]) == [None, -1.0, 9.0]


def test_parse_decimal_accepts_only_plain_ascii_decimals(evaluate):
    valid = {" 12.5 ": 12.5, "+3": 3.0, "-.5e1": -5.0, "7.": 7.0}
    invalid = [
        None,
        "",
        ".",
        "1,5",
        "12 kWh",
        "１２",
        "nan",
        "Infinity",
        "1e999",
        "2d",
        "0x10",
        "3\n",
        "\t4",
    ]
    assert evaluate(text.parse_decimal, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_time_accepts_only_complete_valid_timestamps(evaluate):
    valid = ["2024-02-29 23:59:59", "2024-03-10T02:30:00"]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-01",
        "2024-03-01 24:00:00",
        "2024-3-1 1:00:00",
        "2024-03-01T00:00:00Z",
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert evaluate(text.parse_time, "string", [*valid, *invalid]) == expected


def test_csv_fields_match_stdlib_csv_reader(evaluate):
    lines = [
        "a,b",
        ",",
        '"a,b",c',
        '"say ""hi""",',
        'a"b,c',
        '"a"b,c',
        '"open,c',
        '""',
        ' "a",b',
        "站,点",
    ]
    assert evaluate(text.csv_fields, "string", lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_peak_period_has_inclusive_bounds_and_ignores_seconds(evaluate):
    times = [
        datetime(2024, 3, 4, *time)
        for time in ((8, 29, 59), (8, 30), (17, 30, 59), (17, 31))
    ]
    assert evaluate(clock.is_peak, "timestamp_ntz", times) == [0, 1, 1, 0]


def test_month_end_handles_leap_years(evaluate):
    times = [
        datetime(2024, 2, 28),
        datetime(2024, 2, 29, 23, 45),
        datetime(2023, 2, 28),
    ]
    assert evaluate(
        lambda ts: clock.calendar_columns(ts)["is_month_end"], "timestamp_ntz", times
    ) == [0, 1, 1]


def test_local_times_ignore_daylight_saving(evaluate):
    def format_next_step(ts):
        return clock.format_iso_timestamp(clock.add_steps(ts, 1))

    assert evaluate(
        format_next_step, "timestamp_ntz", [datetime(2024, 3, 10, 1, 50, 7, 123)]
    ) == ["2024-03-10T02:05:07"]


def test_each_focus_day_occurrence_doubles_its_weight(evaluate):
    default_weights, focus_weights = evaluate(
        losses.day_weights, "array<int>", [None, [1, 1, 4, None, 0, 8]]
    )
    assert default_weights == [1.0, 1.0, 1.3, 1.5, 1.2, 1.2, 1.2]
    assert focus_weights == [4.0, 1.0, 1.3, 3.0, 1.2, 1.2, 1.2]
