"""Cleaning and feature engineering for the legacy load export, which feeds the shared day-ahead model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.domain import LOAD_ORDER, WEATHER
from loadloom.functions.clock import encode_cyclic_weekday, encode_cyclic_hour
from loadloom.functions.text import parse_decimal
from loadloom.operators.cleaning import (
    null_count,
    clip_to_sigma_bounds,
    sigma_statistics,
)
from loadloom.operators.holidays import with_holidays
from loadloom.operators.ranking import ROW_NO
from loadloom.operators.readings import nullify_non_finite
from loadloom.operators.series import Series, build_series, first_non_null_row
from loadloom.operators.windows import lag_name, with_history

LOAD = "load_value"
LOAD_LAGS = (1, 4, 24, 96)
LOAD_WIDTHS = (4, 24, 96)

LOAD_FEATURES = (
    *("temp", "temp_squared", "humidity", "wind_speed"),
    *(lag_name("load", lag) for lag in LOAD_LAGS),
    *(f"load_{stat}{width}" for stat in ("ma", "std") for width in LOAD_WIDTHS),
    *("is_holiday", "sin_hour", "cos_hour", "sin_wday", "cos_wday"),
)


def parse_export(export_df: DataFrame) -> DataFrame:
    """Parse the load string into ``load_value`` and set invalid or non-finite load and weather values to null."""
    parsed_df = export_df.withColumn(LOAD, parse_decimal("load_discharge_delta")).drop(
        "load_discharge_delta"
    )
    return nullify_non_finite(parsed_df, WEATHER)


def build_load_series(export_df: DataFrame) -> Series:
    """Parse the export into a time series per station and forward-fill missing load values."""
    return build_series(parse_export(export_df), LOAD_ORDER).fill(
        [LOAD], backward=False
    )


def build_trimmed_load_series(export_df: DataFrame) -> Series:
    """Like :func:`build_load_series`, but drop rows before each station's first non-null load."""
    series = build_series(parse_export(export_df), LOAD_ORDER).with_totals(
        {"first_row": first_non_null_row(LOAD)}, ROW_NO
    )
    return series.starting_at("first_row").fill([LOAD], backward=False)


def with_load_features(series: Series, holidays_df: DataFrame) -> Series:
    """Add every column in ``LOAD_FEATURES``."""
    derived_cols = {
        "temp_squared": F.expr("temp * temp"),
        **encode_cyclic_hour("energy_date"),
        **encode_cyclic_weekday("energy_date"),
    }
    return with_history(series, {LOAD: "load"}, LOAD_LAGS, LOAD_WIDTHS).map(
        lambda df: with_holidays(df, holidays_df, "energy_date").withColumns(
            derived_cols
        )
    )


def prepared_load(export_df: DataFrame, holidays_df: DataFrame) -> Series:
    """Return rows with complete features, with load clipped to three standard deviations of the station mean.

    Lags and rolling statistics use the unclipped load. After forward filling, only leading rows can be
    incomplete, and the longest lag is the last load feature to become non-null.
    """
    first_valid_rows = {
        f"first_{name}": first_non_null_row(name) for name in (LOAD, *WEATHER)
    }
    start_row_sql = (
        f"greatest(first_{LOAD} + {max(LOAD_LAGS)}, {', '.join(first_valid_rows)})"
    )
    derived_cols = {
        "limited": clip_to_sigma_bounds(LOAD),
        "first_complete": F.when(
            null_count(first_valid_rows) == 0, F.expr(start_row_sql)
        ),
    }
    input_series = (
        build_series(parse_export(export_df), LOAD_ORDER)
        .fill([LOAD, *WEATHER], backward=False)
        .stored()
        .with_totals(sigma_statistics(LOAD) | first_valid_rows, ROW_NO)
        .with_columns(derived_cols)
    )
    complete_series = with_load_features(input_series, holidays_df).starting_at(
        "first_complete"
    )
    return complete_series.select(F.col("limited").alias(LOAD), *LOAD_FEATURES)
