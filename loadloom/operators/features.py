"""Features for the week-ahead models: calendar, weather, lags, rolling statistics and weather codes."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from loadloom.domain import (
    STEPS_PER_DAY,
    EPSILON,
    NOT_USE_POWER,
    POWER,
    PREFIXES,
    STATION,
    WEATHER,
    STEPS_PER_WEEK,
)
from loadloom.functions.clock import calendar_columns
from loadloom.functions.numbers import flag, share, six_decimals, interpolate_at
from loadloom.operators.decomposition import running_sums, trailing_parts
from loadloom.operators.groups import join_group_stats
from loadloom.operators.holidays import (
    ROW_FLAGS,
    SHIFTS,
    neighbour_row_flags,
    with_holidays,
)
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO
from loadloom.operators.readings import weather_code_or_default
from loadloom.operators.series import Series, WindowStep, combine_steps
from loadloom.operators.windows import lag_name, make_lag_step, rolling

# Lag offsets and window sizes, in rows.
SHORT_LAGS = (1, 2, 4, 8, 12, 24, 48, 96)
LONG_LAGS = (STEPS_PER_WEEK, 2 * STEPS_PER_WEEK)
LAGS = (*SHORT_LAGS, *LONG_LAGS)
ROLLING_WIDTHS = (4, 8, 12, 24, 48, 96)
QUANTILE_WIDTH = 48
TEMP_DIFFS = (1, 24)
FEATURE_LOOKBACK = 3 * STEPS_PER_WEEK

CALENDAR_FEATURES = (
    *(
        "hour",
        "minute",
        "weekday",
        "month",
        "day",
        "is_peak",
        "is_month_begin",
        "is_month_end",
    ),
    *("sin_hour", "cos_hour", "sin_wday", "cos_wday"),
)
HOLIDAY_FEATURES = ("is_holiday", "is_work", *ROW_FLAGS)
WEATHER_FEATURES = (
    "dew_point",
    "feels_like",
    *(f"temp_diff{lag}" for lag in TEMP_DIFFS),
)
PREVIOUS_FEATURES = tuple(f"prev_{prefix}" for prefix in PREFIXES.values())
LAG_FEATURES = (
    *(lag_name(prefix, lag) for prefix in PREFIXES.values() for lag in LAGS),
    *PREVIOUS_FEATURES,
)
ROLLING_FEATURES = tuple(
    f"{prefix}_{stat}{width}"
    for prefix in PREFIXES.values()
    for stat in ("ma", "std")
    for width in ROLLING_WIDTHS
)
QUANTILE_FEATURES = tuple(
    f"{prefix}_{stat}_{QUANTILE_WIDTH}"
    for prefix in PREFIXES.values()
    for stat in ("q10", "q90", "norm")
)

# Features derived from measurements are nullable; all other features are non-null.
MEASURED_FEATURES = (
    *WEATHER,
    "power_ratio",
    *WEATHER_FEATURES,
    *LAG_FEATURES,
    *ROLLING_FEATURES,
    *QUANTILE_FEATURES,
)
FEATURES = (*MEASURED_FEATURES, "code", *CALENDAR_FEATURES, *HOLIDAY_FEATURES)

# Features that depend only on the current row.
ROW_FEATURES = (
    *WEATHER,
    "power_ratio",
    "dew_point",
    "feels_like",
    "code",
    *CALENDAR_FEATURES,
    "is_holiday",
    "is_work",
)

CODE_PREFIX = "code_"


def weather_columns(window: WindowSpec) -> dict[str, Column]:
    """Return approximate dew point, apparent temperature and temperature differences, rounded to six decimals."""
    return _derived_weather_columns() | _temp_diffs(window)


def _temp_diffs(window: WindowSpec) -> dict[str, Column]:
    diffs = {
        f"temp_diff{lag}": F.col("temp") - F.lag("temp", lag).over(window)
        for lag in TEMP_DIFFS
    }
    return {name: six_decimals(value) for name, value in diffs.items()}


def _derived_weather_columns() -> dict[str, Column]:
    formulas = {
        "dew_point": "temp - (100 - humidity) / 5",
        "feels_like": "temp + 0.33 * humidity - 4",
    }
    return {name: six_decimals(formula) for name, formula in formulas.items()}


def row_feature_columns() -> dict[str, Column]:
    """Return the ``ROW_FEATURES`` not already present in prepared readings with holiday flags."""
    return _derived_weather_columns() | {
        "power_ratio": share(NOT_USE_POWER, POWER),
        **calendar_columns("ts"),
    }


def lag_columns(
    window: WindowSpec, distances: Sequence[int] = LAGS
) -> dict[str, Column]:
    """Return previous-row and lag columns for both targets, with lags of up to two weeks by default."""
    columns = dict(make_lag_step(PREFIXES, distances)(window))
    return columns | {
        f"prev_{prefix}": columns[lag_name(prefix, 1)] for prefix in PREFIXES.values()
    }


def _rolling_values(window: WindowSpec) -> dict[str, Column]:
    frame = window.rowsBetween(1 - QUANTILE_WIDTH, 0)
    return {
        f"_recent_{target}": F.sort_array(F.collect_list(target).over(frame))
        for target in PREFIXES
    }


def _rolling_quantiles(window: WindowSpec) -> dict[str, Column]:
    columns = {}
    for target, prefix in PREFIXES.items():
        values_col = f"_recent_{target}"
        q10, q90 = (
            interpolate_at(
                values_col, F.expr(f"{fraction}d * (size({values_col}) - 1)")
            )
            for fraction in (0.1, 0.9)
        )
        columns[f"{prefix}_q10_{QUANTILE_WIDTH}"] = q10
        columns[f"{prefix}_q90_{QUANTILE_WIDTH}"] = q90
        columns[f"{prefix}_norm_{QUANTILE_WIDTH}"] = F.col(target) / (q90 + EPSILON)
    return columns


def with_rolling_quantiles(series: Series) -> Series:
    """Add the trailing 10% and 90% quantiles of both targets, and each target normalized by its 90% quantile."""
    return series.windowed(_rolling_values, _rolling_quantiles, before=QUANTILE_WIDTH)


def with_all_features(
    series: Series, holidays: DataFrame, decompose: bool = False
) -> Series:
    """Add ``FEATURES``, and optionally a trailing decomposition, to series of prepared readings.

    No feature uses future measurements or looks back more than ``FEATURE_LOOKBACK`` rows.
    """
    *setup_steps, long_step = _long_window_steps(decompose)
    pack_step, *short_steps = _short_window_steps(long_step)
    # Put the setup steps directly before the first window step so they share a single pass over the rows.
    return _with_features(
        series, holidays, [pack_step, *setup_steps, *short_steps], FEATURE_LOOKBACK
    )


def build_filled_tail_features(
    series: Series, holidays: DataFrame, num_rows: int
) -> Series:
    """Return the last ``num_rows`` prepared readings per series, with features filled as if over the full history.

    Forward fill never looks back past a row whose feature inputs are all non-null. Only the long lags are
    therefore computed for every row; the other features start from the last such row before the tail.
    """

    def flag_complete_rows(window: WindowSpec) -> dict[str, Column]:
        lag_specs = [*product(PREFIXES, LAGS), *product(["temp"], TEMP_DIFFS)]
        inputs = F.array(
            *PREFIXES,
            *WEATHER,
            *(F.lag(name, lag).over(window) for name, lag in lag_specs),
        )
        return {"is_complete": F.forall(inputs, F.isnotnull)}

    anchor = F.expr(
        f"max(if(is_complete AND {ROW_NO} <= {SERIES_LENGTH} - {num_rows}, {ROW_NO}, 0))"
    )
    with_long_lags = series.windowed(
        combine_steps(flag_complete_rows, *_long_window_steps(decompose=False)),
        before=max(LAGS),
    ).stored()
    trimmed = (
        with_long_lags.with_totals({"anchor": anchor}, ROW_NO)
        .where(F.expr(f"{ROW_NO} >= anchor - {STEPS_PER_DAY}"))
        .recounted()
    )
    feature_series = _with_features(
        trimmed, holidays, _short_window_steps(), STEPS_PER_DAY
    ).where(F.expr(f"{ROW_NO} >= anchor"))
    return feature_series.stored().fill([*PREFIXES, *MEASURED_FEATURES]).tail(num_rows)


def _long_window_steps(decompose: bool) -> list[WindowStep]:
    long_lag_step = make_lag_step(PREFIXES, LONG_LAGS)
    return (
        [running_sums, combine_steps(long_lag_step, trailing_parts)]
        if decompose
        else [long_lag_step]
    )


def _short_window_steps(*extra_steps: WindowStep) -> list[WindowStep]:
    # Each rolling step copies the rows, so run them first while the rows are still narrow.
    short_lag_step = partial(lag_columns, distances=SHORT_LAGS)
    combined_step = combine_steps(
        _temp_diffs, neighbour_row_flags, short_lag_step, _rolling_values, *extra_steps
    )
    pack_step, first_pass, *pooling_steps = rolling(PREFIXES, ROLLING_WIDTHS)
    # Codegen puts everything between two window passes into one method, which the JVM won't JIT-compile if it
    # exceeds 8,000 bytes. The row features therefore follow the first pass, where there is the most headroom.
    return [
        pack_step,
        first_pass,
        lambda window: row_feature_columns(),
        *pooling_steps,
        combined_step,
        _rolling_quantiles,
    ]


def _with_features(
    series: Series, holidays: DataFrame, steps: Sequence[WindowStep], lookback: int
) -> Series:
    return series.map(lambda df: with_holidays(df, holidays)).windowed(
        *steps, before=lookback, after=max(SHIFTS)
    )


def code_name(code: Column) -> Column:
    """Return the one-hot indicator name for a weather code."""
    return F.concat(F.lit(CODE_PREFIX), code.cast("string"))


def collect_code_names() -> Column:
    """Aggregate the indicator names of a group's distinct weather codes, in code-point order."""
    return F.sort_array(
        F.transform(F.collect_set(weather_code_or_default()), code_name)
    )


def with_code_indicators(readings: DataFrame) -> DataFrame:
    """One-hot encode the weather code over each station's distinct codes, as parallel name and value arrays."""
    with_codes = readings.withColumn("code", weather_code_or_default())
    station_codes = with_codes.groupBy(STATION).agg(
        F.collect_set("code").alias("codes"),
        collect_code_names().alias("indicator_names"),
    )
    encodings = station_codes.select(
        STATION, "indicator_names", F.explode("codes").alias("code")
    ).withColumn(
        "indicators",
        F.transform(
            "indicator_names", lambda name: flag(name == code_name(F.col("code")))
        ),
    )
    return join_group_stats(with_codes, encodings, "reading_id", (STATION, "code"))


def is_future_side(name: Column) -> Column:
    """Check whether a feature can be used over the forecast horizon, i.e. is not derived from past load."""
    return ~(name.startswith("power_") | name.startswith("not_use_power_"))


def future_feature_names(names: Column) -> Column:
    """Derive a model's decoder feature names from its encoder features, always including ``PREVIOUS_FEATURES``."""
    return F.concat(
        F.filter(names, is_future_side),
        F.array_except(F.lit(list(PREVIOUS_FEATURES)), names),
    )
