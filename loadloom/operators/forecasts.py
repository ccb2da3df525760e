"""Build future rows and seasonal naive forecasts, and format raw model output for publishing.

Raw output has one row per forecast, with an ``origin_ts`` and a ``predictions`` array holding both targets.
Element k (1-based) is the prediction for k 15-minute steps after the origin.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.domain import (
    HORIZON_DAYS,
    POWER,
    PREFIXES,
    READING_ORDER,
    STATION,
    STEP_MINUTES,
    TARGETS,
    WEATHER_DEFAULTS,
    STEPS_PER_WEEK,
)
from loadloom.functions.clock import (
    add_steps,
    horizon_day,
    is_peak,
    format_iso_timestamp,
    step_labels,
)
from loadloom.functions.numbers import clean_power, finite
from loadloom.operators.groups import named
from loadloom.operators.holidays import with_holidays
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO
from loadloom.operators.readings import weather_code_or_default, with_clean_power
from loadloom.operators.series import Series


def explode_forecasts(forecasts: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Explode forecasts into one row per prediction with its ``step`` and ``ts``, up to ``max_steps`` if given."""
    predictions = (
        F.col("predictions")
        if max_steps is None
        else F.slice("predictions", 1, max_steps)
    )
    passthrough_cols = [name for name in forecasts.columns if name != "predictions"]
    exploded = forecasts.select(
        *passthrough_cols, F.posexplode(predictions).alias("index", "prediction")
    )
    step = F.expr("index + 1")
    return exploded.select(
        *passthrough_cols,
        step.alias("step"),
        add_steps("origin_ts", step).alias("ts"),
        "prediction.*",
    )


def label_forecast_steps(forecasts: DataFrame) -> DataFrame:
    """Return forecast steps for publishing, with non-negative values and day, hour and minute labels."""
    return with_clean_power(explode_forecasts(forecasts)).withColumns(
        step_labels("step", "ts")
    )


def document_header() -> dict[str, Column]:
    """Return a forecast's start and end timestamps as ISO strings, and its step count."""
    num_points = F.size("predictions")
    return {
        "prediction_start": format_iso_timestamp(add_steps("origin_ts", 1)),
        "prediction_end": format_iso_timestamp(add_steps("origin_ts", num_points)),
        "total_points": num_points,
    }


def document(metadata: Mapping[str, Column] | None = None) -> Column:
    """Build the struct used to publish a complete forecast as JSON."""

    def format_prediction(prediction: Column, index: Column) -> Column:
        step = index + 1
        ts = add_steps("origin_ts", step)
        targets = {name: clean_power(prediction[name]) for name in TARGETS}
        return F.struct(
            *named(
                {
                    "step": step,
                    "timestamp": format_iso_timestamp(ts),
                    **step_labels(step, ts),
                    **targets,
                }
            )
        )

    default_metadata = {
        "prediction_horizon_days": F.lit(HORIZON_DAYS),
        "interval_minutes": F.lit(STEP_MINUTES),
    }
    return F.struct(
        *named(
            {
                "status": F.lit("success"),
                "station_id": F.col(STATION),
                **document_header(),
            }
        ),
        F.struct(*named({**default_metadata, **(metadata or {})})).alias("metadata"),
        F.transform("predictions", format_prediction).alias("predictions"),
    )


def summarize_by_day(forecasts: DataFrame) -> DataFrame:
    """Compute each forecast's min, max and mean per horizon day. Day 0 covers the whole week."""
    steps = with_clean_power(explode_forecasts(forecasts, STEPS_PER_WEEK))
    steps_by_day = steps.withColumn(
        "horizon_day", F.explode(F.array(horizon_day("step"), F.lit(0)))
    )
    statistics = {
        f"{prefix}_{name}": aggregate(target)
        for target, prefix in PREFIXES.items()
        for name, aggregate in (("min", F.min), ("max", F.max), ("mean", F.avg))
    }
    return steps_by_day.groupBy("forecast_id", "horizon_day", STATION).agg(
        F.count("*").alias("steps"), *named(statistics)
    )


def forecast_seasonal_naive(series: Series) -> DataFrame:
    """Forecast by repeating each series' last week with missing values filled, skipping series under a week long."""
    last_week = (
        series.at_least(STEPS_PER_WEEK)
        .fill(TARGETS)
        .tail(STEPS_PER_WEEK)
        .with_totals({"origin_ts": F.max("ts")}, ROW_NO)
    )
    step = F.expr(f"int({ROW_NO} - {SERIES_LENGTH} + {STEPS_PER_WEEK})")
    return last_week.rows.select(
        *series.keys,
        step.alias("step"),
        add_steps("origin_ts", step).alias("ts"),
        *TARGETS,
    )


def build_future_frame(readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build each station's next week of rows, with calendar features and the last known weather and power.

    Stations with less than a week of readings are skipped.
    """
    sort_key = F.struct(*READING_ORDER)

    def last_non_null(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), sort_key))

    latest_values = {
        **{
            name: F.coalesce(last_non_null(finite(name)), F.lit(default))
            for name, default in WEATHER_DEFAULTS.items()
        },
        "code": last_non_null(weather_code_or_default()),
        "last_power": last_non_null(clean_power(POWER)),
    }
    origins = readings.groupBy(STATION).agg(
        F.count("*").alias("data_points"),
        F.max("ts").alias("origin_ts"),
        *named(latest_values),
    )
    steps = explode_future_steps(origins.where(F.col("data_points") >= STEPS_PER_WEEK))
    calendar_cols = {
        "horizon_day": horizon_day("step"),
        "hour": F.hour("ts"),
        "minute": F.minute("ts"),
        "weekday": F.weekday("ts"),
        "is_peak": is_peak("ts"),
    }
    return with_holidays(steps, holidays).select(
        STATION,
        "step",
        "ts",
        *named(calendar_cols),
        "is_holiday",
        "is_work",
        *latest_values,
    )


def explode_future_steps(
    origins: DataFrame, num_steps: int = STEPS_PER_WEEK
) -> DataFrame:
    """Explode each row into ``num_steps`` 15-minute steps after its ``origin_ts``, adding ``step`` and ``ts``."""
    steps = origins.withColumn("step", F.expr(f"explode(sequence(1, {num_steps}))"))
    return steps.withColumn("ts", add_steps("origin_ts", F.col("step")))
