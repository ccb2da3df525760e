"""Training samples and model inputs for the week-ahead models."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.domain import (
    STEPS_PER_DAY,
    PREFIXES,
    READING_ORDER,
    TARGETS,
    STEPS_PER_WEEK,
)
from loadloom.operators import catalog, samples
from loadloom.operators.forecasts import build_future_frame
from loadloom.operators.groups import split_by_group_size
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO
from loadloom.operators.readings import build_target_series
from loadloom.operators.series import build_series
from loadloom.plans.preparation import IDENTITY
from loadloom.sources.feeds import HOLIDAYS, READINGS, SAVED_MODELS


def week_sample_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List samples (one-week lookback and horizon) with time bounds and a chronological train/validation split."""
    series = build_series(
        READINGS.load(spark, data_dir).select(*IDENTITY), READING_ORDER
    )
    return samples.build_sample_index(series, STEPS_PER_WEEK, STEPS_PER_WEEK)


def daily_origin_windows(
    spark: SparkSession, data_dir: str, stride: int = STEPS_PER_DAY
) -> DataFrame:
    """Build one-week lookback and horizon arrays for both targets, with one sample every ``stride`` rows."""
    series = build_target_series(READINGS.load(spark, data_dir)).fill(TARGETS)
    return samples.build_window_samples(
        series, PREFIXES, STEPS_PER_WEEK, STEPS_PER_WEEK, stride
    )


def latest_history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest two weeks of rows for each station with enough history to forecast."""
    recent_series = (
        build_target_series(READINGS.load(spark, data_dir))
        .at_least(STEPS_PER_WEEK)
        .tail(2 * STEPS_PER_WEEK)
    )
    return recent_series.rows.selectExpr(
        *IDENTITY, f"int({SERIES_LENGTH} - {ROW_NO} + 1) AS rows_back", *TARGETS
    )


def sample_selection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of each station's rows for feature selection."""
    station_groups = split_by_group_size(
        READINGS.load(spark, data_dir).select(*IDENTITY)
    )
    return (
        samples.with_selection_split(station_groups, "reading_id")
        .rows.select(*IDENTITY, "split")
        .dropna(subset="split")
    )


def build_encoder_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled input vectors for each station's last week, in the feature order of its latest saved model."""
    feeds = (READINGS, SAVED_MODELS, HOLIDAYS)
    return catalog.encoder_inputs(*(feed.load(spark, data_dir) for feed in feeds))


def future_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's week-ahead inputs from calendar features and the last known weather and load."""
    return build_future_frame(
        READINGS.load(spark, data_dir), HOLIDAYS.load(spark, data_dir)
    )
