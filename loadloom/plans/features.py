"""Feature engineering for week-ahead models: feature groups, the full feature table and incremental refresh."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadloom.domain import (
    STEPS_PER_DAY,
    NOT_USE_POWER,
    POWER,
    PREFIXES,
    READING_KEY,
    READING_ORDER,
    STATION,
    TARGETS,
    WEATHER,
    STEPS_PER_WEEK,
)
from loadloom.functions.clock import calendar_columns
from loadloom.functions.numbers import share
from loadloom.models.seasonal import decompose_robust
from loadloom.models.training_table import TrainingTable
from loadloom.operators import decomposition, features, holidays
from loadloom.operators.correlation import rank_by_correlation
from loadloom.operators.groups import named
from loadloom.operators.incremental import FeatureTable, mark_as_history
from loadloom.operators.merging import build_merged_targets
from loadloom.operators.readings import (
    apply_series_defaults,
    has_key,
    build_target_series,
    with_clean_power,
    nullify_non_finite,
)
from loadloom.operators.series import Series, build_series
from loadloom.operators.windows import lag_name, with_history
from loadloom.plans.preparation import IDENTITY
from loadloom.sources.feeds import DEVICES, HOLIDAYS, METERS, READINGS, UPDATES
from loadloom.sources.store import StoredTable
from loadloom.sources.workspace import new_shared_path

_STORED_LAGS = (1, STEPS_PER_DAY, STEPS_PER_WEEK, 2 * STEPS_PER_WEEK)
STORED_FEATURES = (
    *(lag_name("power", lag) for lag in _STORED_LAGS),
    f"power_ma{STEPS_PER_DAY}",
)


class FeatureStore(FeatureTable):
    """The ``features`` table in a folder: total load lags and one-day moving average by station and timestamp."""

    def __init__(self, spark: SparkSession, folder: str):
        add_features = partial(
            with_history,
            prefixes={POWER: "power"},
            distances=_STORED_LAGS,
            widths=[STEPS_PER_DAY],
        )
        super().__init__(
            spark,
            f"{folder}/features",
            [POWER, *STORED_FEATURES],
            add_features,
            max(_STORED_LAGS),
        )

    def start_from(self, readings: DataFrame) -> None:
        """Backfill the table from historical readings, unless it has already been backfilled."""
        self.take_in(
            mark_as_history(with_clean_power(readings).select(*IDENTITY, POWER)),
            "history",
        )

    def refresh(self, updates: DataFrame) -> None:
        """Upsert the updated rows and the later rows that may depend on them."""
        self.take_in(with_clean_power(updates).select(*READING_KEY, "update_id", POWER))


def build_feature_series(readings: DataFrame, calendar: DataFrame) -> Series:
    """Build a series of prepared targets and all features from raw readings, without filling gaps."""
    return features.with_all_features(
        apply_series_defaults(build_series(readings, READING_ORDER).presorted()),
        calendar,
    )


def store_feature_table(
    spark: SparkSession, readings_path: str, holidays_path: str | None, out_dir: str
) -> DataFrame:
    """Write every reading with its prepared targets and all features to ``feature_table``."""
    series = build_feature_series(
        READINGS.read(spark, readings_path).where(has_key()),
        HOLIDAYS.read(spark, holidays_path),
    )
    return StoredTable(spark, f"{out_dir}/feature_table").replace(
        _select_feature_columns(series.rows)
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-of-day, calendar, peak-period and cyclical features for each reading."""
    return READINGS.load(spark, data_dir).select(
        *IDENTITY, *named(calendar_columns("ts"))
    )


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holidays, working days and the readings immediately before and after a holiday."""
    calendar_df = HOLIDAYS.load(spark, data_dir)
    series = build_series(
        READINGS.load(spark, data_dir).select(*IDENTITY), READING_ORDER
    )
    holiday_series = series.map(lambda df: holidays.with_holidays(df, calendar_df))
    max_offset = max(holidays.SHIFTS)
    feature_series = holiday_series.windowed(
        holidays.neighbour_row_flags, before=max_offset, after=max_offset
    )
    return feature_series.rows.select(*IDENTITY, *features.HOLIDAY_FEATURES)


def holiday_neighbour_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings one to three calendar days before or after a holiday."""
    readings_df = READINGS.load(spark, data_dir).select(*IDENTITY)
    return holidays.with_adjacent_holiday_flags(
        readings_df, HOLIDAYS.load(spark, data_dir)
    )


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dew point, apparent temperature and temperature differences for each reading."""
    input_cols = ["temp", "humidity"]
    series = build_series(
        nullify_non_finite(
            READINGS.load(spark, data_dir).select(*IDENTITY, *input_cols), input_cols
        ),
        READING_ORDER,
    )
    feature_series = series.windowed(
        features.weather_columns, before=max(features.TEMP_DIFFS)
    )
    return feature_series.rows.select(*IDENTITY, *features.WEATHER_FEATURES)


def weather_code_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each reading's weather code, using its station's distinct codes as categories."""
    encoded_df = features.with_code_indicators(READINGS.load(spark, data_dir))
    return encoded_df.select(
        "reading_id", STATION, "code", "indicator_names", "indicators"
    )


def power_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag features for both targets, with offsets from one row to two weeks of rows."""
    feature_series = build_target_series(READINGS.load(spark, data_dir)).windowed(
        features.lag_columns, before=max(features.LAGS)
    )
    return feature_series.rows.select(*IDENTITY, *features.LAG_FEATURES)


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing means and standard deviations of both targets for six window sizes."""
    feature_series = with_history(
        build_target_series(READINGS.load(spark, data_dir)),
        PREFIXES,
        widths=features.ROLLING_WIDTHS,
    )
    return feature_series.rows.select(*IDENTITY, *features.ROLLING_FEATURES)


def rolling_quantile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 10% and 90% quantiles of both targets, and each value's ratio to the 90% quantile."""
    feature_series = features.with_rolling_quantiles(
        build_target_series(READINGS.load(spark, data_dir))
    )
    return feature_series.rows.select(*IDENTITY, *features.QUANTILE_FEATURES)


def moving_average_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose both targets into a weekly moving-average trend, fixed weekly seasonality and a residual."""
    series = build_target_series(READINGS.load(spark, data_dir)).fill(TARGETS)
    return decomposition.unpivot_targets(
        decomposition.decompose_moving_average(series).rows
    )


def stl_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose both targets into trend, time-varying weekly seasonality and residual with outlier-robust STL."""
    series = build_target_series(READINGS.load(spark, data_dir)).fill(TARGETS)
    return decomposition.unpivot_targets(decompose_robust(series))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prepared targets and all feature groups for each reading with a single shuffle."""
    return _select_feature_columns(
        build_feature_series(
            READINGS.load(spark, data_dir), HOLIDAYS.load(spark, data_dir)
        ).rows
    )


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the imputed, winsorized feature table used in training, for stations with total load data."""
    series = build_series(READINGS.load(spark, data_dir), READING_ORDER)
    table = TrainingTable.of(
        series, HOLIDAYS.load(spark, data_dir), features=features.FEATURES
    )
    return _select_feature_columns(table.as_rows(features.FEATURES))


def rank_features_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather, lag and rolling features by absolute correlation with each station's total load."""
    readings_df = READINGS.load(spark, data_dir).select(*IDENTITY, POWER, *WEATHER)
    series = build_series(
        with_clean_power(nullify_non_finite(readings_df, WEATHER), [POWER]),
        READING_ORDER,
    )
    features_df = with_history(
        series, {POWER: "power"}, features.LAGS, features.ROLLING_WIDTHS
    ).rows
    lag_cols = (lag_name("power", lag) for lag in features.LAGS)
    mean_cols = (f"power_ma{window_size}" for window_size in features.ROLLING_WIDTHS)
    return rank_by_correlation(features_df, POWER, [*WEATHER, *lag_cols, *mean_cols])


def merged_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive both targets from the raw meter and device feeds, and add lag, rolling and ratio features."""
    meters_df = METERS.load(spark, data_dir)
    series = build_series(
        build_merged_targets(meters_df, DEVICES.load(spark, data_dir)),
        ["ts"],
        sized_by=meters_df,
    )
    return with_history(
        series, PREFIXES, (1, STEPS_PER_DAY), [STEPS_PER_DAY]
    ).rows.select(
        *READING_KEY,
        *TARGETS,
        *(
            "power_lag1",
            f"power_lag{STEPS_PER_DAY}",
            f"power_ma{STEPS_PER_DAY}",
            f"not_use_power_ma{STEPS_PER_DAY}",
        ),
        share(NOT_USE_POWER, POWER).alias("power_ratio"),
    )


def refresh_features_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored feature table and upsert all updates. The result matches a full rebuild."""
    store = FeatureStore(spark, new_shared_path(spark, "features"))
    store.start_from(READINGS.load(spark, data_dir))
    store.refresh(UPDATES.load(spark, data_dir))
    return store.table.read().drop("update_id")


def _select_feature_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "reading_id", STATION, "ts AS energy_date", *TARGETS, *features.FEATURES
    )
