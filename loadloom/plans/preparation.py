"""Profiling, cleaning and scaling of station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.domain import (
    MEASURES,
    NOT_USE_POWER,
    POWER,
    PREFIXES,
    READING_ORDER,
    STATION,
    TARGETS,
)
from loadloom.functions.numbers import share, standardize, unstandardize
from loadloom.operators import cleaning, quality, readings
from loadloom.operators.groups import join_group_stats, split_by_group_size, named
from loadloom.operators.quantiles import MEASURE, pivot_measures
from loadloom.operators.ranking import ROW_NO
from loadloom.operators.scaling import fit_scalers
from loadloom.operators.series import build_series
from loadloom.sources.feeds import READINGS
from loadloom.sources.store import StoredTable
from loadloom.sources.workspace import materialize, new_shared_path

IDENTITY = ("reading_id", STATION, "ts")


def load_station_history(
    spark: SparkSession, readings_path: str, station_id: str | None = None
) -> DataFrame:
    """Load one station's targets with chronological row numbers. Defaults to the lowest station ID."""
    readings_df = readings.nullify_non_finite(
        READINGS.read(spark, readings_path).select(*IDENTITY, *TARGETS), TARGETS
    )
    station_df = readings.filter_station(
        readings_df,
        (
            readings.get_first_station_id(readings_df)
            if station_id is None
            else station_id
        ),
    )
    return build_series(station_df, READING_ORDER).rows.select(
        *IDENTITY, ROW_NO, *TARGETS
    )


def prepare(spark: SparkSession, readings_path: str, out_dir: str) -> DataFrame:
    """Clean readings and apply defaults to columns with no data, listing them by station in ``defaulted_columns``."""
    raw_df = READINGS.read(spark, readings_path)
    counts_df = materialize(readings.delivery_counts(raw_df), "delivery-counts")
    StoredTable(spark, f"{out_dir}/defaulted_columns").replace(
        readings.defaulted_columns(counts_df)
    )
    prepared_df = readings.apply_defaults(raw_df, counts_df).withColumn(
        "power_ratio", share(NOT_USE_POWER, POWER)
    )
    return prepared_df.withColumnRenamed("ts", "energy_date")


def winsorize(spark: SparkSession, readings_path: str, out_dir: str) -> DataFrame:
    """Impute and winsorize the measures, writing each station's medians and bounds to ``winsor_limits``."""
    readings_df = readings.nullify_non_finite(
        READINGS.read(spark, readings_path).select(*IDENTITY, *MEASURES)
    )
    table = StoredTable(spark, f"{out_dir}/winsor_limits", [STATION, MEASURE])
    limits_df = table.add(
        cleaning.winsor_limits(split_by_group_size(readings_df), MEASURES)
    )
    return cleaning.winsorize(readings_df, limits_df, MEASURES, "reading_id")


def fit_and_save_scalers(
    spark: SparkSession, readings_path: str, out_dir: str
) -> DataFrame:
    """Fit a scaler per station and measure, and write the parameters to ``scalers``."""
    readings_df = readings.with_clean_power(
        readings.nullify_non_finite(READINGS.read(spark, readings_path))
    )
    return StoredTable(spark, f"{out_dir}/scalers", [STATION, MEASURE]).add(
        fit_scalers(readings_df, MEASURES)
    )


def extract_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chronological history of the station with the lowest ID."""
    return load_station_history(spark, READINGS.path_in(data_dir))


def station_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stations have enough history for forecasting, weekly lags, decomposition and training."""
    return quality.check_readiness(READINGS.load(spark, data_dir))


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN, infinite and negative values per station and measure."""
    return quality.profile_columns(READINGS.load(spark, data_dir))


def cadence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate timestamps, gaps, off-grid timestamps and late-arriving rows per station."""
    return quality.check_cadence(READINGS.load(spark, data_dir))


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and winsorization bounds in a single pass, without shuffling the readings."""
    return quality.estimate_winsor_bounds(READINGS.load(spark, data_dir))


def prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned readings in the format that all feature jobs expect."""
    return prepare(spark, READINGS.path_in(data_dir), new_shared_path(spark, "prepare"))


def resample_quarter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample both targets to a complete 15-minute grid per station."""
    return readings.resample(READINGS.load(spark, data_dir))


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill then backward-fill measures per station, dropping rows that still have a null target."""
    readings_df = readings.nullify_non_finite(
        _load_measures(spark, data_dir)
    ).withColumn("holes", cleaning.null_count(MEASURES))
    filled_df = (
        build_series(readings_df, READING_ORDER)
        .fill(MEASURES)
        .rows.dropna(subset=list(TARGETS))
    )
    return filled_df.select(
        *IDENTITY,
        *MEASURES,
        (F.col("holes") - cleaning.null_count(MEASURES)).alias("filled_values"),
    )


def impute_station_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and non-finite measures with the station's median."""
    return cleaning.impute_median(
        _load_measures(spark, data_dir), MEASURES, "reading_id"
    )


def replace_infinite_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace positive and negative infinity with upper and lower quantiles of the station's finite values."""
    return cleaning.replace_infinities(
        _load_measures(spark, data_dir), MEASURES, "reading_id"
    )


def winsorize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute measures with the median and clip them to the station's 0.1% and 99.9% quantiles."""
    return winsorize(
        spark, READINGS.path_in(data_dir), new_shared_path(spark, "winsorize")
    )


def fit_station_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the mean and standard deviation per station and measure."""
    return fit_and_save_scalers(
        spark, READINGS.path_in(data_dir), new_shared_path(spark, "scalers")
    )


def standardize_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize both targets per station, then apply the inverse transform used for forecasts."""
    readings_df = readings.with_clean_power(READINGS.load(spark, data_dir))
    scaled_cols, restored_cols = {}, {}
    for target, prefix in PREFIXES.items():
        mean = F.col(f"{target}_mean")
        std = F.col(f"{target}_std")
        scaled_cols[f"{prefix}_scaled"] = standardize(target, mean, std)
        restored_cols[f"{prefix}_restored"] = unstandardize(
            scaled_cols[f"{prefix}_scaled"], mean, std
        )
    joined_df = join_group_stats(
        readings_df,
        pivot_measures(fit_scalers(readings_df, TARGETS), TARGETS),
        "reading_id",
    )
    return joined_df.select("reading_id", STATION, *named(scaled_cols | restored_cols))


def _load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return READINGS.load(spark, data_dir).select(*IDENTITY, *MEASURES)
