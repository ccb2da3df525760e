"""Baseline forecasters, used as benchmarks and fallbacks for the learned models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.domain import POWER, STATION, TARGETS
from loadloom.functions.clock import horizon_day
from loadloom.models import linear
from loadloom.models.absolute import fit_lad_regression
from loadloom.models.naive import backtest
from loadloom.operators.catalog import get_latest_models
from loadloom.operators.forecasts import forecast_seasonal_naive
from loadloom.operators.readings import (
    deduplicate_by_version,
    build_target_series,
    with_clean_power,
)
from loadloom.sources.feeds import READINGS, UPDATES
from loadloom.sources.store import StoredTable
from loadloom.sources.workspace import new_shared_path


class LinearModels:
    """Versioned per-station model state and coefficients, stored in a folder's ``linear_models`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, f"{folder}/linear_models")

    def fit(self, readings: DataFrame) -> DataFrame:
        """Fit and save the initial model versions unless they already exist, and return them."""
        states = linear.compute_station_states(build_target_series(readings))
        initial_states = states.selectExpr(
            "*", "0L AS new_examples", "1 AS version", "int(null) AS parent_version"
        )
        return self.table.add(linear.with_coefficients(initial_states), "history")

    def refit(self, updates: DataFrame) -> None:
        """Refit incrementally on updates newer than each station's last seen reading, saving a new version if any."""
        latest_models = self.newest()
        updated = linear.extend(
            latest_models,
            with_clean_power(
                deduplicate_by_version(updates, "update_id", [POWER]), [POWER]
            ),
        )
        parents = latest_models.selectExpr(STATION, "version AS parent_version")
        versioned = updated.join(parents, STATION, "left").selectExpr(
            "*", "coalesce(parent_version, 0) + 1 AS version"
        )
        self.table.add(linear.with_coefficients(versioned))

    def newest(self) -> DataFrame:
        """Return the latest model version for each station."""
        return get_latest_models(self.table.read(), ["version"]).drop("versions")


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's next week by repeating its last week."""
    forecast = forecast_seasonal_naive(
        build_target_series(READINGS.load(spark, data_dir))
    )
    return forecast.select(
        STATION, "step", "ts", horizon_day("step").alias("day"), *TARGETS
    )


def backtest_naive_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation errors by horizon day for the seasonal naive and last-value forecasts."""
    return backtest(build_target_series(READINGS.load(spark, data_dir)))


def fit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression per station on last week's load and time features, and return the saved coefficients."""
    models = LinearModels(spark, new_shared_path(spark, "linear"))
    return _select_usable_models(models.fit(READINGS.load(spark, data_dir))).drop(
        "new_examples"
    )


def refit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refit the linear models on appended readings. The result matches training from scratch."""
    models = LinearModels(spark, new_shared_path(spark, "linear"))
    models.fit(READINGS.load(spark, data_dir))
    models.refit(UPDATES.load(spark, data_dir))
    return _select_usable_models(models.newest())


def fit_weighted_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear week-ahead model per station using day-weighted absolute loss, which is robust to spikes."""
    return fit_lad_regression(build_target_series(READINGS.load(spark, data_dir)))


def _select_usable_models(models: DataFrame) -> DataFrame:
    usable_models = models.where(F.col("examples") >= linear.MIN_EXAMPLES)
    return usable_models.select(
        STATION, "examples", "new_examples", *linear.COEFFICIENTS, "rmse"
    )
