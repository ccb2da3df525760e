"""Pipeline that prepares the legacy load export, trains the global day-ahead model and forecasts with it."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.domain import STEPS_PER_DAY, LOAD_ORDER, STATION, WEATHER
from loadloom.models import day_ahead
from loadloom.models.day_ahead import PAST_STEPS, SAMPLE_STEPS
from loadloom.models.epochs import loss_history, run_epochs
from loadloom.operators import load_export, scaling
from loadloom.operators.cleaning import with_sigma_clipping
from loadloom.operators.groups import join_group_stats, kept_in_place
from loadloom.operators.load_export import LOAD, LOAD_FEATURES
from loadloom.operators.ranking import SERIES_LENGTH
from loadloom.operators.samples import (
    compute_fleet_sample_offsets,
    build_window_samples,
)
from loadloom.operators.scoring import rmse_and_mape
from loadloom.operators.series import BLOCK, Series, series_from_numbered_rows
from loadloom.sources.feeds import HOLIDAYS, LOAD_HISTORY
from loadloom.sources.store import StoredTable
from loadloom.sources.workspace import (
    materialize,
    new_shared_path,
    no_rows,
    temporary_tables,
)

MAX_EPOCHS = 150
PATIENCE = 15

_IDENTITY = ("load_id", STATION, "energy_date")
_PREDICTIONS = f"{STATION} string, station_enc int, step int, energy_date timestamp_ntz, predicted double"


@dataclass(frozen=True)
class DayAheadJob:
    """Prepares an export and trains on it. Writes all tables to ``out_dir``, where interrupted training resumes."""

    spark: SparkSession
    export_path: str
    holidays_path: str | None
    out_dir: str

    @classmethod
    def on_tables(cls, spark: SparkSession, data_dir: str) -> "DayAheadJob":
        """Create a job that reads the standard tables in ``data_dir`` and writes to a new output directory."""
        return cls(
            spark,
            LOAD_HISTORY.path_in(data_dir),
            HOLIDAYS.path_in(data_dir),
            new_shared_path(spark, "day-ahead"),
        )

    def table(self, name: str) -> StoredTable:
        """Return the named table in the job's output directory."""
        return StoredTable(self.spark, f"{self.out_dir}/{name}")

    @cached_property
    def export(self) -> DataFrame:
        """The export rows with a non-null station and timestamp."""
        return LOAD_HISTORY.read(self.spark, self.export_path).dropna(
            subset=[STATION, "energy_date"]
        )

    @cached_property
    def holidays(self) -> DataFrame:
        """The holiday calendar, which is empty if none was given."""
        return HOLIDAYS.read(self.spark, self.holidays_path)

    def prepare(self) -> Series:
        """Write complete rows with their station codes to ``prepared_load``, and the code mapping to ``station_codes``.

        Per-station row numbers are stored with the rows, so downstream steps do not need to sort again.
        """
        export = self.export
        with temporary_tables(self.spark):
            rows = materialize(
                load_export.prepared_load(export, self.holidays).rows, "uncoded"
            )
            self.table("prepared_load").replace(
                join_group_stats(rows, self.store_codes(rows), "load_id")
            )
        return self.prepared()

    def prepared(self) -> Series:
        """Read the series last written by :meth:`prepare`."""
        return series_from_numbered_rows(self.table("prepared_load").read(), LOAD_ORDER)

    def store_codes(self, rows: DataFrame) -> DataFrame:
        """Label-encode the stations in ``rows`` and write the mapping to ``station_codes``."""
        return self.table("station_codes").replace(scaling.station_codes(rows))

    def store_scaler(
        self, rows: DataFrame, columns: Sequence[str]
    ) -> scaling.FleetScaler:
        """Fit one scaler per column over all stations and write it to ``fleet_scalers``."""
        return scaling.collect_fleet_scaler(
            self.table("fleet_scalers").replace(scaling.fit_scalers(rows, columns, ()))
        )

    def train(
        self, max_epochs: int = MAX_EPOCHS, patience: int = PATIENCE
    ) -> DataFrame:
        """Train on all prepared rows and return the loss history, which is empty if there are no training samples."""
        series = self.prepare()
        offsets = get_offsets_if_splittable(series)
        if offsets is not None:
            self._fit(
                series,
                self.store_scaler(series.rows, day_ahead.ORIGIN_INPUTS),
                offsets,
                max_epochs,
                patience,
            )
        return loss_history(self.table("epochs"))

    def train_and_test(
        self, max_epochs: int = MAX_EPOCHS, patience: int = PATIENCE
    ) -> DataFrame:
        """Train with each station's last day held out, and return the forecasts for that day.

        Writes error metrics to ``day_ahead_metrics`` and stations with insufficient history to ``skipped_stations``.
        """
        series = self.prepare()
        eligible_stations = series.at_least(SAMPLE_STEPS).lengths
        skipped_stations = (
            self.export.select(STATION)
            .distinct()
            .join(eligible_stations, STATION, "left_anti")
        )
        self.table("skipped_stations").replace(
            skipped_stations.withColumn("reason", F.lit("too_short"))
        )
        if eligible_stations.isEmpty():
            return no_rows(self.spark, f"{STATION} string, {day_ahead.FORECAST_SCHEMA}")

        train_series = series.without_last(STEPS_PER_DAY)
        scaler = self.store_scaler(train_series.rows, day_ahead.ORIGIN_INPUTS)
        weights = self._fit(
            train_series,
            scaler,
            get_offsets_if_splittable(train_series),
            max_epochs,
            patience,
        )
        forecasts = self.table("day_ahead_forecasts").replace(
            day_ahead.forecast_last_day(series, scaler, weights)
        )
        self.table("day_ahead_metrics").replace(
            rmse_and_mape(forecasts, "predicted", "actual")
        )
        return forecasts

    def forecast(self) -> DataFrame:
        """Write each station's next-day forecast to ``predictions``, using the saved model, scalers and codes.

        Stations with insufficient history or unseen during training are written to ``skipped_stations``. Returns
        an empty DataFrame if there is no trained model.
        """
        model_table = self.table("day_ahead_model")
        saved_model = (
            model_table.read().where("is_trained").first()
            if model_table.exists()
            else None
        )
        if saved_model is None:
            return no_rows(self.spark, _PREDICTIONS)
        codes = self.table("station_codes").read()
        scaler = scaling.collect_fleet_scaler(self.table("fleet_scalers").read())
        export = self.export
        with temporary_tables(self.spark):
            recent_rows = materialize(
                load_export.prepared_load(export, self.holidays).tail(PAST_STEPS).rows,
                "recent",
            )
            candidate_stations = (
                series_from_numbered_rows(recent_rows, LOAD_ORDER)
                .at_least(PAST_STEPS)
                .lengths.join(codes, STATION, "left")
            )
            skip_reason = (
                F.when(F.isnull(SERIES_LENGTH), "too_short")
                .when(F.isnull("station_enc"), "no_code")
                .alias("reason")
            )
            stations = (
                export.select(STATION)
                .distinct()
                .join(candidate_stations, STATION, "left")
            )
            self.table("skipped_stations").replace(
                stations.select(STATION, skip_reason).dropna()
            )
            series = series_from_numbered_rows(
                recent_rows.join(codes, STATION), LOAD_ORDER
            )
            predictions = day_ahead.forecast_next_day(
                series, self.holidays, scaler, np.array(saved_model["weights"])
            )
            return self.table("predictions").replace(codes.join(predictions, STATION))

    def _fit(
        self,
        series: Series,
        scaler: scaling.FleetScaler,
        offsets: DataFrame | None,
        max_epochs: int,
        patience: int,
    ) -> np.ndarray:
        """Train and write the best weights to ``day_ahead_model``. ``is_trained`` is false if ``offsets`` is None."""
        weights = day_ahead.initial_weights()
        if offsets is not None:
            with kept_in_place(
                day_ahead.build_sample_blocks(series, scaler, offsets), STATION, BLOCK
            ) as blocks:
                run_pass = partial(day_ahead.run_pass, blocks)
                weights = run_epochs(
                    self.table("epochs"), run_pass, weights, max_epochs, patience
                )
        model_columns = F.lit(weights).alias("weights"), F.lit(
            offsets is not None
        ).alias("is_trained")
        self.table("day_ahead_model").replace(
            self.spark.range(0, 1, 1, 1).select(*model_columns)
        )
        return weights


def get_offsets_if_splittable(series: Series) -> DataFrame | None:
    """Return the fleet's sample offsets, or None if there are too few samples for a train/validation split."""
    offsets = compute_fleet_sample_offsets(series, PAST_STEPS, STEPS_PER_DAY)
    return None if offsets.where("samples_total > 1").isEmpty() else offsets


def day_ahead_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed load for each export row with its lag, rolling, calendar and weather features."""
    series = load_export.build_load_series(LOAD_HISTORY.load(spark, data_dir))
    feature_series = load_export.with_load_features(
        series, HOLIDAYS.load(spark, data_dir)
    )
    return feature_series.rows.select(*_IDENTITY, LOAD, *LOAD_FEATURES)


def clip_load_three_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the parsed load to within three standard deviations of each station's mean."""
    rows = load_export.parse_export(LOAD_HISTORY.load(spark, data_dir))
    clipped = with_sigma_clipping(rows, LOAD, "clipped_value", "load_id")
    return clipped.selectExpr(
        "load_id",
        STATION,
        LOAD,
        "clipped_value",
        f"NOT clipped_value <=> {LOAD} AS is_clipped",
    )


def standardize_fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a fleet-wide scaler, use it to standardize load and weather, and add station codes."""
    job = DayAheadJob.on_tables(spark, data_dir)
    column_prefixes = {LOAD: "load", **{name: name for name in WEATHER}}
    rows = load_export.parse_export(LOAD_HISTORY.load(spark, data_dir))
    scaler = job.store_scaler(rows, list(column_prefixes))
    scaled_columns = (
        scaling.apply_fleet_scaler(column, scaler).alias(f"{prefix}_scaled")
        for column, prefix in column_prefixes.items()
    )
    return join_group_stats(rows, job.store_codes(rows), "load_id").select(
        "load_id", STATION, "station_enc", *scaled_columns
    )


def day_ahead_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding-window load samples (five-day lookback, one-day horizon), split 80/20 across the fleet."""
    series = load_export.build_trimmed_load_series(LOAD_HISTORY.load(spark, data_dir))
    return build_window_samples(
        series,
        {LOAD: "load"},
        PAST_STEPS,
        STEPS_PER_DAY,
        fleet_offsets=compute_fleet_sample_offsets(series, PAST_STEPS, STEPS_PER_DAY),
    )


def prepare_day_ahead_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the global model's training table: cleaned, complete rows with station codes."""
    prepared = DayAheadJob.on_tables(spark, data_dir).prepare()
    return prepared.rows.select(*_IDENTITY, LOAD, *LOAD_FEATURES, "station_enc")


def train_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the global model until validation loss stops improving, and return the loss history."""
    return DayAheadJob.on_tables(spark, data_dir).train()


def train_day_ahead_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the global model and return predicted and actual load for each station's held-out last day."""
    return DayAheadJob.on_tables(spark, data_dir).train_and_test()


def forecast_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the global model, then forecast each station's next day from the saved artifacts."""
    job = DayAheadJob.on_tables(spark, data_dir)
    job.train()
    return job.forecast()
