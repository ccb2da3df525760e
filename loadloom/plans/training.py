"""Feature selection, training and fine-tuning for the week-ahead models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.domain import (
    READING_ORDER,
    READING_VALUES,
    STATION,
    WEEK_HORIZON,
    Horizon,
)
from loadloom.functions.losses import day_weights
from loadloom.functions.numbers import training_count
from loadloom.models import week_training
from loadloom.models.boosting import choose_features, feature_gains
from loadloom.models.registry import ModelRegistry
from loadloom.models.training_table import fit_extra_scalers, is_candidate
from loadloom.models.week_samples import WeekSamples, week_samples
from loadloom.operators.incremental import union_versions, build_latest_series
from loadloom.operators.quality import summarize_history
from loadloom.operators.readings import has_key, filter_station
from loadloom.operators.series import Series, build_series
from loadloom.operators.trials import (
    DEFAULT_PARAMETERS,
    PRESET_PARAMETERS,
    resolve_parameters,
)
from loadloom.sources.feeds import HOLIDAYS, READINGS, TRIALS, UPDATES
from loadloom.sources.store import StoredTable
from loadloom.sources.workspace import materialize, new_shared_path, temporary_tables

DEFAULT_SETTINGS = {name: DEFAULT_PARAMETERS[name] for name in PRESET_PARAMETERS}

_TARGET_WEIGHTS = ("power_weight", "not_use_power_weight")


@dataclass(frozen=True)
class FineTuning:
    """How models are fine-tuned. The learning rate is the share of a full Newton step that an epoch takes.

    With ``focus_days`` of None, each model gets the days on which its total load scores worse than overall.
    """

    focus_days: Sequence[int] | None = ()
    epochs: int = 50
    learning_rate: float = 0.1
    patience: int = 15

    def run(self, samples: WeekSamples, parents: DataFrame) -> DataFrame:
        """Fine-tune the parent models and return the new model rows."""
        return week_training.fine_tune(
            samples,
            parents,
            self.focus(),
            self.epochs,
            self.learning_rate,
            self.patience,
        )

    def focus(self) -> Column:
        """Return an expression for the focus days of a parent model row."""
        if self.focus_days is None:
            high_error_days = F.expr(
                "transform(power_mape_by_day, (mape, i) -> if(mape > power_mape, i + 1, null))"
            )
            return F.array_compact(high_error_days)
        return F.lit(list(self.focus_days)).cast("array<int>")


@dataclass(frozen=True)
class TrainingJob:
    """Trains models for one or all stations in a readings table and saves them to ``model_dir``.

    Extra numeric columns become candidate features. With ``purge``, training excludes samples whose target
    window overlaps that of a validation sample. Models for different horizons can share a directory.
    """

    spark: SparkSession
    readings_path: str
    holidays_path: str | None
    model_dir: str
    station_id: str | None = None
    purge: bool = False
    horizon: Horizon = WEEK_HORIZON

    @classmethod
    def on_tables(cls, spark: SparkSession, data_dir: str) -> "TrainingJob":
        """Create a job that reads the standard tables in ``data_dir`` and writes to a new model directory."""
        return cls(
            spark,
            READINGS.path_in(data_dir),
            HOLIDAYS.path_in(data_dir),
            new_shared_path(spark, "models"),
        )

    @cached_property
    def readings(self) -> DataFrame:
        """The readings, after validating the required columns and the station id."""
        df = READINGS.read(self.spark, self.readings_path, extras=is_candidate)
        return filter_station(df.where(has_key()), self.station_id)

    @cached_property
    def series(self) -> Series:
        """Each station's readings in time order."""
        return build_series(self.readings, READING_ORDER)

    @cached_property
    def holidays(self) -> DataFrame:
        """The holiday calendar, which is empty if no path was given."""
        return HOLIDAYS.read(self.spark, self.holidays_path)

    @cached_property
    def registry(self) -> ModelRegistry:
        """The model registry in ``model_dir``."""
        return ModelRegistry(self.spark, self.model_dir)

    def models(self) -> DataFrame:
        """Return each station's latest model for the job's horizon."""
        return self.registry.newest(self.horizon)

    def table(self, name: str, key: Sequence[str] = (STATION,)) -> StoredTable:
        """Return the named table under ``model_dir``."""
        return StoredTable(self.spark, f"{self.model_dir}/{name}", key)

    def samples(self, series: Series) -> WeekSamples:
        """Build samples from the series, joined with each station's saved feature ranking if there is one."""
        samples = week_samples(series, self.holidays, self.horizon, self.purge)
        feature_lists = self.table("feature_lists")
        return (
            samples.joined(feature_lists.read().select(STATION, "ranking"), "left")
            if feature_lists.exists()
            else samples
        )

    def select_features(self, top_k: int = DEFAULT_SETTINGS["top_k"]) -> DataFrame:
        """Rank each station's features by boosted-tree gain and save the results to ``feature_lists``.

        Later training in this directory uses this ranking instead of the much cheaper correlation ranking.
        """
        series = self.series.at_least(self.horizon.span)
        with temporary_tables(self.spark):
            ranked_features = self.table("feature_gains").add(
                choose_features(feature_gains(series, self.holidays), top_k)
            )
        conditions = {
            "ranking": "true",
            "encoder_features": "in_encoder",
            "decoder_features": "in_decoder",
        }
        agg_exprs = (
            F.expr(
                f"sort_array(collect_list((feature_rank, feature)) FILTER (WHERE {condition})).feature AS {name}"
            )
            for name, condition in conditions.items()
        )
        self.table("feature_lists").add(
            ranked_features.groupBy(STATION).agg(*agg_exprs)
        )
        return ranked_features

    def train(self) -> DataFrame:
        """Train a default model for each trainable station that has none, and return the latest models."""
        series = self.series
        with temporary_tables(self.spark):
            if self.registry.table.exists() and not self.models().isEmpty():
                readings_without_model = self.readings.join(
                    self.models(), STATION, "left_anti"
                )
                series = build_series(
                    readings_without_model, READING_ORDER, self.readings
                )
            self.registry.register(train_with_defaults(self.samples(series)))
        return self.models()

    def report(self) -> DataFrame:
        """Report each station's status, data and sample counts, and its latest model's validation errors."""
        status = """
            CASE WHEN features_count IS NOT NULL THEN 'trained'
                 WHEN power_points = 0 THEN 'no_power'
                 WHEN NOT can_train THEN 'too_short'
                 ELSE 'failed' END AS status"""
        metric_columns = [
            "features_count",
            *(name for name in week_training.SCORES if name != "loss"),
        ]
        stations = summarize_history(self.readings, self.horizon.span)
        stations = stations.join(
            self.models().select(STATION, *metric_columns), STATION, "left"
        )
        return stations.selectExpr(
            STATION,
            status,
            "data_points",
            "samples AS training_samples",
            *metric_columns,
        )

    def extra_column_report(self) -> DataFrame:
        """Report how each model uses the readings' undeclared columns. Call after feature selection and training."""
        names = F.lit(READINGS.undeclared_columns(self.spark, self.readings_path)).cast(
            "array<string>"
        )
        extra_columns = self.models().select(
            STATION, "features", F.explode(names).alias("feature")
        )
        join_keys = [STATION, "feature"]
        feature_stats = (
            self.table("feature_gains")
            .read()
            .join(fit_extra_scalers(self.series), join_keys)
        )
        return extra_columns.join(feature_stats, join_keys, "left").selectExpr(
            *(
                STATION,
                "feature AS column_name",
                "gain IS NOT NULL AS is_candidate",
                "mean",
                "std",
                "gain",
            ),
            "gain IS NOT NULL AND array_contains(features.name, feature) AS in_encoder",
        )

    def train_with_trials(self, trials: DataFrame) -> DataFrame:
        """Train and save a new version per trainable station, using its best trial's parameters or the presets."""
        samples = self.samples(self.series)
        settings = materialize(
            resolve_parameters(samples.training, trials, PRESET_PARAMETERS), "settings"
        )
        registered = self.registry.register(
            week_training.train(samples.joined(settings))
        )
        return settings.join(registered, STATION, "left").selectExpr(
            STATION,
            "if(trial_id IS NULL, 'preset', 'tuned') AS source",
            "trial_id",
            *PRESET_PARAMETERS,
            "features_count",
            "power_mape",
        )

    def fine_tune(
        self, config: FineTuning, trials: DataFrame, updates: DataFrame | None = None
    ) -> DataFrame:
        """Fine-tune the latest models, register them as new versions and return a per-station report.

        If ``updates`` is given, only stations with updates are fine-tuned, on readings with the updates applied.
        Target weights come from the station's best trial, if it has one.
        """
        parents = filter_station(self.models(), self.station_id)
        if updates is not None:
            parents = parents.join(
                updates.where(has_key()).select(STATION).distinct(),
                STATION,
                "left_semi",
            )
        weights = resolve_parameters(
            parents,
            trials,
            {name: DEFAULT_PARAMETERS[name] for name in _TARGET_WEIGHTS},
        )
        params = (
            name if name in _TARGET_WEIGHTS else f"params.{name}"
            for name in week_training.PARAMETERS
        )
        parents = materialize(
            parents.join(weights, STATION).withColumn("params", F.struct(*params)),
            "parents",
        )

        readings = (
            self.readings
            if updates is None
            else union_versions(self.readings, updates, READING_VALUES)
        )
        filtered = _filter_to_model_stations(readings, parents)
        with temporary_tables(self.spark):
            series = (
                build_series(filtered, READING_ORDER, readings)
                if updates is None
                else build_latest_series(filtered, readings)
            )
            registered = self.registry.register(
                config.run(self.samples(series), parents)
            )
        point_count = F.count("*") if updates is None else F.count_distinct("ts")
        untuned = _filter_to_model_stations(
            readings, parents.join(registered, STATION, "left_anti")
        )
        station_counts = registered.select(STATION, "data_points").union(
            untuned.groupBy(STATION).agg(point_count)
        )
        return (
            parents.select(STATION, config.focus().alias("focus_days"))
            .withColumn("day_weights", day_weights(F.col("focus_days")))
            .join(station_counts, STATION)
            .join(registered.drop("data_points", "focus_days"), STATION, "left")
            .selectExpr(
                *(
                    STATION,
                    "data_points",
                    "focus_days",
                    "day_weights",
                    "coalesce(fine_tuning_epochs, 0) AS epochs",
                ),
                *("parent_loss AS loss_before", "loss AS loss_after", "power_mape"),
            )
        )


def train_with_defaults(samples: WeekSamples) -> DataFrame:
    """Train one model per station using ``DEFAULT_SETTINGS`` and the best penalty."""
    settings = {name: F.lit(value) for name, value in DEFAULT_SETTINGS.items()}
    return week_training.train(
        samples.with_columns(settings | {"penalty": F.lit(None).cast("double")})
    )


def select_features_by_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each station's features by gain and flag those selected for the encoder and decoder."""
    return TrainingJob.on_tables(spark, data_dir).select_features()


def train_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and save a model for every station with enough history, and report on all stations."""
    job = TrainingJob.on_tables(spark, data_dir)
    job.train()
    return job.report()


def train_on_selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each station's features by gain, train on them, and report the features saved with each model."""
    job = TrainingJob.on_tables(spark, data_dir)
    gain_by_feature = F.map_from_entries(
        F.collect_list(F.struct("feature", "gain"))
    ).alias("gains")
    gains = job.select_features().groupBy(STATION).agg(gain_by_feature)
    return (
        job.train()
        .join(gains, STATION)
        .select(
            STATION,
            F.size("gains").alias("candidates"),
            F.col("features.name").alias("encoder_features"),
            F.expr("transform(features.name, name -> gains[name]) AS encoder_gains"),
            "decoder_features",
            (F.col("training_samples") - training_count("training_samples")).alias(
                "validation_samples"
            ),
            "power_mape",
            "not_use_power_mape",
        )
    )


def train_with_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each station's final model with its best logged parameters, falling back to the presets."""
    return TrainingJob.on_tables(spark, data_dir).train_with_trials(
        TRIALS.load(spark, data_dir)
    )


def finetune_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history, then fine-tune on the updates, upweighting the first three horizon days."""
    job = TrainingJob.on_tables(spark, data_dir)
    job.train()
    return job.fine_tune(
        FineTuning((1, 2, 3)),
        TRIALS.load(spark, data_dir),
        UPDATES.load(spark, data_dir),
    )


def _filter_to_model_stations(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Filter ``rows`` to the stations in ``models``.

    The ids are materialized separately from the wide model rows so the optimizer sees a small join input.
    """
    return rows.join(
        materialize(models.select(STATION), "stations"), STATION, "left_semi"
    )
