"""Reports on saved model versions and hyperparameter tuning trials."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.domain import READING_KEY, STATION, WEATHER
from loadloom.operators import catalog, trials
from loadloom.operators.readings import has_key
from loadloom.sources.feeds import READINGS, SAVED_MODELS, TRIALS, UPDATES
from loadloom.sources.store import StoredTable
from loadloom.sources.workspace import new_shared_path


def summarize_models(models: DataFrame) -> DataFrame:
    """Return one row per station with its version count and the metadata of its latest model."""
    metadata_columns = (
        "model_id",
        "saved_at",
        "data_points",
        "training_samples",
        "features_count",
    )
    latest_models = catalog.get_latest_models(
        models.select(STATION, *metadata_columns, "fine_tuned_from", "focus_days")
    )
    return latest_models.selectExpr("*", "fine_tuned_from IS NOT NULL AS is_fine_tuned")


def store_best_trials(spark: SparkSession, trials_path: str, out_dir: str) -> DataFrame:
    """Return each station's best trial, upserting into ``best_trials`` for stations with a successful trial."""
    best_trials = trials.best_trials(TRIALS.read(spark, trials_path))
    StoredTable(spark, f"{out_dir}/best_trials", [STATION]).add(
        best_trials.dropna(subset="trial_id")
    )
    return best_trials


def list_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations that have a saved model, with the metadata of the latest version."""
    return summarize_models(SAVED_MODELS.load(spark, data_dir))


def finetune_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each saved model's lineage back to the root model that was trained from scratch."""
    return catalog.lineage(SAVED_MODELS.load(spark, data_dir))


def check_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features of each station's latest model, and those that cannot be derived from its readings."""
    return catalog.find_missing_features(
        SAVED_MODELS.load(spark, data_dir), READINGS.load(spark, data_dir)
    )


def apply_saved_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize incoming weather values using the scalers saved with each station's latest model."""
    updates = (
        UPDATES.load(spark, data_dir)
        .where(has_key())
        .select("update_id", *READING_KEY, *WEATHER)
        .distinct()
    )
    return catalog.scale_weather(
        updates, SAVED_MODELS.load(spark, data_dir), "update_id"
    ).drop(*WEATHER)


def best_trial_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's best logged trial, ignoring failed trials."""
    return store_best_trials(
        spark, TRIALS.path_in(data_dir), new_shared_path(spark, "best-trials")
    )


def resolve_station_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve fine-tuning parameters for each station with a model from its best trial, falling back to defaults."""
    models = SAVED_MODELS.load(spark, data_dir)
    trial_log = TRIALS.load(spark, data_dir)
    resolved = trials.resolve_parameters(models, trial_log, trials.DEFAULT_PARAMETERS)
    source_expr = "if(trial_id IS NULL, 'default', 'tuned') AS source"
    return resolved.selectExpr(STATION, source_expr, *trials.DEFAULT_PARAMETERS)


def parameter_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fleet-wide error by hyperparameter value to help narrow the next search space."""
    return trials.summarize_parameter_effects(TRIALS.load(spark, data_dir))
