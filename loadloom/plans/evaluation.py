"""Export issued forecasts and score them against actual readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.domain import STEPS_PER_DAY, STATION, TARGETS, STEPS_PER_WEEK
from loadloom.functions.clock import format_iso_timestamp
from loadloom.operators import forecasts, scoring
from loadloom.operators.catalog import assess_retraining
from loadloom.operators.groups import named, repartition_if_few_files
from loadloom.sources.exports import write_station_csv, write_station_documents
from loadloom.sources.feeds import FORECASTS, HOLIDAYS, READINGS, SAVED_MODELS, TRIALS
from loadloom.sources.store import StoredTable
from loadloom.sources.workspace import new_shared_path


def export_rows(spark: SparkSession, forecasts_path: str, out_dir: str) -> DataFrame:
    """Write one labelled CSV row per forecast step to ``forecast_rows``, and return those rows."""
    rows = forecasts.label_forecast_steps(FORECASTS.read(spark, forecasts_path)).select(
        *(
            "forecast_id",
            STATION,
            format_iso_timestamp("ts").alias("forecast_time"),
            *TARGETS,
        ),
        *("step", "day", "hour_of_day", "minute_of_hour"),
    )
    write_station_csv(rows, f"{out_dir}/forecast_rows")
    return rows


def export_documents(
    spark: SparkSession, forecasts_path: str, out_dir: str
) -> DataFrame:
    """Write one JSON document per forecast to ``forecast_documents``, and return them with their headers."""
    issued_forecasts = FORECASTS.read(spark, forecasts_path).where(
        "size(predictions) > 0"
    )
    write_station_documents(
        issued_forecasts, forecasts.document(), f"{out_dir}/forecast_documents"
    )
    document_json = F.to_json(forecasts.document(), {"ignoreNullFields": "false"})
    columns = named({**forecasts.document_header(), "document": document_json})
    return repartition_if_few_files(issued_forecasts, "forecast_id").select(
        "forecast_id", STATION, *columns
    )


def score_forecasts(
    spark: SparkSession, forecasts_path: str, readings_path: str, out_dir: str
) -> DataFrame:
    """Write MAPE by station, target and horizon day to ``metrics``, replacing a station's earlier scores."""
    issued_forecasts = FORECASTS.read(spark, forecasts_path)
    scores = scoring.mape_by_day(
        scoring.align_with_actuals(
            issued_forecasts, READINGS.read(spark, readings_path)
        ),
        issued_forecasts,
    )
    return StoredTable(spark, f"{out_dir}/metrics", [STATION]).add(scores)


def export_forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export model output to CSV, labelled with timestamps, steps and days, with negative values clipped to zero."""
    return export_rows(
        spark, FORECASTS.path_in(data_dir), new_shared_path(spark, "export")
    )


def export_forecast_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each forecast as a nested JSON document."""
    return export_documents(
        spark, FORECASTS.path_in(data_dir), new_shared_path(spark, "export")
    )


def forecast_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean of each forecast, per horizon day and for the full week."""
    return forecasts.summarize_by_day(FORECASTS.load(spark, data_dir))


def align_forecast_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each past forecast step to the actual reading for the same station and timestamp."""
    return _load_aligned_pairs(spark, data_dir).select(
        *("forecast_id", "step", STATION, "ts", "horizon_day", "reading_id"),
        *(
            "predicted_power",
            "actual_power",
            "predicted_not_use_power",
            "actual_not_use_power",
        ),
    )


def mape_by_horizon_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute percentage error per station and target, by horizon day and overall."""
    paths = FORECASTS.path_in(data_dir), READINGS.path_in(data_dir)
    return score_forecasts(spark, *paths, new_shared_path(spark, "scores"))


def day_ahead_rmse_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-day RMSE and MAPE, per station and fleet-wide. MAPE replaces zero actuals with an epsilon."""
    return scoring.rmse_and_mape(
        _load_aligned_pairs(spark, data_dir, STEPS_PER_DAY),
        "predicted_power",
        "actual_power",
    )


def day_weighted_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each past forecast using the day-weighted training objective."""
    return scoring.compute_training_objective(
        _load_aligned_pairs(spark, data_dir), FORECASTS.load(spark, data_dir)
    )


def focus_weighted_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each saved model's forecasts, doubling the loss weights of its focus days."""
    issued_forecasts = FORECASTS.load(spark, data_dir)
    models = SAVED_MODELS.load(spark, data_dir)
    return scoring.focus_loss(
        _load_aligned_pairs(spark, data_dir), issued_forecasts, models
    )


def pick_focus_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select focus days for fine-tuning: the horizon days whose MAPE exceeds the station's overall MAPE."""
    return scoring.find_high_error_days(_load_aligned_pairs(spark, data_dir))


def error_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAPE and bias by station, day type (workday, weekend or holiday) and peak or off-peak hours."""
    return scoring.errors_by_day_type(
        _load_aligned_pairs(spark, data_dir), HOLIDAYS.load(spark, data_dir)
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide percentage error quantiles by horizon day, exposing tail errors that the mean hides."""
    return scoring.error_quantiles(_load_aligned_pairs(spark, data_dir))


def fit_forecast_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's optimal blend of model forecasts and last week's load, and compare their RMSEs."""
    return scoring.blend_with_last_week(
        FORECASTS.load(spark, data_dir), READINGS.load(spark, data_dir)
    )


def flag_stations_for_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stations that need an initial model, or whose live MAPE exceeds their best tuning MAPE."""
    readings, models, trials = (
        feed.load(spark, data_dir) for feed in (READINGS, SAVED_MODELS, TRIALS)
    )
    return assess_retraining(
        readings, _load_aligned_pairs(spark, data_dir), models, trials
    )


def _load_aligned_pairs(
    spark: SparkSession, data_dir: str, steps: int = STEPS_PER_WEEK
) -> DataFrame:
    return scoring.align_with_actuals(
        FORECASTS.load(spark, data_dir), READINGS.load(spark, data_dir), steps
    )
