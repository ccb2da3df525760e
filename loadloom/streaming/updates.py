"""Streaming jobs for the feed of new and corrected readings, which has at-least-once, unordered delivery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.domain import (
    STEPS_PER_DAY,
    HORIZON_DAYS,
    POWER,
    READING_KEY,
    READING_VALUES,
    STATION,
    TARGETS,
    STEPS_PER_WEEK,
)
from loadloom.functions.losses import percentage_error, root_mean_square
from loadloom.functions.numbers import finite
from loadloom.operators.cleaning import null_count
from loadloom.operators.forecasts import forecast_seasonal_naive
from loadloom.operators.groups import Groups
from loadloom.operators.incremental import (
    FeatureTable,
    union_versions,
    build_latest_series,
    select_tail_dependencies,
)
from loadloom.operators.readings import (
    has_key,
    deduplicate_by_version,
    with_clean_power,
    nullify_non_finite,
)
from loadloom.operators.scoring import join_actuals, explode_predictions
from loadloom.operators.series import series_from_groups
from loadloom.operators.windows import with_history
from loadloom.sources.feeds import FORECASTS, READINGS, UPDATES
from loadloom.sources.store import BY_STATION, StoredTable, partition_by_day
from loadloom.sources.workspace import new_shared_path
from loadloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_and_load_history,
    run_stream,
    reading_key_scope,
)

LIVE_FEATURES = (
    "power_lag1",
    f"power_lag{STEPS_PER_DAY}",
    "power_ma4",
    f"power_ma{STEPS_PER_DAY}",
    f"power_std{STEPS_PER_DAY}",
)


def maintain_readings(
    spark: SparkSession, updates_path: str, out_dir: str, pace: Pace = AVAILABLE_NOW
) -> StoredTable:
    """Upsert the latest version of each reading into ``current_readings``, with its count of ``versions``.

    Updates missing a station or timestamp go to ``unkeyed_updates``.
    """
    quarantine = StoredTable(spark, f"{out_dir}/unkeyed_updates", ["update_id"])
    log = StoredTable(spark, f"{out_dir}/update_log", zoning=partition_by_day())
    current_readings = StoredTable(
        spark, f"{out_dir}/current_readings", READING_KEY, partition_by_day()
    )

    def process_batch(updates: DataFrame, label: str) -> None:
        quarantine.add(updates.where(~has_key()).distinct(), label)
        valid_df = nullify_non_finite(updates.where(has_key()).drop("received_at"))
        update_history = append_and_load_history(
            log, valid_df, label, reading_key_scope()
        )
        latest_values = (
            F.max_by(name, "update_id").alias(name) for name in READING_VALUES
        )
        version_stats = (
            F.max("update_id").alias("update_id"),
            F.count("*").alias("versions"),
        )
        current_readings.add(
            update_history.distinct()
            .groupBy(*READING_KEY)
            .agg(*version_stats, *latest_values),
            label,
        )

    run_stream(
        UPDATES.stream(spark, updates_path, pace.files_per_batch),
        current_readings.path,
        pace,
        process_batch,
    )
    return current_readings


def maintain_features(
    spark: SparkSession, updates_path: str, out_dir: str, pace: Pace = AVAILABLE_NOW
) -> StoredTable:
    """Maintain lag and rolling features in ``live_features``, recomputing the rows affected by late updates."""
    add_features = partial(
        with_history,
        prefixes={POWER: "power"},
        distances=(1, STEPS_PER_DAY),
        widths=(4, STEPS_PER_DAY),
    )
    features = FeatureTable(
        spark,
        f"{out_dir}/live_features",
        [POWER, *LIVE_FEATURES],
        add_features,
        STEPS_PER_DAY,
    )

    def process_batch(updates: DataFrame, label: str) -> None:
        features.take_in(
            with_clean_power(updates).select(*READING_KEY, "update_id", POWER), label
        )

    run_stream(
        UPDATES.stream(spark, updates_path, pace.files_per_batch),
        features.table.path,
        pace,
        process_batch,
    )
    return features.table


class NaiveForecasts:
    """Seasonal naive forecasts, stored in ``naive_forecasts``, that repeat each station's last week.

    Updates are applied to ``forecast_inputs``, which holds one week of rows per station plus the last non-null
    values before that week. A station's full history is reloaded only if a correction nulls one of those values.
    """

    def __init__(self, spark: SparkSession, folder: str, readings: DataFrame):
        self.history = with_clean_power(readings).select(
            *READING_KEY, "reading_id", *TARGETS
        )
        self.log = StoredTable(spark, f"{folder}/target_log", zoning=partition_by_day())
        self.inputs = StoredTable(
            spark, f"{folder}/forecast_inputs", [STATION], BY_STATION
        )
        self.table = StoredTable(
            spark, f"{folder}/naive_forecasts", [STATION], BY_STATION
        )

    def start(self) -> None:
        """Write the initial forecasts from historical readings, unless they are already committed."""
        if not self.table.has("history"):
            self._publish(self.history, "history")

    def refresh(self, updates: DataFrame, label: str) -> None:
        """Recompute the forecasts for the stations affected by ``updates``."""
        valid_df = with_clean_power(updates.where(has_key())).select(
            *READING_KEY, "update_id", *TARGETS
        )
        update_history = append_and_load_history(
            self.log, valid_df, label, reading_key_scope()
        )
        affected_stations = self.log.written(label).select(STATION).distinct()
        stored_inputs = self.inputs.read(near=affected_stations).join(
            affected_stations, STATION, "left_semi"
        )
        versions = stored_inputs.drop("is_lead").unionByName(
            update_history, allowMissingColumns=True
        )
        null_target_keys = (
            update_history.where(null_count(TARGETS) > 0)
            .select(*READING_KEY)
            .distinct()
        )
        stations_to_reload = (
            stored_inputs.where("is_lead")
            .join(null_target_keys, list(READING_KEY))
            .select(STATION)
        )
        if not stations_to_reload.isEmpty():
            full_history = union_versions(self.history, self.log.read(), TARGETS).join(
                stations_to_reload, STATION, "left_semi"
            )
            versions = versions.unionByName(full_history, allowMissingColumns=True)
        self._publish(versions, label)

    def _publish(self, versions: DataFrame, label: str) -> None:
        inputs = self.inputs.add(
            select_tail_dependencies(
                build_latest_series(versions), TARGETS, STEPS_PER_WEEK
            ),
            label,
        )
        self.table.add(
            forecast_seasonal_naive(
                series_from_groups(Groups((STATION,), inputs, None), ["ts"])
            ),
            label,
        )


def maintain_naive_forecasts(
    spark: SparkSession,
    readings_path: str,
    updates_path: str,
    out_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StoredTable:
    """Initialize :class:`NaiveForecasts` from historical readings and refresh them as updates arrive."""
    forecasts = NaiveForecasts(spark, out_dir, READINGS.read(spark, readings_path))
    forecasts.start()
    run_stream(
        UPDATES.stream(spark, updates_path, pace.files_per_batch),
        forecasts.table.path,
        pace,
        forecasts.refresh,
    )
    return forecasts.table


def maintain_forecast_errors(
    spark: SparkSession,
    forecasts_path: str,
    updates_path: str,
    out_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StoredTable:
    """Upsert total-load error metrics for issued forecasts into ``live_errors``, per station and day.

    If corrections invalidate all of a day's forecast/actual pairs, its row remains with 0 ``points``.
    """
    forecasts = FORECASTS.read(spark, forecasts_path)
    log = StoredTable(spark, f"{out_dir}/actual_log", zoning=partition_by_day())
    metrics = StoredTable(
        spark,
        f"{out_dir}/live_errors",
        [STATION, "reading_date"],
        partition_by_day("reading_date"),
    )

    def process_batch(updates: DataFrame, label: str) -> None:
        valid_df = updates.where(has_key()).select(
            *READING_KEY, "update_id", finite(POWER).alias("actual_power")
        )
        update_history = append_and_load_history(
            log,
            valid_df,
            label,
            {STATION: F.col(STATION), "reading_date": F.to_date("ts")},
        )
        actuals = deduplicate_by_version(
            update_history, "update_id", ["actual_power", "reading_date"]
        )
        origin_days = {
            day - offset
            for day in log.zoning.of(log.written(label))
            for offset in range(HORIZON_DAYS + 1)
        }
        pairs = join_actuals(
            explode_predictions(
                forecasts.where(
                    F.expr(partition_by_day("origin_ts").zone).isin(origin_days)
                )
            ),
            actuals,
        )
        pct_error = percentage_error("predicted_power", "actual_power")
        residual = F.when(
            pct_error.isNotNull(), F.expr("predicted_power - actual_power")
        )
        agg_exprs = (
            F.count(pct_error).alias("points"),
            F.avg(pct_error).alias("mape"),
            root_mean_square(residual).alias("rmse"),
        )
        metrics.add(pairs.groupBy(*metrics.key).agg(*agg_exprs), label)

    run_stream(
        UPDATES.stream(spark, updates_path, pace.files_per_batch),
        metrics.path,
        pace,
        process_batch,
    )
    return metrics


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all updates and return the current readings."""
    return maintain_readings(
        spark, UPDATES.path_in(data_dir), new_shared_path(spark, "stream")
    ).read()


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all updates and return the lag and rolling features."""
    return (
        maintain_features(
            spark, UPDATES.path_in(data_dir), new_shared_path(spark, "stream")
        )
        .read()
        .drop("update_id")
    )


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all updates on top of the historical readings and return each station's seasonal naive forecast."""
    paths = READINGS.path_in(data_dir), UPDATES.path_in(data_dir)
    return maintain_naive_forecasts(
        spark, *paths, new_shared_path(spark, "stream")
    ).read()


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all updates and return the error metrics of issued forecasts per station and day."""
    paths = FORECASTS.path_in(data_dir), UPDATES.path_in(data_dir)
    return (
        maintain_forecast_errors(spark, *paths, new_shared_path(spark, "stream"))
        .read()
        .where("points > 0")
    )
