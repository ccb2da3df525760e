"""Query the catalog of saved model versions and apply their stored scalers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loadloom.domain import (
    PREFIXES,
    READING_ORDER,
    STATION,
    TARGETS,
    MIN_TRAINING_ROWS,
    WEATHER,
    STEPS_PER_WEEK,
)
from loadloom.functions.losses import percentage_error
from loadloom.functions.numbers import finite, scale_divisor, standardize
from loadloom.operators.features import (
    CODE_PREFIX,
    FEATURES,
    code_name,
    build_filled_tail_features,
    future_feature_names,
    collect_code_names,
)
from loadloom.operators.groups import join_group_stats
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO
from loadloom.operators.readings import apply_series_defaults
from loadloom.operators.series import build_series
from loadloom.operators.windows import lag_name
from loadloom.sources.workspace import materialize


def get_latest_models(
    models: DataFrame, order_by: Sequence[str] = ("saved_at", "model_id")
) -> DataFrame:
    """Return each station's latest model row according to ``order_by``, plus a ``versions`` count."""
    model_struct = F.struct(*(name for name in models.columns if name != STATION))
    latest = F.max_by(model_struct, F.struct(*order_by)).alias("newest")
    return (
        models.groupBy(STATION)
        .agg(F.count("*").alias("versions"), latest)
        .select(STATION, "versions", "newest.*")
    )


def lineage(models: DataFrame) -> DataFrame:
    """Resolve each model's fine-tuning lineage: its status, root model, depth and total epochs.

    Pointer jumping doubles the distance covered on each pass, so depth d takes about log2(d) passes. Every pass
    resolves at least one chain while any acyclic ones remain, so chains left unresolved contain a cycle.
    """
    chains = models.selectExpr(
        "model_id",
        STATION,
        "model_id AS root_model_id",
        "fine_tuned_from AS next_id",
        "0L AS depth",
        "bigint(coalesce(fine_tuning_epochs, 0)) AS total_epochs",
        "if(fine_tuned_from IS NULL, 'complete', null) AS status",
    )
    unresolved_count = None
    while True:
        progress = Observation()
        extended = _extend_lineage(chains).observe(
            progress, F.count_if(F.isnull("status")).alias("open")
        )
        chains = materialize(extended, "lineage")
        if progress.get["open"] in (0, unresolved_count):
            break
        unresolved_count = progress.get["open"]
    return chains.selectExpr(
        "model_id",
        STATION,
        "coalesce(status, 'cycle') AS status",
        "if(status IS NULL, null, root_model_id) AS root_model_id",
        "int(if(status IS NULL, null, depth)) AS depth",
        "if(status IS NULL, null, total_epochs) AS total_epochs",
    )


def _extend_lineage(chains: DataFrame) -> DataFrame:
    join_condition = F.expr("near.next_id = far.model_id")
    joined = (
        chains.where("status IS NULL")
        .alias("near")
        .join(chains.alias("far"), join_condition, "left")
    )
    extended = joined.selectExpr(
        "near.model_id",
        f"near.{STATION}",
        "coalesce(far.root_model_id, near.root_model_id) AS root_model_id",
        "far.next_id",
        "near.depth + coalesce(far.depth + 1, 0) AS depth",
        "near.total_epochs + coalesce(far.total_epochs, 0) AS total_epochs",
        "if(far.model_id IS NULL, 'broken', far.status) AS status",
    )
    return chains.where("status IS NOT NULL").unionByName(extended)


def find_missing_features(models: DataFrame, readings: DataFrame) -> DataFrame:
    """List the encoder and decoder features of each station's latest model, and those its readings cannot supply."""
    reading_stats = readings.groupBy(STATION).agg(
        F.count("*").alias("data_points"), collect_code_names().alias("codes")
    )
    joined = (
        _get_latest_features(models)
        .join(reading_stats, STATION, "left")
        .fillna({"data_points": 0})
    )

    def is_missing(name: Column) -> Column:
        missing = name.startswith(CODE_PREFIX) & ~F.coalesce(
            F.array_contains("codes", name), F.lit(False)
        )
        for lag in (STEPS_PER_WEEK, 2 * STEPS_PER_WEEK):
            is_lag_feature = name.isin(
                [lag_name(prefix, lag) for prefix in PREFIXES.values()]
            )
            missing |= is_lag_feature & (F.col("data_points") <= lag)
        return missing

    feature_names = F.expr("coalesce(array_compact(features.name), array())")
    return joined.select(
        STATION,
        "model_id",
        feature_names.alias("encoder_features"),
        future_feature_names(feature_names).alias("decoder_features"),
        F.filter(feature_names, is_missing).alias("missing_features"),
    )


def scale_weather(df: DataFrame, models: DataFrame, row_id: str) -> DataFrame:
    """Add ``model_id`` and ``<column>_scaled`` using the scalers of the station's latest model, if any."""
    scaler_exprs = (
        f"get(filter(features, entry -> entry.name = '{name}'), 0) AS {name}_scaler"
        for name in WEATHER
    )
    scalers = _get_latest_features(models).selectExpr(
        STATION, "model_id", *scaler_exprs
    )
    scaled_cols = (
        standardize(
            name, F.col(f"{name}_scaler.mean"), F.col(f"{name}_scaler.std")
        ).alias(f"{name}_scaled")
        for name in WEATHER
    )
    return join_group_stats(df, scalers, row_id).select(
        *df.columns, "model_id", *scaled_cols
    )


def encoder_inputs(
    readings: DataFrame, models: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build input vectors for each station's last week, using its latest model's feature order and scalers.

    Features that the readings cannot supply default to 0 before scaling.
    """
    columns = [*TARGETS, *FEATURES]
    column_names = F.split(F.lit(" ".join(columns)), " ")

    def build_layout_entry(feature: Column) -> Column:
        return F.struct(
            feature["name"].alias("name"),
            (F.array_position(column_names, feature["name"]) - 1)
            .cast("int")
            .alias("index"),
            finite(feature["mean"]).alias("mean"),
            scale_divisor(finite(feature["std"])).alias("divisor"),
        )

    latest_models = _get_latest_features(models).where(F.size("features") > 0)
    layouts = latest_models.select(
        STATION, "model_id", F.transform("features", build_layout_entry).alias("layout")
    )
    series = build_series(
        readings.join(layouts, STATION, "left_semi"), READING_ORDER, sized_by=readings
    )
    vectors = build_filled_tail_features(
        apply_series_defaults(series.at_least(STEPS_PER_WEEK)), holidays, STEPS_PER_WEEK
    ).rows.select(
        STATION,
        F.expr(f"int({ROW_NO} - {SERIES_LENGTH} + {STEPS_PER_WEEK}) AS row_no"),
        "reading_id",
        code_name(F.col("code")).alias("own_code"),
        F.array(*columns).alias("raw"),
    )
    value_sql = "coalesce(get(raw, entry.index), double(entry.name = own_code), 0)"
    inputs_sql = f"transform(layout, entry -> ({value_sql} - entry.mean) / entry.divisor) AS inputs"
    return vectors.join(layouts, STATION).selectExpr(
        STATION, "row_no", "reading_id", "model_id", inputs_sql
    )


def assess_retraining(
    readings: DataFrame, forecast_pairs: DataFrame, models: DataFrame, trials: DataFrame
) -> DataFrame:
    """Determine whether each station needs a first model, or retraining because live MAPE exceeds tuned MAPE."""
    error = percentage_error("predicted_power", "actual_power")
    station_metrics = (
        readings.groupBy(STATION)
        .agg(F.count("*").alias("data_points"))
        .join(
            forecast_pairs.groupBy(STATION).agg(F.avg(error).alias("live_mape")),
            STATION,
            "left",
        )
        .join(
            trials.groupBy(STATION).agg(F.min(finite("mape")).alias("tuned_mape")),
            STATION,
            "left",
        )
        .join(
            models.groupBy(STATION).agg(F.count("*").alias("versions")), STATION, "left"
        )
    )
    verdict_sql = f"""
        CASE WHEN data_points < {MIN_TRAINING_ROWS} THEN 'too_short'
             WHEN versions IS NULL THEN 'train'
             WHEN live_mape IS NULL OR tuned_mape IS NULL THEN 'unknown'
             WHEN live_mape > tuned_mape THEN 'retrain'
             ELSE 'keep' END"""
    return station_metrics.withColumn("verdict", F.expr(verdict_sql)).drop("versions")


def _get_latest_features(models: DataFrame) -> DataFrame:
    return get_latest_models(models.select(STATION, "model_id", "saved_at", "features"))
