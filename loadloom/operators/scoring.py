"""Join forecasts with actuals and compute error metrics.

A *pair* is one forecast step joined with its reading. It has ``predicted_<prefix>`` and ``actual_<prefix>``
columns for both targets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.domain import (
    HORIZON_DAYS,
    PREFIXES,
    READING_KEY,
    STATION,
    TARGET_WEIGHTS,
    TARGETS,
    STEPS_PER_WEEK,
)
from loadloom.functions.clock import add_steps, horizon_day, is_peak, is_weekday
from loadloom.functions.losses import (
    day_weights,
    safe_percentage_error,
    percentage_error,
    root_mean_square,
)
from loadloom.functions.numbers import clean_power, clip, finite
from loadloom.operators.forecasts import explode_forecasts
from loadloom.operators.groups import named
from loadloom.operators.holidays import with_holidays
from loadloom.operators.quality import SKETCH_ACCURACY
from loadloom.operators.readings import deduplicate_by_version


def get_actuals(
    readings_df: DataFrame,
    forecasts_df: DataFrame,
    first_step: int = 1,
    last_step: int = STEPS_PER_WEEK,
) -> DataFrame:
    """Return readings deduplicated by station and timestamp, with ``actual_<prefix>`` for both targets.

    Readings are first filtered to the time range of the given forecast steps to avoid shuffling the full history.
    """
    start_ts = forecasts_df.agg(add_steps(F.min("origin_ts"), first_step)).scalar()
    end_ts = forecasts_df.agg(add_steps(F.max("origin_ts"), last_step)).scalar()
    deduplicated_df = deduplicate_by_version(
        readings_df.where(F.col("ts").between(start_ts, end_ts)), "reading_id", TARGETS
    )
    actual_cols = {
        f"actual_{prefix}": clean_power(target) for target, prefix in PREFIXES.items()
    }
    return deduplicated_df.select(*READING_KEY, "reading_id", *named(actual_cols))


def explode_predictions(
    forecasts_df: DataFrame, n_steps: int = STEPS_PER_WEEK
) -> DataFrame:
    """Explode each forecast's first ``n_steps``, adding ``horizon_day`` and ``predicted_<prefix>``.

    Negative predictions are preserved.
    """
    predicted_cols = {
        f"predicted_{prefix}": finite(target) for target, prefix in PREFIXES.items()
    }
    exploded_df = explode_forecasts(forecasts_df, n_steps)
    return exploded_df.withColumns(
        {**predicted_cols, "horizon_day": horizon_day("step")}
    ).drop(*TARGETS)


def align_with_actuals(
    forecasts_df: DataFrame, readings_df: DataFrame, n_steps: int = STEPS_PER_WEEK
) -> DataFrame:
    """Return a pair for each forecast step that has a reading with exactly the same timestamp."""
    return join_actuals(
        explode_predictions(forecasts_df, n_steps),
        get_actuals(readings_df, forecasts_df, last_step=n_steps),
    )


def join_actuals(predictions_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Sort-merge join predictions with actuals on station and timestamp.

    Without the hint, the optimizer might broadcast the exploded predictions because it underestimates their size.
    """
    return predictions_df.join(actuals_df.hint("merge"), list(READING_KEY))


def percentage_errors(pairs_df: DataFrame) -> DataFrame:
    """Return one row per pair and ``target`` with a non-null percentage ``error``."""
    error_cols = {
        target: percentage_error(f"predicted_{p}", f"actual_{p}")
        for target, p in PREFIXES.items()
    }
    unpivoted_df = pairs_df.unpivot(
        [STATION, "horizon_day"], named(error_cols), "target", "error"
    )
    return unpivoted_df.where(F.col("error").isNotNull())


def mape_by_day(pairs_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Compute MAPE per station, target and horizon day, including days without pairs. Day 0 is the weekly rollup."""
    group_keys = [STATION, "target", "horizon_day"]
    daily_df = (
        percentage_errors(pairs_df)
        .groupBy(*group_keys)
        .agg(F.expr("count(*) AS points"), F.expr("sum(error) AS total"))
    )
    day_spine_df = (
        stations_df.select(STATION)
        .distinct()
        .withColumn("target", F.explode(F.lit(list(TARGETS))))
        .selectExpr(
            "*",
            f"explode(sequence(1, {HORIZON_DAYS})) AS horizon_day",
            "0L AS points",
            "0d AS total",
        )
    )
    return (
        daily_df.unionByName(day_spine_df)
        .withColumn("horizon_day", F.expr("explode(array(horizon_day, 0))"))
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(points) AS points"),
            F.expr("try_divide(sum(total), sum(points)) AS mape"),
        )
    )


def error_quantiles(pairs_df: DataFrame) -> DataFrame:
    """Compute approximate fleet-wide p50, p90 and p99 percentage errors per target and horizon day."""
    quantiles_df = (
        percentage_errors(pairs_df)
        .groupBy("target", "horizon_day")
        .agg(
            F.count("*").alias("points"),
            F.percentile_approx("error", [0.5, 0.9, 0.99], SKETCH_ACCURACY // 4).alias(
                "found"
            ),
        )
    )
    return quantiles_df.selectExpr(
        "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
    )


def rmse_and_mape(df: DataFrame, predicted_col: str, actual_col: str) -> DataFrame:
    """Compute RMSE and zero-safe MAPE (in percent) per station, plus a fleet-wide rollup as station 'all'."""
    station_sums_df = (
        df.dropna(subset=[predicted_col, actual_col])
        .groupBy(STATION)
        .agg(
            F.expr("count(*) AS points"),
            F.expr(f"sum(pow({predicted_col} - {actual_col}, 2)) AS squares"),
            F.sum(safe_percentage_error(predicted_col, actual_col)).alias("fractions"),
        )
    )
    scoped_df = station_sums_df.selectExpr(
        f"stack(2, 'station', {STATION}, 'fleet', 'all') AS (scope, {STATION})",
        "points",
        "squares",
        "fractions",
    )
    fleet_placeholder_df = df.sparkSession.sql("SELECT 'fleet', 'all', 0L, 0d, 0d")
    return (
        scoped_df.union(fleet_placeholder_df)
        .groupBy("scope", STATION)
        .agg(
            F.expr("sum(points) AS points"),
            F.expr("sqrt(try_divide(sum(squares), sum(points))) AS rmse"),
            F.expr("100 * try_divide(sum(fractions), sum(points)) AS mape_percent"),
        )
    )


def compute_training_objective(
    pairs_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Compute each forecast's day-weighted MAE per target and the weighted sum over both targets."""
    errors = {
        prefix: _weighted_error(day_weights(), prefix) for prefix in PREFIXES.values()
    }
    count_cols = {
        f"{prefix}_points": F.count(error) for prefix, error in errors.items()
    }
    loss_cols = {f"{prefix}_loss": F.avg(error) for prefix, error in errors.items()}
    scores_df = pairs_df.groupBy("forecast_id").agg(*named(count_cols | loss_cols))
    objective_sql = " + ".join(
        f"{TARGET_WEIGHTS[target]} * {prefix}_loss"
        for target, prefix in PREFIXES.items()
    )
    scored_df = forecasts_df.select("forecast_id", STATION).join(
        scores_df, "forecast_id", "left"
    )
    return scored_df.fillna(0, list(count_cols)).withColumn(
        "objective", F.expr(objective_sql)
    )


def focus_loss(
    pairs_df: DataFrame, forecasts_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    """Compute total-load MAE for each model that has forecasts, weighted by that model's day weights."""
    abs_error = F.expr("abs(predicted_power - actual_power)")
    daily_df = pairs_df.groupBy("model_id", "horizon_day").agg(
        F.count(abs_error).alias("points"), F.sum(abs_error).alias("total")
    )
    used_models_df = models_df.join(
        forecasts_df.select("model_id").distinct(), "model_id", "left_semi"
    )
    weights_df = used_models_df.select(
        "model_id", STATION, day_weights(F.col("focus_days")).alias("day_weights")
    )
    return (
        weights_df.join(daily_df, "model_id", "left")
        .groupBy("model_id", STATION, "day_weights")
        .agg(
            F.expr("coalesce(sum(points), 0) AS points"),
            F.expr(
                "try_divide(sum(element_at(day_weights, horizon_day) * total), sum(points)) AS focus_loss"
            ),
        )
    )


def find_high_error_days(pairs_df: DataFrame) -> DataFrame:
    """Return, per station, the horizon days whose total-load MAPE exceeds its overall MAPE, and the worst day."""
    scored_df = pairs_df.withColumn(
        "error", percentage_error("predicted_power", "actual_power")
    ).dropna(subset="error")
    daily_df = scored_df.groupBy(STATION, "horizon_day").agg(
        F.expr("count(*) AS points"), F.expr("sum(error) AS total")
    )
    daily_df = daily_df.withColumn("mape", F.expr("total / points"))
    station_stats_df = daily_df.groupBy(STATION).agg(
        F.expr("sum(total) / sum(points) AS overall_mape"),
        F.expr("sort_array(collect_list(struct(horizon_day, mape))) AS days"),
        F.expr(
            "max_by(struct(horizon_day, mape), (round(mape, 9), -horizon_day)) AS worst"
        ),
    )
    return station_stats_df.selectExpr(
        STATION,
        "overall_mape",
        "filter(days, day -> round(day.mape, 9) > round(overall_mape, 9)).horizon_day AS focus_days",
        "worst.horizon_day AS worst_day",
        "worst.mape AS worst_mape",
    )


def errors_by_day_type(pairs_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Compute total-load MAPE and bias per station, day type and peak/off-peak period."""
    scored_df = pairs_df.withColumn(
        "error", percentage_error("predicted_power", "actual_power")
    ).dropna(subset="error")
    day_type = (
        F.when(F.col("is_holiday") == 1, "holiday")
        .when(is_weekday("ts"), "workday")
        .otherwise("weekend")
    )
    return (
        with_holidays(scored_df, holidays_df)
        .groupBy(STATION, day_type.alias("day_type"), is_peak("ts").alias("is_peak"))
        .agg(
            F.expr("count(*) AS points"),
            F.expr("avg(error) AS mape"),
            F.expr("avg(predicted_power - actual_power) AS bias"),
        )
    )


def blend_with_last_week(forecasts_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Fit a per-station least-squares blend of the forecasts and a seasonal naive baseline (last week's load).

    Returns the model's weight and the RMSE of the model, the baseline and the blend.
    """
    actuals_df = (
        get_actuals(readings_df, forecasts_df, first_step=1 - STEPS_PER_WEEK)
        .select(*READING_KEY, "actual_power")
        .dropna()
    )
    baseline_df = actuals_df.select(
        STATION,
        add_steps("ts", STEPS_PER_WEEK).alias("ts"),
        F.col("actual_power").alias("naive"),
    )
    joined_df = join_actuals(
        explode_predictions(forecasts_df),
        actuals_df.join(baseline_df, list(READING_KEY)),
    )
    station_stats_df = (
        joined_df.dropna(subset="predicted_power")
        .groupBy(STATION)
        .agg(
            F.expr("count(*) AS points"),
            root_mean_square(F.expr("predicted_power - actual_power")).alias(
                "model_rmse"
            ),
            root_mean_square(F.expr("naive - actual_power")).alias("naive_rmse"),
            F.expr("avg(pow(predicted_power - naive, 2)) AS disagreement"),
            F.expr("avg((predicted_power - naive) * (actual_power - naive)) AS merit"),
        )
    )
    model_weight = F.coalesce(
        clip(F.try_divide("merit", "disagreement"), 0.0, 1.0), F.lit(1.0)
    )
    unclipped_rmse_sql = "sqrt(greatest(pow(naive_rmse, 2) - model_weight * merit, 0))"
    return station_stats_df.withColumn("model_weight", model_weight).selectExpr(
        *(STATION, "points", "model_weight", "model_rmse", "naive_rmse"),
        f"least(model_rmse, naive_rmse, if(model_weight IN (0, 1), null, {unclipped_rmse_sql})) AS blend_rmse",
    )


def _weighted_error(weights: Column, prefix: str) -> Column:
    return F.element_at(weights, F.col("horizon_day")) * F.expr(
        f"abs(predicted_{prefix} - actual_{prefix})"
    )
