"""Data quality reports for station readings: history length, value validity and cadence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.domain import MEASURES, POWER, STATION, STEP_SECONDS, STEPS_PER_WEEK
from loadloom.functions.clock import seconds_between, slot_start
from loadloom.functions.numbers import finite, floor_div, training_count
from loadloom.operators.groups import split_by_group_size
from loadloom.operators.readings import nullify_non_finite
from loadloom.operators.scaling import summarize_columns
from loadloom.operators.series import series_from_groups

# The relative rank error of approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_FINITE = "if(abs({0}) < double('inf'), {0}, null)"


def summarize_history(
    readings_df: DataFrame, sample_length: int = 2 * STEPS_PER_WEEK
) -> DataFrame:
    """Report each station's time range and its counts of rows, finite power values and ``sample_length``-row samples."""
    summary_df = readings_df.groupBy(STATION).agg(
        F.count("*").alias("data_points"),
        F.count(finite(POWER)).alias("power_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return summary_df.selectExpr(
        "*",
        f"greatest(data_points - {sample_length - 1}, 0) AS samples",
        f"data_points > {sample_length} AND power_points > 0 AS can_train",
    )


def check_readiness(readings_df: DataFrame) -> DataFrame:
    """Report which jobs each station has enough history for."""
    return (
        summarize_history(readings_df)
        .withColumn("train_samples", training_count("samples"))
        .selectExpr(
            "* EXCEPT (can_train)",
            "samples - train_samples AS validation_samples",
            f"data_points >= {STEPS_PER_WEEK} AS can_forecast",
            f"data_points > {STEPS_PER_WEEK} AS has_week_lag",
            f"data_points >= {2 * STEPS_PER_WEEK} AS can_decompose",
            f"data_points > {2 * STEPS_PER_WEEK} AS has_two_week_lag",
            "can_train",
        )
    )


def profile_columns(readings_df: DataFrame) -> DataFrame:
    """Profile raw values per station and measure, including null, NaN, infinite and finite counts."""
    aggregates = {
        "row_count": "count(*)",
        "null_count": "count(*) - count({0})",
        "nan_count": "count_if(isnan({0}))",
        "infinite_count": "count_if(abs({0}) = double('inf'))",
        "finite_count": f"count({_FINITE})",
        "negative_count": f"count_if({_FINITE} < 0)",
        "min_value": f"min({_FINITE})",
        "max_value": f"max({_FINITE})",
        "is_constant": f"coalesce(min({_FINITE}) = max({_FINITE}), false)",
    }
    return summarize_columns(readings_df, [STATION], MEASURES, aggregates)


def estimate_winsor_bounds(readings_df: DataFrame) -> DataFrame:
    """Estimate the median and winsorization bounds per station and measure with single-pass quantile sketches."""
    aggregates = {
        "value_count": "count({0})",
        "found": f"approx_percentile({{0}}, array(0.001, 0.5, 0.999), {SKETCH_ACCURACY})",
    }
    return summarize_columns(
        nullify_non_finite(readings_df), [STATION], MEASURES, aggregates
    ).selectExpr(
        "* EXCEPT (found)",
        "found[0] AS lower_bound",
        "found[1] AS median_value",
        "found[2] AS upper_bound",
    )


def check_cadence(readings_df: DataFrame) -> DataFrame:
    """Report each station's deviations from the regular 15-minute grid that row-based lags assume."""
    groups = split_by_group_size(readings_df.select(STATION, "ts", "reading_id"))
    arrival_series = series_from_groups(groups, ["reading_id"]).with_running_max(
        "ts", "latest_loaded"
    )
    lagged_df = (
        series_from_groups(arrival_series, ["ts", "reading_id"])
        .with_columns({"slot": slot_start("ts")})
        .windowed(
            lambda w: {
                f"previous_{name}": F.lag(name).over(w) for name in ("ts", "slot")
            },
            before=1,
        )
        .rows
    )
    interval = F.when(F.expr("ts > previous_ts"), seconds_between("previous_ts", "ts"))
    missing_slots = F.greatest(
        floor_div(seconds_between("previous_slot", "slot"), STEP_SECONDS) - 1, F.lit(0)
    )
    interval_stats_df = lagged_df.groupBy(STATION, interval.alias("seconds")).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(ts = previous_ts) AS repeated_rows"),
        F.expr("count_if(ts != slot) AS off_grid_rows"),
        F.expr("count_if(ts < latest_loaded) AS late_rows"),
        F.sum(missing_slots).alias("empty_slots"),
    )
    return interval_stats_df.groupBy(STATION).agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "repeated_rows", "off_grid_rows", "late_rows")
        ),
        F.expr(f"sum(if(seconds > {STEP_SECONDS}, row_count, 0)) AS gap_count"),
        F.expr("max(seconds) AS longest_interval"),
        F.expr(
            "max_by(seconds, struct(row_count, -seconds)) FILTER (WHERE seconds IS NOT NULL) AS usual_interval"
        ),
        F.expr("sum(empty_slots) AS empty_slots"),
    )
