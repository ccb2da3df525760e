"""DuckDB SQL equivalents of the queries in :mod:`loadloom.plans.evaluation`."""

from loadloom.plans.shared_sql import (
    FINITE_NON_NEGATIVE,
    CURRENT_READINGS,
    FINITE_OR_NULL,
    FORECAST_STEPS,
    IS_HOLIDAY,
    IS_PEAK,
    format_per_target,
)

_PUBLISHED = f"(SELECT * REPLACE ({format_per_target(FINITE_NON_NEGATIVE + ' AS {0}')}) FROM {FORECAST_STEPS})"
_DAY_WEIGHTS = "([1, 1, 1.3, 1.5, 1.2, 1.2, 1.2]::DOUBLE[])"

EXPORT_FORECAST_ROWS = f"""
SELECT forecast_id, station_ref_id, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS forecast_time, total_active_power,
       not_use_power, step, horizon_day AS day, hour(ts)::INT AS hour_of_day, minute(ts)::INT AS minute_of_hour
FROM {_PUBLISHED}
"""

FORECAST_DAILY_SUMMARY = f"""
SELECT forecast_id, coalesce(horizon_day, 0) AS horizon_day, station_ref_id, count(*) AS steps,
       {format_per_target("min({0}) AS {1}_min, max({0}) AS {1}_max, avg({0}) AS {1}_mean")}
FROM {_PUBLISHED} published WHERE step <= 672 GROUP BY forecast_id, station_ref_id, ROLLUP (published.horizon_day)
"""

ALIGN_FORECAST_ACTUALS = f"""
SELECT forecast_id, step, station_ref_id, ts, horizon_day, reading_id,
       {format_per_target(FINITE_OR_NULL.format("f.{0}") + " AS predicted_{1}, r.{0} AS actual_{1}")}
FROM {FORECAST_STEPS} f JOIN {CURRENT_READINGS} r USING (station_ref_id, ts) WHERE step <= 672
"""

_ALIGNED_PAIRS = f"""(
SELECT *, {format_per_target("predicted_{1} - actual_{1} AS {1}_miss")},
       {format_per_target("CASE WHEN actual_{1} > 1 THEN abs(predicted_{1} - actual_{1}) / actual_{1} END AS {1}_error")}
FROM ({ALIGN_FORECAST_ACTUALS}))"""

MAPE_BY_HORIZON_DAY = f"""
WITH targets AS (
    SELECT DISTINCT station_ref_id, unnest(['total_active_power', 'not_use_power']) AS target FROM past_forecasts),
errors AS (
    SELECT g.*, if(target = 'not_use_power', not_use_power_error, power_error) AS error
    FROM (SELECT *, unnest(range(8))::INT AS horizon_day FROM targets) g
    LEFT JOIN {_ALIGNED_PAIRS} p ON p.station_ref_id = g.station_ref_id AND g.horizon_day IN (0, p.horizon_day))
SELECT station_ref_id, target, horizon_day, count(error) AS points, avg(error) AS mape FROM errors GROUP BY ALL
"""

_FIRST_DAY_SCORES = f"""
count(*) AS points, sqrt(avg(power_miss ** 2)) AS rmse, 100 * avg(abs(predicted_power - a) / a) AS mape_percent
FROM (SELECT *, if(actual_power = 0, 0.000001, actual_power) AS a FROM {_ALIGNED_PAIRS})
WHERE step <= 96 AND power_miss IS NOT NULL"""

DAY_AHEAD_RMSE_MAPE = f"""
SELECT 'station' AS scope, station_ref_id, {_FIRST_DAY_SCORES} GROUP BY station_ref_id
UNION ALL SELECT 'fleet', 'all', {_FIRST_DAY_SCORES}
"""

DAY_WEIGHTED_ERROR = f"""
SELECT *, power_loss + 0.7 * not_use_power_loss AS objective
FROM (SELECT forecast_id, station_ref_id, {format_per_target("count({1}_miss) AS {1}_points")},
             {format_per_target("avg(" + _DAY_WEIGHTS + "[horizon_day] * abs({1}_miss)) AS {1}_loss")}
      FROM (SELECT forecast_id, station_ref_id FROM past_forecasts)
      LEFT JOIN {_ALIGNED_PAIRS} USING (forecast_id, station_ref_id) GROUP BY ALL)
"""

FOCUS_WEIGHTED_ERROR = f"""
WITH models AS (
    SELECT model_id, station_ref_id,
           [{_DAY_WEIGHTS}[d] * 2 ** coalesce(len([f FOR f IN focus_days IF f = d]), 0) FOR d IN range(1, 8)] AS w
    FROM saved_models)
SELECT model_id, models.station_ref_id, w AS day_weights, count(power_miss) AS points,
       avg(w[horizon_day] * abs(power_miss)) AS focus_loss
FROM models JOIN (SELECT model_id, forecast_id FROM past_forecasts) USING (model_id)
LEFT JOIN {_ALIGNED_PAIRS} USING (forecast_id) GROUP BY ALL
"""

PICK_FOCUS_DAYS = f"""
WITH days AS (
    SELECT DISTINCT station_ref_id, horizon_day, avg(power_error) OVER (PARTITION BY station_ref_id) AS overall,
           avg(power_error) OVER (PARTITION BY station_ref_id, horizon_day) AS mape
    FROM {_ALIGNED_PAIRS} WHERE power_error IS NOT NULL)
SELECT station_ref_id, min(overall) AS overall_mape,
       coalesce(list(horizon_day ORDER BY horizon_day) FILTER (round(mape, 9) > round(overall, 9)), []) AS focus_days,
       first(horizon_day ORDER BY round(mape, 9) DESC, horizon_day) AS worst_day, max(mape) AS worst_mape
FROM days GROUP BY ALL
"""

ERROR_BY_DAY_TYPE = f"""
SELECT station_ref_id, day_type, is_peak, count(*) AS points, avg(power_error) AS mape, avg(power_miss) AS bias
FROM (SELECT *, {IS_PEAK} AS is_peak, CASE WHEN {IS_HOLIDAY.format("ts")} = 1 THEN 'holiday'
                                           WHEN isodow(ts) > 5 THEN 'weekend' ELSE 'workday' END AS day_type
      FROM {_ALIGNED_PAIRS} WHERE power_error IS NOT NULL)
GROUP BY ALL
"""

FIT_FORECAST_BLEND = f"""
WITH misses AS (
    SELECT p.station_ref_id, power_miss AS model, r.total_active_power - actual_power AS naive
    FROM {_ALIGNED_PAIRS} p
    JOIN {CURRENT_READINGS} r ON r.station_ref_id = p.station_ref_id AND r.ts = p.ts - INTERVAL 7 DAYS
    WHERE power_miss IS NOT NULL AND r.total_active_power IS NOT NULL),
weights AS (
    SELECT station_ref_id, if(bool_and(model = naive), 1,
        least(greatest(sum(naive * (naive - model)) / sum((naive - model) ** 2), 0), 1)) AS w
    FROM misses GROUP BY ALL)
SELECT station_ref_id, count(*) AS points, w AS model_weight, sqrt(avg(model ** 2)) AS model_rmse,
       sqrt(avg(naive ** 2)) AS naive_rmse, sqrt(avg((w * model + (1 - w) * naive) ** 2)) AS blend_rmse
FROM misses JOIN weights USING (station_ref_id) GROUP BY station_ref_id, w
"""

FLAG_STATIONS_FOR_RETRAINING = f"""
SELECT *, CASE WHEN data_points < 1345 THEN 'too_short'
               WHEN station_ref_id NOT IN (SELECT station_ref_id FROM saved_models) THEN 'train'
               WHEN live_mape > tuned_mape THEN 'retrain'
               WHEN live_mape <= tuned_mape THEN 'keep' ELSE 'unknown' END AS verdict
FROM (SELECT station_ref_id, count(*) AS data_points FROM station_readings GROUP BY ALL)
LEFT JOIN (SELECT station_ref_id, avg(power_error) AS live_mape FROM {_ALIGNED_PAIRS} GROUP BY ALL) USING (station_ref_id)
LEFT JOIN (SELECT station_ref_id, min(mape) AS tuned_mape FROM tuning_trials WHERE isfinite(mape) GROUP BY ALL)
    USING (station_ref_id)
"""
