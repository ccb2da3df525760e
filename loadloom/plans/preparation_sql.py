"""DuckDB SQL equivalents of the queries in :mod:`loadloom.plans.preparation`."""

from loadloom.domain import MEASURES, WEATHER_DEFAULTS
from loadloom.plans.shared_sql import (
    READING_WINDOW_SPEC,
    TIME_WINDOW_SPEC,
    CLEAN_READINGS,
    CURRENT_READINGS,
    FILLED,
    FINITE_READINGS,
    format_each,
    format_per_target,
)

_UNPIVOT_MEASURES = f"UNPIVOT INCLUDE NULLS (v FOR measure IN ({', '.join(MEASURES)}))"
_NULL_COUNT = format_each("({0} IS NULL)::INT", MEASURES, " + ")
_TIME_BUCKET = "time_bucket(INTERVAL 15 MINUTES, ts)"

EXTRACT_STATION_HISTORY = f"""
SELECT reading_id, station_ref_id, ts, row_number() OVER ({READING_WINDOW_SPEC}) AS row_no, total_active_power, not_use_power
FROM {FINITE_READINGS} WHERE station_ref_id = (SELECT min(station_ref_id) FROM station_readings)
"""

STATION_READINESS = f"""
SELECT *, greatest(data_points - 1343, 0) AS samples, samples * 4 // 5 AS train_samples,
       samples - train_samples AS validation_samples, data_points >= 672 AS can_forecast,
       data_points > 672 AS has_week_lag, data_points >= 1344 AS can_decompose,
       data_points > 1344 AS has_two_week_lag, train_samples > 0 AND power_points > 0 AS can_train
FROM (SELECT station_ref_id, count(*) AS data_points, count(total_active_power) AS power_points,
             min(ts) AS first_ts, max(ts) AS last_ts
      FROM {FINITE_READINGS} GROUP BY ALL)
"""

COLUMN_QUALITY_REPORT = f"""
SELECT station_ref_id, measure, count(*) AS row_count, count(*) FILTER (v IS NULL) AS null_count,
       count(*) FILTER (isnan(v)) AS nan_count, count(*) FILTER (isinf(v)) AS infinite_count,
       count(*) FILTER (isfinite(v)) AS finite_count, count(*) FILTER (isfinite(v) AND v < 0) AS negative_count,
       min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value,
       count(DISTINCT v) FILTER (isfinite(v)) = 1 AS is_constant
FROM station_readings {_UNPIVOT_MEASURES} GROUP BY ALL
"""

CADENCE_REPORT = f"""
WITH counts AS (
    SELECT station_ref_id, count(*) AS row_count, count(*) - count(DISTINCT ts) AS repeated_rows,
           count(*) FILTER (ts != slot) AS off_grid_rows, count(*) FILTER (ts < latest) AS late_rows,
           date_diff('minute', min(slot), max(slot)) // 15 + 1 - count(DISTINCT slot) AS empty_slots
    FROM (SELECT *, {_TIME_BUCKET} AS slot, max(ts) OVER (PARTITION BY station_ref_id ORDER BY reading_id) AS latest
          FROM station_readings)
    GROUP BY ALL),
intervals AS (
    SELECT station_ref_id, (epoch_us(ts) - epoch_us(lag(ts) OVER ({TIME_WINDOW_SPEC}))) // 1000000 AS length
    FROM (SELECT DISTINCT station_ref_id, ts FROM station_readings)),
spacing AS (
    SELECT station_ref_id, count(*) FILTER (length > 900) AS gap_count, max(length) AS longest_interval,
           first(length ORDER BY frequency DESC, length) AS usual_interval
    FROM (SELECT *, count(length) OVER (PARTITION BY station_ref_id, length) AS frequency FROM intervals)
    GROUP BY ALL)
SELECT station_ref_id, row_count, repeated_rows, off_grid_rows, late_rows, gap_count, longest_interval,
       usual_interval, empty_slots
FROM counts JOIN spacing USING (station_ref_id)
"""

PREPARE_READINGS = f"""
SELECT *, CASE WHEN total_active_power + not_use_power IS NOT NULL
               THEN least(not_use_power / (total_active_power + 0.000001), 1) END AS power_ratio
FROM (SELECT reading_id, station_ref_id, ts AS energy_date, total_active_power,
             if(count(not_use_power) OVER s > 0, not_use_power, 0.7 * total_active_power) AS not_use_power,
             {format_each("if(count({0}) OVER s > 0, {0}, {1}) AS {0}", WEATHER_DEFAULTS.items())},
             coalesce(code, 999) AS code
      FROM {CLEAN_READINGS} WINDOW s AS (PARTITION BY station_ref_id))
"""

RESAMPLE_QUARTER_HOUR = f"""
WITH slotted AS (SELECT *, {_TIME_BUCKET} AS slot_start FROM {CURRENT_READINGS}),
grid AS (
    SELECT station_ref_id, unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 15 MINUTES)) AS slot_start
    FROM slotted GROUP BY station_ref_id)
SELECT station_ref_id, slot_start, count(reading_id) AS readings, {format_per_target("avg({0}) AS {0}")}
FROM grid LEFT JOIN slotted USING (station_ref_id, slot_start) GROUP BY ALL
"""

FILL_FORWARD_BACKWARD = f"""
SELECT * EXCLUDE (holes), holes - ({_NULL_COUNT}) AS filled_values
FROM (SELECT reading_id, station_ref_id, ts, {format_each(FILLED + " AS {0}", MEASURES)}, {_NULL_COUNT} AS holes
      FROM {FINITE_READINGS} WINDOW w AS ({READING_WINDOW_SPEC}))
WHERE total_active_power IS NOT NULL AND not_use_power IS NOT NULL
"""

IMPUTE_STATION_MEDIAN = f"""
SELECT reading_id, station_ref_id, ts, {format_each("coalesce({0}, median({0}) OVER s, 0) AS {0}", MEASURES)},
       {_NULL_COUNT} AS imputed_values
FROM {FINITE_READINGS} WINDOW s AS (PARTITION BY station_ref_id)
"""

_REPLACE_INFINITY = """CASE WHEN isfinite({0}) THEN {0}
    WHEN {0} = 'inf'::DOUBLE THEN quantile_cont({0}, 0.99) FILTER (isfinite({0})) OVER s
    WHEN {0} = '-inf'::DOUBLE THEN quantile_cont({0}, 0.01) FILTER (isfinite({0})) OVER s END AS {0}"""

REPLACE_INFINITE_VALUES = f"""
SELECT reading_id, station_ref_id, ts, {format_each(_REPLACE_INFINITY, MEASURES)},
       {format_each("coalesce(isinf({0}), false)::INT", MEASURES, " + ")} AS replaced_values
FROM station_readings WINDOW s AS (PARTITION BY station_ref_id)
"""

WINSORIZED = "least(greatest({0}, quantile_cont({0}, 0.001) OVER s), quantile_cont({0}, 0.999) OVER s) AS {0}"

WINSORIZE_READINGS = f"""
SELECT reading_id, station_ref_id, ts, {format_each(WINSORIZED, MEASURES)}
FROM ({IMPUTE_STATION_MEDIAN}) WINDOW s AS (PARTITION BY station_ref_id)
"""

FIT_STATION_SCALERS = f"""
SELECT *, if(std = 0, 1, std) AS divisor
FROM (SELECT station_ref_id, measure, count(v) AS value_count, avg(v) AS mean,
             if(count(DISTINCT v) = 1, 0, stddev_pop(v)) AS std
      FROM {CLEAN_READINGS} {_UNPIVOT_MEASURES} GROUP BY ALL)
"""

STANDARDIZED = "({0} - avg({0}) OVER s) / if(min({0}) OVER s = max({0}) OVER s, 1, stddev_pop({0}) OVER s)"

STANDARDIZE_TARGETS = f"""
SELECT reading_id, station_ref_id, {format_per_target(STANDARDIZED + " AS {1}_scaled")}, {format_per_target("{0} AS {1}_restored")}
FROM {CLEAN_READINGS} WINDOW s AS (PARTITION BY station_ref_id)
"""
