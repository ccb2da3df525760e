"""DuckDB SQL equivalents of the queries in :mod:`loadloom.plans.sampling`."""

from loadloom.domain import WEATHER_DEFAULTS
from loadloom.plans.features_sql import FILLED_FEATURE_TABLE, TABLE_COLUMNS
from loadloom.plans.shared_sql import (
    READING_WINDOW_SPEC,
    CLEAN_READINGS,
    FILLED_TARGETS,
    IS_HOLIDAY,
    IS_PEAK,
    LATEST_MODELS,
    format_each,
    format_per_target,
)

WEEK_SAMPLE_INDEX = f"""
SELECT * EXCLUDE (trains), if(sample_no <= trains, 'train', 'validation') AS split,
       sample_no <= trains AND sample_no + 1343 >= trains + 1 + 672 AS overlaps_validation
FROM (SELECT station_ref_id, row_number() OVER w AS sample_no, ts AS past_start, lead(ts, 671) OVER w AS past_end,
             lead(ts, 672) OVER w AS future_start, lead(ts, 1343) OVER w AS future_end,
             (count(*) OVER (PARTITION BY station_ref_id) - 1343) * 4 // 5 AS trains
      FROM station_readings WINDOW w AS ({READING_WINDOW_SPEC}))
WHERE future_end IS NOT NULL
"""

DAILY_ORIGIN_WINDOWS = f"""
SELECT station_ref_id, skipped // 96 + 1 AS sample_no, times[skipped + 672] AS origin_ts,
       {format_per_target("{1}[skipped + 1 : skipped + 672] AS past_{1}")},
       {format_per_target("{1}[skipped + 673 : skipped + 1344] AS future_{1}")}
FROM (SELECT station_ref_id, list(ts ORDER BY row_no) AS times, {format_per_target("list({0} ORDER BY row_no) AS {1}")},
             unnest(generate_series(0, count(*) - 1344, 96)) AS skipped
      FROM {FILLED_TARGETS} GROUP BY station_ref_id)
"""

LATEST_HISTORY_WINDOW = f"""
SELECT reading_id, station_ref_id, ts,
       row_number() OVER (PARTITION BY station_ref_id ORDER BY ts DESC, reading_id DESC)::INT AS rows_back,
       total_active_power, not_use_power
FROM {CLEAN_READINGS} QUALIFY rows_back <= 1344 AND count(*) OVER (PARTITION BY station_ref_id) >= 672
"""

BUILD_ENCODER_INPUTS = f"""
WITH last_week AS (
    SELECT *, (673 - row_number() OVER (s ORDER BY energy_date DESC, reading_id DESC))::INT AS row_no
    FROM {FILLED_FEATURE_TABLE} WINDOW s AS (PARTITION BY station_ref_id)
    QUALIFY row_no >= 1 AND count(*) OVER s >= 672)
SELECT station_ref_id, row_no, reading_id, model_id,
       [CASE WHEN isfinite(f.mean) AND isfinite(f.std) THEN
            (coalesce(CASE f.name {format_each("WHEN '{0}' THEN {0}", TABLE_COLUMNS, " ")}
                                  WHEN 'code_' || code::INT THEN 1 END, 0) - f.mean) / if(f.std = 0, 1, f.std) END
        FOR f IN features] AS inputs
FROM last_week JOIN {LATEST_MODELS} USING (station_ref_id) WHERE len(features) > 0
"""

_LAST_KNOWN = "last({0} ORDER BY ts, reading_id) FILTER ({0} IS NOT NULL)"

FUTURE_FEATURE_FRAME = f"""
WITH origins AS (
    SELECT station_ref_id, max(ts) AS origin, unnest(range(1, 673))::INT AS step,
           {format_each("coalesce(" + _LAST_KNOWN + ", {1}) AS {0}", WEATHER_DEFAULTS.items())},
           coalesce(last(code ORDER BY ts, reading_id), 999) AS code,
           {_LAST_KNOWN.format("total_active_power")} AS last_power
    FROM {CLEAN_READINGS} GROUP BY station_ref_id HAVING count(*) >= 672),
steps AS (SELECT *, origin + INTERVAL 15 MINUTES * step AS ts FROM origins)
SELECT station_ref_id, step, ts, ceil(step / 96)::INT AS horizon_day, hour(ts)::INT AS hour,
       minute(ts)::INT AS minute, (isodow(ts) - 1)::INT AS weekday, {IS_PEAK} AS is_peak, is_holiday,
       (isodow(ts) <= 5 AND is_holiday = 0)::INT AS is_work, temp, humidity, wind_speed, code, last_power
FROM (SELECT *, {IS_HOLIDAY.format("ts")} AS is_holiday FROM steps)
"""
