"""DuckDB reference queries for the final output of the jobs in :mod:`loadloom.streaming.updates`."""

from loadloom.domain import MEASURES, TARGETS
from loadloom.plans.shared_sql import (
    TIME_WINDOW_SPEC,
    CURRENT_UPDATES,
    FILLED,
    FINITE_OR_NULL,
    FORECAST_STEPS,
    KEYS_NOT_NULL,
    UPDATED_TARGETS,
    format_each,
)

STREAM_UPSERT_READINGS = f"""
SELECT station_ref_id, ts, update_id, count(DISTINCT update_id) OVER k AS versions,
       {format_each(FINITE_OR_NULL + " AS {0}", MEASURES)}, code
FROM reading_updates WHERE {KEYS_NOT_NULL} WINDOW k AS (PARTITION BY station_ref_id, ts)
QUALIFY row_number() OVER (k ORDER BY update_id DESC) = 1
"""

STREAM_ROLLING_FEATURES = f"""
SELECT station_ref_id, ts, total_active_power,
       {format_each("lag(total_active_power, {0}) OVER w AS power_lag{0}", (1, 96))},
       {format_each("avg(total_active_power) OVER (w ROWS {0} - 1 PRECEDING) AS power_ma{0}", (4, 96))},
       stddev_samp(total_active_power) OVER (w ROWS 95 PRECEDING) AS power_std96
FROM {CURRENT_UPDATES} WINDOW w AS ({TIME_WINDOW_SPEC})
"""

STREAM_FORECAST_REFRESH = f"""
SELECT station_ref_id, (row_number() OVER w - count(*) OVER s + 672)::INT AS step,
       max(ts) OVER s + INTERVAL 15 MINUTES * step AS ts, {format_each(FILLED + " AS {0}", TARGETS)}
FROM {UPDATED_TARGETS} WINDOW s AS (PARTITION BY station_ref_id), w AS ({TIME_WINDOW_SPEC})
QUALIFY step >= 1 AND count(*) OVER s >= 672
"""

STREAM_FORECAST_ERROR = f"""
SELECT station_ref_id, ts::DATE AS reading_date, count(*) AS points,
       avg(abs(f.total_active_power - u.total_active_power) / u.total_active_power) AS mape,
       sqrt(avg((f.total_active_power - u.total_active_power) ** 2)) AS rmse
FROM {FORECAST_STEPS} f JOIN {CURRENT_UPDATES} u USING (station_ref_id, ts)
WHERE step <= 672 AND isfinite(f.total_active_power) AND u.total_active_power > 1 GROUP BY ALL
"""
