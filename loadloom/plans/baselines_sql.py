"""DuckDB SQL equivalents of the queries in :mod:`loadloom.plans.baselines`."""

from loadloom.plans.shared_sql import FILLED_TARGETS

SEASONAL_NAIVE_FORECAST = f"""
SELECT station_ref_id, (row_no - n + 672)::INT AS step,
       max(ts) OVER (PARTITION BY station_ref_id) + INTERVAL 15 MINUTES * step AS ts,
       ceil(step / 96)::INT AS day, total_active_power, not_use_power
FROM {FILLED_TARGETS} WHERE n >= 672 AND row_no > n - 672
"""

BACKTEST_NAIVE_FORECASTS = f"""
WITH series AS (
    SELECT *, lag(v, 672) OVER (PARTITION BY station_ref_id, target ORDER BY row_no) AS last_week
    FROM {FILLED_TARGETS} UNPIVOT INCLUDE NULLS (v FOR target IN (total_active_power, not_use_power))),
steps AS (
    SELECT station_ref_id, target, row_no AS origin, v AS last_value, unnest(range(1, 673)) AS step
    FROM series WHERE n >= 1344 AND row_no - 671 > (n - 1343) * 4 // 5 AND row_no <= n - 672),
pairs AS (
    SELECT station_ref_id, target, step, v, last_week, last_value
    FROM (SELECT *, origin + step AS row_no FROM steps) JOIN series USING (station_ref_id, target, row_no))
SELECT station_ref_id, method, target, ceil(step / 96)::INT AS horizon_day, count(*) FILTER (v > 1) AS points,
       avg(abs(forecast - v) / v) FILTER (v > 1) AS mape
FROM pairs UNPIVOT INCLUDE NULLS (forecast FOR method IN (last_week, last_value)) GROUP BY ALL
"""
