"""DuckDB SQL equivalents of the queries in :mod:`loadloom.plans.ingestion`."""

from loadloom.domain import MEASURES
from loadloom.plans.shared_sql import FINITE_OR_NULL, KEYS_NOT_NULL, format_each

DEVICE_SUMS = f"""(
SELECT station_ref_id, ts, count(*) AS device_rows,
       coalesce(sum(power_send) FILTER (isfinite(power_send)), 0) AS send_sum,
       coalesce(sum(power_use) FILTER (isfinite(power_use)), 0) AS use_sum
FROM instance_power WHERE {KEYS_NOT_NULL} GROUP BY ALL)"""

MERGE_STATION_DATA = f"""
SELECT ts, station_ref_id, metered AS total_active_power, round(metered + send_sum - use_sum, 6) AS not_use_power
FROM (SELECT *, {FINITE_OR_NULL.format("total_active_power")} AS metered FROM meter_power)
JOIN {DEVICE_SUMS} USING (station_ref_id, ts)
"""

MERGE_COVERAGE_REPORT = f"""
WITH reports AS (
    SELECT station_ref_id, ts, NULL AS instance_id FROM meter_power
    UNION ALL SELECT station_ref_id, ts, instance_id FROM instance_power),
days AS (
    SELECT station_ref_id, ts::DATE AS reading_date, count(*) - count(instance_id) AS meter_rows,
           count(instance_id) AS device_rows, count(DISTINCT instance_id) AS devices, count(DISTINCT ts) AS times,
           count(DISTINCT ts) FILTER (instance_id IS NULL) AS meter_times,
           count(DISTINCT ts) FILTER (instance_id IS NOT NULL) AS device_times
    FROM reports WHERE {KEYS_NOT_NULL} GROUP BY ALL)
SELECT station_ref_id, reading_date, meter_rows, device_rows, devices,
       meter_times + device_times - times AS matched_times,
       times - device_times AS meter_only_times, times - meter_times AS device_only_times
FROM days
"""

UPSERT_READING_UPDATES = f"""
SELECT station_ref_id, ts, {format_each(FINITE_OR_NULL + " AS {0}", MEASURES)}, code,
       CASE WHEN count(update_id) OVER k = 0 THEN 'kept'
            WHEN count(reading_id) OVER k = 0 THEN 'inserted' ELSE 'updated' END AS outcome
FROM (SELECT * FROM station_readings UNION ALL BY NAME SELECT * FROM reading_updates) WHERE {KEYS_NOT_NULL}
WINDOW k AS (PARTITION BY station_ref_id, ts)
QUALIFY row_number() OVER (k ORDER BY update_id DESC NULLS LAST, reading_id DESC) = 1
"""
