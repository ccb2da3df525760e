"""DuckDB reference queries for the final output of the jobs in :mod:`loadloom.streaming.meters`."""

from loadloom.plans.ingestion_sql import DEVICE_SUMS
from loadloom.plans.shared_sql import FINITE_NON_NEGATIVE, FINITE_OR_NULL, KEYS_NOT_NULL

STREAM_MERGE_STATION_DATA = f"""
SELECT station_ref_id, ts, metered AS total_active_power, device_rows, round(send_sum, 6) AS send_sum,
       round(use_sum, 6) AS use_sum, round(metered + send_sum - use_sum, 6) AS not_use_power
FROM (SELECT *, {FINITE_OR_NULL.format("total_active_power")} AS metered FROM meter_power)
JOIN {DEVICE_SUMS} USING (station_ref_id, ts)
QUALIFY row_number() OVER (PARTITION BY station_ref_id, ts ORDER BY received_at DESC, metered DESC NULLS LAST) = 1
"""

STREAM_QUARTER_HOUR_LOAD = f"""
SELECT station_ref_id, time_bucket(INTERVAL 15 MINUTES, ts) AS slot_start, count(*) AS readings,
       avg(cleaned) AS mean_power, max(cleaned) AS max_power
FROM (SELECT DISTINCT station_ref_id, ts, total_active_power, {FINITE_NON_NEGATIVE.format("total_active_power")} AS cleaned
      FROM meter_power WHERE {KEYS_NOT_NULL})
GROUP BY ALL
"""
