"""DuckDB SQL equivalent of the report in :mod:`loadloom.plans.cycle`."""

from loadloom.plans.shared_sql import CURRENT_READINGS, CURRENT_UPDATES, UPDATED_TARGETS

_HISTORY_SIZES = """(
SELECT station_ref_id, count(*) AS data_points, max(ts) AS last_ts,
       count(*) >= 1345 AND count(total_active_power) > 0 AS trainable
FROM {0} GROUP BY ALL)"""

RUN_FORECAST_CYCLE = f"""
SELECT station_ref_id, data_points, action, if(action = 'skipped', 0, 672)::BIGINT AS forecast_rows,
       if(action = 'skipped', NULL, last_ts + INTERVAL 15 MINUTES) AS prediction_start,
       if(action = 'skipped', NULL, last_ts + INTERVAL 7 DAYS) AS prediction_end
FROM (SELECT later.*,
             CASE WHEN earlier.trainable AND station_ref_id IN (SELECT station_ref_id FROM {CURRENT_UPDATES})
                  THEN 'fine_tuned' WHEN earlier.trainable THEN 'kept' WHEN later.trainable THEN 'trained'
                  ELSE 'skipped' END AS action
      FROM {_HISTORY_SIZES.format(UPDATED_TARGETS)} later
      LEFT JOIN {_HISTORY_SIZES.format(CURRENT_READINGS)} earlier USING (station_ref_id))
"""
