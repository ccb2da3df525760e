"""DuckDB SQL equivalents of the queries in :mod:`loadloom.plans.day_ahead`."""

from loadloom.domain import WEATHER
from loadloom.operators.load_export import LOAD_FEATURES
from loadloom.plans.preparation_sql import STANDARDIZED
from loadloom.plans.shared_sql import DECIMAL, FINITE_OR_NULL, IS_HOLIDAY, format_each

_WINDOWS = "s AS (PARTITION BY station_ref_id), w AS (PARTITION BY station_ref_id ORDER BY energy_date, load_id)"
_FORWARD_FILL = "last_value({0} IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS {0}"
_STATION_CODE = "(dense_rank() OVER (ORDER BY station_ref_id) - 1)::INT AS station_enc"

_PARSED = f"""(
SELECT load_id, station_ref_id, energy_date, {DECIMAL.format("load_discharge_delta")} AS load_value,
       {format_each(FINITE_OR_NULL + " AS {0}", WEATHER)}
FROM load_history)"""

_FILLED = f"(SELECT * REPLACE ({_FORWARD_FILL.format('load_value')}) FROM {_PARSED} WINDOW {_WINDOWS})"

_CLIPPED = """CASE WHEN load_value IS NOT NULL AND min(load_value) OVER s < max(load_value) OVER s
    THEN least(greatest(load_value, avg(load_value) OVER s - 3 * stddev_samp(load_value) OVER s),
               avg(load_value) OVER s + 3 * stddev_samp(load_value) OVER s)
    ELSE load_value END"""

DAY_AHEAD_LOAD_FEATURES = f"""
SELECT load_id, station_ref_id, energy_date, load_value, temp, temp * temp AS temp_squared, humidity, wind_speed,
       {format_each("lag(load_value, {0}) OVER w AS load_lag{0}", (1, 4, 24, 96))},
       {format_each("avg(load_value) OVER (w ROWS {0} - 1 PRECEDING) AS load_ma{0}", (4, 24, 96))},
       {format_each("stddev_samp(load_value) OVER (w ROWS {0} - 1 PRECEDING) AS load_std{0}", (4, 24, 96))},
       {IS_HOLIDAY.format("energy_date")} AS is_holiday,
       {format_each("round({0}(2 * pi() * hour(energy_date) / 24), 6) AS {0}_hour", ("sin", "cos"))},
       {format_each("round({0}(2 * pi() * (isodow(energy_date) - 1) / 7), 6) AS {0}_wday", ("sin", "cos"))}
FROM {_FILLED} WINDOW {_WINDOWS}
"""

CLIP_LOAD_THREE_SIGMA = f"""
SELECT *, coalesce(clipped_value != load_value, false) AS is_clipped
FROM (SELECT load_id, station_ref_id, load_value, {_CLIPPED} AS clipped_value FROM {_PARSED} WINDOW {_WINDOWS})
"""

STANDARDIZE_FLEET_LOAD = f"""
SELECT load_id, station_ref_id, {_STATION_CODE}, {STANDARDIZED.format("load_value")} AS load_scaled,
       {format_each(STANDARDIZED + " AS {0}_scaled", WEATHER)}
FROM {_PARSED} WINDOW s AS ()
"""

DAY_AHEAD_SAMPLES = f"""
WITH samples AS (
    SELECT station_ref_id, row_number() OVER w AS sample_no, lead(energy_date, 479) OVER w AS origin_ts,
           list(load_value) OVER (w ROWS BETWEEN CURRENT ROW AND 479 FOLLOWING) AS past_load,
           list(load_value) OVER (w ROWS BETWEEN 480 FOLLOWING AND 575 FOLLOWING) AS future_load
    FROM {_FILLED} WHERE load_value IS NOT NULL WINDOW {_WINDOWS} QUALIFY len(future_load) = 96)
SELECT *, if(row_number() OVER (ORDER BY station_ref_id, sample_no) <= count(*) OVER () * 4 // 5,
             'train', 'validation') AS split
FROM samples
"""

PREPARE_DAY_AHEAD_TABLE = f"""
WITH cleaned AS (
    SELECT * REPLACE ({_CLIPPED} AS load_value, {format_each(_FORWARD_FILL, LOAD_FEATURES)})
    FROM ({DAY_AHEAD_LOAD_FEATURES}) WINDOW {_WINDOWS})
SELECT *, {_STATION_CODE} FROM cleaned WHERE COLUMNS(*) IS NOT NULL
"""
