"""DuckDB SQL equivalents of the queries in :mod:`loadloom.plans.features`."""

from loadloom.domain import TARGETS
from loadloom.operators.features import FEATURES, LAG_FEATURES, ROLLING_FEATURES
from loadloom.plans.ingestion_sql import DEVICE_SUMS
from loadloom.plans.preparation_sql import PREPARE_READINGS, WINSORIZED
from loadloom.plans.shared_sql import (
    READING_WINDOW_SPEC,
    TIME_WINDOW_SPEC,
    FINITE_NON_NEGATIVE,
    CLEAN_READINGS,
    FILLED,
    FILLED_TARGETS,
    FINITE_READINGS,
    IS_HOLIDAY,
    IS_PEAK,
    UPDATED_TARGETS,
    format_each,
    format_per_target,
)

TABLE_COLUMNS = (*TARGETS, *FEATURES)

_WINDOW_SIZES = (4, 8, 12, 24, 48, 96)
_KEY_COLUMNS = "reading_id, station_ref_id, ts"
_HOLIDAY = IS_HOLIDAY.format("ts")

_CALENDAR = f"""
hour(ts)::INT AS hour, minute(ts)::INT AS minute, (isodow(ts) - 1)::INT AS weekday, month(ts)::INT AS month,
day(ts)::INT AS day, {IS_PEAK} AS is_peak, (day(ts) <= 3)::INT AS is_month_begin,
(ts::DATE = last_day(ts))::INT AS is_month_end,
{format_each("round({0}(2 * pi() * (hour(ts) + minute(ts) / 60) / 24), 6) AS {0}_hour", ("sin", "cos"))},
{format_each("round({0}(2 * pi() * (isodow(ts) - 1) / 7), 6) AS {0}_wday", ("sin", "cos"))}"""

_HOLIDAYS = f"""
is_holiday, (isodow(ts) <= 5 AND is_holiday = 0)::INT AS is_work,
{format_each("lead(is_holiday, {0}, 0) OVER w AS before_holiday_{0}", (1, 2, 3))},
{format_each("lag(is_holiday, {0}, 0) OVER w AS after_holiday_{0}", (1, 2, 3))}"""

_WEATHER = f"""
round(temp - (100 - humidity) / 5, 6) AS dew_point, round(temp + 0.33 * humidity - 4, 6) AS feels_like,
{format_each("round(temp - lag(temp, {0}) OVER w, 6) AS temp_diff{0}", (1, 24))}"""

_LAGS = f"""
{format_per_target("lag({0}, {2}) OVER w AS {1}_lag{2}", (1, 2, 4, 8, 12, 24, 48, 96))},
{format_per_target("lag({0}, 96 * {2}) OVER w AS {1}_lag{2}d", (7, 14))}, {format_per_target("lag({0}) OVER w AS prev_{1}")}"""

_ROLLING = f"""
{format_per_target("avg({0}) OVER (w ROWS {2} - 1 PRECEDING) AS {1}_ma{2}", _WINDOW_SIZES)},
{format_per_target("stddev_samp({0}) OVER (w ROWS {2} - 1 PRECEDING) AS {1}_std{2}", _WINDOW_SIZES)}"""

_QUANTILES = format_per_target("""
quantile_cont({0}, 0.1) OVER (w ROWS 47 PRECEDING) AS {1}_q10_48,
quantile_cont({0}, 0.9) OVER (w ROWS 47 PRECEDING) AS {1}_q90_48,
{0} / (quantile_cont({0}, 0.9) OVER (w ROWS 47 PRECEDING) + 0.000001) AS {1}_norm_48""")

CALENDAR_FEATURES = f"SELECT {_KEY_COLUMNS}, {_CALENDAR} FROM station_readings"

HOLIDAY_FEATURES = f"""
SELECT {_KEY_COLUMNS}, {_HOLIDAYS}
FROM (SELECT *, {_HOLIDAY} AS is_holiday FROM station_readings) WINDOW w AS ({READING_WINDOW_SPEC})
"""

HOLIDAY_NEIGHBOUR_DAYS = f"""
SELECT {_KEY_COLUMNS}, {format_each(IS_HOLIDAY.format("ts::DATE + {0}") + " AS before_holiday_day_{0}", (1, 2, 3))},
       {format_each(IS_HOLIDAY.format("ts::DATE - {0}") + " AS after_holiday_day_{0}", (1, 2, 3))}
FROM station_readings
"""

WEATHER_FEATURES = f"SELECT {_KEY_COLUMNS}, {_WEATHER} FROM {FINITE_READINGS} WINDOW w AS ({READING_WINDOW_SPEC})"

WEATHER_CODE_ONE_HOT = """
WITH coded AS (SELECT reading_id, station_ref_id, coalesce(code, 999) AS code FROM station_readings),
seen AS (SELECT station_ref_id, list_sort(list(DISTINCT 'code_' || code)) AS indicator_names FROM coded GROUP BY ALL)
SELECT *, [(name = 'code_' || code)::INT FOR name IN indicator_names] AS indicators
FROM coded JOIN seen USING (station_ref_id)
"""

POWER_LAG_FEATURES = f"""
SELECT {_KEY_COLUMNS}, {", ".join(LAG_FEATURES)}
FROM (SELECT *, {_LAGS} FROM {CLEAN_READINGS} WINDOW w AS ({READING_WINDOW_SPEC}))
"""

ROLLING_MEAN_STD = f"""
SELECT {_KEY_COLUMNS}, {", ".join(ROLLING_FEATURES)}
FROM (SELECT *, {_ROLLING} FROM {CLEAN_READINGS} WINDOW w AS ({READING_WINDOW_SPEC}))
"""

ROLLING_QUANTILE_FEATURES = f"SELECT {_KEY_COLUMNS}, {_QUANTILES} FROM {CLEAN_READINGS} WINDOW w AS ({READING_WINDOW_SPEC})"

MOVING_AVERAGE_DECOMPOSITION = f"""
WITH centred AS (
    SELECT *, CASE WHEN n >= 1344 AND row_no BETWEEN 337 AND n - 336 THEN
        (sum(observed) OVER (w ROWS BETWEEN 335 PRECEDING AND 335 FOLLOWING)
         + (lag(observed, 336) OVER w + lead(observed, 336) OVER w) / 2) / 672 END AS centred
    FROM {FILLED_TARGETS} UNPIVOT INCLUDE NULLS (observed FOR target IN (total_active_power, not_use_power))
    WINDOW w AS (PARTITION BY station_ref_id, target ORDER BY row_no)),
trended AS (
    SELECT *, {FILLED.format("centred")} AS trend, row_no % 672 AS phase
    FROM centred WINDOW w AS (PARTITION BY station_ref_id, target ORDER BY row_no)),
medians AS (SELECT station_ref_id, target, phase, median(observed - trend) AS usual FROM trended GROUP BY ALL),
profile AS (SELECT *, usual - avg(usual) OVER (PARTITION BY station_ref_id, target) AS seasonal FROM medians)
SELECT reading_id, station_ref_id, target, observed, trend, seasonal, observed - trend - seasonal AS resid
FROM trended JOIN profile USING (station_ref_id, target, phase)
"""

BUILD_FEATURE_TABLE = f"""
SELECT reading_id, station_ref_id, energy_date, {", ".join(TABLE_COLUMNS)}
FROM (SELECT * EXCLUDE (is_holiday), {_CALENDAR}, {_HOLIDAYS}, {_WEATHER}, {_LAGS}, {_ROLLING}, {_QUANTILES}
      FROM (SELECT *, energy_date AS ts, {IS_HOLIDAY.format("energy_date")} AS is_holiday FROM ({PREPARE_READINGS}))
      WINDOW w AS ({READING_WINDOW_SPEC}))
"""

FILLED_FEATURE_TABLE = f"""(
SELECT reading_id, station_ref_id, energy_date, {format_each(FILLED + "::DOUBLE AS {0}", TABLE_COLUMNS)}
FROM ({BUILD_FEATURE_TABLE}) WINDOW w AS (PARTITION BY station_ref_id ORDER BY energy_date, reading_id))"""

PREPARE_TRAINING_TABLE = f"""
SELECT reading_id, station_ref_id, energy_date, {format_each(WINSORIZED, TABLE_COLUMNS)}
FROM (SELECT * REPLACE ({format_each("coalesce({0}, 0) AS {0}", TABLE_COLUMNS)})
      FROM {FILLED_FEATURE_TABLE} filled WHERE filled.total_active_power IS NOT NULL)
WINDOW s AS (PARTITION BY station_ref_id)
"""

RANK_FEATURES_BY_CORRELATION = f"""
WITH wide AS (SELECT *, {_LAGS}, {_ROLLING} FROM {CLEAN_READINGS} WINDOW w AS ({READING_WINDOW_SPEC})),
pairs AS (
    SELECT station_ref_id, feature, v + 0 * total_active_power AS x, total_active_power + 0 * v AS y
    FROM wide UNPIVOT INCLUDE NULLS (v FOR feature IN (temp, humidity, wind_speed, COLUMNS('^power_(lag|ma)')))),
scored AS (
    SELECT station_ref_id, feature, count(x) AS pairs,
           CASE WHEN stddev_samp(x) >= 1e-9 AND stddev_samp(y) >= 1e-9 THEN corr(x, y) END AS correlation
    FROM pairs GROUP BY ALL)
SELECT *, row_number() OVER (
    PARTITION BY station_ref_id ORDER BY round(abs(correlation), 6) DESC NULLS LAST, feature)::INT AS feature_rank
FROM scored
"""

MERGED_SERIES_FEATURES = f"""
WITH metered AS (
    SELECT station_ref_id, ts, avg(total_active_power) FILTER (isfinite(total_active_power)) AS m
    FROM meter_power GROUP BY ALL),
merged AS (
    SELECT station_ref_id, ts, {FINITE_NON_NEGATIVE.format("m")} AS total_active_power,
           {FINITE_NON_NEGATIVE.format("round(m + send_sum - use_sum, 6)")} AS not_use_power
    FROM metered JOIN {DEVICE_SUMS} USING (station_ref_id, ts))
SELECT *, {format_each("lag(total_active_power, {0}) OVER w AS power_lag{0}", (1, 96))},
       {format_per_target("avg({0}) OVER (w ROWS 95 PRECEDING) AS {1}_ma96")},
       CASE WHEN total_active_power IS NOT NULL
            THEN least(not_use_power / (total_active_power + 0.000001), 1) END AS power_ratio
FROM merged WINDOW w AS ({TIME_WINDOW_SPEC})
"""

REFRESH_FEATURES_INCREMENTALLY = f"""
SELECT station_ref_id, ts, total_active_power, power_lag1, power_lag96, power_lag7d, power_lag14d, power_ma96
FROM (SELECT *, {_LAGS}, {_ROLLING} FROM {UPDATED_TARGETS} WINDOW w AS ({TIME_WINDOW_SPEC}))
"""
