"""Pieces of DuckDB SQL that several restated queries have in common."""

from collections.abc import Iterable

from loadloom.domain import MEASURES, PREFIXES, TARGETS

READING_WINDOW_SPEC = "PARTITION BY station_ref_id ORDER BY ts, reading_id"
TIME_WINDOW_SPEC = "PARTITION BY station_ref_id ORDER BY ts"
KEYS_NOT_NULL = "station_ref_id IS NOT NULL AND ts IS NOT NULL"

FINITE_OR_NULL = "CASE WHEN isfinite({0}) THEN {0} END"
FINITE_NON_NEGATIVE = "CASE WHEN isfinite({0}) THEN greatest({0}, 0) END"
FILLED = """coalesce(
    last_value({0} IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
    first_value({0} IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""
IS_HOLIDAY = "(({0})::DATE IN (SELECT holiday_date FROM holiday_calendar))::INT"
IS_PEAK = "(hour(ts) * 60 + minute(ts) BETWEEN 510 AND 1050)::INT"
DECIMAL = """CASE WHEN regexp_full_match({0}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"""


def format_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """The template filled in with each value, or tuple of values, in turn."""
    return separator.join(
        template.format(*(value if isinstance(value, tuple) else (value,)))
        for value in values
    )


def format_per_target(template: str, values: Iterable = (None,)) -> str:
    """The template for each target ``{0}``, its prefix ``{1}`` and each value ``{2}``."""
    return format_each(
        template,
        (
            (target, prefix, value)
            for target, prefix in PREFIXES.items()
            for value in values
        ),
    )


FINITE_READINGS = f"(SELECT * REPLACE ({format_each(FINITE_OR_NULL + ' AS {0}', MEASURES)}) FROM station_readings)"
CLEAN_READINGS = f"(SELECT * REPLACE ({format_each(FINITE_NON_NEGATIVE + ' AS {0}', TARGETS)}) FROM {FINITE_READINGS})"

FILLED_TARGETS = f"""(
SELECT reading_id, station_ref_id, ts, {format_each(FILLED + " AS {0}", TARGETS)},
       row_number() OVER w AS row_no, count(*) OVER (PARTITION BY station_ref_id) AS n
FROM {CLEAN_READINGS} WINDOW w AS ({READING_WINDOW_SPEC}))"""

CURRENT_READINGS = f"""(
SELECT * FROM {CLEAN_READINGS}
QUALIFY row_number() OVER (PARTITION BY station_ref_id, ts ORDER BY reading_id DESC) = 1)"""

CURRENT_UPDATES = f"""(
SELECT * REPLACE ({format_each(FINITE_NON_NEGATIVE + " AS {0}", TARGETS)}) FROM reading_updates WHERE {KEYS_NOT_NULL}
QUALIFY row_number() OVER (PARTITION BY station_ref_id, ts ORDER BY update_id DESC) = 1)"""

UPDATED_TARGETS = f"""(
SELECT station_ref_id, ts, total_active_power, not_use_power FROM {CURRENT_UPDATES}
UNION ALL
SELECT station_ref_id, ts, total_active_power, not_use_power
FROM {CURRENT_READINGS} ANTI JOIN reading_updates USING (station_ref_id, ts))"""

FORECAST_STEPS = """(
SELECT forecast_id, station_ref_id, model_id, step::INT AS step, origin_ts + INTERVAL 15 MINUTES * step AS ts,
       ceil(step / 96)::INT AS horizon_day, element.total_active_power, element.not_use_power
FROM (SELECT * EXCLUDE (predictions), unnest(predictions) AS element, generate_subscripts(predictions, 1) AS step
      FROM past_forecasts))"""

LATEST_MODELS = """(
SELECT *, count(*) OVER (PARTITION BY station_ref_id) AS versions FROM saved_models
QUALIFY row_number() OVER (PARTITION BY station_ref_id ORDER BY saved_at DESC, model_id DESC) = 1)"""
