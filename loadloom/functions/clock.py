"""Time and calendar expressions on local timestamps, all independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.domain import STEPS_PER_DAY, STEP_MINUTES
from loadloom.functions.numbers import as_column, flag, floor_div, six_decimals

# The peak period, 08:30 to 17:30, in minutes after midnight.
PEAK_MINUTES = (510, 1050)
MONTH_BEGIN_DAYS = 3


def minute_of_day(ts: Column | str) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(ts) * 60 + F.minute(ts)


def step_of_day(ts: Column | str) -> Column:
    """Return the index of the timestamp's 15-minute interval within the day, from 0 to 95."""
    return floor_div(minute_of_day(ts), STEP_MINUTES).cast("int")


def add_steps(ts: Column | str, steps: Column | int) -> Column:
    """Add the given number of 15-minute steps to a timestamp."""
    return as_column(ts) + F.expr(f"INTERVAL {STEP_MINUTES} MINUTES") * steps


def start_of_day(ts: Column | str) -> Column:
    """Truncate a timestamp to midnight."""
    return F.to_date(ts).cast("timestamp_ntz")


def slot_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its 15-minute interval."""
    return add_steps(start_of_day(ts), step_of_day(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def format_iso_timestamp(ts: Column | str) -> Column:
    """A time as text like ``2024-03-04T06:30:00``.

    ``date_format`` would pass through the session's zone and move times that fall in a daylight-saving gap.
    """
    return F.replace(
        F.substring_index(as_column(ts).cast("string"), ".", 1), F.lit(" "), F.lit("T")
    )


def horizon_day(step: Column | str) -> Column:
    """Return the 1-based horizon day for a 1-based forecast step."""
    return F.ceil(as_column(step) / STEPS_PER_DAY).cast("int")


def step_labels(step: Column | str, ts: Column | str) -> dict[str, Column]:
    """Return the horizon day, hour and minute columns included with every published forecast step."""
    return {
        "day": horizon_day(step),
        "hour_of_day": F.hour(ts),
        "minute_of_hour": F.minute(ts),
    }


def is_weekday(ts: Column | str) -> Column:
    """Return true for Monday to Friday."""
    return F.weekday(ts) < 5


def is_peak(ts: Column | str) -> Column:
    """Return 1 within the peak period (bounds inclusive), otherwise 0."""
    return flag(minute_of_day(ts).between(*PEAK_MINUTES))


def time_of_day_angle(ts: Column | str) -> Column:
    """Convert the time of day to an angle in radians, at minute resolution."""
    return minute_of_day(ts) * (2 * math.pi / (24 * 60))


def encode_cyclic(name: str, angle: Column) -> dict[str, Column]:
    """Encode an angle as ``sin_<name>`` and ``cos_<name>``, rounded to six decimals."""
    return {
        f"sin_{name}": six_decimals(F.sin(angle)),
        f"cos_{name}": six_decimals(F.cos(angle)),
    }


def encode_cyclic_weekday(ts: Column | str) -> dict[str, Column]:
    """Return the sine/cosine encoding of the day of the week."""
    return encode_cyclic("wday", F.weekday(ts) * (2 * math.pi / 7))


def encode_cyclic_hour(ts: Column | str) -> dict[str, Column]:
    """Return the sine/cosine encoding of the hour of the day, ignoring minutes."""
    return encode_cyclic("hour", F.hour(ts) * (2 * math.pi / 24))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Return all features derived from the timestamp alone. Monday is weekday 0."""
    return {
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "weekday": F.weekday(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "is_peak": is_peak(ts),
        "is_month_begin": flag(F.dayofmonth(ts) <= MONTH_BEGIN_DAYS),
        "is_month_end": flag(F.to_date(ts) == F.last_day(ts)),
        **encode_cyclic("hour", time_of_day_angle(ts)),
        **encode_cyclic_weekday(ts),
    }
