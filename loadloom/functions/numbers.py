"""Null-preserving arithmetic. NaN and infinities are converted to null, the only missing-value marker."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.domain import EPSILON

# At this magnitude, the spacing between adjacent doubles reaches about 1e-6.
ROUNDING_LIMIT = 2.0**32


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite, preserving null. Relies on Spark ordering NaN above infinity."""
    return F.abs(as_column(value)) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def clean_power(value: Column | str) -> Column:
    """Clean a power value for model input: non-finite values become null and negatives are clipped to 0."""
    return F.when(is_finite(value), F.greatest(value, F.lit(0.0)))


def clip(value: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Clip a value to a range. Null values are preserved and null bounds are ignored."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def six_decimals(value: Column | str) -> Column:
    """Round to six decimals, half away from zero. Spark's ``round`` is several times slower as it converts via strings."""
    value = as_column(value)
    millionths = (value * 1e6 + F.signum(value) * 0.5).cast("long")
    return F.when(F.abs(value) < ROUNDING_LIMIT, millionths / 1e6).otherwise(value)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", as_column(value) - F.pmod(value, F.lit(divisor)), F.lit(divisor)
    )


def training_count(n_samples: Column | str) -> Column:
    """Return the training split size: 80% of the samples, rounded down. The rest are used for validation."""
    return floor_div(as_column(n_samples) * 4, 5)


def split_label(position: Column, n_samples: Column) -> Column:
    """Return 'train' or 'validation' for the sample at a 1-based position."""
    return F.when(position <= training_count(n_samples), "train").otherwise(
        "validation"
    )


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def share(part: Column | str, total: Column | str) -> Column:
    """Return the ratio of two non-negative loads, clipped to [0, 1]."""
    return clip(as_column(part) / (as_column(total) + EPSILON), 0.0, 1.0)


def scale_divisor(std: Column) -> Column:
    """Return the divisor for standard scaling: the standard deviation, or 1 for a constant column."""
    return F.when(std == 0, 1.0).otherwise(std)


def standardize(value: Column | str, mean: Column, std: Column) -> Column:
    """Return the z-score ``(value - mean) / std``, or null unless all three inputs are finite."""
    return (finite(value) - finite(mean)) / scale_divisor(finite(std))


def unstandardize(scaled: Column | str, mean: Column, std: Column) -> Column:
    """Invert :func:`standardize`."""
    return as_column(scaled) * scale_divisor(std) + mean


def interpolate(low: Column, high: Column, position: Column) -> Column:
    """Linearly interpolate between two adjacent values using the fractional part of ``position``."""
    return low + (high - low) * (position - F.floor(position))


def interpolate_at(sorted_values: Column | str, position: Column) -> Column:
    """Linearly interpolate a sorted array at a fractional, 0-based position. Return null for an empty array."""
    index = position.cast("int")
    low = F.get(sorted_values, index)
    return low + F.coalesce(F.get(sorted_values, index + 1) - low, F.lit(0.0)) * (
        position - index
    )
