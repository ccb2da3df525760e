"""Forecast error metrics and training loss weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.domain import DAY_WEIGHTS, EPSILON, MAPE_FLOOR
from loadloom.functions.numbers import as_column


def percentage_error(predicted: Column | str, actual: Column | str) -> Column:
    """Return ``|predicted - actual| / actual``, or null where the actual load is at or below ``MAPE_FLOOR``."""
    predicted = as_column(predicted)
    actual = as_column(actual)
    return F.when(actual > MAPE_FLOOR, F.abs(predicted - actual) / actual)


def safe_percentage_error(predicted: Column | str, actual: Column | str) -> Column:
    """Return the absolute percentage error as a fraction, replacing an actual of 0 with ``EPSILON``."""
    predicted = as_column(predicted)
    actual = as_column(actual)
    nonzero_actual = F.when(actual == 0, EPSILON).otherwise(actual)
    return F.abs(predicted - nonzero_actual) / F.abs(nonzero_actual)


def root_mean_square(error: Column) -> Column:
    """Aggregate errors into their RMSE."""
    return F.sqrt(F.avg(error * error))


def day_weights(focus_days: Column | None = None) -> Column:
    """Return the seven horizon-day weights. Each occurrence of a day in ``focus_days`` doubles its weight."""
    weights = F.lit(list(DAY_WEIGHTS))
    if focus_days is None:
        return weights

    def upweight_focus_day(weight: Column, index: Column) -> Column:
        occurrences = F.array_size(F.filter(focus_days, lambda day: day == index + 1))
        return weight * F.pow(2.0, F.coalesce(occurrences, F.lit(0)))

    return F.transform(weights, upweight_focus_day)
