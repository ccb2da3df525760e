"""Impute missing values and clip outliers using per-station statistics."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.domain import STATION
from loadloom.functions.numbers import clip, finite
from loadloom.operators.groups import (
    Groups,
    join_group_stats,
    split_by_group_size,
    named,
)
from loadloom.operators.quantiles import (
    compute_order_statistics,
    quantile,
    quantile_after_median_fill,
    pivot_measures,
)
from loadloom.operators.readings import nullify_non_finite

WINSOR_QUANTILES = (0.001, 0.999)
OVERFLOW_QUANTILES = (0.01, 0.99)
SIGMAS = 3


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in columns))


def impute_median(df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
    """Replace null and non-finite values with the station median (0 if none) and count them in ``imputed_values``."""
    df = nullify_non_finite(df, columns)
    medians = compute_order_statistics(
        split_by_group_size(df), columns, {"median": quantile(0.5)}
    )
    imputed_cols = {
        name: F.expr(f"coalesce({name}, {name}_median, 0d)") for name in columns
    }
    joined = join_group_stats(df, pivot_measures(medians, columns), row_id)
    return joined.withColumns(
        {**imputed_cols, "imputed_values": null_count(columns)}
    ).select(*df.columns, "imputed_values")


def replace_infinities(df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
    """Replace infinities with the station's 1% or 99% quantile and count them in ``replaced_values``."""
    lower, upper = map(quantile, OVERFLOW_QUANTILES)
    bounds = compute_order_statistics(
        split_by_group_size(nullify_non_finite(df, columns)),
        columns,
        {"low": lower, "high": upper},
    )
    replaced_cols = {
        name: F.when(F.col(name) == math.inf, F.col(f"{name}_high"))
        .when(F.col(name) == -math.inf, F.col(f"{name}_low"))
        .otherwise(finite(name))
        for name in columns
    }
    infinity_count = F.expr(
        " + ".join(f"int(abs({name}) <=> double('inf'))" for name in columns)
    )
    joined = join_group_stats(df, pivot_measures(bounds, columns), row_id)
    return joined.withColumns(
        {**replaced_cols, "replaced_values": infinity_count}
    ).select(*df.columns, "replaced_values")


def winsor_limits(groups: Groups, columns: Sequence[str]) -> DataFrame:
    """Compute the median, and the 0.1% and 99.9% quantiles after median imputation, per station and measure.

    All three are 0 for an all-null column. The input must not contain non-finite values.
    """
    lower, upper = map(quantile_after_median_fill, WINSOR_QUANTILES)
    positions = {
        "lower_bound": lower,
        "median_value": quantile(0.5),
        "upper_bound": upper,
    }
    return compute_order_statistics(groups, columns, positions).fillna(
        0.0, list(positions)
    )


def winsorize(
    df: DataFrame, limits: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Fill nulls with the median and clip to the bounds, both from :func:`winsor_limits`."""
    clipped_cols = {
        name: F.expr(
            f"least(greatest(coalesce({name}, {name}_median_value), {name}_lower_bound), {name}_upper_bound)"
        )
        for name in columns
    }
    return (
        join_group_stats(df, pivot_measures(limits, columns), row_id)
        .withColumns(clipped_cols)
        .select(*df.columns)
    )


def sigma_statistics(column: str) -> dict[str, Column]:
    """Return the per-station aggregate expressions required by :func:`clip_to_sigma_bounds`."""
    return {
        "center": F.avg(column),
        "deviation": F.stddev_samp(column),
        "lowest": F.min(column),
        "highest": F.max(column),
    }


def clip_to_sigma_bounds(column: str) -> Column:
    """Clip a column to within three sample standard deviations of the mean. Constant columns are unchanged."""
    margin_sql = f"if(highest > lowest, {SIGMAS} * deviation, null)"
    return clip(
        column, F.expr(f"center - {margin_sql}"), F.expr(f"center + {margin_sql}")
    )


def with_sigma_clipping(
    df: DataFrame, input_col: str, output_col: str, row_id: str
) -> DataFrame:
    """Set ``output_col`` to ``input_col`` clipped to within three sample standard deviations of the station mean."""
    statistics = sigma_statistics(input_col)
    joined = join_group_stats(df, df.groupBy(STATION).agg(*named(statistics)), row_id)
    return joined.withColumn(output_col, clip_to_sigma_bounds(input_col)).drop(
        *statistics
    )
