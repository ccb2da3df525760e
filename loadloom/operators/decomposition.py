"""Decompose both targets into ``<prefix>_trend``, weekly ``_seasonal`` and ``_resid`` using window functions."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadloom.domain import STEPS_PER_DAY, PREFIXES, STATION, TARGETS, STEPS_PER_WEEK
from loadloom.operators.quantiles import with_quantiles
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO
from loadloom.operators.series import Series
from loadloom.operators.windows import rolling

COMPONENTS = ("trend", "seasonal", "resid")
DECOMPOSITION_FEATURES = tuple(
    f"{prefix}_{component}" for prefix in PREFIXES.values() for component in COMPONENTS
)

# Separating seasonality from trend requires at least two full periods.
MIN_ROWS = 2 * STEPS_PER_WEEK

_EMPTY_ACCUMULATOR = "struct(0d AS sum, 0L AS count)"


def unpivot_targets(df: DataFrame) -> DataFrame:
    """Unpivot a decomposition into two rows per reading, one for each target."""
    target_structs = [
        f"struct('{target}' AS target, {target} AS observed, {', '.join(f'{prefix}_{c} AS {c}' for c in COMPONENTS)})"
        for target, prefix in PREFIXES.items()
    ]
    return df.selectExpr(
        "reading_id", STATION, f"inline(array({', '.join(target_structs)}))"
    )


def decompose_moving_average(series: Series) -> Series:
    """Apply classical decomposition with a centred weekly moving average and a fixed median seasonal profile.

    Missing target values must already be filled.
    """
    half_week = STEPS_PER_WEEK // 2
    trend_cols = [f"{prefix}_trend" for prefix in PREFIXES.values()]
    detrended_cols = {
        f"{prefix}_detrended": F.expr(f"{target} - {prefix}_trend")
        for target, prefix in PREFIXES.items()
    }

    def compute_centred_means(window: WindowSpec) -> dict[str, Column]:
        # Averaging the daily means of two weekly windows, offset by one row, gives both endpoints half weight.
        lead_offsets = [
            half_week - day_offset - shift
            for day_offset in range(0, STEPS_PER_WEEK, STEPS_PER_DAY)
            for shift in (0, 1)
        ]
        is_complete = F.expr(
            f"{ROW_NO} > {half_week} AND {SERIES_LENGTH} >= {MIN_ROWS}"
        )
        columns = {}
        for prefix in PREFIXES.values():
            first, *rest = (
                F.lead(f"{prefix}_ma{STEPS_PER_DAY}", offset).over(window)
                for offset in lead_offsets
            )
            columns[f"{prefix}_trend"] = F.when(
                is_complete, sum(rest, first) / len(lead_offsets)
            )
        return columns

    seasonal_offsets = {
        f"{prefix}_offset": F.expr(
            f"avg(if({ROW_NO} <= {STEPS_PER_WEEK}, {prefix}_detrended_quantiles[0], null))"
        )
        for prefix in PREFIXES.values()
    }
    seasonal_cols = {
        f"{p}_seasonal": F.expr(f"{p}_detrended_quantiles[0] - {p}_offset")
        for p in PREFIXES.values()
    }
    with_trend = (
        series.windowed(
            *rolling(PREFIXES, [STEPS_PER_DAY]),
            compute_centred_means,
            before=half_week,
            after=half_week,
        )
        .select(*TARGETS, *trend_cols)
        .stored()
        .fill(trend_cols)
        .with_columns(
            {**detrended_cols, "phase": F.expr(f"{ROW_NO} % {STEPS_PER_WEEK}")}
        )
        .stored()
    )
    with_medians = with_quantiles(
        with_trend, list(detrended_cols), [0.5], ROW_NO, within=["phase"]
    )
    return (
        with_medians.with_totals(seasonal_offsets, ROW_NO)
        .with_columns(seasonal_cols)
        .with_columns(_residual_columns())
    )


def running_sums(window: WindowSpec) -> dict[str, Column]:
    """Return the cumulative sums and counts required by :func:`trailing_parts`."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        f"_so_far_{target}": F.struct(
            F.sum(F.coalesce(target, F.lit(0.0))).over(cumulative_window).alias("sum"),
            F.count(target).over(cumulative_window).alias("count"),
        )
        for target in TARGETS
    }


def trailing_parts(window: WindowSpec) -> dict[str, Column]:
    """Decompose the targets over trailing windows, so no future values leak into forecast inputs.

    The trend is the trailing weekly mean. The seasonal component is the mean detrended load one and two weeks earlier.
    """
    columns = {}
    lags = (0, STEPS_PER_WEEK, 2 * STEPS_PER_WEEK)
    for target, prefix in PREFIXES.items():
        totals = [
            F.expr(f"lag(_so_far_{target}, {lag}, {_EMPTY_ACCUMULATOR})").over(window)
            for lag in (*lags, 3 * STEPS_PER_WEEK)
        ]
        # Casting to float drops the rounding error of long cumulative sums, so a constant load has a constant trend.
        trends = [
            F.try_divide(
                later["sum"] - earlier["sum"], later["count"] - earlier["count"]
            ).cast("float")
            for later, earlier in pairwise(totals)
        ]
        current, one_week_ago, two_weeks_ago = (
            F.lag(target, lag).over(window) - trend for lag, trend in zip(lags, trends)
        )
        seasonal = (one_week_ago + F.coalesce(two_weeks_ago, one_week_ago)) / 2
        component_values = trends[0].cast("double"), seasonal, current - seasonal
        columns |= {
            f"{prefix}_{component}": value
            for component, value in zip(COMPONENTS, component_values)
        }
    return columns


def _residual_columns() -> dict[str, Column]:
    return {
        f"{p}_resid": F.expr(f"{target} - {p}_trend - {p}_seasonal")
        for target, p in PREFIXES.items()
    }
