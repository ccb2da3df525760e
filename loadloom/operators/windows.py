"""Lags and rolling statistics of a series. Nulls count towards the window width but are excluded from statistics."""

from collections.abc import Mapping, Sequence
from itertools import groupby, product

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from loadloom.domain import STEPS_PER_DAY
from loadloom.operators.series import Series, WindowStep

# Partial aggregates per subwindow: non-null count, mean and sum of squared deviations (M2).
_MOMENTS = ("count", "mean", "squares")

# Widths of the subwindows that are merged into larger windows: one row, one hour, six hours and one day.
_SUBWINDOW_WIDTHS = (1, 4, 24, STEPS_PER_DAY)


def lag_name(prefix: str, offset: int) -> str:
    """Return the lag column name, e.g. ``power_lag4`` for four rows or ``power_lag7d`` for multiple whole days."""
    return (
        f"{prefix}_lag{offset // STEPS_PER_DAY}d"
        if offset > STEPS_PER_DAY and offset % STEPS_PER_DAY == 0
        else f"{prefix}_lag{offset}"
    )


def make_lag_step(prefixes: Mapping[str, str], distances: Sequence[int]) -> WindowStep:
    """Build a step that lags each column by each row offset. ``prefixes`` maps columns to output name prefixes."""
    return lambda window: {
        lag_name(prefix, offset): F.lag(column, offset).over(window)
        for column, prefix in prefixes.items()
        for offset in distances
    }


def rolling(prefixes: Mapping[str, str], widths: Sequence[int]) -> list[WindowStep]:
    """Build steps that add ``<prefix>_ma<width>`` and ``<prefix>_std<width>`` for each column in ``prefixes``.

    These are the mean and sample standard deviation over the current row and up to ``width - 1`` preceding rows.
    Spark recomputes a sliding frame at O(width) per row, so each window is instead merged from a few subwindows
    shared by all widths (Chan, Golub and LeVeque, 1983). Unlike differencing cumulative sums, this leaves no
    rounding error from outliers that have left the window, and constant values get a standard deviation of exactly 0.
    """
    row_moments = {
        column: (f"double({column} IS NOT NULL)", f"coalesce({column}, 0d)", "0d")
        for column in prefixes
    }
    steps = [_make_expr_step({_subwindow_name(1): _moments_struct_sql(row_moments)})]
    for _, level_widths in groupby(
        pooled_widths(widths), key=lambda width: split_window(width)[0]
    ):
        steps += _make_pooling_steps(
            list(prefixes), list(level_widths), find_pivots=len(steps) == 1
        )

    stat_exprs = {}
    for (column, prefix), width in product(prefixes.items(), widths):
        count, mean, m2 = _moment_fields(_subwindow_name(width), column)
        stat_exprs[f"{prefix}_ma{width}"] = f"if({count} > 0, {mean}, null)"
        stat_exprs[f"{prefix}_std{width}"] = (
            f"if({count} > 1, sqrt({m2} / ({count} - 1)), null)"
        )
    return [*steps, _make_expr_step(stat_exprs)]


def with_history(
    series: Series,
    prefixes: Mapping[str, str],
    distances: Sequence[int] = (),
    widths: Sequence[int] = (),
) -> Series:
    """Add lag columns (see :func:`make_lag_step`) and :func:`rolling` statistics."""
    steps = [
        *(rolling(prefixes, widths) if widths else ()),
        make_lag_step(prefixes, distances),
    ]
    return series.windowed(*steps, before=max((*distances, *widths)))


def pooled_widths(widths: Sequence[int]) -> list[int]:
    """Return the given widths and their subwindow widths in ascending order, excluding width 1."""
    return sorted(
        {
            *widths,
            *(sub_width for sub_width in _SUBWINDOW_WIDTHS if sub_width < max(widths)),
        }
        - {1}
    )


def split_window(width: int) -> list[tuple[int, int]]:
    """Split a window into ``(length, offset)`` subwindows, newest first, each ending ``offset`` rows back."""
    subwindows, offset = [], 0
    while offset < width:
        length = max(
            sub_width
            for sub_width in _SUBWINDOW_WIDTHS
            if sub_width < width and offset + sub_width <= width
        )
        subwindows.append((length, offset))
        offset += length
    return subwindows


def _make_pooling_steps(
    columns: Sequence[str], widths: Sequence[int], find_pivots: bool
) -> list[WindowStep]:
    """Build two steps: one to fetch the lagged subwindow moments and one to merge them.

    For numerical stability, means are shifted by a pivot, the latest non-null value. Every window with a non-null
    value contains the pivot, so the differences are bounded by the range of the window's values.
    """
    lagged_subwindows = sorted(
        {subwindow for width in widths for subwindow in split_window(width)[1:]}
    )

    def fetch_lagged_moments(window: WindowSpec) -> dict[str, Column]:
        empty_moments = _moments_struct_sql(
            dict.fromkeys(columns, ("0d",) * len(_MOMENTS))
        )
        exprs = {
            _subwindow_name(
                length, offset
            ): f"lag({_subwindow_name(length)}, {offset}, {empty_moments})"
            for length, offset in lagged_subwindows
        }
        if find_pivots:
            exprs |= {f"_pivot_{column}": f"last({column}, true)" for column in columns}
        return {name: F.expr(sql).over(window) for name, sql in exprs.items()}

    def merge_moments(column: str, width: int) -> tuple[str, str, str]:
        pivot = f"coalesce(_pivot_{column}, 0d)"
        moments = [
            _moment_fields(_subwindow_name(*subwindow), column)
            for subwindow in split_window(width)
        ]
        total_count = " + ".join(count for count, _, _ in moments)
        shifted_sum = " + ".join(
            f"{count} * ({mean} - {pivot})" for count, mean, _ in moments
        )
        shifted_sum_sq = " + ".join(
            f"{m2} + {count} * ({mean} - {pivot}) * ({mean} - {pivot})"
            for count, mean, m2 in moments
        )
        shifted_mean = f"({shifted_sum}) / greatest({total_count}, 1d)"
        return (
            total_count,
            f"{pivot} + {shifted_mean}",
            f"greatest({shifted_sum_sq} - {shifted_mean} * ({shifted_sum}), 0d)",
        )

    merged_exprs = {
        _subwindow_name(width): _moments_struct_sql(
            {column: merge_moments(column, width) for column in columns}
        )
        for width in widths
    }
    return [fetch_lagged_moments, _make_expr_step(merged_exprs)]


def _subwindow_name(length: int, offset: int = 0) -> str:
    return f"_run{length}_back{offset}"


def _moments_struct_sql(moments_by_column: Mapping[str, Sequence[str]]) -> str:
    """Build SQL for one struct holding all columns' ``_MOMENTS``. Spark copies a struct faster than separate fields."""
    fields = (
        f"{sql} AS {column}_{name}"
        for column, exprs in moments_by_column.items()
        for name, sql in zip(_MOMENTS, exprs)
    )
    return f"struct({', '.join(fields)})"


def _moment_fields(struct_col: str, column: str) -> list[str]:
    return [f"{struct_col}.{column}_{name}" for name in _MOMENTS]


def _make_expr_step(exprs: Mapping[str, str]) -> WindowStep:
    return lambda window: {name: F.expr(sql) for name, sql in exprs.items()}
