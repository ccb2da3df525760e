"""Ordered series of any length, used for lags, rolling windows, null filling and sample generation.

Lags and windows are row-based, not time-based. A small series is shuffled once and all its windows reuse the
same sort. A large series gets distributed row numbers and is split into blocks. Each block includes the overlap
rows its windows need from adjacent blocks, so the result matches that of the unsplit series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadloom.domain import STATION
from loadloom.functions.numbers import floor_div
from loadloom.operators.groups import (
    Groups,
    get_block_rows,
    split_by_group_size,
    named,
    spread,
)
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO, with_row_numbers

BLOCK = "block"
IS_OWN = "is_own"

WindowStep = Callable[[WindowSpec], Mapping[str, Column]]

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Series(Groups):
    """Ordered groups with a 1-based ``row_no`` column and a ``series_length`` column."""

    order: tuple[str, ...]

    @property
    def lengths(self) -> DataFrame:
        """One row per series, with its keys and its length."""
        return self.rows.where(f"{ROW_NO} = {SERIES_LENGTH}").select(
            *self.keys, SERIES_LENGTH
        )

    def select(self, *columns: Column | str) -> Series:
        """Select the given columns in addition to the key, order and numbering columns."""
        return self.map(
            lambda df: df.select(
                *self.keys, *self.order, ROW_NO, SERIES_LENGTH, *columns
            )
        )

    def at_least(self, min_length: int) -> Series:
        """Filter to series with at least ``min_length`` rows."""
        return self.where(F.col(SERIES_LENGTH) >= min_length)

    def tail(self, n_rows: int) -> Series:
        """Keep the last ``n_rows`` of each series without renumbering. Each tail must fit in a single task."""
        return self.where(F.col(ROW_NO) > F.col(SERIES_LENGTH) - n_rows).all_small()

    def without_last(self, n_rows: int) -> Series:
        """Drop the last ``n_rows`` of each series and update its length."""
        truncated = self.with_columns(
            {SERIES_LENGTH: F.expr(f"{SERIES_LENGTH} - {n_rows}")}
        )
        return truncated.where(F.expr(f"{ROW_NO} <= {SERIES_LENGTH}"))

    def starting_at(self, start_row_col: str) -> Series:
        """Drop rows before the row number in ``start_row_col`` (all rows if it is null) and renumber from 1."""
        renumbered_cols = {
            name: F.expr(f"{name} - {start_row_col} + 1")
            for name in (ROW_NO, SERIES_LENGTH)
        }
        return self.map(
            lambda df: df.where(f"{ROW_NO} >= {start_row_col}")
            .withColumns(renumbered_cols)
            .drop(start_row_col)
        )

    def presorted(self) -> Series:
        """Sort the small series within partitions so downstream aggregations and windows can reuse the sort."""
        return self.branch(
            lambda df: df.sortWithinPartitions(*self.keys, *self.order), lambda df: df
        )

    def windowed(self, *steps: WindowStep, before: int = 0, after: int = 0) -> Series:
        """Add window columns; each step may reference columns added by earlier steps.

        ``before`` and ``after`` are the combined lookback and lookahead of all steps, in rows. Added columns
        whose names start with an underscore are temporary and are dropped at the end.
        """

        def apply_steps(df: DataFrame, window: WindowSpec) -> DataFrame:
            temp_cols = []
            for step in steps:
                columns = dict(step(window))
                df = df.withColumns(columns)
                temp_cols += [name for name in columns if name.startswith("_")]
            return df.drop(*temp_cols)

        def apply_by_block(df: DataFrame) -> DataFrame:
            blocks_df = spread(_split_into_blocks(df, before, after), *self.keys, BLOCK)
            return (
                apply_steps(blocks_df, self._block_window)
                .where(IS_OWN)
                .drop(BLOCK, IS_OWN)
            )

        return self.branch(
            lambda df: apply_steps(df, self._series_window), apply_by_block
        )

    def blocks(
        self, before: int = 0, after: int = 0, size: int | None = None
    ) -> DataFrame:
        """Split the rows into blocks of bounded size, with overlap rows copied from adjacent blocks.

        ``block`` is the 0-based block index within a series; ``is_own`` is false for overlap rows.
        """
        return _split_into_blocks(self.rows, before, after, size)

    def whole_or_cut(self, before: int = 0, after: int = 0) -> Series:
        """Split large series as in :meth:`blocks`; keep each small series as a single block with index 0."""
        single_block_cols = {BLOCK: F.lit(0).cast("long"), IS_OWN: F.lit(True)}
        return self.branch(
            lambda df: df.withColumns(single_block_cols),
            lambda df: _split_into_blocks(df, before, after),
        )

    def fill(self, columns: Sequence[str], backward: bool = True) -> Series:
        """Forward-fill nulls and, if ``backward``, backfill leading nulls with the first non-null value."""

        def forward_fill(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(*_CUMULATIVE_FRAME)
            return {name: F.expr(f"last({name}, true)").over(frame) for name in columns}

        def fill_by_series(df: DataFrame) -> DataFrame:
            filled_cols = forward_fill(self._series_window)
            if backward:
                frame = self._series_window.rowsBetween(*_UNBOUNDED_FRAME)
                for name in columns:
                    filled_cols[name] = F.coalesce(
                        filled_cols[name], F.expr(f"first({name}, true)").over(frame)
                    )
            return df.withColumns(filled_cols)

        def fill_by_block(df: DataFrame) -> DataFrame:
            preceding_blocks = self._across_blocks(_PRECEDING_FRAME)
            all_blocks = self._across_blocks(_UNBOUNDED_FRAME)
            carry_cols = {}
            for name in columns:
                non_null_row_no = f"if({name} IS NULL, null, {ROW_NO})"
                fallbacks = [
                    F.last(F.expr(f"max_by({name}, {non_null_row_no})"), True).over(
                        preceding_blocks
                    )
                ]
                if backward:
                    fallbacks.append(
                        F.first(
                            F.expr(f"min_by({name}, {non_null_row_no})"), True
                        ).over(all_blocks)
                    )
                carry_cols[f"carried_{name}"] = F.coalesce(*fallbacks)
            block_filled_cols = forward_fill(self._block_window)
            filled_cols = {
                name: F.coalesce(block_filled_cols[name], f"carried_{name}")
                for name in columns
            }
            return (
                self._carry(df, carry_cols).withColumns(filled_cols).select(*df.columns)
            )

        return self.branch(fill_by_series, fill_by_block)

    def with_running_max(self, input_col: str, output_col: str) -> Series:
        """Add the running maximum of ``input_col``, including the current row, as ``output_col``."""

        def running_max(window: WindowSpec) -> Column:
            return F.max(input_col).over(window.rowsBetween(*_CUMULATIVE_FRAME))

        def apply_by_block(df: DataFrame) -> DataFrame:
            blocks_df = self._carry(
                df,
                {
                    output_col: F.max(F.max(input_col)).over(
                        self._across_blocks(_PRECEDING_FRAME)
                    )
                },
            )
            return blocks_df.withColumn(
                output_col, F.greatest(output_col, running_max(self._block_window))
            ).drop(BLOCK)

        return self.branch(
            lambda df: df.withColumn(output_col, running_max(self._series_window)),
            apply_by_block,
        )

    @property
    def _series_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def _block_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK).orderBy(ROW_NO)

    def _across_blocks(self, frame: tuple[int, int]) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK).rowsBetween(*frame)

    def _carry(self, df: DataFrame, carry_cols: Mapping[str, Column]) -> DataFrame:
        """Propagate values across blocks. ``carry_cols`` holds window expressions over per-block aggregates."""
        blocks_df = df.withColumn(
            BLOCK, floor_div(F.col(ROW_NO) - 1, _block_size(df, 0))
        )
        return blocks_df.join(
            blocks_df.groupBy(*self.keys, BLOCK).agg(*named(carry_cols)),
            [*self.keys, BLOCK],
        )


def build_series(
    df: DataFrame, order_cols: Sequence[str], sized_by: DataFrame | None = None
) -> Series:
    """Build one series per station, sorted by ``order_cols``, which must have no ties within a station.

    Triggers the count in ``split_by_group_size``.
    """
    return series_from_groups(split_by_group_size(df, sized_by), order_cols)


def combine_steps(*steps: WindowStep) -> WindowStep:
    """Combine independent steps into one so they are evaluated in a single pass."""
    return lambda window: {
        name: column for step in steps for name, column in step(window).items()
    }


def first_non_null_row(column: str) -> Column:
    """Return an aggregate expression for the first row number where ``column`` is not null."""
    return F.expr(f"min(if({column} IS NULL, null, {ROW_NO}))")


def series_from_numbered_rows(df: DataFrame, order_cols: Sequence[str]) -> Series:
    """Wrap stored, already numbered rows as series without counting or sorting. All are treated as large."""
    return Series((STATION,), df.limit(0), df, tuple(order_cols))


def series_from_groups(groups: Groups, order_cols: Sequence[str]) -> Series:
    """Add row numbers and series lengths to groups already split by size, replacing any existing numbering."""
    window = Window.partitionBy(*groups.keys).orderBy(*order_cols)
    numbering_cols = {
        ROW_NO: F.row_number().over(window).cast("long"),
        SERIES_LENGTH: F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)),
    }
    numbered = groups.branch(
        lambda df: spread(df, *groups.keys, n_rows=groups.n_rows).withColumns(
            numbering_cols
        ),
        lambda df: with_row_numbers(
            df.drop(ROW_NO, SERIES_LENGTH), groups.keys, order_cols
        ),
    )
    return Series(
        groups.keys,
        numbered.small,
        numbered.large,
        tuple(order_cols),
        n_rows=groups.n_rows,
    )


def _block_size(df: DataFrame, overlap_rows: int) -> int:
    """Choose a block size small enough to balance tasks but large relative to the overlap."""
    max_rows = get_block_rows(df.sparkSession)
    return min(max_rows, max(max_rows // 8, 6 * overlap_rows, 1))


def _split_into_blocks(
    df: DataFrame, before: int, after: int, size: int | None = None
) -> DataFrame:
    size = size or _block_size(df, before + after)
    first_block = f"greatest({ROW_NO} - 1 - {after}, 0) div {size}"
    last_block = f"(least({ROW_NO} + {before}, {SERIES_LENGTH}) - 1) div {size}"
    exploded_df = df.withColumn(
        BLOCK, F.expr(f"explode(sequence({first_block}, {last_block}))")
    )
    return exploded_df.withColumn(
        IS_OWN, F.expr(f"{BLOCK} = ({ROW_NO} - 1) div {size}")
    )
