"""Sliding-window sample generation: each sample is a lookback window followed by a forecast window."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from loadloom.domain import STATION
from loadloom.functions.numbers import split_label, training_count
from loadloom.operators.groups import AnyGroups, join_group_stats, named
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO, with_global_running_totals
from loadloom.operators.series import BLOCK, Series, series_from_groups

# Feature selection samples this percentage of a station's rows; stations below the minimum use all rows.
SELECTION_PERCENT = 30
SELECTION_MIN_ROWS = 1000
SELECTION_SEED = 42

_PACKED_ROWS = 4096


def sample_count(past: int, future: int) -> Column:
    """Return the number of samples in each row's series at stride 1."""
    return F.expr(f"greatest({SERIES_LENGTH} - {past + future - 1}, 0)")


def build_sample_index(series: Series, past: int, future: int) -> DataFrame:
    """Return one row per sample with its time bounds and per-station chronological split label.

    ``overlaps_validation`` flags training samples whose forecast window overlaps that of a validation sample.
    """
    time_col = series.order[0]
    offsets = {
        "past_end": past - 1,
        "future_start": past,
        "future_end": past + future - 1,
    }

    def get_time_bounds(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lead(time_col, offset).over(window)
            for name, offset in offsets.items()
        }

    sample_no = F.col(ROW_NO)
    n_samples = sample_count(past, future)
    starts_df = series.windowed(
        get_time_bounds, after=offsets["future_end"]
    ).rows.where(sample_no <= n_samples)
    return starts_df.select(
        *series.keys,
        sample_no.alias("sample_no"),
        F.col(time_col).alias("past_start"),
        *offsets,
        split_label(sample_no, n_samples).alias("split"),
        (training_count(n_samples) - sample_no)
        .between(0, future - 2)
        .alias("overlaps_validation"),
    )


def build_window_samples(
    series: Series,
    columns: Mapping[str, str],
    past: int,
    future: int,
    stride: int = 1,
    fleet_offsets: DataFrame | None = None,
) -> DataFrame:
    """Build one sample every ``stride`` rows, with array columns ``past_<name>`` and ``future_<name>``.

    ``columns`` maps each value column to its output name. Blocks of a few thousand rows are collected into
    arrays once and the samples are sliced from them, which avoids shuffling the overlapping samples.

    If ``fleet_offsets`` (see :func:`compute_fleet_sample_offsets`) is given, a ``split`` column assigns the
    first 80% of the fleet's samples to training.
    """
    if stride < 1:
        raise ValueError("The stride must be at least 1")
    sample_length = past + future
    time_col = series.order[0]
    block_size = stride * max(_PACKED_ROWS // stride, 1)
    packed_df = (
        series.at_least(sample_length)
        .blocks(after=sample_length - 1, size=block_size)
        .groupBy(*series.keys, BLOCK)
        .agg(
            F.sort_array(F.collect_list(F.struct(ROW_NO, time_col, *columns))).alias(
                "packed"
            )
        )
        .where(F.size("packed") >= sample_length)
        .select(
            *series.keys, BLOCK, *(f"packed.{name}" for name in (time_col, *columns))
        )
    )
    sample_no = F.expr(f"({BLOCK} * {block_size} + start - 1) div {stride} + 1")
    output_cols = [
        sample_no.alias("sample_no"),
        F.expr(f"element_at({time_col}, start + {past - 1}) AS origin_ts"),
        *(
            F.expr(f"slice({column}, start, {past}) AS past_{name}")
            for column, name in columns.items()
        ),
        *(
            F.expr(f"slice({column}, start + {past}, {future}) AS future_{name}")
            for column, name in columns.items()
        ),
    ]
    if fleet_offsets is not None:
        packed_df = join_group_stats(packed_df, fleet_offsets, BLOCK)
        output_cols.append(
            split_label(
                F.col("samples_before") + sample_no, F.col("samples_total")
            ).alias("split")
        )
    start_positions = F.expr(
        f"explode(sequence(1, least({block_size}, size({time_col}) - {sample_length - 1}), {stride}))"
    )
    return packed_df.withColumn("start", start_positions).select(
        *series.keys, *output_cols
    )


def compute_fleet_sample_offsets(series: Series, past: int, future: int) -> DataFrame:
    """Return, per station, the cumulative sample count of all preceding stations and the fleet total."""
    counts_df = series.lengths.select(
        STATION, sample_count(past, future).alias("samples")
    )
    return with_global_running_totals(counts_df, [STATION], ["samples"]).select(
        STATION, "samples_before", "samples_total"
    )


def with_selection_split(
    stations: AnyGroups, row_id_col: str, seed: int = SELECTION_SEED
) -> AnyGroups:
    """Sample rows for feature selection and assign them a random 80/20 ``split``.

    The sample is 30% of each station's rows, or all rows below ``SELECTION_MIN_ROWS``; unsampled rows get a null
    ``split``. Rows are ranked by a hash of their id, so the sample has an exact size and is independent of input
    order and partitioning. ``draw_no`` is that rank, and ``sample_size`` is the number of rows sampled.
    """
    numbering_cols = [
        name for name in (ROW_NO, SERIES_LENGTH) if name in stations.small.columns
    ]
    backup_cols = {f"_{name}": F.col(name) for name in numbering_cols}
    hashed = stations.with_columns(
        {"draw": F.xxhash64(F.lit(seed), row_id_col), **backup_cols}
    )
    sample_size = F.expr(
        f"if({SERIES_LENGTH} < {SELECTION_MIN_ROWS}, {SERIES_LENGTH}, ({SERIES_LENGTH} * {SELECTION_PERCENT} + 50) div 100)"
    )
    split = F.when(
        F.col(ROW_NO) <= sample_size, split_label(F.col(ROW_NO), sample_size)
    )
    restored_cols = [
        F.col(f"_{name}" if name in numbering_cols else name).alias(name)
        for name in stations.small.columns
    ]
    labeled = series_from_groups(hashed, ["draw", row_id_col]).map(
        lambda df: df.select(
            *restored_cols,
            *named(
                {"draw_no": F.col(ROW_NO), "sample_size": sample_size, "split": split}
            ),
        )
    )
    return replace(stations, small=labeled.small, large=labeled.large)
