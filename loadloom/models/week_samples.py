"""Build training statistics and validation data for the week-ahead models from the cleaned table.

A sample is a lookback window (one week by default) followed by a forecast window; its *origin* is the last lookback
row. A sample starts at every row. Each station's first 80% are used for training and the rest for validation. The
overlapping samples are never materialized. Instead, each block of rows yields the sufficient statistics of its training
samples and a compact copy of the rows that its validation samples need.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.domain import STATION, TARGETS, Horizon
from loadloom.functions.numbers import training_count
from loadloom.models.kernels import (
    Record,
    pack_array,
    sum_arrays,
    power_of_two_scales,
    window_sums,
)
from loadloom.models.stations import AllReduce, estimate_median, build_histogram
from loadloom.models.training_table import (
    NUM_CALENDAR_CELLS,
    CleanedBlock,
    TrainingTable,
)
from loadloom.models.week_model import (
    MAX_CORRECTION,
    Sums,
    daily_ratios,
    origin_levels,
    smooth_shapes,
)
from loadloom.operators.groups import spread
from loadloom.operators.ranking import SERIES_LENGTH, ROW_NO
from loadloom.operators.samples import sample_count
from loadloom.operators.series import IS_OWN, Series
from loadloom.sources.workspace import materialize_and_clean_up

_ROBUST_PASSES = 5
_LEAST_REMAINDER = 1e-3

# Split validation samples into parts of this size so that large stations can be scored in parallel.
_SAMPLES_PER_PART = 2048

_TRAINING = {
    "data_points": "long",
    "names": "array<string>",
    "bounds": "array<double>",
    "sums": "array<double>",
}
PACKED_PART = ("inputs", "loads", "cells")
_VALIDATION = {"part": "long", **dict.fromkeys(PACKED_PART, "binary")}


@dataclass(frozen=True)
class WeekSamples:
    """``training`` has one row of statistics per trainable station; ``validation`` has one row per ``part`` to score.

    Most stations have a single part and are flagged ``is_whole``. That part is stored in the training row instead of
    in ``validation``, so it can be scored without a shuffle.
    """

    training: DataFrame
    validation: DataFrame
    horizon: Horizon

    def joined(self, stations_df: DataFrame, how: str = "inner") -> WeekSamples:
        """Join one row per station onto the training rows, to add settings or filter stations."""
        return replace(self, training=self.training.join(stations_df, STATION, how))

    def with_columns(self, columns: Mapping[str, Column]) -> WeekSamples:
        """Add columns to the training rows."""
        return replace(self, training=self.training.withColumns(dict(columns)))

    def without_whole(self) -> WeekSamples:
        """Keep only the stations whose scores must be aggregated across tasks."""
        return replace(self, training=self.training.where("NOT is_whole"))

    def parts(self) -> DataFrame:
        """Return every validation part together with its station's training row."""
        exploded_df = (
            self.without_whole()
            .training.withColumn("part", F.explode("parts"))
            .drop(*PACKED_PART)
        )
        joined_df = spread(self.validation, STATION, "part").join(
            exploded_df.hint("merge"), [STATION, "part"]
        )
        return (
            self.training.where("is_whole")
            .unionByName(joined_df.drop("part"))
            .drop("parts")
        )


def week_samples(
    series: Series, holidays: DataFrame, horizon: Horizon, purge: bool = False
) -> WeekSamples:
    """Clean raw readings, derive features and aggregate the samples of each trainable station.

    With ``purge``, exclude training samples whose forecast window overlaps that of a validation sample.
    """

    def summarize_blocks() -> DataFrame:
        table = TrainingTable.of(series.at_least(horizon.span + 1), holidays)
        split_row = training_count(
            sample_count(horizon.past_steps, horizon.future_steps)
        ) + (horizon.past_steps - 1)
        # Each robust pass needs another half lookback window on both sides, or a full one at the ends of a series.
        overlap = (_ROBUST_PASSES + 1) * horizon.past_steps // 2
        blocks = table.series.with_columns({"split": split_row}).whole_or_cut(
            overlap, overlap + horizon.future_steps
        )
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in (_TRAINING | _VALIDATION).items()
        )
        return table.map(
            blocks,
            partial(_summarize_block, horizon=horizon, purge=purge),
            f"{schema}, is_whole boolean",
        )

    summaries_df = materialize_and_clean_up(
        holidays.sparkSession, summarize_blocks, "week-samples"
    )
    whole_df = summaries_df.where("is_whole").select(STATION, *_TRAINING, *PACKED_PART)
    partial_df = summaries_df.where("NOT is_whole")
    aggregated_df = partial_df.groupBy(STATION).agg(
        *(F.first(name).alias(name) for name in ("data_points", "names", "bounds")),
        sum_arrays("sums").alias("sums"),
        F.collect_list("part").alias("parts"),
    )
    training_df = whole_df.withColumn("is_whole", F.lit(True)).unionByName(
        aggregated_df.withColumn("is_whole", F.lit(False)), allowMissingColumns=True
    )
    return WeekSamples(
        training_df,
        partial_df.dropna(subset="part").select(STATION, *_VALIDATION),
        horizon,
    )


def unpack_validation(
    part: Record, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize a validation row into per-origin features, loads (in units of ``scales``) and calendar cells.

    Loads and cells span from the first lookback row to the last forecast row.
    """
    inputs = np.frombuffer(part["inputs"], np.float32).reshape(-1, len(part["names"]))
    loads = np.frombuffer(part["loads"]).reshape(len(TARGETS), -1)
    return (
        inputs * scales[len(TARGETS) :],
        loads,
        np.frombuffer(part["cells"], np.int16),
    )


def _summarize_block(
    table: CleanedBlock, block: Record, agree: AllReduce, horizon: Horizon, purge: bool
) -> Iterator[Record]:
    row_no = block[ROW_NO]
    is_own = block[IS_OWN]
    cells = block["cell"]
    series_length = block[SERIES_LENGTH][0]
    split_row = block["split"][0]
    values = table.values / power_of_two_scales(table.bounds)

    n_train_rows = np.count_nonzero(
        row_no <= split_row + (1 if purge else horizon.future_steps)
    )
    n_train_rows = n_train_rows if is_own[:n_train_rows].any() else 0
    stats = Sums.over(table.names, table.bounds, horizon)
    _accumulate_training_stats(
        stats, values[:n_train_rows], cells[:n_train_rows], is_own[:n_train_rows], agree
    )
    summary = {
        "data_points": series_length,
        "names": table.names,
        "bounds": table.bounds.ravel(),
        "sums": stats.flat,
    }

    origins = np.flatnonzero(
        is_own & (row_no > split_row) & (row_no <= series_length - horizon.future_steps)
    )
    summary["is_whole"] = bool(
        0 < len(origins) <= _SAMPLES_PER_PART
        and np.count_nonzero(is_own) == series_length
    )
    if not len(origins):
        yield summary
    for start in range(0, len(origins), _SAMPLES_PER_PART):
        part_origins = origins[start : start + _SAMPLES_PER_PART]
        part_rows = slice(
            part_origins[0] - horizon.past_steps + 1,
            part_origins[-1] + horizon.future_steps + 1,
        )
        yield summary | {
            "sums": summary["sums"] * (start == 0),
            "part": row_no[part_origins[0]],
            "inputs": pack_array(values[part_origins, len(TARGETS) :], np.float32),
            "loads": pack_array(values[part_rows, : len(TARGETS)].T),
            "cells": pack_array(cells[part_rows], np.int16),
        }


def _accumulate_training_stats(
    sums: Sums,
    values: np.ndarray,
    cells: np.ndarray,
    is_own: np.ndarray,
    agree: AllReduce,
) -> None:
    """Accumulate cell sums over the rows this block owns, and normal equations over samples whose origin it owns."""
    past_steps = sums.horizon.past_steps
    future_steps = sums.horizon.future_steps
    loads = values[:, : len(TARGETS)].T.copy()
    sums.cells[:], weights, profiles = _fit_robust_profiles(
        loads, cells, is_own, past_steps, agree
    )
    origins = (
        past_steps
        - 1
        + np.flatnonzero(is_own[past_steps - 1 : max(len(cells) - future_steps, 0)])
    )
    if not len(origins):
        return
    relative_errors = []
    for load, weight, profile in zip(loads, weights, profiles):
        expected = origin_levels(load, profile, past_steps)[
            origins - past_steps + 1, None
        ]
        observed = daily_ratios(weight * load, weight * profile, future_steps)[
            origins + 1
        ]
        relative_errors.append(
            np.divide(
                observed - expected,
                expected,
                out=np.zeros_like(observed),
                where=expected > 0,
            )
        )
    design = np.vstack([np.ones(len(origins)), values[origins[0] : origins[-1] + 1].T])
    sums.gram[:] = design @ design.T
    sums.cross[:] = design @ np.clip(
        np.hstack(relative_errors), -MAX_CORRECTION, MAX_CORRECTION
    )


def _fit_robust_profiles(
    loads: np.ndarray,
    cells: np.ndarray,
    is_own: np.ndarray,
    width: int,
    agree: AllReduce,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the station's profiles. Return the block's cell sums and per-row weights and profile values for each target.

    Loads are normalized over a centered window of ``width`` rows. Iteratively reweighted least squares (IRLS) turns
    the squared loss into an absolute loss, which is robust to spikes and outages.
    """
    window_starts = np.clip(np.arange(len(cells)) - width // 2, 0, len(cells) - width)

    def sum_over_window(values: np.ndarray) -> np.ndarray:
        return np.array(
            [window_sums(target, width)[window_starts] for target in values]
        )

    def sum_by_cell(values: np.ndarray) -> list[np.ndarray]:
        return [
            np.bincount(cells[is_own], target[is_own], NUM_CALENDAR_CELLS)
            for target in values
        ]

    def run_irls_step(
        weights: np.ndarray, profiles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        levels = sum_over_window(weights * loads) / sum_over_window(weights * profiles)
        relative_loads = np.divide(loads, levels, out=profiles.copy(), where=levels > 0)
        cell_sums = np.array(
            [sum_by_cell(weights), sum_by_cell(weights * relative_loads)]
        )
        profiles = agree(lambda: cell_sums, smooth_shapes)[:, cells]
        residuals = np.abs(relative_loads - profiles)
        medians = agree(
            lambda: np.array([build_histogram(target[is_own]) for target in residuals]),
            _median_residuals,
        )
        return cell_sums, medians / np.maximum(residuals, medians), profiles

    state = None, np.ones_like(loads), np.ones_like(loads)
    for _ in range(_ROBUST_PASSES):
        state = run_irls_step(*state[1:])
    return state


def _median_residuals(counts: np.ndarray) -> np.ndarray:
    return np.array(
        [[max(estimate_median(histogram), _LEAST_REMAINDER)] for histogram in counts]
    )
