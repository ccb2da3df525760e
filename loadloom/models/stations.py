"""Per-station computations that give the same result whether a station fits in one task or is split into blocks.

A computation is written for a single block and gets station-wide values from an all-reduce callback,
``agree(sums, decide)``: the ``sums()`` of all blocks are added up, and each block receives ``decide(total)``.

A single-block station reduces locally. For other stations, each all-reduce takes one pass over their blocks: every
block reruns the computation with the earlier results up to the first pending reduction, and Spark aggregates the
partial sums.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.domain import STATION
from loadloom.models.kernels import (
    Record,
    map_adjacent_groups,
    map_groups,
    map_records,
    sum_arrays,
)
from loadloom.operators.groups import Groups, join_group_stats, kept_in_place
from loadloom.operators.ranking import ROW_NO
from loadloom.operators.series import BLOCK
from loadloom.sources.workspace import (
    materialize,
    materialize_and_clean_up,
    small_arrow_batches,
)

AllReduce = Callable[
    [Callable[[], np.ndarray], Callable[[np.ndarray], np.ndarray]], np.ndarray
]
BlockFunction = Callable[[Record, AllReduce], Iterable[Record]]

# Histogram bins are log-spaced from 2**-40 to 2**10, with this many bins per doubling.
_BINS_PER_OCTAVE = 16
_HISTOGRAM_BINS = 2 ** np.arange(-40, 10, 1 / _BINS_PER_OCTAVE)
MIN_MAGNITUDE = _HISTOGRAM_BINS[0]

_KEYS = [STATION, BLOCK]
_BLOCKS_PER_TASK = 4


def map_stations(
    stations: Groups,
    block_func: BlockFunction,
    schema: str,
    side_inputs: DataFrame | None = None,
) -> DataFrame:
    """Apply ``block_func`` to each block's rows, sorted by ``row_no``, prepending station and block to the output.

    Each small station must be a single block. ``side_inputs`` has one row per large station, joined to its blocks.
    """
    sorted_small = stations.small.sortWithinPartitions(STATION)
    small_results = map_adjacent_groups(
        sorted_small, _KEYS, ROW_NO, lambda block: block_func(block, alone), schema
    )
    if stations.large is None:
        return small_results
    blocks = map_groups(
        stations.large,
        _KEYS,
        ROW_NO,
        lambda block: [{"rows": pickle.dumps(block)}],
        "rows binary",
    )
    blocks = (
        blocks if side_inputs is None else join_group_stats(blocks, side_inputs, BLOCK)
    )
    with small_arrow_batches(blocks.sparkSession):
        large_results = materialize_and_clean_up(
            blocks.sparkSession,
            lambda: _run_multipass(blocks, block_func, schema),
            "agreed",
        )
    return small_results.unionByName(large_results)


def alone(
    sums: Callable[[], np.ndarray], decide: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run the all-reduce locally for a single-block station."""
    return decide(sums())


def build_histogram(magnitudes: np.ndarray) -> np.ndarray:
    """Build a histogram of non-negative values that can be summed across blocks, splitting each between its two nearest bins."""
    bin_positions = (
        np.log2(magnitudes.clip(MIN_MAGNITUDE, _HISTOGRAM_BINS[-2]) / MIN_MAGNITUDE)
        * _BINS_PER_OCTAVE
    )
    lower_bins = bin_positions.astype(int)
    fractions = bin_positions - lower_bins
    return np.bincount(lower_bins, 1 - fractions, len(_HISTOGRAM_BINS)) + np.bincount(
        lower_bins + 1, fractions, len(_HISTOGRAM_BINS)
    )


def estimate_median(counts: np.ndarray) -> float:
    """Estimate the median from :func:`build_histogram` counts, to within a few percent."""
    nonempty_bins = np.flatnonzero(counts)
    return float(
        np.interp(
            counts.sum() / 2,
            (np.cumsum(counts) - counts / 2)[nonempty_bins],
            _HISTOGRAM_BINS[nonempty_bins],
        )
    )


class _PendingReduction(Exception):
    """Raised to end a block's pass. Carries its partial sums for the first pending reduction."""


class _ReplayReducer:
    """Replays the reduction results of earlier passes, then computes the next one from the last pass's total."""

    def __init__(self, state: Record):
        self.decisions, self.shape = (
            pickle.loads(state["decisions"]) if state["decisions"] else ([], None)
        )
        self.total, self.asked = state["total"], 0

    def __call__(
        self, sums: Callable[[], np.ndarray], decide: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        if self.asked == len(self.decisions):
            if self.shape is None:
                raise _PendingReduction(np.asarray(sums(), float))
            self.decisions.append(decide(self.total.reshape(self.shape)))
            self.shape = None
        self.asked += 1
        return self.decisions[self.asked - 1]


def _run_multipass(
    blocks: DataFrame, block_func: BlockFunction, schema: str
) -> DataFrame:
    def run_block(record: Record, agree: AllReduce) -> Iterable[Record]:
        return block_func(record | pickle.loads(record["rows"]), agree)

    def run_pass(record: Record) -> Iterator[Record]:
        reducer = _ReplayReducer(record)
        try:
            next(iter(run_block(record, reducer)), None)
        except _PendingReduction as pending:
            (sums,) = pending.args
            yield {
                "decisions": pickle.dumps((reducer.decisions, sums.shape)),
                "total": sums.ravel(),
                "is_open": True,
            }
        else:
            yield {
                "decisions": pickle.dumps((reducer.decisions, None)),
                "total": [0.0],
                "is_open": False,
            }

    def run_final_pass(record: Record) -> Iterable[Record]:
        return run_block(
            record, _ReplayReducer(record) if record["decisions"] else alone
        )

    with kept_in_place(blocks, *_KEYS, per_task=_BLOCKS_PER_TASK) as cached:

        def join_to_blocks(states: DataFrame) -> DataFrame:
            block_states = states.withColumn(
                BLOCK, F.expr("explode(sequence(0L, last_block))")
            )
            return cached.join(block_states.hint("shuffle_hash"), _KEYS)

        states = cached.groupBy(STATION).agg(F.max(BLOCK).alias("last_block"))
        states = states.selectExpr(
            "*",
            "binary(null) AS decisions",
            "last_block > 0 AS is_open",
            "array(0d) AS total",
        )
        while not states.where("is_open").isEmpty():
            state_schema = "decisions binary, total array<double>, is_open boolean"
            partial_states = map_records(
                join_to_blocks(states.where("is_open")),
                run_pass,
                state_schema,
                [STATION, "last_block"],
            )
            station_cols = (
                F.first(name).alias(name)
                for name in ("last_block", "decisions", "is_open")
            )
            updated_states = partial_states.groupBy(STATION).agg(
                *station_cols, sum_arrays("total").alias("total")
            )
            states = materialize(
                updated_states.unionByName(states.where("NOT is_open")), "decisions"
            )
        return map_records(join_to_blocks(states), run_final_pass, schema, _KEYS)
