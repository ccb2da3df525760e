"""Feature importance per station, from gradient-boosted regression trees (Friedman, 2001).

Spark ML trains one model per job, but each station needs its own ensemble and early stopping decision. If a station's
sample is too large for one task, it is split into blocks and Spark sums their histograms over shared bin edges.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadloom.domain import STATION, TARGETS
from loadloom.models.kernels import Record, power_of_two_scales
from loadloom.models.stations import AllReduce, alone
from loadloom.models.training_table import CleanedBlock, TrainingTable
from loadloom.operators.features import PREVIOUS_FEATURES, is_future_side
from loadloom.operators.groups import get_block_rows
from loadloom.operators.samples import SELECTION_SEED, with_selection_split
from loadloom.operators.series import BLOCK, Series

MAX_TREES = 500
PATIENCE = 50

_LEARNING_RATE = 0.4
_FEATURE_SHARE = 0.3
_DEPTH = 3
_BINS = 32
_MIN_LEAF_ROWS = 20

# Residuals are quantized to integers, with this many steps across the target's range. Their sums are then
# order-independent, so splits do not depend on how the sample is partitioned.
_RESOLUTION = 2**24


def feature_gains(
    series: Series, holidays: DataFrame, max_trees: int = MAX_TREES
) -> DataFrame:
    """Compute each candidate feature's ``gain`` in predicting the cleaned total load, given series of raw readings."""
    # Sample first, so that the sort it requires runs while the rows are still narrow.
    sampled = with_selection_split(series, "reading_id").with_columns(
        {
            "is_drawn": F.col("split").isNotNull(),
            "trains": F.col("split").eqNullSafe("train"),
        }
    )
    table = TrainingTable.of(sampled, holidays, "draw_no", "is_drawn", "trains")
    block_id = F.expr(f"(draw_no - 1) div {get_block_rows(holidays.sparkSession)}")
    blocks = table.series.branch(
        lambda df: df.withColumn(BLOCK, F.lit(0).cast("long")),
        lambda df: df.where("is_drawn").withColumn(BLOCK, block_id),
    )

    def fit_block(
        cleaned: CleanedBlock, block: Record, all_reduce: AllReduce
    ) -> Iterator[Record]:
        sample, (y_min, y_max) = cleaned.values[block["is_drawn"]], cleaned.bounds[:, 0]
        features = (sample / power_of_two_scales(cleaned.bounds)).T[len(TARGETS) :]
        y_range = y_max - y_min or 1.0
        target = (sample[:, 0] - y_min) / y_range
        train_mask = block["trains"][block["is_drawn"]]
        gains = compute_feature_gains(
            features, target, train_mask, max_trees, all_reduce
        )
        with np.errstate(over="ignore"):
            gains = np.nan_to_num(gains * y_range * y_range)
        if block[BLOCK] == 0:
            yield from (
                {"feature": name, "gain": gain}
                for name, gain in zip(cleaned.names, gains)
            )

    return table.map(blocks, fit_block, "feature string, gain double").drop(BLOCK)


def choose_features(gains: DataFrame, top_k: int) -> DataFrame:
    """Rank each station's features by gain and flag its model's encoder (past) and decoder (future) inputs."""
    ranked = gains.withColumn(
        "feature_rank",
        F.row_number().over(
            Window.partitionBy(STATION).orderBy(F.desc("gain"), "feature")
        ),
    )
    in_encoder = (F.col("feature_rank") <= top_k) | F.col("feature").isin(
        *PREVIOUS_FEATURES
    )
    return ranked.withColumns(
        {
            "in_encoder": in_encoder,
            "in_decoder": in_encoder & is_future_side(F.col("feature")),
        }
    )


def compute_feature_gains(
    features: np.ndarray,
    target: np.ndarray,
    trains: np.ndarray,
    max_trees: int = MAX_TREES,
    all_reduce: AllReduce = alone,
) -> np.ndarray:
    """Return each feature's squared error reduction, up to the tree with the lowest absolute validation error.

    ``trains`` is a boolean mask of the training rows. The remaining rows are used for validation.
    """
    train_first_order = np.argsort(~trains, kind="stable")
    bins, n_bins = _bin_by_quantile(features, trains, all_reduce)
    bins = np.ascontiguousarray(bins[:, train_first_order], np.uint8)
    residuals = np.rint(target * _RESOLUTION)[train_first_order]
    train_residuals, val_residuals = np.split(residuals, [trains.sum()])
    total, count = all_reduce(
        lambda: np.array([train_residuals.sum(), len(train_residuals)]), np.rint
    )
    residuals -= np.rint(total / count)

    rng = np.random.default_rng(SELECTION_SEED)
    gains = np.zeros(len(bins))
    best_gains = np.zeros(len(bins))
    best_error = np.inf
    stale_rounds = 0
    for _ in range(max_trees):
        candidates = np.sort(
            rng.permutation(len(bins))[: math.ceil(_FEATURE_SHARE * len(bins))]
        )
        # A single-bin feature cannot be split, but the tree needs at least one feature to compute its mean.
        splittable = candidates[n_bins[candidates] > 1]
        candidates = splittable if len(splittable) else candidates[:1]
        updates, tree_gains = _grow_tree(
            bins[candidates], n_bins[candidates], train_residuals, all_reduce
        )
        gains[candidates] += tree_gains
        residuals -= updates
        (error,), stale_rounds = (
            all_reduce(lambda: np.abs(val_residuals).sum(keepdims=True), np.rint),
            stale_rounds + 1,
        )
        if error < best_error:
            best_gains = gains.copy()
            best_error = error
            stale_rounds = 0
        if stale_rounds == PATIENCE:
            break
    return best_gains / _RESOLUTION**2


def _bin_by_quantile(
    features: np.ndarray, trains: np.ndarray, all_reduce: AllReduce
) -> tuple[np.ndarray, np.ndarray]:
    """Bin each feature by the quantiles of its training rows. Return the bin indices and each feature's bin count.

    Quantiles are found by radix selection, one hex digit at a time, from counts of the values below each candidate.
    Duplicate edges and edges that leave too few rows for a leaf on either side can never be splits, and are dropped.
    """
    bits = (
        (features + 0.0).astype(np.float32, order="C").view(np.int32).astype(np.int64)
    )
    keys = np.where(bits < 0, ~bits, bits + 2**31)
    sorted_keys, edges = np.sort(keys[:, trains]), np.zeros(
        (len(keys), _BINS - 1), np.int64
    )
    (count,) = all_reduce(lambda: trains.sum(keepdims=True), np.rint)
    ranks = np.arange(1, _BINS)[:, None] * count // _BINS

    def find_next_digits(candidates: np.ndarray) -> np.ndarray:
        return all_reduce(
            lambda: np.array(
                [np.searchsorted(*pair) for pair in zip(sorted_keys, candidates)]
            ),
            lambda counts_below: np.count_nonzero(
                np.rint(counts_below) <= ranks, axis=2
            ).astype(np.uint8),
        )

    for place_value in 16 ** np.arange(8)[::-1]:
        edges += place_value * find_next_digits(
            edges[:, :, None] + place_value * np.arange(1, 16)
        )
    n_left = all_reduce(
        lambda: np.array(
            [np.searchsorted(*pair, "right") for pair in zip(sorted_keys, edges)]
        ),
        np.rint,
    )
    can_split = (np.minimum(n_left, count - n_left) >= _MIN_LEAF_ROWS) & (
        np.diff(n_left, prepend=0) > 0
    )
    bins = [
        np.searchsorted(feature_edges[mask], values)
        for feature_edges, mask, values in zip(edges, can_split, keys)
    ]
    return np.array(bins), can_split.sum(axis=1) + 1


def _grow_tree(
    bins: np.ndarray, n_bins: np.ndarray, residuals: np.ndarray, all_reduce: AllReduce
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a tree level by level from histograms. Return each row's prediction update and each feature's gain.

    The first ``len(residuals)`` rows are the training rows. A histogram has one slot per bin, ordered by feature.
    Only the smaller sibling's histogram is built directly; the other is derived by subtracting it from the parent's.
    """
    (n_features, n_rows), ends = bins.shape, n_bins.cumsum()
    starts = ends - n_bins
    n_slots = int(ends[-1])
    row_indices = np.arange(n_rows)
    slots = np.add(bins[:, : len(residuals)].T, starts, order="C")
    find_splits = partial(_find_best_splits, ends)
    nodes, gains, level, hist_cache = np.zeros(n_rows, int), np.zeros(n_features), 0, {}

    def build_histograms(
        slots: np.ndarray, residuals: np.ndarray, groups: np.ndarray, n_groups: int
    ) -> np.ndarray:
        group_slots = slots + (groups * n_slots)[:, None] if n_groups > 1 else slots
        return _counts_and_sums(group_slots, residuals, n_groups * n_slots).reshape(
            2, n_groups, n_slots
        )

    def get_level_histograms() -> np.ndarray:
        train_nodes = nodes[: len(residuals)]
        if level - 1 not in hist_cache:
            return hist_cache.setdefault(
                level, build_histograms(slots, residuals, train_nodes, 2**level)
            )
        node_sizes = np.bincount(train_nodes, minlength=2**level)
        parents = train_nodes >> 1
        smaller = np.arange(0, 2**level, 2) + (node_sizes[1::2] < node_sizes[::2])
        (indices,) = (smaller[parents] == train_nodes).nonzero()
        smaller_hist = build_histograms(
            slots.take(indices, axis=0),
            residuals[indices],
            parents[indices],
            len(smaller),
        )
        level_hist = np.empty((2, 2**level, n_slots))
        level_hist[:, smaller], level_hist[:, smaller ^ 1] = (
            smaller_hist,
            hist_cache[level - 1] - smaller_hist,
        )
        return hist_cache.setdefault(level, level_hist)

    for level in range(_DEPTH):
        splits = all_reduce(get_level_histograms, find_splits)
        slot = splits[:, 0].astype(int)
        feature = ends.searchsorted(slot, "right")
        gains += np.bincount(feature, splits[:, 1], n_features)
        nodes = 2 * nodes + (
            bins.take((feature * n_rows)[nodes] + row_indices)
            > (slot - starts[feature])[nodes]
        )
    return np.rint(_LEARNING_RATE * splits[:, 2:].ravel())[nodes], gains


def _counts_and_sums(slots: np.ndarray, residuals: np.ndarray, size: int) -> np.ndarray:
    """Return the row count and the residual sum for each histogram slot.

    If both integers can be packed exactly into one double, a single pass computes them: each row adds its residual
    plus an offset larger than any possible sum.
    """
    flat_slots = slots.ravel()
    n_features = slots.shape[1]
    offset = 2.0 ** math.frexp(4 * np.abs(residuals).sum() + 1)[1]
    if offset * (len(residuals) + 1) > 2**53:
        return np.array(
            [
                np.bincount(flat_slots, weights, size)
                for weights in (None, residuals.repeat(n_features))
            ]
        )
    packed = np.bincount(flat_slots, (residuals + offset).repeat(n_features), size)
    counts = np.rint(packed * (1 / offset))
    return np.array([counts, packed - counts * offset])


def _find_best_splits(ends: np.ndarray, histograms: np.ndarray) -> np.ndarray:
    """Return each node's best split as its slot, gain, and left and right mean residuals.

    ``ends`` holds the exclusive end offset of each feature's slots.
    """
    stats = np.rint(histograms)
    count, total = totals = stats[:, :, : ends[0]].sum(axis=2, keepdims=True)
    # Each feature's slots sum to the node totals, so subtracting them resets the cumulative sums at each feature.
    stats[:, :, ends[:-1]] -= totals
    left_counts, left_sums = stats.cumsum(axis=2)
    right_counts = count - left_counts
    numerator = (left_sums * count - total * left_counts) ** 2 * (
        np.minimum(left_counts, right_counts) >= _MIN_LEAF_ROWS
    )
    gains = numerator / np.maximum(left_counts * right_counts * count, 1.0)
    splits = []
    for node, best_slot in enumerate(gains.argmax(axis=1).tolist()):
        # If no split has a positive gain, send all of the node's rows to the left child.
        index = node, best_slot if gains.item(node, best_slot) else int(ends[0]) - 1
        n_left = left_counts.item(index)
        n_right = right_counts.item(index)
        left_sum = left_sums.item(index)
        means = left_sum / max(n_left, 1), (total.item(node) - left_sum) / max(
            n_right, 1
        )
        splits.append((index[1], gains.item(index), *means))
    return np.array(splits)
