"""T-occurrence search over weighted inverted lists with DivideSkip (Li, Lu and Lu, ICDE 2008)."""

from heapq import heapify, heappop, heappush

import numpy as np

from loadloom.llm.arrays import concat_ranges

# Vectorization batch sizes: consecutive set ids counted per merge step, and (list, set) pairs tested per probe.
_SETS_PER_RANGE = 128
_PROBE_BUDGET = 8192

_EMPTY_IDS = np.zeros(0, np.int64)


def divide_skip(
    postings: np.ndarray,
    list_ids: np.ndarray,
    weights: np.ndarray,
    eligible: np.ndarray,
    start_id: int,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the set ids from ``start_id`` on whose weighted overlap with the query meets their ``thresholds`` entry.

    ``postings`` is a sorted array of ``list_id << 32 | set_id``, and the query's ``list_ids`` are numbered by
    ascending list length. A set is returned only if the first query list that contains it is ``eligible``.

    The longest lists, whose combined weight is below every threshold, cannot produce a match on their own. Only the
    other lists are merged. The resulting candidates are probed in the long lists by binary search, and pruned once
    they can no longer reach their threshold.
    """
    remaining_weight = np.append(np.cumsum(weights[::-1])[::-1], 0)
    min_threshold = thresholds.min()
    next_list = np.count_nonzero(remaining_weight >= min_threshold)
    if not eligible[:next_list].any():
        return _EMPTY_IDS
    set_ids, overlaps, first_lists = merge_skip(
        postings,
        list_ids[:next_list],
        weights[:next_list],
        start_id,
        start_id + len(thresholds),
        min_threshold - remaining_weight[next_list],
    )
    is_candidate = eligible[first_lists]
    while True:
        is_candidate &= (
            overlaps + remaining_weight[next_list] >= thresholds[set_ids - start_id]
        )
        set_ids = set_ids[is_candidate]
        overlaps = overlaps[is_candidate]
        is_candidate = is_candidate[is_candidate]
        if next_list == len(list_ids) or not len(set_ids):
            return set_ids
        batch = slice(
            next_list, min(next_list + 1 + _PROBE_BUDGET // len(set_ids), len(list_ids))
        )
        probe_keys = list_ids[batch, None] << 32 | set_ids
        low, high = postings.searchsorted([probe_keys[0, 0], probe_keys[-1, -1]]).clip(
            max=len(postings) - 1
        )
        batch_postings = postings[low : high + 1]
        overlaps += weights[batch] @ (
            batch_postings.take(batch_postings.searchsorted(probe_keys), mode="clip")
            == probe_keys
        )
        next_list = batch.stop


def merge_skip(
    postings: np.ndarray,
    list_ids: np.ndarray,
    weights: np.ndarray,
    start_id: int,
    end_id: int,
    threshold: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, overlap and first matching list of each set in ``[start_id, end_id)`` that meets ``threshold``.

    A min-heap holds the next set id of every list. Lists are popped until their combined weight reaches the
    threshold. No set before the last popped id (the pivot) can qualify, so those lists skip ahead to it.
    """
    cursors, ends = (
        postings.searchsorted(list_ids << 32 | bound) for bound in (start_id, end_id)
    )
    list_weights = weights.tolist()

    def get_heads(list_indices: np.ndarray) -> zip:
        list_indices = list_indices[cursors[list_indices] < ends[list_indices]]
        return zip(
            (postings[cursors[list_indices]] & 0xFFFFFFFF).tolist(),
            list_indices.tolist(),
        )

    heap = list(get_heads(np.arange(len(list_ids))))
    results = [(_EMPTY_IDS, _EMPTY_IDS, _EMPTY_IDS)]
    heapify(heap)
    while heap:
        popped, weight = [], 0
        while heap and weight < threshold:
            pivot, list_index = heappop(heap)
            popped.append(list_index)
            weight += list_weights[list_index]
        if weight < threshold:
            break
        stop = min(pivot + _SETS_PER_RANGE, end_id)
        while heap and heap[0][0] < stop:
            popped.append(heappop(heap)[1])

        list_indices = np.sort(popped)
        starts, cursors[list_indices] = postings.searchsorted(
            list_ids[list_indices] << 32 | np.array([[pivot], [stop]])
        )
        counts = cursors[list_indices] - starts
        set_offsets = (postings[concat_ranges(starts, counts)] & 0xFFFFFFFF) - pivot
        source_lists = list_indices.repeat(counts)
        overlaps = np.bincount(set_offsets, weights[source_lists]).astype(np.int64)
        first_lists = np.full(len(overlaps), len(list_ids))
        np.minimum.at(first_lists, set_offsets, source_lists)
        matches = np.flatnonzero(overlaps >= threshold)
        results.append((matches + pivot, overlaps[matches], first_lists[matches]))
        for head in get_heads(list_indices):
            heappush(heap, head)
    return tuple(np.concatenate(column) for column in zip(*results))
