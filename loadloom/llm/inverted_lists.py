"""Build an inverted index of word shingles and group its posting lists by document.

Shingles that occur in only one set contribute to no intersection and are dropped. Shingles that occur in exactly the
same sets, such as those from a shared passage, are merged into one list weighted by their count. The intersection
size of two sets is then the total weight of the lists that contain both.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loadloom.llm.arrays import (
    binary_column,
    list_column,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    records,
    find_runs,
    span_sums,
)
from loadloom.llm.documents import ROW_KEY_TYPE
from loadloom.llm.exchange import HashExchange
from loadloom.llm.shards import Columns
from loadloom.llm.words import WHITESPACE_LOWER_TABLE, Words

# All tasks sort lists in the same order: by length, then id. The leader identifies one member set, chosen by hash.
LIST_DTYPE = np.dtype(
    [("length", "<u4"), ("id", "<u8"), ("weight", "<u4"), ("leader", "<i8")]
)

# The shard-local part of a list is identified by its first row, plus a part number if it has multiple rows.
_PART_FIELDS = [("first", "<u4"), ("number", "<u4")]


@dataclass(frozen=True)
class InvertedLists(HashExchange):
    """Map each ``key, text`` row to one output row with the following columns.

    * ``key``, the shingle set size ``n_shingles``, and a 128-bit ``digest`` shared by identical sets
    * ``lists``, the posting lists that contain the set, as packed :data:`LIST_DTYPE` records, shortest first
    * ``homes``, the bucket keys, which are the leaders of the lists in the set's prefix. If two sets reach
      ``percent`` similarity, their first common list is in both prefixes, so they share that bucket.

    ``homes`` and ``lists`` are empty for sets with too little overlap to reach ``percent``, and for some duplicates.
    """

    width: int
    percent: int

    entry_type = np.dtype([("hash", "<u8"), *_PART_FIELDS, ("length", "<u4")])
    answer_type = np.dtype([*_PART_FIELDS, *LIST_DTYPE.descr])
    schema = f"key {ROW_KEY_TYPE}, n_shingles long, digest binary, lists binary, homes array<long>"

    def announce(self, shard: pa.RecordBatch) -> tuple[np.ndarray, tuple]:
        hashes, rows = _build_postings(shard["text"], self.width)
        sizes = np.bincount(rows, minlength=len(shard))
        digests = np.zeros((2, len(shard)), np.uint64)
        np.add.at(digests[0], rows, hashes)
        np.add.at(digests[1], rows, mix64(hashes))
        is_first_copy = np.zeros(len(shard), bool)
        is_first_copy[np.unique(digests, axis=1, return_index=True)[1]] = True
        keep_mask = is_first_copy[rows]
        hashes, rows = hashes[keep_mask], rows[keep_mask]

        starts, lengths = find_runs(hashes)
        entries = records(
            self.entry_type, hash=hashes[starts], first=rows[starts], length=lengths
        )
        shared = np.flatnonzero(lengths > 1)
        fingerprints = span_sums(mix64(rows), starts[shared], lengths[shared])
        _, unique_indices, part_ids = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        entries["number"][shared] = part_ids + 1
        part_starts = starts[shared[unique_indices]]
        part_lengths = lengths[shared[unique_indices]]
        keys = pa.concat_arrays([shard["key"]])
        return entries, (
            keys,
            sizes,
            digests.T.copy(),
            rows[concat_ranges(part_starts, part_lengths)],
            part_lengths,
        )

    def answer(
        self, entries: np.ndarray, senders: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, counts = find_runs(entries["hash"])
        lengths = span_sums(entries["length"], starts, counts)
        is_shared = lengths > 1
        selected = concat_ranges(starts[is_shared], counts[is_shared])
        counts = counts[is_shared]
        lengths = lengths[is_shared]
        entries = entries.take(selected)
        senders = senders[selected]
        starts = lengths_to_offsets(counts)[:-1]

        first_set_hashes = mix64(mix64(senders) + entries["first"])
        fingerprints = span_sums(
            mix64(first_set_hashes + entries["number"]), starts, counts
        )
        ids, unique_indices, weights = np.unique(
            fingerprints, return_index=True, return_counts=True
        )
        parts = concat_ranges(starts[unique_indices], counts[unique_indices])
        list_indices = segment_ids(counts[unique_indices])
        responses = records(
            self.answer_type,
            first=entries["first"][parts],
            number=entries["number"][parts],
            length=lengths[unique_indices].clip(max=np.iinfo(np.uint32).max)[
                list_indices
            ],
            id=ids[list_indices],
            weight=weights[list_indices],
            leader=np.minimum.reduceat(first_set_hashes.view(np.int64), starts)[
                unique_indices
            ][list_indices],
        )
        return responses, senders[parts]

    def conclude(self, state: tuple, responses: np.ndarray) -> Columns:
        keys, sizes, digests, part_rows, part_lengths = state
        n_rows = len(sizes)
        responses = responses.take(np.lexsort((responses["id"], responses["length"])))
        starts, counts = find_runs(responses["id"])
        lists = responses.take(starts)
        lists["weight"] = span_sums(responses["weight"], starts, counts)

        # Each row is also a single-row part. These are indexed before the numbered parts.
        members = np.append(np.arange(n_rows), part_rows)
        lengths = np.append(np.ones(n_rows, int), part_lengths)
        parts = np.where(
            lists["number"] > 0, lists["number"] + (n_rows - 1), lists["first"]
        )
        rows = members[
            concat_ranges(lengths_to_offsets(lengths)[parts], lengths[parts])
        ]
        row_order = np.argsort(rows, kind="stable")
        rows, lists = rows[row_order], lists.take(
            segment_ids(lengths[parts])[row_order]
        )

        bounds = np.searchsorted(rows, np.arange(n_rows + 1))
        cumulative_weights = lengths_to_offsets(lists["weight"])
        in_prefix = (
            100 * (cumulative_weights[bounds[rows + 1]] - cumulative_weights[:-1])
            >= self.percent * sizes[rows]
        )
        bucket_rows, buckets = np.unique(
            [rows[in_prefix], lists["leader"][in_prefix]], axis=1
        )
        has_bucket = np.isin(rows, bucket_rows)
        packed = records(
            LIST_DTYPE, **{name: lists[name][has_bucket] for name in LIST_DTYPE.names}
        )
        offsets = (
            np.searchsorted(rows[has_bucket], np.arange(n_rows + 1))
            * LIST_DTYPE.itemsize
        )
        return (
            keys,
            sizes,
            binary_column(digests, np.arange(n_rows + 1) * digests.strides[0]),
            binary_column(packed.view(np.uint8), offsets),
            list_column(bucket_rows, n_rows, buckets),
        )


def _build_postings(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, row index) pairs as two arrays."""
    hashes, counts = Words(texts, WHITESPACE_LOWER_TABLE).shingles(width)
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts, lengths = find_runs(hashes)
    pairs = np.sort(np.repeat(starts, lengths) << 32 | segment_ids(counts)[order])
    pairs = pairs[find_runs(pairs)[0]]
    return hashes[pairs >> 32], pairs & 0xFFFFFFFF
