"""Candidate generation for near-duplicate passages using compact windows (Peng, Wang and Deng, SIGMOD 2023).

The Cartesian tree of a text has the token with the smallest hash at its root, and the tokens on either side as its
subtrees. All subsequences that lie within a node's range and include its token have that token as their min-hash.
One window per node therefore represents all of them, and a text of n tokens has only about 2n / t nodes that span
at least t tokens.

The probability that two subsequences share a min-hash equals their Jaccard similarity. A similar passage is
therefore likely wherever the windows of two documents collide under enough hash functions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loadloom.llm.arrays import (
    find_covered_intervals,
    list_column,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    records,
    find_runs,
    span_sums,
)
from loadloom.llm.exchange import HashExchange
from loadloom.llm.shards import Columns
from loadloom.llm.words import WHITESPACE_LOWER_TABLE, Words

# Break ties between equal tokens by position times this constant (2**32 divided by the golden ratio). Breaking
# them left to right would make the tree depth linear in the length of a repetitive text.
_TIE_BREAKER = 0x9E3779B9
_TIE_INVERSE = pow(_TIE_BREAKER, -1, 2**32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)

# One occurrence of a hash in a document. It represents the subsequences that start ``lead`` tokens before ``at`` and
# at the next ``span - 1`` tokens. The last two fields are per-hash aggregates: the occurrence count, capped at
# ``_HOT_HASH_THRESHOLD``, and whether the hash occurs in more than one document.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("doc_id", "<i8"),
        ("at", "<i4"),
        ("lead", "<u2"),
        ("span", "<u2"),
        ("places", "u1"),
        ("spread", "?"),
    ]
)
_HOT_HASH_THRESHOLD = 3

# Fields of each distinct shingle in a text: its hash, first and last token positions, and document frequency.
SHINGLE_FIELDS = "hash: long, first: int, last: int, holders: long"


@dataclass(frozen=True)
class PassageMatchConfig:
    """Similarity thresholds and search parameters for duplicate passage detection.

    A duplicate passage has at least ``min_words`` words, and its ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` percent with its source's. It is a candidate if at least ``votes`` of ``hashes``
    min-hashes match that source.
    """

    min_words: int = 50
    width: int = 5
    percent: int = 75
    hashes: int = 8
    votes: int = 4

    def __post_init__(self) -> None:
        if not (
            0 < self.width <= self.min_words < 2**16
            and 0 < self.votes <= self.hashes
            and 0 < self.percent <= 100
        ):
            raise ValueError(f"No passage can meet {self}")

    @property
    def min_tokens(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.width + 1


def build_cartesian_nodes(
    hashes: np.ndarray, counts: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return the start, argmin and end of each Cartesian tree node that spans at least ``min_tokens`` tokens.

    The trees of all concatenated texts are built together, one level per iteration, using a range minimum query
    over each pending range.
    """
    text_offsets = lengths_to_offsets(counts)[:-1]
    tie_breakers = concat_ranges(np.zeros_like(counts), counts).view(
        np.uint64
    ) * np.uint64(_TIE_BREAKER)
    keys = np.append(hashes & ~_LOW_32_MASK | tie_breakers & _LOW_32_MASK, np.uint64(0))
    # Keep the ranges in descending order so that reduceat skips the gaps between them.
    pending_ranges = np.column_stack(
        [text_offsets, text_offsets + counts, text_offsets]
    )[::-1]
    nodes = [np.zeros((3, 0), np.int64)]
    while len(
        pending_ranges := pending_ranges[
            pending_ranges[:, 1] - pending_ranges[:, 0] >= min_tokens
        ]
    ):
        starts, ends, text_offsets = pending_ranges.T
        min_keys = np.minimum.reduceat(keys, pending_ranges[:, :2].ravel())[::2]
        pivots = text_offsets + (
            min_keys * np.uint64(_TIE_INVERSE) & _LOW_32_MASK
        ).view(np.int64)
        nodes.append(np.array([starts, pivots, ends]))
        pending_ranges = np.column_stack(
            [pivots + 1, ends, text_offsets, starts, pivots, text_offsets]
        ).reshape(-1, 3)
    return np.hstack(nodes)


@dataclass(frozen=True)
class _FirstOccurrenceExchange(HashExchange):
    """Links each occurrence of a hash shared across documents to its first occurrence, by id and position.

    A hash with n occurrences produces n links, which avoids generating all pairs.
    """

    rule: PassageMatchConfig

    entry_type = _OCCURRENCE_DTYPE
    answer_type = np.dtype(
        [*_OCCURRENCE_DTYPE.descr, ("source_id", "<i8"), ("source_at", "<i4")]
    )
    schema = "doc_id long, start long, end long, source_id long, source_start long, source_end long"

    def answer(
        self, entries: np.ndarray, senders: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = _argsort_occurrences(entries)
        entries = entries.take(order)
        senders = senders[order]
        first_occurrences, counts = _aggregate_by_hash(entries)
        source = first_occurrences.take(segment_ids(counts))
        shared, source, senders = (
            entries[source["spread"]],
            source[source["spread"]],
            senders[source["spread"]],
        )
        return (
            self._linked(shared, source["places"], source["doc_id"], source["at"]),
            senders,
        )

    def _announced(self, occurrences: np.ndarray) -> tuple[np.ndarray, tuple]:
        occurrences["places"] = 1
        occurrences = occurrences.take(np.argsort(occurrences["hash"]))
        occurrences = occurrences.take(_argsort_occurrences(occurrences))
        first_occurrences, counts = _aggregate_by_hash(occurrences)
        return first_occurrences, (
            np.delete(occurrences, lengths_to_offsets(counts)[:-1]),
        )

    def _shared_places(self, state: tuple, responses: np.ndarray) -> np.ndarray:
        """Return the responses plus matching links for the shard's later occurrences of each hash."""
        responses = responses.take(np.argsort(responses["hash"]))
        repeats = state[0][np.isin(state[0]["hash"], responses["hash"])]
        matched = responses.take(np.searchsorted(responses["hash"], repeats["hash"]))
        return np.concatenate(
            [
                responses,
                self._linked(
                    repeats,
                    matched["places"],
                    matched["source_id"],
                    matched["source_at"],
                ),
            ]
        )

    def _linked(
        self,
        occurrences: np.ndarray,
        counts: np.ndarray,
        source_id: np.ndarray,
        source_at: np.ndarray,
    ) -> np.ndarray:
        fields = {
            name: occurrences[name] for name in ("hash", "doc_id", "at", "lead", "span")
        }
        return records(
            self.answer_type,
            **fields,
            places=counts,
            source_id=source_id,
            source_at=source_at,
        )

    def _candidates(self, shared: np.ndarray, votes: int) -> list[np.ndarray]:
        """Find intervals where at least ``votes`` overlapping occurrences match one source at a similar offset."""
        shared = shared[shared["doc_id"] != shared["source_id"]]
        shifts = shared["source_at"].astype(np.int64) - shared["at"]
        order = np.lexsort((shifts, shared["source_id"], shared["doc_id"]))
        shared = shared.take(order)
        shifts = shifts[order]
        margin = self.rule.min_words
        band_starts, counts = find_runs(
            shared["doc_id"],
            shared["source_id"],
            np.cumsum(np.diff(shifts, prepend=0) > margin),
        )
        bands, starts, ends = find_covered_intervals(
            segment_ids(counts), *_start_ranges(shared), needed=votes
        )
        # Fewer min-hashes match near the passage boundaries, so pad both sides for verification.
        bands, starts, ends = find_covered_intervals(
            bands, np.maximum(starts - margin, 0), ends - 1 + 2 * margin
        )
        first = band_starts[bands]
        last = band_starts[bands] + counts[bands] - 1
        source = (
            shared["source_id"][first],
            np.maximum(starts + shifts[first], 0),
            ends + shifts[last],
        )
        return [shared["doc_id"][first], starts, ends, *source]


class WindowJoin(_FirstOccurrenceExchange):
    """Generates candidate pairs from ``doc_id, text`` rows: word ranges in a document and in an earlier source.

    The first occurrence of a hot min-hash may share only that shingle with the other occurrences. Where hot hashes
    could mask a passage's true source, a row with a null source gives the range of possible start positions.
    """

    def announce(self, shard: pa.RecordBatch) -> tuple[np.ndarray, tuple]:
        words = Words(shard["text"], WHITESPACE_LOWER_TABLE)
        min_tokens = self.rule.min_tokens
        counts = np.where(
            words.counts >= self.rule.min_words, words.counts - self.rule.width + 1, 0
        )
        tokens = words.run_hashes(concat_ranges(words.firsts, counts), self.rule.width)
        offsets = lengths_to_offsets(counts)
        windows = []
        for multiplier in mix64(np.arange(self.rule.hashes)) | np.uint64(1):
            hashes = tokens * multiplier
            starts, pivots, ends = build_cartesian_nodes(hashes, counts, min_tokens)
            rows = np.searchsorted(offsets, pivots, "right") - 1
            min_starts = np.maximum(starts, pivots - min_tokens + 1)
            max_starts = np.minimum(pivots, ends - min_tokens)
            location = {
                "doc_id": shard["doc_id"].to_numpy()[rows],
                "at": pivots - offsets[rows],
            }
            extent = {"lead": pivots - min_starts, "span": max_starts - min_starts + 1}
            windows.append(
                records(
                    _OCCURRENCE_DTYPE, hash=mix64(hashes[pivots]), **location, **extent
                )
            )
        return self._announced(np.concatenate(windows))

    def conclude(self, state: tuple, responses: np.ndarray) -> Columns:
        shared = self._shared_places(state, responses)
        votes = self.rule.votes
        candidates = self._candidates(shared, votes)
        # A min-hash with exactly two occurrences always links them. A vote can therefore only go to the wrong source
        # where enough min-hashes are shared and one is hot, which then holds in both the duplicate and its source.
        doc_ids, doc_indices = np.unique(shared["doc_id"], return_inverse=True)
        matched_ranges = find_covered_intervals(
            doc_indices, *_start_ranges(shared), needed=votes
        )
        hot_ranges = find_covered_intervals(
            doc_indices, *_start_ranges(shared), shared["places"] >= _HOT_HASH_THRESHOLD
        )
        hot_docs, starts, ends = find_covered_intervals(
            *map(np.concatenate, zip(matched_ranges, hot_ranges)), needed=2
        )
        unresolved = [doc_ids[hot_docs], starts, ends, *[[None] * len(hot_docs)] * 3]
        return [
            pa.concat_arrays([pa.array(part, pa.int64()) for part in parts])
            for parts in zip(candidates, unresolved)
        ]


class HotRangeJoin(_FirstOccurrenceExchange):
    """Finds all exact duplicates in the hot ranges (``crowded``) of :class:`WindowJoin` by hashing each subsequence."""

    def announce(self, shard: pa.RecordBatch) -> tuple[np.ndarray, tuple]:
        words = Words(shard["text"], WHITESPACE_LOWER_TABLE)
        hot_ranges = shard["crowded"].flatten()
        rows = segment_ids(shard["crowded"].value_lengths().to_numpy())
        starts, ends = (hot_ranges.field(name).to_numpy() for name in ("start", "end"))
        counts = np.maximum(
            np.minimum(ends, words.counts[rows] - self.rule.min_words + 1) - starts, 0
        )
        rows = np.repeat(rows, counts)
        positions = concat_ranges(starts, counts)
        hashes = words.run_hashes(words.firsts[rows] + positions, self.rule.min_words)
        return self._announced(
            records(
                _OCCURRENCE_DTYPE,
                hash=hashes,
                doc_id=shard["doc_id"].to_numpy()[rows],
                at=positions,
                span=1,
            )
        )

    def conclude(self, state: tuple, responses: np.ndarray) -> Columns:
        return self._candidates(self._shared_places(state, responses), votes=1)


@dataclass(frozen=True)
class ShingleDocFrequency(HashExchange):
    """Lists the ``shingles`` in and around a text's hot ranges (``crowded``) that also occur in those of other texts.

    ``is_repeat`` is true if one of those texts has a smaller id.
    """

    rule: PassageMatchConfig

    entry_type = answer_type = np.dtype(
        [("hash", "<u8"), ("doc_id", "<i8"), ("holders", "<i8")]
    )
    schema = (
        f"doc_id long, shingles array<struct<{SHINGLE_FIELDS}, is_repeat: boolean>>"
    )

    def announce(self, shard: pa.RecordBatch) -> tuple[np.ndarray, tuple]:
        words = Words(shard["text"], WHITESPACE_LOWER_TABLE)
        hot_ranges = shard["crowded"].flatten()
        margin = self.rule.min_words
        rows = segment_ids(shard["crowded"].value_lengths().to_numpy())
        doc_ids = shard["doc_id"].to_numpy()
        starts, ends = (hot_ranges.field(name).to_numpy() for name in ("start", "end"))
        rows, starts, ends = find_covered_intervals(
            rows, np.maximum(starts - margin, 0), ends + 2 * margin
        )
        counts = np.maximum(
            np.minimum(ends, words.counts[rows] - self.rule.width + 1) - starts, 0
        )
        rows = np.repeat(rows, counts)
        positions = concat_ranges(starts, counts)
        hashes = words.run_hashes(words.firsts[rows] + positions, self.rule.width)
        order = np.argsort(hashes, kind="stable")
        starts, counts = find_runs(hashes[order], rows[order])
        first = order[starts]
        last = order[starts + counts - 1]
        entries = records(
            self.entry_type, hash=hashes[first], doc_id=doc_ids[rows[first]], holders=1
        )
        first, last = np.sort(first), last[np.argsort(first)]
        return self._totals(entries)[0], (
            doc_ids,
            rows[first],
            hashes[first],
            positions[first],
            positions[last],
        )

    def answer(
        self, entries: np.ndarray, senders: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        totals = np.repeat(*self._totals(entries))
        return totals[totals["holders"] > 1], senders[totals["holders"] > 1]

    def conclude(self, state: tuple, responses: np.ndarray) -> Columns:
        doc_ids = state[0]
        responses = responses.take(np.argsort(responses["hash"]))
        is_shared = np.isin(state[2], responses["hash"])
        rows, hashes, first, last = (array[is_shared] for array in state[1:])
        matched = responses.take(np.searchsorted(responses["hash"], hashes))
        fields = [
            hashes.view(np.int64),
            first,
            last,
            matched["holders"],
            matched["doc_id"] < doc_ids[rows],
        ]
        shingles = pa.StructArray.from_arrays(
            fields, ["hash", "first", "last", "holders", "is_repeat"]
        )
        return doc_ids, list_column(rows, len(doc_ids), shingles)

    def _totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-hash aggregates (minimum id, document frequency) and group sizes for entries sorted by hash."""
        starts, counts = find_runs(entries["hash"])
        totals = entries.take(starts)
        totals["doc_id"] = np.minimum.reduceat(entries["doc_id"], starts)
        totals["holders"] = span_sums(entries["holders"], starts, counts)
        return totals, counts


def _start_ranges(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = occurrences["at"].astype(np.int64) - occurrences["lead"]
    return starts, starts + occurrences["span"]


def _argsort_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """Return the indices that sort by hash, id and position. The input must already be sorted by hash."""
    counts = find_runs(occurrences["hash"])[1]
    order = np.arange(len(occurrences))
    tied = np.flatnonzero(np.repeat(counts > 1, counts))
    order[tied] = tied[
        np.lexsort([occurrences[name][tied] for name in ("at", "doc_id", "hash")])
    ]
    return order


def _aggregate_by_hash(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce sorted occurrences to the first per hash, with its aggregate fields set. Also return the group sizes."""
    starts, counts = find_runs(occurrences["hash"])
    aggregated = occurrences.take(starts)
    aggregated["places"] = np.minimum(
        span_sums(occurrences["places"], starts, counts), _HOT_HASH_THRESHOLD
    )
    aggregated["spread"] = span_sums(occurrences["spread"], starts, counts) > 0
    aggregated["spread"] |= (
        occurrences["doc_id"][starts + counts - 1] != aggregated["doc_id"]
    )
    return aggregated, counts
