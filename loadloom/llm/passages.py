"""Substring deduplication: remove passages that exactly or nearly duplicate part of an earlier document."""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrays import (
    list_column,
    mix64,
    lengths_to_offsets,
    segment_ids,
    find_runs,
    struct_column,
)
from loadloom.llm.compact_windows import (
    SHINGLE_FIELDS,
    HotRangeJoin,
    ShingleDocFrequency,
    PassageMatchConfig,
    WindowJoin,
)
from loadloom.llm.documents import (
    compact_partitions,
    disable_broadcast,
    unwrap_rows,
    wrap_rows,
)
from loadloom.llm.exchange import get_num_ranges
from loadloom.llm.shards import (
    Columns,
    annotate,
    parse_arrow_schema,
    to_record_batch,
    get_shard_bytes,
    iter_shards,
)
from loadloom.llm.words import WHITESPACE_LOWER_TABLE, Words
from loadloom.operators.groups import join_group_stats
from loadloom.sources.workspace import materialize, materialize_and_clean_up

_VERIFIED = (
    "cleaned string, n_removed_words long, "
    "passages array<struct<start: long, end: long, source_id: long, similarity: double>>"
)
_FOLLOWED_UP = (
    f"cut binary, shingles array<struct<{SHINGLE_FIELDS}>>, confirmed array<int>"
)

# Approximate number of source documents checked per shingle: the first-pass count, the per-pass cap, and each pass's
# size as a multiple of all previous passes combined. Passes stop once all are checked or nothing is left to remove.
_FIRST_TURNS = 8
_MOST_TURNS = 2**14
_TURN_GROWTH = 15

# A hot range's excerpts are many times longer than the target text, so they are hashed in batches of this size.
_EXCERPTS_AT_ONCE = 16

# Sentinel position for a shingle that may occur in a source but is too far from any unresolved word to look up.
_FAR = -1

# Approximate maximum number of target documents served by each salted copy of a source.
_READERS_PER_COPY = 100


def remove_repeated_passages(
    documents: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller id, keeping the first occurrence.

    Adds ``n_removed_words`` and ``passages``, which lists each passage's half-open word range, ``source_id`` and exact
    Jaccard ``similarity``. Words are split on ASCII whitespace, with A-Z lowercased. A passage starts and ends with
    a shingle found in its source, so a shorter duplicate is never extended to reach the minimum length.

    All exact duplicates are found. A near duplicate is found if it shares enough MinHash values with its source,
    regardless of how many other documents share them. Default recall is 97% at the threshold and higher above it.
    Every match is verified before removal.

    Null text stays null, and fully duplicated text becomes empty. Duplicates within one id are ignored, so rows
    sharing an id are never deduplicated against each other. Rows with a null id are neither modified nor used as
    sources. Each input row is returned exactly once, and empty input produces empty output.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna()
    candidates = materialize_and_clean_up(
        documents.sparkSession, lambda: _find_candidates(texts, rule), "claims"
    )
    joined = (
        wrap_rows(documents)
        .drop("key")
        .join(disable_broadcast(candidates), "doc_id", "left")
    )
    verified = annotate(
        joined,
        ["text", "candidates"],
        lambda targets, matches: _verify_candidates(targets, matches, rule),
        _VERIFIED,
    )
    added_columns = {name: F.col(name) for name in ("n_removed_words", "passages")}
    return unwrap_rows(verified, text=F.coalesce("cleaned", "text"), **added_columns)


def _find_candidates(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return each document's ``candidates``: per source, the target range and excerpt covering all shared passages."""
    n_ranges = get_num_ranges(texts)
    sort_columns = ["doc_id", "text"]
    window_matches = materialize(
        compact_partitions(WindowJoin(rule).run(texts, sort_columns, n_ranges)),
        "windows",
    )

    # Fetch the text of all sources and all documents with hot ranges in one pass. The latter are each other's sources.
    is_hot = F.col("source_id").isNull()
    hot_ranges = F.collect_set(F.when(is_hot, F.struct("start", "end"))).alias(
        "crowded"
    )
    required_docs = window_matches.groupBy(
        F.coalesce("source_id", "doc_id").alias("doc_id")
    ).agg(hot_ranges)
    required_texts = materialize(
        texts.join(disable_broadcast(required_docs), "doc_id"), "involved"
    )
    hot_docs = required_texts.where(F.size("crowded") > 0)
    hot_matches = HotRangeJoin(rule).run(hot_docs, sort_columns, n_ranges)
    candidates = materialize(
        _as_claims(
            window_matches.where(~is_hot).union(hot_matches),
            required_texts.select(*sort_columns),
        ),
        "first-claims",
    )

    doc_shingles = materialize(
        ShingleDocFrequency(rule).run(hot_docs, sort_columns, n_ranges), "held"
    )
    candidates = reduce(
        DataFrame.union,
        _find_hot_range_candidates(
            hot_docs.select(*sort_columns), doc_shingles, candidates, rule
        ),
        candidates,
    )
    return candidates.groupBy("doc_id").agg(
        F.flatten(F.collect_list("candidates")).alias("candidates")
    )


def _as_claims(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    candidates = pairs.groupBy("doc_id", "source_id").agg(
        *(F.min(name).alias(name) for name in ("start", "source_start")),
        *(F.max(name).alias(name) for name in ("end", "source_end")),
    )
    excerpts = _with_excerpts(materialize(candidates, "candidates"), texts)
    candidate = F.struct("source_id", "start", "end", "excerpt")
    return excerpts.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(candidate)).alias("candidates")
    )


def _find_hot_range_candidates(
    texts: DataFrame,
    doc_shingles: DataFrame,
    candidates: DataFrame,
    rule: PassageMatchConfig,
) -> Iterator[DataFrame]:
    """Yield more candidates for hot ranges that share shingles with earlier texts but that ``candidates`` do not remove.

    Each pass compares a range with more of the documents containing its shingles. Once all documents with a shingle
    have been checked, no other source can contain it and it is dropped. Most ranges are therefore removed or ruled
    out long before every source is checked.
    """
    repeated_shingles = F.flatten(
        F.collect_list(F.filter("shingles", lambda shingle: shingle["is_repeat"]))
    )
    docs_with_repeats = (
        doc_shingles.groupBy("doc_id")
        .agg(repeated_shingles.alias("shingles"))
        .where(F.size("shingles") > 0)
    )
    targets = texts.join(disable_broadcast(docs_with_repeats), "doc_id").withColumn(
        "cut", F.lit(b"")
    )
    # A document has about the same relative rank for all its shingles, so they lead to the same few sources.
    source_rank = F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) / 2**30 * F.col("holders")
    postings = doc_shingles.select("doc_id", F.inline("shingles"))
    tried = 0
    start = F.greatest(F.col("first").cast("long") - _context_radius(rule), F.lit(0))
    end = F.col("last").cast("long") + _context_radius(rule) + rule.width
    while True:
        pass_df = targets.join(disable_broadcast(candidates), "doc_id", "left")
        verify = partial(_verify_follow_up_candidates, rule=rule, tried=tried)
        pass_df = annotate(
            pass_df, ["text", "candidates", "cut", "shingles"], verify, _FOLLOWED_UP
        )
        confirmed = F.when(
            F.lit(tried > 0),
            F.expr("transform(confirmed, number -> candidates[number])"),
        )
        is_unresolved = F.size("shingles") > 0
        has_new_matches = F.size("candidates") > 0
        pass_df = materialize(
            pass_df.withColumn("candidates", confirmed).where(
                is_unresolved | has_new_matches
            ),
            "followed-up",
        )
        yield pass_df.where(has_new_matches).select("doc_id", "candidates")
        targets = pass_df.where(is_unresolved).drop("candidates", "confirmed")
        if targets.isEmpty():
            return
        prev_tried = tried
        tried = tried + min(max(tried * _TURN_GROWTH, _FIRST_TURNS), _MOST_TURNS)
        sources = postings.where(
            (source_rank >= prev_tried) & (source_rank < tried)
        ).select("hash", "doc_id", start, end)
        sources = sources.toDF("hash", "source_id", "source_start", "source_end")
        lookups = targets.select("doc_id", F.inline("shingles")).where(
            F.col("first") != _FAR
        )
        lookups = lookups.select(
            "hash", "doc_id", start.alias("start"), end.alias("end")
        )
        candidates = _as_claims(
            lookups.join(disable_broadcast(sources), "hash").where(
                "source_id < doc_id"
            ),
            texts,
        )


def _context_radius(rule: PassageMatchConfig) -> int:
    """Return the radius around a word within which tokens determine whether it belongs to a passage."""
    return 2 * rule.min_words


def _with_excerpts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach the source excerpt to each candidate. Heavily matched sources are salted to spread them across tasks."""
    salt_counts = candidates.groupBy("source_id").agg(
        F.ceil(F.count("*") / _READERS_PER_COPY).alias("copies")
    )
    salt_counts = disable_broadcast(salt_counts)
    salted = join_group_stats(
        candidates, salt_counts, "doc_id", ["source_id"]
    ).withColumn("copy", F.pmod(F.hash("doc_id"), "copies"))
    target = F.struct("doc_id", "start", "end", "source_start", "source_end")
    targets = salted.groupBy("source_id", "copy").agg(
        F.collect_list(target).alias("readers")
    )
    sources = texts.toDF("source_id", "text").join(salt_counts, "source_id").distinct()
    replicas = sources.select(
        "source_id",
        "text",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
    )
    schema = "doc_id long, start long, end long, source_id long, excerpt binary"
    shard_bytes = get_shard_bytes(texts.sparkSession)
    output_schema = parse_arrow_schema(schema)

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "text", shard_bytes):
            yield from (
                to_record_batch(columns, output_schema)
                for columns in _extract_excerpts(shard, shard_bytes)
            )

    return targets.join(disable_broadcast(replicas), ["source_id", "copy"]).mapInArrow(
        extract_from_batches, schema
    )


def _extract_excerpts(shard: pa.RecordBatch, size: int) -> Iterator[Columns]:
    words = Words(shard["text"], WHITESPACE_LOWER_TABLE)
    targets = shard["readers"].flatten()
    rows = segment_ids(shard["readers"].value_lengths().to_numpy())
    starts, ends = (
        words.byte_offsets(rows, targets.field(name).to_numpy())
        for name in ("source_start", "source_end")
    )
    for first, count in zip(*find_runs(lengths_to_offsets(ends - starts)[:-1] // size)):
        batch_slice = slice(first, first + count)
        excerpts = [
            words.data[start:end].tobytes()
            for start, end in zip(starts[batch_slice], ends[batch_slice])
        ]
        target_columns = [
            targets.field(name)[batch_slice] for name in ("doc_id", "start", "end")
        ]
        yield *target_columns, shard["source_id"].take(rows[batch_slice]), excerpts


class _ShingledTexts:
    """A batch of texts represented as tokens, where each token is a shingle hash."""

    def __init__(self, texts: pa.Array, rule: PassageMatchConfig):
        self.words = Words(texts, WHITESPACE_LOWER_TABLE)
        self._width = rule.width
        self._tokens = self.words.run_hashes(
            np.arange(len(self.words.starts) - rule.width + 1), rule.width
        )

    def within(self, row: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the tokens within a word range of the given row."""
        first = self.words.firsts[row]
        count = self.words.counts[row]
        stop = first + (count if end is None else min(end, count))
        return self._tokens[first + start : max(stop - self._width + 1, 0)]


def _verify_candidates(
    texts: pa.Array, candidates: pa.ListArray, rule: PassageMatchConfig
) -> Columns:
    candidate_rows = np.flatnonzero(
        candidates.is_valid().to_numpy(zero_copy_only=False)
    )
    flat_candidates = candidates.flatten()
    targets = _ShingledTexts(texts.take(candidate_rows), rule)
    excerpts = _ShingledTexts(flat_candidates.field("excerpt"), rule)
    candidate_ranges = list(
        zip(
            *(
                flat_candidates.field(name).to_pylist()
                for name in ("source_id", "start", "end")
            )
        )
    )
    offsets = lengths_to_offsets(candidates.value_lengths().drop_null().to_numpy())

    cleaned = [None] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    passages = [[]] * len(texts)
    for target_idx, row in enumerate(candidate_rows):
        matches = set()
        for candidate_idx in range(offsets[target_idx], offsets[target_idx + 1]):
            source_id, start, end = candidate_ranges[candidate_idx]
            for first, stop, similarity in _find_similar_ranges(
                targets.within(target_idx, start, end),
                excerpts.within(candidate_idx),
                rule,
            ):
                matches.add(
                    (
                        start + first,
                        start + stop + rule.width - 1,
                        source_id,
                        similarity,
                    )
                )
        if matches:
            passages[row] = sorted(matches)
            starts, ends = _merge_passages(passages[row])
            cleaned[row] = _remove_word_ranges(
                texts[row].as_buffer(), targets.words, target_idx, starts, ends
            )
            n_removed[row] = sum(ends - starts)
    return cleaned, n_removed, passages


def _verify_follow_up_candidates(
    texts: pa.Array,
    candidates: pa.ListArray,
    cuts: pa.Array,
    shingles: pa.ListArray,
    rule: PassageMatchConfig,
    tried: int,
) -> Columns:
    """Return each text's updated removal mask, pending shingles, and indices of candidates that removed new words."""
    targets = _ShingledTexts(texts, rule)
    flat_candidates = candidates.flatten()
    candidate_ranges = list(
        zip(
            *(
                flat_candidates.field(name).to_pylist()
                for name in ("source_id", "start", "end")
            )
        )
    )
    offsets = lengths_to_offsets(candidates.value_lengths().fill_null(0).to_numpy())

    @lru_cache(maxsize=1)
    def get_excerpt_batch(batch_idx: int) -> _ShingledTexts:
        return _ShingledTexts(
            flat_candidates.field("excerpt").slice(
                batch_idx * _EXCERPTS_AT_ONCE, _EXCERPTS_AT_ONCE
            ),
            rule,
        )

    updated_masks = []
    pending = [np.zeros((5, 0), np.int64)]
    confirmed = [[] for _ in range(len(texts))]
    for row, mask_bytes in enumerate(cuts.to_pylist()):
        hashes, doc_freqs = (
            shingles[row].values.field(name).to_numpy() for name in ("hash", "holders")
        )
        tokens = targets.within(row).view(np.int64)
        hash_indices = _first_indices_in(tokens, hashes)
        is_removed = np.frombuffer(
            mask_bytes.ljust(targets.words.counts[row], b"\0"), bool
        ).copy()
        is_removable = (
            _unresolved_word_mask(tokens, hash_indices >= 0, is_removed, rule)
            if offsets[row] < offsets[row + 1]
            else None
        )
        for candidate_idx in range(offsets[row], offsets[row + 1]):
            _, start, end = candidate_ranges[candidate_idx]
            if (is_removable[start:end] & ~is_removed[start:end]).any():
                n_removed = is_removed.sum()
                source = get_excerpt_batch(candidate_idx // _EXCERPTS_AT_ONCE).within(
                    candidate_idx % _EXCERPTS_AT_ONCE
                )
                for first, stop, _ in _find_similar_ranges(
                    targets.within(row, start, end), source, rule, is_removed[start:end]
                ):
                    is_removed[start + first : start + stop + rule.width - 1] = True
                if is_removed.sum() > n_removed:
                    confirmed[row].append(candidate_idx - offsets[row])
        updated_masks.append(is_removed.tobytes())

        is_pending = (hash_indices >= 0) & (doc_freqs[hash_indices] > tried)
        unresolved = np.flatnonzero(
            _unresolved_word_mask(tokens, is_pending, is_removed, rule)
        )
        if len(unresolved):
            positions = np.flatnonzero(is_pending)
            positions = positions[
                np.searchsorted(unresolved, positions - _context_radius(rule))
                < np.searchsorted(unresolved, positions + _context_radius(rule))
            ]
            positions = positions[np.argsort(tokens[positions], kind="stable")]
            starts, counts = find_runs(tokens[positions])
            first = positions[starts]
            last = positions[starts + counts - 1]
            pending.append(
                np.array(
                    [
                        np.full(len(first), row),
                        tokens[first],
                        first,
                        last,
                        doc_freqs[hash_indices[first]],
                    ]
                )
            )
            distant_indices = np.setdiff1d(
                hash_indices[is_pending], hash_indices[first]
            )
            pending.append(
                np.array(
                    np.broadcast_arrays(
                        row,
                        hashes[distant_indices],
                        _FAR,
                        _FAR,
                        doc_freqs[distant_indices],
                    )
                )
            )
    rows, hashes, first, last, doc_freqs = np.hstack(pending)
    pending_shingles = struct_column(
        hash=hashes, first=first, last=last, holders=doc_freqs
    )
    return updated_masks, list_column(rows, len(texts), pending_shingles), confirmed


def _unresolved_word_mask(
    tokens: np.ndarray,
    is_shared: np.ndarray,
    is_removed: np.ndarray,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """Return a mask of remaining words that could be in a passage, given that only ``is_shared`` tokens can match."""
    in_candidate_range = np.zeros(len(is_removed), bool)
    for start, end, _ in _find_dense_ranges(is_shared, rule):
        if not is_removed[start : end + rule.width - 1].all():
            for first, stop in _find_candidate_ranges(
                tokens[start:end], is_shared[start:end], rule
            ):
                in_candidate_range[start + first : start + stop + rule.width - 1] = True
    return in_candidate_range & ~is_removed


def _find_candidate_ranges(
    tokens: np.ndarray, is_shared: np.ndarray, rule: PassageMatchConfig
) -> Iterator[tuple[int, int]]:
    """Yield the maximal subranges of a dense range that share enough distinct tokens to meet the threshold.

    Similarity is set-based, so a shingle repeated many times in a row makes a range dense but no more similar.
    Adding a shared token never lowers the shared fraction, so only the starts of shared runs are checked.
    """
    if is_shared.all() or 100 * len(
        set(tokens[is_shared].tolist())
    ) >= rule.percent * len(set(tokens.tolist())):
        yield 0, len(tokens)
        return
    order = np.argsort(tokens, kind="stable")
    prev_occurrence = np.full(len(tokens), -1)
    prev_occurrence[order[1:]] = np.where(
        tokens[order[1:]] == tokens[order[:-1]], order[:-1], -1
    )
    scores = 100 * is_shared - rule.percent
    max_stop = 0
    for first in np.flatnonzero(is_shared & ~np.append(False, is_shared[:-1])).tolist():
        (valid_ends,) = (
            ((scores[first:] * (prev_occurrence[first:] < first)).cumsum() >= 0)
            & is_shared[first:]
        ).nonzero()
        stop = first + int(valid_ends[-1]) + 1
        if stop - first >= rule.min_tokens and stop > max_stop:
            max_stop = stop
            yield first, stop


def _merge_passages(passages: list[tuple]) -> np.ndarray:
    """Merge sorted passages that overlap or are adjacent, and return the resulting starts and ends."""
    merged = []
    for start, end, *_ in passages:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return np.array(merged).T


def _hash_token_windows(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` tokens."""
    return np.convolve(tokens, mix64(np.arange(length)) | np.uint64(1), "valid")


def _merge_token_windows(
    is_window_start: np.ndarray, length: int
) -> Iterator[tuple[int, int]]:
    """Merge overlapping windows of ``length`` tokens at the marked starts. Merely adjacent windows stay separate."""
    (starts,) = is_window_start.nonzero()
    if len(starts):
        (gaps,) = (starts[1:] - starts[:-1] >= length).nonzero()
        for prev_last, last in pairwise([-1, *gaps.tolist(), len(starts) - 1]):
            yield int(starts[prev_last + 1]), int(starts[last]) + length


def _first_indices_in(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``reference``, or -1 if it is absent."""
    order = np.argsort(reference, kind="stable")
    positions = order.take(np.searchsorted(reference[order], values), mode="clip")
    return np.where(reference[positions] == values, positions, -1)


def _find_similar_ranges(
    tokens: np.ndarray,
    source: np.ndarray,
    rule: PassageMatchConfig,
    is_removed: np.ndarray | None = None,
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, similarity)`` for token ranges that are similar to a range of the source.

    Each dense range, where every ``min_tokens`` window shares enough tokens with the source, is compared as a set
    with its aligned source range. If the whole range does not match, its subranges are compared at each of their own
    alignments, and any remaining exact matches are also reported. Ranges whose words are all marked in ``is_removed``
    may be skipped.
    """
    length = rule.min_tokens
    if min(len(tokens), len(source)) < length:
        return
    positions = _first_indices_in(tokens, source)
    for start, end, matched in _find_dense_ranges(positions >= 0, rule):
        shift = np.sort(positions[matched] - matched)[len(matched) // 2]
        max_drift = (end - start) * (100 - rule.percent) // 100
        target = tokens[start:end]
        aligned = source[max(start + shift - max_drift, 0) : end + shift + max_drift]
        shared_indices = np.flatnonzero(_first_indices_in(aligned, target) >= 0)
        if similarity := _jaccard_if_match(
            target, aligned[shared_indices[0] : shared_indices[-1] + 1], rule
        ):
            yield start, end, similarity
            continue
        candidate_ranges = list(
            _find_candidate_ranges(target, positions[start:end] >= 0, rule)
        )
        if all(
            is_removed is not None
            and is_removed[start + a : start + b + rule.width - 1].all()
            for a, b in candidate_ranges
        ):
            continue
        subranges = list(_find_aligned_ranges(target, source, candidate_ranges, rule))
        for first, stop in _merge_token_windows(
            _first_indices_in(
                _hash_token_windows(target, length), _hash_token_windows(source, length)
            )
            >= 0,
            length,
        ):
            if not any(
                subrange[0] <= first and stop <= subrange[1] for subrange in subranges
            ):
                subranges.append((first, stop, 1.0))
        yield from (
            (start + first, start + stop, similarity)
            for first, stop, similarity in subranges
        )


def _find_dense_ranges(
    is_shared: np.ndarray, rule: PassageMatchConfig
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ranges dense enough to be a passage, trimmed to their shared tokens, along with those tokens' indices."""
    length = rule.min_tokens
    min_shared = -(-2 * length * rule.percent // (100 + rule.percent))
    if np.count_nonzero(is_shared) < min_shared:
        return
    prefix_sums = lengths_to_offsets(is_shared)
    for start, end in _merge_token_windows(
        prefix_sums[length:] - prefix_sums[:-length] >= min_shared, length
    ):
        matched = start + is_shared[start:end].nonzero()[0]
        if matched[-1] - matched[0] + 1 >= length:
            yield int(matched[0]), int(matched[-1]) + 1, matched


def _jaccard_if_match(
    tokens: np.ndarray, source_tokens: np.ndarray, rule: PassageMatchConfig
) -> float | None:
    """Return the Jaccard similarity of a passage and a source range, or None if the range does not satisfy ``rule``."""
    target_set = set(tokens.tolist())
    source_set = set(source_tokens.tolist())
    intersection = len(target_set & source_set)
    union = len(target_set) + len(source_set) - intersection
    return (
        intersection / union
        if 100 * intersection >= rule.percent * union
        and len(source_tokens) >= rule.min_tokens
        else None
    )


def _find_aligned_ranges(
    tokens: np.ndarray,
    source: np.ndarray,
    candidate_ranges: list[tuple[int, int]],
    rule: PassageMatchConfig,
) -> Iterator[tuple[int, int, float]]:
    """Yield similar subranges by aligning each token with its occurrences in the source until a match covers it.

    All matches lie within ``candidate_ranges``, so the search stops once those are covered.
    """
    order = np.argsort(source, kind="stable")
    token_indices = np.arange(len(tokens))
    sorted_source = source[order]
    max_drift = rule.min_tokens * (100 - rule.percent) // 100
    lows, highs = (
        np.searchsorted(sorted_source, tokens, side) for side in ("left", "right")
    )
    # Keys are sorted by (token, position), so one binary search finds a token's next occurrence from any position.
    search_keys = np.searchsorted(sorted_source, sorted_source) * len(source) + order
    is_covered = np.zeros(len(tokens), bool)
    seen_shifts = set()
    base_keys = lows * len(source)
    for token_idx in np.flatnonzero(highs > lows).tolist():
        for shift in (
            ()
            if is_covered[token_idx]
            else sorted(
                set((order[lows[token_idx] : highs[token_idx]] - token_idx).tolist())
                - seen_shifts
            )
        ):
            if is_covered[token_idx]:
                break
            seen_shifts.add(shift)
            for drift in (max_drift, 0):
                nearest = search_keys.searchsorted(
                    base_keys + np.maximum(token_indices + (shift - drift), 0)
                )
                positions = order.take(nearest, mode="clip")
                dense_ranges = list(
                    _find_dense_ranges(
                        (nearest < highs)
                        & (positions <= token_indices + (shift + drift)),
                        rule,
                    )
                )
                # Fewer tokens match with zero drift, so its dense ranges are contained in these.
                if all(is_covered[start:end].all() for start, end, _ in dense_ranges):
                    break
                for start, end, matched in dense_ranges:
                    aligned = source[
                        positions[matched].min() : positions[matched].max() + 1
                    ]
                    if not is_covered[start:end].all() and (
                        similarity := _jaccard_if_match(
                            tokens[start:end], aligned, rule
                        )
                    ):
                        is_covered[start:end] = True
                        yield start, end, similarity
                        if all(
                            is_covered[first:stop].all()
                            for first, stop in candidate_ranges
                        ):
                            return


def _remove_word_ranges(
    text: pa.Buffer, words: Words, row: int, starts: np.ndarray, ends: np.ndarray
) -> str:
    """Remove word ranges and their trailing whitespace. A range that ends the text also drops its leading whitespace."""
    boundaries = (
        words.byte_offsets(row, np.column_stack([starts, ends]).ravel())
        - words.text_offsets[row]
    )
    text_bytes, boundaries = text.to_pybytes(), [0, *boundaries, None]
    cleaned = b"".join(
        text_bytes[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (cleaned.rstrip() if ends[-1] >= words.counts[row] else cleaned).decode()
