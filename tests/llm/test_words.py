"""Tests for array helpers, word splitting and sharding against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.arrays import find_covered_intervals
from loadloom.llm.shards import iter_shards
from loadloom.llm.words import WHITESPACE_LOWER_TABLE, Words
from tests.llm.making import make_ngrams, spaced_words

TEXTS = st.lists(st.none() | st.text("aAb é\0\n\t", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    actual = Words(
        pa.array(["skipped", *texts], pa.string())[1:], WHITESPACE_LOWER_TABLE
    )
    expected = [spaced_words(text) for text in texts]
    assert actual.counts.tolist() == [len(words) for words in expected]
    assert actual.column().to_pylist() == [
        word.encode() for words in expected for word in words
    ]
    assert actual.joined().to_pylist() == [
        "".join(f"{word} " for word in words).encode() for words in expected
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingle_hashes_match_iff_shingles_are_equal(texts):
    texts += [
        "x" * 8,
        "x" * 9,
        "x" * 8 + "\0",
        "x" * 40 + "y",
        "x" * 40 + "z",
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    hashes, counts = Words(
        pa.array(texts, pa.string()), WHITESPACE_LOWER_TABLE
    ).shingles(3)
    expected = [
        make_ngrams(words, min(3, len(words))) if words else []
        for words in map(spaced_words, texts)
    ]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert counts.tolist() == [len(shingles) for shingles in expected]
    assert (
        len(set(zip(hashes.tolist(), all_shingles)))
        == len(set(all_shingles))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 8))),
    st.integers(1, 3),
)
def test_sweep_line_finds_points_meeting_min_coverage(intervals, min_coverage):
    groups, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    coverage = np.zeros((3, 30), int)
    for group, start, length in intervals:
        coverage[group, start : start + length] += 1
    actual = np.zeros_like(coverage)
    for group, start, end in zip(
        *find_covered_intervals(groups, starts, starts + lengths, needed=min_coverage)
    ):
        assert coverage[group, end] < min_coverage
        actual[group, start:end] += 1
    np.testing.assert_array_equal(actual, coverage >= min_coverage)


def test_shards_are_bounded_and_independent_of_batch_size():
    table = pa.table(
        {"text": [None, "x" * 50_000, *("y" * (37 * i) for i in range(60))]}
    )
    shardings = [
        [
            shard["text"].to_pylist()
            for shard in iter_shards(table.to_batches(n), "text", 5000)
        ]
        for n in (1, 7, 99)
    ]
    assert shardings[0] == shardings[1] == shardings[2]
    assert [text for shard in shardings[0] for text in shard] == table[
        "text"
    ].to_pylist()
    assert all(
        sum(len(text or "") for text in shard[:-1]) < 5000 for shard in shardings[0]
    )
